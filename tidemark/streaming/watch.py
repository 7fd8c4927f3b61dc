"""Alerts for loads whose cursor commit did not follow in time, from two streams in any order.

A load and the commits that could cover it meet under one key, a table and a
stretch of time.  State holds the loads' row counts and the commits' times; a
timer at a load's deadline decides.  Rows of data never move the streams'
clock, so none of them can be late: the clock is a stream of its own, and
timers fire when it is told that the watch has reached a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.plans.runs import CLOCK
from tidemark.sources.tables import _Fs, work_root
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.jobs import run, source_stream

#: Stretches of time in which loads share a key, for each time that a commit may take.
PARTS = 8
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_EPOCH = dt.datetime(1970, 1, 1)
_DAY = dt.timedelta(days=1)
ALERT = "table_name string, loaded_at bigint, n_rows bigint"


def _micros(time: dt.datetime | dt.timedelta) -> int:
    span = time - _EPOCH if isinstance(time, dt.datetime) else time
    return span // dt.timedelta(microseconds=1)


def _micros_of(column: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(column))


class UncommittedLoads(StatefulProcessor):
    """Counts each load's rows until its deadline, then reports it if no commit came in time."""

    def __init__(self, within: int):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.loads = handle.getMapState("loads", "loaded_at bigint", "n_rows bigint")
        self.commits = handle.getMapState("commits", "committed_at bigint", "seen boolean")

    def handleInputRows(self, key, rows: Iterator, timerValues) -> Iterator:
        import pandas as pd

        for frame in rows:
            for time, n in frame.loc[frame["kind"] == "load", "time"].value_counts().items():
                known = self.loads.getValue((time,)) if self.loads.containsKey((time,)) else None
                self.loads.updateValue((time,), ((known[0] if known else 0) + int(n),))
                if not known:
                    self.handle.registerTimer((time + self.within) // 1000)
            for time in frame.loc[frame["kind"] == "commit", "time"].unique():
                self.commits.updateValue((int(time),), (True,))
        yield pd.DataFrame({"table_name": [], "loaded_at": [], "n_rows": []}).astype({"table_name": str, "loaded_at": "int64", "n_rows": "int64"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator:
        import pandas as pd

        now = expiredTimerInfo.getExpiryTimeInMs()
        due = [(t, n) for (t,), (n,) in self.loads.iterator() if (t + self.within) // 1000 <= now]
        commits = [t for (t,) in self.commits.keys()] if due else []
        for time, _ in due:
            self.loads.removeKey((time,))
        alerts = [(key[0], t, n) for t, n in due if not any(t <= c <= t + self.within for c in commits)]
        yield pd.DataFrame(alerts, columns=["table_name", "loaded_at", "n_rows"]).astype({"loaded_at": "int64", "n_rows": "int64"})

    def close(self) -> None:
        pass


def watch_loads(
    spark: SparkSession, audits: str, commits: str, store_root: str, until: dt.datetime | None = None, within: dt.timedelta = dt.timedelta(days=2), files: int | None = None
) -> None:
    """Take in what has arrived in both streams; with ``until``, then let the watch reach that time.

    Alerts for loads with an earlier deadline go to ``alerts`` under
    ``store_root``, each once.  A later call goes on from there.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKS)
    ticks, part = f"{store_root}/ticks", _micros(within) // PARTS
    if not _Fs(spark, ticks).exists(ticks):
        spark.createDataFrame([], "until timestamp").write.parquet(ticks)

    def start(limit: int | None) -> None:
        data = F.timestamp_seconds(F.lit(_DAY.total_seconds())).alias("clock")
        load = source_stream(session, audits, limit).select("table_name", F.lit("load").alias("kind"), _micros_of("date_created").alias("time"), data)
        load = load.withColumn("part", F.expr(f"time div {part}"))
        commit = source_stream(session, commits, limit).select("table_name", F.lit("commit").alias("kind"), _micros_of("date_created").alias("time"), data)
        commit = commit.withColumn("part", F.explode(F.expr(f"sequence((time - {_micros(within)}) div {part}, time div {part})")))
        clock = session.readStream.schema("until timestamp").parquet(ticks)
        clock = clock.select(F.lit("").alias("table_name"), F.lit("tick").alias("kind"), F.lit(0).cast("bigint").alias("time"), F.col("until").alias("clock"), F.lit(0).cast("bigint").alias("part"))
        events = load.unionByName(commit).unionByName(clock).withWatermark("clock", "1 day")
        found = events.groupBy("table_name", "part").transformWithStateInPandas(UncommittedLoads(_micros(within)), ALERT, "Append", "EventTime")
        run(found.writeStream.format("parquet").option("path", f"{store_root}/alerts").option("checkpointLocation", f"{store_root}/_checkpoints/alerts").outputMode("append"))

    start(files)
    if until is not None:
        reached = _micros(until + _DAY) // 1000 - 1
        spark.range(1).select(F.timestamp_millis(F.lit(reached)).alias("until")).write.mode("append").parquet(ticks)
        start(files)


def alerts(spark: SparkSession, store_root: str, within: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """All alerts so far: ``table_name``, ``loaded_at``, ``deadline`` and the load's rows."""
    loaded = F.timestamp_add("MICROSECOND", F.col("loaded_at"), F.lit(_EPOCH).cast("timestamp_ntz"))
    found = spark.read.schema(ALERT).parquet(f"{store_root}/alerts").withColumn("loaded_at", loaded)
    return found.select("table_name", "loaded_at", (F.col("loaded_at") + F.lit(within)).alias("deadline"), "n_rows")


def stream_uncommitted_loads(spark: SparkSession, root: str, store_root: str | None = None, clock: dt.datetime = CLOCK) -> DataFrame:
    """Loads of the audit log without a commit in the watermark history within two days, as of ``clock``."""
    base, wh = store_root or work_root(spark), Warehouse(spark, root)
    watch_loads(spark, wh.path("auditlog"), wh.path("sync_log"), base, until=clock)
    return alerts(spark, base)
