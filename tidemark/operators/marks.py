"""High-water marks and watermark (cursor) tables.

The watermark history is an append-only table of ``(table_name, name, value,
date_created, run_id)`` rows, one per cursor per committed run.  The current
value of a cursor is the most recently written one (latest ``date_created``,
then the higher ``run_id``), which is not always the largest: a sweep cursor
falls when its sweep restarts.  Everything here is a grouped aggregate whose
partial stage runs map-side, so a table with many runs never concentrates in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz

LOG_COLUMNS = ("table_name", "name", "value", "date_created", "run_id")


def high_water_marks(df: DataFrame, key: str, version: str | None = None) -> DataFrame:
    """One row: ``max_key`` and, for a numeric update column, ``max_version``.

    Both are NULL on an empty table; NULLs are ignored by the maxima.
    """
    cols = [F.max(key).alias("max_key")]
    if version is not None:
        cols.append(F.max(version).alias("max_version"))
    else:
        cols.append(F.lit(None).cast("bigint").alias("max_version"))
    return df.agg(*cols)


def key_bounds(df: DataFrame, key: str, version: str | None = None) -> dict:
    """``min_key``, ``max_key`` and ``max_version`` of a table, read once on the driver."""
    cols = [F.min(key).alias("min_key"), F.max(key).alias("max_key")]
    if version is not None:
        cols.append(F.max(version).alias("max_version"))
    row = df.agg(*cols).first()
    out = row.asDict()
    out.setdefault("max_version", None)
    return out


def custom_key_query(spark: SparkSession, sql: str, key: str, args: dict | None = None) -> DataFrame:
    """Run a user's key query, which replaces the generated maxima.

    Its first row must have a column named after the key; a result without
    one is rejected before any extraction uses it.
    """
    df = spark.sql(sql, args=args or None)
    if key not in df.columns:
        raise ValueError(f"key query result has no column named {key!r}: {df.columns}")
    return df.limit(1)


def _filter_log(log: DataFrame, tables: Sequence[str] | None, since) -> DataFrame:
    if tables is not None:
        log = log.where(F.col("table_name").isin(list(tables)))
    if since is not None:
        log = log.where(F.col("date_created") > ntz(since))
    return log


def _latest_struct():
    # Latest by time, then run; among exact ties the larger value, so the
    # choice is deterministic.
    return F.struct("date_created", "run_id", "value")


def latest_watermarks(log: DataFrame, tables: Sequence[str] | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Most recently written value per ``(table_name, name)``, optionally for
    chosen tables and after a lookback start ``since`` (exclusive)."""
    return (
        _filter_log(log, tables, since)
        .groupBy("table_name", "name")
        .agg(F.max_by("value", _latest_struct()).alias("value"))
    )


def watermark_current(log: DataFrame) -> DataFrame:
    """The whole latest row per ``(table_name, name)``, with no lookback."""
    return (
        log.groupBy("table_name", "name")
        .agg(F.max_by(F.struct(*LOG_COLUMNS[2:]), _latest_struct()).alias("r"))
        .select("table_name", "name", "r.value", "r.date_created", "r.run_id")
    )


def last_sync_per_table(log: DataFrame, tables: Sequence[str] | None = None, since: dt.datetime | None = None) -> DataFrame:
    """``max(date_created)`` per table within the optional lookback."""
    return (
        _filter_log(log, tables, since)
        .groupBy("table_name")
        .agg(F.max("date_created").alias("last_sync"))
    )


def stored_cursors(log: DataFrame, table: str) -> dict[str, int]:
    """Current cursors of one table as a dict; a table has a handful of cursors."""
    rows = latest_watermarks(log, [table]).collect()
    return {r["name"]: r["value"] for r in rows}


def marks_frame(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), "table_name string, name string, value bigint")


def log_rows(marks: DataFrame, run_id: int, clock: dt.datetime) -> DataFrame:
    """Cursor rows stamped with the run clock and run id, in log column order."""
    return marks.select(
        "table_name",
        "name",
        F.col("value").cast("bigint"),
        ntz(clock).alias("date_created"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def watermark_log(log_table, marks: DataFrame, run_id: int, run_ts: dt.datetime) -> None:
    """Append one table's next cursors to the history in a single-file write.

    ``marks`` holds ``(table_name, name, value)`` rows of one table; they are
    stamped with the run clock and run id and become visible together.
    """
    log_table.append(log_rows(marks, run_id, run_ts), single_file=True)
