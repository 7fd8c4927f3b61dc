"""The watch for uncommitted loads: files in any order, stops in between, and times told twice."""

import datetime as dt
import random

from tidemark.streaming.watch import alerts, watch_loads

D = dt.datetime


def test_each_load_is_reported_once_whatever_comes_first(spark, tmp_path):
    draw = random.Random(6)
    loads = [(draw.choice("ab"), D(2024, 1, 1) + dt.timedelta(hours=draw.randrange(400))) for _ in range(40)]
    audits = [(t, at) for t, at in set(loads) for _ in range(draw.randrange(1, 5))]
    commits = [(draw.choice("abc"), D(2024, 1, 1) + dt.timedelta(hours=draw.randrange(400))) for _ in range(12)]
    draw.shuffle(audits)
    schema = "table_name string, date_created timestamp_ntz"

    def arrive(name, rows):
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(f"{tmp_path}/{name}")

    def watch(until=None):
        watch_loads(spark, f"{tmp_path}/audits", f"{tmp_path}/commits", str(tmp_path), until, files=1)
        return sorted(tuple(r) for r in alerts(spark, str(tmp_path)).collect()) if until else None

    def late(until):
        two = dt.timedelta(days=2)
        return sorted(
            (t, at, at + two, audits.count((t, at))) for t, at in set(audits)
            if at + two < until and not any(c == t and at <= done <= at + two for c, done in commits)
        )

    arrive("audits", audits[:50])
    arrive("commits", commits[:1])
    watch()
    arrive("commits", commits[1:])
    watch()
    arrive("audits", audits[50:])
    assert watch(D(2024, 1, 9)) == late(D(2024, 1, 9)) != []
    assert watch(D(2024, 3, 1)) == watch(D(2024, 3, 1)) == late(D(2024, 3, 1)) != late(D(2024, 1, 9))
