"""Key sets, range joins and as-of joins against plain loops over small random tables."""

import datetime as dt
import random

from tidemark.operators.intervals import as_of_join, keys_up_to, overlapping
from tidemark.operators.keysets import deleted_keys, differing_ranges, key_set, keys_only_in, merged


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "id long")


def test_sets_of_keys(spark):
    draw = random.Random(1)
    first = [draw.randrange(-500, 500) for _ in range(600)] + [None, 2**62, 2**62, -(2**62)]
    second = [draw.randrange(-500, 500) for _ in range(300)] + [None]
    stored = key_set(_keys(spark, second[:150]), "id").unionByName(key_set(_keys(spark, second[150:]), "id"))
    got = keys_only_in(key_set(_keys(spark, first), "id"), merged(stored), "id")
    assert sorted(r.id for r in got.collect()) == sorted(set(first) - set(second) - {None})


def test_deletions_are_found_in_the_ranges_that_differ(spark):
    source = [k for k in range(0, 200_000, 3) if k not in (30, 90_000, 90_003)]
    kept = [k for k in range(0, 200_000, 3) if k != 150_000] + [600]
    ranges = differing_ranges(_keys(spark, kept), _keys(spark, source), "id", (14, 8))
    assert sorted(r.range for r in ranges.collect()) == sorted({30 >> 8, 600 >> 8, 90_000 >> 8, 150_000 >> 8})
    assert sorted(r.id for r in deleted_keys(_keys(spark, kept), _keys(spark, source), "id", (14, 8)).collect()) == [30, 90_000, 90_003]
    assert deleted_keys(_keys(spark, source), _keys(spark, source), "id").count() == 0


def test_agreeing_ranges_are_not_read(spark, tmp_path):
    _keys(spark, range(100_000)).repartitionByRange(10, "id").write.parquet(f"{tmp_path}/kept")
    kept = spark.read.parquet(f"{tmp_path}/kept")
    found = deleted_keys(kept, kept.where("id <> 70007"), "id", (14, 8))
    assert [r.id for r in found.collect()] == [70007]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,69888)" in plan and "LessThanOrEqual(id,70143)" in plan


def test_overlapping_ranges(spark):
    draw = random.Random(2)

    def ranges(n):
        made = [(draw.choice("xy"), draw.randrange(-300, 5000)) for _ in range(n)]
        return [(g, i, lo, lo + draw.choice([-1, 0, 1, 5, 70, 900, 60_000])) for i, (g, lo) in enumerate(made)] + [("x", n, -(1 << 60), draw.randrange(3000))]

    a, b = ranges(120), ranges(90)
    got = overlapping(spark.createDataFrame(a, "g string, a int, lo long, hi long"), spark.createDataFrame(b, "g string, b int, lo long, hi long"), "g")
    want = [(g, i, j, max(lo, lo2), min(hi, hi2)) for g, i, lo, hi in a for h, j, lo2, hi2 in b if g == h and max(lo, lo2) < min(hi, hi2) and lo < hi and lo2 < hi2]
    assert sorted((r.g, r.a, r.b, r.lo, r.hi) for r in got.collect()) == sorted(want)


def test_keys_up_to_a_bound(spark):
    draw = random.Random(3)
    keys = [(draw.choice("xy"), draw.randrange(-10, 400_000)) for _ in range(2000)] + [("x", None)]
    bounds = [(draw.choice("xyz"), draw.randrange(-100, 500_000)) for _ in range(60)] + [("x", -(1 << 60))]
    got = keys_up_to(spark.createDataFrame(bounds, "g string, bound long"), spark.createDataFrame(keys, "g string, key long"), "g")
    assert {(r.g, r.bound): r.n_keys for r in got.collect()} == {(g, b): sum(h == g and k is not None and k <= b for h, k in keys) for g, b in bounds}


def test_as_of_join(spark):
    draw = random.Random(4)

    def moment():
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * draw.randrange(40))

    rows = [(i, draw.choice([1, 1, 1, 2, 3, None]), draw.choice([moment(), moment(), None])) for i in range(200)]
    versions = [(draw.choice([1, 1, 2, None]), moment(), draw.choice([None, 1, 2, 3]), draw.choice("ab")) for _ in range(80)]
    versions += versions[:5]
    got = as_of_join(
        spark.createDataFrame(rows, "id int, k int, at timestamp_ntz"), spark.createDataFrame(versions, "k int, since timestamp_ntz, v int, w string"), "k", "at", "since", ["v", "w"]
    )
    want = []
    for i, k, at in rows:
        held = [(since, v is not None, v or 0, w, v) for key, since, v, w in versions if at and key == k and k is not None and since <= at]
        want.append((i, k, at, max(held)[4] if held else None, max(held)[3] if held else None))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
