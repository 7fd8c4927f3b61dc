"""Watermark history: latest values, ties, lookback."""

import datetime as dt

from tidemark.operators import marks

D = dt.datetime
SCHEMA = "table_name string, name string, value bigint, date_created timestamp_ntz, run_id bigint"


def test_latest_not_largest_and_tie_on_run_id(spark):
    # Made-up history: a sweep cursor falls on restart; two runs share one second.
    log = spark.createDataFrame(
        [
            ("t", "sweep", 30, D(2024, 1, 1), 1),
            ("t", "sweep", 3, D(2024, 1, 2), 2),
            ("t", "key", 9, D(2024, 1, 3), 3),
            ("t", "key", 10, D(2024, 1, 3), 4),
            ("t", "key", 10, D(2024, 1, 3), 4),
            ("u", "key", 1, D(2023, 1, 1), 1),
        ],
        SCHEMA,
    )
    got = {(r.table_name, r.name): r.value for r in marks.latest_watermarks(log).collect()}
    assert got == {("t", "sweep"): 3, ("t", "key"): 10, ("u", "key"): 1}
    since = {(r.table_name, r.name) for r in marks.latest_watermarks(log, ["t"], D(2024, 1, 1)).collect()}
    assert since == {("t", "sweep"), ("t", "key")}
    current = marks.watermark_current(log).collect()
    assert len(current) == 3
    last = {r.table_name: r.last_sync for r in marks.last_sync_per_table(log).collect()}
    assert last == {"t": D(2024, 1, 3), "u": D(2023, 1, 1)}


def test_high_water_marks_empty_table(spark):
    empty = spark.createDataFrame([], "k bigint, v bigint")
    row = marks.high_water_marks(empty, "k", "v").first()
    assert row.max_key is None and row.max_version is None


def _window_previous(rows, keys, order, col):
    """Direct rule: sort each group by ``order`` (None first) and pair each row with the one before."""
    from itertools import groupby

    def nkey(v):
        return (v is not None, v if v is not None else 0)

    srt = sorted(rows, key=lambda r: tuple(nkey(r[c]) for c in (*keys, *order)))
    out = []
    for _, grp in groupby(srt, key=lambda r: tuple(r[k] for k in keys)):
        prev = None
        for i, r in enumerate(grp):
            out.append((tuple(r[c] for c in (*keys, *order)), prev if i else None, i > 0))
            prev = r[col]
    return sorted(out, key=repr)


def test_with_previous_spreads_a_hot_group_and_matches_the_direct_rule(spark):
    import random

    from tidemark.operators.compact import with_previous

    rng = random.Random(7)
    rows = [{"g": 1, "t": i, "v": rng.choice([None, 1, 2, 3])} for i in range(3000)]
    rows += [{"g": g, "t": rng.choice([None, 5, 6]) if g in (4, None) else g * 10 + j, "v": j} for g in (2, 3, 4, None) for j in range(4)]
    # unique order within each group, so the predecessor is well defined
    seen, uniq = set(), []
    for r in rows:
        if (r["g"], r["t"]) not in seen:
            seen.add((r["g"], r["t"]))
            uniq.append(r)
    df = spark.createDataFrame([(r["g"], r["t"], r["v"]) for r in uniq], "g bigint, t bigint, v bigint").repartition(5)
    # Keep all eight sorted partitions, so the hot group spans partition boundaries.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_previous(df, ["g"], ["t"], ["v"])
        got = [((r.g, r.t), r.previous_v, r._has_previous) for r in out.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = _window_previous(uniq, ["g"], ["t"], "v")
    assert sorted(got, key=repr) == want
    assert out.count() == len(uniq)


def test_value_drops_and_repeats_with_a_hot_key(spark):
    from tidemark.operators.compact import repeats_of_previous, value_drops

    rows = [(1, i, i % 3) for i in range(2000)] + [(2, 0, 5), (2, 1, 4), (None, 0, 1), (None, 1, 0)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    drops = {(r.k, r.t) for r in value_drops(df, ["k"], ["t"], "v").collect()}
    assert drops == {(1, i) for i in range(2000) if i % 3 == 0 and i > 0} | {(2, 1), (None, 1)}
    reps = [(1, 0, "a"), (1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (2, 0, None), (2, 1, None)]
    rdf = spark.createDataFrame(reps, "k bigint, t bigint, a string")
    got = sorted(((r.k, r.t, r.previous_t) for r in repeats_of_previous(rdf, "k", ["t"], ["a"], ["t"]).collect()), key=repr)
    assert got == [(1, 1, 0), (1, 1, 1), (2, 1, 0)]
