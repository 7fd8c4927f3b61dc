"""Versioned Parquet tables, append and upsert loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.sources.sinks import DuplicateKeyError, append_load, merge_load
from tidemark.sources.tables import ParquetTable, key_range_bucket

D = dt.datetime
DEST = "k bigint, a string, b bigint, loaded timestamp_ntz"


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_versions_and_append(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/t")
    assert not t.exists()
    t.replace(spark.createDataFrame([(1, "x", 1, D(2024, 1, 1))], DEST))
    assert t.version() == 1
    t.append(spark.createDataFrame([(2, "y", 2, D(2024, 1, 1))], DEST), single_file=True)
    assert t.version() == 1 and t.read().count() == 2
    t.replace(t.read().where("k = 2"))
    assert t.version() == 2 and _rows(t.read(), ["k"]) == [(2,)]


def test_append_by_name_keeps_repeats(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/t")
    t.replace(spark.createDataFrame([(1, "x", 1, D(2024, 1, 1))], DEST))
    changes = spark.createDataFrame([("x", 1), ("z", 3)], "a string, k bigint")
    n = append_load(changes, t, {"loaded": F.lit(D(2025, 1, 1)).cast("timestamp_ntz")})
    assert n == 2
    assert _rows(t.read(), ["k", "a", "b"]) == sorted([(1, "x", None), (1, "x", 1), (3, "z", None)], key=repr)


def test_merge_overwrites_inserts_and_keeps(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/t")
    t.replace(
        spark.createDataFrame(
            [(1, "old", 1, D(2024, 1, 1)), (1, "older", 0, D(2023, 1, 1)), (2, "keep", 2, D(2024, 1, 1))], DEST
        )
    )
    changes = spark.createDataFrame([(1, None, 9), (3, "new", 3)], "k bigint, a string, b bigint")
    n = merge_load(changes, t, "k", {"loaded": F.lit(D(2025, 1, 1)).cast("timestamp_ntz")})
    assert n == 2
    assert _rows(t.read()) == sorted(
        [
            (1, None, 9, D(2023, 1, 1)),
            (1, None, 9, D(2024, 1, 1)),
            (2, "keep", 2, D(2024, 1, 1)),
            (3, "new", 3, D(2025, 1, 1)),
        ],
        key=repr,
    )


def test_merge_refuses_repeated_keys(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/t")
    t.replace(spark.createDataFrame([(1, "x", 1, D(2024, 1, 1))], DEST))
    with pytest.raises(DuplicateKeyError):
        merge_load(spark.createDataFrame([(5, "a"), (5, "b")], "k bigint, a string"), t, "k")
    assert t.version() == 1


def test_unknown_change_column_is_an_error(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/t")
    t.replace(spark.createDataFrame([(1, "x", 1, D(2024, 1, 1))], DEST))
    with pytest.raises(ValueError):
        append_load(spark.createDataFrame([(1, 2)], "k bigint, zz bigint"), t)


def test_failed_write_attempt_does_not_block_the_next(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/t")
    t.replace(spark.createDataFrame([(1, "x", 1, D(2024, 1, 1))], DEST))
    bad = spark.createDataFrame([(1, "x")], "k bigint, a string").select(
        "k", F.raise_error(F.lit("write stopped")).cast("string").alias("a"), F.lit(1).cast("bigint").alias("b"),
        F.lit(None).cast("timestamp_ntz").alias("loaded"),
    )
    with pytest.raises(Exception):
        t.replace(bad)
    assert t.version() == 1 and t.read().count() == 1
    t.replace(spark.createDataFrame([(2, "y", 2, D(2024, 1, 1))], DEST))
    assert t.version() == 2 and _rows(t.read(), ["k"]) == [(2,)]


def test_merge_statement():
    from tidemark.sources.sinks import merge_statement

    assert merge_statement("dw.p", "dw.p_merge", "k", ["k", "a"]) == (
        "MERGE INTO dw.p t USING dw.p_merge s ON (t.k = s.k) WHEN MATCHED THEN UPDATE SET a = s.a "
        "WHEN NOT MATCHED THEN INSERT (k, a) VALUES (s.k, s.a)"
    )
    assert "UPDATE" not in merge_statement("t", "s", "k", ["k"])


def test_bucketed_merge_rewrites_only_touched_buckets(spark, tmp_store):
    bucket = F.floor(F.col("k") / F.lit(10))
    t = ParquetTable(spark, f"{tmp_store}/b", bucket)
    t.replace(spark.createDataFrame([(1, "a", 1, D(2024, 1, 1)), (15, "b", 1, D(2024, 1, 1)), (25, "c", 1, D(2024, 1, 1))], DEST))
    before = dict(t._manifest(t.version()))
    changes = spark.createDataFrame([(15, "B"), (17, "new")], "k bigint, a string")
    n = merge_load(changes, t, "k", {"loaded": F.lit(D(2025, 1, 1)).cast("timestamp_ntz")})
    after = dict(t._manifest(t.version()))
    assert n == 2
    assert after["0"] == before["0"] and after["2"] == before["2"] and after["1"] != before["1"]
    assert _rows(t.read()) == sorted(
        [(1, "a", 1, D(2024, 1, 1)), (15, "B", 1, D(2024, 1, 1)), (17, "new", None, D(2025, 1, 1)), (25, "c", 1, D(2024, 1, 1))],
        key=repr,
    )
    assert _rows(t.read({"1"}), ["k"]) == [(15,), (17,)]


def test_bucketed_table_from_unbucketed_version(spark, tmp_store):
    plain = ParquetTable(spark, f"{tmp_store}/p")
    plain.replace(spark.createDataFrame([(1, "a", 1, D(2024, 1, 1)), (25, "c", 1, D(2024, 1, 1))], DEST))
    t = ParquetTable(spark, f"{tmp_store}/p", F.floor(F.col("k") / F.lit(10)))
    merge_load(spark.createDataFrame([(2, "x")], "k bigint, a string"), t, "k")
    assert _rows(t.read(), ["k", "a"]) == [(1, "a"), (2, "x"), (25, "c")]
    t.append(spark.createDataFrame([(40, "z", 1, D(2024, 1, 1))], DEST))
    assert _rows(t.read(), ["k"]) == [(1,), (2,), (25,), (40,)]


def test_empty_bucketed_table_keeps_its_schema(spark, tmp_store):
    t = ParquetTable(spark, f"{tmp_store}/e", F.floor(F.col("k") / F.lit(10)))
    t.replace(spark.createDataFrame([], DEST))
    assert t.read().count() == 0 and t.read().columns == ["k", "a", "b", "loaded"]


def test_key_range_bucket_is_exact_for_large_keys(spark):
    big = 2**62 + 1
    rows = spark.createDataFrame([(big,), (big - 2,), (9,), (10,), (-1,)], "k bigint")
    got = [r[0] for r in rows.select(key_range_bucket("k", 10)).collect()]
    assert got == [big // 10, (big - 2) // 10, 0, 1, 0]


def test_bucketed_write_makes_few_files_per_bucket(spark, tmp_store):
    import os

    t = ParquetTable(spark, f"{tmp_store}/f", key_range_bucket("k", 100))
    rows = spark.range(0, 400, numPartitions=8).selectExpr("id as k", "cast(id as string) as a", "id as b", "timestamp_ntz'2024-01-01' as loaded")
    t.replace(rows.repartition(8, "a"))
    for bucket, folder in t._manifest(t.version()):
        if bucket:
            files = [n for n in os.listdir(f"{tmp_store}/f/{folder}") if n.endswith(".parquet")]
            assert 1 <= len(files) <= 2, (bucket, files)
    assert t.read().count() == 400


def test_appending_to_a_bucketed_table_keeps_rows_from_before_it_had_buckets(spark, tmp_path):
    from tidemark.sources.tables import ParquetTable, key_range_bucket

    path = str(tmp_path / "t")
    ParquetTable(spark, path).replace(spark.range(10))
    table = ParquetTable(spark, path, key_range_bucket("id", 4))
    table.append(spark.range(10, 12))
    table.append(spark.range(12, 13))
    assert sorted(r.id for r in table.read().collect()) == list(range(13))


def test_a_small_change_set_is_broadcast(spark, tmp_path):
    from tidemark.sources.sinks import merged_rows

    spark.range(5000).selectExpr("id", "id * 2 as v").write.parquet(f"{tmp_path}/d")
    spark.range(3).selectExpr("id", "0L as v").write.parquet(f"{tmp_path}/c")
    merged = merged_rows(spark.read.parquet(f"{tmp_path}/d"), spark.read.parquet(f"{tmp_path}/c"), "id")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_jdbc_adapters_ask_the_database(spark, monkeypatch):
    from tidemark.sources import sinks

    saved, ran = [], []

    class Writer:
        def save(self):
            saved.append(True)

    monkeypatch.setattr(sinks.JdbcDestination, "_writer", lambda self, df, table, mode: (saved.append((table, df.columns, mode)), Writer())[1])
    monkeypatch.setattr(sinks.JdbcDestination, "execute", lambda self, spark, *sql: ran.extend(sql))
    dest = sinks.JdbcDestination("jdbc:none:", "dw.person")
    from pyspark.sql import functions as F

    assert sinks.merge_load(spark.range(4), dest, "id", {"loaded": F.lit(1)}) == 4
    staging, columns, _ = saved[0]
    assert staging.startswith("dw.person_merge_") and columns == ["id", "loaded"]
    assert ran[0].startswith(f"MERGE INTO dw.person t USING {staging}") and "UPDATE" not in ran[0]
    assert ran[1] == f"DROP TABLE {staging}"


def test_a_failed_staging_reports_its_own_error(spark, monkeypatch):
    import pytest

    from tidemark.sources import sinks

    class Writer:
        def save(self):
            raise RuntimeError("disk full")

    def execute(self, spark, *sql):
        raise RuntimeError("no such table")

    monkeypatch.setattr(sinks.JdbcDestination, "_writer", lambda self, df, table, mode: Writer())
    monkeypatch.setattr(sinks.JdbcDestination, "execute", execute)
    with pytest.raises(RuntimeError, match="disk full"):
        sinks.JdbcDestination("jdbc:none:", "dw.person").merge(spark, spark.range(4), "id")
