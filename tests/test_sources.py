"""Source tables: warehouse reads, footer statistics and table versions."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.sources.footers import column_extremes
from tidemark.sources.tables import ParquetTable
from tidemark.sources.warehouse import Warehouse

D = dt.datetime


def test_warehouse_sees_files_added_after_first_read(spark, tmp_path):
    root = str(tmp_path / "wh")
    spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string").write.parquet(f"{root}/t")
    wh = Warehouse(spark, root)
    assert wh.table("db.t").count() == 2
    spark.createDataFrame([(3, "c")], "k bigint, v string").write.mode("append").parquet(f"{root}/t")
    assert sorted(r.k for r in wh.table("db.t").collect()) == [1, 2, 3]
    assert wh.key_bounds("db.t", "k") == {"min_key": 1, "max_key": 3, "max_version": None}


def test_footer_bounds_match_a_scan_and_leave_the_session_alone(spark, tmp_path):
    path = str(tmp_path / "n")
    rows = [(None, 5), (7, None), (-3, 2), (12, 9)]
    spark.createDataFrame(rows, "k bigint, v int").repartition(3).write.parquet(path)
    df = spark.read.parquet(path)
    before = spark.conf.get("spark.sql.parquet.aggregatePushdown")
    got = column_extremes(spark, path, df, mins=("k",), maxes=("k", "v"))
    again = column_extremes(spark, path, df, mins=("k",), maxes=("k", "v"))
    want = df.agg(F.min("k").alias("min_k"), F.max("k").alias("max_k"), F.max("v").alias("max_v")).first().asDict()
    assert got == again == want == {"min_k": -3, "max_k": 12, "max_v": 9}
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == before


def test_footer_bounds_of_an_empty_table_are_null(spark, tmp_path):
    path = str(tmp_path / "e")
    spark.createDataFrame([], "k bigint").write.parquet(path)
    got = column_extremes(spark, path, spark.read.parquet(path), mins=("k",), maxes=("k",))
    assert got == {"min_k": None, "max_k": None}


def test_new_version_is_read_with_its_own_schema(spark, tmp_path):
    t = ParquetTable(spark, str(tmp_path / "v"))
    t.replace(spark.createDataFrame([(1, "a")], "k bigint, a string"))
    assert t.read().columns == ["k", "a"]
    t.replace(spark.createDataFrame([(1, "a", D(2024, 1, 1))], "k bigint, a string, at timestamp_ntz"))
    assert t.read().columns == ["k", "a", "at"]
    t.append(spark.createDataFrame([(2, "b", D(2024, 1, 2))], "k bigint, a string, at timestamp_ntz"))
    assert sorted(r.k for r in t.read().collect()) == [1, 2]
