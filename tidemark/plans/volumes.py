"""Load volumes from the audit log: exact totals at every level, and estimates over trailing days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import ParquetTable, work_root
from tidemark.sources.warehouse import Warehouse

#: Estimates of distinct keys are off by about 1 % (one standard error) with sketches of 8 KB.
SKETCH_SIZE = 13


def audit_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and loads per table and for all tables, by day, by month and in all.

    A key counts on each day it was loaded, but in a month only on its first
    day there, and in all only on its first day.  So the log is reduced to one
    row per table and day, whose sums are exact at every level; no row is
    repeated for the levels.
    """
    log = Warehouse(spark, root).table("auditlog").withColumn("day", F.to_date("date_created"))
    before = F.lag("day").over(Window.partitionBy("table_name", "value").orderBy("day"))
    keys = log.groupBy("table_name", "value", "day").agg(F.count("*").alias("n")).withColumn("before", before)
    fresh = F.coalesce(F.trunc("before", "month") < F.trunc("day", "month"), F.lit(True))
    days = keys.groupBy("table_name", "day").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("by_day"), F.count_if(fresh).alias("by_month"), F.count_if(F.col("before").isNull()).alias("in_all")
    )
    loads = log.groupBy("table_name", "date_created").agg(F.first("day").alias("day")).groupBy("table_name", "day").agg(F.count("*").alias("n_loads"))
    days = days.join(loads, ["table_name", "day"]).withColumn("month", F.trunc("day", "month"))
    table, month, day = F.col("table_name"), F.col("month"), F.col("day")
    levels = [[table, month, day], [table, month], [table], [month, day], [month], []]
    n_keys = F.when(F.grouping("day") == 0, F.sum("by_day")).when(F.grouping("month") == 0, F.sum("by_month")).otherwise(F.sum("in_all"))
    totals = days.groupingSets(levels, table, month, day).agg(F.sum("n_rows").alias("n_rows"), n_keys.alias("n_keys"), F.sum("n_loads").alias("n_loads"))
    return totals.where("n_rows > 0").select("table_name", "month", "day", "n_rows", "n_keys", "n_loads")


def summarise_days(spark: SparkSession, root: str, summaries: ParquetTable) -> None:
    """Store a sketch of the keys of each table and day that has none yet, but for the last day, which may grow."""
    log = Warehouse(spark, root).table("auditlog").select("table_name", F.to_date("date_created").alias("day"), "value")
    if summaries.exists():
        known = summaries.read().groupBy("table_name").agg(F.max("day").alias("last"))
        log = log.join(known, "table_name", "left").where("last is null or day >= last").drop("last")
    summaries.append(log.groupBy("table_name", "day").agg(F.hll_sketch_agg("value", F.lit(SKETCH_SIZE)).alias("keys")))


def _union(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def trailing_estimates(summaries: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """``keys_<n>d`` per table and calendar day: distinct keys of the ``n`` days that end there.

    Sketches of 2, 4, 8, ... days are made from two of half the length.  A key
    counts once however often it is merged, so any span is the union of two
    such stretches that overlap.
    """
    daily = summaries.groupBy("table_name", "day").agg(F.hll_union_agg("keys").alias("_1"))
    first = daily.groupBy("table_name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    rows = first.select("table_name", F.explode(F.sequence("first", "last")).alias("day")).join(daily, ["table_name", "day"], "left")
    days = Window.partitionBy("table_name").orderBy("day")
    length = 1
    while 2 * length <= max(spans):
        rows = rows.withColumn(f"_{2 * length}", _union(F.col(f"_{length}"), F.lag(f"_{length}", length).over(days)))
        length *= 2
    estimates = []
    for span in spans:
        length = 1 << span.bit_length() - 1
        rows = rows.withColumn(f"_of_{span}", _union(F.col(f"_{length}"), F.lag(f"_{length}", span - length).over(days)))
        estimates.append(F.coalesce(F.hll_sketch_estimate(f"_of_{span}"), F.lit(0)).cast("bigint").alias(f"keys_{span}d"))
    return rows.select("table_name", "day", *estimates)


def rolling_key_estimates(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Distinct keys loaded per table over the last 7, 30 and 365 days, for every day, from stored daily sketches."""
    summaries = ParquetTable(spark, f"{store_root or work_root(spark)}/daily_keys")
    summarise_days(spark, root, summaries)
    return trailing_estimates(summaries.read(), (7, 30, 365))
