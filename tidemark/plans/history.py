"""Jobs over what earlier syncs left behind: versions, audits and cursor histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import marks
from tidemark.operators.compact import exact_dedup, with_previous
from tidemark.operators.intervals import as_of_join, keys_up_to, overlapping
from tidemark.plans import sync
from tidemark.plans.runs import CLOCK
from tidemark.sources.tables import ParquetTable
from tidemark.sources.warehouse import Warehouse
from tidemark.spec import load_config

DESTINATIONS = {
    "db1.person": ("dw_person", "person_id"),
    "db1.person_name": ("person_name_landing", "person_name_id"),
    "db2.invoice": ("invoice_landing", "invoice_id"),
}
INVOICE_COLUMNS = (
    "invoice_id", "customer_id", "payer_id", "amount", "currency", "status", "invoice_date", "date_created", "date_modified", "memo",
)


def invoice_validity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each landed invoice with the time it was valid.

    Rows that only repeat the version before them are dropped, so replaying a
    load changes nothing.  An invoice has few landed rows, which are compared
    in one task; rows that tie on run and load time are ordered by their values.
    """
    rows = exact_dedup(Warehouse(spark, root).table("invoice_landing"))
    order = ["run_id", "loaded_at", *INVOICE_COLUMNS]
    own = Window.partitionBy("invoice_id").orderBy(*order)
    values = F.struct(*INVOICE_COLUMNS)
    versions = rows.withColumn("_before", F.lag(values).over(own)).where(~F.col("_before").eqNullSafe(values))
    later = F.lead("loaded_at").over(own)
    return versions.select(
        *INVOICE_COLUMNS, F.row_number().over(own).alias("version_no"), F.col("loaded_at").alias("valid_from"),
        later.alias("valid_to"), F.lead("run_id").over(own).isNull().alias("is_current"),
    )


def audit_destination_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys that were audited but aren't in the destination, and keys there that were never audited.

    Both sides are reduced to one row per key before they meet.
    """
    wh = Warehouse(spark, root)
    known = F.lit(False)
    present = None
    for table, (name, key) in DESTINATIONS.items():
        known = known | ((F.col("table_name") == table) & (F.col("col_name") == key))
        keys = wh.table(name).select(F.lit(table).alias("table_name"), F.col(key).alias("key_value")).distinct()
        present = keys if present is None else present.unionByName(keys)
    audits = wh.table("auditlog").where(known).groupBy("table_name", F.col("value").alias("key_value")).agg(
        F.count("*").alias("n_audits"), F.max("date_created").alias("last_audited")
    )
    both = audits.join(present.withColumn("_there", F.lit(True)), ["table_name", "key_value"], "full_outer")
    return both.where(F.col("n_audits").isNull() | F.col("_there").isNull()).select(
        "table_name", "key_value", F.when(F.col("_there").isNull(), "not_delivered").otherwise("not_audited").alias("problem"),
        F.coalesce("n_audits", F.lit(0)).alias("n_audits"), "last_audited",
    )


def _edge_cursors(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, list]:
    """``(relation_name, child, table_name, name)`` of every enabled relation's cursor, and the child specs."""
    config = load_config(wh.table("table_defs"), wh.table("relations"))
    edges = [(r.relation_name, r.target_table, r.parent_table, r.edge_name(config.table(r.target_table))) for r in config.relations if r.enabled]
    frame = spark.createDataFrame(edges, "relation_name string, child string, table_name string, name string")
    return frame, [config.table(name) for name in sorted({e[1] for e in edges})]


def edge_cursor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Child rows that a capped run of a relation skipped: it committed a bound beyond what it read.

    A run reads at most its cap past the cursor before it.  The rows of a
    skipped range are the difference of running totals at its ends, so a long
    range costs no more than a short one.
    """
    wh = Warehouse(spark, root)
    edges, children = _edge_cursors(spark, wh)
    log = exact_dedup(wh.table("sync_log")).join(F.broadcast(edges), ["table_name", "name"])
    paired = with_previous(log, ["relation_name"], ["date_created", "run_id"], ["value"])
    gaps = paired.select(
        "relation_name", "child", "run_id", F.col("date_created").alias("committed_at"),
        (F.col("previous_value") + F.col("max_record_pull")).alias("gap_lo"), F.col("value").alias("gap_hi"),
    ).where("gap_hi > gap_lo")
    keys = None
    for spec in children:
        own = wh.table(spec.table_name).select(F.lit(spec.table_name).alias("child"), F.col(spec.pk).alias("key"))
        keys = own if keys is None else keys.unionByName(own)
    if keys is None:
        return gaps.drop("child").withColumn("skipped_rows", F.lit(0).cast("bigint"))
    gaps = gaps.checkpoint()
    ends = [gaps.select("child", F.col(end).alias("bound")) for end in ("gap_lo", "gap_hi")]
    counts = keys_up_to(ends[0].unionByName(ends[1]), keys, "child").checkpoint()
    for end in ("gap_lo", "gap_hi"):
        gaps = gaps.join(counts.select("child", F.col("bound").alias(end), F.col("n_keys").alias(f"_{end}")), ["child", end])
    found = gaps.withColumn("skipped_rows", F.col("_gap_hi") - F.col("_gap_lo")).where("skipped_rows > 0")
    return found.select("relation_name", "run_id", "committed_at", "gap_lo", "gap_hi", "skipped_rows")


def child_load_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each run that read a child table, the parent runs that picked up its rows, and how many.

    A run read the keys after the value committed before it, up to its own and
    to its cap.  Ranges of parent and child runs are joined where they overlap;
    the child rows in each overlap follow from running totals at its ends.
    """
    wh = Warehouse(spark, root)
    edges, children = _edge_cursors(spark, wh)
    own = spark.createDataFrame([(s.table_name, s.pk) for s in children], "child string, pk string")
    log = wh.table("sync_log").select("table_name", "name", "value", "date_created", "run_id", "max_record_pull")
    runs = with_previous(exact_dedup(log), ["table_name", "name"], ["date_created", "run_id"], ["value"])
    before, cap = F.col("previous_value"), F.col("max_record_pull")
    ranges = runs.select(
        "table_name", "name", "run_id", F.coalesce(before, F.lit(-(1 << 60))).alias("lo"),
        F.when(before.isNull() | cap.isNull(), F.col("value")).otherwise(F.least("value", before + cap)).alias("hi"),
    ).checkpoint()
    parents = ranges.join(F.broadcast(edges), ["table_name", "name"]).select("relation_name", "child", F.col("run_id").alias("parent_run_id"), "lo", "hi")
    loads = ranges.join(F.broadcast(own), (F.col("table_name") == F.col("child")) & (F.col("name") == F.col("pk"))).select(
        "child", F.col("run_id").alias("child_run_id"), "lo", "hi"
    )
    shared = overlapping(parents, loads, "child").checkpoint()
    keys = None
    for spec in children:
        found = wh.table(spec.table_name).select(F.lit(spec.table_name).alias("child"), F.col(spec.pk).alias("key"))
        keys = found if keys is None else keys.unionByName(found)
    if keys is None:
        return shared.select("relation_name", "parent_run_id", "child_run_id", F.lit(0).cast("bigint").alias("n_child_rows")).where("false")
    ends = shared.select("child", F.explode(F.array("lo", "hi")).alias("bound"))
    counts = keys_up_to(ends, keys, "child").checkpoint()
    for end in ("lo", "hi"):
        shared = shared.join(counts.select("child", F.col("bound").alias(end), F.col("n_keys").alias(f"n_{end}")), ["child", end])
    rows = shared.groupBy("relation_name", "parent_run_id", "child_run_id").agg(F.sum(F.col("n_hi") - F.col("n_lo")).alias("n_child_rows"))
    return rows.where("n_child_rows > 0")


def audited_versions(spark: SparkSession, root: str) -> DataFrame:
    """For each audited invoice load, the version that the landing table held at that moment."""
    wh = Warehouse(spark, root)
    audits = wh.table("auditlog").where("table_name = 'db2.invoice' and col_name = 'invoice_id'")
    audits = audits.select(F.col("id").alias("audit_id"), F.col("value").alias("invoice_id"), F.col("date_created").alias("audited_at"))
    landed = wh.table("invoice_landing").withColumn("landed_at", F.col("loaded_at"))
    found = as_of_join(audits, landed, "invoice_id", "audited_at", "loaded_at", ["run_id", "landed_at", "amount", "status"])
    return found.withColumnRenamed("landed_at", "loaded_at").select("audit_id", "invoice_id", "audited_at", "run_id", "loaded_at", "amount", "status")


def takeover_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Cursors to start from after an earlier sync: its latest ones, set back to before any skipped child row."""
    wh = Warehouse(spark, root)
    edges, _ = _edge_cursors(spark, wh)
    latest = marks.latest_watermarks(wh.table("sync_log")).withColumnRenamed("value", "latest_value")
    lowest = edge_cursor_gaps(spark, root).join(edges, "relation_name").groupBy("table_name", "name").agg(F.min("gap_lo").alias("lowest"))
    return latest.join(lowest, ["table_name", "name"], "left").select(
        "table_name", "name", "latest_value", F.least("latest_value", "lowest").alias("start_value")
    )


def take_over(spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Append the starting cursors to the store's ``keylog``, one commit per table; returns them."""
    keylog = ParquetTable(spark, f"{store_root.rstrip('/')}/keylog")
    found = takeover_cursors(spark, root).checkpoint()
    run_id = sync.next_run_id(keylog)
    for row in found.select("table_name").distinct().orderBy("table_name").collect():
        own = found.where(F.col("table_name") == row.table_name).select("table_name", "name", F.col("start_value").alias("value"))
        marks.watermark_log(keylog, own, run_id, clock)
    return found
