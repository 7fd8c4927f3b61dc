"""Load and maintenance jobs on destination and state tables.

Destinations and state tables are versioned Parquet tables under
``store_root`` (see ``tidemark.sources.tables.ParquetTable``); source tables
are read from the warehouse ``root``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz
from tidemark.operators import marks
from tidemark.operators.clean import catalog_columns, fit_columns
from tidemark.operators.compact import exact_dedup, latest_per_key
from tidemark.operators.detect import new_rows
from tidemark.plans import detection
from tidemark.sources.sinks import append_load, merge_load
from tidemark.sources.tables import ParquetTable
from tidemark.sources.warehouse import Warehouse

CLOCK = dt.datetime(2025, 1, 1)


def _table(spark: SparkSession, store_root: str, name: str) -> ParquetTable:
    return ParquetTable(spark, f"{store_root.rstrip('/')}/{name}")


def append_invoice_changes(
    spark: SparkSession,
    root: str,
    store_root: str,
    lo: int | None = None,
    hi: int | None = None,
    run_id: int | None = None,
    clock: dt.datetime = CLOCK,
) -> DataFrame:
    """Append invoices with key in ``(lo, hi]`` to ``invoice_landing``, stamped with
    the run id and clock; returns the landing table afterwards.

    Defaults: ``hi = max(invoice_id)``, ``lo = hi - 100000``, run id one above
    the landing table's highest.
    """
    wh = Warehouse(spark, root)
    invoice = wh.table("db2.invoice")
    landing = _table(spark, store_root, "invoice_landing")
    if hi is None:
        hi = wh.key_bounds("db2.invoice", "invoice_id")["max_key"]
    if lo is None and hi is not None:
        lo = hi - 100_000
    if run_id is None:
        run_id = (landing.column_max("run_id") or 0) + 1
    changes = new_rows(invoice, "invoice_id", lo, hi)
    append_load(changes, landing, {"run_id": F.lit(run_id), "loaded_at": ntz(clock)})
    return landing.read()


def person_changes_as_text(spark: SparkSession, root: str) -> DataFrame:
    """The default person change set with text columns repaired and fitted."""
    wh = Warehouse(spark, root)
    cols = catalog_columns(wh.table("source_columns"), "db1.person")
    return fit_columns(detection.change_set(spark, root), {c.column_name: c.byte_width for c in cols if c.byte_width})


def merge_person_changes(spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Upsert the default person change set into ``dw_person``; returns it afterwards.

    Inserted rows get ``dw_loaded_at`` = clock; matched rows keep theirs.
    """
    dest = _table(spark, store_root, "dw_person")
    changes = person_changes_as_text(spark, root).checkpoint()
    merge_load(changes, dest, "person_id", {"dw_loaded_at": ntz(clock)})
    return dest.read()


def dedup_destination(spark: SparkSession, store_root: str, table: str = "dw_person", key: str = "person_id", order: str = "dw_loaded_at") -> DataFrame:
    """Keep the latest copy of every key of an upsert destination, replacing it atomically."""
    dest = _table(spark, store_root, table)
    dest.replace(latest_per_key(dest.read(), [key], [order]))
    return dest.read()


def dedup_landing(spark: SparkSession, store_root: str, table: str = "invoice_landing") -> DataFrame:
    """Remove exact repeated rows of an append-only table, replacing it atomically."""
    dest = _table(spark, store_root, table)
    dest.replace(exact_dedup(dest.read()))
    return dest.read()


def retain_keylog(spark: SparkSession, store_root: str, clock: dt.datetime = CLOCK, days: int = 30) -> DataFrame:
    """Prune the watermark history to ``days`` before ``clock``, keeping every current cursor."""
    keylog = _table(spark, store_root, "keylog")
    log = keylog.read()
    recent = log.where(F.col("date_created") > ntz(clock - dt.timedelta(days=days)))
    kept = recent.unionByName(marks.watermark_current(log)).distinct()
    keylog.replace(kept)
    return keylog.read()
