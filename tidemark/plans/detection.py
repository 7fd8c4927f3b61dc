"""Change-detection jobs over a warehouse of source tables.

Each job reads the source tables it needs, fixes its bounds first (one
aggregate row read on the driver), and returns the rows the corresponding
operator selects.  Parameters left as None take the defaults given in each
docstring, which are derived from the data so that the jobs run at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import detect, marks
from tidemark.plans.sync import source_views
from tidemark.sources.scan import table_scan as scan
from tidemark.sources.warehouse import Warehouse
from tidemark.spec import SyncConfig, TableSpec

CLOCK = dt.datetime(2025, 1, 1)
PERSON, PERSON_NAME, INVOICE = "db1.person", "db1.person_name", "db2.invoice"


def _below(bound: int | None, span: int) -> int:
    """``span`` under a table's bound; 0 for an empty table, where any cursor selects nothing."""
    return 0 if bound is None else bound - span


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``db1.person`` table with its declared schema."""
    return scan(spark, Warehouse(spark, root), PERSON, key="person_id")


def custom_query_extract(spark: SparkSession, root: str, prev: int | None = None, nxt: int | None = None) -> DataFrame:
    """A user query receiving the previous and next watermarks as named parameters:
    paid invoices with ``invoice_id`` in ``(prev, next]``.  Defaults: ``next`` is
    ``max(invoice_id)`` and ``prev = next - 200000``."""
    wh = Warehouse(spark, root)
    spec = TableSpec(
        INVOICE,
        "invoice_id",
        query="SELECT * FROM invoice WHERE status = 'paid' AND invoice_id > :prev AND invoice_id <= :next",
        key_query="SELECT max(invoice_id) AS invoice_id FROM invoice",
    )
    with source_views(spark, SyncConfig((spec,)), wh, spec.query):
        if nxt is None:
            nxt = marks.custom_key_query(spark, spec.key_query, spec.pk).first()[spec.pk]
        if prev is None and nxt is not None:
            prev = nxt - 200_000
        return detect.custom_query_extract(spark, spec, prev, nxt)


def new_rows(spark: SparkSession, root: str, lo: int | None = None) -> DataFrame:
    """Persons with key in ``(lo, max(person_id)]``; default ``lo = max - 20000``."""
    wh = Warehouse(spark, root)
    person = wh.table(PERSON)
    hi = wh.key_bounds(PERSON, "person_id")["max_key"]
    if lo is None and hi is not None:
        lo = hi - 20_000
    return detect.new_rows(person, "person_id", lo, hi)


def new_rows_capped(spark: SparkSession, root: str, lo: int | None = None, cap: int = 250_000) -> DataFrame:
    """One backfill chunk of invoices; default ``lo = min(invoice_id) - 1``."""
    wh = Warehouse(spark, root)
    invoice = wh.table(INVOICE)
    b = wh.key_bounds(INVOICE, "invoice_id")
    if lo is None and b["min_key"] is not None:
        lo = b["min_key"] - 1
    return detect.new_rows_capped(invoice, "invoice_id", lo, b["max_key"], cap)


def updated_rows_by_time(
    spark: SparkSession,
    root: str,
    key_lo: int | None = None,
    lo: dt.datetime = dt.datetime(2024, 12, 1),
    hi: dt.datetime = CLOCK,
) -> DataFrame:
    """Loaded persons (key ``<= max - 20000`` by default) modified in ``(lo, hi]``."""
    wh = Warehouse(spark, root)
    person = wh.table(PERSON)
    if key_lo is None:
        key_lo = _below(wh.key_bounds(PERSON, "person_id")["max_key"], 20_000)
    return detect.updated_rows_by_time(person, "person_id", key_lo, "date_modified", lo, hi)


def updated_rows_by_version(spark: SparkSession, root: str, key_lo: int | None = None, lo: int = 3) -> DataFrame:
    """Loaded persons whose ``row_version`` is in ``(lo, max(row_version)]``."""
    wh = Warehouse(spark, root)
    person = wh.table(PERSON)
    b = wh.key_bounds(PERSON, "person_id", "row_version")
    if key_lo is None:
        key_lo = _below(b["max_key"], 20_000)
    return detect.updated_rows_by_version(person, "person_id", key_lo, "row_version", lo, b["max_version"])


def updated_rows_sweep(
    spark: SparkSession,
    root: str,
    cursor: int | None = None,
    cap: int = 20_000,
    lo: dt.datetime = dt.datetime(2024, 6, 1),
    hi: dt.datetime = CLOCK,
) -> DataFrame:
    """One sweep slice ``(cursor, cursor + cap]`` of persons against a frozen
    window; default cursor ``min(person_id) - 1``."""
    wh = Warehouse(spark, root)
    person = wh.table(PERSON)
    if cursor is None:
        cursor = _below(wh.key_bounds(PERSON, "person_id")["min_key"], 1)
    return detect.updated_rows_sweep(person, "person_id", cursor, cap, "date_modified", lo, hi)


def related_rows(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Persons named by person_name rows with key in ``(lo, hi]``;
    defaults ``hi = max(person_name_id)``, ``lo = hi - 60000``."""
    wh = Warehouse(spark, root)
    person, names = wh.table(PERSON), wh.table(PERSON_NAME)
    if hi is None:
        hi = wh.key_bounds(PERSON_NAME, "person_name_id")["max_key"]
    if lo is None and hi is not None:
        lo = hi - 60_000
    return detect.related_rows(person, names, "person_id", "person_id", "person_name_id", lo, hi)


def related_rows_multi_fk(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Persons referenced as customer or payer by invoices with key in ``(lo, hi]``;
    defaults ``hi = max(invoice_id)``, ``lo = hi - 100000``."""
    wh = Warehouse(spark, root)
    person, invoice = wh.table(PERSON), wh.table(INVOICE)
    if hi is None:
        hi = wh.key_bounds(INVOICE, "invoice_id")["max_key"]
    if lo is None and hi is not None:
        lo = hi - 100_000
    return detect.related_rows_multi_fk(
        person, invoice, "person_id", ("customer_id", "payer_id"), "invoice_id", lo, hi
    )


def related_rows_capped(
    spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None, cap: int = 250_000
) -> DataFrame:
    """Persons referenced by invoices in the capped edge range
    ``(lo, min(hi, lo + cap)]``; defaults ``hi = max(invoice_id)``, ``lo = hi - 400000``."""
    wh = Warehouse(spark, root)
    person, invoice = wh.table(PERSON), wh.table(INVOICE)
    if hi is None:
        hi = wh.key_bounds(INVOICE, "invoice_id")["max_key"]
    if lo is None and hi is not None:
        lo = hi - 400_000
    rows, _ = detect.related_rows_capped(person, invoice, "person_id", ("customer_id",), "invoice_id", lo, hi, cap)
    return rows


def change_set(
    spark: SparkSession,
    root: str,
    key_lo: int | None = None,
    window: tuple[dt.datetime, dt.datetime] = (dt.datetime(2024, 12, 1), CLOCK),
    name_lo: int | None = None,
    invoice_lo: int | None = None,
) -> DataFrame:
    """New, updated and related persons, each row once.

    Defaults: key cursor ``max(person_id) - 20000``; update window
    ``(2024-12-01, 2025-01-01]``; edges from ``max - 60000`` of person_name
    and ``max - 100000`` of invoice (by customer).
    """
    wh = Warehouse(spark, root)
    person, names, invoice = wh.table(PERSON), wh.table(PERSON_NAME), wh.table(INVOICE)
    pb = wh.key_bounds(PERSON, "person_id")
    nb = wh.key_bounds(PERSON_NAME, "person_name_id")
    ib = wh.key_bounds(INVOICE, "invoice_id")
    if key_lo is None:
        key_lo = _below(pb["max_key"], 20_000)
    if name_lo is None:
        name_lo = _below(nb["max_key"], 60_000)
    if invoice_lo is None:
        invoice_lo = _below(ib["max_key"], 100_000)
    new = detect.range_predicate(person, "person_id", key_lo, pb["max_key"])
    upd = (
        detect.range_predicate(person, "person_id", None, key_lo)
        & person["date_modified"].isNotNull()
        & detect.range_predicate(person, "date_modified", *window)
    )
    keys = [
        detect.referenced_keys(names, "person_id", "person_name_id", name_lo, nb["max_key"], distinct=False),
        detect.referenced_keys(invoice, "customer_id", "invoice_id", invoice_lo, ib["max_key"], distinct=False),
    ]
    return detect.detect_changes(person, new | upd, "person_id", keys)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """``max(person_id)`` and ``max(row_version)`` of the person table."""
    wh = Warehouse(spark, root)
    person = wh.table(PERSON)
    return marks.high_water_marks(person, "person_id", "row_version")


def custom_key_query(spark: SparkSession, root: str) -> DataFrame:
    """A user key query: the largest invoice_id of invoices whose status is exactly 'paid'."""
    sql = "SELECT max(invoice_id) AS invoice_id FROM invoice WHERE status = 'paid'"
    with source_views(spark, SyncConfig((TableSpec(INVOICE, "invoice_id"),)), Warehouse(spark, root), sql):
        return marks.custom_key_query(spark, sql, "invoice_id")
