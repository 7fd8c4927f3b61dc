"""Sync runs of the person/invoice deployment, as a data team schedules them.

The deployment syncs three source tables, configured in ``table_defs`` and
``relations`` of the source warehouse:

* ``db1.person`` is upserted into ``dw_person`` (inserted rows get
  ``dw_loaded_at`` = run clock), its names repaired and fitted, unfit rows
  quarantined;
* ``db2.invoice`` is appended to ``invoice_landing`` with ``run_id`` and
  ``loaded_at``, in capped key spans with a sweeping update check;
* ``db1.person_name`` is appended to ``person_name_landing`` with ``run_id``
  and ``loaded_at``.

Sources, configuration and the column catalog are read from the source
warehouse ``root``.  Destinations and the sync's state (``keylog``,
``auditlog``, ``quarantine``) are versioned Parquet tables under
``store_root``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import marks
from tidemark.operators.detect import custom_query_extract
from tidemark.plans import sync
from tidemark.plans.sync import State, Target, fill_columns, loaded_at_clock, run_id_value
from tidemark.sources.tables import ParquetTable, key_range_bucket, work_root
from tidemark.sources.warehouse import Warehouse
from tidemark.spec import SyncConfig, load_config

CLOCK = dt.datetime(2025, 1, 1)
PERSON, PERSON_NAME, INVOICE = "db1.person", "db1.person_name", "db2.invoice"
DESTINATIONS = {PERSON: "dw_person", INVOICE: "invoice_landing", PERSON_NAME: "person_name_landing"}
# Upsert destinations are bucketed by key range, so an upsert rewrites only
# the key ranges its changes fall in: new keys land in the newest ranges.
BUCKETS = {"dw_person": ("person_id", 1_000_000)}


@dataclass
class Deployment:
    spark: SparkSession
    sources: Warehouse
    config: SyncConfig
    source_columns: DataFrame
    store_root: str

    def table(self, name: str) -> ParquetTable:
        bucket = key_range_bucket(*BUCKETS[name]) if name in BUCKETS else None
        return ParquetTable(self.spark, f"{self.store_root.rstrip('/')}/{name}", bucket)

    @property
    def state(self) -> State:
        return State(self.table("keylog"), self.table("auditlog"), self.table("quarantine"))

    def target(self, source: str, run_id: int | None = None) -> Target:
        dest = self.table(DESTINATIONS[source])
        if source == PERSON:
            return Target(dest, "merge", fill_columns({"dw_loaded_at": loaded_at_clock}), validate=True)
        run = (lambda r, c: F.lit(run_id).cast("bigint")) if run_id is not None else run_id_value
        return Target(dest, "append", fill_columns({"run_id": run, "loaded_at": loaded_at_clock}), validate=False)

    def next_run_id(self) -> int:
        """One above every run id in the watermark history and the landing tables.

        The landing table's current row of an invoice is that of the highest
        run, so a new run must come after all that loaded it.
        """
        landings = [self.table(DESTINATIONS[name]) for name in (INVOICE, PERSON_NAME)]
        loaded = [landing.column_max("run_id") or 0 for landing in landings if landing.exists()]
        return max([sync.next_run_id(self.state.keylog), *[top + 1 for top in loaded]])

    def targets(self, run_id: int | None = None) -> dict[str, Target]:
        return {t.table_name: self.target(t.table_name, run_id) for t in self.config.tables}


def deployment(spark: SparkSession, root: str, store_root: str) -> Deployment:
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"), wh.table("relations"))
    return Deployment(spark, wh, config, wh.table("source_columns"), store_root)


def sync_person(
    spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK, reject_limit: int | None = 10
) -> DataFrame:
    """Upsert the changed persons into ``dw_person``; returns ``dw_person`` afterwards."""
    d = deployment(spark, root, store_root)
    sync.sync_table(
        spark, d.config.table(PERSON), d.config, d.sources, d.target(PERSON), d.state, clock,
        d.source_columns, reject_limit=reject_limit,
    )
    return d.table("dw_person").read()


def sync_invoice_append(
    spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK, run_id: int | None = None
) -> DataFrame:
    """Append one capped run of changed invoices to ``invoice_landing``.

    Returns the rows this run appended.  The run id defaults to one above
    every run id seen in the landing table and the watermark history.
    """
    d = deployment(spark, root, store_root)
    landing = d.table("invoice_landing")
    if run_id is None:
        run_id = d.next_run_id()
    sync.sync_table(
        spark, d.config.table(INVOICE), d.config, d.sources, d.target(INVOICE, run_id), d.state, clock,
        d.source_columns, run_id=run_id, reject_limit=None,
    )
    if not landing.exists():
        return d.sources.table(INVOICE).where(F.lit(False))
    return landing.read().where(F.col("run_id") == F.lit(run_id))


def sync_all(
    spark: SparkSession,
    root: str,
    store_root: str,
    clock: dt.datetime = CLOCK,
    only: str | None = None,
    rename: str = "keep",
    schema: str | None = None,
    reject_limit: int | None = 10,
) -> DataFrame:
    """Sync every configured table (or ``only`` and its direct children); the limit is that of persons."""
    d = deployment(spark, root, store_root)
    return sync.sync_tables(
        spark, d.config, d.sources, d.targets(), d.state, clock, d.source_columns,
        only=only, rename=rename, schema=schema,
        reject_limits={PERSON: reject_limit, INVOICE: None, PERSON_NAME: None}, run_id=d.next_run_id(),
    )


def restart_after_failure(
    spark: SparkSession,
    root: str,
    store_root: str,
    first_clock: dt.datetime = dt.datetime(2024, 12, 31),
    second_clock: dt.datetime = CLOCK,
    reject_limit: int | None = 10,
) -> DataFrame:
    """A person sync that loads and audits but stops before its cursor commit,
    followed by a normal run from the same stored cursors.  Returns
    ``dw_person`` after the second run."""
    d = deployment(spark, root, store_root)
    spec = d.config.table(PERSON)
    sync.sync_table(
        spark, spec, d.config, d.sources, d.target(PERSON), d.state, first_clock,
        d.source_columns, reject_limit=reject_limit, commit=False,
    )
    sync.sync_table(
        spark, spec, d.config, d.sources, d.target(PERSON), d.state, second_clock,
        d.source_columns, reject_limit=reject_limit,
    )
    return d.table("dw_person").read()


def initial_full_load(
    spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK, reject_limit: int | None = None
) -> DataFrame:
    """First sync of ``db1.person`` into an empty destination with no stored cursors.

    A first load covers the whole table, so its rejects grow with the table;
    by default it has no reject limit.  Returns the new destination without
    its load-time column.
    """
    d = deployment(spark, root, store_root)
    dest = d.table("dw_person")
    if not dest.exists():
        person = d.sources.table(PERSON)
        empty = person.where(F.lit(False)).select(
            *[F.col(c) if c != "name" else F.col(c).cast("string") for c in person.columns],
            F.lit(None).cast("timestamp_ntz").alias("dw_loaded_at"),
        )
        dest.replace(empty)
    keylog = d.state.keylog
    if not keylog.exists():
        keylog.replace(
            spark.createDataFrame([], "table_name string, name string, value bigint, date_created timestamp_ntz, run_id bigint")
        )
    sync.sync_table(
        spark, d.config.table(PERSON), d.config, d.sources, d.target(PERSON), d.state, clock,
        d.source_columns, reject_limit=reject_limit,
    )
    return dest.read().drop("dw_loaded_at")


def watermark_log(spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Append the cursors a run at ``clock`` commits, with a new run id; returns the history."""
    d = deployment(spark, root, store_root)
    keylog = d.state.keylog
    log = keylog.read()
    run_id = sync.next_run_id(log)
    rows = sync.next_cursor_rows(d.config, d.sources, log, clock)
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r[0], []).append(r)
    for table_rows in by_table.values():
        keylog.append(marks.log_rows(marks.marks_frame(spark, table_rows), run_id, clock), single_file=True)
    return keylog.read()


def audit_change_set(spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Audit the default person change set at ``clock``; returns this load's audit rows."""
    from tidemark.operators.audit import audit_rows
    from tidemark.plans import detection

    d = deployment(spark, root, store_root)
    auditlog = d.state.auditlog
    before = auditlog.read().agg(F.max("id")).first()[0] if auditlog.exists() else None
    changes = detection.change_set(spark, root)
    sync.append_audit(auditlog, audit_rows(changes, PERSON, "person_id", clock))
    out = auditlog.read()
    if before is not None:
        out = out.where(F.col("id") > F.lit(before))
    return out.select("table_name", "col_name", "value", "date_created")


def initial_full_load_in_work_root(spark: SparkSession, root: str) -> DataFrame:
    """``initial_full_load`` into a fresh store in the session's checkpoint folder."""
    return initial_full_load(spark, root, work_root(spark))


def deployment_table(store_root: str, name: str) -> DataFrame:
    """Current version of one of the deployment's tables under ``store_root``."""
    return ParquetTable(SparkSession.getActiveSession(), f"{store_root.rstrip('/')}/{name}").read()


PAID_INVOICES = """
SELECT i.invoice_id, i.customer_id, i.amount, i.invoice_date, p.country_code
FROM invoice i LEFT JOIN person p ON p.person_id = i.customer_id
WHERE i.status = 'paid' AND i.invoice_id > :prev AND i.invoice_id <= :next
"""
LAST_PAID = "SELECT max(invoice_id) AS invoice_id FROM invoice WHERE status = 'paid'"


def custom_query_sync(
    spark: SparkSession, root: str, store_root: str | None = None, cap: int | None = None, clock: dt.datetime = CLOCK,
    query: str = PAID_INVOICES, key_query: str = LAST_PAID,
) -> DataFrame:
    """Sync ``db2.invoice`` by the user's own query into ``paid_invoice``, run after run until the key query's value.

    Each run reads at most ``cap`` keys (default: the table's configured span)
    and commits the bound it read after its load.  Stretches without source
    rows are passed over, so sparse keys need no empty runs.  Returns the
    destination.
    """
    d = deployment(spark, root, store_root or work_root(spark))
    configured = d.config.table(INVOICE)
    spec = replace(configured, update_column=None, max_record_pull=cap or configured.max_record_pull, query=query, key_query=key_query)
    config = SyncConfig(tuple(spec if t.table_name == INVOICE else t for t in d.config.tables))
    keylog, dest = d.state.keylog, d.table("paid_invoice")
    if not keylog.exists():
        keylog.replace(spark.createDataFrame([], "table_name string, name string, value bigint, date_created timestamp_ntz, run_id bigint"))
    source = d.sources.table(INVOICE)
    with sync.source_views(spark, config, d.sources, key_query):
        last = marks.custom_key_query(spark, key_query, spec.pk).first()
    if not dest.exists():
        with sync.source_views(spark, config, d.sources, query):
            dest.replace(custom_query_extract(spark, spec, 0, 0))
    last = last[spec.pk] if last else None
    while last is not None:
        cursor = marks.stored_cursors(keylog.read(), INVOICE).get(spec.pk)
        if cursor is not None and cursor >= last:
            break
        if cursor is not None:
            following = source.where(F.col(spec.pk) > cursor).agg(F.min(spec.pk)).first()[0]
            if following > cursor + spec.max_record_pull:
                marks.watermark_log(keylog, marks.marks_frame(spark, [(INVOICE, spec.pk, following - 1)]), sync.next_run_id(keylog), clock)
        sync.sync_table(spark, spec, config, d.sources, Target(dest, "append", validate=False), d.state, clock)
    return dest.read()
