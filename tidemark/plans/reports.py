"""Monitoring and reconciliation reports over the sources, destinations and state.

These jobs answer the questions a team running incremental syncs asks every
day: how far behind is each table, what is waiting on an edge, which loads
happened and how big were they, which keys were loaded twice, does the
destination still match the source, which child rows can never mark a parent,
which rows were committed too late for key-based detection.  Each is a
declarative plan: filters reach the scans, aggregates run map-side first, and
only scalars (cursor values, counts) are read on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz
from tidemark.functions import text as textfn
from tidemark.operators import marks
from tidemark.operators.clean import catalog_columns, fit_columns, quarantine_rows, quarantine_summary
from tidemark.operators.clean import reject_rows as split_rejects
from tidemark.operators.clean import text_repair_summary as summary
from tidemark.operators.compact import exact_dedup, latest_per_key, null_safe_equal, repeats_of_previous, value_drops, with_previous
from tidemark.operators.detect import REF, referenced_keys
from tidemark.sources.tables import ParquetTable, work_root
from tidemark.sources.warehouse import Warehouse
from tidemark.spec import load_config

CLOCK = dt.datetime(2025, 1, 1)
PERSON, PERSON_NAME, INVOICE = "db1.person", "db1.person_name", "db2.invoice"
INVOICE_COLUMNS = (
    "invoice_id", "customer_id", "payer_id", "amount", "currency", "status",
    "invoice_date", "date_created", "date_modified", "memo",
)


# --- text cleaning -------------------------------------------------------------------------


def repair_text(spark: SparkSession, root: str) -> DataFrame:
    """``person.name`` decoded from raw bytes, bad sequences marked with U+FFFD."""
    person = Warehouse(spark, root).table(PERSON)
    return person.select("person_id", textfn.repair_text(F.col("name")).alias("name"))


def _person_text_widths(wh: Warehouse) -> dict[str, int]:
    cols = catalog_columns(wh.table("source_columns"), PERSON)
    return {c.column_name: c.byte_width for c in cols if c.byte_width is not None}


def fit_text_width(spark: SparkSession, root: str) -> DataFrame:
    """``person.name`` repaired and fitted to its declared byte width."""
    wh = Warehouse(spark, root)
    width = _person_text_widths(wh)["name"]
    person = wh.table(PERSON)
    return person.select("person_id", textfn.fit_text_width(F.col("name"), width).alias("name"))


def reject_rows(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Quarantine of person rows whose fitted text is wider than its column.

    Writes the quarantine table under ``store_root`` (by default a fresh
    folder in the session's checkpoint directory) and returns it.
    """
    wh = Warehouse(spark, root)
    cols = catalog_columns(wh.table("source_columns"), PERSON)
    person = fit_columns(wh.table(PERSON), {c.column_name: c.byte_width for c in cols if c.byte_width})
    _, rejected = split_rejects(person, cols)
    table = ParquetTable(spark, f"{store_root or work_root(spark)}/quarantine")
    table.replace(quarantine_rows(rejected, "person_id"))
    return table.read()


QUARANTINE_SCHEMA = (
    "table_name string, key_value bigint, column_name string, byte_length int, byte_width int, "
    "date_created timestamp_ntz, run_id bigint"
)


def quarantine_report(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected rows per table, failing column and run, from the quarantine a sync keeps in ``store_root``.

    A store whose syncs never rejected a row has no quarantine table; the
    report is then empty.
    """
    table = ParquetTable(spark, f"{store_root.rstrip('/')}/quarantine")
    rows = table.read() if table.exists() else spark.createDataFrame([], QUARANTINE_SCHEMA)
    return quarantine_summary(rows)


def text_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of ``db1.person``: repaired, shortened, nulled, over-width counts."""
    wh = Warehouse(spark, root)
    cols = catalog_columns(wh.table("source_columns"), PERSON)
    return summary(wh.table(PERSON), PERSON, cols)


def schema_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Source, destination and catalog columns of ``db1.person`` matched by name."""
    wh = Warehouse(spark, root)
    src = spark.createDataFrame([(c,) for c in wh.table(PERSON).columns], "column_name string")
    dst = spark.createDataFrame([(c,) for c in wh.table("dw_person").columns], "column_name string")
    cat = wh.table("source_columns").where(F.col("table_name") == PERSON).select("column_name").distinct()
    joined = (
        src.withColumn("in_source", F.lit(True))
        .join(dst.withColumn("in_destination", F.lit(True)), "column_name", "full_outer")
        .join(cat.withColumn("in_catalog", F.lit(True)), "column_name", "full_outer")
    )
    s, d, c = (F.coalesce(F.col(n), F.lit(False)) for n in ("in_source", "in_destination", "in_catalog"))
    problem = (
        F.when(s & ~d, "missing_in_destination")
        .when(s & ~c, "not_in_catalog")
        .when(d & ~s & ~c, "destination_only")
        .when(c & ~s, "not_in_source")
    )
    return joined.select(
        "column_name", s.alias("in_source"), d.alias("in_destination"), c.alias("in_catalog"), problem.alias("problem")
    )


# --- destination and landing tables --------------------------------------------------------


def landing_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current image of each landed invoice: highest run_id, then latest loaded_at."""
    landing = Warehouse(spark, root).table("invoice_landing")
    return latest_per_key(landing, ["invoice_id"], ["run_id", "loaded_at"])


def landing_replays(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that only repeat the previous landed row of the same invoice."""
    landing = Warehouse(spark, root).table("invoice_landing")
    out = repeats_of_previous(
        landing, "invoice_id", ["run_id", "loaded_at"], [c for c in INVOICE_COLUMNS if c != "invoice_id"], ["run_id"]
    )
    return out.select("invoice_id", "run_id", "loaded_at", "previous_run_id")


def landing_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: landed rows, distinct versions, runs, first and last load, amount changes."""
    landing = Warehouse(spark, root).table("invoice_landing")
    per_version = landing.groupBy(*INVOICE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    # Versions are counted on the distinct ten-column combinations (NULLs
    # equal); the other measures are aggregated from those partial groups.
    by_invoice = per_version.groupBy("invoice_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("_amounts"),
    )
    runs = landing.groupBy("invoice_id").agg(F.count_distinct("run_id").alias("n_runs"))
    return by_invoice.join(runs, "invoice_id").select(
        "invoice_id",
        F.col("n_rows").cast("bigint"),
        "n_versions",
        "n_runs",
        "first_loaded_at",
        "last_loaded_at",
        (F.col("_amounts") > 1).alias("amount_changed"),
    )


def landing_source_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Source invoices against their latest landed version."""
    wh = Warehouse(spark, root)
    landed = latest_per_key(wh.table("invoice_landing"), ["invoice_id"], ["run_id", "loaded_at"])
    src = wh.table(INVOICE).withColumn("_src", F.lit(True)).alias("s")
    dst = landed.withColumn("_dst", F.lit(True)).alias("d")
    j = src.join(dst, F.col("s.invoice_id") == F.col("d.invoice_id"), "full_outer")
    compared = [c for c in INVOICE_COLUMNS if c != "invoice_id"]
    same = null_safe_equal(compared, "s", "d")
    problem = (
        F.when(F.col("d._dst").isNull(), "not_landed")
        .when(F.col("s._src").isNull(), "not_in_source")
        .when(~same, "different")
    )
    return (
        j.select(
            F.coalesce(F.col("s.invoice_id"), F.col("d.invoice_id")).alias("invoice_id"),
            problem.alias("problem"),
            F.col("d.run_id").alias("landed_run_id"),
        )
        .where(F.col("problem").isNotNull())
    )


def destination_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Keys of ``db1.person`` missing, extra, stale or repeated in ``dw_person``."""
    wh = Warehouse(spark, root)
    width = _person_text_widths(wh)["name"]
    compared = ["name", "email", "country_code", "status", "date_created", "date_modified", "row_version", "notes"]
    src = wh.table(PERSON).withColumn("name", textfn.fit_text_width(F.col("name"), width))
    dest = wh.table("dw_person").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_dest_rows"),
        F.first(F.struct(*compared)).alias("r"),
    )
    s = src.select("person_id", F.struct(*compared).alias("v"), F.lit(True).alias("_src")).alias("s")
    d = dest.alias("d")
    j = s.join(d, F.col("s.person_id") == F.col("d.person_id"), "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"s.v.{c}").eqNullSafe(F.col(f"d.r.{c}"))
    problem = (
        F.when(F.col("d.n_dest_rows") > 1, "duplicate")
        .when(F.col("d.n_dest_rows").isNull(), "missing")
        .when(F.col("s._src").isNull(), "extra")
        .when(~same, "stale")
    )
    return j.select(
        F.coalesce(F.col("s.person_id"), F.col("d.person_id")).alias("person_id"),
        problem.alias("problem"),
        F.coalesce(F.col("d.n_dest_rows"), F.lit(0)).cast("bigint").alias("n_dest_rows"),
    ).where(F.col("problem").isNotNull())


# --- relationships and source quality -------------------------------------------------------


def _orphans(child: DataFrame, fk: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent key.

    The distinct foreign key values are compared with the parent first (an
    aggregate that runs map-side, so a hot value is sent once per task); only
    the orphan values are then joined back to the child rows.
    """
    values = child.select(F.col(fk).alias(REF)).where(F.col(REF).isNotNull()).distinct()
    orphan_values = values.join(parent_keys, values[REF] == parent_keys["_pk"], "left_anti")
    return child.join(orphan_values, child[fk] == orphan_values[REF], "left_semi")


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key points at no person."""
    wh = Warehouse(spark, root)
    keys = wh.table(PERSON).select(F.col("person_id").alias("_pk"))
    parts = []
    for child_name, child_table, key, fk in (
        ("person_name", PERSON_NAME, "person_name_id", "person_id"),
        ("invoice", INVOICE, "invoice_id", "customer_id"),
        ("invoice", INVOICE, "invoice_id", "payer_id"),
    ):
        child = wh.table(child_table)
        parts.append(
            _orphans(child, fk, keys).select(
                F.lit(child_name).alias("child_table"),
                F.lit(fk).alias("fk_column"),
                F.col(key).cast("bigint").alias("child_key"),
                F.col(fk).cast("bigint").alias("fk_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_quality_checks(spark: SparkSession, root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Counts of rows that change detection treats specially, every check listed."""
    wh = Warehouse(spark, root)
    person, names, invoice = wh.table(PERSON), wh.table(PERSON_NAME), wh.table(INVOICE)
    keys = person.select(F.col("person_id").alias("_pk"))
    c = ntz(clock)

    def update_checks(df):
        m, created = F.col("date_modified"), F.col("date_created")
        return [
            ("null_update", F.count(F.when(m.isNull(), 1))),
            ("future_update", F.count(F.when(m > c, 1))),
            ("update_before_create", F.count(F.when(m < created, 1))),
        ]

    def rows(table, df, checks, orphan_fk=None):
        agg = df.agg(*[expr.alias(name) for name, expr in checks])
        out = agg.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("n_rows")) for n, _ in checks])).alias("x")
        ).select(F.lit(table).alias("table_name"), "x.check", F.col("x.n_rows").cast("bigint").alias("n_rows"))
        if orphan_fk is not None:
            orphan = _orphans(df, orphan_fk, keys).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(table).alias("table_name"), F.lit("orphan_fk").alias("check"), F.col("n_rows").cast("bigint").alias("n_rows")
            )
            out = out.unionByName(orphan)
        return out

    def fk_null(col):
        return [("null_fk", F.count(F.when(F.col(col).isNull(), 1)))]

    return (
        rows(PERSON, person, update_checks(person))
        .unionByName(rows(INVOICE, invoice, update_checks(invoice) + fk_null("customer_id"), "customer_id"))
        .unionByName(rows(PERSON_NAME, names, fk_null("person_id"), "person_id"))
    )


def top_referenced_parents(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` persons referenced by the most invoices (the hot keys of the edge)."""
    wh = Warehouse(spark, root)
    invoice = wh.table(INVOICE)
    total = invoice.count()
    counts = (
        invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_invoices"))
    )
    persons = wh.table(PERSON).select("person_id")
    known = counts.join(persons, counts["customer_id"] == persons["person_id"], "left_semi")
    top = known.orderBy(F.col("n_invoices").desc(), F.col("customer_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("n_invoices").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("customer_id").cast("bigint").alias("person_id"),
        "n_invoices",
        (F.col("n_invoices") / F.lit(float(total) if total else None)).alias("share"),
    )


def edge_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per enabled relation: child rows past the edge cursor and the parents they mark."""
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"), wh.table("relations"))
    log = wh.table("keylog")
    rows = []
    for rel in config.relations:
        if not rel.enabled:
            continue
        parent, child = config.table(rel.parent_table), config.table(rel.target_table)
        edge = rel.edge_name(child)
        cursor = marks.stored_cursors(log, rel.parent_table).get(edge)
        child_df = wh.table(rel.target_table)
        pending = child_df.where(F.col(child.pk) > F.lit(cursor)) if cursor is not None else child_df
        stats = child_df.agg(F.max(child.pk).alias("m")).first()
        n_pending = pending.count()
        keys = referenced_keys(child_df, rel.child_fks(parent), child.pk, cursor, None)
        parents = wh.table(rel.parent_table).select(rel.parent_key(parent)).distinct()
        n_parents = parents.join(keys, parents[rel.parent_key(parent)] == keys[REF], "left_semi").count()
        rows.append((rel.relation_name, cursor, stats["m"], n_pending, n_parents))
    return spark.createDataFrame(
        rows,
        "relation_name string, edge_cursor bigint, child_max_key bigint, pending_child_rows bigint, pending_parents bigint",
    )


def late_row_misses(spark: SparkSession, root: str, key_cursor: int | None = None, cursor_time: dt.datetime | None = None) -> DataFrame:
    """Invoices at or below the key cursor but created after the cursor was written."""
    wh = Warehouse(spark, root)
    invoice = wh.table(INVOICE)
    if key_cursor is None or cursor_time is None:
        latest = (
            wh.table("keylog")
            .where((F.col("table_name") == INVOICE) & (F.col("name") == "invoice_id"))
            .agg(F.max_by(F.struct("value", "date_created"), F.struct("date_created", "run_id", "value")).alias("r"))
            .first()["r"]
        )
        if latest is None:
            return invoice.where(F.lit(False)).select("invoice_id", "date_created", F.lit(True).alias("updated"))
        key_cursor = latest["value"] if key_cursor is None else key_cursor
        cursor_time = latest["date_created"] if cursor_time is None else cursor_time
    return invoice.where((F.col("invoice_id") <= F.lit(key_cursor)) & (F.col("date_created") > ntz(cursor_time))).select(
        "invoice_id", "date_created", F.col("date_modified").isNotNull().alias("updated")
    )


def change_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and updated rows per day for ``db1.person`` and ``db2.invoice``.

    Each row contributes an insert event on its creation day and an update
    event on its modification day; one aggregate over both events per table.
    """
    wh = Warehouse(spark, root)
    out = None
    for table, key in ((PERSON, "person_id"), (INVOICE, "invoice_id")):
        df = wh.table(table)
        events = df.select(
            F.explode(
                F.array(
                    F.struct(F.to_date("date_created").alias("day"), F.lit(1).alias("ins"), F.lit(0).alias("upd"), F.col(key).cast("bigint").alias("k")),
                    F.struct(F.to_date("date_modified").alias("day"), F.lit(0).alias("ins"), F.lit(1).alias("upd"), F.lit(None).cast("bigint").alias("k")),
                )
            ).alias("e")
        ).where(F.col("e.day").isNotNull())
        agg = events.groupBy(F.col("e.day").alias("day")).agg(
            F.sum("e.ins").cast("bigint").alias("n_inserted"),
            F.sum("e.upd").cast("bigint").alias("n_updated"),
            F.max("e.k").alias("max_key_inserted"),
        )
        agg = agg.select(F.lit(table).alias("table_name"), "day", "n_inserted", "n_updated", "max_key_inserted")
        out = agg if out is None else out.unionByName(agg)
    return out


def balanced_key_splits(spark: SparkSession, root: str, n: int = 64, accuracy: int = 10_000) -> DataFrame:
    """``n`` key ranges of ``invoice`` holding about equal row counts, for parallel reads.

    Boundaries come from one distributed quantile sketch (rank error at most
    ``rows / accuracy``); the row count of every range is then exact.
    """
    invoice = Warehouse(spark, root).table(INVOICE)
    probs = [i / n for i in range(1, n)]
    row = invoice.agg(
        F.min("invoice_id").alias("lo"),
        F.max("invoice_id").alias("hi"),
        F.percentile_approx("invoice_id", probs, accuracy).alias("q") if probs else F.lit(None).alias("q"),
    ).first()
    if row["lo"] is None:
        return spark.createDataFrame([], "split_no int, key_lo bigint, key_hi bigint, n_rows bigint")
    his = [int(x) for x in (row["q"] or [])] + [int(row["hi"])]
    his = [max(his[: i + 1]) for i in range(len(his))]
    los = [int(row["lo"]) - 1] + his[:-1]
    ranges = spark.createDataFrame(
        [(i + 1, lo, hi) for i, (lo, hi) in enumerate(zip(los, his))], "split_no int, key_lo bigint, key_hi bigint"
    )
    bounds = F.array(*[F.lit(h).cast("bigint") for h in his[:-1]])
    assigned = invoice.select(
        (F.size(F.filter(bounds, lambda h: h < F.col("invoice_id"))) + 1).cast("int").alias("split_no")
    )
    counts = assigned.groupBy("split_no").agg(F.count(F.lit(1)).alias("n_rows"))
    return ranges.join(counts, "split_no", "left").select(
        "split_no", "key_lo", "key_hi", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def chunked_backfill(spark: SparkSession, root: str, span: int | None = None) -> DataFrame:
    """The runs of a capped backfill of ``db2.invoice`` and the rows each reads.

    Run ``i`` reads ``(K0 + (i-1)P, min(M, K0 + iP)]`` from ``K0 = min - 1``;
    every row's run follows from its key, so all runs are counted in one
    aggregate instead of one job per run.  Runs that read nothing are omitted.
    """
    wh = Warehouse(spark, root)
    if span is None:
        span = load_config(wh.table("table_defs")).table(INVOICE).max_record_pull
    invoice = wh.table(INVOICE)
    b = wh.key_bounds(INVOICE, "invoice_id")
    if b["max_key"] is None:
        return spark.createDataFrame([], "run_no bigint, key_lo bigint, key_hi bigint, n_rows bigint")
    k0, top = b["min_key"] - 1, b["max_key"]
    run_no = (F.floor((F.col("invoice_id") - F.lit(k0) - 1) / F.lit(span)) + 1).cast("bigint")
    counts = invoice.select(run_no.alias("run_no")).groupBy("run_no").agg(F.count(F.lit(1)).alias("n_rows"))
    key_lo = F.lit(k0) + (F.col("run_no") - 1) * F.lit(span)
    return counts.select(
        "run_no",
        key_lo.cast("bigint").alias("key_lo"),
        F.least(F.lit(top), key_lo + F.lit(span)).cast("bigint").alias("key_hi"),
        "n_rows",
    )


def sweep_convergence(
    spark: SparkSession,
    root: str,
    cap: int = 20_000,
    window: tuple[dt.datetime, dt.datetime] = (dt.datetime(2024, 6, 1), CLOCK),
) -> DataFrame:
    """Every person row found by a complete capped sweep over a frozen window.

    The sweep's runs cover ``(min - 1, min - 1 + nP]`` slice by slice until the
    cursor passes the maximum key.  The slices partition the key range, so
    the union of all runs is computed in one filtered scan: each row is
    checked by the run whose slice holds its key.
    """
    wh = Warehouse(spark, root)
    person = wh.table(PERSON)
    b = wh.key_bounds(PERSON, "person_id")
    if b["max_key"] is None:
        return person.where(F.lit(False))
    start = b["min_key"] - 1
    runs = -(-(b["max_key"] - start) // cap)
    end = start + runs * cap
    lo, hi = window
    return person.where(
        (F.col("person_id") > F.lit(start))
        & (F.col("person_id") <= F.lit(end))
        & F.col("date_modified").isNotNull()
        & (F.col("date_modified") > ntz(lo))
        & (F.col("date_modified") <= ntz(hi))
    )


# --- watermark history ---------------------------------------------------------------------


def latest_watermarks(spark: SparkSession, root: str, tables=None, since=None) -> DataFrame:
    """Most recently written value of each cursor (all tables, no lookback by default)."""
    return marks.latest_watermarks(Warehouse(spark, root).table("keylog"), tables, since)


def last_sync_per_table(spark: SparkSession, root: str, tables=None, since=None) -> DataFrame:
    """When each table last committed cursors."""
    return marks.last_sync_per_table(Warehouse(spark, root).table("keylog"), tables, since)


def watermark_current(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The current-cursor table, derived from the whole history and stored by replacing it."""
    current = marks.watermark_current(Warehouse(spark, root).table("keylog"))
    table = ParquetTable(spark, f"{store_root or work_root(spark)}/keylog_current")
    table.replace(current)
    return table.read()


def keylog_same_second_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cursors written with different values by different runs in the same second."""
    log = exact_dedup(Warehouse(spark, root).table("keylog"))
    return (
        log.groupBy("table_name", "name", "date_created")
        .agg(
            F.count_distinct("value").alias("n_values"),
            F.count_distinct("run_id").alias("n_runs"),
            F.max_by("value", F.struct("run_id", "value")).alias("chosen_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def cursor_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Cursor values lower than the value committed just before them."""
    log = exact_dedup(Warehouse(spark, root).table("keylog"))
    return value_drops(log, ["table_name", "name"], ["date_created", "run_id", "value"], "value").select(
        "table_name", "name", "run_id", "date_created", "value", "previous_value"
    )


def overdue_tables(spark: SparkSession, root: str, clock: dt.datetime = CLOCK, days: int = 2) -> DataFrame:
    """Tables whose last cursor commit is at or before ``clock - days``."""
    log = Warehouse(spark, root).table("keylog")
    return (
        log.groupBy("table_name")
        .agg(F.max("date_created").alias("last_sync"), F.count_distinct("name").alias("n_cursors"))
        .where(F.col("last_sync") <= ntz(clock - dt.timedelta(days=days)))
    )


def sync_lag_report(spark: SparkSession, root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Per configured table: source maximum, committed key cursor, pending rows, last sync."""
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"))
    log = wh.table("keylog")
    last = {r["table_name"]: r["last_sync"] for r in marks.last_sync_per_table(log, [t.table_name for t in config.tables]).collect()}
    out = None
    for spec in config.tables:
        cursor = marks.stored_cursors(log, spec.table_name).get(spec.pk)
        src = wh.table(spec.table_name)
        pending = F.col(spec.pk) > F.lit(cursor) if cursor is not None else F.col(spec.pk).isNotNull()
        last_sync = last.get(spec.table_name)
        # Whole hours from the last sync to the clock, rounded down.
        hours = F.lit((clock - last_sync) // dt.timedelta(hours=1) if last_sync is not None else None).cast("bigint")
        row = src.agg(F.max(spec.pk).cast("bigint").alias("max_key"), F.count(F.when(pending, 1)).alias("pending_rows")).select(
            F.lit(spec.table_name).alias("table_name"),
            "max_key",
            F.lit(cursor).cast("bigint").alias("key_cursor"),
            "pending_rows",
            (ntz(last_sync) if last_sync is not None else F.lit(None).cast("timestamp_ntz")).alias("last_sync"),
            hours.alias("hours_since_sync"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# --- audit log -----------------------------------------------------------------------------


def audit_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and key range of every audited load (table and load time)."""
    audit = Warehouse(spark, root).table("auditlog")
    return audit.groupBy("table_name", F.col("date_created").alias("loaded_at")).agg(
        F.min("col_name").alias("col_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_keys"),
        F.min("value").alias("min_key"),
        F.max("value").alias("max_key"),
    )


def audit_daily_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audited rows, distinct keys and loads per table and calendar day."""
    audit = Warehouse(spark, root).table("auditlog")
    return audit.groupBy("table_name", F.to_date("date_created").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_keys"),
        F.count_distinct("date_created").alias("n_loads"),
    )


def audit_replayed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys audited more than once, with their first and last load."""
    audit = Warehouse(spark, root).table("auditlog")
    return (
        audit.groupBy("table_name", "col_name", F.col("value").alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.min("date_created").alias("first_loaded"),
            F.max("date_created").alias("last_loaded"),
        )
        .where(F.col("n_loads") > 1)
    )


def approx_distinct_audited_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per table and day (HyperLogLog++), never above the row count."""
    audit = Warehouse(spark, root).table("auditlog")
    return (
        audit.groupBy("table_name", F.to_date("date_created").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("value", rsd).alias("approx"))
        .select("table_name", "day", "n_rows", F.least("approx", "n_rows").cast("bigint").alias("approx_keys"))
    )


def backfill_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per capped table: how far the key cursor has come and the runs still needed.

    ``keys_remaining`` is the key span from the cursor (or ``min - 1`` with no
    cursor) to the maximum key, ``rows_remaining`` the rows in that span and
    ``runs_remaining`` the capped runs it takes at the configured span.
    """
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"))
    log = wh.table("keylog")
    out = None
    for spec in config.tables:
        if spec.max_record_pull is None:
            continue
        b = wh.key_bounds(spec.table_name, spec.pk)
        cursor = marks.stored_cursors(log, spec.table_name).get(spec.pk)
        start = cursor if cursor is not None else (b["min_key"] - 1 if b["min_key"] is not None else None)
        keys_left = max(0, b["max_key"] - start) if b["max_key"] is not None else 0
        runs_left = -(-keys_left // spec.max_record_pull)
        src = wh.table(spec.table_name)
        pending = F.col(spec.pk) > F.lit(start) if start is not None else F.lit(False)
        row = src.agg(F.count(F.when(pending, 1)).alias("rows_remaining")).select(
            F.lit(spec.table_name).alias("table_name"),
            F.lit(cursor).cast("bigint").alias("key_cursor"),
            F.lit(b["min_key"]).cast("bigint").alias("min_key"),
            F.lit(b["max_key"]).cast("bigint").alias("max_key"),
            F.lit(spec.max_record_pull).cast("bigint").alias("span"),
            F.lit(keys_left).cast("bigint").alias("keys_remaining"),
            "rows_remaining",
            F.lit(runs_left).cast("bigint").alias("runs_remaining"),
        )
        out = row if out is None else out.unionByName(row)
    if out is None:
        return spark.createDataFrame(
            [],
            "table_name string, key_cursor bigint, min_key bigint, max_key bigint, span bigint, "
            "keys_remaining bigint, rows_remaining bigint, runs_remaining bigint",
        )
    return out


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per configured table and committed run: commit time, key cursor and its advance.

    ``key_advance`` is the key cursor minus that of the table's previous run
    (NULL for the first run, negative after a reset).  Exact repeated
    history rows count once.
    """
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"))
    pks = spark.createDataFrame([(t.table_name, t.pk) for t in config.tables], "table_name string, pk string")
    log = exact_dedup(wh.table("keylog")).join(pks, "table_name", "left_semi")
    runs = log.join(pks, "table_name").groupBy("table_name", "run_id").agg(
        F.max("date_created").alias("committed_at"),
        F.max(F.when(F.col("name") == F.col("pk"), F.col("value"))).alias("key_cursor"),
    )
    paired = with_previous(runs, ["table_name"], ["committed_at", "run_id"], ["key_cursor"])
    return paired.select(
        "table_name", "run_id", "committed_at", "key_cursor",
        (F.col("key_cursor") - F.col("previous_key_cursor")).alias("key_advance"),
    )
