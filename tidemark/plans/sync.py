"""End-to-end sync runs: detect, clean, load, audit, commit.

One table's run (``sync_table``):

1. read the table's stored cursors and the key bounds of it and its children;
2. apply the cursor rules (``tidemark.plans.cursors``) to get the ranges to
   read and the cursors to commit;
3. build the change set (new, updated and related rows) and materialise it
   once, so that the reject count, the load and the audit see the same rows
   even when the source is a live database;
4. repair and fit text, quarantine unfit rows and fail at the reject limit;
5. append or upsert into the destination;
6. append one audit row per loaded row;
7. append the next cursors to the watermark history in one single-file write.

State moves only after the load, so delivery is at least once: a run that
stops before step 7 is replayed by the next run, and an upsert absorbs the
replay.  A run without changes commits too: the next one then reads only what
came after it, and capped runs get past empty key spans.  Only an empty source
table is skipped without a commit.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz
from tidemark.operators import marks
from tidemark.operators.audit import audit_rows
from tidemark.operators.clean import (
    catalog_columns,
    enforce_reject_limit,
    fit_columns,
    quarantine_rows,
    reject_reason,
    text_widths,
)
from tidemark.operators.detect import custom_query_extract, detect_changes, pending_count
from tidemark.plans.cursors import (
    RunPlan,
    edge_key_sets,
    plan_changes,
    plan_table_run,
    update_kind,
)
from tidemark.sources.sinks import append_load, merge_load
from tidemark.sources.tables import work_root
from tidemark.sources.warehouse import bare_name
from tidemark.spec import SyncConfig, TableSpec

Fill = Callable[[int, dt.datetime], dict]
REPORT_SCHEMA = "table_name string, dest_name string, n_rows bigint"


@dataclass
class Target:
    """Where one source table is loaded, and how."""

    table: object  # ParquetTable or CatalogTable
    mode: str = "merge"  # "merge" (upsert on the key) or "append"
    fill: Fill | None = None  # destination-only columns of written rows
    validate: bool = True  # quarantine rows that don't fit their declared columns
    charset: str = "UTF-8"  # of raw text columns

    def __post_init__(self):
        if self.mode not in ("merge", "append"):
            raise ValueError(f"unknown load mode {self.mode!r}")


@dataclass
class State:
    """The sync's own tables: watermark history, audit log, quarantine."""

    keylog: object
    auditlog: object | None = None
    quarantine: object | None = None


@dataclass
class Snapshot:
    """Cursors and key bounds read at the start of a run, before any load."""

    cursors: dict[str, dict[str, int]] = field(default_factory=dict)
    bounds: dict[str, dict] = field(default_factory=dict)
    kinds: dict[str, str | None] = field(default_factory=dict)


class SyncRunFailed(RuntimeError):
    """A multi-table run stopped at a failing table; earlier tables stay committed."""

    def __init__(self, table: str, report: list[tuple[str, str, int]], cause: Exception):
        super().__init__(f"sync stopped at {table}: {cause}")
        self.table, self.report, self.cause = table, report, cause


@dataclass
class SyncResult:
    table_name: str
    n_rows: int
    n_rejected: int
    plan: RunPlan
    committed: bool


def next_run_id(keylog) -> int:
    """One above the highest run id in the watermark history (a table or a DataFrame)."""
    if hasattr(keylog, "column_max"):
        top = keylog.column_max("run_id")
    else:
        top = keylog.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


@contextmanager
def source_views(spark: SparkSession, config: SyncConfig, sources: Callable[[str], DataFrame], query: str) -> Iterator[None]:
    """The configured tables that ``query`` names as temporary views, under their names without schema.

    A query is bound to its tables when its DataFrame is made; after that the
    caller's own views of these names are put back.
    """
    names = {bare_name(t.table_name): t.table_name for t in config.tables}
    used = [n for n in names if re.search(rf"\b{re.escape(n)}\b", query, re.IGNORECASE)]
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in used}
    try:
        for n in used:
            sources(names[n]).createOrReplaceTempView(n)
        yield
    finally:
        for n in used:
            if n in own:
                own[n].createOrReplaceTempView(n)
            else:
                spark.catalog.dropTempView(n)


def read_snapshot(
    config: SyncConfig, sources: Callable[[str], DataFrame], keylog: DataFrame, tables: list[str]
) -> Snapshot:
    """Stored cursors of ``tables`` and key bounds of them and their children."""
    snap = Snapshot()
    needed = set(tables)
    for name in tables:
        for rel in config.edges_of(name):
            needed.add(rel.target_table)
    current = marks.latest_watermarks(keylog, sorted(tables)).collect()
    for name in tables:
        snap.cursors[name] = {}
    for r in current:
        snap.cursors[r["table_name"]][r["name"]] = r["value"]
    for name in sorted(needed):
        spec = config.table(name)
        df = sources(name)
        kind = update_kind(df, spec.update_column) if spec.update_column else None
        version = spec.update_column if kind == "version" else None
        if hasattr(sources, "key_bounds"):
            snap.bounds[name] = sources.key_bounds(name, spec.pk, version)
        else:
            snap.bounds[name] = marks.key_bounds(df, spec.pk, version)
        if spec.key_query is not None:
            # A user's key query decides how far a run may read.
            with source_views(df.sparkSession, config, sources, spec.key_query):
                top = marks.custom_key_query(df.sparkSession, spec.key_query, spec.pk).first()
            snap.bounds[name] = snap.bounds[name] | {"max_key": top[spec.pk] if top else None}
        snap.kinds[name] = kind
    return snap


def plan_for(
    config: SyncConfig,
    spec: TableSpec,
    snap: Snapshot,
    clock: dt.datetime,
    selected: set[str] | None = None,
    cap_edges: bool = False,
) -> RunPlan:
    rels = config.edges_of(spec.table_name)
    return plan_table_run(
        spec,
        snap.cursors.get(spec.table_name, {}),
        snap.bounds[spec.table_name],
        clock,
        snap.kinds.get(spec.table_name),
        rels,
        {r.target_table: config.table(r.target_table) for r in rels},
        {r.target_table: snap.bounds.get(r.target_table) for r in rels},
        selected,
        cap_edges,
    )


def changes_for(
    spark: SparkSession,
    spec: TableSpec,
    plan: RunPlan,
    sources: Callable[[str], DataFrame],
    kind: str | None,
    cursors: dict[str, int],
    config: SyncConfig,
) -> DataFrame:
    """The change set of one planned run (before cleaning)."""
    parent = sources(spec.table_name)
    children = {e.child.table_name: sources(e.child.table_name) for e in plan.edges}
    if spec.query is None:
        return plan_changes(parent, plan, children, kind)
    # A custom query replaces in-table detection; edges are still applied.  It
    # gets the planned key range, so a first run starts below the smallest key.
    stored = cursors.get(spec.pk)
    lo, hi = plan.key_range or (stored, stored)
    with source_views(spark, config, sources, spec.query):
        rows = custom_query_extract(spark, spec, lo, hi)
    keys = edge_key_sets(plan, children)
    if not keys:
        return rows
    related = detect_changes(parent, None, spec.pk, keys)
    return rows.unionByName(related).distinct()


def flag_changes(
    changes: DataFrame, spec: TableSpec, source_columns: DataFrame | None, target: Target
) -> DataFrame:
    """Text repaired and fitted; if the target validates, a ``_reject`` reason column (NULL: fits).

    A row is rejected when a text is too wide for its column or a value can't
    be turned into the type of the destination's column.
    """
    if source_columns is None:
        return changes
    cols = catalog_columns(source_columns, spec.table_name)
    cleaned = fit_columns(changes, text_widths(cols), charset=target.charset)
    if not target.validate:
        return cleaned
    types = dict(target.table.read().dtypes) if target.table.exists() else {}
    differing = {n: types[n] for n, t in cleaned.dtypes if n in types and types[n] != t}
    return cleaned.withColumn("_reject", reject_reason(cleaned, cols, differing))


def _materialise(df: DataFrame) -> DataFrame:
    """Write the rows once to shared storage; later steps read only the columns they need."""
    folder = f"{work_root(df.sparkSession)}/changes"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sync_table(
    spark: SparkSession,
    spec: TableSpec,
    config: SyncConfig,
    sources: Callable[[str], DataFrame],
    target: Target,
    state: State,
    clock: dt.datetime,
    source_columns: DataFrame | None = None,
    run_id: int | None = None,
    reject_limit: int | None = 10,
    snapshot: Snapshot | None = None,
    selected: set[str] | None = None,
    cap_edges: bool = False,
    commit: bool = True,
) -> SyncResult:
    """Detect, clean, load, audit and commit one table.

    With ``commit=False`` the run stops after loading and auditing, as a run
    that failed before its state commit would.
    """
    keylog_df = state.keylog.read()
    snap = snapshot or read_snapshot(config, sources, keylog_df, [spec.table_name])
    if run_id is None:
        run_id = next_run_id(state.keylog)
    plan = plan_for(config, spec, snap, clock, selected, cap_edges)
    if plan.empty:
        return SyncResult(spec.table_name, 0, 0, plan, False)
    cursors = snap.cursors.get(spec.table_name, {})
    changes = changes_for(spark, spec, plan, sources, snap.kinds.get(spec.table_name), cursors, config)
    # Clean and flag once, materialise once, count both outcomes in one pass.
    staged = _materialise(flag_changes(changes, spec, source_columns, target))
    if "_reject" in staged.columns:
        counts = staged.agg(
            F.count(F.when(F.col("_reject").isNull(), 1)).alias("good"),
            F.count(F.when(F.col("_reject").isNotNull(), 1)).alias("rejected"),
        ).first()
        n_good, n_rejected = counts["good"], counts["rejected"]
        enforce_reject_limit(spec.table_name, n_rejected, reject_limit)
        good = staged.where(F.col("_reject").isNull()).drop("_reject")
        rejected = staged.where(F.col("_reject").isNotNull())
    else:
        n_good, n_rejected = staged.count(), 0
        good, rejected = staged, None
    if n_good == 0 and n_rejected == 0:
        if commit:
            commit_cursors(spark, state.keylog, plan, run_id, clock)
        return SyncResult(spec.table_name, 0, 0, plan, commit)
    if rejected is not None and n_rejected and state.quarantine is not None:
        q = quarantine_rows(rejected, spec.pk).select(
            F.lit(spec.table_name).alias("table_name"),
            F.col(spec.pk).cast("bigint").alias("key_value"),
            "column_name",
            "byte_length",
            "byte_width",
            ntz(clock).alias("date_created"),
            F.lit(run_id).cast("bigint").alias("run_id"),
        )
        state.quarantine.append(q)
    fill = target.fill(run_id, clock) if target.fill else None
    if target.mode == "merge":
        n = merge_load(good, target.table, spec.pk, fill)
    else:
        n = append_load(good, target.table, fill)
    if state.auditlog is not None:
        append_audit(state.auditlog, audit_rows(good, spec.table_name, spec.pk, clock))
    if commit:
        commit_cursors(spark, state.keylog, plan, run_id, clock)
    return SyncResult(spec.table_name, n, n_rejected, plan, commit)


def append_audit(auditlog, rows: DataFrame) -> None:
    """Append audit rows; a log with a surrogate ``id`` gets the next ids, without gaps."""
    current = auditlog.read() if auditlog.exists() else None
    if current is not None and "id" in current.columns:
        top = (auditlog.column_max("id") if hasattr(auditlog, "column_max") else current.agg(F.max("id")).first()[0]) or 0
        # A row's place in its partition, after the rows of the partitions before.
        rows = rows.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
        part = F.shiftright("_place", 33)
        sizes = rows.groupBy(part.alias("part")).count()
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        begin = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
        rows = rows.join(F.broadcast(begin), part == F.col("part")).select(
            (F.lit(top + 1) + F.col("begin") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))).cast("bigint").alias("id"),
            *[c for c in rows.columns if c != "_place"],
        )
    append_load(rows, auditlog)


def commit_cursors(spark: SparkSession, keylog, plan: RunPlan, run_id: int, clock: dt.datetime) -> None:
    """Append a table's next cursors in one single-file write, so they appear together."""
    rows = plan.commit_rows()
    if rows:
        marks.watermark_log(keylog, marks.marks_frame(spark, rows), run_id, clock)


def selected_tables(config: SyncConfig, only: str | None) -> list[str]:
    """All configured tables, or one table and the children of its enabled relations."""
    if only is None:
        return [t.table_name for t in config.tables]
    names = [only] + [r.target_table for r in config.edges_of(only)]
    out = []
    for n in names:
        if n not in out:
            out.append(n)
    return out


def dest_name(table: str, rename: str = "keep", schema: str | None = None) -> str:
    """Destination name: kept, first qualifier stripped, or qualifier replaced by ``schema``."""
    if rename == "keep":
        return table
    bare = table.split(".", 1)[1] if "." in table else table
    if rename == "strip":
        return bare
    if rename == "replace":
        return f"{schema}.{bare}"
    raise ValueError(f"unknown rename mode {rename!r}")


def sync_tables(
    spark: SparkSession,
    config: SyncConfig,
    sources: Callable[[str], DataFrame],
    targets: dict[str, Target],
    state: State,
    clock: dt.datetime,
    source_columns: DataFrame | None = None,
    only: str | None = None,
    rename: str = "keep",
    schema: str | None = None,
    reject_limits: dict[str, int | None] | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Sync the selected tables against bounds fixed at the start.

    Each table commits its own cursors after its own load; the first failing
    table stops the run and earlier commits stay.  Returns one row per
    selected table: ``table_name``, ``dest_name``, ``n_rows`` loaded.
    """
    names = selected_tables(config, only)
    keylog_df = state.keylog.read()
    snap = read_snapshot(config, sources, keylog_df, names)
    if run_id is None:
        run_id = next_run_id(state.keylog)
    selected = set(names)
    report = []
    for i, name in enumerate(names):
        spec = config.table(name)
        limit = (reject_limits or {}).get(name, 10)
        try:
            res = sync_table(
                spark, spec, config, sources, targets[name], state, clock, source_columns,
                run_id=run_id, reject_limit=limit, snapshot=snap, selected=selected,
            )
        except Exception as exc:
            rest = [(n, dest_name(n, rename, schema), 0) for n in names[i:]]
            raise SyncRunFailed(name, report + rest, exc) from exc
        report.append((name, dest_name(name, rename, schema), res.n_rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def pending_counts(
    spark: SparkSession,
    config: SyncConfig,
    sources: Callable[[str], DataFrame],
    keylog: DataFrame,
    clock: dt.datetime,
) -> DataFrame:
    """Preview: rows each configured table would load now; writes nothing.

    The counts stay distributed aggregates, one per table, combined lazily.
    """
    names = [t.table_name for t in config.tables]
    snap = read_snapshot(config, sources, keylog, names)
    changes = {}
    for name in names:
        spec = config.table(name)
        plan = plan_for(config, spec, snap, clock)
        changes[name] = changes_for(spark, spec, plan, sources, snap.kinds.get(name), snap.cursors.get(name, {}), config)
    return pending_count(changes)


def next_cursor_rows(
    config: SyncConfig,
    sources: Callable[[str], DataFrame],
    keylog: DataFrame,
    clock: dt.datetime,
    cap_edges: bool = True,
) -> list[tuple[str, str, int]]:
    """Dry run: the cursor rows a sync of every configured table would commit."""
    names = [t.table_name for t in config.tables]
    snap = read_snapshot(config, sources, keylog, names)
    rows: list[tuple[str, str, int]] = []
    for name in names:
        rows += plan_for(config, config.table(name), snap, clock, cap_edges=cap_edges).commit_rows()
    return rows


def fill_columns(values: dict[str, Callable[[int, dt.datetime], Column]]) -> Fill:
    """Build a ``Target.fill`` from per-column value makers of ``(run_id, clock)``."""

    def make(run_id: int, clock: dt.datetime) -> dict:
        return {k: f(run_id, clock) for k, f in values.items()}

    return make


def loaded_at_clock(run_id: int, clock: dt.datetime) -> Column:
    return ntz(clock)


def run_id_value(run_id: int, clock: dt.datetime) -> Column:
    return F.lit(run_id).cast("bigint")
