"""Cursor rules: what one run reads and which cursor values it commits.

Given a table's specification, its stored cursors, its key bounds and the run
clock, ``plan_table_run`` decides the key range of new rows, the update check
(a window over all loaded keys, or one slice of a capped sweep), the child key
range of every edge, and the cursor values to commit after the load.  Only
scalars are involved; the data work happens in the DataFrames built from the
plan.

Rules (``top`` is the run clock in epoch milliseconds for a time column, and
``max(column)`` for a version column):

* key, no cap: read ``(K, M]``, commit ``max(K, M)``;
* key, capped by ``P``: read ``(K, min(M, K + P)]``, commit that bound, never
  lower than ``K``; a missing ``K`` starts at ``min_key - 1``;
* update, no cap: keys ``<= K``, window ``(U, top]``; commit ``U = next = top``;
* capped sweep under way (``S <= M``): keys ``(S, S + P]`` against the frozen
  window ``(U, V]``; commit ``S + P`` and the window unchanged;
* sweep restart (``S > M`` or absent): keys ``(m - 1, m - 1 + P]`` against
  ``(V, top]``; commit ``S = m - 1 + P``, ``U = V``, ``next = top``; absent
  update cursors start at ``top``;
* edge: child keys ``(E, min(Mc, E + Pc)]`` (or ``(E, Mc]`` when edges are
  not capped), commit that bound, never lower than ``E``;
* an empty table or child keeps its cursor and reads nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounds import epoch_millis, from_epoch_millis, ntz
from tidemark.operators.detect import (
    change_set,
    detect_changes,
    range_predicate,
    referenced_keys,
    semi_join_keys,
)
from tidemark.spec import Relation, TableSpec

TIME_TYPES = ("timestamp", "timestamp_ntz", "date")


@dataclass(frozen=True)
class UpdateRead:
    column: str
    key_lo: int | None  # exclusive; None: no lower key bound
    key_hi: int | None  # inclusive; None: no upper key bound
    lo: int  # window, as stored (epoch ms for time columns)
    hi: int


@dataclass(frozen=True)
class EdgeRead:
    relation: Relation
    child: TableSpec
    lo: int
    hi: int


@dataclass
class RunPlan:
    spec: TableSpec
    key_range: tuple[int, int] | None = None
    update: UpdateRead | None = None
    edges: list[EdgeRead] = field(default_factory=list)
    commit: dict[str, int] = field(default_factory=dict)
    empty: bool = False

    def commit_rows(self) -> list[tuple[str, str, int]]:
        return [(self.spec.table_name, n, int(v)) for n, v in self.commit.items()]


def update_kind(df: DataFrame, column: str) -> str:
    """'time' for a time-typed update column, 'version' for a numeric one."""
    return "time" if df.schema[column].dataType.simpleString() in TIME_TYPES else "version"


def plan_table_run(
    spec: TableSpec,
    cursors: dict[str, int],
    bounds: dict,
    clock: dt.datetime,
    kind: str | None = None,
    relations: list[Relation] = (),
    child_specs: dict[str, TableSpec] | None = None,
    child_bounds: dict[str, dict] | None = None,
    selected: set[str] | None = None,
    cap_edges: bool = True,
) -> RunPlan:
    plan = RunPlan(spec)
    top_max, low = bounds.get("max_key"), bounds.get("min_key")
    if top_max is None:
        plan.empty = True
        return plan
    commit = plan.commit
    k = cursors.get(spec.pk)
    cap = spec.max_record_pull
    lo = k if k is not None else low - 1
    hi = top_max if cap is None else min(top_max, lo + cap)
    if hi > lo:
        plan.key_range = (lo, hi)
    commit[spec.pk] = max(k, hi) if k is not None else hi

    if spec.update_column:
        col, nxt = spec.update_column, spec.window_end_name
        top = epoch_millis(clock) if kind == "time" else bounds.get("max_version")
        u, v = cursors.get(col), cursors.get(nxt)
        if cap is None:
            if top is not None:
                if k is not None and u is not None:
                    plan.update = UpdateRead(col, None, k, u, top)
                commit[col] = top
                commit[nxt] = top
        else:
            s = cursors.get(spec.sweep_name)
            if s is not None and s <= top_max:
                w_lo = u if u is not None else top
                w_hi = v if v is not None else top
                slice_lo, slice_hi = s, s + cap
            else:
                w_lo = v if v is not None else top
                w_hi = top
                slice_lo, slice_hi = low - 1, low - 1 + cap
            if w_lo is not None and w_hi is not None:
                plan.update = UpdateRead(col, slice_lo, slice_hi, w_lo, w_hi)
                commit[spec.sweep_name] = slice_hi
                commit[col] = w_lo
                commit[nxt] = w_hi

    child_specs = child_specs or {}
    child_bounds = child_bounds or {}
    for rel in relations:
        if not rel.enabled or rel.parent_table != spec.table_name:
            continue
        child = child_specs[rel.target_table]
        name = rel.edge_name(child)
        e = cursors.get(name)
        cb = child_bounds.get(rel.target_table) or {}
        c_max, c_min = cb.get("max_key"), cb.get("min_key")
        if (selected is not None and rel.target_table not in selected) or c_max is None:
            if e is not None:
                commit.setdefault(name, e)
            continue
        e_lo = e if e is not None else c_min - 1
        e_hi = c_max
        if cap_edges and child.max_record_pull is not None:
            e_hi = min(c_max, e_lo + child.max_record_pull)
        if e_hi > e_lo:
            plan.edges.append(EdgeRead(rel, child, e_lo, e_hi))
        commit[name] = max(e, e_hi) if e is not None else e_hi
    return plan


def _window_predicate(df: DataFrame, column: str, lo_ms: int, hi_ms: int, kind: str) -> Column:
    c = F.col(column)
    if kind != "time":
        return c.isNotNull() & (c > F.lit(lo_ms)) & (c <= F.lit(hi_ms))
    lo_t, hi_t = from_epoch_millis(lo_ms), from_epoch_millis(hi_ms)
    ctype = df.schema[column].dataType.simpleString()
    if ctype == "date":
        # A date cannot express the time of day of a bound, so the boundary
        # day is read again rather than missed.
        return c.isNotNull() & (c >= F.lit(lo_t.date())) & (c <= F.lit(hi_t.date()))
    if ctype == "timestamp":
        return c.isNotNull() & (c > F.lit(lo_t)) & (c <= F.lit(hi_t))
    return c.isNotNull() & (c > ntz(lo_t)) & (c <= ntz(hi_t))


def direct_predicate(df: DataFrame, plan: RunPlan, kind: str | None) -> Column | None:
    """OR of the in-table branches of a plan (new rows, updated rows)."""
    key = plan.spec.pk
    preds = []
    if plan.key_range is not None:
        preds.append(range_predicate(df, key, *plan.key_range))
    u = plan.update
    if u is not None and u.hi is not None and u.lo is not None and u.hi > u.lo:
        p = _window_predicate(df, u.column, u.lo, u.hi, kind)
        if u.key_lo is not None or u.key_hi is not None:
            p = p & range_predicate(df, key, u.key_lo, u.key_hi)
        preds.append(p)
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def edge_key_sets(plan: RunPlan, children: dict[str, DataFrame], distinct: bool = True) -> list[DataFrame]:
    sets = []
    for edge in plan.edges:
        fks = edge.relation.child_fks(plan.spec)
        sets.append(
            referenced_keys(children[edge.child.table_name], fks, edge.child.pk, edge.lo, edge.hi, distinct)
        )
    return sets


def plan_changes(parent: DataFrame, plan: RunPlan, children: dict[str, DataFrame], kind: str | None) -> DataFrame:
    """The change set a plan describes, for a table with a unique key."""
    if plan.empty:
        return parent.where(F.lit(False))
    direct = direct_predicate(parent, plan, kind)
    parent_keys = {edge.relation.parent_key(plan.spec) for edge in plan.edges}
    if len(parent_keys) <= 1:
        # One distinct over the keys of all edges: a single shuffle of keys,
        # each pre-aggregated in its map task.
        key = parent_keys.pop() if parent_keys else plan.spec.pk
        keys = edge_key_sets(plan, children, distinct=len(plan.edges) <= 1)
        return detect_changes(parent, direct, key, keys)
    keys = edge_key_sets(plan, children)
    # Edges joined on different parent columns: one semi-join per column,
    # combined as a whole-row union.
    branches = [parent.where(F.coalesce(direct, F.lit(False)))] if direct is not None else []
    for edge, ks in zip(plan.edges, keys):
        branches.append(semi_join_keys(parent, edge.relation.parent_key(plan.spec), ks))
    return change_set(branches[0], None, branches[1:])
