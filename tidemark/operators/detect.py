"""Change detection within one table and through related tables.

All ranges are half-open ``(lo, hi]``: a row on the stored cursor was loaded by
an earlier run, a row on the upper bound belongs to this one.  Bounds are
scalars fixed before extraction (read by ``high_water_marks`` or taken from
the watermark history), so every predicate reaches the scan as a pushed
filter and the plan never depends on data read later in the run.

Relationships are left semi-joins: a parent row is marked at most once however
many new child rows point at it.  The child side is reduced to its distinct
non-NULL foreign keys first; that aggregate runs map-side, so a parent holding
a large share of all child rows (a hot key) still travels once per map task
and cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounds import bound_literal

REF = "_tidemark_ref"


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def _lit(df: DataFrame, column: str, value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    return bound_literal(value, column_type(df, column))


def range_predicate(df: DataFrame, column: str, lo=None, hi=None) -> Column:
    """``column`` in ``(lo, hi]`` with literals typed like the column."""
    c = F.col(column)
    cond = None
    lo_l, hi_l = _lit(df, column, lo), _lit(df, column, hi)
    if lo_l is not None:
        cond = c > lo_l
    if hi_l is not None:
        cond = (c <= hi_l) if cond is None else cond & (c <= hi_l)
    return F.lit(True) if cond is None else cond


def capped_upper(lo, hi, cap):
    """Upper bound of a capped range: ``min(hi, lo + cap)``; None when empty."""
    if hi is None:
        return None
    if cap is None or lo is None:
        return hi
    return min(hi, lo + cap)


def _first_cursor(df: DataFrame, key: str, lo, cap):
    """The cursor a capped range starts from: just below the smallest key if there is none yet."""
    if lo is not None or cap is None:
        return lo
    low = df.agg(F.min(key)).first()[0]
    return None if low is None else low - 1


def _nothing(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def new_rows(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with ``key`` in ``(lo, hi]``; ``lo=None`` (no cursor) means every row up to ``hi``.

    ``hi=None`` means the table was empty when its bounds were read, so nothing is new.
    """
    if hi is None:
        return _nothing(df)
    return df.where(range_predicate(df, key, lo, hi))


def new_rows_capped(df: DataFrame, key: str, lo, hi, cap) -> DataFrame:
    """One chunk of a backfill: ``key`` in ``(lo, min(hi, lo + cap)]``.

    The cap is a span of key values, not a row count, so sparse keys give
    small or empty chunks; no ``limit`` is involved.  With no cursor, the
    first chunk starts at the smallest key.
    """
    lo = _first_cursor(df, key, lo, cap)
    return new_rows(df, key, lo, capped_upper(lo, hi, cap))


def updated_rows_by_time(df: DataFrame, key: str, key_lo, column: str, lo, hi) -> DataFrame:
    """Already-loaded rows (``key <= key_lo``) whose time column is in ``(lo, hi]``.

    ``hi`` is the run clock.  NULL update times never match.
    """
    cond = F.col(column).isNotNull() & range_predicate(df, column, lo, hi)
    if key_lo is not None:
        cond = cond & range_predicate(df, key, None, key_lo)
    return df.where(cond)


def updated_rows_by_version(df: DataFrame, key: str, key_lo, column: str, lo, hi) -> DataFrame:
    """Already-loaded rows whose numeric version is in ``(lo, hi]``; ``hi`` is ``max(column)``."""
    if hi is None:
        return _nothing(df)
    return updated_rows_by_time(df, key, key_lo, column, lo, hi)


def updated_rows_sweep(df: DataFrame, key: str, cursor, cap, column: str, lo, hi) -> DataFrame:
    """One run of a capped update sweep: keys ``(cursor, cursor + cap]`` checked
    against the frozen window ``(lo, hi]`` of the update column.  The key slice
    replaces the usual ``key <= key cursor`` test."""
    cond = (
        range_predicate(df, key, cursor, cursor + cap)
        & F.col(column).isNotNull()
        & range_predicate(df, column, lo, hi)
    )
    return df.where(cond)


def referenced_keys(
    child: DataFrame, fks: Sequence[str] | str, child_key: str, lo, hi, distinct: bool = True
) -> DataFrame:
    """Distinct non-NULL values of any of ``fks`` among child rows with key in ``(lo, hi]``.

    Several foreign key columns mean a match on *any* of them (not a composite
    key): the columns are exploded into one, which keeps the join an equi-join.
    """
    if isinstance(fks, str):
        fks = (fks,)
    rows = child.where(range_predicate(child, child_key, lo, hi))
    if len(fks) == 1:
        refs = rows.select(F.col(fks[0]).alias(REF))
    else:
        refs = rows.select(F.explode(F.array(*[F.col(c) for c in fks])).alias(REF))
    refs = refs.where(F.col(REF).isNotNull())
    return refs.distinct() if distinct else refs


def semi_join_keys(parent: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Parent rows whose ``key`` is among ``keys`` (a one-column ``REF`` frame)."""
    return parent.join(keys, parent[key] == keys[REF], "left_semi")


def related_rows(parent: DataFrame, child: DataFrame, key: str, fk: str, child_key: str, lo, hi) -> DataFrame:
    """Parent rows referenced by a child row whose key is in ``(lo, hi]``."""
    if hi is None:
        return _nothing(parent)
    return semi_join_keys(parent, key, referenced_keys(child, fk, child_key, lo, hi))


def related_rows_multi_fk(parent: DataFrame, child: DataFrame, key: str, fks: Sequence[str], child_key: str, lo, hi) -> DataFrame:
    """Parent rows referenced through any of several foreign key columns."""
    if hi is None:
        return _nothing(parent)
    return semi_join_keys(parent, key, referenced_keys(child, fks, child_key, lo, hi))


def related_rows_capped(parent: DataFrame, child: DataFrame, key: str, fks, child_key: str, lo, hi, cap):
    """Related rows when the edge reads at most ``cap`` child keys past its cursor.

    Returns ``(rows, next_edge_cursor)``.  ``hi`` is the child's next key
    watermark.  An edge with ``lo >= hi`` reads nothing and keeps its cursor.
    """
    lo = _first_cursor(child, child_key, lo, cap)
    if hi is None or (lo is not None and lo >= hi):
        return _nothing(parent), lo
    upper = capped_upper(lo, hi, cap)
    rows = semi_join_keys(parent, key, referenced_keys(child, fks, child_key, lo, upper))
    return rows, upper if lo is None else max(lo, upper)


def change_set(new: DataFrame, updated: DataFrame | None = None, related: Iterable[DataFrame] = ()) -> DataFrame:
    """Whole-row ``UNION`` of the branches: a row found several ways appears once.

    This is the general form for tables whose key may repeat.  For a table
    with a unique key, ``detect_changes`` gives the same rows without
    shuffling whole rows for a distinct.
    """
    branches = [new] + ([updated] if updated is not None else []) + list(related)
    if len(branches) == 1:
        return new
    return reduce(lambda a, b: a.unionByName(b), branches).distinct()


def detect_changes(parent: DataFrame, direct: Column | None, key: str, key_sets: Sequence[DataFrame] = ()) -> DataFrame:
    """Change set of a table with a unique key, as two disjoint branches.

    ``direct`` is the OR of the in-table predicates (new and updated rows); it
    is pushed to the scan.  The related branch semi-joins the remaining rows
    (``NOT direct``) with the union of the edges' distinct keys, so no row can
    come out of both branches and no whole-row distinct is needed.
    """
    if direct is None:
        direct = F.lit(False)
    # The plain predicate reaches the scan as a pushed (disjunctive) filter;
    # the complement treats a NULL outcome as "not matched".
    out = parent.where(direct)
    if key_sets:
        keys = reduce(lambda a, b: a.unionByName(b), key_sets)
        if len(key_sets) > 1:
            keys = keys.distinct()
        rest = parent.where(~F.coalesce(direct, F.lit(False)))
        out = out.unionByName(semi_join_keys(rest, key, keys))
    return out


def custom_query_extract(spark, spec, prev, nxt, args: dict | None = None) -> DataFrame:
    """Run a table's own extraction query in place of generated detection.

    The query receives the previous and next key watermarks as the named
    parameters ``:prev`` and ``:next``.  A custom query is only valid with a
    key query (checked when the ``TableSpec`` is built).
    """
    if spec.query is None or spec.key_query is None:
        raise ValueError(f"{spec.table_name}: a custom query needs a key query")
    params = {"prev": prev, "next": nxt}
    params.update(args or {})
    return spark.sql(spec.query, args=params)


def pending_count(changes_by_table: dict[str, DataFrame]) -> DataFrame:
    """Preview counts: one ``(table_name, n_rows)`` row per change set, as one lazy union."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in changes_by_table.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
