"""Compaction and history operators for append-only and upserted tables.

Latest-per-key selection is the maximum of a struct rather than a
window with ``row_number``: its partial stage runs map-side, so a key with
very many versions is reduced in every map task before the shuffle and never
piles up in one task.  Ties on the ordering columns are broken by the
remaining columns, so the choice is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns.

    Exact repeats count once; distinct rows that tie on ``order`` are decided
    by the other columns, in column order.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in (*order, *others)]).select(*df.columns)


def exact_dedup(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal."""
    return df.distinct()


def null_safe_equal(columns: Sequence[str], left: str | None = None, right: str | None = None) -> Column:
    """All ``columns`` equal between two aliases, NULL equal to NULL."""
    cond = F.lit(True)
    for c in columns:
        lc = F.col(f"{left}.{c}") if left else F.col(c)
        rc = F.col(f"{right}.{c}") if right else F.col(c)
        cond = cond & lc.eqNullSafe(rc)
    return cond


# monotonically_increasing_id puts the partition index above bit 33.
_PART_SHIFT = 33
_OFFSET_MASK = (1 << _PART_SHIFT) - 1


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``df`` plus ``previous_<c>`` for each of ``columns``: the values of the row before in its group.

    Rows are grouped by ``keys`` and ordered by ``order`` (NULLs first);
    ``_has_previous`` is false for the first row of a group.  Unlike a window
    partitioned by the keys, a group holding a large share of the rows is
    never one task: the rows are range-partitioned and sorted on
    ``(keys, order)`` (a hot group spans many partitions), numbered by
    position and materialised once in the checkpoint directory, and each row
    is joined to its predecessor on position, a unique and evenly spread
    join key.  The first row of a partition follows the last row of the
    nearest earlier non-empty partition; that lookup has one row per
    partition.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in (*keys, *order)]
    ranked = df.orderBy(*sort_cols).withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _PART_SHIFT)
    lasts = ranked.groupBy(part.alias("_part")).agg(F.max("_pos").alias("_last"))
    # One row per partition: a single-task window over it is bounded by the
    # partition count, not by the data.
    step = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_prev_last"))
    cur = ranked.join(F.broadcast(step), part == F.col("_part"), "left").select(
        *df.columns,
        F.when(F.col("_pos").bitwiseAND(F.lit(_OFFSET_MASK)) == 0, F.col("_prev_last"))
        .otherwise(F.col("_pos") - 1)
        .alias("_prev_pos"),
    )
    prev = ranked.select(
        F.col("_pos").alias("_prev_pos"),
        *[F.col(k).alias(f"_prev_key_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"_prev_val_{i}") for i, c in enumerate(columns)],
    )
    joined = cur.join(prev, "_prev_pos", "left")
    same_group = F.col("_prev_pos").isNotNull()
    for i, k in enumerate(keys):
        same_group = same_group & F.col(k).eqNullSafe(F.col(f"_prev_key_{i}"))
    same_group = F.coalesce(same_group, F.lit(False))
    return joined.select(
        *df.columns,
        *[F.when(same_group, F.col(f"_prev_val_{i}")).alias(f"previous_{c}") for i, c in enumerate(columns)],
        same_group.alias("_has_previous"),
    )


def repeats_of_previous(
    df: DataFrame, key: str, order: Sequence[str], compared: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Rows whose ``compared`` columns equal those of the previous row of the same key.

    Rows are ordered by ``order`` and then by ``compared`` (NULLs first), so
    exact repeats that tie on ``order`` are adjacent and each repeat after
    the first is reported.  The versions of one key are compared in one task,
    which suits entities with few versions each (``with_previous`` suits long
    histories).  The output has ``key``, the ``order`` columns and
    ``previous_<c>`` for each column of ``carried``.
    """
    wanted = list(dict.fromkeys([*compared, *carried]))
    own = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in (*order, *compared)])
    paired = df.select(*dict.fromkeys([key, *order, *wanted])).withColumn("_before", F.lag(F.struct(*wanted)).over(own))
    same = F.col("_before").isNotNull()
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    return paired.where(same).select(key, *order, *[F.col(f"_before.{c}").alias(f"previous_{c}") for c in carried])


def value_drops(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` is lower than that of the previous row of their group."""
    paired = with_previous(df, keys, order, [value])
    return paired.where(F.col(value) < F.col("previous_" + value)).drop("_has_previous")
