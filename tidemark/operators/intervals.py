"""Joins by time and by range: the version valid at a moment, overlapping key ranges, and keys below a bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each level's bins are 2**4 times as long as those of the level below.
_STEP = 4
_BLOCK = 16


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` of the latest version of their key that began at or before ``at``.

    Of versions that began at once, the one with the larger values counts, in
    their order and NULLs lowest.  Rows without such a version, or
    without a key, get NULLs.  A
    key's rows and versions meet day by day, so a key with a large share of
    them is spread over many tasks; only the last version of each day is
    carried on to later ones.
    """
    version = F.struct(F.col(since).alias("_since"), *[F.col(v).alias(f"_{v}") for v in values])
    kind = versions.select(version.alias("v")).schema["v"].dataType
    events = versions.where(F.col(since).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), version.alias("_version"), F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(None).cast(kind).alias("_version"), F.struct(*rows.columns).alias("_row"))
    events = events.unionByName(asked).withColumn("_day", F.to_date("_at"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_found", F.max("_version").over(so_far)).where("_row is not null")
    days = events.groupBy("_key", "_day").agg(F.max("_version").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = found.join(carried.where("_carried is not null"), ["_key", "_day"], "left").withColumn("_found", F.coalesce("_found", "_carried"))
    return found.select("_row.*", *[F.col(f"_found._{v}").alias(v) for v in values])


def _bins(ranges: DataFrame, lo: str, hi: str, levels: int) -> DataFrame:
    """Add ``_level``, the lowest at which a range touches two bins at most, and these ``_bins``."""
    level = F.lit(levels * _STEP)
    for i in reversed(range(levels)):
        touched = F.shiftright(hi, i * _STEP) - F.shiftright(F.col(lo) + 1, i * _STEP)
        level = F.when(touched <= 1, i * _STEP).otherwise(level)
    ends = F.array_distinct(F.array(F.expr(f"shiftright({lo} + 1, _level)"), F.expr(f"shiftright({hi}, _level)")))
    return ranges.withColumn("_level", level).withColumn("_bins", ends)


def overlapping(first: DataFrame, second: DataFrame, on: str, levels: int = 15) -> DataFrame:
    """Pairs of ranges ``(lo, hi]`` with the same ``on`` that share a key, as ``lo`` and ``hi`` of what they share.

    Columns other than ``lo`` and ``hi`` are kept and must differ in name.
    Each range is filed at the level where it fits two bins, and meets the
    other side's ranges of its own and of longer levels there.  So a long range
    makes as few rows as a short one.
    """
    sides = []
    for side, name in ((first, "a"), (second, "b")):
        filed = _bins(side.where("hi > lo"), "lo", "hi", levels).withColumnsRenamed({"lo": f"_lo_{name}", "hi": f"_hi_{name}", "_level": f"_level_{name}"})
        sides.append((filed, f"_level_{name}"))
    parts = []
    for (longer, high), (shorter, low), same in ((sides[0], sides[1], True), (sides[1], sides[0], False)):
        own = longer.withColumn("_bin", F.explode("_bins")).withColumn("_at", F.col(high)).drop("_bins")
        start = F.col(low) if same else F.col(low) + _STEP
        above = shorter.where(start <= levels * _STEP).withColumn("_at", F.explode(F.sequence(start, F.lit(levels * _STEP), F.lit(_STEP))))
        above = above.withColumn("_bin", F.explode(F.expr(f"array_distinct(transform(_bins, b -> shiftright(b, _at - {low})))"))).drop("_bins")
        met = own.join(above, [on, "_at", "_bin"])
        met = met.withColumn("lo", F.greatest("_lo_a", "_lo_b")).withColumn("hi", F.least("_hi_a", "_hi_b"))
        # Two ranges can meet in two bins; the one where their common part begins counts.
        parts.append(met.where("hi > lo and shiftright(lo + 1, _at) = _bin"))
    found = parts[0].unionByName(parts[1])
    return found.drop("_at", "_bin", "_lo_a", "_lo_b", "_hi_a", "_hi_b", "_level_a", "_level_b")


def keys_up_to(bounds: DataFrame, keys: DataFrame, group: str) -> DataFrame:
    """``bounds`` ``(group, bound)`` with ``n_keys``, how many of their group's ``keys`` ``(group, key)`` aren't above.

    Keys are counted in blocks of neighbours, so no task holds a whole group;
    a running total over the blocks gives the rest.
    """
    bounds = bounds.select(group, "bound").distinct()
    events = keys.select(group, F.col("key").alias("bound"), F.lit(1).alias("one")).where("bound is not null")
    events = events.unionByName(bounds.withColumn("one", F.lit(0))).withColumn("_block", F.shiftright("bound", _BLOCK))
    within = Window.partitionBy(group, "_block").orderBy("bound").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("_within", F.sum("one").over(within)).where("one = 0")
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(group, "_block").agg(F.sum("one").alias("n"))
    blocks = blocks.select(group, "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return counted.join(blocks, [group, "_block"]).select(group, "bound", (F.col("_within") + F.col("_before")).alias("n_keys"))
