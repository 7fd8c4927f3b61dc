"""Sets of integer keys: compact stored sets, their differences, and where two tables' keys differ.

A key set has one row per 64 neighbouring keys, ``word`` and ``bits``, so it is
exact, a repeated key counts once, and sets are merged with a bitwise or.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many stretches of keys become a filter that reaches the scan; more are joined.
LISTED = 500


def key_set(rows: DataFrame, key: str, *groups: str) -> DataFrame:
    """The keys of ``rows`` as a set per ``groups``; NULL keys are in none."""
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    return rows.where(F.col(key).isNotNull()).groupBy(*groups, F.shiftright(key, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def merged(sets: DataFrame, *groups: str) -> DataFrame:
    """One set out of several that were stored one after the other."""
    return sets.groupBy(*groups, "word").agg(F.bit_or("bits").alias("bits"))


def keys_only_in(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Keys, one per row, of the first set that the second doesn't have."""
    other = second.select("word", F.col("bits").alias("other"))
    left = first.join(other, "word", "left").select("word", F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("other", F.lit(0)))).alias("bits"))
    bits = F.expr("filter(sequence(0, 63), b -> shiftrightunsigned(bits, b) & 1 = 1)")
    return left.where("bits <> 0").select("word", F.explode(bits).alias("bit")).select((F.shiftleft("word", 6) + F.col("bit")).alias(key))


def in_ranges(rows: DataFrame, key: str, ranges: DataFrame, shift: int) -> DataFrame:
    """Rows whose key lies in one of ``ranges``, numbered by ``key >> shift``.

    A few ranges become a filter, by which Parquet skips the row groups of all
    others.
    """
    found = sorted(r["range"] for r in ranges.limit(LISTED + 1).collect())
    if len(found) > LISTED:
        return rows.join(ranges, F.shiftright(key, shift) == F.col("range"), "left_semi")
    inside, start = F.lit(False), None
    for i, number in enumerate(found):
        start = number if start is None else start
        if i + 1 == len(found) or found[i + 1] > number + 1:
            inside = inside | F.col(key).between(start << shift, (number + 1 << shift) - 1)
            start = None
    return rows.where(inside)


def differing_ranges(first: DataFrame, second: DataFrame, key: str, shifts: Sequence[int] = (20, 12)) -> DataFrame:
    """Ranges of ``2 ** shifts[-1]`` keys in which two tables don't hold the same keys.

    Both tables are summed up per large range, in one row each.  Where the sums
    differ, the next smaller ranges are summed up, and only their rows are
    read.  A range with a repeated key counts as different.
    """
    found, before = None, 0
    for shift in shifts:
        sides = [side if found is None else in_ranges(side, key, found, before) for side in (first, second)]
        signed = [side.select(key, F.lit(sign).alias("sign")) for side, sign in zip(sides, (1, -1), strict=True)]
        sums = signed[0].unionByName(signed[1]).groupBy(F.shiftright(key, shift).alias("range")).agg(
            F.sum("sign").alias("more"), F.bit_xor(F.xxhash64(key)).alias("sum")
        )
        found, before = sums.where("range is not null and (more <> 0 or sum <> 0)").select("range").checkpoint(), shift
    return found


def deleted_keys(kept: DataFrame, source: DataFrame, key: str, shifts: Sequence[int] = (20, 12)) -> DataFrame:
    """Keys of ``kept`` that ``source`` no longer has, found without reading ranges that agree."""
    ranges = differing_ranges(kept, source, key, shifts)
    kept, source = (in_ranges(side.select(key), key, ranges, shifts[-1]) for side in (kept, source))
    return keys_only_in(key_set(kept, key), key_set(source, key), key)
