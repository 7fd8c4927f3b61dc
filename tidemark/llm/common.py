"""Shared storage, text hashing and connected components for the operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A local session without one gets a temporary folder; a cluster must name
    shared storage in ``spark.checkpoint.dir``.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Write the rows to shared storage and go on from there, so a lost executor costs no earlier work."""
    folder = new_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


# Text as bytes: words and hashes of spans, whole texts at a time.

#: Lower-cases A-Z and turns ASCII punctuation into blanks; bytes of other letters stay.
PLAIN = bytes(
    i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32
    for i in range(256)
)
_CODES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans of a byte array; equal spans hash alike wherever they stand.

    ``starts`` and ``ends`` rise.  Long arrays are worked off in blocks.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        part = data[low : int(ends[to - 1])]
        power, inverse = _base_powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * power[: len(part)], out=sums[1:])
        first = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[first]) * inverse[first]
        at = to
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def word_spans(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words joined by single blanks as a byte array, with each word's start and end."""
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data)) if words else np.empty(0, np.int64)
    starts = np.append(0, ends[:-1] + 1) if words else ends
    return data, starts, ends


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words in order; a shorter text is one run, an empty one none."""
    data, starts, ends = word_spans(words)
    width = min(width, len(words))
    return span_hashes(data, starts[: len(words) - width + 1], ends[width - 1 :]) if words else np.empty(0, np.uint64)


# Groups.


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: one row ``(node, root)`` for every linked node.

    Distributed union-find.  Each round hooks every node's larger neighbours
    under the smallest one it knows, then does the same for the nodes above
    it, so trees flatten into stars around the smallest node.  Only sums and
    minima are grouped by node, and the joins can be split where a node has
    very many links.
    """
    edges = cut(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while not _stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = cut(large.where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
        )
        edges = cut(small.select("e.u", "e.v").where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _stars(edges: DataFrame) -> bool:
    """Whether every node hangs under one root that hangs under nothing."""
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("u").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("v").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")
    )
    roles = ends.groupBy("e.n").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return roles.where("up + down > 1").isEmpty()


def in_cells(rows: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """Add columns ``cell`` and ``side`` that split groups of ``key`` with over ``limit`` rows.

    The rows of a large group are dealt into blocks by a hash of ``item``, and
    a row goes to the cell of its block with every block.  So a cell has about
    twice ``limit`` rows at most, and any two rows of a group meet exactly once
    as rows of side 0 both, or of sides 1 and 2.  Smaller groups are one cell,
    of side 0.
    """
    sizes = cut(rows.groupBy(key).count().where(F.col("count") > limit))
    mine = F.pmod(F.xxhash64(F.lit(7), F.col(item)), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, key, "left")
        .withColumn("blocks", F.coalesce(F.ceil(F.col("count") / F.lit(limit)).cast("int"), F.lit(1)))
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("cell", F.least("mine", "other") * F.col("blocks") + F.greatest("mine", "other"))
        .withColumn("side", F.expr("case when mine = other then 0 when mine < other then 1 else 2 end"))
        .drop("count", "blocks", "mine", "other")
    )


def whole_partition(batches: Iterator) -> dict[str, np.ndarray]:
    """The columns of all Arrow batches of one task as numpy arrays."""
    import pyarrow as pa

    found = list(batches)
    if not found:
        return {}
    table = pa.Table.from_batches(found)
    return {name: table[name].to_numpy() for name in table.column_names}


class Forest:
    """Union-find over positions 0..n-1, for links that come in numpy arrays."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
