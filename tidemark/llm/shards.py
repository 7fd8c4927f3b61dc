"""Shuffled shards: records scattered into memory-sized buckets, each then shuffled and written."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tidemark.llm.common import free_name, new_folder

#: Bytes of text that one bucket should hold.
BUCKET_BYTES = 24 << 20


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard of a key: of all shards, the one whose hash with the key is largest.

    It depends only on the key, the seed and the number of shards.  One more
    shard takes the keys where its own hash wins and moves no others.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), F.col(key)).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def _fisher_yates(seed: int, bucket: str, position: str):
    """Shuffle a bucket: its rows in a fixed order first, so that a repeated task gives the same."""

    def shuffle(table):
        import pyarrow as pa

        table = table.sort_by([(c, "ascending") for c in ("_draw", "_size")])
        order = np.random.default_rng([seed, table[bucket][0].as_py()]).permutation(len(table))
        return table.take(pa.array(order)).append_column(position, pa.array(np.arange(len(table)), pa.int64())).drop_columns(["_draw", "_size"])

    return shuffle


def write_shards(docs: DataFrame, shards: int, folder: str | None = None, seed: int = 0, key: str = "doc_id", text: str = "text") -> str:
    """Write all rows in random order to ``folder``, one sub-folder ``shard=N`` for each shard.

    The first pass scatters rows by seeded hashes: the key decides the shard,
    and within it one of as many buckets as keep each to about
    ``BUCKET_BYTES``.  The second shuffles every bucket in memory and writes
    it.  Rows carry their ``bucket`` and ``position`` there.  Columns of these
    names are replaced.  Equal rows keep their number; null keys share a shard.
    Returns the folder, by default a new one in the session's shared folder.
    """
    folder = folder or new_folder(docs.sparkSession, "shards")
    docs = docs.drop("shard", "bucket", "position", "_draw", "_size")
    size = F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + 8
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    parts = max(1, -(-int(total) // (shards * BUCKET_BYTES)))
    draw = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text))
    rows = docs.withColumn("shard", shard_of(key, shards, seed)).withColumn("_draw", draw).withColumn("_size", size.cast("long"))
    rows = rows.withColumn("bucket", F.col("shard") * parts + F.pmod("_draw", F.lit(parts)).cast("int"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_draw", "_size").schema) + ", position long"
    shuffled = rows.groupBy("bucket").applyInArrow(_fisher_yates(seed, "bucket", "position"), schema)
    shuffled.write.partitionBy("shard").parquet(folder)
    return folder


def written_rows(docs: DataFrame, folder: str) -> DataFrame:
    """The rows that ``write_shards`` wrote for ``docs``; no rows leave no files, so their columns are given."""
    own = docs.drop("shard", "bucket", "position", "_draw", "_size").schema
    return docs.sparkSession.read.schema(own.add("bucket", IntegerType()).add("position", LongType()).add("shard", IntegerType())).parquet(folder)


def read_shards(docs: DataFrame) -> DataFrame:
    """Written rows with ``slot``, their place in the whole shard: buckets follow one another."""
    sizes = docs.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begin = free_name(docs, "begin")
    starts = sizes.withColumn(begin, F.coalesce(F.sum("n").over(before), F.lit(0))).select("bucket", begin)
    return docs.join(starts, "bucket").withColumn("slot", F.col(begin) + F.col("position")).drop(begin)
