"""The operators applied to a folder of tables: documents, embeddings and benchmark items.

Each job takes the session and the folder, reads the whole table and returns
its operator's result, where texts and files are named by sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    collocations as phrases,
    decontaminate,
    embeddings,
    langid,
    licenses,
    lines,
    lm,
    mixing,
    packing,
    pii,
    shards,
    simhash,
    whitening,
)
from tidemark.llm.common import cut


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def remainder(key: str, parts: int) -> F.Column:
    """A fixed share of rows by id, so training and held-out rows never mix."""
    return F.crc32(F.col(key).cast("string")) % parts


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of vectors of the same label, at a cosine of 0.98 or more."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by checked format, their digest, and all spans."""
    found = pii.find_pii(read(spark, folder, "documents"))
    counts = [pii.counted(F.col("base"), kind).alias(f"n_{kind}") for kind in pii.FORMATS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.concat("base", "added")).alias("spans"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that stand elsewhere already, and how many went."""
    return lines.dedup_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of every document that states a licence, with the licence's family."""
    return licenses.find_notices(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item's shingles found."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by SimHash of four-word shingles, at most four bits apart."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), width=4, most=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = langid.train(docs.where(~held_out))
    return langid.predict(docs, model).select("doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = read(spark, folder, "documents")
    found = lm.score_documents(docs, remainder("doc_id", 10) != 0)
    counts = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return found.select("doc_id", F.coalesce(remainder("doc_id", 10) == 0, F.lit(False)).alias("held_out"), *counts)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in 24 shuffled shards, and in which of 25 it would."""
    docs = read(spark, folder, "documents")
    written = shards.written_rows(docs, shards.write_shards(docs, 24))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = written.select("doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), "shard", "bucket", "position")
    return shards.read_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shards.shard_of("doc_id", 25).alias("grown_shard")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of one and a half corpora takes, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along their eight main directions, scaled to variance one, a row for each direction.

    ``deviation`` is null where it passes 64 bits, with some millions of vectors.
    """
    vectors = read(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=8)
    rows = cut(whitening.whiten(vectors, model))
    explained = (model.variances / model.total_variance).tolist() if model else []
    error = whitening.identity_error(rows, len(explained))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language, among those that occur 30 times."""
    return phrases.mine(read(spark, folder, "documents"), longest=4, least=30, most=2000)
