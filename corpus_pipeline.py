"""Prepare a document corpus for training: language, repeated lines, near-duplicates, benchmark leaks, packing.

``run(spark, folder)`` applies all stages to the ``documents`` table of a
folder.  Each stage takes the documents that the one before kept, as a table
in the session's shared folder, and all but the last return documents with
the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, langid, lines, packing, simhash
from tidemark.llm.common import cut, free_name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language; those with no text or no letters go.

    Where no document names its language, there is none to learn, and all with
    letters stay.
    """
    model = langid.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    key = free_name(docs, "doc_id_")
    found = langid.predict(docs, model).where(F.col("lang_pred") != langid.UNKNOWN)
    return docs.join(found.select(F.col("doc_id").alias(key)).distinct(), docs["doc_id"].eqNullSafe(F.col(key)), "left_semi")


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand elsewhere already; documents that consist of nothing else go."""
    kept = lines.dedup_lines(docs)
    count = kept.columns[-1]
    return kept.where(~((F.col(count) > 0) & (F.trim("text") == ""))).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Rows without an id can't be told apart and stay, as do all rows of a kept id.
    """
    found = simhash.near_duplicates(docs, width=4, most=4)
    kept = found.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    return docs.join(kept.where("not kept"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near_duplicates", unique_documents),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, folder))
    return docs
