"""Benchmark decontamination: short test items found inside long documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.common import PLAIN, shingle_hashes

#: Bytes of item text that one pass over the documents searches for.
PASS_BYTES = 16 << 20


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text without ASCII punctuation."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def shingles(words: list[bytes], width: int) -> set[bytes]:
    """Distinct runs of ``width`` words; a shorter text is one run."""
    width = min(width, len(words))
    return {b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


@dataclass
class SizeClass:
    """Items whose shingles have one width, with the MinHash sketch of each.

    A sketch holds an item's smallest shingle hashes.  An item of ``n``
    shingles misses at most ``n - ceil(threshold * n)`` of them in a document
    that contains it, so one more than that in its sketch is sure to meet one.
    """

    width: int
    hashes: np.ndarray
    items: np.ndarray


def size_classes(texts: list[str], width: int, threshold: float) -> list[SizeClass]:
    """Sketches of all items, by shingle width: items under ``width`` words are one whole run."""
    found: dict[int, tuple[list, list]] = {}
    for item, text in enumerate(texts):
        words = plain_words(text)
        if words:
            hashes = np.unique(shingle_hashes(words, width))
            size = len(hashes) - int(np.ceil(threshold * len(hashes) - 1e-9)) + 1
            into = found.setdefault(min(width, len(words)), ([], []))
            into[0].append(hashes[:size])
            into[1].append(np.full(size, item))
    classes = []
    for own, (hashes, items) in sorted(found.items()):
        merged, owners = np.concatenate(hashes), np.concatenate(items)
        order = np.argsort(merged, kind="stable")
        classes.append(SizeClass(own, merged[order], owners[order]))
    return classes


def _contained(text: str | None, classes: list[SizeClass], items: list[set[bytes]], threshold: float) -> Iterator[tuple[int, float]]:
    """Items of which a document holds at least ``threshold`` of the shingles."""
    words = plain_words(text)
    for own in classes:
        if len(words) < own.width:
            continue
        hashes = shingle_hashes(words, own.width)
        at = np.searchsorted(own.hashes, hashes)
        at[at == len(own.hashes)] = 0
        hits = np.unique(hashes[own.hashes[at] == hashes])
        if len(hits):
            low, high = np.searchsorted(own.hashes, hits), np.searchsorted(own.hashes, hits, "right")
            candidates = sorted({int(i) for a, b in zip(low, high, strict=True) for i in own.items[a:b]})
            whole = shingles(words, own.width)
            for item in candidates:
                share = len(items[item] & whole) / len(items[item])
                if share >= threshold:
                    yield item, share


def _passes(items: DataFrame) -> Iterator[list]:
    """All items, a bounded number of bytes at a time."""
    found, size = [], 0
    for row in items.toLocalIterator():
        found.append(row)
        size += len(row.text.encode("utf-8", "replace")) + 64
        if size >= PASS_BYTES:
            yield found
            found, size = [], 0
    if found:
        yield found


def contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each document and the items it holds.

    An item is held when at least ``threshold`` of its distinct word shingles
    occur in the document, wherever they stand.  Items shorter than a shingle
    must occur as one run of words; items and documents without words match
    nothing.  Repeated rows are reported each.  The documents are read once
    for every ``PASS_BYTES`` of items, so what a task holds stays bounded
    however many items there are.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item_key).alias("item_id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    schema = StructType([docs.schema["doc_id"], items.schema["item_id"], StructField("containment", DoubleType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for rows in _passes(items):
        sent = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))
        found = found.unionByName(docs.mapInArrow(_search(sent, width, threshold, to_arrow_schema(schema)), schema))
    return found


def _search(sent: Broadcast, width: int, threshold: float, schema: pa.Schema):
    """The function that looks for one pass's items in batches of documents."""

    def scan(batches: Iterator) -> Iterator:
        ids, texts = sent.value
        classes = size_classes(texts, width, threshold)
        items = [shingles(plain_words(x), width) for x in texts]
        for batch in batches:
            rows, found, shares = [], [], []
            for i, doc in enumerate(batch["text"]):
                for item, share in _contained(doc.as_py(), classes, items, threshold):
                    rows.append(i)
                    found.append(ids[item])
                    shares.append(share)
            own = batch["doc_id"].take(pa.array(rows, pa.int64())).cast(schema.field(0).type)
            yield pa.RecordBatch.from_arrays([own, pa.array(found, schema.field(1).type), pa.array(shares, pa.float64())], schema.names)

    return scan


def clean_documents(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no item, with all their columns; rows with a null id are kept."""
    return docs.join(contaminated(docs, items, width, threshold).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
