"""Harmonic packing of tokenized documents into training sequences."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into pieces before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def token_ids(vocabulary: str):
    """A function from a text to its ids in a byte-level vocabulary file of the ``tokenizers`` library.

    The vocabulary's ranks are read from that file and encoded by ``tiktoken``,
    which gives the same ids several times faster; texts that it can't split
    go through ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer, pre_tokenizers

    whole = Tokenizer.from_file(vocabulary)
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    # The byte-level alphabet: printable characters stand for themselves, other bytes for 256 and on.
    plain = [b for b in range(256) if chr(b) in letters]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t.content: i for i, t in whole.get_added_tokens_decoder().items()}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in whole.get_vocab(with_added_tokens=False).items() if t not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except BaseException as error:  # the split of a very long run can end in a panic
            if isinstance(error, (KeyboardInterrupt, SystemExit)):
                raise
            return whole.encode(text, add_special_tokens=False).ids

    return encode


def cut_lengths(tokens: int, capacity: int, grain: int) -> list[int]:
    """Piece lengths of a document: whole sequences, then halves, quarters and so on down to ``grain``, then the rest."""
    lengths, size = [capacity] * (tokens // capacity), capacity
    rest = tokens % capacity
    while size % 2 == 0 and size // 2 >= grain:
        size //= 2
        if rest >= size:
            lengths.append(size)
            rest -= size
    return lengths + [rest] * (rest > 0)


class HarmonicBins:
    """Open sequences of one worker, one for each class of piece lengths.

    Class ``k`` takes lengths over ``capacity / (k + 1)`` up to ``capacity / k``,
    and each of its sequences takes exactly ``k`` pieces.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list] = defaultdict(list)

    def add(self, length: int, piece: object) -> list | None:
        """Put a piece into its class; returns the sequence's pieces if that filled it."""
        kind = self.capacity // length
        self.open[kind].append((length, piece))
        return self.open.pop(kind) if len(self.open[kind]) == kind else None

    def rest(self) -> Iterator[list]:
        """The pieces of sequences that never filled, largest first into the first that has room."""
        bins: list[tuple[int, list]] = []
        for length, piece in sorted((x for own in self.open.values() for x in own), key=lambda x: -x[0]):
            for i, (used, pieces) in enumerate(bins):
                if used + length <= self.capacity:
                    pieces.append((length, piece))
                    bins[i] = (used + length, pieces)
                    break
            else:
                bins.append((length, [(length, piece)]))
        self.open.clear()
        yield from (pieces for _, pieces in bins)


def pack(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 1, grain: int = 128,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    ``vocabulary`` is a byte-level ``tokenizers`` file (by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``).  A document is its
    text's ids and then ``end_id``; a null text has only the latter.  Documents
    are cut into exact halves, quarters and so on of a sequence and a rest
    under ``grain`` tokens, so full classes have hardly any padding.

    Columns: ``doc_id``, ``start`` and ``length`` of the piece in its document,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  Every partition packs its own documents; one
    task holds at most one open sequence for each class.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encode, bins = token_ids(vocabulary), HarmonicBins(capacity)
        sequence = TaskContext.get().partitionId() << 40
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        out, kind = [], pa.int64()

        def close(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for length, (doc, start, ids, tokens) in pieces:
                out.append((doc, start, length, ids, tokens, sequence, offset))
                offset += length
            sequence += 1

        def batch() -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for rows in batches:
            kind = rows["doc_id"].type
            for doc, value in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                ids = np.array([*encode(value.as_py() or ""), end_id], "<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity, grain):
                    full = bins.add(length, (doc, start, ids[start : start + length].tobytes(), len(ids)))
                    start += length
                    if full:
                        close(full)
                if len(out) >= 2000:
                    yield batch()
        for pieces in bins.rest():
            close(pieces)
        if out:
            yield batch()

    return rows.mapInArrow(place, PIECES.format(rows.schema["doc_id"].dataType.simpleString()))
