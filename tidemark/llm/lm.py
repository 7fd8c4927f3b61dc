"""Language-model scores of documents from the corpus's own n-grams.

Documents are dealt into batches and n-gram keys into shards.  A batch sends
the distinct n-grams it has, with their training counts, to the shards they
belong to; a shard adds up the counts of all batches and answers each with the
totals it asked for.  So the model is as large as the corpus asks for, yet no
task holds more than one batch or one shard of it.  Only shards that a batch
has n-grams for get a message, so messages never outnumber n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import mixed, span_hashes, word_spans

#: Bytes of text in a batch.
BATCH_BYTES = 12 << 20
_CHUNK = 1 << 20
_END = b"\n"
#: The bit that tells a pair's key from a word's.
_PAIR = np.uint64(1)


@dataclass
class Tokens:
    """The tokens of several texts in a row: each text's words, then one end."""

    words: np.ndarray
    pairs: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Tokens:
        found: list[np.ndarray] = []
        words: list[bytes] = []
        lengths, size = [], 0

        def flush() -> None:
            found.append(span_hashes(*word_spans(words)))
            words.clear()

        for text in texts:
            own = text.encode("utf-8", "replace").lower().split() if text else []
            words += own
            words.append(_END)
            lengths.append(len(own) + 1)
            size += len(text or "")
            if size > _CHUNK:
                flush()
                size = 0
        if words:
            flush()
        tokens = np.concatenate(found) if found else np.empty(0, np.uint64)
        end = span_hashes(*word_spans([_END]))
        before = np.append(end, tokens[:-1]) if len(tokens) else tokens
        pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
        return cls(tokens & ~_PAIR, pairs | _PAIR, np.cumsum(lengths))

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams in order, and where each token's word and then each one's pair is among them."""
        return np.unique(np.concatenate([self.words, self.pairs]), return_inverse=True)


@dataclass
class Automaton:
    """A weighted backoff automaton over the n-grams that one batch of documents can meet.

    Every word seen in training is a state.  From state ``h``, the arc of word
    ``w`` has weight ``s(h) * c(h w) / c(h)`` plus what the failure arc would
    give; the failure arc leads to the root with weight ``1 - s(h)``, where
    every word has an arc of its smoothed unigram probability.  ``s(h) = trust *
    c(h) / (c(h) + caution)`` grows with the state's count, so each state's
    probabilities sum to one.
    """

    tokens: int
    types: int
    trust: float = 0.25
    caution: float = 10.0

    def root(self, counts: np.ndarray) -> np.ndarray:
        """log10 probabilities of words at the root."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.types + 1)))

    def traverse(self, words: np.ndarray, pairs: np.ndarray, states: np.ndarray) -> np.ndarray:
        """log10 weight of the step to each token, in text order.

        ``words`` and ``pairs`` count the token and the pair it ends; ``states``
        counts the state it is reached from.  A step depends on no more than
        the word before, so a batch's steps are taken together.
        """
        trust = self.trust * states / (states + self.caution)
        seen = np.divide(pairs, states, out=np.zeros(len(pairs)), where=states > 0)
        return np.log10(trust * seen + (1 - trust) * 10.0 ** self.root(words))


def _shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that sorted keys belong to, and where each one's keys begin."""
    own = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    return own[starts].astype(np.int32), starts


def _requests(shards: int):
    """A batch's distinct n-grams and their training counts, a row for each shard that has some."""

    def ask(table):
        import pyarrow as pa

        tokens = Tokens.of(table["text"].to_pylist())
        learn = np.repeat(table["learn"].to_numpy(zero_copy_only=False).astype(bool), np.diff(tokens.ends, prepend=0))
        keys, own = tokens.ngrams()
        counts = np.bincount(own[np.tile(learn, 2)], minlength=len(keys))
        shard, starts = _shards(keys, shards)
        columns = {"batch": pa.array([table["batch"][0].as_py()] * len(shard), pa.int32()), "shard": pa.array(shard)}
        for name, values in (("ngrams", keys.astype("<u8")), ("counts", counts.astype("<u4"))):
            columns[name] = pa.array([x.tobytes() for x in np.split(values, starts[1:])], pa.binary())
        return pa.table(columns)

    return ask


def _totals(table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's distinct n-grams, their counts over all batches, and where each one asked for is among them."""
    asked = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in table["ngrams"]])
    counts = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table["counts"]])
    keys, own = np.unique(asked, return_inverse=True)
    return keys, np.bincount(own, weights=counts).astype("<u8"), own


def _sizes(table):
    """How many words a shard has seen in training, distinct and in all."""
    import pyarrow as pa

    keys, totals, _ = _totals(table)
    words = totals[(keys & _PAIR) == 0]
    return pa.table({"types": pa.array([int((words > 0).sum())]), "tokens": pa.array([int(words.sum())])})


def _answers(table):
    """The totals over all batches for every n-gram that a batch asked for."""
    import pyarrow as pa

    _, totals, own = _totals(table)
    ends = np.cumsum([len(x.as_py()) // 8 for x in table["ngrams"]])
    answers = [x.tobytes() for x in np.split(totals[own], ends[:-1])]
    return pa.table({"batch": table["batch"], "shard": table["shard"], "totals": pa.array(answers, pa.binary())})


def _scores(trust: float, caution: float, kind: str):
    """Score a batch's documents with the totals that its shards answered."""

    def score(docs, answers):
        import pyarrow as pa

        answers = answers.sort_by("shard")
        tokens = Tokens.of(docs["text"].to_pylist())
        totals = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in answers["totals"]]).astype(float)
        words, pairs = np.split(totals[tokens.ngrams()[1]], 2)
        n = answers["tokens"][0].as_py()
        model = Automaton(n, answers["types"][0].as_py(), trust, caution)
        starts = np.append(0, tokens.ends[:-1])
        # The last token is an end, and a text begins in the state that an end leads to.
        states = np.append(words[-1:], words[:-1])
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_tokens": pa.array(np.diff(tokens.ends, prepend=0), pa.int64()),
            "n_known": pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(starts), n, np.int64)),
            "base_score": pa.array(np.add.reduceat(model.root(words), starts)),
            "score": pa.array(np.add.reduceat(model.traverse(words, pairs, states), starts)),
        })

    return score


def score_documents(docs: DataFrame, learn: Column, trust: float = 0.25, caution: float = 10.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of all whole texts under a model of the rows where ``learn`` is true.

    Words are lower-cased (A-Z) and part at ASCII white space; each text ends in
    one end token, and null counts as empty.  Columns: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigrams) and ``score`` (the automaton's).  With no training rows,
    every word has the same probability.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    batches = max(1, -(-int(size) // BATCH_BYTES))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int")
    dealt = rows.withColumn("batch", batch).repartition("batch")
    kind = rows.schema["doc_id"].dataType.simpleString()
    asked = dealt.groupBy("batch").applyInArrow(_requests(batches), "batch int, shard int, ngrams binary, counts binary").groupBy("shard")
    seen = asked.applyInArrow(_sizes, "types long, tokens long").agg(F.struct(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")))
    answered = asked.applyInArrow(_answers, "batch int, shard int, totals binary").withColumn("seen", seen.scalar())
    answered = answered.select("batch", "shard", "totals", "seen.types", "seen.tokens")
    return dealt.groupBy("batch").cogroup(answered.groupBy("batch")).applyInArrow(
        _scores(trust, caution, kind), f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
