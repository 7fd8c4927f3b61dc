"""Phrase collocations: word sequences that occur together more often than apart.

Phrases are counted length by length.  The frequent ones of one length go to
all tasks as a double-array trie; every text position follows it at the same
time, and where a phrase and the one that begins a word later are both
frequent, the longer phrase they make is a candidate.  Only candidates are
counted, and each task adds up its own before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut, mixed, span_hashes
from tidemark.llm.tries import DoubleArrayTrie

#: Bytes of text that a task works off at once.
CHUNK_BYTES = 2 << 20
#: Words in which a task counts phrases before it passes on their numbers.
CHUNK_WORDS = 500_000
#: Phrases or words that go to the tasks at once; more take several passes.
BROADCAST_ROWS = 4_000_000

_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def _chunks(batches: Iterator) -> Iterator[tuple[list, list]]:
    """Languages and texts of several rows, about ``CHUNK_BYTES`` at a time."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if size > CHUNK_BYTES:
                yield langs, texts
                langs, texts, size = [], [], 0
            langs.append(lang.as_py())
            texts.append(text.as_py().encode("utf-8").lower())
            size += len(texts[-1])
    if texts:
        yield langs, texts


class Words:
    """The words of several texts: their bytes, the piece each stands in, and a hash of word and language."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts), np.uint8)
        kind = _KIND[self.data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        names, of_text = np.unique(np.array(langs, object), return_inverse=True)
        self.langs = names
        self.lang = of_text[np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")]
        spans = [n.encode("utf-8") for n in names]
        ends = np.cumsum([len(s) for s in spans])
        own = span_hashes(np.frombuffer(b"".join(spans), np.uint8), ends - [len(s) for s in spans], ends)
        self.keys = mixed(span_hashes(self.data, self.starts, self.ends) * np.uint64(0x9E3779B97F4A7C15) + own[self.lang]).view(np.int64)


def _count_words(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for langs, texts in _chunks(batches):
        words = Words(langs, texts)
        keys, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
        found = [words.data[a:b].tobytes().decode("utf-8") for a, b in zip(words.starts[first], words.ends[first], strict=True)]
        yield pa.record_batch({"lang": pa.array(words.langs[words.lang[first]], pa.string()), "phrase": pa.array(found, pa.string()), "key": pa.array(keys), "n": pa.array(counts)})


def _hash_words(batches: Iterator) -> Iterator:
    """Texts as hashes of their words, 0 between pieces, and as numbers of words, none known yet."""
    import pyarrow as pa

    for langs, texts in _chunks(batches):
        words = Words(langs, texts)
        new_piece = np.diff(words.pieces, prepend=words.pieces[:1]) > 0
        keys = np.zeros(len(new_piece) + int(new_piece.sum()), np.int64)
        keys[np.arange(len(new_piece)) + np.cumsum(new_piece)] = words.keys
        unknown = np.full(len(keys), -1, np.int32)
        yield pa.record_batch({"keys": pa.array([keys.tobytes()], pa.binary()), "words": pa.array([unknown.tobytes()], pa.binary())})


def _number_words(table):
    """Fill in the numbers of frequent words; ``table`` is a broadcast of their sorted hashes and numbers."""

    def number(batches: Iterator) -> Iterator:
        import pyarrow as pa

        known, ids = table.value
        for batch in batches:
            words = []
            for row, before in zip(batch["keys"], batch["words"], strict=True):
                keys = np.frombuffer(row.as_py(), np.int64)
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                words.append(np.where(known[at] == keys, ids[at], np.frombuffer(before.as_py(), np.int32)).tobytes())
            yield pa.record_batch({"keys": batch["keys"], "words": pa.array(words, pa.binary())})

    return number


def _digits(words: np.ndarray, size: int) -> np.ndarray:
    """Rows of word numbers as rows of bytes, ``size`` for each word."""
    rows = np.ascontiguousarray(words, "<i4")
    return rows.view(np.uint8).reshape(*rows.shape, 4)[..., :size].reshape(len(rows), -1)


def _joined(batches: Iterator) -> Iterator[np.ndarray]:
    """Numbered words of several rows in one array, -1 between rows, about ``CHUNK_WORDS`` at a time."""
    rows, size = [], 0
    for batch in batches:
        for row in batch["words"]:
            rows += [np.frombuffer(row.as_py(), np.int32), np.full(1, -1, np.int32)]
            size += len(rows[-2])
            if size >= CHUNK_WORDS:
                yield np.concatenate(rows)
                rows, size = [], 0
    if rows:
        yield np.concatenate(rows)


def _count_longer(read, trie, numbers, width: int, size: int, whole: bool):
    """Occurrences of candidates: a frequent phrase of ``width`` words and the word after it.

    ``read`` turns a task's rows into numbered words.  ``trie`` and ``numbers`` are broadcast.  If they hold all frequent phrases
    of that length, the phrase that begins a word later must be one too.
    """

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for words in _joined(read(batches)):
            if len(words) <= width:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(words, width)
            known = np.flatnonzero((windows >= 0).all(1))
            found = np.full(len(windows), -1, np.int64)
            ends = trie.value.find(_digits(windows[known], size))
            found[known[ends >= 0]] = numbers.value[ends[ends >= 0]]
            follows = (found[1:] if whole else words[width:]) >= 0
            at = np.flatnonzero((found[:-1] >= 0) & follows)
            keys, counts = np.unique(found[at] << 32 | words[at + width], return_counts=True)
            yield pa.record_batch({"key": pa.array(keys), "n": pa.array(counts)})

    return count


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``id``: 0, 1, 2, ... in the order of the written files."""
    placed = cut(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    begin = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", begin.alias("begin"))
    found = placed.join(starts, part == F.col("part")).withColumn("id", F.col("begin") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    return cut(found.drop("place", "part", "begin"))


def _parts(rows: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
    """Numbered rows in parts of ``BROADCAST_ROWS`` at most, and whether the part is the whole."""
    count = rows.count()
    for begin in range(0, count, BROADCAST_ROWS):
        yield rows.where(F.col("id").between(begin, begin + BROADCAST_ROWS - 1)), count <= BROADCAST_ROWS


def _numbered_texts(texts: DataFrame, words: DataFrame) -> tuple[DataFrame, Callable[[Iterator], Iterator]]:
    """Rows and a function that turns a task's share of them into numbered words.

    Where the vocabulary fits one broadcast, each pass numbers the texts anew:
    that costs less than to store and read them.  Else they are stored, and
    each part of the vocabulary fills in its words.
    """
    context = texts.sparkSession.sparkContext
    stored = None
    for part, whole in _parts(words):
        table = part.select("key", F.col("id").cast("int").alias("id")).orderBy("key").toArrow()
        number = _number_words(context.broadcast((table["key"].to_numpy(), table["id"].to_numpy())))
        if whole:
            return texts, lambda batches: number(_hash_words(batches))
        if stored is None:
            stored = cut(texts.mapInArrow(_hash_words, "keys binary, words binary"))
            spread = max(1, stored.count() // 8)
        stored = cut(stored.repartition(spread).mapInArrow(number, "keys binary, words binary"))
    return (texts.where("false") if stored is None else stored.repartition(spread)), iter


def count_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times, and the number of all words by language.

    ``texts`` has ``lang`` and ``text``, neither null.  Phrases come as rows
    ``(lang, phrase, words, n)``, with ``words`` the numbers of their words.
    """
    context = texts.sparkSession.sparkContext
    counted = cut(texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = _numbered(counted.where(F.col("n") >= least)).withColumn("words", F.array(F.col("id").cast("int")))
    frequent = [words.select("lang", "phrase", "words", "n", "id")]
    source, read = _numbered_texts(texts, words)
    size = max(1, (max(words.count() - 1, 1).bit_length() + 7) // 8)
    for width in range(1, longest):
        pieces = []
        for part, whole in _parts(frequent[-1]):
            table = part.select("id", "words").toArrow()
            rows = table["words"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            trie = context.broadcast(DoubleArrayTrie.of(_digits(rows, size)))
            numbers = context.broadcast(table["id"].to_numpy())
            pieces.append(source.mapInArrow(_count_longer(read, trie, numbers, width, size, whole), "key long, n long"))
        if not pieces:
            break
        found = pieces[0]
        for piece in pieces[1:]:
            found = found.unionByName(piece)
        found = found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        before = frequent[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"), F.col("words").alias("before"))
        last = words.select(F.col("id").alias("last"), F.col("phrase").alias("end"))
        longer = found.select("n", F.shiftright("key", 32).alias("first"), F.col("key").bitwiseAND(F.lit((1 << 32) - 1)).alias("last"))
        longer = longer.join(before, "first").join(last, "last").select(
            "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), F.concat("before", F.array(F.col("last").cast("int"))).alias("words"), "n"
        )
        frequent.append(_numbered(longer))
    phrases = frequent[0].drop("id")
    for longer in frequent[1:]:
        phrases = phrases.unionByName(longer.drop("id"))
    return phrases, total


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with ``l``, ``r`` and ``score`` of the cut that holds them together least."""
    n = F.size("words")
    several = phrases.where(n > 1)
    cuts = several.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), n - 1)).alias("k"))
    first, rest = F.slice("words", 1, F.col("k")), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))
    counts = phrases.select(F.col("words").alias("part"), F.col("n").alias("occurs"))
    cuts = cuts.withColumn("first", first).withColumn("rest", rest)
    cuts = cuts.join(counts.withColumnsRenamed({"part": "first", "occurs": "l"}), "first").join(counts.withColumnsRenamed({"part": "rest", "occurs": "r"}), "rest")
    wide = {c: F.col(c).cast("decimal(20,0)") for c in "alr"}
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _parts_of(words: Column) -> Column:
    """All contiguous parts of at least two words, without the whole."""
    n = F.size(words)
    lengths = F.sequence(F.lit(2), n - 1)
    return F.flatten(F.transform(lengths, lambda m: F.transform(F.sequence(F.lit(1), n - m + 1), lambda i: F.slice(words, i, m))))


def mine(docs: DataFrame, longest: int = 4, least: int = 30, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``most`` strongest phrases of two to ``longest`` words in each language.

    Text is lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    ends, pieces into words at blanks and tabs.  A phrase lies within a piece
    and occurs ``least`` times.  Its score, at most a million, tells how often
    its parts occur together rather than apart, at the cut where that is
    rarest.  Phrases go that mostly (four times in five) occur within a longer
    one.  Columns: ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of the two parts), ``n`` (words in the
    language) and ``score``.  Null and empty texts have no words; repeated rows
    count each time; ties in score go to the more frequent phrase, then by
    code point.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    phrases, total = count_phrases(texts.where(F.length("text") > 0), longest, least)
    phrases = cut(phrases)
    longer = phrases.where(F.size("words") > 2).select("n", F.explode(_parts_of(F.col("words"))).alias("words"))
    within = longer.groupBy("words").agg(F.max("n").alias("within"))
    found = weakest_cuts(phrases).join(within, "words", "left").where("within is null or 5 * within < 4 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(total.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
