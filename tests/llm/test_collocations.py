"""Mined phrases against a plain count of all word sequences, on texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import collocations
from tidemark.llm.tries import DoubleArrayTrie

DOCS = "doc_id long, text string, lang string, phrase int, n string"


def plain(rows, longest: int, least: int, most: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    several = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    within = Counter()
    for (lang, p), a in several.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p):
                    within[lang, p[i:j]] = max(within[lang, p[i:j]], a)
    found = {}
    for (lang, p), a in several.items():
        cuts = [(2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        if 100 * within[lang, p] < 80 * a:
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [
        (lang, rank, p.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["Haus", "am", "See", "und", "Ä", "ß", "new", "york", " x", "12"]
    weights = [9, 8, 7, 6, 3, 2, 2, 2, 1, 1]
    texts = []
    for _ in range(400):
        parts = draw.choices(words, weights, k=draw.randrange(40))
        texts.append(("".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in parts), draw.choice(["de", "de", "en", None])))
    texts += [("new york city hall " * 3, "en")] * 40 + [(None, "de"), ("", "en"), (" .,\n", "fr"), ("ha " * 3000, "de")]
    return texts


@pytest.mark.parametrize("most", [7, 5000])
def test_phrases_match_a_plain_count(spark, rows, most, monkeypatch):
    docs = spark.createDataFrame([(i, t, lang, 0, "") for i, (t, lang) in enumerate(rows)], DOCS).repartition(5)
    got = [tuple(r) for r in collocations.mine(docs, least=12, most=most).collect()]
    assert sorted(got) == sorted(plain(rows, 4, 12, most)) and got


def test_several_passes_find_the_same(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(i, t, lang, 0, "") for i, (t, lang) in enumerate(rows)], DOCS)
    monkeypatch.setattr(collocations, "BROADCAST_ROWS", 11)
    got = [tuple(r) for r in collocations.mine(docs, least=20, most=100).collect()]
    assert sorted(got) == sorted(plain(rows, 4, 20, 100))


def test_no_text(spark):
    assert collocations.mine(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.mine(spark.createDataFrame([(1, None, None, 0, "")], DOCS)).count() == 0


def test_trie_finds_its_keys_and_no_others():
    draw = np.random.default_rng(2)
    for size, width, top in [(0, 2, 9), (1, 3, 256), (40, 2, 4), (9000, 2, 256), (9000, 4, 30)]:
        keys = np.unique(draw.integers(0, top, (size, width), np.uint8), axis=0)
        trie = DoubleArrayTrie.of(keys)
        asked = np.concatenate([keys, draw.integers(0, 256, (500, width), np.uint8)])
        known = {k.tobytes(): i for i, k in enumerate(keys)}
        assert trie.find(asked).tolist() == [known.get(a.tobytes(), -1) for a in asked]
