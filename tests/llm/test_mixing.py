"""Source mixtures against targets shared out step by step, on texts made up here."""

import random
import re

import pytest

from tidemark.llm.mixing import mix

DOCS = "doc_id long, text string, source string, size int, copies string"


def shared_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Deal out by weight, stop at the caps, deal the excess again until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, rest = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while rest > 1e-9:
        free = [s for s in names if targets[s] < most * sizes[s]]
        unit = rest / sum(weight[s] for s in free)
        rest = 0.0
        for s in free:
            want = targets[s] + unit * weight[s]
            targets[s] = min(want, most * sizes[s])
            rest += want - targets[s]
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(8)
    rows = [(i, "wort " * int(draw.lognormvariate(3, 1.2)), draw.choice(["a", "a", "a", "a", "b", "c", "é", "Z", None]), 1, "x") for i in range(1500)]
    rows += [(2000, None, "a", 1, "x"), (2001, "", "b", 1, "x"), (2002, " \n\t ", "only blanks", 1, "x"), (2003, "lang " * 5_000, "b", 1, "x")]
    rows += [(2004, "ein Wort\vnoch\x0ceins", "c", 1, "x")] * 3 + [(None, "ohne Nummer", "c", 1, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_sources_meet_their_targets(corpus):
    words = {}
    for r in corpus.collect():
        words[r.source] = words.get(r.source, 0) + len(re.findall(r"[^ \t-\r]+", r.text or ""))
    want = shared_targets(words)
    got = mix(corpus).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((r.doc_id is None, r.doc_id or 0) for r in corpus.collect())
    taken = dict.fromkeys(words, 0)
    for r in got:
        assert r.source_size == words[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.002, abs=2)


def test_reruns_agree_whatever_the_partitions(corpus):
    first = mix(corpus).collect()
    second = mix(corpus.repartition(7)).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_large_classes_are_dealt_in_blocks(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", "'eins zwei drei' as text", "if(id % 3 = 0, 'x', 'y') as source")
    taken = {}
    for r in mix(rows, weights=(1, 1), share=1.0).collect():
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    assert taken["x"] == pytest.approx(45_000, rel=0.01) and taken["y"] == pytest.approx(45_000, rel=0.01)


def test_no_documents_and_no_words(spark):
    assert mix(spark.createDataFrame([], DOCS)).count() == 0
    got = mix(spark.createDataFrame([(1, None, None, 1, "x"), (2, " ", "a", 1, "x")], DOCS)).collect()
    assert [(r.size, r.target, r.copies) for r in got] == [(0, 0.0, 0)] * 2
