"""The corpus operators against brute-force versions, on rows made up here."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, langid, licenses, lines, lm, packing, pii, shards, simhash
from tidemark.llm.common import Forest, components

DOCS = "doc_id long, text string, line string, version int"
# Words without meaning, so that texts are alike only where a test makes them so.
WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu", "sel") for b in ("mor", "lin", "da", "pex") for c in ("", "n", "st", "ga", "vi")]


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, a very long word, repeated rows and clashing column names."""
    base = [(1, prose(1)), (2, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, " \n\t"), (None, prose(5)), (6, "x" * 50_000), (7, "Grüße 😀 " + prose(7)), (8, "12.5 %")]
    return spark.createDataFrame([(i, t, "l", 1) for i, t in base], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 99), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 99 for i in range(99, 130)}


def test_trie_finds_what_comparing_all_pairs_does():
    random_ = np.random.default_rng(3)
    for _ in range(25):
        base = random_.integers(0, 2**64, 6, np.uint64)[random_.integers(0, 6, 150)]
        for _ in range(int(random_.integers(0, 6))):
            base = base ^ (np.uint64(1) << random_.integers(0, 64, 150).astype(np.uint64))
        prints = np.unique(base)
        a, b = simhash.trie_links(np.zeros(len(prints), int), prints, 4)
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
        assert near[a, b].all()
        root = np.arange(len(prints))
        for x, y in zip(a, b, strict=True):
            root[root == root[x]] = root[y]
        assert all(root[i] == root[j] for i, j in zip(*np.nonzero(near), strict=True))


def test_similar_documents_share_a_component(spark, odd, none):
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd).collect()]
    assert len(got) == odd.count()
    root = {i: c for i, _, c in got}
    assert root[1] == root[2] == 1 and root[3] == root[4] == root[5] == 3
    assert {f for i, f, _ in got if i in (3, 4, 5)} == {0}
    assert simhash.near_duplicates(none).count() == 0


def test_lines_nearly_the_same_stay_once(spark, odd, none):
    line, other = prose(20, 40), prose(21, 40)
    near = line.replace(line.split()[5], "changed", 1).upper() + "!"
    rows = [(1, f"{line}\nok"), (2, f"{other}\n{near}\nok"), (3, line), (4, f"own words here and nowhere else\n\n{line}")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"{line}\nok", 0), 2: (f"{other}\nok", 1), 3: ("", 1), 4: ("own words here and nowhere else\n", 1)}
    kept = lines.dedup_lines(odd)
    assert kept.columns == [*odd.columns, "lines_removed"] and kept.count() == odd.count()
    assert kept.where("doc_id = 3").first().text is None
    assert lines.dedup_lines(none).count() == 0


def variants(seed: int, count: int) -> list[bytes]:
    """Lines of one form that differ in a few words, so some are similar and others nearly so."""
    draw = random.Random(seed)
    form = prose(seed, 14).split()
    found = set()
    while len(found) < count:
        own = list(form)
        for i in draw.sample(range(14), draw.randrange(1, 5)):
            own[i] = draw.choice(WORDS[:8])
        found.add(lines.plain_line(" ".join(own)))
    return sorted(found)


def test_groups_are_joined_wherever_lines_are_similar():
    for seed in range(5):
        own = variants(seed, 120)
        a, b = lines.links_between_groups(own, np.arange(120), 0.8)
        forest = Forest(120)
        forest.link(a, b)
        for i in range(120):
            for j in range(i):
                if lines.jaccard(own[i], own[j]) >= 0.8:
                    assert forest.root[i] == forest.root[j]
        assert all(lines.jaccard(own[i], own[j]) >= 0.8 for i, j in zip(a, b, strict=True))


@pytest.mark.parametrize("cell", [20, 4096])
def test_no_similar_line_of_a_crowded_band_is_missed(spark, monkeypatch, cell):
    monkeypatch.setattr(lines, "BAND_ROWS", cell)
    own = variants(3, 150)
    bands = lines.signature_bands(own)
    forest = Forest(len(own))
    for i in range(len(own)):
        for j in range(i):
            if (bands[i] == bands[j]).any() and lines.jaccard(own[i], own[j]) >= 0.8:
                forest.link(np.array([i]), np.array([j]))
    rows = [(i, x.decode()) for i, x in enumerate(own)]
    got = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 0").collect()
    assert {r.doc_id for r in got} == set(forest.root.tolist())


def test_items_are_found_inside_long_documents(spark, odd, none):
    item, short = prose(30, 30), "sole phrase"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id int, text string")
    edited = " ".join(item.split()[:28])
    docs = [(1, f"{prose(31, 5000)} {item.upper()}, {prose(32, 900)}"), (2, prose(33, 500)), (3, f"a sole, phrase here {edited}"), (4, " ".join(item.split()[:15]))]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 1), (3, 2)}
    assert decontaminate.contaminated(odd, items).count() == 0 == decontaminate.contaminated(none, items).count()
    assert decontaminate.clean_documents(odd, items).count() == odd.count()
    assert decontaminate.contaminated(odd, items.where("false")).count() == 0


def test_packing_loses_no_token_and_pads_little(spark, odd, none):
    from tokenizers import Tokenizer

    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, prose(i, 300 + 37 * i)) for i in range(60)] + [(99, "a<|endoftext|>b")], "doc_id long, text string"))
    pieces = packing.pack(docs).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for row in docs.collect():
        own = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert all(p.doc_tokens == len(ids) for p in own)
    used = 0
    for own in by_sequence.values():
        offset = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == offset
            offset += p.length
        assert offset <= 2048
        used += offset
    assert used > 0.8 * 2048 * len(by_sequence)
    assert packing.pack(none).count() == 0


def test_shards_hold_every_row_once_and_growth_moves_rows_only_into_the_new_one(spark, odd, none):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(500)], "doc_id long, text string")
    rows = shards.read_shards(spark.read.parquet(shards.write_shards(docs, 5))).withColumn("grown", shards.shard_of("doc_id", 6)).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(map(tuple, docs.collect()))
    for shard in range(5):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and [d for _, d in own] != sorted(d for _, d in own)
    assert all(r.grown in (r.shard, 5) for r in rows) and any(r.grown == 5 for r in rows)
    assert spark.read.parquet(shards.write_shards(odd, 3)).count() == odd.count()


def test_scores_match_a_direct_count(spark, odd, none):
    from collections import Counter
    from math import isclose, log10

    texts = {1: "a b a c", 2: "A b", 3: "", 4: None, 5: "a b zz", 6: "\tc  a\n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*(t or "").lower().split(), "</s>"] for i, t in texts.items()}
    words = Counter(w for i in tokens if i != 5 for w in tokens[i])
    pairs = Counter(p for i in tokens if i != 5 for p in zip(["</s>", *tokens[i]], tokens[i]))
    n, v = sum(words.values()), len(words)
    for r in lm.score_documents(docs, F.col("doc_id") != 5).collect():
        own = tokens[r.doc_id]
        root = [(words[w] + 0.1) / (n + 0.1 * (v + 1)) for w in own]
        trust = [0.25 * words[h] / (words[h] + 10) for h in ["</s>", *own[:-1]]]
        seen = [pairs[h, w] / words[h] if words[h] else 0 for h, w in zip(["</s>", *own], own)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), n)
        assert isclose(r.base_score, sum(map(log10, root)), rel_tol=1e-9)
        assert isclose(r.score, sum(log10(t * s + (1 - t) * p) for t, s, p in zip(trust, seen, root)), rel_tol=1e-9)
    assert lm.score_documents(odd, F.lit(True)).count() == odd.count()
    assert lm.score_documents(none, F.lit(True)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, odd, none):
    sounds = {"aa": "lo mi ra sen vo tal".split(), "bb": "krz szt ową ięć chrz dnik".split()}
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choices(sounds[k], k=2)) for _ in range(40)), k) for i, k in enumerate(["aa", "bb"] * 100)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(labelled.where("doc_id < 150"), samples=100)
    got = {r.doc_id: r.lang_pred for r in langid.predict(labelled.where("doc_id >= 150"), model).collect()}
    assert sum(got[i] == k for i, _, k in rows[150:]) >= 48
    found = {r.doc_id: (r.lang_pred, r.score) for r in langid.predict(odd, model).collect()}
    assert all(found[i] == ("und", 0.0) for i in (3, 4, 5, 8)) and found[7][0] in sounds
    assert langid.train(none.withColumn("lang", F.lit("aa"))) is None
    assert langid.predict(odd, None).where("lang_pred <> 'und'").count() == 0


def test_personal_data_has_the_places_that_the_formats_match(spark, odd):
    # Made-up addresses and numbers.
    texts = ["a@b.c_d@e.f x@y.z.w@q.r", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111-1111 1111, 4111111111111112", "+1 (555) 123-4567 😀 +12025550123, 10.0.0.1", "x" * 20_000 + "@" + "b." * 9_000]
    found = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", pii.listed(F.col("base")).alias("s"))
    assert {r.doc_id: r.s for r in found.collect()} == {
        0: "email:0:5,email:5:11,email:12:19", 1: "ip:0:7,ip:8:15", 2: "card:0:19", 3: "phone:0:17,phone:20:32,ip:34:42", 4: "email:0:38000",
    }
    assert pii.find_pii(odd).count() == odd.count()


def added_spans(spark, texts: list[str]) -> list[list[str]]:
    """What the trees accept in each text."""
    found = pii.find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [[s.value for s in r.added] for r in found.orderBy("doc_id").collect()]


def test_common_phone_numbers_without_a_plus_are_reported(spark):
    # Made-up numbers, half of them without a plus; the others are no phone numbers.
    numbers = [f"({200 + i}) 555-{1000 + 7 * i}" for i in range(200)]
    others = ["2024-01-31", "12.05.2019", "10.4.12", "1990-1995", "10.0.0.1", "4111 1111 1111 1111", "12 500"]
    texts = [f"{prose(i, 5)} {'+1 ' * (i % 2)}{n} {prose(i, 5)}" for i, n in enumerate(numbers)] + [f"{prose(i, 5)} {n} {prose(i, 5)}" for i, n in enumerate(others)]
    assert added_spans(spark, texts) == [[n] if i % 2 == 0 else [] for i, n in enumerate(numbers)] + [[]] * len(others)


def proposed_spans(spark, texts: list[str]) -> list[list[str]]:
    """What is put to the trees in each text."""
    found = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    return [[p.span.value for p in r.proposed] for r in found.orderBy("doc_id").collect()]


def test_each_way_to_write_out_an_address_is_found_on_its_own(spark):
    # Made-up addresses.
    ats, dots = [" at ", " (at) ", "[at]", "(AT)", " [AT] "], [".", " dot ", " (dot) ", "[dot]", "(DOT)", " [DOT] "]
    written = [f"jane{a}{name}{d}com" for a in ats for d in dots for name in ("example", "4-you")] + ["jane at example.7zip"]
    assert proposed_spans(spark, [f"mail: {w}, please" for w in written]) == [[w] for w in written]


def test_phone_numbers_with_long_groups_or_no_separators_are_reported(spark):
    # Made-up numbers; the last ones are no phone numbers.
    numbers = ["0301234567", "5551234567", "030 12345678", "0170 1234567", "07700 900123", "030/1234567", "555-123-4567"]
    others = ["order 5551234567", "on 20240131", "at 1700000000", "pi is 3.14159265", "12.05.2019", "52.520008"]
    assert proposed_spans(spark, [f"call {n}, please" for n in numbers]) == [[n] for n in numbers]
    checked = [f"{prose(i, 5)} +1 ({200 + i}) 555-{1000 + 7 * i}" for i in range(100)]
    assert added_spans(spark, [f"call {n}, please" for n in numbers] + others + checked) == [[n] for n in numbers] + [[]] * (len(others) + 100)


def test_addresses_that_are_rare_in_a_large_corpus_teach_how_they_are_written_out(spark):
    # Made-up addresses.
    plain = spark.range(400_000).select(F.col("id").alias("doc_id"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("text"))
    rare = [(-1 - i, f"please write to jane.{'abcdefghijkl'[i % 12]}@example.com") for i in range(480)]
    written = spark.createDataFrame([*rare, (-1000, "please write to john at example dot org")], "doc_id long, text string")
    found = pii.find_pii(plain.unionByName(written)).where("size(added) > 0").collect()
    assert [(r.doc_id, [s.value for s in r.added]) for r in found] == [(-1000, ["john at example dot org"])]


def test_very_many_checked_spans_leave_other_numbers_apart(spark):
    # Made-up numbers and addresses; only the first two of the others are phone numbers.
    text = "concat('and +1 (', 200 + id % 700, ') 555-', 1000 + id % 9000, ' or write to jane', id % 5000, '@example.com from 10.0.', id % 200, '.7')"
    others = ["call 5551234567", "tel. 555-123-4567", "order 5551234567", "at 1700000000", "on 2024-01-31", "52.520008"]
    rows = spark.range(100_000).selectExpr("id as doc_id", f"{text} as text").unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(others)], "doc_id long, text string"))
    found = pii.find_pii(rows).where("size(added) > 0").collect()
    assert {r.doc_id: [s.value for s in r.added] for r in found} == {-1: ["5551234567"], -2: ["555-123-4567"]}


def test_licence_notices_are_named_and_ordinary_text_is_not(spark, odd):
    texts = [f"{prose(1)}\nReleased under the MIT License.", "His driving license was released on Monday.", "Copyright 2019 Foo. Licensed under the Apache License, Version 2.0"]
    rows = spark.createDataFrame([*enumerate(texts), *((10 + i, prose(i)) for i in range(40))], "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.find_notices(rows).collect()}
    assert got == {(0, 1, "MIT"), (2, 0, "Apache")}
    assert licenses.find_notices(odd).count() == 0


def test_licences_are_found_by_identifier_and_in_other_words_than_the_templates(spark):
    notices = {
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
        "// SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note": ["GPL"],
        "# SPDX-License-Identifier: BSD-2-Clause": ["BSD"],
        "/* SPDX-License-Identifier: (LGPL-2.1-or-later OR MPL-1.1) */": ["LGPL", "MPL"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL"],
        "<!-- SPDX-License-Identifier: CC-BY-SA-3.0 -->": ["CC-BY-SA"],
        "SPDX-License-Identifier: CC0-1.0": ["Public domain"],
        "SPDX-License-Identifier: LicenseRef-Unheard-Of": [],
        "This module is licensed under the GNU General Public License, version 2 or later.": ["GPL"],
        "All of our code is released under the MIT License, see below.": ["MIT"],
    }
    rows = spark.createDataFrame([*enumerate(notices), *((100 + i, prose(i)) for i in range(40))], "doc_id long, text string")
    got = sorted((r.doc_id, r.family) for r in licenses.find_notices(rows).collect())
    assert got == [(i, f) for i, families in enumerate(notices.values()) for f in families]
