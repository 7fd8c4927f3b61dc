"""Vector near-duplicates against all pairs, and the whole pipeline on a small corpus made up here."""

import random

import numpy as np

from tidemark.llm import embeddings


def test_links_and_components_match_comparing_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:25] + draw.normal(0, 0.04, (25, 16)), base[:5], np.repeat(base[:1], 6, 0)])
    labels = [i % 2 for i in range(40)] + [i % 2 for i in range(25)] + [0] * 5 + [0] * 6
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, base[0].tolist(), None), (905, [1.0, 2.0], 0), (906, [], 1)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None])
    links = near.sum(1) - 1
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.95 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(rows)))
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(near, root[None], len(rows)).min(1)
    assert np.mean([got[i].component_id == root[i] for i in range(len(rows))]) >= 0.95
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_drops_copies_and_leaks_and_keeps_the_rest(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return "\n".join(" ".join(draw.choices(words, k=25)) for _ in range(n))

    docs = [(i, text(6)) for i in range(40)]
    item = " ".join(draw.choices(words, k=30))
    docs += [(100, docs[3][1]), (101, docs[3][1]), (102, f"{text(3)}\n{item}\n{text(2)}"), (103, None), (104, "123 456")]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(40))
