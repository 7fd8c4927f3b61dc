"""Queries over a folder of tables, where tables are empty or lack labels."""

import zlib

import pytest

from tidemark.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = ["Guten Morgen, liebe Welt", "", None, "eins zwei drei\nvier", "ß", "eins zwei drei\nvier"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    rows = [(i, t, None, None if i % 2 else "web", 0) for i, t in enumerate(TEXTS)]
    for name, docs in (("some", rows), ("none", [])):
        spark.createDataFrame(docs, DOCS).write.parquet(f"{root}/{name}/documents.parquet")
        vectors = [(i, [i * 0.5, 1.0 - i * i], 1) for i in range(len(docs))]
        spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/{name}/embeddings.parquet")
    return root


def test_shards(spark, folders):
    got = queries.shuffled_shards(spark, f"{folders}/some").collect()
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.size for r in got} == {i: len(d) + 8 for i, d in data.items()}
    assert all(r.text_crc32 == (zlib.crc32(data[r.doc_id]) if TEXTS[r.doc_id] is not None else None) for r in got)
    assert all(r.law == "key" and r.grown_shard in (r.shard, 24) for r in got)
    assert queries.shuffled_shards(spark, f"{folders}/none").count() == 0


@pytest.mark.parametrize("name", ["source_mixture", "collocations", "whitened_vectors"])
def test_without_rows(spark, folders, name):
    assert getattr(queries, name)(spark, f"{folders}/none").count() == 0


def test_mixture_and_whitening_columns(spark, folders):
    mixed = {r.doc_id: r for r in queries.source_mixture(spark, f"{folders}/some").collect()}
    assert {i: r["size"] for i, r in mixed.items()} == {0: 4, 1: 0, 2: 0, 3: 4, 4: 1, 5: 4}
    assert {r.source_size for i, r in mixed.items() if i % 2} == {8} and mixed[2].taken == 0
    rows = queries.whitened_vectors(spark, f"{folders}/some").collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(len(TEXTS)) for c in (1, 2)]
    assert {r.n for r in rows} == {6} and len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9
    assert sum({r.explained for r in rows}) == pytest.approx(1)


def test_language_stage_keeps_unlabelled_texts(spark, folders):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folders}/some/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, str(folders))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5] and kept.columns == docs.columns
