"""Near-duplicate vectors through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Forest, components, cut, in_cells

#: Nearest pivots that describe a vector, and how many of them two similar vectors share at least.
NEAREST, SHARED = 8, 2
MOST_PIVOTS = 4096
#: Vectors that one task compares within an inverted list; longer lists are dealt over several.
LIST_ROWS = 8192
_TILE = 1024


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    values = np.asarray(values, np.float64)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def choose_pivots(vectors: list, dimensions: int, least: float) -> np.ndarray:
    """Reference points of one dimension: sampled vectors well apart, and random ones where there are too few.

    Pivots stand three times as far apart as linked vectors may.  Else a dense
    group would bring many pivots, and its vectors would order them at random.
    """
    sample = unit_rows(np.reshape(vectors, (-1, dimensions))) if vectors else np.empty((0, dimensions))
    apart = np.cos(min(np.pi, 3 * np.arccos(least)))
    free, chosen = np.ones(len(sample), bool), []
    for i in range(len(sample)):
        if free[i]:
            chosen.append(sample[i])
            free &= sample @ sample[i] < apart
    more = np.random.default_rng(dimensions).normal(size=(max(0, 4 * NEAREST - len(chosen)), dimensions))
    return unit_rows(np.concatenate([np.reshape(chosen, (-1, dimensions)), more]))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the ``NEAREST`` closest pivots, the closest first."""
    closeness = vectors @ pivots.T
    best = np.argpartition(-closeness, NEAREST - 1, axis=1)[:, :NEAREST]
    order = np.argsort(-np.take_along_axis(closeness, best, 1), axis=1, kind="stable")
    return np.take_along_axis(best, order, 1)


def list_links(pivot: int, vectors: np.ndarray, pivots: np.ndarray, side: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links within one inverted list: for each vector, how many others, and a root it is connected to.

    Candidates share ``SHARED`` pivots or more; their cosines decide.  A pair
    that meets in several lists counts in that of its smallest shared pivot.
    """
    n = len(vectors)
    names, place = np.unique(pivots, return_inverse=True)
    has = np.zeros((n, len(names)), np.float32)
    has[np.arange(n)[:, None], place.reshape(n, -1)] = 1
    before = has[:, names < pivot]
    links, forest = np.zeros(n, np.int64), Forest(n)
    for i in range(0, n, _TILE):
        for j in range(i, n, _TILE):
            a, b = slice(i, i + _TILE), slice(j, j + _TILE)
            near = vectors[a] @ vectors[b].T >= least
            near &= (has[a] @ has[b].T >= SHARED) & (before[a] @ before[b].T == 0)
            near &= (side[a][:, None] == 0) | (side[a][:, None] != side[b][None])
            if i == j:
                np.fill_diagonal(near, False)
            links[a] += near @ copies[b]
            if i != j:
                links[b] += copies[a] @ near
            x, y = np.nonzero(near)
            forest.link(x + i, y + j)
    return links, forest.root


def _postings(pivots: dict[int, np.ndarray]):
    """Vectors to one row for each of their nearest pivots."""

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                near = nearest_pivots(unit_rows(np.stack(rows["embedding"].to_numpy(zero_copy_only=False))), pivots[int(size)])
                again = rows.take(pa.array(np.repeat(np.arange(len(near)), NEAREST)))
                orders = pa.array(list(np.repeat(near, NEAREST, axis=0).astype(np.int32)), pa.list_(pa.int32()))
                columns = [again[c] for c in ("id", "space", "copies", "embedding")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(near.ravel().astype(np.int32)), orders], ["id", "space", "copies", "embedding", "pivot", "pivots"])

    return scan


def _compare(least: float):
    """Inverted lists to ``(id, links, root)`` for every vector that has links there."""

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found).sort_by([("list", "ascending"), ("cell", "ascending")])
        names = np.stack([table["list"].to_numpy(), table["cell"].to_numpy()], 1)
        starts = np.flatnonzero(np.append(True, (names[1:] != names[:-1]).any(1)))
        for a, b in zip(starts, np.append(starts[1:], len(table)), strict=True):
            if b - a > 1:
                own = table.slice(a, b - a)
                ids = own["id"].to_numpy()
                links, root = list_links(
                    own["pivot"][0].as_py(), unit_rows(np.stack(own["embedding"].to_numpy())), np.stack(own["pivots"].to_numpy()),
                    own["side"].to_numpy(), own["copies"].to_numpy(), least,
                )
                some = links > 0
                if some.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[root[some]])], ["id", "links", "root"])

    return scan


def near_duplicates(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    Vectors of the same label (not null) are linked when their cosine is
    ``least`` or more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable through links, and the row
    that has this id is ``kept``.  Vectors that are null, empty or zero, or
    have a component that is null or not finite, link with nothing, as do
    vectors of different lengths.

    Equal vectors are compared once.  Pivots are a sample of four times the
    root of the number of vectors, ``MOST_PIVOTS`` at most; every vector is
    listed under its ``NEAREST`` closest pivots.  Two vectors that share fewer
    than ``SHARED`` of these are not found; at a cosine of 0.98 hardly any do.
    """
    value = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), value.alias("embedding"), F.col(label).alias("label"))
    usable = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = rows.withColumn("space", F.when(usable, F.xxhash64("label", F.size("embedding")))).withColumn(
        "twin", F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "label", "embedding").alias("b")))
    )
    twins = cut(
        rows.where("twin is not null").groupBy("twin").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("space").alias("space"), F.min("embedding").alias("embedding")
        ).withColumn("size", F.size("embedding"))
    )
    sizes = [r["size"] for r in twins.select("size").distinct().collect()]
    count = min(MOST_PIVOTS, int(4 * twins.count() ** 0.5) + NEAREST)
    sample = twins.select("size", "embedding").orderBy(F.xxhash64("id")).limit(count).collect()
    pivots = {n: choose_pivots([r.embedding for r in sample if r["size"] == n], n, least) for n in sizes}
    lists = twins.mapInArrow(_postings(pivots), "id long, space long, copies long, embedding array<double>, pivot int, pivots array<int>")
    lists = in_cells(cut(lists.withColumn("list", F.xxhash64("space", "pivot"))), "list", "id", LIST_ROWS)
    found = cut(lists.repartition("list", "cell").mapInArrow(_compare(least), "id long, links long, root long"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = cut(twins.select("twin", "id", "copies").join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left"))
    component = F.coalesce("root", "id", "vec_id")
    return rows.select("vec_id", "twin").join(known, "twin", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
