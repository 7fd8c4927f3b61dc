"""SimHash near-duplicates: word-shingle fingerprints joined through a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Forest, components, cut, in_cells, whole_partition

BITS = 64
#: Fingerprints that share their key bits, at which further key bits pay off.
GROUP_ROWS = 256
#: Fingerprints that one task compares within a group; larger groups are dealt over several.
CELL_ROWS = 1_000_000
_PAIRS = 1 << 20


def fingerprint(text: str | None, width: int = 4) -> int:
    """64-bit SimHash of a whole text's word shingles, as a signed integer.

    A-Z are lower-cased, words part at ASCII white space, repeated shingles
    count each time and shingles are hashed by XXH64 with seed 42.  A text of
    fewer than ``width`` words is one shingle; an empty or null text gives 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
    starts = np.append(0, ends[:-1] + 1)
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    set_bits, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=True)
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    bits = np.packbits(set_bits * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, with the fingerprint as a long."""

    def scan(frames: Iterator) -> Iterator:
        for frame in frames:
            frame["fingerprint"] = [fingerprint(x, width) for x in frame.pop("text")]
            yield frame

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"doc_id {kind}, fingerprint long")


def trie_links(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all pairs of one key at ``most`` or fewer differing bits.

    The sorted fingerprints of a key are the leaves of a binary trie, walked a
    byte of levels at a time.  From the deepest nodes up, the children of each
    node are paired; pairs descend together, add up their differing bits and
    are dropped once over ``most``.  A pair of nodes whose leaves are all
    joined already needs no visit, so dense groups cost little more than
    their size.  Returns positions ``(a, b)`` of linked fingerprints, enough to
    connect every pair within reach.
    """
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    n = len(prints)
    forest, found = Forest(n), []
    # starts[d]: first leaf of every node at depth d; node[d]: each leaf's node there.
    changes = keys[1:] != keys[:-1]
    starts, node = [], []
    for depth in range(9):
        if depth:
            shift = np.uint64(64 - 8 * depth)
            changes = changes | ((prints[1:] >> shift) != (prints[:-1] >> shift))
        starts.append(np.append(0, np.flatnonzero(changes) + 1))
        node.append(np.append(0, np.cumsum(changes)))
    ends = [np.append(s[1:], n) for s in starts]
    # The children of a node at depth d are nodes first[d][node] up to last[d][node] at d + 1.
    first = [node[d + 1][starts[d]] for d in range(8)]
    last = [node[d + 1][ends[d] - 1] + 1 for d in range(8)]

    def unjoined(depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs of nodes that are not yet wholly within one tree of the forest."""
        low = np.minimum.reduceat(forest.root, starts[depth])
        high = np.maximum.reduceat(forest.root, starts[depth])
        return (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b]))

    def descend(depth: int, a: np.ndarray, b: np.ndarray, bits: np.ndarray) -> None:
        """Follow pairs of nodes at ``depth`` with ``bits`` differing bits so far."""
        for at in range(0, len(a), _PAIRS):
            x, y, spent = a[at : at + _PAIRS], b[at : at + _PAIRS], bits[at : at + _PAIRS]
            keep = unjoined(depth, x, y)
            x, y, spent = x[keep], y[keep], spent[keep]
            leaf = (ends[depth][x] - starts[depth][x] == 1) & (ends[depth][y] - starts[depth][y] == 1) if depth < 8 else np.ones(len(x), bool)
            i, j = starts[depth][x[leaf]], starts[depth][y[leaf]]
            near = np.bitwise_count(prints[i] ^ prints[j]) <= most
            forest.link(i[near], j[near])
            found.append((i[near], j[near]))
            if not leaf.all():
                x, y, spent = x[~leaf], y[~leaf], spent[~leaf]
                wide = last[depth][y] - first[depth][y]
                counts = (last[depth][x] - first[depth][x]) * wide
                cuts = np.searchsorted(np.cumsum(counts), np.arange(_PAIRS, counts.sum() + _PAIRS, _PAIRS))
                for lo, hi in zip(np.append(0, cuts[:-1] + 1), cuts + 1, strict=True):
                    part = slice(lo, min(hi, len(x)))
                    if part.start >= part.stop:
                        continue
                    pair = np.repeat(np.arange(part.start, part.stop), counts[part])
                    step = np.arange(len(pair)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
                    c = first[depth][x[pair]] + step // wide[pair]
                    d = first[depth][y[pair]] + step % wide[pair]
                    visit(depth + 1, c, d, spent[pair])

    def visit(depth: int, a: np.ndarray, b: np.ndarray, bits: np.ndarray) -> None:
        """Add what the last byte of the nodes' paths differs in, prune and go on."""
        differ = (prints[starts[depth][a]] ^ prints[starts[depth][b]]) >> np.uint64(64 - 8 * depth)
        bits = bits + np.bitwise_count(differ & np.uint64(255))
        keep = bits <= most
        if keep.any():
            descend(depth, a[keep], b[keep], bits[keep])

    for depth in range(7, -1, -1):
        # Each node at this depth: every pair of its children, a bounded number of pairs at a time.
        kids = last[depth] - first[depth]
        many = np.flatnonzero(kids > 1)
        for apart in range(1, int(kids.max(initial=1))):
            many = many[kids[many] > apart]
            width = kids[many] - apart
            a = np.repeat(first[depth][many] - (np.cumsum(width) - width), width) + np.arange(width.sum())
            visit(depth + 1, a, a + apart, np.zeros(len(a), np.uint8))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return order[a], order[b]


def _key_blocks(n: int, most: int) -> tuple[int, int]:
    """Into how many blocks to cut fingerprints, and how many of them pairs within reach must share."""
    blocks = most + 1
    while blocks < most + 5 and n >> (BITS * (blocks - most) // blocks) > GROUP_ROWS:
        blocks += 1
    return blocks, blocks - most


def _keys(column: Column, blocks: int, shared: int) -> Column:
    """For every choice of ``shared`` blocks, the fingerprint with all other bits cleared, and the choice."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept) for kept in combinations(range(blocks), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.explode(F.array(*[F.xxhash64(F.lit(i), column.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)]))


def near_prints(prints: DataFrame, most: int = 4) -> DataFrame:
    """Links ``(a, b)`` between ids of distinct fingerprints at most ``most`` bits apart.

    ``prints`` has ``id`` and ``fingerprint``.  Two fingerprints that differ in
    ``most`` bits agree on at least one of ``most + 1`` blocks of bits, so each
    is sent to one group for each block, where a trie finds the pairs.  With
    more fingerprints, more and smaller blocks of which several must agree
    keep the groups small.  Links connect all pairs within reach, directly or
    through others.
    """

    def join(batches: Iterator) -> Iterator:
        import pyarrow as pa

        rows = whole_partition(batches)
        if rows:
            a, b = trie_links(rows["group"], rows["fingerprint"].astype(np.int64).view(np.uint64), most)
            yield pa.RecordBatch.from_pydict({"a": rows["id"][a], "b": rows["id"][b]})

    blocks, shared = _key_blocks(prints.count(), most)
    rows = in_cells(prints.withColumn("key", _keys(F.col("fingerprint"), blocks, shared)), "key", "id", CELL_ROWS)
    dealt = rows.select("id", "fingerprint", F.xxhash64("key", "cell").alias("group")).repartition("group")
    return dealt.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, most: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``most`` bits are linked;
    ``component_id`` is the smallest id reachable through links.  Null and
    empty texts have fingerprint 0 and link like any other.  Rows with a null
    id keep their fingerprint and get the smallest id they reach, or null.
    """
    rows = cut(fingerprints(docs, width, key, text))
    prints = cut(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).withColumn("id", F.col("fingerprint")))
    roots = components(near_prints(prints.select("id", "fingerprint"), most))
    named = prints.join(roots, prints.id == roots.node, "left").withColumn("root", F.coalesce("root", "id"))
    lowest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = cut(named.join(lowest, "root").select("fingerprint", "component_id"))
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
