"""Double-array tries over keys of equal length, built and followed in numpy for many keys at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes with more children get 256 cells of their own; what they leave free goes to others.
_DENSE = 32


@dataclass
class DoubleArrayTrie:
    """Cells of a trie whose keys are rows of bytes.

    The child of cell ``s`` for byte ``b`` is cell ``base[s] ^ b``, provided
    that ``parent`` there is ``s``.  ``number`` tells which key ends at a cell.
    The last 256 cells belong to no node and lead nowhere.
    """

    base: np.ndarray
    parent: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> DoubleArrayTrie:
        """A trie of the distinct rows of a matrix of bytes, numbered as given."""
        order = np.lexsort(keys.T[::-1])
        node, parents, labels = np.zeros(len(keys), np.int64), [], []
        nodes = 1
        for byte in keys[order].T:
            new = np.append(True, (node[1:] != node[:-1]) | (byte[1:] != byte[:-1]))[: len(keys)]
            parents.append(node[new])
            labels.append(byte[new])
            node = np.cumsum(new) - 1 + nodes
            nodes += int(new.sum())
        parent, label = np.concatenate(parents), np.concatenate(labels).astype(np.int64)
        degree = np.bincount(parent, minlength=nodes)
        base, cells = _place(np.cumsum(degree) - degree, degree, label)
        cell = np.append(0, base[parent] ^ label)
        found = cls(*(np.full(cells + 256, value, np.int32) for value in (cells, -1, -1)))
        inner = degree > 0
        found.base[cell[inner]] = base[inner]
        found.parent[cell[1:]] = cell[parent]
        found.number[cell[node]] = order
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each row of bytes, -1 where it is no key; all rows take a step at a time."""
        nowhere = len(self.base) - 256
        at = np.zeros(len(keys), np.int32)
        for byte in keys.T:
            to = self.base[at] ^ byte
            at = np.where(self.parent[to] == at, to, np.int32(nowhere))
        return self.number[at]


def _children(first: np.ndarray, degree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the children of several nodes, and where each node's begin."""
    starts = np.cumsum(degree) - degree
    return np.arange(degree.sum()) + np.repeat(first - starts, degree), starts


def _place(first: np.ndarray, degree: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for each node so that no two children share a cell, and the number of cells.

    Nodes with many children come first.  All that are left try a random base
    at once; of two that want a cell, the earlier one gets it.  When few find
    room, cells are added.  Single children fill the gaps.
    """
    draw = np.random.default_rng(0)
    base = np.zeros(len(degree), np.int64)
    dense = np.flatnonzero(degree > _DENSE)
    base[dense] = 256 * np.arange(1, len(dense) + 1)
    few = np.flatnonzero((degree > 1) & (degree <= _DENSE))
    few = few[np.argsort(-degree[few], kind="stable")]
    used = np.zeros(256 * (len(dense) + 1 + int(degree[few].sum()) // 128), bool)
    used[0] = True
    own, _ = _children(first[dense], degree[dense])
    used[np.repeat(base[dense], degree[dense]) ^ label[own]] = True
    while len(few):
        own, starts = _children(first[few], degree[few])
        tried = draw.integers(0, len(used), len(few))
        cells = np.repeat(tried, degree[few]) ^ label[own]
        who = np.repeat(np.arange(len(few)), degree[few])
        claimed = np.empty(len(used), np.int64)
        claimed[cells[::-1]] = who[::-1]
        fits = np.logical_and.reduceat(~used[cells] & (claimed[cells] == who), starts)
        base[few[fits]] = tried[fits]
        used[cells[np.repeat(fits, degree[few])]] = True
        if fits.mean() < 0.1:
            used = np.append(used, np.zeros(256 * (1 + len(cells) // 128), bool))
        few = few[~fits]
    single = np.flatnonzero(degree == 1)
    free = np.flatnonzero(~used)
    if len(free) < len(single):
        more = 256 * -(-(len(single) - len(free)) // 256)
        free = np.append(free, np.arange(len(used), len(used) + more))
        used = np.append(used, np.zeros(more, bool))
    base[single] = free[: len(single)] ^ label[first[single]]
    return base, len(used)
