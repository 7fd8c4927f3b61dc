"""Whitening of embeddings: their main directions, each scaled to variance one.

Every task reduces its centred rows to a small triangular factor, and factors
are merged in groups until one is left.  From there on all work is on one
matrix as large as a vector is long: Householder reflections make it
bidiagonal, the differential qd algorithm with shifts finds its singular
values to full relative accuracy, and twisted factorisations give the
direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut

#: Entries are counted in steps of 1/1024, so that sums and deviations are exact.
STEPS = 1024
#: Larger entries are no use in an embedding; they would leave the range of exact sums.
LARGEST = float(1 << 20)
#: Triangular factors that one task merges.
MERGED = 16
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """A fitted transformation: ``rows`` vectors with ``sums`` per dimension, counted in steps."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray  # one unit column for each component
    variances: np.ndarray
    total_variance: float

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """Rows minus the mean, times the number of rows: whole numbers."""
        return self.rows * steps - self.sums

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.rows) @ (self.directions / np.sqrt(self.variances))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers up to ``LARGEST`` in size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))), F.lit(False))


def _steps(vectors) -> np.ndarray:
    """An Arrow list column of vectors of one length as whole numbers of steps."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(len(vectors), -1)


def _sums(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        if len(batch):
            steps = _steps(batch["vector"])
            yield pa.record_batch({"rows": pa.array([len(steps)]), "sums": pa.array([steps.sum(0)], pa.list_(pa.int64()))})


def _factors(model: Whitening):
    """The triangular factor of each task's centred rows."""

    def reduce(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        factor = np.empty((0, len(model.sums)))
        for batch in batches:
            if len(batch):
                centred = model.deviations(_steps(batch["vector"])) / model.rows
                factor = np.linalg.qr(np.concatenate([factor, centred]), mode="r")
        if len(factor):
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()]), "factor": pa.array([factor.tobytes()], pa.binary())})

    return reduce


def _matrix(factor: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(factor).reshape(-1, dimensions)


def _merge(dimensions: int):
    def merge(table):
        import pyarrow as pa

        rows = table.sort_by("part")
        factor = np.linalg.qr(np.concatenate([_matrix(f.as_py(), dimensions) for f in rows["factor"]]), mode="r")
        return pa.table({"part": pa.array([rows["part"][0].as_py() // MERGED]), "factor": pa.array([factor.tobytes()], pa.binary())})

    return merge


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U' A V`` for a square ``A``, and the orthogonal ``V``."""
    a, right = matrix.copy(), np.eye(len(matrix))
    for i in range(len(a)):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < len(a):
            v = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A lower bound of the smallest value: one over the trace of the inverse."""
    d = q[0]
    trace = 1 / d
    for k in range(len(e)):
        d *= q[k + 1] / (d + e[k])
        trace += 1 / d
    return (1 - 8 * len(q) * _EPS) / trace


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transformation; None if the shift was too large."""
    d, new_q, new_e = q[0] - shift, [], []
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squared singular values of a bidiagonal matrix without zeros on its diagonal, in no order."""
    found = []
    blocks = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            gaps = [k for k in range(len(e)) if e[k] <= _EPS**2 * (shifted + min(q[k], q[k + 1]))]
            if gaps:
                k = gaps[-1]
                blocks.append((q[: k + 1], e[:k], shifted))
                q, e = q[k + 1 :], e[k + 1 :]
                continue
            shift = _safe_shift(q, e) if min(q) > 0 else 0.0
            if shifted + shift == shifted:
                shift = 0.0
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 2 if shift > _EPS * shifted else 0.0
            (q, e), shifted = step, shifted + shift
        found.append(q[0] + shifted)
    return found


def singular_direction(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for a squared singular value.

    The matrix ``B'B - value`` is factored from both ends.  Where the two
    factorisations meet with the smallest remainder, the vector has a large
    entry, and from there it follows by multiplications alone.
    """
    n = len(diagonal)
    d, low = diagonal**2, above / diagonal[:-1]
    tiny = _EPS * value
    down, up = np.empty(n), np.empty(n)
    left, right = np.empty(n - 1), np.empty(n - 1)
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        left[i] = d[i] * low[i] / ((down[i] + d[i]) or tiny)
        down[i + 1] = left[i] * low[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / ((d[i] * low[i] ** 2 + up[i + 1]) or tiny)
        right[i] = low[i] * ratio
        up[i] = up[i + 1] * ratio - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -left[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -right[i] * z[i]
    return z / np.linalg.norm(z)


def main_directions(factor: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a triangular factor, and their right singular vectors as columns.

    Values that are zero but for rounding are left out.
    """
    size = factor.shape[1]
    square = np.zeros((size, size))
    square[: len(factor)] = factor
    diagonal, above, right = bidiagonal(square)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((size, 0))
    diagonal = np.where(np.abs(diagonal) < _EPS * scale, _EPS * scale, diagonal)
    # Where nothing links two parts, their equal values keep separate directions.
    cuts = np.flatnonzero(np.abs(above) <= _EPS * scale) + 1
    found = []
    for part in np.split(np.arange(size), cuts):
        of_part = diagonal[part], above[part[:-1]]
        found += [(value, part, of_part) for value in squared_singular_values(*of_part)]
    found.sort(key=lambda f: -f[0])
    found = [f for f in found[:components] if f[0] > (size * _EPS * scale) ** 2]
    directions = np.zeros((size, len(found)))
    for k, (value, part, of_part) in enumerate(found):
        directions[part, k] = singular_direction(*of_part, value)
    return np.array([f[0] for f in found]), np.linalg.qr(right @ directions)[0]


def fit(vectors: DataFrame, components: int = 8, column: str = "embedding") -> Whitening | None:
    """Mean and main directions of all usable vectors; None if there are none.

    Only vectors of the most common length count (of several, the longest).
    """
    rows = vectors.select(F.col(column).alias("vector")).where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return None
    rows = rows.where(F.size("vector") == length["length"])
    partial = rows.mapInArrow(_sums, "rows long, sums array<long>")
    sums = partial.select("rows", F.posexplode("sums")).groupBy("pos").agg(F.sum("rows").alias("rows"), F.sum("col").alias("sum")).orderBy("pos").collect()
    model = Whitening(sums[0]["rows"], np.array([s["sum"] for s in sums]), np.empty((len(sums), 0)), np.empty(0), 0.0)
    kind = "part long, factor binary"
    factors = cut(rows.mapInArrow(_factors(model), kind))
    while factors.count() > 1:
        factors = cut(factors.groupBy(F.floor(F.col("part") / MERGED)).applyInArrow(_merge(len(sums)), kind))
    factor = _matrix(bytes(factors.first()["factor"]), len(sums))
    squares, model.directions = main_directions(factor, components)
    model.variances, model.total_variance = squares / model.rows, float((factor**2).sum()) / model.rows
    return model


def _apply(model: Whitening):
    def apply(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            if not len(batch):
                continue
            off = model.deviations(_steps(batch["vector"]))
            # Squares of large deviations pass 64 bits, so they are added up in three parts.
            high, low = off >> 24, off & ((1 << 24) - 1)
            parts = [(high**2).sum(1), (high * low).sum(1), (low**2).sum(1)]
            squares = [str((a << 48) + (b << 25) + c) for a, b, c in zip(*[p.tolist() for p in parts], strict=True)]
            whitened = model.whiten(off)
            width = whitened.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(off) + 1) * width, pa.int32()), pa.array(whitened.ravel()))
            yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": pa.array(squares), "whitened": lists})

    return apply


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """All usable vectors in the model's directions, as rows ``(vec_id, deviation, whitened)``.

    ``deviation`` is the exact sum of squares of (rows times the vector, less
    all vectors' sum), in steps.  ``whitened`` has one number for each
    component.  Null vectors, those with entries that are null, not finite or
    above ``LARGEST``, and those of another length than the model's give no row.
    Equal vectors give equal rows, and rows without a key stay.
    """
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(column).alias("vector"))
    if model is None:
        return rows.where("false").select("vec_id", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array(F.lit(0.0)).alias("whitened"))
    rows = rows.where(usable(F.col("vector")) & (F.size("vector") == len(model.sums)))
    found = rows.mapInArrow(_apply(model), f"vec_id {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """The largest entry by which the covariance of whitened rows differs from the identity."""
    entry = [F.col("whitened")[i] for i in range(components)]
    means = {f"m{i}": F.avg(entry[i]) for i in range(components)}
    products = {f"p{i}_{j}": F.avg(entry[i] * entry[j]) for i in range(components) for j in range(i + 1)}
    if not means:
        return None
    found = whitened.agg(*[v.alias(k) for k, v in (means | products).items()]).first()
    if found["m0"] is None:
        return None
    return max(abs(found[f"p{i}_{j}"] - found[f"m{i}"] * found[f"m{j}"] - (i == j)) for i in range(components) for j in range(i + 1))
