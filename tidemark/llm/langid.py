"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a window, of which a text has as many as it needs.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, DIMENSIONS = 16, 8
UNKNOWN = "und"
_BLOCK = 128


def text_windows(text: str) -> np.ndarray:
    """The whole text, in lower case, as rows of ``WINDOW`` bytes; the last row ends in zeros."""
    data = text.lower().encode("utf-8", "replace")
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Byte vectors, filters of several widths, the maximum of each filter over a window, softmax."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            random, widest = np.random.default_rng(3), max(WIDTHS)
            shapes = {"bytes": (256, DIMENSIONS), "filters": (widest * DIMENSIONS, FILTERS * len(WIDTHS)), "out": (FILTERS * len(WIDTHS), len(self.languages))}
            self.weights = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
            self.weights["bias"] = np.zeros(len(self.languages), np.float32)
            self.weights["filters"] *= self.reach

    @property
    def reach(self) -> np.ndarray:
        """Which weights a filter has: a narrow one sees fewer bytes than the widest."""
        seen = np.repeat(np.arange(max(WIDTHS)), DIMENSIONS)[:, None] < np.repeat(WIDTHS, FILTERS)[None]
        return seen.astype(np.float32)

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of the bytes under the widest filter, at every position."""
        vectors = self.weights["bytes"][windows].reshape(len(windows), WINDOW * DIMENSIONS)
        seen = np.lib.stride_tricks.sliding_window_view(vectors, max(WIDTHS) * DIMENSIONS, axis=1)
        return seen[:, ::DIMENSIONS]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), _BLOCK):
            seen = self.patches(windows[at : at + _BLOCK])
            pooled = (np.ascontiguousarray(seen) @ self.weights["filters"]).max(1)
            out[at : at + _BLOCK] = softmax(np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"])
        return out

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over a batch."""
        w, n, kinds = self.weights, len(windows), FILTERS * len(WIDTHS)
        seen = np.ascontiguousarray(self.patches(windows))
        scores = seen @ w["filters"]
        best = scores.argmax(1)
        pooled = np.take_along_axis(scores, best[:, None], 1)[:, 0]
        active = np.maximum(pooled, 0)
        error = softmax(active @ w["out"] + w["bias"])
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ w["out"].T) * (pooled > 0)
        peaks = seen[np.arange(n)[:, None], best]
        vectors = np.zeros_like(w["bytes"])
        to_peaks = back[:, :, None] * w["filters"].T[None]
        for i in range(max(WIDTHS)):
            np.add.at(vectors, windows[np.arange(n)[:, None], best + i], to_peaks[:, :, i * DIMENSIONS : (i + 1) * DIMENSIONS])
        return {
            "bytes": vectors, "filters": np.einsum("nfd,nf->df", peaks, back).reshape(-1, kinds) * self.reach,
            "out": active.T @ error, "bias": error.sum(0),
        }

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over random batches; some examples are cut short, as short texts are."""
        random = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            examples = windows[chosen].copy()
            lengths = np.where(random.random(batch) < 0.5, random.integers(12, WINDOW, batch), WINDOW)
            examples[np.arange(WINDOW)[None] >= lengths[:, None]] = 0
            for k, g in self.gradients(examples, labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                scale = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                self.weights[k] -= rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9**step) / scale


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def train(labelled: DataFrame, samples: int = 1000, text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """Fit the network on labelled texts; None if there are none.

    About ``samples`` texts of each language are used, chosen by a hash of the
    text, and one window at a hashed place of each; only these windows come to
    the driver.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null and length(text) > 0")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, samples / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    place = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    found = chosen.select("lang", F.substring("text", place, F.lit(WINDOW)).alias("text")).orderBy("lang", "text").collect()
    model = ByteNetwork(sorted(counts))
    # Hot texts can repeat in the sample; a language counts as much as any other.
    number = {x: i for i, x in enumerate(model.languages)}
    labels = np.array([number[r.lang] for r in found])
    windows = np.concatenate([text_windows(r.text)[:1] for r in found])
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), samples) for i in range(len(counts)) if (labels == i).any()])
    model.fit(windows[even], labels[even])
    return model


def predict(docs: DataFrame, model: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text.

    The score is the language's mean probability over the text's windows.  A
    text that is null or has no letter is ``und`` with score 0, as is every
    text where there was nothing to learn from.
    """

    def scan(frames: Iterator) -> Iterator:
        for frame in frames:
            names, scores = [], []
            for value in frame["text"]:
                if model is None or not isinstance(value, str) or not any(map(str.isalpha, value)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    mean = model.probabilities(text_windows(value)).mean(0, np.float64)
                    names.append(model.languages[int(mean.argmax())])
                    scores.append(float(min(1.0, mean.max())))
            yield frame[["doc_id"]].assign(lang_pred=names, score=scores)

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"doc_id {kind}, lang_pred string, score double")
