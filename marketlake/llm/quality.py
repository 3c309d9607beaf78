"""Text quality as an additive model with pairwise interactions.

Shallow trees are boosted in turns over single features, then over the pairs
that explain most of what is left.  As each tree sees only one feature or pair,
its leaves add up to lookup tables over bins.  A text's score is the sum of its
bins' entries, so every part of a score can be read off a table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.words import SHAPES, byte_shares, ngrams, pieces, words

FEATURES = [
    "log_words", "log_bytes_per_word", "distinct_words", "top_word", "repeated_runs", "log_bytes_per_line",
    *SHAPES,
]


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and blank texts measure 0 throughout."""
    found, shares, lines = words(texts, lower=True), *byte_shares(texts)
    runs = ngrams(found.hashes, 3)
    out = np.zeros((len(texts), 6))
    for i, (start, stop) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        if count := stop - start:
            same = np.unique(found.hashes[start:stop], return_counts=True)[1]
            size = found.ends[stop - 1] - found.starts[start]
            repeated = 1 - len(np.unique(runs[start : stop - 2])) / (count - 2) if count > 2 else 0.0
            out[i] = np.log(count), np.log(size / count), len(same) / count, same.max() / count, repeated, np.log(size / (1 + lines[i]))
    return np.column_stack([out, shares])


@dataclass
class QualityModel:
    """Bin edges per feature, a table per feature and a table per chosen pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, measured: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, measured[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, measured: np.ndarray) -> np.ndarray:
        """The estimated chance of good quality, 0 to 1."""
        bins = self.bins(measured)
        total = self.base + sum(t[bins[:, i]] for i, t in enumerate(self.tables))
        total = total + sum(t[bins[:, i], bins[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient, weight):
    return gradient * gradient / (weight + 1.0)


def _curve(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over one feature's bins: its value for each bin."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g[-1], w[-1]) + 1e-9:
            return np.concatenate([_curve(gradient[:cut], weight[:cut], depth - 1), _curve(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(g), _leaf(g[-1], w[-1]))


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross cut over two features' bins: its gain and the value of each cell."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    gs, ws = parts(g), parts(w)
    gains = sum(_gain(a, b) for a, b in zip(gs, ws))
    if not gains.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    out = np.empty_like(gradient)
    cells = (np.s_[: i + 1, : j + 1], np.s_[: i + 1, j + 1 :], np.s_[i + 1 :, : j + 1], np.s_[i + 1 :, j + 1 :])
    for cell, a, b in zip(cells, gs, ws):
        out[cell] = _leaf(a[i, j], b[i, j])
    return float(gains[i, j] - _gain(g[-1, -1], w[-1, -1])), out


def fit(measured: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> QualityModel:
    """Fit tables to labels 0 and 1.  Without both labels, every text scores their mean."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for x in measured.T]
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = QualityModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(measured)
    total = np.full(len(labels), model.base)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gradient, weight = (np.bincount(at[:, i], x, len(table)) for x in slopes())
            step = rate * _curve(gradient, weight)
            table += step
            total += step[at[:, i]]

    def crossed(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return _quarters(*(np.bincount(at[:, i] * shape[1] + at[:, j], x, shape[0] * shape[1]).reshape(shape) for x in slopes()))

    chosen = sorted(combinations(range(len(edges)), 2), key=lambda p: -crossed(*p)[0])[:pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * crossed(i, j)[1]
            table += step
            total += step[at[:, i], at[:, j]]
    return model


def train(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Train on ``labels(doc_id, quality)`` and the texts of ``documents``.

    At most ``most_rows`` labelled rows are used, picked by a hash of their id; only
    their measures reach Spark's driver.  Rows with a null id or label, or without
    a document, do not count.
    """
    picked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = measure(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "measured"])

    # Bounded by most_rows, 16 bytes each.
    labelled = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")
    rows = labelled.mapInArrow(run, "quality double, measured array<double>").toArrow()
    measured = np.array(rows["measured"].to_pylist(), float).reshape(-1, len(FEATURES))
    # The order in which rows arrive must not change the model.
    order = np.lexsort(measured.T)
    return fit(measured[order], rows["quality"].to_numpy()[order])


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A function from a column of texts to their scores, from 0 to 1, the higher the better.  Only scores come back from Python."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.empty(0), *(model.score(measure(piece.column("text"))) for piece in pieces(batch, "text"))]))

    return score


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to every row of ``documents``, judged by its whole ``text`` alone.

    All columns are kept, but an input column named ``score`` is replaced.  Null and
    blank texts are scored like any other.
    """
    return documents.withColumn("score", scorer(model)(F.col("text")))
