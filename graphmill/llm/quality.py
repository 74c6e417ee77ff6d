"""Text quality from random-indexing word vectors and a small two-layer network.

Every word has a fixed random index vector: a few +1 and -1 among zeros. A word's context vector is the sum of the
index vectors of the words beside it, over the whole corpus, so words used alike get alike vectors. Words share a
fixed number of rows by their hash, which bounds the table whatever the corpus. A document is the mean and the
spread of its words' vectors, and a network with one hidden layer turns that into a probability, calibrated by a
temperature that is fitted on labelled rows kept out of its training.

Null texts and texts without a word are the zero vector; they get the network's answer for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphmill.llm.columns import add_columns
from graphmill.llm.fixed_arrays import combine
from graphmill.llm.samples import sample_per_class
from graphmill.llm.word_hashes import hash_words, text_pieces

ROW_BITS = 14
WIDTH = 32
NONZERO = 4
DOCS_PER_CLASS = 6000


def index_slots() -> tuple[np.ndarray, np.ndarray]:
    """Columns and signs of the non-zero entries of every row's index vector."""
    rng = np.random.default_rng(11)
    columns = rng.random((1 << ROW_BITS, WIDTH)).argsort(axis=1)[:, :NONZERO]
    return columns, rng.choice([-1.0, 1.0], size=columns.shape)


def _rows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(column, lower=True)
    return (words.hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64), words.first


def learn_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors over all of `docs`, scaled to length one: 2 ** ROW_BITS rows of WIDTH numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        columns, signs = index_slots()
        total = np.zeros((1 << ROW_BITS) * WIDTH)
        for batch in batches:
            for a, b in text_pieces(batch.column(0), 8 << 20):
                rows, first = _rows_of(batch.column(0).slice(a, b - a))
                joined = np.ones(len(rows), dtype=bool)  # whether a word has one before it in its text
                joined[first[:-1][first[:-1] < len(rows)]] = False
                right = np.flatnonzero(joined)
                for word, beside in ((rows[right], rows[right - 1]), (rows[right - 1], rows[right])):
                    for k in range(NONZERO):
                        total += np.bincount(word * WIDTH + columns[beside, k], weights=signs[beside, k], minlength=len(total))
        return total

    vectors = combine(docs.select(text), count, np.add, (1 << ROW_BITS) * WIDTH, np.float64).reshape(-1, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its word vectors, their standard deviation, and the log of its length."""
    out = np.zeros((len(column), 2 * WIDTH + 1), dtype=np.float32)
    for a, b in text_pieces(column):
        rows, first = _rows_of(column.slice(a, b - a))
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            continue
        found = vectors[rows]
        n = np.diff(first)[full][:, None]
        mean = np.add.reduceat(found, first[full], axis=0) / n
        square = np.add.reduceat(found * found, first[full], axis=0) / n
        out[a + full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log(n)])
    return out


@dataclass
class Network:
    """One hidden layer over scaled inputs; the temperature divides the output before the logistic function."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.center) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.output + self.output_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -60, 60)))


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, units: int = 32, rounds: int = 400) -> Network:
    """Train by Adam steps on nine tenths of the rows, then fit the temperature on the others.

    Without rows the answer is always 0.5; with one class only it tends to that class.
    """
    rng = np.random.default_rng(5)
    if not len(y):
        x = np.zeros((1, 2 * WIDTH + 1))
        return Network(x[0], x[0] + 1, np.zeros((x.shape[1], units)), np.zeros(units), np.zeros(units), 0.0)
    x = x.astype(np.float64)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    part = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], units)), np.zeros(units), rng.normal(0, 0.1, units), np.zeros(1)]
    kept = rng.random(len(y)) < 0.1
    train = ~kept if (~kept).any() else kept
    z, t, w = (x[train] - center) / scale, y[train], weight[train] / weight[train].mean()
    m, v = [np.zeros_like(p) for p in part], [np.zeros_like(p) for p in part]
    for step in range(1, rounds + 1):
        rows = rng.integers(0, len(t), min(len(t), 1024))
        a = np.maximum(z[rows] @ part[0] + part[1], 0)
        pull = w[rows] * (1 / (1 + np.exp(-np.clip(a @ part[2] + part[3], -60, 60))) - t[rows]) / len(rows)
        back = np.outer(pull, part[2]) * (a > 0)
        slopes = [z[rows].T @ back + 1e-4 * part[0], back.sum(axis=0), a.T @ pull + 1e-4 * part[2], np.array([pull.sum()])]
        for i, slope in enumerate(slopes):
            m[i] = 0.9 * m[i] + 0.1 * slope
            v[i] = 0.999 * v[i] + 0.001 * slope**2
            part[i] -= 0.01 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    net = Network(center, scale, part[0], part[1], part[2], float(part[3][0]))
    if kept.sum() >= 20:
        logit = net.logits(x[kept])
        options = np.geomspace(0.25, 8, 41)
        loss = [(weight[kept] * (np.logaddexp(0, logit / k) - y[kept] * logit / k)).sum() for k in options]
        net.temperature = float(options[int(np.argmin(loss))])
    return net


def learn_quality(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, key: str = "doc_id", text: str = "text", label: str = "quality",
    docs_per_class: int = DOCS_PER_CLASS,
) -> Network:
    """Fit the network to about `docs_per_class` labelled documents of each class, weighted back to their shares."""
    sample = sample_per_class(docs, labels, key, text, label, docs_per_class)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(column: pa.Array) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in pool(column, shared.value)], pa.binary())]

    taken = add_columns(sample, "text", pooled, "x binary").select("key", "label", "weight", "x").orderBy("key").toPandas()
    x = np.frombuffer(b"".join(taken["x"]), dtype=np.float32).reshape(-1, 2 * WIDTH + 1)
    return fit_network(x, taken["label"].to_numpy(dtype=float), taken["weight"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network, text: str = "text") -> DataFrame:
    """Every row of `docs` with the probability of good quality in `score`; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(column: pa.Array) -> list[pa.Array]:
        table, net = shared.value
        return [pa.array(net.probabilities(pool(column, table)), pa.float64())]

    return add_columns(docs, text, score, "score double")
