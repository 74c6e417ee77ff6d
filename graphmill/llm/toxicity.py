"""Toxicity by multiple-instance learning: documents carry labels, sentences carry the blame.

A document is a bag of sentences. Each sentence gets a probability from a logistic model over its words and
their first characters, less the probability of a sentence without any sign, so clean sentences add nothing however
many there are. The document's score is the noisy-or of its sentences: one minus the chance that none of them is
toxic. The model is fitted to document labels through that formula, so no sentence needs a label, and afterwards it
names the sentences that make a document toxic.

Null and empty texts have no sentence and score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.llm.columns import add_columns
from graphmill.llm.samples import draw, sample_per_class

DOCS_PER_CLASS = 2000
# Labelled documents of each class whose words are counted to choose the features.
LABELLED_PER_CLASS = 100_000
# The sample for fitting also takes so many documents of every feature, or all that it has.
DOCS_PER_FEATURE = 16
STEM = 4
# Features take part if they occur in so many labelled documents, and at rates that differ between the classes by so
# many standard errors. The rest would only let the model learn its sample by heart.
MIN_DOCS = 4
MIN_DIFFERENCE = 4.0
# Fitting ends when a step moves the intercept and every weight by less than this.
SETTLED = 5e-3
# A sentence is reported from this probability.
OFFENDING = 0.3
# Words remembered by one Python worker.
REMEMBERED = 500_000

# Words, and the marks and line ends that close a sentence.
_TOKEN = re.compile(r"\w+|[.!?\n…。！？]")


@dataclass
class ToxicityModel:
    """Weights of words and of word beginnings, and the intercept of a sentence."""

    words: dict[str, float]
    stems: dict[str, float]
    bias: float


def _is_word(token: str) -> bool:
    return token[0].isalnum() or token[0] == "_"


def _features(word: str) -> tuple[str, str]:
    """A word's own feature, and that of its beginning (marked, so the two never meet)."""
    return word, f"{word[:STEM]}*"


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    docs_per_class: int = DOCS_PER_CLASS, labelled_per_class: int = LABELLED_PER_CLASS,
) -> ToxicityModel:
    """Choose the features by the labelled documents, and fit their weights to a sample of whole documents.

    At most about `labelled_per_class` labels of each class take part, picked by a hash of the key before any text is read.
    The sample has about `docs_per_class` documents of each class and some of every feature, weighted back to their shares.
    Labels other than 0 and 1 don't count. With labels of one class only, or none, nothing tells toxic texts from
    others, and every score is 0.
    """
    labelled = sample_per_class(docs, labels.filter(F.col(label).isin(0, 1)), key, text, label, labelled_per_class)
    labelled = labelled.withColumn("label", F.col("label").cast("int"))
    sizes = {r["label"]: (r["n"], r["weight"]) for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.first("weight").alias("weight")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, {}, 0.0)
    chosen = _choose_features(labelled, sizes[1][0], sizes[0][0])
    shares = {k: min(1.0, docs_per_class / n) for k, (n, _) in sizes.items()}
    sample = _sample_bags(labelled, chosen, shares, {k: weight for k, (_, weight) in sizes.items()})
    return fit_toxicity(list(chosen), sample)


def _choose_features(labelled: DataFrame, n_toxic: int, n_clean: int) -> dict[str, int]:
    """Features whose document rates differ between the classes, with the number of labelled documents that have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, toxic = Counter(), Counter()
            for t, is_toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w for w in set(_TOKEN.findall(t.lower())) if _is_word(w)}
                found = words | {f"{w[:STEM]}*" for w in words}
                docs.update(found)
                if is_toxic:
                    toxic.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(docs), pa.string()), pa.array(list(docs.values()), pa.int64()), pa.array([toxic[f] for f in docs], pa.int64())],
                names=["feature", "docs", "toxic"],
            )

    counted = labelled.select("text", "label").mapInArrow(count, "feature string, docs long, toxic long")
    counted = counted.groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    rate = F.col("docs") / F.lit(float(n_toxic + n_clean))
    error = F.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / n_clean)) + 1e-9
    apart = F.abs(F.col("toxic") / F.lit(float(n_toxic)) - (F.col("docs") - F.col("toxic")) / F.lit(float(n_clean))) / error
    found = counted.filter((F.col("docs") >= MIN_DOCS) & (apart >= MIN_DIFFERENCE)).select("feature", "docs").toPandas()
    return dict(sorted(zip(found["feature"], found["docs"].tolist())))


@dataclass
class Bags:
    """Sentences with a chosen feature, by document. Entry i says that feature[i] occurs in sentence[i]."""

    feature: np.ndarray
    sentence: np.ndarray
    doc: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def _sample_bags(labelled: DataFrame, chosen: dict[str, int], shares: dict[int, float], stands_for: dict[int, float]) -> Bags:
    """Draw documents by a hash of their key, so reruns take the same ones, and read their features in tasks.

    A document's chance is the share of its class, or higher if it has a feature that few documents have. Each labelled
    document stands for a number of documents of its class.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(
        {name: (i, min(1.0, DOCS_PER_FEATURE / n)) for i, (name, n) in enumerate(chosen.items())}
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        known: dict[str, list[tuple[int, float]]] = {}
        for batch in batches:
            rows = []
            for t, is_toxic, place in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = _TOKEN.findall(t.lower())
                chance = shares[is_toxic]
                for token in set(tokens):
                    if token not in known:
                        if len(known) >= REMEMBERED:
                            known = {}
                        known[token] = [table[f] for f in _features(token) if f in table] if _is_word(token) else []
                    chance = max([chance, *(c for _, c in known[token])])
                if place >= chance:
                    continue
                features, sentences, number = [], [], 0
                for token in tokens:
                    if not _is_word(token):
                        number += 1
                        continue
                    for f in _features(token):
                        if f in table:
                            features.append(table[f][0])
                            sentences.append(number)
                rows.append((place, is_toxic, stands_for[is_toxic] / chance, features, sentences))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.float64(), pa.int32(), pa.float64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["place", "label", "weight", "features", "sentences"])

    drawn = labelled.select("text", "label", draw("key", 29).alias("place")).mapInArrow(
        read, "place double, label int, weight double, features array<int>, sentences array<int>"
    )
    taken = drawn.toArrow().sort_by("place")
    features, sentences = (taken.column(n).combine_chunks() for n in ("features", "sentences"))
    size = np.diff(features.offsets.to_numpy())
    doc = np.repeat(np.arange(len(size), dtype=np.int32), size)
    number = sentences.flatten().to_numpy()
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (number[1:] != number[:-1])
    return Bags(
        features.flatten().to_numpy(), np.cumsum(fresh, dtype=np.int32) - 1, doc[fresh],
        taken.column("label").to_numpy().astype(float), taken.column("weight").to_numpy(),
    )


def fit_toxicity(names: list[str], bags: Bags, longest: int = 5000) -> ToxicityModel:
    """Full-batch gradient steps with per-weight scaling on the noisy-or likelihood, until they settle."""
    f, s, d, labels = bags.feature, bags.sentence, bags.doc, bags.labels
    weights = bags.weights / bags.weights.mean()
    w, b = np.zeros(len(names)), -5.0
    w_seen, b_seen = np.full(len(w), 1e-8), 1e-8
    for _ in range(longest):
        z = b + np.bincount(s, weights=w[f], minlength=len(d))
        signs = z >= b  # other sentences have no sign of toxicity
        least = np.logaddexp(0, b)
        safe = np.bincount(d, weights=np.where(signs, least - np.logaddexp(0, z), 0), minlength=len(labels))  # log of the chance of no toxic sentence
        toxic = np.maximum(-np.expm1(safe), 1e-3)
        pull = np.where(signs, (weights * (1 - labels / toxic))[d], 0)
        chance = 1 / (1 + np.exp(-np.clip(z, -60, 60)))
        slope = np.bincount(f, weights=(pull * chance)[s], minlength=len(w)) + 0.05 * w
        w_seen += slope**2
        w_moved = 0.5 * slope / np.sqrt(w_seen)
        w -= w_moved
        b_slope = (pull * (chance - 1 / (1 + np.exp(-b)))).sum()
        b_seen += b_slope**2
        b_moved = 0.3 * b_slope / np.sqrt(b_seen)
        b -= b_moved
        if max(abs(b_moved), np.abs(w_moved).max(initial=0)) < SETTLED:
            break
    words = {n: float(x) for n, x in zip(names, w) if not n.endswith("*")}
    stems = {n[:-1]: float(x) for n, x in zip(names, w) if n.endswith("*")}
    return ToxicityModel(words, stems, float(b))


class _Weights(dict):
    """Token -> weight in its sentence; marks that end a sentence have none."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        if _is_word(token):
            weight = self.model.words.get(token, 0.0) + self.model.stems.get(token[:STEM], 0.0)
        else:
            weight = np.nan
        self[token] = weight
        return weight


def sentence_scores(text: str, weights: _Weights) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each sentence that has a word, and the position of its first token among all tokens."""
    tokens = _TOKEN.findall(text.lower())
    each = np.fromiter(map(weights.__getitem__, tokens), dtype=np.float64, count=len(tokens))
    marks = np.isnan(each)
    number = np.cumsum(marks)
    at = np.flatnonzero(~marks)
    if not len(at):
        return np.zeros(0), np.zeros(0, dtype=np.int64)
    begins = np.flatnonzero(np.diff(number[at], prepend=-1))
    bias = weights.model.bias
    z = bias + np.maximum(np.add.reduceat(each[at], begins), 0)
    return -np.expm1(np.logaddexp(0, bias) - np.logaddexp(0, z)), at[begins]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row of `docs` with `score` and `offending` added; columns of these names are replaced.

    `offending` lists the sentences with a probability of at least 0.3: text and probability, in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tables: list[_Weights] = []

    def score(column: pa.Array) -> list[pa.Array]:
        if not tables:
            tables.append(_Weights(shared.value))
        scores, offending = [], []
        for value in column:
            t = value.as_py() or ""
            p, first = sentence_scores(t, tables[0])
            scores.append(float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())))
            worst = np.flatnonzero(p >= OFFENDING)
            offending.append(_quote(t, first[worst], p[worst]) if len(worst) else [])
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        return [pa.array(scores, pa.float64()), pa.array(offending, kind)]

    return add_columns(docs, text, score, "score double, offending array<struct<sentence:string,score:double>>")


def _quote(text: str, first: np.ndarray, scores: np.ndarray) -> list[dict]:
    """The sentences that begin at the given tokens. Lower-casing can shift offsets, so tokens are counted in it."""
    lower = text.lower()
    source = text if len(lower) == len(text) else lower
    wanted = dict(zip(first.tolist(), scores.tolist()))
    out, begin, score = [], None, 0.0
    for i, m in enumerate(_TOKEN.finditer(lower)):
        if i in wanted:
            begin, score = m.start(), wanted[i]
        elif begin is not None and not _is_word(m[0]):
            out.append({"sentence": source[begin : m.end()].strip(), "score": score})
            begin = None
    if begin is not None:
        out.append({"sentence": source[begin:].strip(), "score": score})
    return out
