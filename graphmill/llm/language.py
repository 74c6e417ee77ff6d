"""Language identification by known words, backing off to character n-grams for unseen ones.

Learning counts the words of a sample of labelled texts for each language. A known word adds its log
frequency in each language to the score. A word that was never seen adds the mean log frequency of its
longest n-grams of which any is known: five characters first, then four, down to one. Word ends count as
characters, so `_en` and `en_` differ from `en`.

The prediction is `und` for texts that are null, empty or without a letter. The score is the share of the
winner in the softmax of the mean scores per word, between 0 and 1; 0 for `und`. On a tie the language that
comes first in alphabetical order wins.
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
from graphmill.llm.samples import sample_per_class

UNKNOWN = "und"
LONGEST = 5
DOCS_PER_LANGUAGE = 2000
# Words remembered by one Python worker, besides those of the model.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")
_EDGE = "_"


@dataclass
class LanguageModel:
    """Log frequencies: one row per known word and n-gram, one column per language."""

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    rows: np.ndarray


def ngrams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked; none if it is shorter."""
    marked = f"{_EDGE}{word}{_EDGE}"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def learn_languages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from about `docs_per_language` texts of each language all pieces that occur there more than once.

    Rows without a text or language are skipped. Without any usable row, every prediction is `und`.
    """
    labels = docs.filter(F.col(text).isNotNull())
    sample = sample_per_class(docs, labels, key, text, lang, docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for t, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(code, Counter()).update(_WORD.findall(t.lower()))
            for code, found in words.items():
                pieces: Counter = Counter()
                for word, n in found.items():
                    for size in range(1, LONGEST + 1):
                        for piece in ngrams(word, size):
                            pieces[piece] += n
                for is_word, counts in ((True, found), (False, pieces)):
                    size = len(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([code] * size, pa.string()), pa.array([is_word] * size), pa.array(list(counts), pa.string()),
                         pa.array(list(counts.values()), pa.int64())],
                        names=["lang", "is_word", "piece", "n"],
                    )

    counted = sample.select("text", "label").mapInArrow(count, "lang string, is_word boolean, piece string, n long")
    counted = counted.groupBy("lang", "is_word", "piece").agg(F.sum("n").alias("n"))
    return _model(counted.filter(F.col("n") > 1).orderBy("lang", "is_word", "piece").toPandas())


def _model(counts) -> LanguageModel:
    languages = sorted(counts["lang"].unique())
    column = {code: i for i, code in enumerate(languages)}
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    for is_word, piece in zip(counts["is_word"], counts["piece"]):
        table = words if is_word else grams
        if piece not in table:
            table[piece] = len(words) + len(grams)
    at = np.array([(words if w else grams)[p] for w, p in zip(counts["is_word"], counts["piece"])], dtype=np.int64)
    lang = counts["lang"].map(column).to_numpy(dtype=np.int64)
    seen = np.zeros((len(words) + len(grams), len(languages)))
    seen[at, lang] = counts["n"].to_numpy()
    # Frequencies are relative to all pieces of the same length (words count as one length).
    length = np.zeros(len(seen), dtype=np.int64)
    for piece, row in grams.items():
        length[row] = len(piece)
    rows = np.zeros_like(seen, dtype=np.float32)
    for size in np.unique(length):
        part = length == size
        rows[part] = np.log((seen[part] + 0.5) / (seen[part].sum(axis=0) + 0.5 * part.sum()))
    return LanguageModel(languages, words, grams, rows)


class _Rows(dict):
    """Word -> row of scores; a word met for the first time gets its row from its n-grams."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.used = model, len(model.rows)
        self.rows = np.concatenate([model.rows, np.zeros((REMEMBERED, len(model.languages)), dtype=np.float32)])

    def __missing__(self, word: str) -> int:
        find = self.model.ngrams.get
        for size in range(LONGEST, 0, -1):
            known = [row for row in map(find, ngrams(word, size)) if row is not None]
            if known:
                score = self.model.rows[known].mean(axis=0)
                break
        else:
            score = 0.0
        if self.used == len(self.rows):  # forget all learned on the way
            self.clear()
            self.update(self.model.words)
            self.used = len(self.model.rows)
            raise OverflowError
        self.rows[self.used] = score
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def score(self, words: list[str]) -> np.ndarray:
        """Mean scores of the words, taken in slices no larger than what fits in memory."""
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), REMEMBERED):
            part = words[i : i + REMEMBERED]
            try:
                at = np.fromiter(map(self.__getitem__, part), dtype=np.int64, count=len(part))
            except OverflowError:  # the table was just emptied, and now has room for this slice
                at = np.fromiter(map(self.__getitem__, part), dtype=np.int64, count=len(part))
            total += self.rows[at].sum(axis=0, dtype=np.float64)
        return total / len(words)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row of `docs` with `lang_pred` and `score` added; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tables: list[_Rows] = []

    def predict(column: pa.Array) -> list[pa.Array]:
        if not tables:
            tables.append(_Rows(shared.value))
        table, names = tables[0], shared.value.languages
        found, scores = [], []
        for value in column:
            t = value.as_py()
            words = _WORD.findall(t.lower()) if t and names else []
            if not any(c.isalpha() for w in words for c in w):
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            mean = table.score(words)
            best = int(mean.argmax())
            found.append(names[best])
            scores.append(float(1 / np.exp(mean - mean[best]).sum()))
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, text, predict, "lang_pred string, score double")
