"""Remove passages that occur more than once in a corpus, copies included.

A passage counts from a given number of words on (35 by default), whatever document its other occurrence is in. The work
goes in three steps, each over blocks of documents:

1. From every passage-long window one short phrase is picked by a rule that depends on the words alone. A window that
   recurs has a phrase that recurs, so phrases that occur once rule out most of the corpus.
2. The phrases that do recur are compiled into Aho-Corasick automata, one for each block of documents. The block's texts
   stream through theirs, which locates every occurrence.
3. Windows around these places are compared in full, by 64-bit hashes of their words, and the words covered by a window
   that also begins elsewhere are removed.

Words are separated by spaces and ASCII control characters from tab to carriage return, and are compared unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphmill.llm.recurrence import in_blocks, questions, recurring
from graphmill.llm.word_hashes import Words, hash_windows, hash_words, join_words, strings

PASSAGE = 35
PHRASE = 8
# Low bits of a phrase's rank that hold its place, so that the first of equal phrases is picked.
_PLACE_BITS = 26


def picked_phrases(words: Words, length: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the phrases picked from all windows of `length` words, and all phrases' hashes."""
    hashes, _ = hash_windows(words, phrase)
    _, whole = hash_windows(words, length)
    windows = np.flatnonzero(whole)
    if not len(windows):
        return windows, hashes
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = 1, length - phrase + 1  # least[i] is the least of `reach` phrases from i on
    while reach < span:
        step = min(reach, span - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return np.unique(least[windows] & low).astype(np.int64), hashes


def located_phrases(words: Words, phrases: list[str]) -> np.ndarray:
    """First words of every occurrence of the phrases in texts from `join_words`."""
    automaton = ahocorasick.Automaton()
    for p in phrases:
        pattern = f" {p} ".encode().decode("latin-1")  # a character for each byte
        automaton.add_word(pattern, len(pattern))
    automaton.make_automaton()
    stream = b" " + words.data.tobytes()
    begins = [end - size + 1 for end, size in automaton.iter(stream.decode("latin-1"))]
    return np.searchsorted(words.start, np.array(begins, dtype=np.int64))


def _covered(begins: np.ndarray, reach_back: int, reach: int, size: int) -> np.ndarray:
    """Which of `size` places lie within begin - reach_back to begin + reach - 1 of any begin."""
    edge = np.bincount(np.maximum(begins - reach_back, 0), minlength=size + 1)[: size + 1]
    edge = edge - np.bincount(np.minimum(begins + reach, size), minlength=size + 1)
    return np.cumsum(edge)[:size] > 0


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", passage: int = PASSAGE, phrase: int = PHRASE
) -> DataFrame:
    """One row per row of `docs`: key, words before, words removed, the kept words joined by single spaces, and the
    removed spans (first word, number of words).

    Null texts have no words, like empty ones. Repeats within one document count, also those that overlap.
    """
    blocks, parts = in_blocks(docs, key, text)
    kind = docs.schema[key].dataType.simpleString()

    def ask_phrases(table: pa.Table) -> pa.Table:
        words = join_words(hash_words(table.column("text").combine_chunks()))
        first, hashes = picked_phrases(words, passage, phrase)
        found = strings(words.data, words.start[first], words.end[first + phrase - 1])
        return questions(table.column("block")[0].as_py(), found, hashes[first], parts)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        phrases = set(answers.column("values").combine_chunks().flatten().to_pylist()) if len(answers) else set()
        if not len(table) or not phrases:
            return _no_questions()
        words = join_words(hash_words(table.column("text").combine_chunks()))
        hashes, whole = hash_windows(words, passage)
        near = _covered(located_phrases(words, sorted(phrases)), passage - phrase, 1, len(hashes))
        asked = hashes[near & whole]
        return questions(table.column("block")[0].as_py(), pa.array(asked.view(np.int64)), asked, parts)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hash_words(table.column("text").combine_chunks())
        gone = np.zeros(len(words.hashes), dtype=bool)
        if len(answers) and len(gone):
            known = np.unique(answers.column("values").combine_chunks().flatten().to_numpy().view(np.uint64))
            hashes, whole = hash_windows(words, passage)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            gone = _covered(np.flatnonzero(whole & (known[at] == hashes)), 0, passage, len(gone))
        return _result(key, table.column("key"), words, gone)

    asked = blocks.groupBy("block").applyInArrow(ask_phrases, "block int, part int, values array<string>")
    located = _beside(blocks, recurring(asked), ask_windows, "block int, part int, values array<long>")
    schema = f"`{key}` {kind}, n_words long, n_removed long, kept string, removed array<struct<first:long,words:long>>"
    return _beside(blocks, recurring(located), remove, schema)


def _beside(blocks: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def _no_questions() -> pa.Table:
    return questions(0, pa.array([], pa.int64()), np.zeros(0, dtype=np.uint64), 1)


def _result(name: str, keys: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.Table:
    rows = len(words.first) - 1
    before = np.concatenate([[0], np.cumsum(gone)])
    kept = join_words(words, ~gone)
    full = kept.first[1:] > kept.first[:-1]
    begin, end = np.zeros(rows, dtype=np.int64), np.zeros(rows, dtype=np.int64)
    begin[full], end[full] = kept.start[kept.first[:-1][full]], kept.end[kept.first[1:][full] - 1]
    cuts = gone.copy()  # removed words with a kept one, or none, before them in their text
    inner = np.ones(len(gone), dtype=bool)
    inner[words.first[:-1][words.first[:-1] < len(gone)]] = False
    cuts[1:] &= ~(gone[:-1] & inner[1:])
    spans = np.flatnonzero(cuts)
    owner = words.text_of_word()
    stops = np.minimum(np.searchsorted(np.flatnonzero(~gone), spans), len(gone))
    after = np.append(np.flatnonzero(~gone), len(gone))[stops]
    size = np.minimum(after, words.first[owner[spans] + 1]) - spans
    ends = np.searchsorted(spans, words.first)
    removed = pa.StructArray.from_arrays(
        [pa.array(spans - words.first[owner[spans]], pa.int64()), pa.array(size, pa.int64())], names=["first", "words"]
    )
    return pa.table(
        [keys, pa.array(np.diff(words.first), pa.int64()), pa.array(before[words.first[1:]] - before[words.first[:-1]], pa.int64()),
         strings(kept.data, begin, end), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), removed)],
        names=[name, "n_words", "n_removed", "kept", "removed"],
    )
