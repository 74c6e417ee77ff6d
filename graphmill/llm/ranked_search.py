"""Exact ranked text search that reads only as much of each term's list as the answer needs.

Each block of documents keeps one list per term, sorted by how much the term adds to a document's score. For a query, the
lists of its terms are read from the top, in turns. What was read gives every document met a lower bound of its score;
what may still come from the lists where it was not met yet gives an upper bound. Documents whose upper bound is below the
k-th best lower bound drop out, and reading goes on until every document left has its whole score, so that membership,
ties and scores are exact. No list is ever searched for a given document.

A score sums, over the query's distinct terms, weight * (10^9 * tf div (1000 * tf + 8 * m)): rare terms weigh more, repeats
add less and less, and m grows with the document's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmill.session import cut_lineage

BLOCK_DOCS = 32_768
BLOCK_POSTINGS = 4_000_000
FIRST_READ = 512
# Distinct terms of the queries that are searched in one pass over the documents.
TERMS_AT_ONCE = 500_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII. Only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in their order, in UTF-8. Null has none."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """Documents that have terms, and the number of terms in all of them, repeats included."""

    documents: int
    terms: int

    def term_weight(self, documents_with_term: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * documents_with_term + 1)))

    def gains(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to documents of these lengths."""
        m = 10 + 90 * length * self.documents // max(self.terms, 1)
        return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def count_terms(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, tf) of all `docs` (doc_id, text) with terms: how often each of the `wanted` ones occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                words = terms_of(text)
                if words:
                    found = {wanted[w]: n for w, n in Counter(words).items() if w in wanted}
                    rows.append((doc_id, len(words), list(found), list(found.values())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "length", "terms", "tf"])

    types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, tf array<int>")


class Block:
    """The lists of one block of documents, each sorted by gain."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> None:
        order = np.lexsort((-gains, terms))
        self.ids, self.docs, self.gains = ids, docs[order], gains[order]
        self.present, begins = np.unique(terms[order], return_index=True)
        self.begins = np.append(begins, len(order))

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Documents, gains and weight of those `terms` that the block has."""
        at = np.searchsorted(self.present, terms)
        there = (at < len(self.present)) & (weights > 0)
        there[there] = self.present[at[there]] == terms[there]
        cuts = [(self.begins[i], self.begins[i + 1]) for i in at[there]]
        return [(self.docs[b:e], self.gains[b:e], int(w)) for (b, e), w in zip(cuts, weights[there])]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents of the block, ties to the smaller id."""
        lists = self.lists(terms, weights)
        lower = np.zeros(len(self.ids), dtype=np.int64)
        met = np.zeros((len(lists), len(self.ids)), dtype=bool)
        left = None  # the documents still in question; at first all, met or not
        done, until = 0, FIRST_READ
        while True:
            ahead = np.zeros(len(lists), dtype=np.int64)  # the most that the rest of each list can add to a document
            for i, (docs, gains, weight) in enumerate(lists):
                now = docs[done:until]
                lower[now] += weight * gains[done:until]
                met[i, now] = True
                if until < len(docs):
                    ahead[i] = weight * gains[until]
            if left is None or len(left) > k:
                scores = lower if left is None else lower[left]
                edge = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else 0
                # Documents not met at all can still be among the best while the rest of all lists may reach the edge.
                if left is None and (ahead.sum() < max(edge, 1)):
                    left = np.flatnonzero(lower)
                if left is not None:
                    left = left[lower[left] + ahead @ ~met[:, left] >= edge]
            if left is not None and not (ahead @ ~met[:, left]).any():
                break
            done, until = until, until * 4
        order = np.lexsort((self.ids[left], -lower[left]))[:k]
        return self.ids[left[order]], lower[left[order]]


def _blocks(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[Block]:
    """Gather counted documents into blocks of bounded size."""
    held: list[pa.RecordBatch] = []
    docs = postings = 0

    def close() -> Block:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table.column("terms").combine_chunks()
        row = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        tf = table.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
        length = table.column("length").to_numpy()
        return Block(table.column("doc_id").to_numpy(), row, lists.flatten().to_numpy(), corpus.gains(tf, length[row]))

    for batch in batches:
        held.append(batch)
        docs, postings = docs + len(batch), postings + len(batch.column("terms").flatten())
        if docs >= BLOCK_DOCS or postings >= BLOCK_POSTINGS:
            yield close()
            held, docs, postings = [], 0, 0
    if docs:
        yield close()


def _search(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """(query, doc_id, score): the k best documents of every block for each query, by its number."""
    wanted = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counted = cut_lineage(count_terms(docs, wanted))
    corpus = Corpus(*counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first())
    having = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(wanted), dtype=np.int64)
    for term, n in having.collect():  # one row for each wanted term
        weights[term] = corpus.term_weight(n)
    asked = {number: np.array(sorted(wanted[t] for t in terms), dtype=np.int64) for number, terms in queries.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, corpus):
            for number, terms in asked.items():
                ids, scores = block.best(terms, weights[terms], k)
                columns = [pa.array(np.full(len(ids), number), pa.int32()), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    having_any = counted.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    tasks = max(-(-corpus.documents // BLOCK_DOCS), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return having_any.repartition(tasks, "doc_id").mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` documents with the highest scores above 0 for each item, all if fewer.

    `docs` has doc_id and text, `items` item_id and text. Ties go to the smaller doc_id. Rows that share an item_id are one
    item with the terms of all. Documents without a doc_id count for the weights of terms but are not returned; repeated
    rows are documents of their own. Items without terms, or whose terms no document has, return no rows.

    Items are searched in groups with a bounded number of terms, with one pass over the documents for each group.
    """
    spark = docs.sparkSession
    found, numbers, queries, size = [], [], {}, 0

    def search() -> None:
        named = spark.createDataFrame(numbers, f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        # Spark keeps the first k rows of every query before it shuffles them.
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = _search(docs.select("doc_id", "text"), queries, k).withColumn("rank", rank).filter(F.col("rank") <= k)
        found.append(best.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))

    for item_id, texts in items.groupBy("item_id").agg(F.collect_list("text")).toLocalIterator():
        terms = {t for text in texts for t in terms_of(text)}
        if queries and size + len(terms) > TERMS_AT_ONCE:
            search()
            numbers, queries, size = [], {}, 0
        number = len(numbers)
        numbers.append((number, item_id))
        queries[number] = terms
        size += len(terms)
    if not queries:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    search()
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best
