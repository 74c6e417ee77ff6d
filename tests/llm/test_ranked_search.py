"""Ranked search against scores of all documents, computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphmill.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _best(docs, items, k):
    counted = [(i, len(_terms(t)), Counter(_terms(t))) for i, t in docs if _terms(t)]
    total, df = sum(n for _, n, _ in counted), Counter(t for _, _, c in counted for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in queries.items():
        scores = []
        for doc_id, n, tf in counted:
            m = 100 - 90 + (90 * n * len(counted)) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) for t in terms if t in tf}
            score = sum(w * ((1000000000 * tf[t]) // (1000 * tf[t] + 8 * m)) for t, w in weight.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def collection():
    """Made-up documents with frequent and rare words, many equal scores, and odd rows."""
    rng = random.Random(11)
    words = [f"Wort{i}" for i in range(300)] + ["été", "über-all", "x_1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 7, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for i in range(1500)]
    docs += [(20_000 + i, "same words here WORT1") for i in range(40)]
    docs += [(None, "wort5 wort6"), (30_000, None), (30_001, ""), (30_002, "... !"), (7, docs[1][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 60])))) for i in range(30)]
    items += [(100, "same words here"), (101, None), (102, "?!"), (103, "unheard"), (104, "wort1"), (104, "WORT2 wort1"), (None, "x_1")]
    return docs, items


@pytest.mark.parametrize(("block", "first", "terms"), [(32_768, 512, 500_000), (100, 4, 50)])
def test_ranking_matches_all_scores(spark, collection, monkeypatch, block, first, terms):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms)
    docs, items = collection
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clashing"))
    found = ranked_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted([tuple(r) for r in found.collect()], key=str) == _best(docs, items, 10)


def test_nothing_to_rank(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items, 10).collect() == []
    assert ranked_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0), 10).collect() == []
