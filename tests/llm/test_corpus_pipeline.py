"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, small_dir)
    assert 0.7 * docs.count() < tokens.count() <= docs.count()
    assert tokens.filter("not exact").count() == 0


def test_stages_take_odd_rows(spark, data_root, small_dir):
    # Made-up rows with nulls in every column and repeated rows.
    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (2, "a plain text", None, "s", 12), (2, "a plain text", None, "s", 12)]
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select(COLUMNS)
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, small_dir)
            assert out.columns == COLUMNS
            assert out.count() <= table.count()
    assert corpus_pipeline.encode_tokens(spark, docs, small_dir).filter("not exact").count() == 0


def test_stages_do_their_work(spark, small_dir):
    """A near copy, a benchmark item and a card number are gone afterwards, and columns of any name stay as they are."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select(COLUMNS)
    item = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).first()["text"]
    words = " ".join(f"the {w} house" for w in "old new red big small long high low wide deep fine kind calm dark warm cold".split())
    # Made-up documents; the card number is a public test number.
    rows = [
        (900_001, words, "en", "s", 1), (900_002, f"{words} again", "en", "s", 1), (900_003, f"So it says here: {item} And that was all.", "en", "s", 1),
        (900_004, "She paid for the house with 4111 1111 1111 1111 and left.", "en", "s", 1),
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    for name in ("score", "lang_pred", "replaced", "_content", "row", "made"):
        docs = docs.withColumn(name, F.lit("mine"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.filter(" or ".join(f"{c} <> 'mine'" for c in docs.columns[5:])).isEmpty(), name
    left = {r["doc_id"]: r["text"] for r in docs.filter("doc_id > 900000").collect()}
    assert left.keys() == {900_001, 900_004} and left[900_001] == words
    assert "4111 1111" not in left[900_004] and left[900_004].startswith("She paid for the house with 41")
