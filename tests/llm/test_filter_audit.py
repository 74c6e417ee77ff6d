"""The filter audit against a plain recount, with files that arrive in an awkward order."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from graphmill.llm import filter_audit

# Made-up documents: (doc_id, text, lang). Copies have smaller numbers in later files, and one row is there twice.
LONG = " ".join(f"word{i}" for i in range(250))
FILES = [
    [(50, LONG, "nl"), (51, LONG, "en"), (60, "short", None), (61, "A B C", "en")],
    [(7, LONG, "en"), (62, "short", "nl"), (None, "short", "nl"), (63, None, "nl"), (8, LONG + " $", "en")],
    [(5, LONG, "nl"), (5, LONG, "nl"), (6, LONG, None), (64, "", ""), (65, "x " * 300, "en"), (2**60 + 1, "short", "en")],
]
LABELS = [(50, 1, 0), (51, 0, 1), (5, 1, None), (5, 1, 1), (62, None, 1), (None, 1, 1), (999, 1, 1)]


def _fails(doc_id, text, smallest):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and smallest[text] < doc_id,
    }


def _recount(rows):
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    good = {d for d, q, _ in LABELS if d is not None and q == 1}
    toxic = {d for d, _, t in LABELS if d is not None and t == 1}
    expected, removals = {}, {}
    for order in map("".join, itertools.permutations("ABCDE")):
        for doc_id, text, lang in rows:
            fails, gone = _fails(doc_id, text, smallest), False
            for step, f in enumerate(order, 1):
                cell = expected.setdefault((lang or "", order, step), [0] * 6)
                removed = fails[f] and not gone
                cell[0] += not fails[f] and not gone
                cell[1] += removed
                cell[2] += fails[f] and gone
                cell[3] += fails[f] and sum(fails.values()) == 1
                cell[4] += removed and doc_id in good
                cell[5] += removed and doc_id in toxic
                removals[lang or "", f] = removals.get((lang or "", f), 0) + removed
                gone |= fails[f]
    return {key: (*cell, removals[key[0], key[1][key[2] - 1]]) for key, cell in expected.items()}


def _result(df):
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_later_files_retract_earlier_counts(spark, tmp_path):
    schema, folder = "doc_id long, text string, lang string", str(tmp_path / "docs")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    arrived = []
    for rows in FILES:  # every turn is a new call that goes on with the state of the last one
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        arrived += rows
        docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        counts = filter_audit.count_failures(docs.withColumnRenamed("lang", "part"), labels, str(tmp_path / "state"), 3)
        assert _result(filter_audit.compare_orders(counts)) == _recount(arrived)


def test_audit_of_a_folder_and_of_an_empty_one(spark, tmp_path):
    rows = [row for file in FILES for row in file]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit("clashing"))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    docs.repartition(5).write.parquet(str(tmp_path / "all"))
    assert _result(filter_audit.audit_filters(spark, str(tmp_path / "all"), labels, batches=3)) == _recount(rows)
    docs.limit(0).write.parquet(str(tmp_path / "none"))
    assert filter_audit.audit_filters(spark, str(tmp_path / "none"), labels).collect() == []
