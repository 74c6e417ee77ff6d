"""The stored graph table and the streaming jobs give the batch results, also after replays."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from graphmill.operators.catalog import enrich_catalogs
from graphmill.operators.graph import missing_properties, triple_counts_by_source
from graphmill.operators.records import workbooks_to_records
from graphmill.plans.inputs import graph_triples
from graphmill.streaming.graph_store import GraphStore, apply_batch
from graphmill.streaming.monitors import (
    gap_monitor_result,
    start_gap_monitor,
    start_triple_counts,
    triple_counts_result,
)
from graphmill.terms import RDF_TYPE


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def _staged(df, part, folder):
    df.withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(folder)
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 2).parquet(folder)


def test_stream_monitors(spark, data_root):
    gt = graph_triples(spark, os.path.join(data_root, "odd")).cache()
    root = tempfile.mkdtemp(prefix="graphmill-monitor-")
    incoming = _staged(gt, F.col("seq") % 5, os.path.join(root, "in"))
    for q in start_triple_counts(_stream(spark, incoming, gt.schema), os.path.join(root, "counts"), os.path.join(root, "ck1")):
        q.awaitTermination()
    want = rows(triple_counts_by_source(gt), ["source", "release", "statements", "triples"])
    assert rows(triple_counts_result(spark, os.path.join(root, "counts")), ["source", "release", "statements", "triples"]) == want

    start_gap_monitor(_stream(spark, incoming, gt.schema), os.path.join(root, "gaps"), os.path.join(root, "ck2")).awaitTermination()
    got = gap_monitor_result(spark, os.path.join(root, "gaps"))
    everything = gt.select("s", "p", "o", "o_kind", "datatype", "lang").distinct()
    assert rows(got, ["domainClass", "missingProperty"]) == rows(missing_properties(everything), ["domainClass", "missingProperty"])


def test_triple_counts_keep_few_files(spark, tmp_path):
    """The counts of a release that comes in several batches are right, and batches cost no file for each shuffle partition."""
    said = [("a", 1, i, "s", "p", str(i // 2), "literal", None, None) for i in range(6)]
    table = spark.createDataFrame(said, "source string, release int, seq int, s string, p string, o string, o_kind string, "
                                  "datatype string, lang string")
    incoming = _staged(table, F.col("seq"), str(tmp_path / "in"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        for q in start_triple_counts(_stream(spark, incoming, table.schema), str(tmp_path / "out"), str(tmp_path / "ck")):
            q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert rows(triple_counts_result(spark, str(tmp_path / "out")), ["source", "release", "statements", "triples"]) == [("a", 1, 6, 3)]
    assert sum(len(files) for _, _, files in os.walk(tmp_path / "ck")) < 60


def test_gap_monitor_matches_a_shared_subject_once(spark, tmp_path):
    """Twenty contributors type one subject and use one undeclared property of it: one match for each contributor."""
    node, prop = "http://example.com/shared", "http://missing.example.com/colour"
    said = [(f"c{i:02}", node, p, o) for i in range(20) for p, o in ((RDF_TYPE, "http://example.com/Thing"), (prop, "red"))]
    table = spark.createDataFrame(said, "source string, s string, p string, o string")
    incoming = _staged(table, F.substring("source", 3, 1), str(tmp_path / "in"))
    start_gap_monitor(_stream(spark, incoming, table.schema), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
    assert rows(gap_monitor_result(spark, str(tmp_path / "out")), ["domainClass", "missingProperty", "first_source"]) == [
        ("http://example.com/Thing", prop, "c00")
    ]


def test_store_keeps_one_folder_a_batch(spark, tmp_path):
    """The number of folders doesn't follow the number of sources, and a newer version replaces an older one."""
    shapes = spark.createDataFrame([], "sheet string, class_iri string, sheet_pos long, col string, col_pos long, property string, "
                                   "datatype string, value_class string, min_count int, max_count int, fk_sheet string")
    store = GraphStore(spark, str(tmp_path))
    for batch in (1, 2):
        day = datetime.datetime(2024, 1, batch)
        cells_of = [
            (f"c{i}", day, day, "Thing", 0, 1, pos, header, value, "s")
            for i in range(batch - 1, 9) for pos, header, value in ((0, "CODE", f"k{i}"), (1, "note", f"v{batch}"))
        ]
        arrived = spark.createDataFrame(
            cells_of, "source string, file_modified timestamp, loaded_at timestamp, sheet string, sheet_pos int, row_no long, "
            "col_pos int, header string, value string, cell_type string",
        )
        assert apply_batch(store, arrived, batch, shapes)
    assert sorted(f for f in os.listdir(store.graph_path) if "=" in f) == ["batch_id=1", "batch_id=2"]
    notes = store.current_graph().filter("o_kind = 'literal'")
    assert rows(notes, ["source", "o"]) == [("c0", "v1")] + [(f"c{i}", "v2") for i in range(1, 9)]
