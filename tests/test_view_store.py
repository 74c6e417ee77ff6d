"""Stored views after any sequence of releases equal views built anew."""

from __future__ import annotations

from pyspark.sql import functions as F
from graphmill.plans import incremental_jobs
from graphmill.plans.inputs import cells, shape_catalog
from graphmill.streaming.graph_store import GraphStore
from graphmill.streaming.view_store import _replaced
from graphmill.terms import TRIPLE_COLUMNS


def _rows(views):
    return {(r["view"], r["s"]): r["fields"] for r in views.collect()}


def test_replaced_graphs_are_compared_in_one_shuffle(spark, capsys):
    schema = "source string, " + ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)

    def graph(**sources):
        return spark.createDataFrame([(s, "x", "p", o, "literal", None, None) for s, objects in sources.items() for o in objects], schema)

    # Contributor a replaces the values 1 to 3 by 3 and 4; b still states 2.
    found = _replaced(graph(a="123", b="25"), graph(a="34"), spark.createDataFrame([("a",)], "source string").hint("broadcast"))
    assert {r["o"]: (r["before"], r["now"]) for r in found.collect()} == {
        "1": (True, False), "2": (True, True), "3": (True, True), "4": (False, True), "5": (True, True)
    }
    found.explain("simple")
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_a_later_workbook_of_the_same_half_year_is_applied(spark, small_dir, tmp_path):
    catalog, everything = shape_catalog(spark, small_dir), cells(spark, small_dir)
    sources = sorted(r["source"] for r in everything.select("source").distinct().collect())[:2]
    # The same two workbooks, loaded in February and in May.
    some = everything.filter(F.col("source").isin(sources)).withColumn(
        "loaded_at", F.when(F.col("source") == sources[0], F.lit("2026-02-01")).otherwise(F.lit("2026-05-01")).cast("timestamp")
    )
    store = GraphStore(spark, str(tmp_path / "graphs"))
    first = incremental_jobs.upsert_into(spark, some.filter("loaded_at < '2026-03-01'"), store, catalog)
    assert [r["source"] for r in first.select("source").distinct().collect()] == sources[:1]
    for _ in range(2):
        both = incremental_jobs.upsert_into(spark, some, store, catalog)
        assert sorted(r["source"] for r in both.select("source").distinct().collect()) == sources
    assert store.applied_batches().count() == 2


def test_jobs_go_on_in_the_state_folder(spark, small_dir, tmp_path):
    spark.conf.set("spark.graphmill.stateDir", str(tmp_path))
    try:
        first = incremental_jobs.maintain_published_views(spark, small_dir).collect()
        folders = sorted(p.name for p in (tmp_path / "published-views").iterdir())
        assert sorted(incremental_jobs.maintain_published_views(spark, small_dir).collect(), key=str) == sorted(first, key=str)
        assert sorted(p.name for p in (tmp_path / "published-views").iterdir()) == folders
    finally:
        spark.conf.unset("spark.graphmill.stateDir")
