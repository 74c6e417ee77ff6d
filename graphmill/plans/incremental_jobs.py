"""Stored results that are kept current: the graph table as workbooks arrive, and the views as releases do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators.mapping import GRAPH_COLUMNS
from graphmill.plans.inputs import cells, graph_triples, shape_catalog
from graphmill.session import state_dir
from graphmill.streaming.graph_store import GraphStore, apply_batch
from graphmill.streaming.view_store import ViewStore


def loading_batch(col: str = "loaded_at") -> F.Column:
    """The loading batch of a cell: the half-year of its load time, as yyyyH (H is 1 or 2)."""
    return (F.year(col) * 10 + F.when(F.month(col) <= 6, 1).otherwise(2)).cast("long")


def upsert_into(spark: SparkSession, all_cells: DataFrame, store: GraphStore, catalog: DataFrame) -> DataFrame:
    """Apply all cells of `all_cells` that were loaded since the last call to `store`, and return the current graph.

    They are applied in load order, half a year at a time. A batch is recorded by the time of its last load, so a stopped
    run goes on after the last applied batch, and workbooks that arrive later in the same half-year are still applied.
    """
    loaded = F.unix_micros("loaded_at")
    last = store.versions().agg(F.max("batch_id")).first()[0]
    pending = all_cells if last is None else all_cells.filter(loaded > last)
    batches = pending.groupBy(loading_batch().alias("half")).agg(F.max(loaded).alias("until")).collect()
    for half, until in sorted(map(tuple, batches)):
        apply_batch(store, pending.filter(loading_batch() == half), until, catalog)
    return store.current_graph()


def upsert_source_graphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the workbook loads batch by batch into a stored graph table, replacing a source's
    triples only when a newer file of that source arrives; returns the stored table."""
    store = GraphStore(spark, state_dir(spark, "graph-store"))
    graph = upsert_into(spark, cells(spark, base_dir), store, shape_catalog(spark, base_dir))
    return graph.select(*GRAPH_COLUMNS, "file_modified")


def maintain_published_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the stored entity and link views up to date, release by release, and tell what the last one changed."""
    releases = graph_triples(spark, base_dir)
    store = ViewStore(spark, state_dir(spark, "published-views"), shape_catalog(spark, base_dir))
    for release in sorted(r["release"] for r in releases.select("release").distinct().collect()):
        store.apply(release, releases.filter(F.col("release") == release))
    return store.report()
