"""A stored graph table kept current per contributor, safe to re-apply and to resume.

Layout under one root folder (shared storage):

- `graphs/batch_id=…/`: the triples of all workbook versions that a batch published;
- `published/batch_id=…/`: which (source, file_modified) versions each applied batch published;
- `received/batch_id=…/`: cells received so far (only for streams whose workbooks arrive in pieces).

A batch has one folder in each, so the number of files follows the number of batches and their size, not the
number of sources.

Every write replaces exactly the partition it owns (dynamic partition overwrite), so applying a
batch twice, or replaying it after a restart, leaves the same files. Nothing is deleted: the
current graph of a source is what the last batch published of its greatest version, read through the
versions log, so an older version left behind is never visible.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from graphmill.operators.catalog import enrich_catalogs
from graphmill.operators.mapping import GRAPH_COLUMNS, workbooks_to_graph
from graphmill.operators.records import workbooks_to_records
from graphmill.session import cut_lineage


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a batch to its own partition of the Parquet table at `path`, replacing what it held."""
    batch = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path` with its partition columns, or None before its first write."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None


class GraphStore:
    """The stored graph table under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.graph_path = os.path.join(root, "graphs")
        self.versions_path = os.path.join(root, "published")
        self.cells_path = os.path.join(root, "received")

    # -- reading ---------------------------------------------------------------------------------
    def versions(self) -> DataFrame:
        """(source, file_modified, batch_id) of every published version."""
        table = read_batches(self.spark, self.versions_path)
        if table is None:
            return self.spark.createDataFrame([], "source string, file_modified timestamp, batch_id long")
        return table.select("source", "file_modified", F.col("batch_id").cast("long").alias("batch_id"))

    def applied_batches(self) -> DataFrame:
        return self.versions().select("batch_id").distinct()

    def is_applied(self, batch_id: int) -> bool:
        return not self.versions().filter(F.col("batch_id") == batch_id).isEmpty()

    def current_versions(self) -> DataFrame:
        """(source, file_modified, batch_id): each source's greatest published version, and the last batch that published it."""
        newest = F.max(F.struct("file_modified", "batch_id")).alias("v")
        return self.versions().filter(F.col("source").isNotNull()).groupBy("source").agg(newest).select("source", "v.*")

    def current_graph(self) -> DataFrame:
        """(source, s, p, o, o_kind, datatype, lang, file_modified) of each source's current version."""
        graph = read_batches(self.spark, self.graph_path)
        if graph is None:
            return self.spark.createDataFrame(
                [], "source string, s string, p string, o string, o_kind string, datatype string, lang string, "
                "file_modified timestamp"
            )
        return graph.join(self.current_versions(), ["source", "batch_id"]).select(*GRAPH_COLUMNS, "file_modified")

    # -- writing ---------------------------------------------------------------------------------
    def publish(self, cells: DataFrame, winners: DataFrame, batch_id: int, shape_catalog: DataFrame) -> None:
        """Map the winning (source, file_modified) versions from `cells` and record the batch.

        The graphs are written before the versions log, so a stop in between leaves
        the batch unrecorded and a replay rewrites the same partition.
        """
        # Both are read many times below.
        win_cells = cut_lineage(cells.join(winners, ["source", "file_modified"], "left_semi"))
        catalog = cut_lineage(enrich_catalogs(win_cells, shape_catalog))
        graph = workbooks_to_graph(workbooks_to_records(win_cells), catalog)
        overwrite_batch(graph.select(*GRAPH_COLUMNS), self.graph_path, batch_id)
        # An empty batch still records itself, so a restart knows it was applied.
        marker = self.spark.createDataFrame([(None, None)], "source string, file_modified timestamp")
        overwrite_batch(winners.select("source", "file_modified").unionByName(marker), self.versions_path, batch_id)

    def newer_than_current(self, candidates: DataFrame) -> DataFrame:
        """The candidate (source, file_modified) versions newer than the stored current version."""
        cur = self.current_versions().select("source", F.col("file_modified").alias("stored"))
        return (
            candidates.join(cur, "source", "left")
            .filter(F.col("stored").isNull() | (F.col("file_modified") > F.col("stored")))
            .select("source", "file_modified")
        )


def apply_batch(store: GraphStore, batch_cells: DataFrame, batch_id: int, shape_catalog: DataFrame) -> bool:
    """Merge one loading batch into the store; returns False when the batch was already applied.

    Each source's newest workbook in the batch replaces the stored graph only if it is newer than
    the stored version; a late, older file changes nothing.
    """
    if store.is_applied(batch_id):
        return False
    candidates = batch_cells.groupBy("source").agg(F.max("file_modified").alias("file_modified"))
    winners = cut_lineage(store.newer_than_current(candidates))
    store.publish(batch_cells, winners, batch_id, shape_catalog)
    return True


def absorb_stream_batch(store: GraphStore, batch_cells: DataFrame, batch_id: int, shape_catalog: DataFrame) -> None:
    """foreachBatch body for a stream of cells whose workbooks may arrive in several batches.

    The batch's cells join the stored cells (one partition per batch). Every source
    whose newest version received rows in this batch is remapped from all its stored rows of that
    version, so a workbook is complete once its last rows arrive.
    """
    spark = batch_cells.sparkSession
    overwrite_batch(batch_cells, store.cells_path, batch_id)
    all_cells = read_batches(spark, store.cells_path).drop("batch_id")
    touched = batch_cells.select("source").distinct()
    newest = (
        all_cells.join(touched, "source", "left_semi")
        .groupBy("source")
        .agg(F.max("file_modified").alias("file_modified"))
    )
    in_batch = batch_cells.select("source", "file_modified").distinct()
    winners = cut_lineage(newest.join(in_batch, ["source", "file_modified"], "left_semi"))
    store.publish(all_cells, winners, batch_id, shape_catalog)
