"""Loading the pipeline's inputs from a folder of Parquet tables.

The folder holds `workbook_cells`, `workbook_files`, `shape_files`, `graph_triples` and
`catalog_docs`. Loaders return lazy DataFrames; only the shape catalog, which is bounded by the
shape documents, is cached because nearly every job reuses it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators.graph import dataset
from graphmill.operators.records import workbooks_to_records
from graphmill.operators.shapes import shapes_to_catalog
from graphmill.session import cut_lineage, read_table
from graphmill.sources.turtle import read_shape_graph

SHAPES_FOLDER = "shapes"


class InvalidShapesError(ValueError):
    """A shape document is not valid Turtle."""


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_cells")


def graph_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "graph_triples")


def graph_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """All contributors' newest published graphs as one distinct triple set."""
    return dataset(graph_triples(spark, base_dir))


def shape_statements(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    """Statements of the shape documents `shapes/*.ttl`.

    With `strict`, a document that is not valid Turtle stops the job with its path and the error
    position. The check collects only the failing documents' paths and messages.
    """
    files = read_table(spark, base_dir, "shape_files")
    statements, invalid = read_shape_graph(files, SHAPES_FOLDER)
    if strict:
        bad = invalid.collect()
        if bad:
            details = "; ".join(f"{r['path']}: {r['error']}" for r in bad)
            raise InvalidShapesError(f"invalid shape documents: {details}")
    return statements


_SHAPE_CATALOGS: dict[tuple[str, str], DataFrame] = {}


def shape_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog derived from the shape documents.

    It is small (bounded by the shape documents) and nearly every job reads it several times, so
    it is derived once per session and folder and kept cached. It is written first, which leaves
    a file or two: a cached shuffle would start a task for each of its partitions whenever it is read.
    """
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in _SHAPE_CATALOGS:
        _SHAPE_CATALOGS[key] = cut_lineage(shapes_to_catalog(shape_statements(spark, base_dir))).cache()
    return _SHAPE_CATALOGS[key]


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse records of every source's newest workbook."""
    return workbooks_to_records(cells(spark, base_dir))


def catalog_sheet_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("sheet").distinct().withColumn("declared", F.lit(True))
