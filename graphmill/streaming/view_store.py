"""Stored entity and link views that follow the releases of contributors' graphs.

A release replaces its source's earlier one. What it adds to the dataset or takes from it decides which subjects'
rows can change; only these are built anew, and only rows that differ are written. Each batch has a folder of its own,
which a log names once the batch is complete: a batch that was stopped half-way is not seen and can be applied again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators.skew import hot_keys, salted_join
from graphmill.operators.subjects import published_views
from graphmill.session import cut_lineage, written
from graphmill.terms import RDF_TYPE, TRIPLE_COLUMNS

_GRAPH = "source string, " + ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)
_ROWS = "view string, s string, fields map<string,array<string>>, change string"


def _replaced(stored: DataFrame, arrived: DataFrame, sources: DataFrame) -> DataFrame:
    """Each triple once, with whether any source states it `before` and `now` that `arrived` replaces the graphs of `sources`."""
    kept = stored.join(sources.withColumn("replaced", F.lit(True)), "source", "left")
    old = kept.select(*TRIPLE_COLUMNS, F.lit(True).alias("before"), F.col("replaced").isNull().alias("now"))
    new = arrived.select(*TRIPLE_COLUMNS, F.lit(False).alias("before"), F.lit(True).alias("now"))
    return old.union(new).groupBy(*TRIPLE_COLUMNS).agg(F.max("before").alias("before"), F.max("now").alias("now"))


class ViewStore:
    """The views of `catalog` under the folder `root`."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark, self.root, self.catalog = spark, root, catalog

    def batches(self) -> dict[int, str]:
        """The folders of the applied batches by their number."""
        try:
            log = self.spark.read.schema("batch long, folder string").parquet(f"{self.root}/log")
        except AnalysisException:  # nothing applied yet
            return {}
        return {r["batch"]: r["folder"] for r in log.collect()}

    def _all(self, name: str, schema: str) -> DataFrame:
        """The table `name` of all batches, with the number of the batch."""
        found = self.spark.createDataFrame([], f"{schema}, batch long")
        for batch, folder in self.batches().items():
            found = found.union(self.spark.read.schema(schema).parquet(f"{self.root}/{folder}/{name}").withColumn("batch", F.lit(batch)))
        return found

    def graphs(self) -> DataFrame:
        """(source, s, p, o, o_kind, datatype, lang): the current release of every source."""
        stored = self._all("graph", _GRAPH)
        current = stored.groupBy("source").agg(F.max("batch").alias("batch"))
        return stored.join(current, ["source", "batch"], "left_semi").select("source", *TRIPLE_COLUMNS)

    def _latest(self) -> DataFrame:
        newest = F.max_by(F.struct("fields", "change", "batch"), "batch").alias("row")
        return self._all("views", _ROWS).groupBy("view", "s").agg(newest).select("view", "s", "row.*")

    def views(self) -> DataFrame:
        """(view, s, fields): all views as of the last batch."""
        return self._latest().filter("change != 'removed'").select("view", "s", "fields")

    def report(self) -> DataFrame:
        """All rows of the views with what the last batch did to them: added, changed, same or removed."""
        last = max(self.batches(), default=0)
        change = F.when(F.col("batch") == last, F.col("change")).when(F.col("change") != "removed", "same")
        return self._latest().withColumn("change", change).filter("change is not null").select("view", "s", "fields", "change")

    def _affected(self, changed: DataFrame, dataset: DataFrame) -> DataFrame:
        """Subjects whose rows can differ: those of changed triples, and those that link to a node with other types."""
        retyped = changed.filter(F.col("p") == RDF_TYPE).select(F.col("s").alias("o")).distinct()
        links = dataset.filter((F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE)).select("s", "o")
        linking = salted_join(links, retyped, ["o"], "left_semi", "o", hot_keys(links, "o"))
        return changed.select("s").union(linking.select("s")).distinct()

    def apply(self, batch: int, releases: DataFrame) -> bool:
        """Let the graphs in `releases` (source and triple columns) replace those of their sources.

        Returns False if the batch was applied before. Batches are applied in ascending order.
        """
        if batch in self.batches():
            return False
        folder = f"batch-{batch}-{uuid.uuid4().hex[:12]}"
        arrived = written(releases.select("source", *TRIPLE_COLUMNS).distinct(), f"{self.root}/{folder}/graph")
        sources, stored = arrived.select("source").distinct(), self.graphs()
        triples = cut_lineage(_replaced(stored, arrived, sources))
        dataset = triples.filter("now").select(*TRIPLE_COLUMNS)
        changed = triples.filter("before != now").select(*TRIPLE_COLUMNS)

        affected = cut_lineage(self._affected(changed, dataset))
        own = cut_lineage(dataset.join(affected, "s", "left_semi"))
        targets = own.filter("o_kind = 'iri'").select(F.col("o").alias("s")).distinct().join(affected, "s", "left_anti")
        types = cut_lineage(dataset.filter(F.col("p") == RDF_TYPE).join(targets, "s", "left_semi"))
        built = published_views(own.union(types), self.catalog).join(affected, "s", "left_semi")
        new = built.select("view", "s", F.col("fields").alias("new"), F.lit(True).alias("built"))
        old = self.views().join(affected, "s", "left_semi").select("view", "s", "fields", F.lit(True).alias("known"))
        both = new.join(old, ["view", "s"], "full_outer")
        change = F.when(F.col("known").isNull(), "added").when(F.col("built").isNull(), "removed")
        change = change.when(F.to_json("new") != F.to_json("fields"), "changed")
        rows = both.select("view", "s", F.coalesce("new", "fields").alias("fields"), change.alias("change"))
        rows.filter("change is not null").write.parquet(f"{self.root}/{folder}/views")
        log = self.spark.createDataFrame([(batch, folder)], "batch long, folder string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True
