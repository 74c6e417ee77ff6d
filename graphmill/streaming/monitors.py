"""Structured Streaming jobs over published triples and workbook cells.

Each job reads a stream, keeps its state in a checkpoint folder, and writes results only through
sinks that tolerate replays (a folder for each batch, which a replay overwrites, or the file sink, whose
commit log makes each batch land once). A restart from the same checkpoint therefore resumes
without losing or repeating a batch.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphmill.streaming.graph_store import GraphStore, absorb_stream_batch, overwrite_batch, read_batches
from graphmill.terms import MISSING_NS, RDF_TYPE, TRIPLE_COLUMNS


_RELEASE = ["source", "release"]


def start_triple_counts(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Running per-(source, release) counts of statements and of distinct triples.

    Every batch stores its distinct triples and counts the releases that it touches anew, over the stored triples of the
    batches that hold rows of them. Both land in the batch's own folder, so a replay replaces what it wrote before.
    """

    def absorb(batch: DataFrame, batch_id: int) -> None:
        _count_batch(batch, batch_id, os.path.join(out_dir, "triples"), os.path.join(out_dir, "counts"))

    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint)
    return [(writer.trigger(availableNow=True) if once else writer).start()]


def _count_batch(batch: DataFrame, batch_id: int, triples_path: str, counts_path: str) -> None:
    spark = batch.sparkSession
    distinct = batch.groupBy(*_RELEASE, *TRIPLE_COLUMNS).agg(F.count(F.lit(1)).alias("statements"))
    overwrite_batch(distinct, triples_path, batch_id)
    stored = read_batches(spark, triples_path)
    if stored is None:  # no rows so far
        return
    own = stored.filter(F.col("batch_id") == batch_id)
    touched = own.select(*[F.col(c).alias(f"_{c}") for c in _RELEASE]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _RELEASE])
    known = read_batches(spark, counts_path)
    earlier = []
    if known is not None:
        found = known.filter(F.col("batch_id") != batch_id).join(touched, same, "left_semi")
        earlier = [r["batch_id"] for r in found.select("batch_id").distinct().collect()]
    if earlier:
        both = stored.filter(F.col("batch_id").isin([batch_id, *earlier])).join(touched, same, "left_semi")
        own = both.groupBy(*_RELEASE, *TRIPLE_COLUMNS).agg(F.sum("statements").alias("statements"))
    counts = own.groupBy(*_RELEASE).agg(F.sum("statements").alias("statements"), F.count(F.lit(1)).alias("triples"))
    overwrite_batch(counts, counts_path, batch_id)


def triple_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """(source, release, statements, triples) as of the last batch that held rows of the release."""
    newest = F.max_by(F.struct("statements", "triples"), "batch_id").alias("n")
    counts = spark.read.parquet(os.path.join(out_dir, "counts")).groupBy(*_RELEASE).agg(newest)
    return counts.select("source", F.col("release").cast("int").alias("release"), "n.statements", "n.triples")


def start_gap_monitor(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pairs of placeholder-property statements and type statements of the same subject.

    A stream-stream inner join on the subject keeps both sides in state, so the two statements
    may arrive in either order and in different batches. Matches go to a file sink. Repeated statements
    are dropped before the join: a subject that many contributors type would otherwise match each
    property once for every contributor.
    """
    props = stream.filter(F.col("p").startswith(MISSING_NS)).select(
        "s", F.col("p").alias("missingProperty"), F.col("source").alias("prop_source")
    ).dropDuplicates()
    types = stream.filter(F.col("p") == RDF_TYPE).select(
        F.col("s").alias("ts"), F.col("o").alias("domainClass")
    ).dropDuplicates()
    pairs = props.join(types, props.s == types.ts).select("domainClass", "missingProperty", "prop_source")
    writer = (
        pairs.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def gap_monitor_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """(domainClass, missingProperty, first_source) over everything the monitor has matched."""
    pairs = spark.read.parquet(out_dir)
    return pairs.groupBy("domainClass", "missingProperty").agg(F.min("prop_source").alias("first_source"))


def start_graph_refresh(
    stream: DataFrame, store_root: str, shape_catalog: DataFrame, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep each source's stored graph current with its newest workbook as cells stream in."""
    store = GraphStore(stream.sparkSession, store_root)

    def absorb(batch: DataFrame, batch_id: int) -> None:
        absorb_stream_batch(store, batch, batch_id, shape_catalog)

    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start()
