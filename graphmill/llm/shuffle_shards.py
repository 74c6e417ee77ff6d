"""Shuffle records into training shards in two passes, as one shuffles more than fits in memory.

Pass one scatters the records uniformly into buckets by a seeded hash. Their number follows from the bytes of the records,
so each fits into one task's memory however long the texts are. Pass two puts every bucket into random order (a
Fisher-Yates shuffle with a seed of its own) and writes it. The buckets in turn give one random order of all records,
and each shard is a run of it: counts are at most one apart, slots have no gaps, and a bucket goes to one or two shards
as a rule, so shards are written in few large files.

The order depends on the seed and the rows alone, so a repeated task gives every record the same place again. Rows
that are alike in every column are interchangeable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from graphmill.session import cut_lineage

BUCKET_BYTES = 16 << 20
# What a row takes besides its values.
ROW_BYTES = 16


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of `rows` with its `shard` (from 0) and `slot` in it (from 0); columns of these names are replaced.

    `key` spreads the rows: rows may share a value or lack one, but a value that most rows share makes its bucket
    too large, so the hash also takes all other columns.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot", "_bucket", "_mark")]
    total, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(kept)), F.lit(0))).first()
    buckets = max(-(-size // bucket_bytes), 1)
    plain = [F.col(c) for c in kept if c != key and not _holds_map(rows.schema[c].dataType)]
    marked = rows.select(*kept, F.xxhash64(F.lit(seed), F.col(key), *plain).alias("_mark"))
    scattered = marked.withColumn("_bucket", F.pmod("_mark", F.lit(buckets)))
    before = F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")
    sizes = scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One small row for each bucket. Written, so that Spark knows its size when it chooses how to join.
    begins = cut_lineage(sizes.select("_bucket", before.alias("_begin")))

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        mark = table.column("_mark").to_numpy()
        order = np.argsort(mark, kind="stable")  # tasks receive rows in any order; the marks fix it
        bucket = table.column("_bucket")[0].as_py()
        np.random.default_rng([seed, bucket]).shuffle(order)
        shuffled = table.drop_columns(["_mark"]).take(pa.array(order))
        return shuffled.append_column("_at", pa.array(np.arange(len(order)), pa.int64()))

    schema = StructType([f for f in scattered.schema if f.name != "_mark"] + [StructField("_at", LongType())])
    placed = scattered.groupBy("_bucket").applyInArrow(shuffle, schema).join(begins, "_bucket")
    placed = placed.withColumn("_place", F.col("_begin") + F.col("_at"))
    # Shard s begins at the first place p with p * shards div total = s.
    placed = placed.withColumn("shard", F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)"))
    return placed.select(*kept, "shard", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))


def _row_bytes(columns: list[str]) -> Column:
    return sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in columns), F.lit(ROW_BYTES)).cast("long")


def _holds_map(kind) -> bool:
    return "map<" in kind.simpleString()


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write each shard to a folder of its own under `path`, and return what the files hold.

    Every task writes its own buckets, so no shard has to fit into one. Files are in the order of their slots.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
