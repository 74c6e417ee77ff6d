"""How text filters interact: what each removes alone, after others, and on average over all orders.

Documents arrive as a stream of files. What four of the filters say depends on a document alone; the fifth, exact
copies, depends on all others, and a later file may hold the smaller number that makes an earlier document a copy. So
each distinct text keeps, as keyed state, the smallest number seen and what was counted for it. When a
smaller one arrives, the earlier count is retracted and made again with the copy filter failed. All that is counted is
how many documents of a part fail which set of filters; every order of the filters follows from these counts.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from graphmill.session import output_dir

SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = "ABCDE"
FILTERS = SHORT + REPETITIVE + SHOUTING + SYMBOLS + COPY
MIN_WORDS = 200

# Larger than any doc_id; a null would turn the numbers beside it into inexact ones.
_NO_ID = (1 << 63) - 1
_COUNTED = ["part", "fails", "good", "toxic"]
_CHANGES = "part string, fails string, good boolean, toxic boolean, n long"
TEXTS_A_GROUP = 5000


def failed_filters(text: Column) -> Column:
    """The letters of the filters that a text fails by itself: under 200 words; fewer than half of its words distinct;
    over 3 % capitals A-Z; any of the symbols # $ % & * |. Words are runs without white space, and null is an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # The array of one value makes Spark split the text once, not once for every use of its words.
    of_words = F.transform(
        F.array(words),
        lambda w: F.concat(
            F.when(F.size(w) < MIN_WORDS, SHORT).otherwise(""),
            F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), REPETITIVE).otherwise(""),
        ),
    )[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return F.concat(
        of_words,
        F.when(100 * capitals > 3 * F.length(text), SHOUTING).otherwise(""),
        F.when(text.rlike("[#$%&*|]"), SYMBOLS).otherwise(""),
    )


def _settle_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up rows before they are shuffled by text, so that a text that fills the table stays a few rows for each batch.

    Documents whose text has a smaller number in the same batch are copies for certain: they are settled and need no state.
    """
    for rows in batches:
        least = rows["doc_id"].mask(rows["settled"], _NO_ID).groupby(rows["text"]).transform("min")
        copies = ~rows["settled"] & (rows["doc_id"] > least)
        rows.loc[copies, "fails"] += COPY
        rows.loc[copies, ["doc_id", "settled"]] = 0, True
        yield rows.groupby(["text", "doc_id", "settled", *_COUNTED], as_index=False)["n"].sum()


def _count_texts(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counts that new documents bring about, for one group of texts.

    The state holds the documents that are first of their text so far, as they were counted.
    """
    new = pd.concat(batches).drop(columns="bucket")
    settled, new = new[new["settled"]], new[~new["settled"]]
    rows = new.assign(known=False)
    if state.exists:
        rows = pd.concat([pa.ipc.deserialize_pandas(state.get[0]).assign(known=True), rows], ignore_index=True)
    copies = rows["doc_id"] > rows.groupby("text")["doc_id"].transform("min")
    firsts = rows[~copies].groupby(["text", "doc_id", "settled", *_COUNTED], as_index=False)["n"].sum()
    state.update((pa.ipc.serialize_pandas(firsts, preserve_index=False).to_pybytes(),))
    late = rows[copies]
    retracted = late[late["known"]]
    parts = [settled, rows[~copies & ~rows["known"]], late.assign(fails=late["fails"] + COPY), retracted.assign(n=-retracted["n"])]
    yield pd.concat(parts).groupby(_COUNTED, as_index=False)["n"].sum()


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, groups: int) -> DataFrame:
    """(part, fails, good, toxic, n): how many documents of a part fail exactly the filters `fails`.

    `docs` is a stream of (doc_id, text, part). It is read to its present end, and `folder` keeps the state: a call that was
    stopped goes on where it was, and a later call adds the files that came since. A document is a copy if the same text
    has a smaller doc_id anywhere. Rows without a doc_id are neither copies nor originals; repeated rows count each, and none
    makes the other a copy. Labels (doc_id, quality, toxic) may be missing or repeated; any 1 counts.

    Texts are dealt by their hash into `groups`, whose state is read and written as a whole: some thousand texts each are
    quickest. The number stays the same for all calls with one folder.

    For more distinct texts than fit in the executors' memory, let the session keep its state in RocksDB
    (spark.sql.streaming.stateStore.providerClass).
    """
    spark = docs.sparkSession
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    seen = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text"),
        F.coalesce("part", F.lit("")).alias("part"),
        failed_filters(F.col("text")).alias("fails"),
    )
    # Both sides are shuffled, whatever their size: texts are no longer part of the rows.
    marked = seen.join(marks.hint("merge"), "doc_id", "left").select(
        "text", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("settled"), "part", "fails", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"),
    )
    settled = marked.mapInPandas(_settle_copies, "text binary, doc_id long, settled boolean, " + _CHANGES)
    dealt = settled.withColumn("bucket", F.pmod(F.xxhash64("text"), F.lit(groups)))
    changes = dealt.groupBy("bucket").applyInPandasWithState(_count_texts, _CHANGES, "firsts binary", "append", "NoTimeout")

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy(_COUNTED).agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    query = changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    counts = spark.read.schema(_CHANGES).parquet(f"{folder}/counts")
    return counts.groupBy(_COUNTED).agg(F.sum("n").alias("n")).filter("n != 0")


def compare_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from counts by sets of failed filters.

    For each part, filter_order and step: kept, removed, redundant (fails here, but removed earlier), unique_fails (fails this
    filter alone), good_lost and toxic_lost (removed here, by label), and shapley, the filter's removals over all orders.
    """
    orders = ",".join(map("".join, itertools.permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    # Each count is small data by now: one row for each part, set of filters and pair of labels.
    mine = F.col("filter_order").substr(F.col("step"), F.lit(1))
    earlier = F.col("filter_order").substr(F.lit(1), F.col("step") - 1)
    failing = F.split("fails", "")
    fails_here = F.contains("fails", mine)
    gone = F.arrays_overlap(failing, F.filter(F.split(earlier, ""), lambda f: f != ""))
    removed = fails_here & ~gone
    # A document with k failed filters is removed by each of them in one of k orders.
    share = F.lit(len(orders.split(","))) / F.length("fails")

    def total(condition: Column, value: Column | None = None) -> Column:
        return F.sum(F.when(condition, F.col("n") * (F.lit(1) if value is None else value)).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(~fails_here & ~gone).alias("kept"),
        total(removed).alias("removed"),
        total(fails_here & gone).alias("redundant"),
        total(F.col("fails") == mine).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails_here, share).alias("shapley"),
    )


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, part: str = "lang", batches: int = 6) -> DataFrame:
    """Audit all Parquet files of documents under `path`, in about `batches` turns. See `compare_orders` for the result."""
    files = spark.read.parquet(path)
    at_once = -(-len(files.inputFiles()) // batches)
    folder, name = os.path.split(path.rstrip("/"))
    # As a pattern, the path may also name a single file, which a stream takes for a folder otherwise.
    docs = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", max(at_once, 1)).parquet(f"{folder}/{{{name}}}")
    groups = max(files.count() // TEXTS_A_GROUP, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = docs.select("doc_id", "text", F.col(part).alias("part"))
    return compare_orders(count_failures(named, labels, output_dir(spark, "filter-audit"), groups))
