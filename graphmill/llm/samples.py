"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def draw(key: str, seed: int = 17) -> Column:
    """A number from 0 to below 1 that depends on the key and the seed alone."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_STEPS)) / _STEPS


def sample_per_class(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> DataFrame:
    """(key, text, label, weight) of about `per_class` documents of each label; `weight` is how many each stands for.

    The rows to take are picked among the labels alone, by a hash of the key, so reruns take the same ones and only their
    texts are read on, whole. Rows without a label are not used for fitting.
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).filter("key is not null and label is not null")
    sizes = usable.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    share = F.least(F.lit(1.0), F.lit(float(per_class)) / F.col("n"))
    # One row for each label, and then about per_class rows for each: both are small whatever the input.
    taken = usable.join(F.broadcast(sizes), "label").filter(draw("key") < share).select("key", "label", (1.0 / share).alias("weight"))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.join(F.broadcast(taken), "key").select("key", "text", "label", "weight")
