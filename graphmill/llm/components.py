"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.session import output_dir, written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of `links` (a, b): the smallest node reachable from it.

    Every round takes the smallest label among a node's neighbours and then the label of that label, so the rounds grow
    with the logarithm of a chain's length. Labels are written to shared storage after each round.
    """
    folder = output_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a"))
    both = written(both.select(F.col("a").alias("id"), F.col("b").alias("other")).distinct(), f"{folder}/links")
    labels = written(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), f"{folder}/labels-0")
    turn, moved = 0, 1
    while moved:
        turn += 1
        of_other = labels.select(F.col("id").alias("other"), F.col("component").alias("near"))
        least = both.join(of_other, "other").groupBy("id").agg(F.min("near").alias("near"))
        taken = labels.join(least, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jump = labels.select(F.col("id").alias("step"), F.col("component").alias("jump"))
        new = taken.join(jump, "step", "left").select("id", "old", F.least("step", "jump").alias("component"))
        new = written(new, f"{folder}/labels-{turn}")
        moved = new.filter(F.col("old") != F.col("component")).limit(1).count()
        labels = new.select("id", "component")
    return labels
