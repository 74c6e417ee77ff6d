"""Transitive closure of a hierarchy, such as skos:broader between concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.operators.skew import hot_keys, salted_join
from graphmill.session import cut_lineage
from graphmill.terms import SKOS_BROADER


def ancestors(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(concept, ancestor, depth) for every ancestor reachable by one or more edges.

    `edges` has (child, parent). Breadth-first: each round extends only the pairs found in the
    previous round by one edge and keeps those not known yet, so every pair gets its shortest
    depth and cycles end once no new pair appears. Each round's result is checkpointed to cut
    the lineage, so a lost executor recomputes one round, not the whole history. The driver only
    counts the new pairs of each round. A concept with very many descendants (a root) is a hot key
    of the frontier; its rows are split over several tasks.
    """
    step = edges.select(F.col("child").alias("ancestor"), F.col("parent").alias("next")).distinct()
    known = cut_lineage(edges.select(F.col("child").alias("concept"), F.col("parent").alias("ancestor")).distinct().withColumn("depth", F.lit(1)))
    frontier = known
    depth = 1
    while max_rounds is None or depth < max_rounds:
        reached = salted_join(
            frontier.select("concept", "ancestor"), step, ["ancestor"], "inner", "ancestor", hot_keys(frontier, "ancestor")
        )
        candidates = reached.select("concept", F.col("next").alias("ancestor")).distinct()
        new = cut_lineage(
            candidates.join(known, ["concept", "ancestor"], "left_anti").withColumn("depth", F.lit(depth + 1))
        )
        if new.isEmpty():
            break
        known = cut_lineage(known.unionByName(new))
        frontier = new
        depth += 1
    return known.select("concept", "ancestor", F.col("depth").cast("int").alias("depth"))


def concept_ancestors(triples: DataFrame) -> DataFrame:
    """All broader concepts of every concept, at any distance, with the shortest depth."""
    edges = triples.filter((F.col("p") == SKOS_BROADER) & (F.col("o_kind") == "iri")).select(
        F.col("s").alias("child"), F.col("o").alias("parent")
    )
    return ancestors(edges)
