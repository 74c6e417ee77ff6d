"""Quick profiles of very large graphs: distinct counts per class and per property.

Estimates come from HyperLogLog++ sketches, which merge map-side, so a class or property holding
a third of all rows never gathers its values in one task. Groups whose estimate is small are then
counted exactly through a second, cheap pass restricted to those groups, so small counts are
exact and large ones stay within a few percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.terms import RDF_TYPE

# Relative standard deviation of the sketches: 1% keeps results well within 5%.
SKETCH_RSD = 0.01
# Groups estimated below this size are counted exactly.
EXACT_BELOW = 1000


def _estimate_with_exact_small(pairs: DataFrame, key: str, value: str, out: str) -> DataFrame:
    est = pairs.groupBy(key).agg(F.approx_count_distinct(value, SKETCH_RSD).alias("est"))
    small = est.filter(F.col("est") < EXACT_BELOW).select(key)
    exact = (
        pairs.join(small, key, "left_semi")
        .select(key, value)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, key, "left").select(key, F.coalesce("exact", "est").cast("long").alias(out))


def approx_subjects_per_class(triples: DataFrame) -> DataFrame:
    """(class_iri, subjects): estimated distinct subjects per rdf:type class."""
    pairs = triples.filter(F.col("p") == RDF_TYPE).select(F.col("o").alias("class_iri"), "s")
    return _estimate_with_exact_small(pairs, "class_iri", "s", "subjects")


def approx_distinct_values_per_property(triples: DataFrame) -> DataFrame:
    """(p, triples, values, literal_share): exact triple count and literal share, estimated
    distinct objects (whole terms)."""
    term = F.struct("o", "o_kind", "datatype", "lang")
    pairs = triples.select("p", term.alias("term"))
    values = _estimate_with_exact_small(pairs, "p", "term", "values")
    exact = triples.groupBy("p").agg(
        F.count(F.lit(1)).alias("triples"),
        F.avg(F.when(F.col("o_kind") == "literal", 1.0).otherwise(0.0)).alias("literal_share"),
    )
    return exact.join(values, "p").select("p", "triples", "values", "literal_share")
