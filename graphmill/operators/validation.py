"""Validation of a merged graph against the catalog, for what no single workbook shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.operators.checks import fits_datatype
from graphmill.operators.skew import hot_keys, salted_join
from graphmill.session import cut_lineage
from graphmill.terms import RDF_LANGSTRING, RDF_TYPE, XSD_STRING

TERM = ["o", "o_kind", "datatype", "lang"]


def validate_graph(triples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Problems (sheet, col, s, problem, o, o_kind, datatype, lang) of a distinct triple set.

    Every column's rules hold for all members of its sheet's class. `too_few` and `too_many` count a member's values and
    name none; `wrong_datatype` and `wrong_class` give a row for each such value. A NULL rule checks nothing.
    """
    rules = catalog.filter(F.col("col").isNotNull()).select(
        "sheet", "col", "class_iri", F.col("property").alias("p"), F.col("datatype").alias("wanted"), "value_class", "min_count", "max_count"
    )
    types = triples.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri")).select("s", F.col("o").alias("class_iri")).distinct()

    counts = triples.join(rules.select("p").distinct(), "p", "left_semi").groupBy("s", "p").agg(F.count(F.lit(1)).alias("n"))
    counted = types.join(rules.filter("min_count >= 1 or max_count is not null"), "class_iri").join(counts, ["s", "p"], "left")
    n = F.coalesce("n", F.lit(0))
    amount = F.when(n < F.col("min_count"), "too_few").when(n > F.col("max_count"), "too_many")
    amounts = counted.select("sheet", "col", "s", amount.alias("problem"), *[F.lit(None).cast("string").alias(c) for c in TERM])

    values = triples.join(rules.filter("wanted is not null or value_class is not null"), "p").join(types, ["s", "class_iri"], "left_semi")
    values = cut_lineage(values)  # read for both checks and for hot targets
    is_literal = F.col("o_kind") == "literal"
    stated = F.when(F.col("lang").isNotNull(), RDF_LANGSTRING).otherwise(F.coalesce("datatype", F.lit(XSD_STRING)))
    fits = is_literal & (stated == F.col("wanted")) & fits_datatype(F.col("o"), F.col("wanted"))
    linking = values.filter(F.col("value_class").isNotNull())
    nodes = linking.filter(~is_literal)
    classed = types.select(F.col("s").alias("o"), F.col("class_iri").alias("value_class"))
    unclassed = salted_join(nodes, classed, ["o", "value_class"], "left_anti", "o", hot_keys(nodes, "o"))

    def listed(rows: DataFrame, problem: str) -> DataFrame:
        return rows.select("sheet", "col", "s", F.lit(problem).alias("problem"), *TERM)

    return (
        amounts.filter(F.col("problem").isNotNull())
        .union(listed(values.filter(F.col("wanted").isNotNull() & ~fits), "wrong_datatype"))
        .union(listed(linking.filter(is_literal), "wrong_class"))
        .union(listed(unclassed, "wrong_class"))
    )
