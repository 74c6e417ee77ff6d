"""Basic graph patterns: matching one triple pattern and joining patterns on shared variables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Var(str):
    """A pattern variable: its name becomes the binding column."""


def match_pattern(triples: DataFrame, s=None, p=None, o=None, o_kind: str | None = None) -> DataFrame:
    """Distinct bindings of the variable positions of one triple pattern.

    Constant positions filter (an object constant compares the whole term when `o_kind` is given,
    so an IRI never matches a literal of the same text). Variable positions are `Var("name")`;
    an object variable binds the object's text.
    """
    df = triples
    cols = []
    for pos, term in (("s", s), ("p", p), ("o", o)):
        if isinstance(term, Var):
            cols.append(F.col(pos).alias(str(term)))
        elif term is not None:
            df = df.filter(F.col(pos) == term)
    if o_kind is not None:
        df = df.filter(F.col("o_kind") == o_kind)
    return df.select(*cols).distinct()


def pattern_terms(triples: DataFrame, s: str, p: str, o: str) -> DataFrame:
    """(s-var, o-var term) rows of pattern `?s <p> ?o`, keeping the object's whole term."""
    return triples.filter(F.col("p") == p).select(
        F.col("s").alias(s), F.struct("o", "o_kind", "datatype", "lang").alias(o)
    )


def join_required(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on shared variables: solutions without a match disappear."""
    return left.join(right, on, "inner")


def join_optional(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """OPTIONAL: solutions without a match stay once, with the right side unbound (NULL)."""
    return left.join(right, on, "left")
