"""Typed tables as a graph: one subject a row, and one triple for each of its filled columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegralType, TimestampNTZType, TimestampType

from graphmill.functions.iris import percent_encode
from graphmill.terms import DEFAULT_BASE, RDF_TYPE, TRIPLE_COLUMNS, XSD_BOOLEAN, XSD_DATE, XSD_DATETIME, XSD_DECIMAL, XSD_INTEGER, XSD_STRING


def literal_text(value: Column, kind: DataType) -> tuple[Column, str]:
    """The text of a typed value (NULL: no literal) and its datatype.

    Fractions get two decimals, halves rounded away from zero. Moments are in UTC, cut to milliseconds.
    """
    if isinstance(kind, IntegralType):
        return value.cast("string"), XSD_INTEGER
    if isinstance(kind, DecimalType):
        return value.cast("decimal(38,2)").cast("string"), XSD_DECIMAL
    if isinstance(kind, (FloatType, DoubleType)):
        text = F.format_string("%.2f", value)
        finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
        return F.when(finite, F.when(text == "-0.00", "0.00").otherwise(text)), XSD_DECIMAL
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        moment = value if isinstance(kind, TimestampNTZType) else F.convert_timezone(None, F.lit("UTC"), value)
        return F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"), XSD_DATETIME
    if isinstance(kind, DateType):
        return value.cast("string"), XSD_DATE
    return F.nullif(value.cast("string"), F.lit("")), XSD_BOOLEAN if isinstance(kind, BooleanType) else XSD_STRING


def tables_to_triples(tables: dict[str, DataFrame], links: dict[str, str], base: str = DEFAULT_BASE) -> DataFrame:
    """Distinct triples of all `tables`, by name. A table's first column is its key; rows without one give nothing.

    `links` maps columns to the tables whose keys they hold. A link's target gets its table's class even if no row has
    that key. Classes and properties are named after tables and columns, under `def/`.
    """

    def iri(table: str, key: str) -> Column:
        return F.concat(F.lit(f"{base}{table}/"), percent_encode(F.col(key).cast("string")))

    def fact(s: Column, p: str, o: Column, datatype: str | None = None) -> Column:
        kind = F.lit("literal" if datatype else "iri")
        parts = [s, F.lit(p), o, kind, F.lit(datatype).cast("string"), F.lit(None).cast("string")]
        return F.struct(*[part.alias(name) for part, name in zip(parts, TRIPLE_COLUMNS)])

    graphs = []
    for table, rows in tables.items():
        key, *others = rows.schema.fields
        subject = iri(table, key.name)
        facts = [fact(subject, RDF_TYPE, F.lit(f"{base}def/{table}"))]
        for column in others:
            if column.name in links:
                target = iri(links[column.name], column.name)
                facts.append(fact(subject, f"{base}def/{column.name}", target))
                facts.append(fact(target, RDF_TYPE, F.lit(f"{base}def/{links[column.name]}")))
            else:
                text, datatype = literal_text(F.col(column.name), column.dataType)
                facts.append(fact(subject, f"{base}def/{column.name}", text, datatype))
        graphs.append(rows.filter(F.col(key.name).isNotNull()).select(F.inline(F.array(*facts))).filter("s is not null and o is not null"))
    return reduce(DataFrame.union, graphs).distinct()
