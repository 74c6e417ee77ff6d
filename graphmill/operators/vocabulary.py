"""Contributors' own vocabulary: the `_prefixes` and `_customVoc` control sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.functions.text import blank_to_null
from graphmill.operators.records import newest_workbooks
from graphmill.terms import FALLBACK_PREFIXES, PREFIX_SHEET, VOCAB_SHEET

VOCAB_FIELDS = [
    ("sheetLabel", "sheet_label"),
    ("sheetClass", "sheet_class"),
    ("columnLabel", "column_label"),
    ("columnProperty", "column_property"),
    ("valueDatatype", "value_datatype"),
    ("valueClass", "value_class"),
]
EXPANDED_FIELDS = ["sheet_class", "column_property", "value_datatype", "value_class"]


def _control_rows(cells: DataFrame, sheet: str, headers: list[str]) -> DataFrame:
    """One row per data row of a control sheet, with the cells of the named headers as columns."""
    rows = cells.filter((F.col("sheet") == sheet) & (F.col("row_no") >= 1) & F.col("header").isin(headers))
    return rows.groupBy("source", "row_no").agg(
        *[F.max_by(F.when(F.col("header") == h, F.col("value")), F.when(F.col("header") == h, F.col("col_pos"))).alias(h) for h in headers]
    )


def extract_prefixes(cells: DataFrame, newest_only: bool = True) -> DataFrame:
    """(source, prefix, uri, row_no): each source's prefix declarations, the last row winning."""
    src = newest_workbooks(cells) if newest_only else cells
    rows = _control_rows(src, PREFIX_SHEET, ["prefix", "uri"]).select(
        "source", "row_no", blank_to_null("prefix").alias("prefix"), blank_to_null("uri").alias("uri")
    )
    rows = rows.filter(F.col("prefix").isNotNull() & F.col("uri").isNotNull())
    return rows.groupBy("source", "prefix").agg(
        F.max_by("uri", "row_no").alias("uri"), F.max("row_no").alias("row_no")
    )


def expand_compact(value: F.Column, prefix_map: F.Column) -> F.Column:
    """Expand `prefix:local` with a prefix map; unknown prefixes and other values stay as they are."""
    head = F.substring_index(value, ":", 1)
    fallback = F.lit(None).cast("string")
    for name, uri in FALLBACK_PREFIXES.items():
        fallback = F.when(head == name, F.lit(uri)).otherwise(fallback)
    uri = F.coalesce(F.try_element_at(prefix_map, head), fallback)
    tail = F.regexp_extract(value, r"^[^:]*:([\s\S]*)$", 1)
    return F.when(value.contains(":") & uri.isNotNull(), F.concat(uri, tail)).otherwise(value)


def prefix_maps(prefixes: DataFrame) -> DataFrame:
    """(source, prefix_map): one map per source, bounded by its control sheet's size."""
    return prefixes.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("prefix", "uri"))).alias("prefix_map")
    )


def extract_custom_vocabulary(cells: DataFrame, newest_only: bool = True) -> DataFrame:
    """Each source's `_customVoc` rows, trimmed, empty as NULL and compact IRIs expanded.

    Returns source, row_no, sheet_label, sheet_class, column_label, column_property,
    value_datatype, value_class; rows with no non-empty field are left out.
    """
    src = newest_workbooks(cells) if newest_only else cells
    headers = [h for h, _ in VOCAB_FIELDS]
    rows = _control_rows(src, VOCAB_SHEET, headers).select(
        "source", "row_no", *[blank_to_null(h).alias(name) for h, name in VOCAB_FIELDS]
    )
    rows = rows.filter(F.coalesce(*[F.col(name) for _, name in VOCAB_FIELDS]).isNotNull())
    maps = prefix_maps(extract_prefixes(src, newest_only=False))
    joined = rows.join(maps, "source", "left").withColumn(
        "prefix_map", F.coalesce("prefix_map", F.create_map().cast("map<string,string>"))
    )
    return joined.select(
        "source",
        "row_no",
        *[expand_compact(F.col(name), F.col("prefix_map")).alias(name) if name in EXPANDED_FIELDS else F.col(name) for _, name in VOCAB_FIELDS],
    )
