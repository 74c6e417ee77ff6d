"""Workbook cells to sparse records.

A record is one data row of one sheet: a map from cleaned field name to the list of values in
that cell. Records are built with one shuffle keyed by (source, sheet, row_no): a single
workbook may hold a large share of all cells, but its rows spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmill.functions.names import clean_name
from graphmill.functions.text import split_values


def newest_workbooks(cells: DataFrame) -> DataFrame:
    """Only the cells of each source's newest workbook (greatest file_modified).

    The per-source maximum is a small aggregate (one row per source) joined back with a semi
    join, which Spark broadcasts when it is small; no window shuffles all cells by source.
    """
    latest = cells.groupBy("source").agg(F.max("file_modified").alias("file_modified"))
    return cells.join(latest, ["source", "file_modified"], "left_semi")


def newest_columns(cells: DataFrame) -> DataFrame:
    """The columns of each source's newest workbook, one row each: source, file_modified, sheet_pos, sheet, col_pos, header.

    Cells are reduced to their columns before the newest are chosen. Without their values they compress so well that Spark
    would merge the shuffled cells of very many workbooks into one task.
    """
    return newest_workbooks(cells.select("source", "file_modified", "sheet_pos", "sheet", "col_pos", "header").distinct())


def kept_sheets(cells: DataFrame) -> DataFrame:
    """(source, file_modified, sheet_pos, sheet_name) of the sheets that count.

    Sheets whose raw name starts with `_` are dropped; of two sheets whose cleaned names are
    equal, the one with the greater sheet_pos counts. Names are cleaned once per sheet.
    """
    sheets = (
        cells.filter(~F.col("sheet").startswith("_"))
        .select("source", "file_modified", "sheet_pos", "sheet")
        .distinct()
        .withColumn("sheet_name", clean_name("sheet"))
    )
    return sheets.groupBy("source", "file_modified", "sheet_name").agg(F.max("sheet_pos").alias("sheet_pos"))


def column_layout(cells: DataFrame) -> DataFrame:
    """One row per kept column of every kept sheet: source, file_modified, sheet_pos, col_pos,
    sheet (cleaned), field (cleaned header) and the raw header.

    Columns whose raw header is NULL or starts with `_` are left out. The distinct columns are a
    small table (sheets times their width), so the name cleaning runs once per column instead of
    once per cell, and the table joins back to the cells cheaply.
    """
    cols = (
        cells.filter(F.col("header").isNotNull() & ~F.col("header").startswith("_") & ~F.col("sheet").startswith("_"))
        .select("source", "file_modified", "sheet_pos", "col_pos", "header")
        .distinct()
    )
    kept = kept_sheets(cells)
    return cols.join(kept, ["source", "file_modified", "sheet_pos"]).select(
        "source", "file_modified", "sheet_pos", "col_pos", F.col("sheet_name").alias("sheet"),
        clean_name("header").alias("field"), "header",
    )


def counting_sheets(cells: DataFrame, newest_only: bool) -> DataFrame:
    """(source, file_modified, sheet_pos, sheet_name) of the sheets that count, optionally in the newest workbooks only.

    One pass over the cells leaves a row per sheet; which workbook is the newest follows from these.
    """
    sheets = cells.select("source", "file_modified", "sheet_pos", "sheet").distinct()
    if newest_only:
        newest = F.max("file_modified").over(Window.partitionBy("source"))
        sheets = sheets.withColumn("newest", newest).filter(F.col("file_modified") == F.col("newest")).drop("newest")
    return kept_sheets(sheets)


def field_cells(cells: DataFrame, delimiter: str = "|", newest_only: bool = False) -> DataFrame:
    """Data cells of kept sheets and columns, named and split into value lists.

    Columns whose raw header is NULL or starts with `_` are dropped, as are NULL and empty cells
    and the header row. Returns source, file_modified, sheet, row_no, col_pos, field, vals. The cells
    are read twice: for their sheets, and for their values.
    """
    data = cells.filter(
        (F.col("row_no") >= 1)
        & F.col("header").isNotNull()
        & ~F.col("header").startswith("_")
        & F.col("value").isNotNull()
        & (F.col("value") != "")
        & ~F.col("sheet").startswith("_")
    ).select("source", "file_modified", "sheet_pos", "col_pos", "header", "row_no", "value")
    named = data.join(counting_sheets(cells, newest_only), ["source", "file_modified", "sheet_pos"])
    return named.select(
        "source", "file_modified", F.col("sheet_name").alias("sheet"), "row_no", "col_pos", clean_name("header").alias("field"),
        split_values("value", delimiter).alias("vals"),
    )


def assemble_records(fields: DataFrame, keys: tuple[str, ...] = ("source", "sheet", "row_no")) -> DataFrame:
    """Group field cells into one record per row.

    Of two cells whose headers clean to the same name, the one with the greater col_pos wins;
    repeated identical cells collapse. Each record's entries are bounded by the sheet's width.
    """
    grouped = fields.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("field", "col_pos", "vals"))).alias("entries")
    )
    last_per_field = F.filter(
        "entries",
        lambda x, i: (i == F.size("entries") - 1) | (F.get(F.col("entries"), i + 1).getField("field") != x.getField("field")),
    )
    return grouped.select(
        *keys,
        F.map_from_entries(F.transform(last_per_field, lambda x: F.struct(x.getField("field"), x.getField("vals")))).alias(
            "fields"
        ),
    )


def workbooks_to_records(cells: DataFrame, delimiter: str = "|", newest_only: bool = True) -> DataFrame:
    """Sparse records (source, sheet, row_no, fields) of each source's newest workbook."""
    return assemble_records(field_cells(cells, delimiter, newest_only))


def write_records(records: DataFrame, path: str) -> None:
    """Store records as JSON Lines, one folder per sheet; absent fields are simply not in the map."""
    records.write.mode("errorifexists").partitionBy("sheet").json(path)


def read_records_json(spark, path: str) -> DataFrame:
    """Read records written by write_records back into (source, sheet, row_no, fields)."""
    schema = "source string, row_no bigint, fields map<string, array<string>>, sheet string"
    return spark.read.schema(schema).json(path).select("source", "sheet", "row_no", "fields")
