"""Per-contributor catalogs: the shape catalog extended with each workbook's own vocabulary.

All steps are joins and aggregations keyed by `source`, so one job enriches every contributor's
catalog and nothing loops on the driver. Catalog tables are small compared to the cells: their
size is the number of sources times the number of distinct sheets and columns.

Precedence for a source: shape declarations, then sheet-scoped `_customVoc` rows in row order,
then sheet-independent rows for still undeclared headers, then the placeholder namespace for the
workbook's sheets and headers that nothing declared. A declared field left empty stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmill.functions.names import clean_name
from graphmill.operators.records import column_layout, kept_sheets, newest_columns
from graphmill.operators.shapes import CATALOG_COLUMNS, resolve_foreign_keys
from graphmill.operators.vocabulary import extract_custom_vocabulary
from graphmill.session import cut_lineage
from graphmill.terms import CODE, MISSING_NS, PREFIX_SHEET, VOCAB_SHEET

# Order tiers: shape declarations come first, then vocabulary rows, then the workbook's own sheets
# and headers. Positions inside a tier stay below this stride.
TIER = 1 << 48
SOURCE_CATALOG_COLUMNS = ["source", "sheet_pos", "col_pos"] + CATALOG_COLUMNS
FIELD_COLUMNS = ["property", "datatype", "value_class"]


def _first_non_null(value: str, order: str = "row_no") -> F.Column:
    return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value)))).getField(value)


def workbook_layout(newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sheets and headers of the newest workbooks' columns, by cleaned name.

    Returns (sheets: source, sheet, sheet_pos) and (headers: source, sheet, col, col_pos); ignored
    sheets and headers are left out, and so is the key column.
    """
    kept = kept_sheets(newest)
    sheets = kept.select("source", F.col("sheet_name").alias("sheet"), "sheet_pos")
    heads = (
        column_layout(newest)
        .filter(F.col("field") != CODE)
        .groupBy("source", "sheet", F.col("field").alias("col"))
        .agg(F.min("col_pos").alias("col_pos"))
    )
    return sheets, heads


def enrich_catalogs(cells: DataFrame, shape_catalog: DataFrame) -> DataFrame:
    """One enriched catalog per source: SOURCE_CATALOG_COLUMNS, one row per (source, sheet, col).

    A column-less sheet has one row with col NULL. `sheet_pos` and `col_pos` order sheets and
    columns: shapes first, then vocabulary rows, then the workbook.
    """
    # Everything below derives from a few small tables (bounded by sources times sheet width, not
    # by rows), each computed once from the newest workbooks and checkpointed for the joins that
    # follow, so no branch recomputes the scan of the cells.
    newest = cut_lineage(newest_columns(cells))
    workbooks = newest.select("source", "file_modified").distinct()
    control_cells = cells.filter(F.col("sheet").isin(PREFIX_SHEET, VOCAB_SHEET))
    control = cut_lineage(control_cells.join(workbooks, ["source", "file_modified"], "left_semi"))
    vocab = cut_lineage(extract_custom_vocabulary(control, newest_only=False))
    wb_sheets, wb_cols = (cut_lineage(t) for t in workbook_layout(newest))
    sources = wb_sheets.select("source").unionByName(control.select("source")).distinct()

    shape_sheets = shape_catalog.select("sheet", "class_iri", "sheet_pos").distinct()
    shape_cols = shape_catalog.filter(F.col("col").isNotNull()).select(
        "sheet", "col", "col_pos", *FIELD_COLUMNS, "min_count", "max_count"
    )
    # The shape catalog is bounded by the shape documents (a fixed, small set), so pairing it
    # with every source is a linear fan-out of a broadcast table, not a pairing of data rows.
    base_sheets = sources.crossJoin(F.broadcast(shape_sheets))
    base_cols = sources.crossJoin(F.broadcast(shape_cols))

    scoped = vocab.filter(F.col("sheet_label").isNotNull()).select(
        "source", "row_no", clean_name("sheet_label").alias("sheet"), clean_name("column_label").alias("col"),
        F.col("sheet_class"), F.col("column_property").alias("property"),
        F.col("value_datatype").alias("datatype"), "value_class",
    )
    v_sheets = scoped.groupBy("source", "sheet").agg(
        _first_non_null("sheet_class").alias("v_class"), F.min("row_no").alias("v_row")
    )
    v_cols = (
        scoped.filter(F.col("col").isNotNull())
        .groupBy("source", "sheet", "col")
        .agg(*[_first_non_null(c).alias("v_" + c) for c in FIELD_COLUMNS], F.min("row_no").alias("v_row"))
    )

    sheets_a = base_sheets.join(v_sheets, ["source", "sheet"], "full_outer").select(
        "source", "sheet",
        F.coalesce("class_iri", "v_class").alias("class_iri"),
        F.coalesce(F.col("sheet_pos"), F.lit(TIER) + F.col("v_row")).alias("sheet_pos"),
    )
    cols_a = base_cols.join(v_cols, ["source", "sheet", "col"], "full_outer").select(
        "source", "sheet", "col",
        *[F.coalesce(c, "v_" + c).alias(c) for c in FIELD_COLUMNS],
        F.when(F.col("v_row").isNull(), F.col("min_count")).alias("min_count"),
        F.when(F.col("v_row").isNull(), F.col("max_count")).alias("max_count"),
        F.coalesce(F.col("col_pos"), F.lit(TIER) + F.col("v_row")).alias("col_pos"),
    )

    defaults = (
        vocab.filter(F.col("sheet_label").isNull() & F.col("column_label").isNotNull())
        .select(
            "source", "row_no", clean_name("column_label").alias("col"),
            F.struct(
                F.col("column_property").alias("property"), F.col("value_datatype").alias("datatype"), "value_class"
            ).alias("d"),
        )
        .groupBy("source", "col")
        .agg(F.max_by("d", "row_no").alias("d"))
    )
    undeclared = wb_cols.join(cols_a, ["source", "sheet", "col"], "left_anti")
    placeholder = F.concat(F.lit(MISSING_NS), F.col("col"))
    cols_b = undeclared.join(defaults, ["source", "col"], "left").select(
        "source", "sheet", "col",
        F.when(F.col("d").isNull(), placeholder).otherwise(F.col("d").getField("property")).alias("property"),
        *[F.col("d").getField(c).alias(c) for c in FIELD_COLUMNS if c != "property"],
        F.lit(None).cast("int").alias("min_count"),
        F.lit(None).cast("int").alias("max_count"),
        (F.lit(2 * TIER) + F.col("col_pos")).alias("col_pos"),
    )
    columns = cols_a.unionByName(cols_b)

    sheets = sheets_a.join(wb_sheets.withColumnRenamed("sheet_pos", "wb_pos"), ["source", "sheet"], "full_outer").select(
        "source", "sheet",
        F.when(F.col("sheet_pos").isNull(), F.concat(F.lit(MISSING_NS), F.col("sheet"))).otherwise(F.col("class_iri")).alias("class_iri"),
        F.coalesce(F.col("sheet_pos"), F.lit(2 * TIER) + F.col("wb_pos")).alias("sheet_pos"),
    )
    catalog = sheets.join(columns, ["source", "sheet"], "left").withColumn("fk_sheet", F.lit(None).cast("string"))
    catalog = resolve_foreign_keys(catalog, ["source"])
    return catalog.select(*SOURCE_CATALOG_COLUMNS)


def merge_catalogs(catalog: DataFrame) -> DataFrame:
    """Deep-merge per-source catalogs (SOURCE_CATALOG_COLUMNS) into one.

    Sources are taken in ascending name order. The last source having a sheet decides its class;
    the last source having a (sheet, col) decides every field, even NULL, except fk_sheet, which
    keeps the last non-NULL value. Positions give first appearance. Returns sheet, class_iri, col,
    the fields, fk_sheet, first_source, sheet_pos and col_pos, one row per (sheet, col); a sheet
    without columns anywhere has one row with col NULL.
    """
    sheets = catalog.groupBy("sheet").agg(
        F.max_by("class_iri", "source").alias("class_iri"),
        F.min(F.struct("source", "sheet_pos")).alias("first_sheet"),
    )
    cols = (
        catalog.filter(F.col("col").isNotNull())
        .groupBy("sheet", "col")
        .agg(
            F.max_by(F.struct(*FIELD_COLUMNS, "min_count", "max_count"), "source").alias("w"),
            F.max_by("fk_sheet", F.when(F.col("fk_sheet").isNotNull(), F.col("source"))).alias("fk_sheet"),
            F.min(F.struct("source", "col_pos")).alias("first_col"),
        )
        .select(
            "sheet", "col",
            *[F.col("w").getField(c).alias(c) for c in FIELD_COLUMNS + ["min_count", "max_count"]],
            "fk_sheet",
            F.col("first_col").getField("source").alias("first_source"),
            F.col("first_col").getField("col_pos").alias("col_pos"),
        )
    )
    merged = sheets.join(cols, "sheet", "left").select(
        "sheet", "class_iri", "col", *FIELD_COLUMNS, "min_count", "max_count", "fk_sheet",
        F.coalesce(F.col("first_source"), F.col("first_sheet").getField("source")).alias("first_source"),
        F.col("first_sheet").getField("sheet_pos").alias("sheet_pos"),
        "col_pos",
        F.col("first_sheet").getField("source").alias("sheet_source"),
    )
    return merged


def catalog_documents(catalog: DataFrame, keys: list[str]) -> DataFrame:
    """One nested schema document per key group (e.g. per source), as JSON text.

    Shape: sheet -> {sheetLabel, sheetClass, columns: col -> {columnLabel, columnProperty,
    valueClass, valueDatatype, valueMinCount, valueMaxCount, valueForeignKeySheet}}, with sheets
    and columns in catalog order. A merged catalog is in order of first appearance: by the source that a
    sheet or column comes from, then by its position there. One document holds one catalog, bounded by its
    sheets and columns.
    """
    merged = "sheet_source" in catalog.columns
    sheet_at = F.struct(F.col("sheet_source") if merged else F.lit("").alias("sheet_source"), "sheet_pos")
    col_at = F.struct(F.col("first_source") if merged else F.lit("").alias("first_source"), "col_pos")
    column_entry = F.struct(
        F.col("col").alias("columnLabel"),
        F.col("property").alias("columnProperty"),
        F.col("value_class").alias("valueClass"),
        F.col("datatype").alias("valueDatatype"),
        F.col("min_count").cast("string").alias("valueMinCount"),
        F.col("max_count").cast("string").alias("valueMaxCount"),
        F.col("fk_sheet").alias("valueForeignKeySheet"),
    )
    per_sheet = catalog.groupBy(*keys, "sheet").agg(
        F.first("class_iri").alias("class_iri"),
        F.min(sheet_at).alias("at"),
        F.array_sort(
            F.collect_list(F.when(F.col("col").isNotNull(), F.struct(col_at.alias("at"), "col", column_entry.alias("entry"))))
        ).alias("cols"),
    )
    per_sheet = per_sheet.select(
        *keys, "sheet", "at",
        F.struct(
            F.col("sheet").alias("sheetLabel"),
            F.col("class_iri").alias("sheetClass"),
            F.map_from_entries(F.transform("cols", lambda c: F.struct(c.getField("col"), c.getField("entry")))).alias(
                "columns"
            ),
        ).alias("sheet_entry"),
    )

    def by_position(a, b):
        return (
            F.when(a.getField("at") < b.getField("at"), -1)
            .when(a.getField("at") > b.getField("at"), 1)
            .otherwise(0)
        )

    docs = per_sheet.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("at", "sheet", "sheet_entry")), by_position).alias("sheets")
    )
    return docs.select(
        *keys,
        F.to_json(
            F.map_from_entries(F.transform("sheets", lambda s: F.struct(s.getField("sheet"), s.getField("sheet_entry")))),
            {"ignoreNullFields": "false"},
        ).alias("body"),
    )


def vocabulary_conflicts(catalog: DataFrame, merged: DataFrame) -> DataFrame:
    """Sheet classes and column fields that sources define differently: (sheet, col, field, value, sources, wins).

    One row for each value, NULL included, with the number of sources that hold it and whether `merged` keeps it.
    """

    def fields(rows: DataFrame, *keys: str) -> DataFrame:
        of_sheet = F.struct(F.lit(None).cast("string").alias("col"), F.lit("class_iri").alias("field"), F.col("class_iri").alias("value"))
        of_column = [F.struct("col", F.lit(f).alias("field"), F.col(f).alias("value")) for f in ("property", "datatype", "value_class")]
        facts = F.when(F.col("col").isNull(), F.array(of_sheet)).otherwise(F.array(of_sheet, *of_column))
        return rows.select(*keys, "sheet", F.inline(facts)).distinct()

    names = ["sheet", "col", "field", "value"]
    held = fields(catalog, "source").groupBy(*names).agg(F.count(F.lit(1)).alias("sources"))
    held = held.withColumn("values", F.count(F.lit(1)).over(Window.partitionBy("sheet", "col", "field"))).filter("values > 1")
    kept = fields(merged).select(*[F.col(n).alias(f"kept_{n}") for n in names], F.lit(True).alias("kept"))
    same = [F.col(n).eqNullSafe(F.col(f"kept_{n}")) for n in names]
    return held.join(kept, same, "left").select(*names, "sources", F.coalesce("kept", F.lit(False)).alias("wins"))
