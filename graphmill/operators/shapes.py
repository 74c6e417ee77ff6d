"""Shape documents to the catalog of sheets and columns.

The catalog is the tabular schema every later job uses: one row per (sheet, column) with the
column's property, datatype, value class, counts and foreign-key sheet. It is derived from the
SHACL statements with grouping and joins; its size is bounded by the shape documents, not by the
data, so later jobs may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmill.functions.iris import local_name
from graphmill.functions.names import clean_name
from graphmill.terms import RDF_LANGSTRING, RDF_TYPE, RDFS_LABEL, SH

CATALOG_COLUMNS = [
    "sheet", "class_iri", "col", "property", "datatype", "value_class", "min_count", "max_count", "fk_sheet",
]
# Internal catalog layout: the public columns plus the positions that decide order and winners.
POSITIONED_COLUMNS = ["sheet_pos", "col_pos"] + CATALOG_COLUMNS


def _first(pred: str, value: str = "o") -> F.Column:
    """The value of the first statement (in document order) with predicate `pred`."""
    return F.min(F.when(F.col("p") == pred, F.struct(F.col("pos"), F.col(value)))).getField(value)


def positioned_statements(statements: DataFrame) -> DataFrame:
    """Add `pos`, a global order: documents by path, then statement position."""
    docs = statements.select("path").distinct()
    # One row per shape document: a global order over a bounded, tiny table.
    ranked = docs.withColumn("doc_no", F.row_number().over(Window.orderBy("path")) - 1)
    return statements.join(F.broadcast(ranked), "path").withColumn(
        "pos", F.col("doc_no").cast("long") * F.lit(1 << 32) + F.col("seq")
    )


def resolve_foreign_keys(catalog: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Point each column at the last sheet (by sheet_pos) whose class equals its value class."""
    keys = keys or []
    targets = (
        catalog.filter(F.col("class_iri").isNotNull())
        .groupBy(*keys, "class_iri")
        .agg(F.max_by("sheet", "sheet_pos").alias("fk_sheet"))
        .withColumnRenamed("class_iri", "value_class")
    )
    return catalog.drop("fk_sheet").join(targets, [*keys, "value_class"], "left")


def shapes_to_catalog(statements: DataFrame) -> DataFrame:
    """Derive the catalog from shape statements (path, seq, s, p, o, ...).

    A node shape (typed sh:NodeShape) with sh:targetClass and sh:property is a sheet named by the
    cleaned first rdfs:label, else its IRI's last segment minus a final `Shape`, else the class's
    local name; a later sheet of the same name replaces the earlier one. Each sh:property node with
    sh:path is a column named by its first rdfs:label, else sh:name, else the path's local name.
    Class rdf:langString moves to the datatype. Returns POSITIONED_COLUMNS; a sheet without
    columns has one row with col NULL.
    """
    st = positioned_statements(statements)
    nodes = (
        st.groupBy("s")
        .agg(
            F.max((F.col("p") == RDF_TYPE) & (F.col("o") == SH + "NodeShape")).alias("is_shape"),
            F.max(F.col("p") == SH + "property").alias("has_property"),
            _first(SH + "targetClass").alias("class_iri"),
            _first(RDFS_LABEL).alias("label"),
            F.min("pos").alias("node_pos"),
        )
        .filter(F.col("is_shape") & F.col("has_property") & F.col("class_iri").isNotNull())
    )
    shape_suffix = F.nullif(F.regexp_extract("s", r"(?:^|[/#])([^/#]+)Shape$", 1), F.lit(""))
    nodes = nodes.withColumn(
        "sheet", clean_name(F.coalesce("label", shape_suffix, local_name("class_iri")))
    )
    # A later node shape with the same sheet name replaces the earlier one but keeps its place.
    sheets = nodes.groupBy("sheet").agg(
        F.max_by("s", "node_pos").alias("node"),
        F.max_by("class_iri", "node_pos").alias("class_iri"),
        F.min("node_pos").alias("sheet_pos"),
    )

    links = st.filter(F.col("p") == SH + "property").select(
        F.col("s").alias("node"), F.col("o").alias("pnode"), F.col("pos").alias("link_pos")
    )
    props = (
        st.groupBy("s")
        .agg(
            _first(SH + "path").alias("property"),
            _first(RDFS_LABEL).alias("label"),
            _first(SH + "name").alias("sh_name"),
            _first(SH + "datatype").alias("datatype"),
            _first(SH + "class").alias("value_class"),
            _first(SH + "minCount").alias("min_count"),
            _first(SH + "maxCount").alias("max_count"),
        )
        .filter(F.col("property").isNotNull())
        .withColumnRenamed("s", "pnode")
    )
    lang_class = F.col("value_class") == RDF_LANGSTRING
    columns = (
        links.join(props, "pnode")
        .select(
            "node",
            "link_pos",
            clean_name(F.coalesce("label", "sh_name", local_name("property"))).alias("col"),
            "property",
            F.when(lang_class, F.lit(RDF_LANGSTRING)).otherwise(F.col("datatype")).alias("datatype"),
            F.when(lang_class, F.lit(None).cast("string")).otherwise(F.col("value_class")).alias("value_class"),
            F.expr("try_cast(min_count as int)").alias("min_count"),
            F.expr("try_cast(max_count as int)").alias("max_count"),
        )
    )
    per_sheet = sheets.join(columns, "node")
    # A later column with the same name replaces the earlier one but keeps its place.
    last = F.struct("link_pos", "property", "datatype", "value_class", "min_count", "max_count")
    dedup = per_sheet.groupBy("sheet", "col").agg(F.max(last).alias("w"), F.min("link_pos").alias("col_pos"))
    dedup = dedup.select(
        "sheet", "col", "col_pos",
        *[F.col("w").getField(c).alias(c) for c in ["property", "datatype", "value_class", "min_count", "max_count"]],
    )
    catalog = sheets.drop("node").join(dedup, "sheet", "left").withColumn("fk_sheet", F.lit(None).cast("string"))
    catalog = resolve_foreign_keys(catalog)
    return catalog.select(*POSITIONED_COLUMNS)
