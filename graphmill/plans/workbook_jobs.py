"""Jobs over the contributors' workbooks (`workbook_cells` and shapes): each takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphmill.functions.iris import to_iri
from graphmill.functions.names import clean_name
from graphmill.operators import checks as ck
from graphmill.operators.catalog import catalog_documents, enrich_catalogs as enrich, merge_catalogs
from graphmill.operators.catalog import vocabulary_conflicts as conflicting_definitions
from graphmill.operators.graph import diff_graphs, gap_usage
from graphmill.operators.mapping import GRAPH_COLUMNS, strict_graph, workbooks_to_graph as map_sources
from graphmill.operators.records import field_cells, write_records
from graphmill.operators.references import suggest_fixes, undeclared_links
from graphmill.operators.shapes import CATALOG_COLUMNS
from graphmill.operators.views import entity_view
from graphmill.operators.vocabulary import extract_custom_vocabulary as custom_vocabulary
from graphmill.operators.vocabulary import extract_prefixes as prefixes
from graphmill.plans.inputs import cells, records, shape_catalog
from graphmill.session import cut_lineage, output_dir, written
from graphmill.sources.graph_files import write_turtle
from graphmill.terms import TRIPLE_COLUMNS

VERSION_SEPARATOR = "\u0001"


def header_name_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every raw sheet and header name maps to its cleaned name, and how many sources use it."""
    c = cells(spark, base_dir)
    names = (
        c.select(F.lit("sheet").alias("kind"), F.col("sheet").alias("raw"), "source")
        .unionByName(c.filter(F.col("header").isNotNull()).select(F.lit("header").alias("kind"), F.col("header").alias("raw"), "source"))
        .distinct()
    )
    return names.groupBy("kind", "raw").agg(F.count(F.lit(1)).alias("sources")).select(
        "kind", "raw", clean_name("raw").alias("name"), F.col("raw").startswith("_").alias("ignored"), "sources"
    )


def latest_workbook_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workbook version with its cell count, whether it is current and whether it loaded late.

    The per-version table has one row per workbook file, so the per-source windows run over a
    handful of rows each.
    """
    versions = cells(spark, base_dir).groupBy("source", "file_modified").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("cells")
    )
    by_source = Window.partitionBy("source")
    newer = Window.partitionBy("source").orderBy(F.col("file_modified").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return versions.select(
        "source", "file_modified", "loaded_at", "cells",
        (F.col("file_modified") == F.max("file_modified").over(by_source)).alias("current"),
        F.coalesce(F.min("loaded_at").over(newer) <= F.col("loaded_at"), F.lit(False)).alias("late"),
        F.count(F.lit(1)).over(by_source).alias("versions"),
    )


def workbooks_to_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse records of every newest workbook, also stored as JSON (one folder per sheet)."""
    recs = records(spark, base_dir)
    write_records(recs, output_dir(spark, "records"))
    return recs


def extract_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contributor's prefix declarations, the last definition of a prefix winning."""
    return prefixes(cells(spark, base_dir)).select("source", "prefix", "uri", "row_no")


def extract_custom_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contributor's custom vocabulary rows, trimmed, with compact IRIs expanded."""
    return custom_vocabulary(cells(spark, base_dir))


def duplicate_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys used by several rows of one sheet in one workbook."""
    return ck.duplicate_codes(records(spark, base_dir))


def subject_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every newest workbook, indexed by the subject IRI it defines."""
    recs = records(spark, base_dir)
    return recs.select("source", "sheet", "row_no", F.explode(ck.record_codes(recs)).alias("code")).select(
        "source", "sheet", "row_no", to_iri("code").alias("s")
    ).distinct()


def subject_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects defined by records of two or more contributors."""
    idx = subject_index(spark, base_dir)
    per_source = idx.groupBy("s", "source").agg(F.count(F.lit(1)).alias("records"))
    return (
        per_source.groupBy("s")
        .agg(F.count(F.lit(1)).alias("sources"), F.sum("records").cast("long").alias("records"))
        .filter(F.col("sources") >= 2)
    )


def records_per_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, keyed records and filled fields per contributor and sheet, and whether shapes declare it."""
    recs = records(spark, base_dir)
    declared = shape_catalog(spark, base_dir).select("sheet").distinct().withColumn("declared", F.lit(True))
    summary = recs.groupBy("source", "sheet").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.size(ck.record_codes(recs)) > 0, 1).otherwise(0)).cast("long").alias("with_code"),
        F.sum(F.size("fields")).cast("long").alias("fields"),
    )
    return summary.join(declared, "sheet", "left").select(
        "source", "sheet", "records", "with_code", "fields", F.coalesce("declared", F.lit(False)).alias("declared")
    )


def conform_to_template(spark: SparkSession, base_dir: str, sheet: str = "Object") -> DataFrame:
    """Every contributor's records of one sheet in the template's column layout."""
    catalog = shape_catalog(spark, base_dir)
    template = sorted(r["col"] for r in catalog.filter((F.col("sheet") == sheet) & F.col("col").isNotNull()).select("col").collect())
    recs = records(spark, base_dir).filter(F.col("sheet") == sheet)
    return recs.select(
        "source", "row_no",
        F.col("fields").getItem("CODE").alias("CODE"),
        *[F.try_element_at(F.col("fields"), F.lit(c)).alias(c) for c in template],
    )


def check_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a key and cells with fewer or more values than the template allows."""
    return ck.check_cardinality(records(spark, base_dir), shape_catalog(spark, base_dir))


def check_datatypes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values whose text does not fit their column's declared datatype."""
    return ck.check_datatypes(records(spark, base_dir), shape_catalog(spark, base_dir))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-key values naming no row of the linked sheet in any contributor's workbook."""
    return ck.check_references(records(spark, base_dir), shape_catalog(spark, base_dir))


def suggest_reference_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The existing keys that broken foreign-key values most likely meant."""
    found = cut_lineage(records(spark, base_dir))
    broken = ck.check_references(found, shape_catalog(spark, base_dir))
    keys = found.select(F.col("sheet").alias("fk_sheet"), F.explode(ck.record_codes(found)).alias("key"))
    return suggest_fixes(broken, keys)


def find_undeclared_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that are published as plain values though they hold keys of some sheet."""
    return undeclared_links(records(spark, base_dir), enriched_catalogs(spark, base_dir))


def orphan_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the newest workbooks that no other record links to and that link to none."""
    return ck.orphan_records(records(spark, base_dir), shape_catalog(spark, base_dir))


def shapes_to_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog of sheets and columns from the shape documents, also written as one document."""
    catalog = shape_catalog(spark, base_dir)
    catalog_documents(catalog.withColumn("doc", F.lit("template")), ["doc"]).select("body").write.text(
        output_dir(spark, "template-schema")
    )
    return catalog.select(*CATALOG_COLUMNS)


def read_shape_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """All valid `.ttl` shape documents as one statements table; invalid ones are reported apart."""
    from graphmill.session import read_table
    from graphmill.sources.turtle import read_shape_graph as read_graph

    statements, invalid = read_graph(read_table(spark, base_dir, "shape_files"))
    invalid.write.json(output_dir(spark, "invalid-shape-documents"))
    return statements


def enriched_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-source enriched catalogs with positions (internal layout)."""
    return enrich(cells(spark, base_dir), shape_catalog(spark, base_dir))


def enrich_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contributor's catalog extended with its own vocabulary; one schema document per source."""
    out = output_dir(spark, "enriched-schemas")
    catalog = written(enriched_catalogs(spark, base_dir), os.path.join(out, "catalog"))
    catalog_documents(catalog, ["source"]).write.partitionBy("source").text(os.path.join(out, "documents"))
    return catalog.select("source", *CATALOG_COLUMNS)


def merge_source_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All contributors' enriched catalogs deep-merged into one, written as one schema document."""
    out = output_dir(spark, "merged-schema")
    merged = written(merge_catalogs(enriched_catalogs(spark, base_dir)), os.path.join(out, "catalog"))
    catalog_documents(merged.withColumn("doc", F.lit("merged")), ["doc"]).select("body").write.text(
        os.path.join(out, "document")
    )
    return merged.select(*CATALOG_COLUMNS, "first_source")


def vocabulary_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets and columns that contributors define differently, and which definition the merged catalog keeps."""
    catalog = cut_lineage(enriched_catalogs(spark, base_dir))
    return conflicting_definitions(catalog, merge_catalogs(catalog))


def workbooks_to_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contributor's newest workbook mapped with its own enriched catalog, written as Turtle."""
    out = output_dir(spark, "graphs")
    catalog = written(enriched_catalogs(spark, base_dir), os.path.join(out, "catalog"))
    graph = written(map_sources(records(spark, base_dir), catalog), os.path.join(out, "graph"))
    write_turtle(graph, os.path.join(out, "turtle"))
    catalog_documents(catalog, ["source"]).write.partitionBy("source").text(os.path.join(out, "schemas"))
    return graph.select(*GRAPH_COLUMNS)


def strict_workbooks_to_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each newest workbook mapped with the shape catalog alone, written as Turtle."""
    out = output_dir(spark, "strict-graphs")
    graph = written(strict_graph(records(spark, base_dir), shape_catalog(spark, base_dir)), os.path.join(out, "graph"))
    write_turtle(graph, os.path.join(out, "turtle"))
    return graph.select(*GRAPH_COLUMNS)


def strict_maker_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The maker view answered end to end from the workbooks, mapped strictly."""
    catalog = shape_catalog(spark, base_dir)
    triples = strict_graph(records(spark, base_dir), catalog).select(*TRIPLE_COLUMNS).distinct()
    return entity_view(triples, catalog, "Maker")


def workbook_vocabulary_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contributor, placeholder classes and properties its mapped workbook uses."""
    catalog = enriched_catalogs(spark, base_dir)
    graph = map_sources(records(spark, base_dir), catalog)
    return gap_usage(graph, ["source"]).select("source", "kind", "iri", "triples")


def diff_workbook_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For contributors who sent two or more workbooks: triples the newest adds and removes
    compared with the second-newest, each mapped alone with its own records and catalog.

    Each version is mapped as if it were a source of its own, so the whole comparison is one
    mapping job over the two newest versions of every source.
    """
    c = cells(spark, base_dir)
    versions = c.select("source", "file_modified").distinct()
    ranked = versions.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source").orderBy(F.col("file_modified").desc()))
    ).withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("source")))
    pairs = ranked.filter((F.col("versions") >= 2) & (F.col("rank") <= 2))
    tagged = c.join(pairs, ["source", "file_modified"]).withColumn(
        "source", F.concat(F.col("source"), F.lit(VERSION_SEPARATOR), F.col("rank").cast("string"))
    ).drop("rank", "versions")
    catalog = enrich(tagged, shape_catalog(spark, base_dir))
    from graphmill.operators.records import workbooks_to_records as to_records

    graph = map_sources(to_records(tagged), catalog)
    split = graph.select(
        F.substring_index("source", VERSION_SEPARATOR, 1).alias("src"),
        F.substring_index("source", VERSION_SEPARATOR, -1).alias("rank"),
        *TRIPLE_COLUMNS,
    ).withColumnRenamed("src", "source")
    older = split.filter(F.col("rank") == "2")
    newer = split.filter(F.col("rank") == "1")
    return diff_graphs(older, newer, ["source"]).select("change", "source", *TRIPLE_COLUMNS)


def read_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every uploaded `.xlsx` file into cells; lock files are skipped and unreadable files
    are written to a quarantine list with their path and reason."""
    from graphmill.session import read_table
    from graphmill.sources.workbooks import read_workbooks as decode_files

    out = output_dir(spark, "workbooks")
    decoded, quarantine = decode_files(read_table(spark, base_dir, "workbook_files"))
    decoded = written(decoded, os.path.join(out, "cells"))
    quarantine.write.json(os.path.join(out, "quarantine"))
    return decoded.select("source", "sheet", "sheet_pos", "row_no", "col_pos", "header", "value", "cell_type")


def suggest_property_for_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every column that only got a placeholder property, the property other contributors most
    often declare for a column of the same name (compared ignoring case). A contributor's vote counts only
    for columns that its newest workbook has, not for the whole template.

    Returns source, sheet, col, placeholder, suggested_property, support (declaring columns) and
    share (support over all declared columns of that name). Columns whose name no contributor
    declares get no row. Votes are counted per (name, property): a small aggregate of the catalogs.
    """
    from graphmill.terms import MISSING_NS

    used = field_cells(cells(spark, base_dir), newest_only=True).select("source", "sheet", F.col("field").alias("col")).distinct()
    catalog = cut_lineage(enriched_catalogs(spark, base_dir).join(used, ["source", "sheet", "col"], "left_semi"))
    declared = catalog.filter(~F.col("property").startswith(MISSING_NS)).select(
        F.lower("col").alias("key"), "property"
    )
    votes = declared.groupBy("key", "property").agg(F.count(F.lit(1)).alias("support"))
    totals = declared.groupBy("key").agg(F.count(F.lit(1)).alias("total"))
    best = (
        votes.groupBy("key")
        .agg(F.max(F.struct("support", F.col("property").alias("neg"))).alias("w"))
        .select("key", F.col("w.support").alias("support"), F.col("w.neg").alias("suggested_property"))
    )
    gaps = catalog.filter(F.col("property").startswith(MISSING_NS)).select(
        "source", "sheet", "col", F.col("property").alias("placeholder"), F.lower("col").alias("key")
    )
    return gaps.join(best, "key").join(totals, "key").select(
        "source", "sheet", "col", "placeholder", "suggested_property", "support",
        (F.col("support") / F.col("total")).alias("share"),
    )
