"""Cells to records, control sheets and per-source enrichment on small made-up workbooks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphmill.operators.catalog import enrich_catalogs, merge_catalogs
from graphmill.operators.records import newest_columns, workbooks_to_records
from graphmill.operators.vocabulary import extract_custom_vocabulary, extract_prefixes
from graphmill.terms import MISSING_NS
from tests.workbook_fixtures import CELL_SCHEMA, demo_cells

SHAPE_CATALOG = [
    # sheet_pos, col_pos, sheet, class, col, property, datatype, value_class, min, max, fk
    (0, 1, "Object", "https://vocab.example.org/erfgoed#Object", "titel", "https://vocab.example.org/erfgoed#titel",
     "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", None, 1, 1, None),
    (0, 2, "Object", "https://vocab.example.org/erfgoed#Object", "vervaardiger", "https://vocab.example.org/erfgoed#vervaardiger",
     None, "https://vocab.example.org/erfgoed#Maker", None, None, "Maker"),
    (5, 6, "Maker", "https://vocab.example.org/erfgoed#Maker", "naam", "http://xmlns.com/foaf/0.1/name",
     "http://www.w3.org/2001/XMLSchema#string", None, None, None, None),
    (5, 7, "Maker", "https://vocab.example.org/erfgoed#Maker", "kent", "http://xmlns.com/foaf/0.1/knows",
     None, "https://vocab.example.org/erfgoed#Maker", None, None, "Maker"),
]
CATALOG_SCHEMA = (
    "sheet_pos long, col_pos long, sheet string, class_iri string, col string, property string, datatype string, "
    "value_class string, min_count int, max_count int, fk_sheet string"
)


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(demo_cells(), CELL_SCHEMA)


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(SHAPE_CATALOG, CATALOG_SCHEMA)


def test_records(cells):
    recs = {(r["source"], r["sheet"], r["row_no"]): r["fields"] for r in workbooks_to_records(cells).collect()}
    # Only the newest file of alpha counts; control sheets and ignored columns are gone.
    assert set(recs) == {
        ("alpha", "Object", 1), ("alpha", "Object", 2), ("alpha", "Object", 3), ("alpha", "Object", 4),
        ("alpha", "Maker", 1), ("alpha", "Boek", 1), ("beta", "Object", 1), ("beta", "object", 1),
    }
    first = recs[("alpha", "Object", 1)]
    assert first == {
        "CODE": ["a/obj/1"], "titel": ["Vaas"], "vervaardiger": ["maker/m1", "maker/m2"],
        "trefwoord": ["k1", "", "k2"],
    }
    # Of two 'titel' headers the non-empty cell with the greater col_pos wins; 'Titel' differs by case.
    assert recs[("alpha", "Object", 2)] == {"CODE": [" a/obj/2"], "Titel": ["Kom"], "vervaardiger": ["maker/m1"], "titel": ["Kom2"]}
    assert recs[("beta", "Object", 1)] == {"CODE": ["a/obj/1"], "titel": ["Vaas bis"]}


def test_prefixes_and_vocabulary(cells):
    pre = {(r["source"], r["prefix"]): (r["uri"], r["row_no"]) for r in extract_prefixes(cells).collect()}
    assert pre == {("alpha", "ex"): ("http://ex2.org/", 3), ("alpha", "erf"): ("https://vocab.example.org/erfgoed#", 2)}
    voc = {r["row_no"]: r for r in extract_custom_vocabulary(cells).collect()}
    assert sorted(voc) == [1, 2, 3, 4]
    assert voc[1]["column_property"] == "http://purl.org/dc/terms/title"
    assert voc[1]["value_datatype"] == "rdf:langString"
    assert voc[2]["column_property"] == "http://ex2.org/keyword"
    assert voc[4]["sheet_class"] == "https://vocab.example.org/erfgoed#Tentoonstelling"


def test_enrich_and_merge(cells, shapes):
    cat = enrich_catalogs(cells, shapes).cache()
    rows = {(r["source"], r["sheet"], r["col"]): r for r in cat.collect()}
    # Shape columns stay for every source.
    assert rows[("beta", "Maker", "kent")]["fk_sheet"] == "Maker"
    # A sheet-scoped row adds a column; the first row wins each field, counts are NULL.
    assert rows[("alpha", "Object", "trefwoord")]["property"] == "http://ex2.org/keyword"
    # the workbook declares no xsd prefix, so the compact name stays as written
    assert rows[("alpha", "Object", "trefwoord")]["datatype"] == "xsd:string"
    # A sheet-independent row defines an undeclared header anywhere.
    assert rows[("alpha", "Boek", "name")]["property"] == "http://purl.org/dc/terms/title"
    # Placeholders for everything else, except CODE.
    assert rows[("alpha", "Boek", "titel")]["property"] == MISSING_NS + "titel"
    assert rows[("alpha", "Boek", "titel")]["class_iri"] == MISSING_NS + "Boek"
    assert rows[("alpha", "Object", "Titel")]["property"] == MISSING_NS + "Titel"
    assert ("alpha", "Object", "CODE") not in rows
    # A vocabulary sheet without columns has one row with col NULL.
    assert rows[("alpha", "Tentoonstelling", None)]["class_iri"] == "https://vocab.example.org/erfgoed#Tentoonstelling"
    assert rows[("beta", "object", "datering")]["property"] == MISSING_NS + "datering"

    merged = {(r["sheet"], r["col"]): r for r in merge_catalogs(cat).collect()}
    assert merged[("Object", "titel")]["first_source"] == "alpha"
    assert merged[("Object", "trefwoord")]["property"] == "http://ex2.org/keyword"
    assert merged[("object", "datering")]["first_source"] == "beta"
    assert cat.filter(F.col("col").isNull()).count() == 1


def test_cells_are_reduced_to_columns_before_they_are_joined(spark, capsys):
    """Shuffled without their values, the cells of very many workbooks would meet in one task."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        newest_columns(spark.createDataFrame(demo_cells(), CELL_SCHEMA)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    plan = capsys.readouterr().out
    assert 0 < plan.index("Join") < plan.index("HashAggregate")
