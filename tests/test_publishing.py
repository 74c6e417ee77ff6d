"""Validating, returning and publishing data: small made-up graphs and tables with known answers."""

from __future__ import annotations

import datetime as dt

from graphmill.operators.catalog import vocabulary_conflicts
from graphmill.operators.tables import tables_to_triples
from graphmill.operators.validation import validate_graph
from graphmill.terms import RDF_TYPE, XSD_INTEGER, XSD_STRING

CATALOG = (
    "sheet string, class_iri string, col string, property string, datatype string, value_class string, "
    "min_count int, max_count int, fk_sheet string, sheet_pos int, col_pos int"
)
BASE = "http://example.com/"
GRAPH = "s string, p string, o string, o_kind string, datatype string, lang string"


def _catalog(spark):
    return spark.createDataFrame([
        ("Book", "c:Book", "title", "p:title", XSD_STRING, None, 1, 1, None, 0, 0),
        ("Book", "c:Book", "year", "p:year", XSD_INTEGER, None, None, None, None, 0, 1),
        ("Book", "c:Book", "by", "p:by", None, "c:Maker", None, None, "Maker", 0, 2),
        ("Maker", "c:Maker", None, None, None, None, None, None, None, 1, None),
    ], CATALOG)


def _iri(s, p, o):
    return s, p, o, "iri", None, None


def _text(s, p, o, datatype=XSD_STRING, lang=None):
    return s, p, o, "literal", datatype, lang


def test_validation_finds_each_problem(spark):
    rows = [
        _iri("b1", RDF_TYPE, "c:Book"), _text("b1", "p:title", "One", None), _text("b1", "p:year", "1900", XSD_INTEGER), _iri("b1", "p:by", "m1"),
        _iri("m1", RDF_TYPE, "c:Maker"),
        _iri("b2", RDF_TYPE, "c:Book"), _text("b2", "p:year", "ca. 1900", XSD_INTEGER), _iri("b2", "p:by", "m2"), _text("b2", "p:by", "m1"),
        _iri("b3", RDF_TYPE, "c:Book"), _text("b3", "p:title", "A"), _text("b3", "p:title", "A", None, "en"), _text("m3", "p:year", "x"),
    ]
    found = validate_graph(spark.createDataFrame(rows, GRAPH), _catalog(spark))
    assert {tuple(r)[:5] for r in found.collect()} == {
        ("Book", "title", "b2", "too_few", None), ("Book", "title", "b3", "too_many", None),
        ("Book", "title", "b3", "wrong_datatype", "A"), ("Book", "year", "b2", "wrong_datatype", "ca. 1900"),
        ("Book", "by", "b2", "wrong_class", "m2"), ("Book", "by", "b2", "wrong_class", "m1"),
    }
    assert found.count() == 6


def test_tables_become_typed_triples(spark):
    day = dt.datetime(2024, 5, 6, 7, 8, 9, 123999)
    shop = spark.createDataFrame(
        [(1, 7, -0.001, " a ", day), (2, None, float("nan"), "", None), (3, 7, 1234567.125, None, None), (None, 8, 1.0, "x", day)],
        "id int, town int, price double, note string, opened timestamp_ntz",
    )
    found = {tuple(r)[:3] for r in tables_to_triples({"shop": shop}, {"town": "town"}).collect()}
    d, s = BASE + "def/", BASE + "shop/"
    assert found == {
        *[(f"{s}{k}", RDF_TYPE, d + "shop") for k in (1, 2, 3)], (BASE + "town/7", RDF_TYPE, d + "town"),
        (s + "1", d + "town", BASE + "town/7"), (s + "3", d + "town", BASE + "town/7"),
        (s + "1", d + "price", "0.00"), (s + "3", d + "price", "1234567.13"),
        (s + "1", d + "note", " a "), (s + "1", d + "opened", "2024-05-06T07:08:09.123Z"),
    }


def test_conflicting_definitions_have_one_winner(spark):
    schema = "source string, sheet string, class_iri string, col string, property string, datatype string, value_class string"
    rows = [("a", "S", "c1", "x", "p1", None, None), ("b", "S", "c1", "x", "p2", "d", None), ("c", "S", "c1", "x", "p2", None, None)]
    merged = spark.createDataFrame(rows[2:], schema)
    found = vocabulary_conflicts(spark.createDataFrame(rows, schema), merged)
    assert {tuple(r) for r in found.collect()} == {
        ("S", "x", "property", "p1", 1, False), ("S", "x", "property", "p2", 2, True),
        ("S", "x", "datatype", None, 2, True), ("S", "x", "datatype", "d", 1, False),
    }
