"""Column expressions: name cleaning, IRIs, trimming and value splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphmill.functions import clean_name, local_name, split_values, strip_ws, to_iri

NAME_CASES = [
    ("first name", "firstName"),
    ("my URL x", "myURLX"),
    ("4-NOT SPECIFIED", "n4NOTSPECIFIED"),
    (" lead", "Lead"),
    ("c_name", "cname"),
    ("één", "n"),
    ("!!", ""),
    (" CODE", "CODE"),
    ("titel ", "titel"),
    ("begin datum", "beginDatum"),
    ("datering (jaar)", "dateringJaar"),
    ("materiaal/techniek", "materiaaltechniek"),
    ('titel "werk"', "titelWerk"),
    ("a  b", "aB"),
]


def test_clean_name(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in NAME_CASES] + [(None,)], "raw string")
    got = {r["raw"]: r["name"] for r in df.select("raw", clean_name("raw").alias("name")).collect()}
    assert got == {**dict(NAME_CASES), None: None}


@pytest.mark.parametrize(
    "key,iri",
    [
        ("w0012345/obj/17", "http://example.com/w0012345/obj/17"),
        ("https://x.org/a b", "https://x.org/a%20b"),
        (" w1/obj/1", "http://example.com/%20w1/obj/1"),
        ('a<b>"c{d}|e\\f^g`h', "http://example.com/a%3Cb%3E%22c%7Bd%7D%7Ce%5Cf%5Eg%60h"),
        ("urn:isbn:123", "urn:isbn:123"),
        ("1abc:def", "http://example.com/1abc:def"),
        ("mäker", "http://example.com/mäker"),
    ],
)
def test_to_iri(spark, key, iri):
    assert spark.createDataFrame([(key,)], "k string").select(to_iri("k")).first()[0] == iri


def test_local_name(spark):
    df = spark.createDataFrame([("http://a/b#c",), ("http://a/b/c",), ("x",)], "i string")
    assert [r[0] for r in df.select(local_name("i")).collect()] == ["c", "c", "x"]


def test_strip_ws_and_split(spark):
    # Values are made up for the test: no-break spaces, tabs, empty pieces and a lone value.
    rows = [("a | b",), ("a||a",), (" x\t",), (" single ",), ("|",), ("",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(split_values("v")).collect()]
    assert got == [["a", "b"], ["a", "", "a"], [" x\t"], [" single "], ["", ""], [""], None]
    assert df.select(strip_ws(F.lit("  x  ﻿"))).first()[0] == "x"
