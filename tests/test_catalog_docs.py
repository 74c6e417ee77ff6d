"""Schema documents: reading and deep-merging, checked against plain-Python parsing."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from graphmill.operators.catalog import SOURCE_CATALOG_COLUMNS, catalog_documents, merge_catalogs


def _count(v):
    if v is None:
        return None
    try:
        return int(float(v))
    except (TypeError, ValueError):
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def brute_rows(base):
    rows, bad = [], []
    docs = duckdb.connect().sql(f"select path, source, body from read_parquet('{base}/catalog_docs.parquet')").fetchall()
    for path, source, body in docs:
        try:
            doc = json.loads(body)
        except json.JSONDecodeError:
            bad.append(path)
            continue
        if not isinstance(doc, dict):
            bad.append(path)
            continue
        for sp, (sheet, sv) in enumerate(doc.items()):
            cols = (sv or {}).get("columns") or {}
            if not cols:
                rows.append((source, sp, None, sheet, _text(sv.get("sheetClass")), None, None, None, None, None, None, None))
            for cp, (col, cv) in enumerate(cols.items()):
                rows.append((
                    source, sp, cp, sheet, _text(sv.get("sheetClass")), col, _text(cv.get("columnProperty")),
                    _text(cv.get("valueDatatype")), _text(cv.get("valueClass")), _count(cv.get("valueMinCount")),
                    _count(cv.get("valueMaxCount")), _text(cv.get("valueForeignKeySheet")),
                ))
    return rows, bad


def test_merged_document_keeps_order_of_first_appearance(spark):
    order = {"a": {"X": ["p", "q"], "Y": ["p"]}, "b": {"Z": ["p"], "X": ["r", "q"]}}
    rows = [
        {"source": source, "sheet_pos": i, "sheet": sheet, "col_pos": j, "col": col}
        for source, sheets in order.items() for i, (sheet, cols) in enumerate(sheets.items()) for j, col in enumerate(cols)
    ]
    kinds = {"sheet_pos": "long", "col_pos": "long", "min_count": "int", "max_count": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in SOURCE_CATALOG_COLUMNS)
    catalog = spark.createDataFrame([tuple(r.get(c) for c in SOURCE_CATALOG_COLUMNS) for r in rows], schema)

    def documents(table, key):
        return {r[key]: {s: list(v["columns"]) for s, v in json.loads(r["body"]).items()} for r in catalog_documents(table, [key]).collect()}

    merged = documents(merge_catalogs(catalog).selectExpr("*", "'all' as doc"), "doc")["all"]
    assert list(merged.items()) == [("X", ["p", "q", "r"]), ("Y", ["p"]), ("Z", ["p"])]
    assert [list(d.items()) for _, d in sorted(documents(catalog, "source").items())] == [list(v.items()) for v in order.values()]
