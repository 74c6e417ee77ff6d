"""Small made-up workbooks as cells, for tests. Names, keys and values are invented."""

from __future__ import annotations

import datetime as dt

CELL_SCHEMA = (
    "source string, file_modified timestamp, loaded_at timestamp, sheet string, sheet_pos int, "
    "row_no bigint, col_pos int, header string, value string, cell_type string"
)

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 6, 1)


def sheet_cells(source, fm, sheet, sheet_pos, headers, rows, loaded=None):
    """Cells of one sheet: a header row, then data rows (lists aligned with headers; None = no cell)."""
    loaded = loaded or fm
    out = []
    for c, h in enumerate(headers):
        if h is not None:
            out.append((source, fm, loaded, sheet, sheet_pos, 0, c, h, h, "s"))
    for r, row in enumerate(rows, start=1):
        for c, v in enumerate(row):
            if v is not None:
                out.append((source, fm, loaded, sheet, sheet_pos, r, c, headers[c], v, "s"))
    return out


def demo_cells():
    """Two sources; `alpha` sent twice (the older file loaded late), with control sheets."""
    cells = []
    cells += sheet_cells("alpha", T1, "Object", 0, ["CODE", "titel"], [["old/1", "oud"]], loaded=T2)
    cells += sheet_cells(
        "alpha", T2, "Object", 0,
        ["CODE", "titel", "Titel", "vervaardiger", "_intern", None, "trefwoord", "titel"],
        [
            ["a/obj/1", "Vaas", None, "maker/m1 | maker/m2", "x", "y", "k1||k2", None],
            [" a/obj/2", "", "Kom", "maker/m1", None, None, None, "Kom2"],
            [None, "zonder code", None, "maker/m3", None, None, None, None],
            ["a/obj/1", "dubbel", None, None, None, None, None, None],
        ],
    )
    cells += sheet_cells("alpha", T2, "Maker", 1, ["CODE", "naam", "kent"], [["maker/m1", "Piet", "maker/m2"]])
    cells += sheet_cells("alpha", T2, "Boek", 2, ["CODE", "titel", "name"], [["a/boek/1", "Boek een", "Naam"]])
    cells += sheet_cells("alpha", T2, "_prefixes", 3, ["prefix", "uri"], [["ex", "http://ex.org/"], [" erf ", "https://vocab.example.org/erfgoed#"], ["ex", "http://ex2.org/"]])
    cells += sheet_cells(
        "alpha", T2, "_customVoc", 4,
        ["sheetLabel", "sheetClass", "columnLabel", "columnProperty", "valueDatatype", "valueClass"],
        [
            [None, None, "name", "dcterms:title", "rdf:langString", None],
            ["Object", None, "trefwoord", "ex:keyword", None, None],
            ["Object", None, "trefwoord", "ex:other", "xsd:string", None],
            ["Tentoonstelling", "erf:Tentoonstelling", None, None, None, None],
            [" ", None, None, None, None, None],
        ],
    )
    cells += sheet_cells("beta", T1, "Object", 0, ["CODE", "titel"], [["a/obj/1", "Vaas bis"]])
    cells += sheet_cells("beta", T1, "object", 1, ["CODE", "datering"], [["b/obj/9", "ca. 1650"]])
    # a repeated read of one cell
    cells.append(("beta", T1, T1, "Object", 0, 1, 1, "titel", "Vaas bis", "s"))
    return cells
