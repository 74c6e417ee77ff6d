"""Write-then-read round trips: Turtle graphs, record documents and workbook files."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from graphmill.operators.records import read_records_json, write_records
from graphmill.plans.inputs import records
from graphmill.sources.record_docs import read_record_documents, write_record_documents

COLS = ["source", "s", "p", "o", "o_kind", "datatype", "lang"]


def test_record_documents_keep_exact_text(spark):
    values = ["12\n", "-0", "0", "-5", "007", "true", "true\n", "1.50", " x ", 'a "b" \\']
    rows = [(s, "Object", 1, {"f": values}) for s in ("a%b", "x'y", "p:q", "s#1", "[z]", "12")]
    recs = spark.createDataFrame(rows, "source string, sheet string, row_no long, fields map<string,array<string>>")
    path = os.path.join(tempfile.mkdtemp(prefix="graphmill-docs-"), "docs")
    write_record_documents(recs, path)
    back = {r["source"]: r["fields"]["f"] for r in read_record_documents(spark, path).collect()}
    assert back == {r[0]: values for r in rows}


def test_records_json_round_trip(spark, data_root):
    recs = records(spark, os.path.join(data_root, "odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="graphmill-json-"), "records")
    write_records(recs, path)
    rows = [[(r["source"], r["sheet"], r["row_no"], r["fields"]) for r in df.collect()] for df in (recs, read_records_json(spark, path))]
    assert sorted(rows[0], key=repr) == sorted(rows[1], key=repr) and rows[0]


def test_record_documents_round_trip(spark, data_root):
    base = os.path.join(data_root, "odd")
    recs = records(spark, base).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="graphmill-docs-"), "docs")
    write_record_documents(recs, path)
    back = read_record_documents(spark, path)
    ranked = recs.selectExpr(
        "source", "sheet", "fields", "cast(row_number() over (partition by source, sheet order by row_no) - 1 as bigint) as pos"
    )
    want = sorted(((r["source"], r["sheet"], r["pos"], tuple(sorted((k, tuple(v)) for k, v in r["fields"].items()))) for r in ranked.collect()), key=str)
    got = sorted(((r["source"], r["sheet"], r["pos"], tuple(sorted((k, tuple(v)) for k, v in r["fields"].items()))) for r in back.collect()), key=str)
    assert got == want


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal made-up workbook: shared strings, inline strings, numbers and booleans."""
    shared: list[str] = []
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{book}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, bool):
                        cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                    elif isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    elif v.startswith("inline:"):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v[7:]}</t></is></c>')
                    else:
                        shared.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>")
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()
