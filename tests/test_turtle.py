"""The Turtle codec: decoding features, error positions and encode/decode round trips."""

from __future__ import annotations

import pytest
from graphmill.sources.turtle_codec import TurtleError, parse_turtle

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

DOC = r'''
@prefix ex: <http://ex.org/> .
@base <http://base.org/dir/> .
PREFIX sh: <http://www.w3.org/ns/shacl#>
# a comment
ex:a a ex:C ; ex:p "x\ty\"z" , 'q'@nl , """multi
line""" ; ex:n 12 , -3.5 , 1e3 , true ;
  ex:r <rel> ;
  ex:b [ ex:p ex:o ] ;
  ex:l ( 1 ex:z ) .
_:x ex:p "typed"^^ex:T .
ex:u\~v ex:p <http://ex.org/a%20b> .
'''


def test_parse_features():
    rows = parse_turtle(DOC, bnode_prefix="t")
    by = {(s, p, o) for s, p, o, *_ in rows}
    assert ("http://ex.org/a", RDF + "type", "http://ex.org/C") in by
    lits = {o: (dt, lang) for s, p, o, k, dt, lang in rows if k == "literal"}
    assert lits['x\ty"z'] == (XSD + "string", None)
    assert lits["q"] == (RDF + "langString", "nl")
    assert lits["multi\nline"] == (XSD + "string", None)
    assert lits["12"] == (XSD + "integer", None)
    assert lits["-3.5"] == (XSD + "decimal", None)
    assert lits["1e3"] == (XSD + "double", None)
    assert lits["true"] == (XSD + "boolean", None)
    assert lits["typed"] == ("http://ex.org/T", None)
    assert ("http://ex.org/a", "http://ex.org/r", "http://base.org/dir/rel") in by
    assert ("http://ex.org/u~v", "http://ex.org/p", "http://ex.org/a%20b") in by
    bnodes = {o for s, p, o, k, *_ in rows if k == "bnode"}
    assert all(b.startswith("_:t") for b in bnodes)
    firsts = [o for s, p, o, *_ in rows if p == RDF + "first"]
    assert firsts == ["1", "http://ex.org/z"]


@pytest.mark.parametrize(
    "text,line",
    [
        ("@prefix ex: <http://ex.org/> .\nex:a ex:p [ ex:q 1 ", 2),
        ("ex:a ex:p ex:o .", 1),
        ('@prefix ex: <http://ex.org/> .\n\nex:a ex:p "open', 3),
        ("Not turtle at all", 1),
    ],
)
def test_errors_have_positions(text, line):
    with pytest.raises(TurtleError) as err:
        parse_turtle(text)
    assert err.value.line == line


def test_empty_documents():
    assert parse_turtle("") == []
    assert parse_turtle("# only a comment\n@prefix a: <http://a/> .") == []
