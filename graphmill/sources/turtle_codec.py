"""Turtle decoding and encoding for one document at a time.

Spark runs these functions inside tasks, one document per call, so a folder of documents is
decoded in parallel. The decoder covers the Turtle used by shape documents and published graphs:
@prefix/@base (and their SPARQL forms), prefixed names, `a`, predicate and object lists, `[ ]`
blank nodes, collections, comments, all string forms with escapes, numbers and booleans.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = RDF + "type"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"
RDF_LANGSTRING = RDF + "langString"
XSD_STRING = XSD + "string"


class TurtleError(ValueError):
    """A syntax error, with the line and column where decoding stopped."""

    def __init__(self, message: str, line: int, column: int):
        super().__init__(f"{message} at line {line}, column {column}")
        self.line = line
        self.column = column


_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_PN_LOCAL_ESC = set("_~.-!$&'()*+,;=/?#@%")
_WS_COMMENT = re.compile(r"(?:[ \t\r\n]+|#[^\r\n]*)+")
_PNAME = re.compile(r"([A-Za-z\u00C0-\uFFFF](?:[A-Za-z0-9_\-.\u00B7\u00C0-\uFFFF]*[A-Za-z0-9_\-\u00B7\u00C0-\uFFFF])?)?:")
_LOCAL = re.compile(r"(?:[A-Za-z0-9_:\u00C0-\uFFFF]|%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%])(?:(?:[A-Za-z0-9_:\-.\u00B7\u00C0-\uFFFF]|%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%])*(?:[A-Za-z0-9_:\-\u00B7\u00C0-\uFFFF]|%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]))?")
_NUMBER = re.compile(r"[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+)")
_LANGTAG = re.compile(r"@([A-Za-z]+(?:-[A-Za-z0-9]+)*)")
_BNODE_LABEL = re.compile(r"_:([A-Za-z0-9_\u00C0-\uFFFF](?:[A-Za-z0-9_\-.\u00B7\u00C0-\uFFFF]*[A-Za-z0-9_\-\u00B7\u00C0-\uFFFF])?)")


class _Parser:
    def __init__(self, text: str, bnode_prefix: str, keep_labels: bool):
        self.text = text
        self.i = 0
        self.prefixes: dict[str, str] = {}
        self.base = ""
        self.out: list[tuple] = []
        self.bnode_prefix = bnode_prefix
        self.keep_labels = keep_labels
        self.bnode_count = 0
        self.labels: dict[str, str] = {}

    # -- positions and errors -------------------------------------------------------------
    def error(self, message: str) -> TurtleError:
        line = self.text.count("\n", 0, self.i) + 1
        column = self.i - (self.text.rfind("\n", 0, self.i) + 1) + 1
        return TurtleError(message, line, column)

    def skip(self) -> None:
        m = _WS_COMMENT.match(self.text, self.i)
        if m:
            self.i = m.end()

    def peek(self, s: str) -> bool:
        return self.text.startswith(s, self.i)

    def expect(self, s: str) -> None:
        self.skip()
        if not self.peek(s):
            raise self.error(f"expected '{s}'")
        self.i += len(s)

    def at_end(self) -> bool:
        self.skip()
        return self.i >= len(self.text)

    # -- terms -----------------------------------------------------------------------------
    def new_bnode(self) -> str:
        self.bnode_count += 1
        return f"_:{self.bnode_prefix}b{self.bnode_count}"

    def iri_ref(self) -> str:
        end = self.text.find(">", self.i + 1)
        if end < 0:
            raise self.error("unterminated IRI")
        raw = self.text[self.i + 1 : end]
        if any(ch in raw for ch in ' <"{}|^`\n'):
            raise self.error("invalid character in IRI")
        self.i = end + 1
        raw = re.sub(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})", lambda m: chr(int(m.group(1) or m.group(2), 16)), raw)
        if self.base and not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", raw):
            return urljoin(self.base, raw)
        return raw

    def prefixed_name(self) -> str | None:
        m = _PNAME.match(self.text, self.i)
        if not m:
            return None
        prefix = m.group(1) or ""
        if prefix not in self.prefixes:
            raise self.error(f"undefined prefix '{prefix}'")
        self.i = m.end()
        local = ""
        lm = _LOCAL.match(self.text, self.i)
        if lm:
            local = re.sub(r"\\(.)", r"\1", lm.group(0))
            self.i = lm.end()
        return self.prefixes[prefix] + local

    def iri(self) -> str:
        self.skip()
        if self.peek("<"):
            return self.iri_ref()
        name = self.prefixed_name()
        if name is None:
            raise self.error("expected an IRI")
        return name

    def string(self) -> str:
        for quote in ('"""', "'''"):
            if self.peek(quote):
                end = self.i + 3
                buf = []
                while True:
                    if end >= len(self.text):
                        raise self.error("unterminated string")
                    if self.text.startswith(quote, end):
                        # a run of more than three quotes ends with the last three
                        while self.text.startswith(quote[0], end + 3):
                            buf.append(quote[0])
                            end += 1
                        self.i = end + 3
                        return "".join(buf)
                    ch = self.text[end]
                    if ch == "\\":
                        end = self._escape(end, buf)
                    else:
                        buf.append(ch)
                        end += 1
        quote = self.text[self.i]
        end = self.i + 1
        buf = []
        while True:
            if end >= len(self.text) or self.text[end] in "\r\n":
                raise self.error("unterminated string")
            ch = self.text[end]
            if ch == quote:
                self.i = end + 1
                return "".join(buf)
            if ch == "\\":
                end = self._escape(end, buf)
            else:
                buf.append(ch)
                end += 1

    def _escape(self, pos: int, buf: list[str]) -> int:
        nxt = self.text[pos + 1 : pos + 2]
        if nxt in _ECHAR:
            buf.append(_ECHAR[nxt])
            return pos + 2
        if nxt in ("u", "U"):
            width = 4 if nxt == "u" else 8
            digits = self.text[pos + 2 : pos + 2 + width]
            if len(digits) != width or not re.fullmatch(r"[0-9A-Fa-f]+", digits):
                self.i = pos
                raise self.error("bad unicode escape")
            buf.append(chr(int(digits, 16)))
            return pos + 2 + width
        self.i = pos
        raise self.error("bad escape")

    def literal_or_term(self) -> tuple[str, str, str | None, str | None]:
        """One object term: (text, kind, datatype, lang)."""
        self.skip()
        t = self.text
        if self.peek('"') or self.peek("'"):
            value = self.string()
            lm = _LANGTAG.match(t, self.i)
            if lm:
                self.i = lm.end()
                return value, "literal", RDF_LANGSTRING, lm.group(1)
            if self.peek("^^"):
                self.i += 2
                return value, "literal", self.iri(), None
            return value, "literal", XSD_STRING, None
        m = _NUMBER.match(t, self.i)
        if m and (m.end() >= len(t) or not (t[m.end()].isalnum() or t[m.end()] == ":")):
            text = m.group(0)
            # a final '.' ends the statement, not the number
            if text.endswith(".") and "e" not in text.lower():
                text = text[:-1]
            self.i += len(text)
            if re.search(r"[eE]", text):
                kind = XSD + "double"
            elif "." in text:
                kind = XSD + "decimal"
            else:
                kind = XSD + "integer"
            return text, "literal", kind, None
        for word in ("true", "false"):
            if t.startswith(word, self.i) and not re.match(r"[A-Za-z0-9_:\-]", t[self.i + len(word) : self.i + len(word) + 1] or " "):
                self.i += len(word)
                return word, "literal", XSD + "boolean", None
        node = self.subject_like()
        return node[0], node[1], None, None

    def subject_like(self) -> tuple[str, str]:
        """An IRI, a blank node label, `[ ... ]` or a collection, as (text, kind)."""
        self.skip()
        if self.peek("_:"):
            m = _BNODE_LABEL.match(self.text, self.i)
            if not m:
                raise self.error("bad blank node label")
            self.i = m.end()
            label = m.group(1)
            if label not in self.labels:
                self.labels[label] = f"_:{self.bnode_prefix}{label}" if self.keep_labels else self.new_bnode()
            return self.labels[label], "bnode"
        if self.peek("["):
            self.i += 1
            node = self.new_bnode()
            self.skip()
            if not self.peek("]"):
                self.predicate_object_list(node, "bnode")
            self.expect("]")
            return node, "bnode"
        if self.peek("("):
            return self.collection()
        return self.iri(), "iri"

    def collection(self) -> tuple[str, str]:
        self.i += 1
        items = []
        while True:
            self.skip()
            if self.peek(")"):
                self.i += 1
                break
            if self.i >= len(self.text):
                raise self.error("unterminated collection")
            items.append(self.literal_or_term())
        if not items:
            return RDF_NIL, "iri"
        head = self.new_bnode()
        node = head
        for k, (text, kind, dt, lang) in enumerate(items):
            self.out.append((node, RDF_FIRST, text, kind, dt, lang))
            nxt = self.new_bnode() if k + 1 < len(items) else RDF_NIL
            self.out.append((node, RDF_REST, nxt, "bnode" if k + 1 < len(items) else "iri", None, None))
            node = nxt
        return head, "bnode"

    # -- statements ------------------------------------------------------------------------
    def predicate(self) -> str:
        self.skip()
        if self.peek("a") and not re.match(r"[A-Za-z0-9_:\-]", self.text[self.i + 1 : self.i + 2] or " "):
            self.i += 1
            return RDF_TYPE
        return self.iri()

    def predicate_object_list(self, subject: str, kind: str) -> None:
        while True:
            pred = self.predicate()
            while True:
                text, okind, dt, lang = self.literal_or_term()
                self.out.append((subject, pred, text, okind, dt, lang))
                self.skip()
                if self.peek(","):
                    self.i += 1
                    continue
                break
            self.skip()
            if not self.peek(";"):
                return
            while self.peek(";"):
                self.i += 1
                self.skip()
            if self.peek(".") or self.peek("]") or self.i >= len(self.text):
                return

    def directive(self) -> bool:
        t = self.text
        if self.peek("@prefix") or re.match(r"(?i)PREFIX\s", t[self.i : self.i + 7]):
            sparql = not self.peek("@")
            self.i += 7 if sparql is False else 6
            self.skip()
            m = _PNAME.match(t, self.i)
            if not m:
                raise self.error("bad prefix name")
            self.i = m.end()
            self.skip()
            if not self.peek("<"):
                raise self.error("expected an IRI")
            self.prefixes[m.group(1) or ""] = self.iri_ref()
            if not sparql:
                self.expect(".")
            return True
        if self.peek("@base") or re.match(r"(?i)BASE\s", t[self.i : self.i + 5]):
            sparql = not self.peek("@")
            self.i += 5 if not sparql else 4
            self.skip()
            if not self.peek("<"):
                raise self.error("expected an IRI")
            self.base = self.iri_ref()
            if not sparql:
                self.expect(".")
            return True
        return False

    def parse(self) -> list[tuple]:
        while not self.at_end():
            if self.directive():
                continue
            subject, kind = self.subject_like()
            self.skip()
            if kind == "bnode" and self.peek("."):
                self.i += 1
                continue
            self.predicate_object_list(subject, kind)
            self.expect(".")
        return self.out


def parse_turtle(text: str, bnode_prefix: str = "", keep_labels: bool = False) -> list[tuple]:
    """Decode one Turtle document into (s, p, o, o_kind, datatype, lang) tuples in file order.

    Blank nodes get labels `_:<bnode_prefix>b<n>`, unique within the document. With
    `keep_labels`, labelled ones get `_:<bnode_prefix><label>`, so parts of a document can be decoded
    apart. Raises TurtleError with the line and column of the first syntax error.
    """
    return _Parser(text, bnode_prefix, keep_labels).parse()
