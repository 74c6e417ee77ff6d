"""Minting IRIs from workbook keys and taking IRIs apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphmill.terms import DEFAULT_BASE

# A scheme: a letter, then letters, digits, '+', '.' or '-', then a colon.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:"

# Characters that may not appear in an IRI and their UTF-8 percent-encodings.
IRI_ESCAPES = [
    (" ", "%20"),
    ("<", "%3C"),
    (">", "%3E"),
    ('"', "%22"),
    ("{", "%7B"),
    ("}", "%7D"),
    ("|", "%7C"),
    ("\\", "%5C"),
    ("^", "%5E"),
    ("`", "%60"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_encode(c: Column | str) -> Column:
    """Percent-encode spaces and the characters <>"{}|\\^` (upper-case hex)."""
    out = _col(c)
    for ch, enc in IRI_ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit(enc))
    return out


def is_absolute(c: Column | str) -> Column:
    """True when the text starts with a URI scheme."""
    return _col(c).rlike(SCHEME_PATTERN)


def to_iri(c: Column | str, base: str = DEFAULT_BASE) -> Column:
    """The IRI a key or link value names: kept when absolute, else appended to `base`.

    Slashes are not escaped, so `w0012/obj/1` becomes `http://example.com/w0012/obj/1`.
    """
    col = _col(c)
    raw = F.when(is_absolute(col), col).otherwise(F.concat(F.lit(base), col))
    return percent_encode(raw)


def local_name(c: Column | str) -> Column:
    """The part of an IRI after its last '/' or '#'."""
    return F.regexp_extract(_col(c), r"([^/#]*)$", 1)
