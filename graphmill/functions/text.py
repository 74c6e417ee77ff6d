"""Text helpers: white-space trimming and multi-value cell splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a JavaScript-style trim sees it: ASCII space and controls, every Unicode
# separator (which includes no-break space and the line and paragraph separators) and the BOM.
_WS = r"[\s\p{Z}\x{FEFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, including non-ASCII spaces."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = strip_ws(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def split_values(c: Column | str, delimiter: str = "|") -> Column:
    """A cell's values as an array.

    A value containing the delimiter is split at every occurrence and each part trimmed; empty
    parts stay. Any other value becomes a one-element array, untrimmed. NULL stays NULL.
    """
    col = _col(c)
    pattern = r"\Q" + delimiter + r"\E"
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col.contains(delimiter), F.transform(F.split(col, pattern, -1), strip_ws))
        .otherwise(F.array(col))
    )
