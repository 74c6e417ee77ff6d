"""Cleaning of sheet, header and label names so they compare across contributors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(c: Column | str) -> Column:
    """Camel-case a raw name.

    Keeps ASCII letters, digits and spaces; splits at every space; upper-cases the first letter of
    every part after the first; joins the parts; and puts `n` before a leading digit.
    `first name` gives `firstName`, ` CODE` gives `CODE`, `4-NOT SPECIFIED` gives `n4NOTSPECIFIED`.
    Unlike initcap, the rest of each part keeps its case. A name that is clean already is returned as it is.
    """
    col = F.col(c) if isinstance(c, str) else c
    kept = F.regexp_replace(col, r"[^A-Za-z0-9 ]", "")
    parts = F.split(kept, " ", -1)
    camel = F.array_join(
        F.transform(
            parts,
            lambda w, i: F.when(i == 0, w).otherwise(
                F.concat(F.upper(F.substring(w, 1, 1)), F.substr(w, F.lit(2)))
            ),
        ),
        "",
    )
    clean = col.rlike(r"^[A-Za-z][A-Za-z0-9]*\z")
    return F.when(clean, col).when(camel.rlike("^[0-9]"), F.concat(F.lit("n"), camel)).otherwise(camel)
