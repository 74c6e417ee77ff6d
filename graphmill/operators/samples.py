"""Linked sample records for every catalog sheet, to exercise and demonstrate the templates.

Rows are generated with `sequence` + `explode` per sheet (no join), and every value is drawn from a
seeded 64-bit hash of (seed, actor, sheet, row, column, draw), so the same seed gives the same rows
on any cluster and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmill.terms import XSD_ANYURI, XSD_DATE, XSD_DATETIME, XSD_DECIMAL, XSD_INTEGER, XSD_TIME

# Sample dates and times fall between these instants (inclusive start, exclusive end).
FIRST_DAY = "2000-01-01"
DAYS = 11323  # 2000-01-01 up to and including 2030-12-31
SECONDS_2000 = 946684800


def _draw(seed: int, c: Column, draw: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("actor"), F.col("sheet"), F.col("i"), c.getField("col"), F.lit(draw))


def _value(seed: int, rows: int, c: Column, draw: int) -> Column:
    h = _draw(seed, c, draw)
    dt = c.getField("datatype")
    col = c.getField("col")
    seconds = F.lit(SECONDS_2000) + F.pmod(h, F.lit(DAYS * 86400))
    millis = F.pmod(F.shiftright(h, 20), F.lit(1000))
    return (
        F.when(
            c.getField("fk_sheet").isNotNull(),
            F.format_string("a%d/code/%s_%d", F.col("actor"), c.getField("fk_sheet"), F.pmod(h, F.lit(rows)) + 1),
        )
        .when(dt == XSD_INTEGER, (F.pmod(h, F.lit(2001)) - 1000).cast("string"))
        .when(dt == XSD_DECIMAL, F.format_string("%.2f", ((F.pmod(h, F.lit(200001)) - 100000) / 100.0)))
        .when(dt == XSD_DATE, F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), F.pmod(h, F.lit(DAYS)).cast("int")), "yyyy-MM-dd"))
        .when(
            dt == XSD_DATETIME,
            F.concat(
                F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss"),
                F.format_string(".%03dZ", millis),
            ),
        )
        .when(dt == XSD_TIME, F.date_format(F.timestamp_seconds(F.pmod(h, F.lit(86400))), "HH:mm:ss"))
        .when(dt == XSD_ANYURI, F.format_string("http://example.com/au/%s_%d", col, F.col("i")))
        .otherwise(F.format_string("a%d_%s_%d", F.col("actor"), col, F.col("i")))
    )


def _is_redrawn(c: Column) -> Column:
    """The value kinds whose second value is a new draw rather than the first plus `b`."""
    dt = c.getField("datatype")
    return c.getField("fk_sheet").isNotNull() | dt.isin(XSD_INTEGER, XSD_DECIMAL, XSD_DATE, XSD_DATETIME, XSD_TIME)


def sample_tables(catalog: DataFrame, rows: int = 5, actors: int = 2, seed: int = 42) -> DataFrame:
    """(actor, sheet, i, code, fields) for every catalog sheet, actor and row number.

    The last row has two values in every column whose max_count is not 1. Needs the session time
    zone to be UTC for the dateTime format to read as UTC.
    """
    cols = (
        catalog.groupBy("sheet")
        .agg(
            F.collect_list(
                F.when(F.col("col").isNotNull(), F.struct("col", "datatype", "fk_sheet", "max_count"))
            ).alias("cols")
        )
    )
    grid = cols.select(
        "sheet", "cols",
        F.explode(F.sequence(F.lit(1), F.lit(actors))).alias("actor"),
    ).select("sheet", "cols", "actor", F.explode(F.sequence(F.lit(1), F.lit(rows))).alias("i"))

    def values(c: Column) -> Column:
        first = _value(seed, rows, c, 1)
        second = F.when(_is_redrawn(c), _value(seed, rows, c, 2)).otherwise(F.concat(first, F.lit("b")))
        two = (F.col("i") == rows) & (F.coalesce(c.getField("max_count"), F.lit(-1)) != 1)
        return F.when(two, F.array(first, second)).otherwise(F.array(first))

    return grid.select(
        F.col("actor").cast("int").alias("actor"),
        "sheet",
        F.col("i").cast("int").alias("i"),
        F.format_string("a%d/code/%s_%d", F.col("actor"), F.col("sheet"), F.col("i")).alias("code"),
        F.map_from_entries(F.transform("cols", lambda c: F.struct(c.getField("col"), values(c)))).alias("fields"),
    )
