"""Record documents: one JSON document per workbook, `{sheet: [record, ...]}`.

A record maps each field to its list of values; values that are plain decimal integers or the
words true and false are written as JSON numbers and booleans, as a spreadsheet reader produces
them. Documents are written as sorted lines (opening brace, one line per sheet header and per
record, closing brackets), so no record list is ever gathered into one row; each source's
document is streamed out by the task holding that source. Reading takes these lines in splits, so a
document may be of any size, and parses each record with `from_json`, whose string fields take
numbers and booleans as their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_SCHEMA = "map<string, array<string>>"


def _json_string(c: Column) -> Column:
    """A JSON string literal of a text."""
    encoded = F.to_json(F.array(c))
    return F.regexp_replace(encoded, r"^\[|\]$", "")


def _json_value(c: Column) -> Column:
    plain = c.rlike(r"^(0|-?[1-9][0-9]*)\z") | c.isin("true", "false")
    return F.when(plain, c).otherwise(_json_string(c))


def record_json(fields: Column) -> Column:
    """A record's JSON text, fields in key order."""
    entries = F.transform(
        F.map_entries(fields),
        lambda e: F.concat(
            _json_string(e.getField("key")), F.lit(":["),
            F.array_join(F.transform(e.getField("value"), _json_value), ","), F.lit("]"),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def document_lines(records: DataFrame) -> DataFrame:
    """(source, k1, k2, k3, value): the lines of every source's document with their sort keys."""
    sheets = records.groupBy("source", "sheet").agg(F.min("row_no").alias("first_row"))
    first_sheet = sheets.groupBy("source").agg(F.min("sheet").alias("first_sheet"))
    sheets = sheets.join(first_sheet, "source")
    rec = records.join(sheets, ["source", "sheet"]).select(
        "source", F.lit(1).alias("k1"), "sheet", F.lit(1).alias("k2"), "row_no",
        F.concat(F.when(F.col("row_no") == F.col("first_row"), F.lit("")).otherwise(F.lit(",")), record_json(F.col("fields"))).alias("value"),
    )
    open_sheet = sheets.select(
        "source", F.lit(1).alias("k1"), "sheet", F.lit(0).alias("k2"), F.lit(0).cast("long").alias("row_no"),
        F.concat(F.when(F.col("sheet") == F.col("first_sheet"), F.lit("")).otherwise(F.lit(",")), _json_string(F.col("sheet")), F.lit(":[")).alias("value"),
    )
    close_sheet = sheets.select(
        "source", F.lit(1).alias("k1"), "sheet", F.lit(2).alias("k2"), F.lit(0).cast("long").alias("row_no"), F.lit("]").alias("value")
    )
    ends = first_sheet.select("source", F.explode(F.array(
        F.struct(F.lit(0).alias("k1"), F.lit("{").alias("value")), F.struct(F.lit(2).alias("k1"), F.lit("}").alias("value"))
    )).alias("e")).select(
        "source", F.col("e.k1").alias("k1"), F.lit("").alias("sheet"), F.lit(0).alias("k2"), F.lit(0).cast("long").alias("row_no"), F.col("e.value").alias("value")
    )
    return rec.unionByName(open_sheet).unionByName(close_sheet).unionByName(ends)


def write_record_documents(records: DataFrame, path: str) -> str:
    """Write one document per source under `path/source=<name>/`."""
    lines = document_lines(records)
    (
        lines.repartition("source")
        .sortWithinPartitions("source", "k1", "sheet", "k2", "row_no")
        .select("source", "value")
        .write.mode("errorifexists")
        .partitionBy("source")
        .text(path)
    )
    return path


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source, line, value): the lines of all documents with their numbers, counted in each split and added up."""
    lines = spark.read.schema("value string, source string").text(path, lineSep="\n").select(
        "source", "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
    )
    splits = lines.groupBy("source", "file", "split").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("file", "split")) - F.col("n")
    splits = splits.select("file", "split", (before - F.col("first_id")).alias("shift"))
    return lines.join(F.broadcast(splits), ["file", "split"]).select("source", (F.col("id") + F.col("shift")).alias("line"), "value")


def read_record_documents(spark: SparkSession, path: str) -> DataFrame:
    """(source, sheet, pos, fields) of every record of every document that write_record_documents wrote under `path`."""
    lines = _numbered_lines(spark, path)
    name = F.regexp_extract("value", r'^,?(".*"):\[$', 1)
    sheets = lines.filter(name != "").groupBy("source").agg(F.array_sort(F.collect_list(F.struct(
        F.col("line").alias("line"), F.from_json(F.concat(F.lit("["), name, F.lit("]")), "array<string>")[0].alias("sheet")
    ))).alias("sheets"))
    records = lines.filter(F.col("value").startswith(",{") | (F.col("value").startswith("{") & (F.length("value") > 1)))
    # One row for each source, with one entry for each of its sheets.
    sheet = F.element_at(F.filter("sheets", lambda s: s["line"] < F.col("line")), -1)
    return records.join(F.broadcast(sheets), "source").withColumn("sheet", sheet).select(
        "source", "sheet.sheet", (F.col("line") - F.col("sheet.line") - 1).alias("pos"),
        F.from_json(F.regexp_replace("value", "^,", ""), RECORD_SCHEMA).alias("fields"),
    )
