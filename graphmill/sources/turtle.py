"""Reading and writing Turtle documents as Spark jobs.

Documents are decoded inside tasks (one document per row), so a folder of documents decodes in
parallel and nothing passes through the driver. Turtle does not split, so parallelism comes from
the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphmill.sources.turtle_codec import TurtleError, parse_turtle

STATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("p", T.StringType()),
        T.StructField("o", T.StringType()),
        T.StructField("o_kind", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _doc_tag(path: str) -> str:
    return "d" + hashlib.blake2b(path.encode("utf-8"), digest_size=4).hexdigest()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, body in zip(batch["path"], batch["body"]):
            try:
                statements = parse_turtle(body or "", bnode_prefix=_doc_tag(path))
            except TurtleError as exc:
                rows.append((path, None, None, None, None, None, None, None, str(exc)))
                continue
            for seq, (s, p, o, kind, dt, lang) in enumerate(statements):
                rows.append((path, seq, s, p, o, kind, dt, lang, None))
        yield pd.DataFrame(rows, columns=[f.name for f in STATEMENT_SCHEMA.fields])


def decode_documents(docs: DataFrame) -> DataFrame:
    """Decode (path, body) rows into statements; a failing document gives one row with `error`.

    Statements keep their document and position (`seq`, from 0). Blank node labels carry a tag of
    the document's path, so blank nodes of different documents never merge.
    """
    return docs.select("path", "body").mapInPandas(_decode_batches, STATEMENT_SCHEMA)


def turtle_documents(files: DataFrame, folder: str | None = None) -> DataFrame:
    """The `.ttl` documents of a (path, body) table, optionally only those directly in `folder`."""
    docs = files.filter(F.col("path").endswith(".ttl"))
    if folder is not None:
        prefix = folder.rstrip("/") + "/"
        docs = docs.filter(F.col("path").startswith(prefix) & ~F.substring_index("path", prefix, -1).contains("/"))
    return docs


def read_shape_graph(files: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load Turtle documents into one statements table, setting invalid documents aside.

    Returns (statements, invalid): statements has path, seq, s, p, o, o_kind, datatype, lang;
    invalid has path and error (with line and column). Decoding happens once; both outputs read
    the same checkpoint-free decoded rows, which are small (one row per statement).
    """
    decoded = decode_documents(turtle_documents(files, folder))
    statements = decoded.filter(F.col("error").isNull()).drop("error")
    invalid = decoded.filter(F.col("error").isNotNull()).select("path", "error")
    return statements, invalid
