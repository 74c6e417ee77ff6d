"""Run a function over one column in Arrow batches and add its results as columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_columns(
    df: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], schema: str
) -> DataFrame:
    """`df` with the columns of `schema` added, made by `compute` from batches of `column`.

    A column of `df` that has the name of a new one (in any case) is replaced by it. `compute` gets an array, nulls
    included, and returns one array per new column. Only `column` is sent to Python; all others stay with Spark. It may be
    a field of a column, as `row.text`.
    """
    added = StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}

    def run(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(values), names=added.names)

    # Spark may otherwise run the function once for each use of a result.
    made = F.arrow_udf(run, added).asNondeterministic()
    free = "made" + "_" * max(map(len, df.columns))  # longer than any name there is
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.withColumn(free, made(F.col(column))).select(*kept, *[F.col(f"{free}.`{c}`") for c in added.names])
