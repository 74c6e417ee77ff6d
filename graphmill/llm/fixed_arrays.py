"""Combine one fixed-size array per task into one for all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 64


def combine(
    df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray], merge: np.ufunc, size: int, kind: type
) -> np.ndarray:
    """Let `make` turn each task's batches into an array of `size` numbers, and merge these element by element.

    The parts of the arrays are merged apart, in many tasks. What reaches the driver is one array, however many rows
    there are. Without any task the result is all zeros.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p.tobytes() for p in np.array_split(make(batches).astype(kind), PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "data"])

    def together(table: pa.Table) -> pa.Table:
        merged = np.frombuffer(table.column("data")[0].as_py(), dtype=kind)
        for data in table.column("data")[1:]:
            merged = merge(merged, np.frombuffer(data.as_py(), dtype=kind))
        return pa.table({"part": table.column("part")[:1], "data": pa.array([merged.tobytes()], pa.binary())})

    schema = "part int, data binary"
    rows = df.mapInArrow(partial, schema).groupBy("part").applyInArrow(together, schema).collect()
    if not rows:
        return np.zeros(size, dtype=kind)
    return np.frombuffer(b"".join(r["data"] for r in sorted(rows, key=lambda r: r["part"])), dtype=kind)
