"""Find which values recur across a whole table when the values of its rows are too many to list row by row.

Documents are dealt into blocks, each small enough for one task. A block asks about the values in it, as lists split by
the values' hashes; whoever gets all lists of one part knows what occurs more than once, and answers each block with its
values that do. A block mentions a value once, or twice if it holds it more often, so a value that fills the table costs
two entries a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
# Bytes of text for each part of the values.
PART_BYTES = 16 << 20
BLOCKS_A_PARTITION = 4


def in_blocks(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """(block, key, text) of all rows, and the number of parts into which to split values about them."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-size // BLOCK_BYTES), partitions * BLOCKS_A_PARTITION)
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), F.col(key).alias("key"), F.col(text).alias("text")), max(-(-size // PART_BYTES), partitions)


def questions(block: int, values: pa.Array, hashes: np.ndarray, parts: int) -> pa.Table:
    """A block's values, split into parts by their hashes. Equal values need equal hashes."""
    order = np.argsort(hashes, kind="stable")
    sorted_ = hashes[order]
    stays = np.ones(len(order), dtype=bool)
    stays[2:] = sorted_[2:] != sorted_[:-2]  # the first two of equal values
    order, sorted_ = order[stays], sorted_[stays]
    part = ((sorted_ >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    begins = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
    ends = pa.array(np.append(begins, len(order)), pa.int32())
    lists = pa.ListArray.from_arrays(ends, values.take(pa.array(order)))
    return pa.table({"block": pa.array(np.full(len(begins), block), pa.int32()), "part": pa.array(part[begins], pa.int32()), "values": lists})


def recurring(asked: DataFrame) -> DataFrame:
    """From questions (block, part, values) of all blocks to answers (block, values): those that occur more than once."""
    kind = asked.schema["values"].dataType.simpleString()

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("values").combine_chunks()
        values, row = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        counted = pc.value_counts(values)
        often = counted.field(0).filter(pc.greater(counted.field(1), 1))
        there = pc.is_in(values, often)
        sizes = np.bincount(row[there.to_numpy(zero_copy_only=False)], minlength=len(table))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        answers = pa.table({"block": table.column("block"), "values": pa.ListArray.from_arrays(ends, values.filter(there))})
        return answers.filter(pa.array(sizes > 0))

    return asked.groupBy("part").applyInArrow(answer, f"block int, values {kind}")
