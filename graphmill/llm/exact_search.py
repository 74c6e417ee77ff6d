"""Exact top-k search by inner product, one term at a time.

A vector's components are its terms. Candidates are held as posting lists, one per term: which vectors of the block
have the term, and with what weight. A query walks its own non-zero terms and adds weight times weight to a dense
array of scores, one per candidate. Lists that name most of a block's vectors are written out in full, with zeros for the
others, and added up together as one matrix product. Then the best of the block are picked, and the best of all blocks
are merged. Every query meets every candidate, so the result is exact.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one unit of work. A block is sent
once for each block it meets, so larger blocks move fewer bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
QUERIES_AT_ONCE = 64
# Lists that name at least this share of a block are written out in full.
LONG_LIST = 0.25
# Candidates of a group of which only the best score is compared at first.
GROUP = 32


def whole_number_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x), computed in double precision.

    Rows without a key, and those whose vector is null or holds a null, NaN or infinite component, are left out.
    """
    x = F.col("vector")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    doubles = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return doubles.filter(usable & F.col("id").isNotNull()).select("id", F.transform("vector", lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def _smallest(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as all of them fit into."""
    least, most = values.min(initial=0), values.max(initial=0)
    return values.astype(next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= least and most <= np.iinfo(t).max))


def _unpacked(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The components that `_smallest` packed; their number tells the bytes of each."""
    return np.frombuffer(data, dtype=f"i{len(data) // max(int(sizes.sum()), 1) or 8}").astype(np.int64)


def _pack(rows: DataFrame, blocks: int, name: str) -> DataFrame:
    """One row per block: ids, lengths and components of its vectors."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("id", "ascending"), ("copy", "ascending")])
        lists = table.column("vector").combine_chunks()
        parts = [table.column("id").to_numpy(), table.column("copy").to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64), _smallest(lists.flatten().to_numpy())]
        data = [pa.array([p.tobytes()], pa.binary()) for p in parts]
        return pa.Table.from_arrays([table.column(name)[:1], *data], names=[name, "ids", "copies", "sizes", "values"])

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy(name).applyInArrow(pack, f"{name} int, ids binary, copies binary, sizes binary, values binary")


def postings(sizes: np.ndarray, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows of the block that have it and their weights. Zero weights are not listed."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    there = np.flatnonzero(values)
    order = there[np.argsort(term[there], kind="stable")]
    cuts = np.searchsorted(term[order], np.arange(1, sizes.max(initial=0)))
    return list(zip(np.split(row[order], cuts), np.split(values[order], cuts)))


def exact_type(values: np.ndarray, queries: np.ndarray, terms: int) -> type:
    """The quickest number type in which sums of so many products are exact."""
    largest = float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(terms, 1)
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def written_out(lists: list[tuple[np.ndarray, np.ndarray]], candidates: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The terms whose lists are long, and a matrix of their weights: one row per term, one column per candidate."""
    long = np.array([t for t, (rows, _) in enumerate(lists) if len(rows) >= LONG_LIST * candidates], dtype=np.int64)
    full = np.zeros((len(long), candidates), dtype=kind)
    for out, t in zip(full, long):
        out[lists[t][0]] = lists[t][1]
    return long, full


def scores(
    queries: list[np.ndarray], lists: list[tuple[np.ndarray, np.ndarray]], long: np.ndarray, full: np.ndarray
) -> np.ndarray:
    """Inner products of some queries with all candidates of a block; `long` and `full` are its lists `written_out`.

    Components that only one side has count as zero. Sums beyond 64 bits wrap around.
    """
    weights = np.zeros((len(queries), max([len(lists), *map(len, queries)])), dtype=full.dtype)
    for mine, q in zip(weights, queries):
        mine[: len(q)] = q
    total = weights[:, long] @ full
    for term in np.setdiff1d(np.arange(len(lists)), long):
        (rows, weight), mine = lists[term], weights[:, term]
        having = np.flatnonzero(mine)
        if len(having) and len(rows):
            total[np.ix_(having, rows)] += np.multiply.outer(mine[having], weight.astype(full.dtype))
    return total


def top_k(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query row of `vectors` (id, vector) its `k` best other rows: query_id, rank, id, score.

    Ties go to the smaller id. A query with fewer than k other rows gets all of them. Rows that share an id are rows of their
    own: each is ranked by itself, and the others answer it. The number of blocks follows the number of rows.
    """
    # Tells rows with one id apart, in the same way each time.
    vectors = vectors.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("vector")).cast("long"))
    rows, queries = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = max(1, -(-rows // block_rows)), max(1, -(-queries // block_rows))
    data = _pack(vectors, blocks, "block")
    asked = _pack(vectors.filter(is_query), query_blocks, "query_block").select(
        "query_block", F.col("ids").alias("q_ids"), F.col("copies").alias("q_copies"), F.col("sizes").alias("q_sizes"), F.col("values").alias("q_values"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, sizes, q_ids, q_copies, q_sizes = (
                    np.frombuffer(row[n], dtype=np.int64) for n in ("ids", "copies", "sizes", "q_ids", "q_copies", "q_sizes")
                )
                values, q_values = _unpacked(row["values"], sizes), _unpacked(row["q_values"], q_sizes)
                lists, each = postings(sizes, values), np.split(q_values, np.cumsum(q_sizes)[:-1])
                long, full = written_out(lists, len(ids), exact_type(values, q_values, len(lists)))
                for at in range(0, len(q_ids), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    yield _best(q_ids[part], q_copies[part], ids, copies, scores(each[part], lists, long, full), k)

    # Blocks are small but costly to search, so they are dealt over many tasks by number, not by size.
    tasks = min(blocks * query_blocks, 16 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    work = data.join(asked, "block").repartition(tasks, "block", "query_block")
    found = work.mapInArrow(search, "query_id long, copy long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _best(
    q_ids: np.ndarray, q_copies: np.ndarray, ids: np.ndarray, copies: np.ndarray, total: np.ndarray, k: int
) -> pa.RecordBatch:
    """The k best of a block for each query. Ties go to the smaller id.

    The best scores of k + 1 groups of candidates are a bound that at least so many candidates reach, of which one may be the
    query itself. Only those that reach it are sorted.
    """
    groups = total.shape[1] // GROUP
    reached = np.ones(total.shape, dtype=bool)
    if groups > k:
        best = total[:, : groups * GROUP].reshape(len(total), GROUP, groups).max(axis=1)
        reached = total >= np.partition(best, groups - k - 1, axis=1)[:, groups - k - 1, None]
    q, c = np.nonzero(reached)
    others = (ids[c] != q_ids[q]) | (copies[c] != q_copies[q])
    q, c = q[others], c[others]
    score = total[q, c]
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    columns = [q_ids[q[top]], q_copies[q[top]], ids[c[top]], score[top].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query_id", "copy", "id", "score"])
