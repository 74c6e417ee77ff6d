"""Exact near-duplicate classes by the Jaccard similarity of word shingles, from relations between the sets.

1. A set needs three quarters of its shingles in any partner. Whoever has too many shingles that occur nowhere else has no
   partner, which settles most documents without comparing any. Equal sets go on as one.
2. An index lists for every shingle the sets that have it among their rarest quarter; two similar sets always meet in one
   of these lists. Each set joins the cluster of the set it meets most often, so copies of one text come together.
3. A set is compared with its own cluster and with others that it meets in a list. Clusters lie in blocks by size, and blocks
   whose sizes rule out a match are skipped. Within a comparison, overlaps with all sets are counted once for the first set, and those of a similar
   set are derived from them: add the lists of shingles it has more, take away those of shingles it lacks.

What leaves a comparison is a star of links for each class found in it, never all pairs. A link needs
100 * intersection >= 75 * union, counted on 64-bit hashes of the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.llm.components import connected_components
from graphmill.llm.fixed_arrays import combine
from graphmill.llm.recurrence import in_blocks, questions, recurring
from graphmill.llm.word_hashes import hash_windows, hash_words, mix
from graphmill.session import output_dir, written

SHINGLE = 5
# Shingles whose hash is below this share of all hashes stand for the rest in step 1.
ASKED = 3 / 8
# Counters that tell common shingles from rare ones. Their number is fixed; what they get wrong costs time only.
COUNTER_BITS = 20
# Shingles in one block of a cluster.
BLOCK_SHINGLES = 400_000


def shingle_sets(column: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text in one row, and where each text's begin.

    A-Z count as a-z. A text with fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    words = hash_words(column, lower=True)
    count = np.diff(words.first)
    hashes, whole = hash_windows(words, shingle)
    owner = words.text_of_word()
    values, texts = [hashes[whole]], [owner[whole]]
    for size in range(1, shingle):
        some = count == size
        if some.any():
            short, _ = hash_windows(words, size)
            at = words.first[:-1][some]
            values.append(mix(short[at] + np.uint64(size)))
            texts.append(np.flatnonzero(some))
    flat, text = np.concatenate(values), np.concatenate(texts)
    order = np.lexsort((flat, text))
    flat, text = flat[order], text[order]
    new = np.ones(len(flat), dtype=bool)
    new[1:] = (flat[1:] != flat[:-1]) | (text[1:] != text[:-1])
    return flat[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _short(shingles: np.ndarray) -> np.ndarray:
    """Half of a hash of each shingle, enough to ask whether it recurs: two that share it only cost a comparison."""
    return mix(shingles).astype(np.uint32)


def _may_have_partner(flat: np.ndarray, first: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether enough of each set's asked shingles recur. At most a quarter of a set may be missing from its partner."""
    asked = flat < np.uint64(int(ASKED * 2**64))
    short = _short(flat)
    at = np.minimum(np.searchsorted(known, short), max(len(known) - 1, 0))
    alone = asked & (known[at] != short) if len(known) else asked
    missing = np.concatenate([[0], np.cumsum(alone)])[first]
    size = np.diff(first)
    return (size > 0) & (np.diff(missing) <= size // 4)


def find_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(key, n_shingles, component_id) for every row of `docs`: the size of its set, and the smallest key it is linked to
    through any number of links, itself included. Null texts and texts without a word are linked with nothing.

    `key` is a whole number. Rows that share one are one document with several texts, whose links add up. Rows without one
    have no class (null).
    """
    folder = output_dir(docs.sparkSession, "near-duplicates")
    blocks, parts = in_blocks(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key", "text")

    def ask(table: pa.Table) -> pa.Table:
        flat, _ = shingle_sets(table.column("text").combine_chunks(), shingle)
        some = flat[flat < np.uint64(int(ASKED * 2**64))]
        return questions(table.column("block")[0].as_py(), pa.array(_short(some).view(np.int32)), mix(some), parts)

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        flat, first = shingle_sets(table.column("text").combine_chunks(), shingle)
        found = answers.column("values").combine_chunks().flatten().to_numpy() if len(answers) else np.zeros(0, dtype=np.int32)
        known = np.unique(found.view(np.uint32))
        stays = _may_have_partner(flat, first, known) & table.column("key").is_valid().to_numpy()
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(flat.view(np.int64)))
        lists = pa.compute.if_else(pa.array(stays), lists, pa.scalar(None, lists.type))
        return pa.table({"key": table.column("key"), "size": pa.array(np.diff(first), pa.int64()), "shingles": lists})

    answers = recurring(blocks.groupBy("block").applyInArrow(ask, "block int, part int, values array<int>"))
    sets = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(keep, "key long, size long, shingles array<long>")
    sets = written(sets, f"{folder}/sets")
    candidates = sets.filter(F.col("shingles").isNotNull())
    alike = candidates.select("key", F.xxhash64("shingles", "size").alias("content"))
    first_of = alike.groupBy("content").agg(F.min("key").alias("first"))
    same = written(alike.join(first_of, "content").select("key", "first"), f"{folder}/same")
    firsts = same.filter(F.col("key") == F.col("first")).select("key").distinct()
    # Read several times below, so the sets are shuffled for this join once only. Both sides are, whatever their size: a
    # broadcast of the keys would only work for small tables.
    distinct = written(candidates.select("key", "shingles").join(firsts.hint("merge"), "key"), f"{folder}/distinct")
    links = similar_sets(distinct, folder)
    repeated = same.filter(F.col("key") != F.col("first")).select(F.col("key").alias("a"), F.col("first").alias("b"))
    classes = connected_components(links.union(repeated))
    found = sets.select("key", "size").join(classes.withColumnRenamed("id", "key"), "key", "left")
    return found.select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def similar_sets(sets: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that connect exactly those of `sets` (key, shingles) which are connected by similarity."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            place = batch.column(0).flatten().to_numpy().view(np.uint64) >> np.uint64(64 - COUNTER_BITS)
            total += np.bincount(place.astype(np.int64), minlength=len(total))
        return total

    counters = sets.sparkSession.sparkContext.broadcast(combine(sets.select("shingles"), count, np.add, 1 << COUNTER_BITS, np.int64))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, keys = batch.column(1), batch.column(0).to_numpy()
            flat, size = lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(size)), size)
            often = counters.value[(flat >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
            order = np.lexsort((flat, often, owner))
            place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
            listed = order[place <= size[owner] // 4]
            yield pa.RecordBatch.from_arrays([pa.array(flat[listed].view(np.int64)), pa.array(keys[owner[listed]])], names=["shingle", "key"])

    listed = sets.select("key", "shingles").mapInArrow(rarest, "shingle long, key long")
    heads = listed.groupBy("shingle").agg(F.min("key").alias("head"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    met = listed.join(heads.drop("n"), "shingle").groupBy("key", "head").agg(F.count(F.lit(1)).alias("n"))
    met = written(met, f"{folder}/met")
    chosen = met.groupBy("key").agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("cluster"))
    heads_taken = chosen.select(F.col("cluster").alias("key"), F.lit(True).alias("head")).distinct()
    clusters = chosen.join(heads_taken, "key", "left").select("key", F.when(F.col("head"), F.col("key")).otherwise(F.col("cluster")).alias("cluster"))
    # Sets of like size share a block: a class spans a factor of 4/3. Large classes are dealt into several blocks.
    level = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(4 / 3))).cast("int")
    sized = clusters.join(sets.select("key", F.size("shingles").alias("size")), "key").withColumn("level", level)
    deals = sized.groupBy("cluster", "level").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("deals"))
    dealt = sized.join(deals, ["cluster", "level"])
    block = F.struct("cluster", "level", F.pmod(F.xxhash64("key"), F.col("deals")).cast("int").alias("deal"))
    homes = written(dealt.select("key", "size", "cluster", block.alias("block")), f"{folder}/homes")

    visits = written(_visits(met, homes), f"{folder}/visits")
    rooms = visits.groupBy("block").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("rooms"))
    members = homes.groupBy("block").agg(F.count(F.lit(1)).alias("members"))
    hosts = homes.join(members, "block").join(rooms, "block", "left").filter("members > 1 or rooms is not null")
    hosts = hosts.select("key", "block", F.explode(F.sequence(F.lit(0), F.coalesce("rooms", F.lit(1)) - 1)).alias("room"))
    guests = visits.join(rooms, "block").select("key", "block", F.pmod(F.xxhash64("key"), F.col("rooms")).cast("int").alias("room"))
    work = hosts.union(guests).select(F.xxhash64("block", "room").alias("unit"), "key").hint("merge").join(sets, "key")
    return written(work.groupBy("unit").applyInArrow(_compare, "a long, b long"), f"{folder}/links")


def _visits(met: DataFrame, homes: DataFrame) -> DataFrame:
    """(key, size, block): the blocks besides its own with which a set has to be compared.

    A set visits the other blocks of its cluster, and those of clusters that it meets. Sets in one list share the list's
    head, its smallest key, so meeting at heads misses none and needs far fewer rows than the lists. Of two clusters or
    blocks the smaller one's sets visit. Blocks whose sizes rule out a match are skipped.
    """
    blocks = homes.groupBy("cluster", F.col("block").alias("other")).agg(F.min("size").alias("least"), F.max("size").alias("most"))
    fits = (F.col("size") >= 0.75 * F.col("least")) & (F.col("most") >= 0.75 * F.col("size"))
    loads = homes.groupBy("cluster").agg(F.sum("size").alias("load"))
    listed = met.select("head", "key").join(homes.join(loads, "cluster").select("key", F.struct("load", "cluster").alias("home")), "key")
    there = listed.select("head", F.col("home").alias("away")).distinct()
    abroad = listed.join(there, "head").filter(F.col("home") < F.col("away")).select("key", F.col("away.cluster").alias("cluster")).distinct()
    abroad = abroad.join(homes.select("key", "size"), "key").join(blocks, "cluster").filter(fits)
    within = homes.join(blocks, "cluster").filter(fits & (F.col("block") < F.col("other")))
    columns = ["key", "size", F.col("other").alias("block")]
    return abroad.select(columns).union(within.select(columns))


def _compare(table: pa.Table) -> pa.Table:
    """Links between the sets of a unit: each class found gets a star around its smallest key."""
    lists, keys = table.column("shingles").combine_chunks(), table.column("key").to_numpy()
    flat, size = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64)
    found, shingle = np.unique(flat, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    having = np.repeat(np.arange(len(size)), size)[order]  # the index: sets by shingle
    begin = np.searchsorted(shingle[order], np.arange(len(found) + 1))
    sets = np.split(shingle, np.cumsum(size)[:-1])

    def overlaps(shingles: np.ndarray) -> np.ndarray:
        length = begin[shingles + 1] - begin[shingles]
        at = np.repeat(begin[shingles] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(having[at], minlength=len(size))

    star = np.arange(len(size))
    in_base = np.zeros(len(found), dtype=bool)
    base = counts = None
    for i in np.argsort(keys, kind="stable"):
        mine = sets[i]
        if base is not None:
            kept = in_base[mine]
            shared = int(kept.sum())
        if base is None or 2 * shared < max(len(base), len(mine)):  # unlike the last one counted in full
            if base is not None:
                in_base[base] = False
            base, counts = mine, overlaps(mine)
            in_base[mine] = True
            common = counts
        else:
            in_base[mine] = False
            lacking = base[in_base[base]]
            in_base[base] = True
            in_base[mine[~kept]] = False
            common = counts + overlaps(mine[~kept]) - overlaps(lacking)
        linked = np.flatnonzero(100 * common >= 75 * (size + size[i] - common))
        classes = np.unique(star[linked])
        if len(classes) > 1:
            star[np.isin(star, classes)] = classes[np.argmin(keys[classes])]
    others = np.flatnonzero(keys[star] != keys)
    return pa.table({"a": pa.array(keys[others]), "b": pa.array(keys[star[others]])})
