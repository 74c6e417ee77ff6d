"""Operators that compare rows of a whole table, against brute force on small made-up tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphmill.llm import decontamination, exact_search, near_duplicates, repeated_passages, shuffle_shards
from graphmill.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: groups of edited copies, a passage and a line that many share, exact copies, and odd rows."""
    rng = random.Random(7)

    def make(n: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passage, line = make(50), make(8)
    texts: list[str | None] = [None, "", "  \n", "one", "One", "a b c", "A b c", "x " * 200, "x " * 30]
    for _ in range(12):
        base = make(rng.choice([30, 80, 200]))
        for _ in range(rng.randrange(1, 9)):
            copy = base.copy()
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(3000)}"
            texts.append(rng.choice([" ", "\n"]).join(copy))
    for _ in range(40):
        texts.append(" ".join([*make(40), *passage, *make(5), *line, *make(20)]))
    texts += [texts[-1]] * 10
    return spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").cache()


def test_repeated_passages_match_brute_force(corpus):
    docs = {r["doc_id"]: WORD.findall(r["text"] or "") for r in corpus.collect()}
    seen = Counter(tuple(w[i : i + 35]) for w in docs.values() for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(corpus).collect()}
    assert len(got) == len(docs) and sum(r["n_removed"] for r in got.values()) > 1000
    for key, words in docs.items():
        gone = set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        r = got[key]
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert {i for s in r["removed"] for i in range(s["first"], s["first"] + s["words"])} == gone


def _classes(rows):
    sets = {}
    for key, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("block", [400_000, 300])
def test_near_duplicates_match_brute_force(corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # 300 deals one class into several blocks
    want = _classes((r["doc_id"], r["text"]) for r in corpus.collect())
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.find_classes(corpus).collect()}
    assert got == want and len({c for _, c in got.values()}) < len(got) - 20


def test_near_duplicates_without_keys_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "A B C D E F")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates.find_classes(rows).collect()), key=repr)
    assert got == [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None)]
    assert near_duplicates.find_classes(rows.limit(0)).count() == 0
    assert repeated_passages.remove_repeated_passages(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_exact_search_adds_long_lists_up_at_once():
    """Terms that most vectors have take part in one product; rare ones are walked, and the sums are the same."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-100, 100, (300, 6))
    vectors[rng.random(300) < 0.1, 0] = 0
    vectors[rng.random(300) < 0.9, 4] = 0
    lists = exact_search.postings(np.full(300, 6), vectors.ravel())
    long, full = exact_search.written_out(lists, 300, np.float32)
    assert long.tolist() == [0, 1, 2, 3, 5]
    assert (exact_search.scores(list(vectors[:9]), lists, long, full) == vectors[:9] @ vectors.T).all()


def test_exact_search_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.0, rng.uniform(-1, 1)]) for _ in range(rng.choice([8, 8, 5]))]) for i in range(300)]
    rows += [(300 + i, v) for i, (_, v) in enumerate(rows[:20])]  # ties
    odd = [(900, None), (950, [1.0, None]), (901, [float("nan")]), (1000, [float("inf"), 1.0]), (1050, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = exact_search.whole_number_vectors(table, "vec_id", "embedding", 256)
    whole = {r["id"]: r["vector"] for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows} | {1050}
    got: dict = {}
    for r in exact_search.top_k(vectors, F.col("id") % 50 == 0, 5, block_rows=64).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for q in (i for i in whole if i % 50 == 0):
        scored = [(i, sum(a * b for a, b in zip(v, whole[q]))) for i, v in whole.items() if i != q]
        assert got[q] == sorted(scored, key=lambda x: (-x[1], x[0]))[:5]
    assert exact_search.top_k(vectors.limit(0), F.col("id") % 50 == 0, 5).count() == 0
    assert exact_search.top_k(vectors.filter("id = 50"), F.col("id") % 50 == 0, 5).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark, corpus):
    rows = corpus.union(corpus.limit(5)).withColumn("Shard", F.lit("old")).withColumn("extra", F.col("doc_id"))
    placed = shuffle_shards.shuffle_into_shards(rows, "doc_id", 7, bucket_bytes=8000)
    assert placed.columns == ["doc_id", "text", "extra", "shard", "slot"]
    got = placed.collect()
    assert sorted((r["doc_id"] for r in got)) == sorted(r["doc_id"] for r in rows.collect())
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffle_shards.shuffle_into_shards(rows.repartition(5), "doc_id", 7, bucket_bytes=8000).collect()
    assert sorted(got, key=repr) == sorted(again, key=repr)
    assert shuffle_shards.shuffle_into_shards(rows.limit(0), "doc_id", 7).count() == 0


def test_shards_are_written_in_order(spark, corpus, tmp_path):
    placed = shuffle_shards.shuffle_into_shards(corpus, "doc_id", 3, bucket_bytes=8000)
    back = shuffle_shards.write_shards(placed, str(tmp_path / "out"))
    assert sorted(p for p in os.listdir(tmp_path / "out") if p.startswith("shard=")) == ["shard=0", "shard=1", "shard=2"]
    assert sorted(back.select(placed.columns).collect(), key=repr) == sorted(placed.collect(), key=repr)
    for name in os.listdir(tmp_path / "out" / "shard=1"):
        if name.endswith(".parquet"):
            slots = [r["slot"] for r in spark.read.parquet(str(tmp_path / "out" / "shard=1" / name)).coalesce(1).collect()]
            assert slots == sorted(slots)
    assert shuffle_shards.write_shards(placed.limit(0), str(tmp_path / "none")).count() == 0


def test_shards_of_very_long_texts_are_as_even(spark):
    """Buckets are sized by bytes, here a few long texts each, and the order depends on rows and seed alone."""
    rows = spark.range(601).selectExpr("id", "repeat('x', if(id % 3 = 0, 20000, 10)) as text")
    placed = shuffle_shards.shuffle_into_shards(rows, "id", 4, bucket_bytes=60_000)
    order = [(r["shard"], r["slot"], r["id"]) for r in placed.orderBy("shard", "slot").collect()]
    assert [o[:2] for o in order] == [(s, i) for s, n in enumerate((151, 150, 150, 150)) for i in range(n)]
    ids = [o[2] for o in order]
    assert ids != sorted(ids) and sorted(ids) == list(range(601))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = shuffle_shards.shuffle_into_shards(rows, "id", 4, bucket_bytes=60_000)
        assert [r["id"] for r in again.orderBy("shard", "slot").collect()] == ids
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_leaks_with_other_numbers_and_names(spark):
    # A made-up benchmark question, copied, re-parameterised, and filled inconsistently.
    item = "a shop sells apples to Tom for 12 coins and then Tom gives 12 coins back to the shop before it closes today"
    docs = {
        1: f"Once more. {item}, they said.", 2: f"so {item}".replace("Tom", "Ann").replace("12", "95"),
        3: item.replace("12", "95", 1).replace("Tom", "Ann", 1), 4: "a shop sells apples to people who like them a lot and come back", 5: None, 6: "",
        7: item.upper().lower(),
    }
    benchmark = spark.createDataFrame([(0, item), (1, "too short"), (2, None), (3, "six plain words make one window")], "item_id long, text string")
    table = spark.createDataFrame([*docs.items(), (8, "yes: six plain words make one window!")], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["exact"] for r in decontamination.find_leaks(table, benchmark).collect()}
    assert got.get((1, 0)) is True and got.get((2, 0)) is False and got.get((8, 3)) is True
    assert not {(3, 0), (4, 0)} & set(got)
    assert decontamination.find_leaks(table.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


def _leaks(spark, items, docs):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["exact"] for r in decontamination.find_leaks(table, benchmark).collect()}


def test_leaks_with_names_that_open_sentences_and_values_of_several_parts(spark):
    # Made-up questions.
    items = [
        "Tom has 12 apples. Tom gives 5 away. How many has Tom?",
        "a train to Paris carries 900 people and then leaves Paris with 900 fewer people than before",
    ]
    docs = [
        items[0].replace("Tom", "Ann"), "Well. " + items[0].replace("Tom", "Ann").replace("12", "2.5"),
        items[1].replace("Paris", "New York").replace("900", "1,500"), items[1].replace("Paris", "New York", 1),
    ]
    assert _leaks(spark, items, docs) == {(0, 0): False, (1, 0): False, (2, 1): False}


def test_leaks_of_items_without_a_template_window(spark):
    # Made-up questions: few plain words, few words, and no spaces.
    items = ["Solve 12 x + 7 y = 31, 5 x - 2 y = 4", "What is pi?", "小明有十二个苹果，他给了小红五个，还剩几个？", "圆周率？"]
    docs = [f"Once more: {items[0]} and so on", "Solve 12 x + 7 y = 31, 5 x - 2 y = 5", f"Tell me. {items[1]} A number.",
            "they know what is pi and what is not", f"问题如下{items[2]}请回答", f"请回答。{items[3]}", "and nothing else"]
    assert _leaks(spark, items, docs) == {(0, 0): True, (2, 1): True, (4, 2): True, (5, 3): True}


def test_leaks_with_units_and_names_of_other_scripts(spark):
    # Made-up questions: short words that are units only behind a number, and Russian names.
    items = [
        (1, "A train travels 60 miles in an hour and then 30 miles in an hour. How far in 3 hours?"),
        (2, "У Ивана было 12 яблок, и он отдал Марии 5 яблок. Сколько яблок осталось у Ивана теперь?"),
    ]
    docs = [
        (1, "Homework. A train travels 70 miles in an hour and then 20 miles in an hour. How far in 4 hours? Thanks."),
        (2, "У Петра было 30 яблок, и он отдал Ольге 7 яблок. Сколько яблок осталось у Петра теперь?"),
        (3, "A train leaves in an hour and arrives in the evening, many miles from here, in the rain."),
        (4, "У нас было много яблок, и мы отдали их соседям. Сколько времени прошло с тех пор?"),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2)}


def test_search_with_repeated_and_missing_ids(spark):
    rows = [(50, [1, 2]), (50, [2, 1]), (1, [3, 0]), (1, [3, 0]), (2, [0, 3]), (None, [9, 9]), (3, [1, 1])]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    vectors = exact_search.whole_number_vectors(table, "vec_id", "embedding", 1)
    found = exact_search.top_k(vectors, F.col("id") % 50 == 0, 3, block_rows=2).collect()
    expected = []
    for i, (q, v) in enumerate(rows[:2]):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), c) for j, (c, w) in enumerate(rows) if c is not None and j != i)
        expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(scored[:3], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
