"""Views, closure and profiles against brute-force computations over small triple sets."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from graphmill.operators.closure import ancestors
from graphmill.operators.graph import dataset
from graphmill.operators.profile import approx_distinct_values_per_property, approx_subjects_per_class
from graphmill.plans.inputs import graph_triples, shape_catalog

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


@pytest.fixture(scope="module")
def small(spark, data_root):
    base = os.path.join(data_root, "odd")
    return dataset(graph_triples(spark, base)).cache(), shape_catalog(spark, base)


def brute_view(triples, cls, cols):
    by_sp = defaultdict(set)
    members = set()
    for s, p, o, k, dt, lang in triples:
        by_sp[(s, p)].add((o, k, dt, lang))
        if p == RDF_TYPE and o == cls and k == "iri":
            members.add(s)
    rows = []
    for s in members:
        sets = []
        for c in cols:
            vals = sorted(by_sp.get((s, c.property), set()), key=str)
            if not vals:
                if c.required:
                    sets = None
                    break
                vals = [None]
            sets.append(vals)
        if sets is None:
            continue
        for combo in itertools.product(*sets):
            rows.append((s, *[None if t is None else t[0] for t in combo]))
    return sorted(rows, key=str)


def test_ancestors_with_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "e"), ("f", "g"), ("a", "c")]
    df = spark.createDataFrame(edges, "child string, parent string")
    got = {(r["concept"], r["ancestor"]): r["depth"] for r in ancestors(df).collect()}
    graph = defaultdict(set)
    for c, p in edges:
        graph[c].add(p)
    want = {}
    for start in graph:
        seen = {}
        queue = deque((p, 1) for p in graph[start])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((p, d + 1) for p in graph.get(node, ()))
        want.update({(start, n): d for n, d in seen.items()})
    assert got == want


def test_profiles_are_close(spark):
    # Made-up classes: one large (5000 subjects), one small (7), with repeated statements.
    big = spark.range(5000).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("s"), F.lit("C1").alias("o"))
    small_ = spark.range(7).select(F.concat(F.lit("t"), F.col("id").cast("string")).alias("s"), F.lit("C2").alias("o"))
    typed = big.unionByName(small_).unionByName(small_).select(
        "s", F.lit(RDF_TYPE).alias("p"), "o", F.lit("iri").alias("o_kind"),
        F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("lang"),
    )
    est = {r["class_iri"]: r["subjects"] for r in approx_subjects_per_class(typed).collect()}
    assert est["C2"] == 7
    assert abs(est["C1"] - 5000) <= 250
    prof = {r["p"]: r for r in approx_distinct_values_per_property(typed).collect()}
    assert prof[RDF_TYPE]["values"] == 2 and prof[RDF_TYPE]["triples"] == 5014


def test_conflicting_values(spark):
    from graphmill.operators.graph import conflicting_values

    # Made-up statements: two sources disagree on a title, agree on a date, one source has two titles.
    rows = [
        ("a", 1, 0, "s1", "t", "Vaas", "literal", "x:str", None),
        ("b", 2, 0, "s1", "t", "Kom", "literal", "x:str", None),
        ("b", 1, 0, "s1", "t", "Oud", "literal", "x:str", None),
        ("a", 1, 1, "s1", "d", "1650", "literal", "x:int", None),
        ("b", 2, 1, "s1", "d", "1650", "literal", "x:int", None),
        ("a", 1, 2, "s2", "t", "Een", "literal", "x:str", None),
        ("a", 1, 3, "s2", "t", "Twee", "literal", "x:str", None),
        ("c", 1, 0, "s1", "n", "Other", "literal", "x:str", None),
        # Both sources state the same two titles, and a member of another class may have several.
        *[(src, 1, 9, "s3", "t", title, "literal", "x:str", None) for src in ("a", "c") for title in ("Een", "Twee")],
        ("a", 1, 10, "s4", "t", "Een", "literal", "x:str", None),
        ("c", 1, 10, "s4", "t", "Twee", "literal", "x:str", None),
        *[("c", 1, 20, s, RDF_TYPE, "K2" if s == "s4" else "K1", "iri", None, None) for s in ("s1", "s2", "s3", "s4")],
    ]
    gt = spark.createDataFrame(
        rows, "source string, release int, seq bigint, s string, p string, o string, o_kind string, datatype string, lang string"
    )
    single = spark.createDataFrame([("K1", "t"), ("K1", "d")], "class_iri string, p string")
    got = {tuple(r) for r in conflicting_values(gt, single).collect()}
    assert got == {("s1", "t", 2, 2)}


def brute_language_coverage(triples):
    classes = defaultdict(set)
    tagged = set()
    for s, p, o, k, dt, lang in triples:
        if p == RDF_TYPE and k == "iri":
            classes[o].add(s)
        if lang:
            tagged.add((s, p, lang.lower()))
    out = set()
    for cls, members in classes.items():
        counts = defaultdict(int)
        for s, p, lang in tagged:
            if s in members:
                counts[(p, lang)] += 1
        for (p, lang), n in counts.items():
            out.add((cls, p, lang, n, len(members), round(n / len(members), 9)))
    return out


def brute_isolated(triples):
    linked = set()
    statements = defaultdict(int)
    classes = defaultdict(set)
    for s, p, o, k, dt, lang in triples:
        statements[s] += 1
        if p == RDF_TYPE and k == "iri":
            classes[s].add(o)
        elif p != RDF_TYPE and k in ("iri", "bnode") and o != s:
            linked.update((s, o))
    out = set()
    for s, n in statements.items():
        if s not in linked:
            for cls in classes[s] or {None}:
                out.add((s, cls, n))
    return out


def test_language_coverage_and_isolated_subjects_match_brute_force(small):
    from graphmill.operators.graph import isolated_subjects, language_coverage

    triples, _ = small
    rows = [tuple(r) for r in triples.collect()]
    got = {
        (r["class_iri"], r["p"], r["lang"], r["subjects"], r["members"], round(r["coverage"], 9))
        for r in language_coverage(triples).collect()
    }
    assert got == brute_language_coverage(rows)
    assert {tuple(r) for r in isolated_subjects(triples).collect()} == brute_isolated(rows)


def test_isolated_subjects_odd_cases(spark):
    from graphmill.operators.graph import isolated_subjects, language_coverage

    # Made-up statements: a self loop, a blank-node link, two classes, an untyped subject, tags in two cases.
    rows = [
        ("a", RDF_TYPE, "C", "iri", None, None),
        ("a", RDF_TYPE, "D", "iri", None, None),
        ("a", "self", "a", "iri", None, None),
        ("a", "title", "Vaas", "literal", None, "NL"),
        ("b", RDF_TYPE, "C", "iri", None, None),
        ("b", "title", "Kom", "literal", None, "nl"),
        ("b", "part", "_:x", "bnode", None, None),
        ("_:x", "title", "Deel", "literal", None, "en"),
        ("c", "note", "untyped", "literal", None, ""),
    ]
    triples = spark.createDataFrame(rows, "s string, p string, o string, o_kind string, datatype string, lang string")
    assert {tuple(r) for r in isolated_subjects(triples).collect()} == {("a", "C", 4), ("a", "D", 4), ("c", None, 1)}
    got = {(r["class_iri"], r["p"], r["lang"], r["subjects"], r["members"]) for r in language_coverage(triples).collect()}
    assert got == {("C", "title", "nl", 2, 2), ("D", "title", "nl", 1, 1)}
