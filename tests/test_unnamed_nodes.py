"""Graphs with renamed blank nodes, against trying all renamings."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from graphmill.operators.unnamed_nodes import describe_ties, diff_unnamed_graphs
from graphmill.terms import TRIPLE_COLUMNS

SCHEMA = "source string, " + ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)


def _same(a, b):
    """Whether some renaming of nodes turns links `a` into `b`."""
    nodes, others = (sorted({n for x, _, y in g for n in (x, y)}) for g in (a, b))
    if len(nodes) != len(others) or len(a) != len(b):
        return False
    return any(
        {(m[x], p, m[y]) for x, p, y in a} == b for m in (dict(zip(nodes, order)) for order in itertools.permutations(others))
    )


def test_descriptions_match_all_renamings():
    rng = random.Random(5)
    ring = {(str(i), "p", str((i + 1) % 6)) for i in range(6)}
    two_way = ring | {(b, p, a) for a, p, b in ring}
    prism = {(str(a), "p", str(b)) for x, y in [(0, 1), (1, 2), (2, 0), (3, 4), (4, 5), (5, 3), (0, 3), (1, 4), (2, 5)] for a, b in [(x, y), (y, x)]}
    utility = {(str(a), "p", str(b)) for x in range(3) for y in range(3, 6) for a, b in [(x, y), (y, x)]}
    graphs = [ring, two_way, prism, utility]
    for _ in range(60):
        n = rng.randrange(2, 6)
        graphs.append({(str(i), "p", str(rng.randrange(n))) for i in range(n)} | {(str(rng.randrange(n)), rng.choice("pq"), "0")})
    for g in graphs[:]:
        nodes = sorted({n for a, _, b in g for n in (a, b)})
        names = dict(zip(nodes, rng.sample([f"n{i}" for i in range(50)], len(nodes))))
        graphs.append({(names[a], p, names[b]) for a, p, b in g})
    texts = [describe_ties({n: "" for a, _, b in g for n in (a, b)}, sorted(g)) for g in graphs]
    for (g, x), (h, y) in itertools.combinations(zip(graphs, texts), 2):
        assert (x == y) == _same(g, h)


def _literal(s, p, o):
    return (s, p, o, "literal", "xsd:string", None)


def _link(s, p, o):
    return (s, p, o, "bnode" if o.startswith("_:") else "iri", None, None)


def _ring(name, n, p="next"):
    return [_link(f"_:{name}{i}", p, f"_:{name}{(i + 1) % n}") for i in range(n)]


def _renamed(triples, rng):
    names = {}

    def new(x):
        return names.setdefault(x, f"_:x{rng.random()}") if x.startswith("_:") else x

    return [(new(t[0]), t[1], new(t[2]) if t[3] == "bnode" else t[2], *t[3:]) for t in rng.sample(triples, len(triples))]


# Made-up graph: rings, twins under one parent, equal groups, a node that links to itself, and plain statements.
GRAPH = [
    *_ring("a", 6), *_ring("b", 3), *_ring("c", 3), _link("_:hub", "has", "_:t1"), _link("_:hub", "has", "_:t2"),
    _literal("_:t1", "size", "3"), _literal("_:t2", "size", "3"), _link("_:self", "same", "_:self"), _link("http://x/1", "made", "_:m"),
    _literal("_:m", "name", "Ada"), _literal("_:n", "name", "Ada"), _literal("_:o", "name", "Ada"), _literal("http://x/1", "name", "_:no node"),
    *_ring("d", 4), _link("_:d0", "owner", "http://x/1"),
]


def _changes(spark, a, b):
    frames = [spark.createDataFrame([("s", *t) for t in g] or [], SCHEMA) for g in (a, b)]
    return diff_unnamed_graphs(*frames, ["source"]).collect()


def test_other_names_are_no_change(spark):
    assert _changes(spark, GRAPH + GRAPH[:4], _renamed(GRAPH, random.Random(1))) == []


def test_only_changed_groups_are_listed(spark):
    before = [*GRAPH, *_ring("e", 6, "to")]
    after = [t for t in GRAPH if t[0] != "_:o"]  # one of two equal groups less
    after = [*after, *_ring("e", 3, "to"), *_ring("f", 3, "to"), _literal("http://x/1", "name", "new")]
    after = [(*t[:2], "4", *t[3:]) if t[0] == "_:t2" else t for t in after]
    found = _changes(spark, before, _renamed(after, random.Random(2)))
    shape = Counter((r["change"], r["s"], r["p"], r["o"]) for r in found)
    assert shape == Counter({
        ("removed", "_:", "to", "_:"): 6, ("added", "_:", "to", "_:"): 6, ("removed", "_:", "name", "Ada"): 1,
        ("added", "http://x/1", "name", "new"): 1, ("removed", "_:", "has", "_:"): 2, ("added", "_:", "has", "_:"): 2,
        ("removed", "_:", "size", "3"): 2, ("added", "_:", "size", "3"): 1, ("added", "_:", "size", "4"): 1,
    })
    assert all((r["s"] == "_:") == (r["s_name"] is not None) for r in found)


def test_missing_graphs_are_empty(spark):
    assert len(_changes(spark, GRAPH, [])) == len(GRAPH) and _changes(spark, [], []) == []


def test_steps_take_less_space_than_the_graphs(spark, tmp_path):
    # Made-up graphs: nodes with 20 statements each, of which every fourth links to the next one.
    statements = spark.range(60_000).selectExpr("id div 20 as n", "id % 20 as k").selectExpr(
        "'a' as source", "concat('_:', sha2(string(n), 256)) as s", "concat('http://example.com/p', k) as p",
        "if(k = 0 and n % 4 = 0, concat('_:', sha2(string(n + 1), 256)), sha2(string(n * 20 + k), 256)) as o",
        "if(k = 0 and n % 4 = 0, 'bnode', 'literal') as o_kind", "string(null) as datatype", "string(null) as lang",
    )
    statements.write.parquet(str(tmp_path / "graph"))
    graph = spark.read.parquet(str(tmp_path / "graph"))
    spark.conf.set("spark.graphmill.outputDir", str(tmp_path / "out"))
    try:
        assert diff_unnamed_graphs(graph, graph.filter("s != o"), ["source"]).isEmpty()
    finally:
        spark.conf.unset("spark.graphmill.outputDir")
    used, given = (sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("out", "graph"))
    assert used < 2.5 * given, (used, given)  # both graphs are stored once, and little else
