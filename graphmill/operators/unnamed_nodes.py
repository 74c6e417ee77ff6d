"""Comparison of graphs whose blank nodes have other names in each of them.

Blank nodes are told apart by what surrounds them. Every node gets a colour from its statements, and then again and again
from the colours of its neighbours, until no more nodes are told apart. Linked blank nodes form a group, and two groups
are equal if their nodes have the same colours. Only where linked nodes of one group share a colour, as in a ring, colours
don't say which of them are linked. Such nodes are numbered in every way that matters, and the smallest description counts.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmill.operators.components import connected_components
from graphmill.operators.graph import diff_graphs
from graphmill.operators.skew import hot_keys, salted_join
from graphmill.session import cut_lineage
from graphmill.terms import TRIPLE_COLUMNS

BLANK = "_:"
Node = str | int
_SALTS = 64


def _digest(c: Column) -> Column:
    """16 bytes: half of what the digest takes as text, in every table and shuffle that holds it."""
    return F.unhex(F.md5(c))


def digest_of_all(*columns: str) -> Column:
    """An aggregate that is equal for groups with the same rows, in any order. Its sums combine before a shuffle."""
    told_apart = [F.coalesce(F.col(c).cast("binary"), F.lit(b"\0")) for c in columns]  # a hash skips nulls
    halves = []
    for seed in (1, 2):
        value = F.xxhash64(F.lit(seed), *told_apart)
        halves += [F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(value, 32))]
    return _digest(F.concat_ws(",", *halves))


def describe_ties(colours: dict[Node, str | bytes], links: list[tuple[Node, str, Node]]) -> str:
    """A text that is the same for two sets of linked nodes if renaming the nodes of one gives the other.

    `colours` tells nodes apart as far as it is known, `links` are (from, property, to). A node of a tie is picked out and
    the rest told apart by it, until no tie is left; every node of the tie gets its turn, unless swapping it with an
    earlier one changes nothing.
    """
    around: dict[Node, list[tuple[str, str, Node]]] = {n: [] for n in colours}
    for a, p, b in links:
        around[a].append(("to", p, b))
        around[b].append(("from", p, a))

    def refined(ranks: dict[Node, int]) -> dict[Node, int]:
        while True:
            seen = {n: (r, tuple(sorted((role, p, ranks[o]) for role, p, o in around[n]))) for n, r in ranks.items()}
            order = {key: i for i, key in enumerate(sorted(set(seen.values())))}
            if len(order) == len(set(ranks.values())):
                return ranks
            ranks = {n: order[key] for n, key in seen.items()}

    def tie(ranks: dict[Node, int]) -> list[Node]:
        members: dict[int, list[Node]] = {}
        for n, r in ranks.items():
            members.setdefault(r, []).append(n)
        return next((members[r] for r in sorted(members) if len(members[r]) > 1), [])

    def picked(ranks: dict[Node, int], node: Node) -> dict[Node, int]:
        return refined({n: 2 * r + (n != node) for n, r in ranks.items()})

    def described(ranks: dict[Node, int]) -> str:
        place = {n: i for i, n in enumerate(sorted(ranks, key=ranks.__getitem__))}
        return repr(([colours[n] for n in place], sorted((place[a], p, place[b]) for a, p, b in links)))

    def any_description(ranks: dict[Node, int]) -> str:
        while tied := tie(ranks):
            ranks = picked(ranks, tied[0])
        return described(ranks)

    def smallest(ranks: dict[Node, int]) -> str:
        tied, tried, found = tie(ranks), set(), []
        for node in tied:
            with_it = picked(ranks, node)
            sample = any_description(with_it)
            if sample not in tried:
                tried.add(sample)
                found.append(smallest(with_it))
        return min(found) if tied else described(ranks)

    order = {c: i for i, c in enumerate(sorted(set(colours.values())))}
    return smallest(refined({n: order[c] for n, c in colours.items()}))


def _coloured(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, colour) of all linked nodes, told apart by their neighbours as far as that goes."""
    ways = [("to", "a", "b"), ("from", "b", "a")]
    around = [links.select(F.col(me).alias("node"), F.lit(role).alias("role"), "p", F.col(other).alias("other")) for role, me, other in ways]
    around = cut_lineage(around[0].union(around[1]))
    hubs = cut_lineage(hot_keys(around, "other"))
    colours = cut_lineage(nodes.select("node", "colour").join(around.select("node").distinct(), "node", "left_semi"))
    known = colours.select("colour").distinct().count()
    while True:
        near = colours.select(F.col("node").alias("other"), F.col("colour").alias("near"))
        seen = salted_join(around, near, ["other"], "inner", "other", hubs).groupBy("node").agg(digest_of_all("role", "p", "near").alias("seen"))
        colours = cut_lineage(colours.join(seen, "node").select("node", _digest(F.concat("colour", "seen")).alias("colour")))
        before, known = known, colours.select("colour").distinct().count()
        if known == before:
            return colours


def _ties(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(component, colour) for each set of linked nodes that share their colours with others of their component."""
    # Once per component and colour, so a component of very many equal nodes is counted before it is shuffled.
    often = nodes.groupBy("component", "colour").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("component", "colour")
    tied = cut_lineage(salted_join(nodes, often, ["component", "colour"], "left_semi", "component", hot_keys(nodes, "component")))
    ends = [tied.select(F.col("node").alias(e), F.col("colour").alias(f"{e}_colour"), *extra) for e, extra in (("a", ["component"]), ("b", []))]
    among = cut_lineage(links.join(ends[0], "a").join(ends[1], "b"))
    if among.isEmpty():
        return nodes.select("component", "colour").limit(0)
    parts = connected_components(among).select(F.col("node").alias("a"), F.col("component").alias("part"))

    def describe(rows: pd.DataFrame) -> pd.DataFrame:
        colours = dict(zip(rows["a"], rows["a_colour"])) | dict(zip(rows["b"], rows["b_colour"]))
        text = describe_ties(colours, list(zip(rows["a"], rows["p"], rows["b"])))
        return pd.DataFrame({"component": rows["component"][:1], "colour": [hashlib.md5(text.encode()).digest()]})

    return among.join(parts, "a").groupBy("part").applyInPandas(describe, "component long, colour binary")


def _surplus(groups: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of `groups` left when equal ones of both graphs are paired; which of several equal ones is open."""
    alike = [*keys, "signature"]
    side = [*alike, "change"]
    added = F.count(F.when(F.col("change") == "added", 1))
    counts = groups.groupBy(*alike).agg(added.alias("added"), (F.count(F.lit(1)) - added).alias("removed")).filter("added != removed")
    more = counts.select(
        *alike, F.when(F.col("added") > F.col("removed"), "added").otherwise("removed").alias("change"),
        F.abs(F.col("added") - F.col("removed")).alias("more"), (F.least("added", "removed") == 0).alias("all"),
    )
    unpaired = cut_lineage(salted_join(groups, more, side, "inner", "signature", hot_keys(groups, "signature")))
    # Groups are numbered in parts, so that very many equal ones don't meet in one task.
    dealt = unpaired.filter(~F.col("all")).withColumn("salt", F.pmod(F.xxhash64(F.lower(F.hex("node"))), F.lit(_SALTS)))
    sizes = dealt.groupBy(*side, "salt").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(*side).orderBy("salt")) - F.col("n")
    number = F.row_number().over(Window.partitionBy(*side, "salt").orderBy("node"))
    numbered = dealt.withColumn("number", number).join(sizes.withColumn("before", before), [*side, "salt"])
    some = numbered.filter(F.col("before") + F.col("number") <= F.col("more"))
    return unpaired.filter("all").select("node", "component").union(some.select("node", "component"))


def _linked_groups(nodes: DataFrame, links: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The groups of linked nodes (keys..., change, node, component, signature), and the component of each node.

    `node` is the smallest of a group. Nodes are numbered first: they are joined again and again, and numbers take a fraction of their names' space.
    """
    numbered = cut_lineage(nodes.withColumn("number", F.monotonically_increasing_id()))
    for end in ("a", "b"):
        number = numbered.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number"))
        links = salted_join(links, number, [end], "inner", end, hot_keys(links, end)).drop(end)
    links = cut_lineage(links.select(F.col("a_number").alias("a"), "p", F.col("b_number").alias("b")))
    coloured = _coloured(numbered.select(F.col("number").alias("node"), "colour"), links)
    found = cut_lineage(connected_components(links).join(coloured, "node"))
    ties = _ties(found, links).groupBy("component").agg(digest_of_all("colour").alias("ties"))
    named = cut_lineage(numbered.drop("colour").join(found.withColumnRenamed("node", "number"), "number"))
    groups = named.groupBy(*keys, "change", "component").agg(F.min("node").alias("node"), digest_of_all("colour").alias("nodes"))
    signature = F.concat("nodes", F.coalesce("ties", F.lit(b""))).alias("signature")
    return groups.join(ties, "component", "left").select(*keys, "change", "node", "component", signature), named.select("node", "component")


def diff_unnamed_graphs(a: DataFrame, b: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Triples only in `b` (change `added`) or only in `a` (`removed`), per key, whatever their blank nodes are called.

    Blank nodes are subjects that start with `_:` and objects of kind `bnode`. Those that triples link, with all triples that
    hold them, count as a whole: it is in both graphs if renaming its blank nodes gives the other's. Equal ones are paired
    one to one, and all triples of those left over are returned. A blank node reads `_:`, with its name in `s_name` or
    `o_name`. Repeated triples count once.
    """
    keys = keys or []
    sides = [df.select(*keys, F.lit(change).alias("change"), *TRIPLE_COLUMNS) for df, change in ((a, "removed"), (b, "added"))]
    names = {"s": F.when(F.col("s").startswith(BLANK), F.col("s")), "o": F.when(F.col("o_kind") == "bnode", F.col("o"))}
    triples = sides[0].union(sides[1]).withColumns({f"{end}_name": name for end, name in names.items()})
    named = triples.filter("s_name is null and o_name is null")
    plain = diff_graphs(named.filter("change = 'removed'"), named.filter("change = 'added'"), keys)
    plain = plain.withColumns({f"{end}_name": F.lit(None).cast("string") for end in names})

    def node(end: str) -> Column:
        return F.when(F.col(f"{end}_name").isNotNull(), _digest(F.to_json(F.struct(*keys, "change", F.col(f"{end}_name").alias("name")))))

    # A subject's triples lie together, so they take little space here and in the shuffles that follow.
    subject = [*keys, "change", "s"]
    blank = triples.filter("s_name is not null or o_name is not null").repartition(*subject).distinct().sortWithinPartitions(*subject, "p")
    blank = cut_lineage(blank.withColumns({end: F.when(F.col(f"{end}_name").isNotNull(), BLANK).otherwise(F.col(end)) for end in names}))
    shown = blank.columns
    blank = blank.withColumns({f"{end}_node": node(end) for end in names})
    itself = F.coalesce(F.col("s_node") == F.col("o_node"), F.lit(False)).cast("string").alias("itself")
    linked = F.coalesce(F.col("s_node") != F.col("o_node"), F.lit(False)).alias("linked")
    ends = F.explode(F.array(*[F.struct(F.lit(end).alias("role"), F.col(f"{end}_node").alias("node")) for end in names]))
    stated = blank.select(*keys, "change", *TRIPLE_COLUMNS, itself, linked, ends.alias("end")).filter("end.node is not null")
    said = digest_of_all("end.role", *TRIPLE_COLUMNS, "itself").alias("colour")
    nodes = cut_lineage(stated.groupBy(*keys, "change", F.col("end.node").alias("node")).agg(said, F.max("linked").alias("linked")))

    links = cut_lineage(blank.filter("s_node != o_node").select(F.col("s_node").alias("a"), "p", F.col("o_node").alias("b")))
    groups, component_of = _linked_groups(nodes.filter("linked").drop("linked"), links, keys)
    # A node without links is a group of its own, which its colour describes.
    alone = nodes.filter("not linked").select(*keys, "change", "node", F.lit(None).cast("long").alias("component"), F.col("colour").alias("signature"))
    surplus = _surplus(cut_lineage(alone.unionByName(groups)), keys)
    left = surplus.filter("component is null").select("node").union(component_of.join(surplus.select("component"), "component", "left_semi").select("node"))
    held = blank.select(*shown, F.coalesce("s_node", "o_node").alias("node"))
    changed = salted_join(held, left, ["node"], "left_semi", "node", hot_keys(held, "node"))
    return plain.unionByName(changed.select(plain.columns))
