"""Graph-wide operations: the dataset, unions, differences, counts and vocabulary gaps.

A triple's identity is the whole term tuple (s, p, o, o_kind, datatype, lang): an IRI and a literal
with the same text, or literals differing only in datatype or language, are different triples.
Duplicate removal shuffles on the whole triple (never on p alone, which is heavily skewed towards
rdf:type) and combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.terms import MISSING_NS, RDF_TYPE, TRIPLE_COLUMNS


def latest_releases(graph_triples: DataFrame) -> DataFrame:
    """The rows of each source's greatest release (a small per-source maximum, semi-joined)."""
    latest = graph_triples.groupBy("source").agg(F.max("release").alias("release"))
    return graph_triples.join(latest, ["source", "release"], "left_semi")


def dataset(graph_triples: DataFrame) -> DataFrame:
    """All sources' newest graphs as one set of triples; repeats count once."""
    return latest_releases(graph_triples).select(*TRIPLE_COLUMNS).distinct()


def union_graphs(graph_triples: DataFrame) -> DataFrame:
    """One row per distinct triple of the newest graphs, with the least source and the source count."""
    per_source = latest_releases(graph_triples).select(*TRIPLE_COLUMNS, "source").distinct()
    return per_source.groupBy(*TRIPLE_COLUMNS).agg(
        F.min("source").alias("source"), F.count(F.lit(1)).alias("sources")
    )


def diff_graphs(a: DataFrame, b: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Triples only in `b` (change `added`) or only in `a` (change `removed`), per key group.

    One aggregation over the union replaces two anti joins; repeated statements count once.
    """
    keys = keys or []
    both = a.select(*keys, *TRIPLE_COLUMNS, F.lit(1).alias("in_a"), F.lit(0).alias("in_b")).unionByName(
        b.select(*keys, *TRIPLE_COLUMNS, F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    )
    flags = both.groupBy(*keys, *TRIPLE_COLUMNS).agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    return flags.filter(F.col("in_a") != F.col("in_b")).select(
        *keys, F.when(F.col("in_b") == 1, "added").otherwise("removed").alias("change"), *TRIPLE_COLUMNS
    )


def diff_releases(graph_triples: DataFrame) -> DataFrame:
    """Per source, triples added and removed between release 1 and release 2."""
    rel = graph_triples.select("source", "release", *TRIPLE_COLUMNS)
    return diff_graphs(rel.filter(F.col("release") == 1), rel.filter(F.col("release") == 2), ["source"])


def count_triples(triples: DataFrame) -> DataFrame:
    """One row: the number of rows of a (distinct) triple set."""
    return triples.agg(F.count(F.lit(1)).alias("count"))


def triple_counts_by_source(graph_triples: DataFrame) -> DataFrame:
    """Per (source, release): statements, distinct triples, distinct subjects and distinct type triples.

    Counted in stages (per triple, then per subject, then per file) so no COUNT(DISTINCT) expands
    the rows and every stage combines map-side.
    """
    per_triple = graph_triples.groupBy("source", "release", *TRIPLE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_subject = per_triple.groupBy("source", "release", "s").agg(
        F.sum("n").alias("statements"),
        F.count(F.lit(1)).alias("triples"),
        F.sum(F.when(F.col("p") == RDF_TYPE, 1).otherwise(0)).alias("typed"),
    )
    return per_subject.groupBy("source", "release").agg(
        F.sum("statements").cast("long").alias("statements"),
        F.sum("triples").cast("long").alias("triples"),
        F.count(F.lit(1)).alias("subjects"),
        F.sum("typed").cast("long").alias("typed"),
    )


def gap_usage(triples: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., kind, iri, triples): placeholder classes (rdf:type objects) and properties in use."""
    placeholder_class = (F.col("p") == RDF_TYPE) & F.col("o").startswith(MISSING_NS) & (F.col("o_kind") == "iri")
    placeholder_prop = F.col("p").startswith(MISSING_NS)
    uses = triples.select(
        *keys,
        F.explode(
            F.array(
                F.when(placeholder_class, F.struct(F.lit("class").alias("kind"), F.col("o").alias("iri"))),
                F.when(placeholder_prop, F.struct(F.lit("property").alias("kind"), F.col("p").alias("iri"))),
            )
        ).alias("u"),
    ).filter(F.col("u").isNotNull())
    return uses.groupBy(*keys, "u.kind", "u.iri").agg(F.count(F.lit(1)).alias("triples"))


def vocabulary_gap_report(graph_triples: DataFrame) -> DataFrame:
    """Per source, placeholder classes and properties its newest graph uses, with triple counts."""
    newest = latest_releases(graph_triples).select("source", *TRIPLE_COLUMNS).distinct()
    return gap_usage(newest, ["source"])


def missing_classes(triples: DataFrame) -> DataFrame:
    """Distinct placeholder classes in use (objects of rdf:type)."""
    return (
        triples.filter((F.col("p") == RDF_TYPE) & F.col("o").startswith(MISSING_NS))
        .select(F.col("o").alias("missingClass"))
        .distinct()
    )


def missing_properties(triples: DataFrame) -> DataFrame:
    """Distinct (domainClass, missingProperty): placeholder properties with their subjects' classes.

    Both sides are reduced to distinct (s, x) pairs before the join on s, so a subject with many
    statements joins once per property and class.
    """
    props = triples.filter(F.col("p").startswith(MISSING_NS)).select("s", F.col("p").alias("missingProperty")).distinct()
    types = triples.filter(F.col("p") == RDF_TYPE).select("s", F.col("o").alias("domainClass")).distinct()
    return props.join(types, "s").select("domainClass", "missingProperty").distinct()


def dangling_links(triples: DataFrame) -> DataFrame:
    """IRIs that are linked to (not by rdf:type) but are the subject of no statement but rdf:type."""
    links = triples.filter((F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE))
    described = triples.filter(F.col("p") != RDF_TYPE).select(F.col("s").alias("target")).distinct()
    counts = links.groupBy(F.col("o").alias("target")).agg(F.count(F.lit(1)).alias("links"))
    return counts.join(described, "target", "left_anti")


def top_link_targets(triples: DataFrame, n: int = 20) -> DataFrame:
    """The `n` IRIs with most in-links (ties: smaller IRI first), with their distinct linking subjects.

    Counting combines map-side; only the n winners are ranked on the driver side of a top-k, and
    their subjects are counted through a broadcast of those n IRIs.
    """
    links = triples.filter((F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE))
    counts = links.groupBy(F.col("o").alias("target")).agg(F.count(F.lit(1)).alias("links"))
    top = counts.orderBy(F.col("links").desc(), F.col("target").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(_rank_window()).cast("int"))
    subjects = (
        links.select(F.col("o").alias("target"), "s")
        .join(F.broadcast(ranked.select("target")), "target", "left_semi")
        .distinct()
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("subjects"))
    )
    return ranked.join(subjects, "target", "left").select(
        "rank", "target", "links", F.coalesce("subjects", F.lit(0)).alias("subjects")
    )


def _rank_window():
    from pyspark.sql import Window

    # Ranks the `n` rows of a top-k result: a bounded, tiny input.
    return Window.orderBy(F.col("links").desc(), F.col("target").asc())


def conflicting_values(graph_triples: DataFrame, single_valued: DataFrame) -> DataFrame:
    """Subjects whose single-valued property gets different values from different contributors.

    `single_valued` lists (class_iri, p): properties that the catalog allows once for members of a
    class. Over each source's newest graph, one row per (s, p) of such a member with more than one
    distinct object term, where at least one source doesn't state all of them: values counts the
    distinct terms and sources the contributors stating any of them. Counting happens on distinct
    pairs, so a subject with many statements never gathers them in one place.
    """
    latest = latest_releases(graph_triples)
    typed = latest.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri")).select("s", F.col("o").alias("class_iri")).distinct()
    limited = typed.join(single_valued.select("class_iri", "p").distinct(), "class_iri").select("s", "p").distinct()
    stated = latest.join(limited, ["s", "p"], "left_semi").select("source", *TRIPLE_COLUMNS).distinct()
    pairs = stated.groupBy("s", "p").agg(F.count(F.lit(1)).alias("stated"))
    values = stated.select(*TRIPLE_COLUMNS).distinct().groupBy("s", "p").agg(F.count(F.lit(1)).alias("values"))
    sources = stated.select("s", "p", "source").distinct().groupBy("s", "p").agg(F.count(F.lit(1)).alias("sources"))
    differ = (F.col("values") > 1) & (F.col("sources") > 1) & (F.col("stated") < F.col("values") * F.col("sources"))
    return pairs.join(values, ["s", "p"]).join(sources, ["s", "p"]).filter(differ).select("s", "p", "values", "sources")


def class_property_coverage(triples: DataFrame) -> DataFrame:
    """Per (class, property): how many members of the class use the property, and what share.

    Members come from distinct (s, class) type pairs, usage from distinct (s, p) pairs; the two
    join on the subject, where each side holds a handful of rows per subject.
    """
    types = triples.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri")).select(
        "s", F.col("o").alias("class_iri")
    ).distinct()
    members = types.groupBy("class_iri").agg(F.count(F.lit(1)).alias("members"))
    used = triples.filter(F.col("p") != RDF_TYPE).select("s", "p").distinct()
    using = types.join(used, "s").groupBy("class_iri", "p").agg(F.count(F.lit(1)).alias("subjects"))
    return using.join(members, "class_iri").select(
        "class_iri", "p", "subjects", "members", (F.col("subjects") / F.col("members")).alias("coverage")
    )


def language_coverage(triples: DataFrame) -> DataFrame:
    """Per (class, property, language): members with a literal of the property in that language.

    Language tags compare case-insensitively (`NL` and `nl` are one tag), so they are lowercased.
    Members come from distinct (s, class) type pairs and tagged values from distinct
    (s, p, language) triples; both join on the subject, a handful of rows per subject, and the
    counts combine map-side before the shuffle on (class, property, language).
    """
    types = triples.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri")).select(
        "s", F.col("o").alias("class_iri")
    ).distinct()
    members = types.groupBy("class_iri").agg(F.count(F.lit(1)).alias("members"))
    tagged = (
        triples.filter(F.col("lang").isNotNull() & (F.col("lang") != ""))
        .select("s", "p", F.lower("lang").alias("lang"))
        .distinct()
    )
    having = types.join(tagged, "s").groupBy("class_iri", "p", "lang").agg(F.count(F.lit(1)).alias("subjects"))
    return having.join(members, "class_iri").select(
        "class_iri", "p", "lang", "subjects", "members", (F.col("subjects") / F.col("members")).alias("coverage")
    )


def isolated_subjects(triples: DataFrame) -> DataFrame:
    """Subjects that no statement links to another node, in either direction, with their classes.

    A link is a statement other than a type statement whose object is a node (IRI or blank
    node); a link from a node to itself connects it to nothing else and does not count. Such
    subjects are described but unreachable by any graph join. Both sides of the two anti joins
    hold one row per node, so no key repeats on the side that is hashed. One row per
    (subject, class); `class_iri` is null for an untyped subject, and `statements` counts the
    subject's statements.
    """
    links = triples.filter(
        (F.col("p") != RDF_TYPE) & F.col("o_kind").isin("iri", "bnode") & (F.col("o") != F.col("s"))
    )
    linked = links.select("s").unionByName(links.select(F.col("o").alias("s"))).distinct()
    statements = triples.groupBy("s").agg(F.count(F.lit(1)).alias("statements"))
    alone = statements.join(linked, "s", "left_anti")
    types = triples.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri")).select(
        "s", F.col("o").alias("class_iri")
    )
    return alone.join(types, "s", "left").select("s", "class_iri", "statements")
