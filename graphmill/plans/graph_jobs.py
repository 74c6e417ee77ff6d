"""Jobs over the published graphs (`graph_triples`): each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators import graph as g
from graphmill.operators import patterns as pt
from graphmill.operators import views as v
from graphmill.operators.closure import concept_ancestors as closure_of_concepts
from graphmill.operators.linkage import match_entities
from graphmill.operators.profile import approx_distinct_values_per_property as profile_properties
from graphmill.operators.profile import approx_subjects_per_class as profile_classes
from graphmill.operators.subjects import graph_to_records as records_of_graphs
from graphmill.operators.tables import tables_to_triples
from graphmill.operators.validation import validate_graph as validate
from graphmill.plans.inputs import graph_dataset, graph_triples, shape_catalog
from graphmill.session import cut_lineage, read_table
from graphmill.terms import RDF_TYPE

ERF = "https://vocab.example.org/erfgoed#"
# The node whose in-links the pattern example lists.
EXAMPLE_NODE = "http://example.com/maker/m0000"


def union_graphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct triple of the newest graphs, with the least source having it and how many do."""
    return g.union_graphs(graph_triples(spark, base_dir))


def diff_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contributor, triples added and removed between its older and newer release."""
    return g.diff_releases(graph_triples(spark, base_dir)).select(
        "source", "change", "s", "p", "o", "o_kind", "datatype", "lang"
    )


def count_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of distinct triples of the whole dataset."""
    return g.count_triples(graph_dataset(spark, base_dir))


def triple_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements, distinct triples, subjects and type triples per published graph file."""
    return g.triple_counts_by_source(graph_triples(spark, base_dir))


def vocabulary_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contributor, placeholder classes and properties in its newest graph, with triple counts."""
    return g.vocabulary_gap_report(graph_triples(spark, base_dir)).select("source", "kind", "iri", "triples")


def missing_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder classes in use: sheets that no vocabulary defined."""
    return g.missing_classes(graph_dataset(spark, base_dir))


def missing_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder properties in use, with every class of the subjects that use them."""
    return g.missing_properties(graph_dataset(spark, base_dir))


def dangling_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link targets that are only pointed at and typed, never described."""
    return g.dangling_links(graph_dataset(spark, base_dir))


def top_link_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most linked nodes of the dataset."""
    return g.top_link_targets(graph_dataset(spark, base_dir), 20)


def match_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (subject, predicate) pointing at one example node, as a single triple pattern."""
    return pt.match_pattern(graph_dataset(spark, base_dir), s=pt.Var("s"), p=pt.Var("p"), o=EXAMPLE_NODE, o_kind="iri")


def join_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects paired with their year; objects without one drop out (a required join)."""
    ds = graph_dataset(spark, base_dir)
    objects = pt.match_pattern(ds, s=pt.Var("x"), p=RDF_TYPE, o=ERF + "Object", o_kind="iri")
    years = pt.pattern_terms(ds, "x", ERF + "dateringJaar", "jaar")
    return pt.join_required(objects, years, ["x"]).select("x", F.col("jaar").getField("o").alias("jaar"))


def join_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects with each of their materials; objects without a material stay once (OPTIONAL)."""
    ds = graph_dataset(spark, base_dir)
    objects = pt.match_pattern(ds, s=pt.Var("x"), p=RDF_TYPE, o=ERF + "Object", o_kind="iri")
    materials = pt.pattern_terms(ds, "x", ERF + "materiaal", "m")
    return pt.join_optional(objects, materials, ["x"]).select("x", F.col("m").getField("o").alias("m"))


def entity_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """All makers with their declared columns, one row per combination of values."""
    return v.entity_view(graph_dataset(spark, base_dir), shape_catalog(spark, base_dir), "Maker")


def concept_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """All concepts in one combined view with labels, definitions and broader and related links."""
    return v.concept_view(graph_dataset(spark, base_dir), shape_catalog(spark, base_dir))


def link_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pairs of objects and their rights statements, each end of its class."""
    return v.link_view(graph_dataset(spark, base_dir), shape_catalog(spark, base_dir), "Object", "rechten")


def self_link_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct one-hop links from makers to makers they know."""
    return v.link_view(graph_dataset(spark, base_dir), shape_catalog(spark, base_dir), "Maker", "kent")


def all_link_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every link view of the template at once, as (sheet, col, s, o)."""
    return v.all_link_pairs(graph_dataset(spark, base_dir), shape_catalog(spark, base_dir))


def view_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and entity-view row counts per template sheet, before running the views."""
    return v.view_row_counts(graph_dataset(spark, base_dir), shape_catalog(spark, base_dir))


def concept_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every concept's broader concepts at any distance, with the shortest depth."""
    return closure_of_concepts(graph_dataset(spark, base_dir))


def approx_subjects_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct subjects per class (exact for small classes)."""
    return profile_classes(graph_dataset(spark, base_dir))


def approx_distinct_values_per_property(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per property: triples, estimated distinct objects and the share of literals."""
    return profile_properties(graph_dataset(spark, base_dir))


def conflicting_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects for which contributors state different values of a property the template allows once."""
    catalog = shape_catalog(spark, base_dir)
    single = catalog.filter(F.col("max_count") == 1).select("class_iri", F.col("property").alias("p"))
    return g.conflicting_values(graph_triples(spark, base_dir), single)


def class_property_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and property of the dataset: members using the property and their share."""
    return g.class_property_coverage(graph_dataset(spark, base_dir))


def language_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class, property and language tag of the dataset: members with a value in that language."""
    return g.language_coverage(graph_dataset(spark, base_dir))


def isolated_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects of the dataset that link to no other node and that no other node links to."""
    return g.isolated_subjects(graph_dataset(spark, base_dir))


def validate_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """What breaks the template's rules once all contributors' newest graphs are one dataset."""
    return validate(cut_lineage(graph_dataset(spark, base_dir)), shape_catalog(spark, base_dir))


def graph_to_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contributor's newest published graph as records in the template's sheets and columns, to correct and resubmit."""
    return records_of_graphs(graph_triples(spark, base_dir), shape_catalog(spark, base_dir))


def tables_to_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customers, suppliers, parts and orders of a trade database, with their countries and regions, as one graph."""
    tables = {t: read_table(spark, base_dir, t) for t in ("region", "nation", "customer", "supplier", "part", "orders")}
    links = {"n_regionkey": "region", "c_nationkey": "nation", "s_nationkey": "nation", "o_custkey": "customer"}
    return tables_to_triples(tables, links)


def match_duplicate_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Makers, objects and other entities that contributors describe under different keys, grouped by what they mean."""
    return match_entities(graph_dataset(spark, base_dir))
