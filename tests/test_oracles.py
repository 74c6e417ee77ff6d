"""Jobs compared with reference SQL evaluated by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from graphmill.plans import graph_jobs, graph_sql, workbook_jobs, workbook_sql
from tests.helpers import duck_rows, spark_rows

CASES = [
    (graph_jobs.union_graphs, graph_sql.UNION_GRAPHS),
    (graph_jobs.diff_releases, graph_sql.DIFF_RELEASES),
    (graph_jobs.count_triples, graph_sql.COUNT_TRIPLES),
    (graph_jobs.triple_counts_by_source, graph_sql.TRIPLE_COUNTS_BY_SOURCE),
    (graph_jobs.vocabulary_gap_report, graph_sql.VOCABULARY_GAP_REPORT),
    (graph_jobs.missing_classes, graph_sql.MISSING_CLASSES),
    (graph_jobs.missing_properties, graph_sql.MISSING_PROPERTIES),
    (graph_jobs.dangling_links, graph_sql.DANGLING_LINKS),
    (graph_jobs.top_link_targets, graph_sql.TOP_LINK_TARGETS),
    (graph_jobs.match_pattern, graph_sql.MATCH_PATTERN),
    (graph_jobs.join_required, graph_sql.JOIN_REQUIRED),
    (graph_jobs.join_optional, graph_sql.JOIN_OPTIONAL),
    (graph_jobs.link_view, graph_sql.LINK_VIEW),
    (graph_jobs.self_link_view, graph_sql.SELF_LINK_VIEW),
    (graph_jobs.entity_view, graph_sql.ENTITY_VIEW),
    (graph_jobs.concept_view, graph_sql.CONCEPT_VIEW),
    (graph_jobs.conflicting_values, graph_sql.CONFLICTING_VALUES),
    (graph_jobs.class_property_coverage, graph_sql.CLASS_PROPERTY_COVERAGE),
    (graph_jobs.language_coverage, graph_sql.LANGUAGE_COVERAGE),
    (graph_jobs.isolated_subjects, graph_sql.ISOLATED_SUBJECTS),
    (workbook_jobs.header_name_map, workbook_sql.HEADER_NAME_MAP),
    (workbook_jobs.latest_workbook_versions, workbook_sql.LATEST_WORKBOOK_VERSIONS),
    (workbook_jobs.extract_prefixes, workbook_sql.EXTRACT_PREFIXES),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    base = os.path.join(data_root, scale)
    df = job(spark, base)
    assert spark_rows(df) == duck_rows(base, sql, df.columns)
