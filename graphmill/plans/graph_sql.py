"""Reference SQL (DuckDB dialect) for the graph jobs, written straight from the base tables.

Each constant states what the job of the same name returns, over views named after the tables.
Tests run them in DuckDB and compare with the Spark jobs.
"""

_DATASET = """
WITH latest AS (
  SELECT g.* FROM graph_triples g
  JOIN (SELECT source, max(release) AS r FROM graph_triples GROUP BY source) m
    ON g.source = m.source AND g.release = m.r
),
ds AS (SELECT DISTINCT s, p, o, o_kind, datatype, lang FROM latest)
"""

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
ERF = "https://vocab.example.org/erfgoed#"
MISSING = "http://missing.example.com/"

UNION_GRAPHS = _DATASET + """
SELECT s, p, o, o_kind, datatype, lang, min(source) AS source, count(DISTINCT source) AS sources
FROM latest GROUP BY s, p, o, o_kind, datatype, lang
"""

DIFF_RELEASES = """
WITH a AS (SELECT DISTINCT source, s, p, o, o_kind, datatype, lang FROM graph_triples WHERE release = 1),
     b AS (SELECT DISTINCT source, s, p, o, o_kind, datatype, lang FROM graph_triples WHERE release = 2)
SELECT source, 'added' AS change, s, p, o, o_kind, datatype, lang FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT source, 'removed' AS change, s, p, o, o_kind, datatype, lang FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""

COUNT_TRIPLES = _DATASET + "SELECT count(*) AS count FROM ds"

TRIPLE_COUNTS_BY_SOURCE = f"""
SELECT source, release, count(*) AS statements,
       count(DISTINCT row(s, p, o, o_kind, datatype, lang)) AS triples,
       count(DISTINCT s) AS subjects,
       count(DISTINCT CASE WHEN p = '{RDF_TYPE}' THEN row(s, p, o, o_kind, datatype, lang) END) AS typed
FROM graph_triples GROUP BY source, release
"""

VOCABULARY_GAP_REPORT = f"""
WITH latest AS (
  SELECT DISTINCT g.source, s, p, o, o_kind, datatype, lang FROM graph_triples g
  JOIN (SELECT source, max(release) AS r FROM graph_triples GROUP BY source) m
    ON g.source = m.source AND g.release = m.r
)
SELECT source, 'class' AS kind, o AS iri, count(*) AS triples FROM latest
WHERE p = '{RDF_TYPE}' AND o_kind = 'iri' AND starts_with(o, '{MISSING}') GROUP BY source, o
UNION ALL
SELECT source, 'property' AS kind, p AS iri, count(*) AS triples FROM latest
WHERE starts_with(p, '{MISSING}') GROUP BY source, p
"""

MISSING_CLASSES = _DATASET + f"""
SELECT DISTINCT o AS missingClass FROM ds WHERE p = '{RDF_TYPE}' AND starts_with(o, '{MISSING}')
"""

MISSING_PROPERTIES = _DATASET + f"""
SELECT DISTINCT t.o AS domainClass, x.p AS missingProperty
FROM ds x JOIN ds t ON t.s = x.s AND t.p = '{RDF_TYPE}'
WHERE starts_with(x.p, '{MISSING}')
"""

DANGLING_LINKS = _DATASET + f"""
SELECT o AS target, count(*) AS links FROM ds
WHERE o_kind = 'iri' AND p <> '{RDF_TYPE}'
  AND o NOT IN (SELECT s FROM ds WHERE p <> '{RDF_TYPE}')
GROUP BY o
"""

TOP_LINK_TARGETS = _DATASET + f"""
, links AS (SELECT * FROM ds WHERE o_kind = 'iri' AND p <> '{RDF_TYPE}')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, o) AS INTEGER) AS rank, o AS target,
       count(*) AS links, count(DISTINCT s) AS subjects
FROM links GROUP BY o ORDER BY links DESC, target LIMIT 20
"""

MATCH_PATTERN = _DATASET + """
SELECT DISTINCT s, p FROM ds WHERE o = 'http://example.com/maker/m0000' AND o_kind = 'iri'
"""

JOIN_REQUIRED = _DATASET + f"""
SELECT x.s AS x, y.o AS jaar
FROM (SELECT DISTINCT s FROM ds WHERE p = '{RDF_TYPE}' AND o = '{ERF}Object' AND o_kind = 'iri') x
JOIN ds y ON y.s = x.s AND y.p = '{ERF}dateringJaar'
"""

JOIN_OPTIONAL = _DATASET + f"""
SELECT x.s AS x, y.o AS m
FROM (SELECT DISTINCT s FROM ds WHERE p = '{RDF_TYPE}' AND o = '{ERF}Object' AND o_kind = 'iri') x
LEFT JOIN ds y ON y.s = x.s AND y.p = '{ERF}materiaal'
"""

LINK_VIEW = _DATASET + f"""
SELECT DISTINCT e.s AS Object_url, e.o AS rechten_url
FROM ds e
JOIN ds a ON a.s = e.s AND a.p = '{RDF_TYPE}' AND a.o = '{ERF}Object'
JOIN ds b ON b.s = e.o AND b.p = '{RDF_TYPE}' AND b.o = '{ERF}Rechtenstatus'
WHERE e.p = '{ERF}rechten' AND e.o_kind = 'iri'
"""

SELF_LINK_VIEW = _DATASET + f"""
SELECT DISTINCT e.s AS Maker_url, e.o AS Maker2_url
FROM ds e
JOIN ds a ON a.s = e.s AND a.p = '{RDF_TYPE}' AND a.o = '{ERF}Maker'
JOIN ds b ON b.s = e.o AND b.p = '{RDF_TYPE}' AND b.o = '{ERF}Maker'
WHERE e.p = 'http://xmlns.com/foaf/0.1/knows' AND e.o_kind = 'iri'
"""

_MAKER_COLUMNS = [
    ("naam", "http://xmlns.com/foaf/0.1/name"),
    ("geboortejaar", ERF + "geboortejaar"),
    ("kent_url", "http://xmlns.com/foaf/0.1/knows"),
    ("website", ERF + "website"),
    ("atelierTijd", ERF + "atelierTijd"),
]

ENTITY_VIEW = _DATASET + (
    f"SELECT m.s AS Maker_url, {', '.join(f'c{k}.o AS {name}' for k, (name, _) in enumerate(_MAKER_COLUMNS))}\n"
    f"FROM (SELECT DISTINCT s FROM ds WHERE p = '{RDF_TYPE}' AND o = '{ERF}Maker' AND o_kind = 'iri') m\n"
    + "\n".join(f"LEFT JOIN ds c{k} ON c{k}.s = m.s AND c{k}.p = '{prop}'" for k, (_, prop) in enumerate(_MAKER_COLUMNS))
)

_SKOS = "http://www.w3.org/2004/02/skos/core#"
_CONCEPT_COLUMNS = [
    ("prefLabel", _SKOS + "prefLabel"),
    ("definition", _SKOS + "definition"),
    ("altLabel", _SKOS + "altLabel"),
    ("parentCode_url", _SKOS + "broader"),
    ("relatedCode_url", _SKOS + "related"),
]

CONCEPT_VIEW = _DATASET + (
    f"SELECT m.s AS SkosConcept_url, {', '.join(f'c{k}.o AS {name}' for k, (name, _) in enumerate(_CONCEPT_COLUMNS))}\n"
    f"FROM (SELECT DISTINCT s FROM ds WHERE p = '{RDF_TYPE}' AND o = '{_SKOS}Concept' AND o_kind = 'iri') m\n"
    + "\n".join(f"LEFT JOIN ds c{k} ON c{k}.s = m.s AND c{k}.p = '{prop}'" for k, (_, prop) in enumerate(_CONCEPT_COLUMNS))
)

# Classes and the properties their members may have once (max_count 1), as declared by the shape documents.
SINGLE_VALUED = [
    (ERF + "Object", ERF + "titel"),
    (ERF + "Object", ERF + "datering"),
    (ERF + "Object", ERF + "rechten"),
    (ERF + "Object", ERF + "duur"),
    (ERF + "Maker", ERF + "geboortejaar"),
    (ERF + "Tentoonstelling", ERF + "begin"),
]

CONFLICTING_VALUES = f"""
WITH latest AS (
  SELECT g.* FROM graph_triples g
  JOIN (SELECT source, max(release) AS r FROM graph_triples GROUP BY source) m
    ON g.source = m.source AND g.release = m.r
), limited AS (
  SELECT DISTINCT t.s, v.p FROM latest t
  JOIN (VALUES {', '.join(f"('{c}', '{p}')" for c, p in SINGLE_VALUED)}) v(c, p) ON t.o = v.c
  WHERE t.p = '{RDF_TYPE}' AND t.o_kind = 'iri'
)
SELECT g.s, g.p, count(DISTINCT row(o, o_kind, datatype, lang)) AS "values", count(DISTINCT source) AS sources
FROM latest g JOIN limited l ON g.s = l.s AND g.p = l.p GROUP BY g.s, g.p
HAVING count(DISTINCT row(o, o_kind, datatype, lang)) > 1 AND count(DISTINCT source) > 1
  AND count(DISTINCT row(source, o, o_kind, datatype, lang)) < count(DISTINCT row(o, o_kind, datatype, lang)) * count(DISTINCT source)
"""

CLASS_PROPERTY_COVERAGE = _DATASET + f"""
, types AS (SELECT DISTINCT s, o AS class_iri FROM ds WHERE p = '{RDF_TYPE}' AND o_kind = 'iri'),
  members AS (SELECT class_iri, count(*) AS members FROM types GROUP BY class_iri),
  used AS (SELECT DISTINCT s, p FROM ds WHERE p <> '{RDF_TYPE}')
SELECT t.class_iri, u.p, count(*) AS subjects, any_value(m.members) AS members,
       count(*) / any_value(m.members) AS coverage
FROM types t JOIN used u ON u.s = t.s JOIN members m ON m.class_iri = t.class_iri
GROUP BY t.class_iri, u.p
"""

LANGUAGE_COVERAGE = _DATASET + f"""
, types AS (SELECT DISTINCT s, o AS class_iri FROM ds WHERE p = '{RDF_TYPE}' AND o_kind = 'iri'),
  members AS (SELECT class_iri, count(*) AS members FROM types GROUP BY class_iri),
  tagged AS (SELECT DISTINCT s, p, lower(lang) AS lang FROM ds WHERE lang IS NOT NULL AND lang <> '')
SELECT t.class_iri, x.p, x.lang, count(*) AS subjects, any_value(m.members) AS members,
       count(*) / any_value(m.members) AS coverage
FROM types t JOIN tagged x ON x.s = t.s JOIN members m ON m.class_iri = t.class_iri
GROUP BY t.class_iri, x.p, x.lang
"""

ISOLATED_SUBJECTS = _DATASET + f"""
, links AS (SELECT s, o FROM ds WHERE p <> '{RDF_TYPE}' AND o_kind IN ('iri', 'bnode') AND o <> s),
  linked AS (SELECT s FROM links UNION SELECT o FROM links),
  counts AS (SELECT s, count(*) AS statements FROM ds GROUP BY s)
SELECT c.s, t.o AS class_iri, c.statements
FROM counts c
LEFT JOIN ds t ON t.s = c.s AND t.p = '{RDF_TYPE}' AND t.o_kind = 'iri'
WHERE c.s NOT IN (SELECT s FROM linked)
"""
