"""Reference SQL (DuckDB dialect) for workbook jobs that SQL can state directly from the cells."""

# name(x) of a raw name: keep ASCII letters, digits and spaces, camel-case at spaces, `n` before a digit.
_NAME = """
(CASE WHEN regexp_matches(array_to_string(list_transform(string_split(regexp_replace({x}, '[^A-Za-z0-9 ]', '', 'g'), ' '),
        lambda w, i: CASE WHEN i = 1 THEN w ELSE upper(substr(w, 1, 1)) || substr(w, 2) END), ''), '^[0-9]')
      THEN 'n' ELSE '' END
 || array_to_string(list_transform(string_split(regexp_replace({x}, '[^A-Za-z0-9 ]', '', 'g'), ' '),
        lambda w, i: CASE WHEN i = 1 THEN w ELSE upper(substr(w, 1, 1)) || substr(w, 2) END), ''))
"""

HEADER_NAME_MAP = f"""
WITH names AS (
  SELECT DISTINCT 'sheet' AS kind, sheet AS raw, source FROM workbook_cells
  UNION
  SELECT DISTINCT 'header' AS kind, header AS raw, source FROM workbook_cells WHERE header IS NOT NULL
)
SELECT kind, raw, {_NAME.format(x='raw')} AS name, starts_with(raw, '_') AS ignored, count(*) AS sources
FROM names GROUP BY kind, raw
"""

LATEST_WORKBOOK_VERSIONS = """
WITH v AS (
  SELECT source, file_modified, min(loaded_at) AS loaded_at, count(*) AS cells
  FROM workbook_cells GROUP BY source, file_modified
)
SELECT v.source, v.file_modified, v.loaded_at, v.cells,
       v.file_modified = (SELECT max(file_modified) FROM v w WHERE w.source = v.source) AS current,
       EXISTS (SELECT 1 FROM v w WHERE w.source = v.source AND w.file_modified > v.file_modified
               AND w.loaded_at <= v.loaded_at) AS late,
       (SELECT count(*) FROM v w WHERE w.source = v.source) AS versions
FROM v
"""

_WS = "'^[\\s\\x{00A0}\\x{FEFF}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{00A0}\\x{FEFF}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$'"

EXTRACT_PREFIXES = f"""
WITH newest AS (
  SELECT c.* FROM workbook_cells c
  JOIN (SELECT source, max(file_modified) AS fm FROM workbook_cells GROUP BY source) m
    ON c.source = m.source AND c.file_modified = m.fm
),
rows AS (
  SELECT source, row_no,
         nullif(regexp_replace(max(CASE WHEN header = 'prefix' THEN value END), {_WS}, '', 'g'), '') AS prefix,
         nullif(regexp_replace(max(CASE WHEN header = 'uri' THEN value END), {_WS}, '', 'g'), '') AS uri
  FROM newest WHERE sheet = '_prefixes' AND row_no >= 1 GROUP BY source, row_no
)
SELECT source, prefix, arg_max(uri, row_no) AS uri, max(row_no) AS row_no
FROM rows WHERE prefix IS NOT NULL AND uri IS NOT NULL GROUP BY source, prefix
"""
