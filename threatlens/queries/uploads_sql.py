"""DuckDB SQL equivalents of :mod:`threatlens.queries.uploads`, run against views named after the tables."""

from threatlens.queries.enrichment_sql import ENRICHED_INCIDENTS, enriched
from threatlens.schemas import UPLOAD_FIELDS

_CSV_CELL_PATTERN = '("([^"]|"")*"|[^",]*)'
DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
INTEGER_PATTERN = r"' *[+-]?\d+ *'"
IS_BLANK = r"regexp_full_match(line, '[\s\x0B]*')"
FEED_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"

# Split a CSV line into unquoted cells; null if its quoting is malformed.
CELLS = f"""
CASE WHEN regexp_full_match(line, '{_CSV_CELL_PATTERN}(,{_CSV_CELL_PATTERN})*') THEN list_transform(
    regexp_extract_all(line || ',', '{_CSV_CELL_PATTERN},', 1),
    lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END) END"""


def try_cast_text(text_expr: str, type_name: str) -> str:
    """Build SQL that casts ``text_expr`` to the equivalent of a Spark type, or to null if empty or invalid."""
    numeric_expr = f"CASE WHEN regexp_full_match({text_expr}, {DECIMAL_PATTERN}) THEN trim({text_expr}) END"
    decimal_expr = f"try_cast({numeric_expr} AS DECIMAL(38, 19))"
    return {
        "string": f"nullif({text_expr}, '')",
        "double": f"CASE WHEN isfinite(try_cast({numeric_expr} AS DOUBLE)) THEN try_cast({text_expr} AS DOUBLE) END",
        "int": f"CASE WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS INT) END",
        "bigint": f"CASE WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS BIGINT) END",
        "boolean": f"CASE lower({text_expr}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        "timestamp": f"CASE WHEN regexp_full_match({text_expr}, {FEED_TIMESTAMP_PATTERN}) THEN try_cast({text_expr} AS TIMESTAMP) END",
    }[type_name]


_SPLIT_LINES = f"(SELECT *, {IS_BLANK} AS blank, {CELLS} AS cells FROM upload_lines)"
_HEADER_CELLS = f"""(
SELECT file_id, dataset, len(cells) AS width,
       generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS header_text
FROM {_SPLIT_LINES} WHERE line_no = 1)"""
_NAMED_CELLS = f"""(
SELECT *, coalesce(field_name, header_text) AS name
FROM {_HEADER_CELLS} LEFT JOIN header_aliases USING (header_text))"""


def _select_typed_records(dataset: str) -> str:
    schema = UPLOAD_FIELDS[dataset]
    position_exprs = ", ".join(
        f"min(column_no) FILTER (name = '{name}') AS {name}_at" for name in schema.names
    )
    cast_exprs = ", ".join(
        f"{try_cast_text(f'cells[{f.name}_at]', f.dataType.simpleString())} AS {f.name}"
        for f in schema
    )
    return f"""
SELECT line_id, file_id, {cast_exprs}
FROM {_SPLIT_LINES} JOIN (SELECT file_id, dataset, width, {position_exprs} FROM {_NAMED_CELLS} GROUP BY ALL) USING (file_id, dataset)
WHERE dataset = '{dataset}' AND line_no > 1 AND NOT blank AND len(cells) = width"""


LOADED_INCIDENTS = _select_typed_records("incidents")
LOADED_EVENTS = _select_typed_records("events")
LOADED_SESSIONS = _select_typed_records("sessions")

FILE_SCHEMAS = f"""
SELECT file_id, column_no, header_text, count(cell) AS filled_cells,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, {INTEGER_PATTERN})) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {DECIMAL_PATTERN})) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type
FROM (SELECT h.*, nullif(l.cells[column_no], '') AS cell FROM {_HEADER_CELLS} h
      LEFT JOIN (SELECT * FROM {_SPLIT_LINES} WHERE line_no > 1 AND NOT blank) l
      ON l.file_id = h.file_id AND len(l.cells) = width)
GROUP BY file_id, column_no, header_text"""

_EXPECTED_COLUMNS = ", ".join(
    f"('{dataset}', {sorted(schema.names)})"
    for dataset, schema in UPLOAD_FIELDS.items()
)

UPLOAD_VALIDATION_RESULTS = f"""
WITH headers AS (
    SELECT *, NOT list_contains(expected, name)
              OR column_no > min(column_no) OVER (PARTITION BY file_id, name) AS ignored
    FROM {_NAMED_CELLS} JOIN (VALUES {_EXPECTED_COLUMNS}) datasets(dataset, expected) USING (dataset)
), files AS (
    SELECT file_id, dataset, width, expected, list(name) AS names,
           coalesce(list(header_text ORDER BY column_no) FILTER (ignored), []) AS ignored_headers
    FROM headers GROUP BY ALL
), counted AS (
    SELECT file_id, files.dataset,
           list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
           ignored_headers, count(line_id) AS data_lines, count(line_id) FILTER (blank) AS blank_lines,
           count(line_id) FILTER (NOT blank AND len(cells) IS DISTINCT FROM width) AS rejected_lines,
           count(line_id) FILTER (NOT blank AND len(cells) = width) AS accepted_lines
    FROM files LEFT JOIN (SELECT * FROM {_SPLIT_LINES} WHERE line_no > 1) USING (file_id)
    GROUP BY file_id, files.dataset, expected, names, ignored_headers
)
SELECT *, len(missing_columns) = 0 AND rejected_lines = 0 AS valid FROM counted"""

_UPLOADED_INCIDENTS = f"(SELECT * EXCLUDE (file_id) FROM ({LOADED_INCIDENTS}))"

ENRICHED_UPLOADS = enriched(
    _UPLOADED_INCIDENTS, f"({LOADED_EVENTS})", f"({LOADED_SESSIONS})"
)

HISTORY_WITH_UPLOADS = f"""
SELECT 'history' AS origin, incident_id AS record_id, * EXCLUDE (incident_id) FROM ({ENRICHED_INCIDENTS})
UNION ALL SELECT 'upload', * FROM ({enriched(_UPLOADED_INCIDENTS)})"""

_ALL_EVENTS = f"(SELECT * FROM security_events UNION ALL SELECT * EXCLUDE (line_id, file_id) FROM ({LOADED_EVENTS}))"

ENRICHED_WITH_LATE_EVENTS = enriched(events=_ALL_EVENTS)

HISTORY_WITH_UPLOADS_AND_LATE_EVENTS = f"""
SELECT 'history' AS origin, incident_id AS record_id, * EXCLUDE (incident_id) FROM ({ENRICHED_WITH_LATE_EVENTS})
UNION ALL SELECT 'upload', * FROM ({enriched(_UPLOADED_INCIDENTS, events=_ALL_EVENTS)})"""
