"""DuckDB SQL equivalents of :mod:`threatlens.queries.features`, run against views named after the tables."""

from threatlens.ml.tasks import OUTCOME_TASK, ATTACK_TYPE_ALL_FEATURES_TASK, Task
from threatlens.queries.uploads_sql import LOADED_SESSIONS
from threatlens.schemas import SESSION_CATEGORIES, SESSION_MEASURES

COMPLETE_SESSIONS = f"""
SELECT * FROM attack_sessions
WHERE attack_type IN ('DDoS', 'Malware', 'Phishing', 'Ransomware', 'SQL Injection') AND COLUMNS(*) IS NOT NULL
  AND NOT ({" OR ".join(f"isnan({name})" for name in SESSION_MEASURES)})"""

_BINARY_OUTCOME_SESSIONS = (
    f"SELECT * FROM ({COMPLETE_SESSIONS}) WHERE outcome IN ('Success', 'Failure')"
)


def _index_categories(sessions: str) -> str:
    return f"""
SELECT column_name, value, count(*) AS frequency,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT - 1 AS value_index
FROM (UNPIVOT ({sessions}) ON attack_type, {", ".join(SESSION_CATEGORIES)} INTO NAME column_name VALUE value)
GROUP BY column_name, value"""


def _select_feature_slots(table: str, key: str, task: Task) -> str:
    """Build a query for the unscaled value per ``key`` and feature slot. Requires a ``dictionaries`` table in scope."""
    numeric_queries = [
        f"SELECT {key}, [{index}, 0] AS slot, {name} AS raw FROM {table}"
        for index, name in enumerate(task.measures)
    ]
    one_hot_queries = [
        f"""SELECT {key}, [{index}, value_index], (value = {name})::DOUBLE FROM {table} JOIN dictionaries
            ON column_name = '{name}'
            AND value_index < (SELECT max(value_index) FROM dictionaries WHERE column_name = '{name}')"""
        for index, name in enumerate(task.categories, start=len(numeric_queries))
    ]
    return " UNION ALL ".join(numeric_queries + one_hot_queries)


CATEGORY_DICTIONARIES = _index_categories(COMPLETE_SESSIONS)

_DISTINCT_COUNTS = ", ".join(
    f"count(DISTINCT {name}) AS {name}" for name in SESSION_CATEGORIES
)

CATEGORY_CARDINALITY = f"""
SELECT column_name, distinct_values, greatest(distinct_values - 1, 1) AS indicator_width,
       (4 + sum(greatest(distinct_values - 1, 1)) OVER ())::BIGINT AS input_width
FROM (UNPIVOT (SELECT {_DISTINCT_COUNTS} FROM ({COMPLETE_SESSIONS}))
      ON COLUMNS(*) INTO NAME column_name VALUE distinct_values)"""

_VALUE_LISTS = ", ".join(
    f"list(value ORDER BY value_index) FILTER (column_name = '{name}') AS {name}_values"
    for name in SESSION_CATEGORIES
)
_INDICATORS = ", ".join(
    f"list_transform({name}_values[:-2], lambda value: (value = s.{name})::DOUBLE) AS {name}"
    for name in SESSION_CATEGORIES
)

ONE_HOT_SESSIONS = f"""
SELECT session_id, {_INDICATORS} FROM ({COMPLETE_SESSIONS}) s, (SELECT {_VALUE_LISTS} FROM ({CATEGORY_DICTIONARIES}))"""

OUTCOME_FEATURES = f"""
WITH sessions AS ({_BINARY_OUTCOME_SESSIONS}), dictionaries AS ({_index_categories(_BINARY_OUTCOME_SESSIONS)})
SELECT session_id, (outcome = 'Success')::INT AS label, list(raw ORDER BY slot) AS features
FROM ({_select_feature_slots("sessions", "session_id", OUTCOME_TASK)}) JOIN sessions USING (session_id) GROUP BY ALL"""

_FITTED_ENCODER_CTES = f"""
WITH sessions AS ({COMPLETE_SESSIONS}), dictionaries AS ({CATEGORY_DICTIONARIES}),
slots AS ({_select_feature_slots("sessions", "session_id", ATTACK_TYPE_ALL_FEATURES_TASK)}),
scaling AS (SELECT slot, avg(raw) AS mean, nullif(stddev_samp(raw), 0) AS deviation FROM slots GROUP BY slot)"""
_STANDARDIZED = "list(coalesce((raw - mean) / deviation, 0) ORDER BY slot)"

SCALED_FEATURES = f"""{_FITTED_ENCODER_CTES}
SELECT session_id, value_index AS label, {_STANDARDIZED} AS features
FROM slots JOIN scaling USING (slot) JOIN sessions USING (session_id)
JOIN dictionaries ON column_name = 'attack_type' AND value = attack_type
GROUP BY session_id, value_index"""

_IS_ENCODABLE = " AND ".join(
    [f"{name} IS NOT NULL" for name in SESSION_MEASURES]
    + [f"{name} IN (SELECT {name} FROM sessions)" for name in SESSION_CATEGORIES]
)

ENCODED_UPLOADS = f"""{_FITTED_ENCODER_CTES}, uploads AS (SELECT * FROM ({LOADED_SESSIONS}) WHERE {_IS_ENCODABLE})
SELECT line_id, {_STANDARDIZED} AS features
FROM ({_select_feature_slots("uploads", "line_id", ATTACK_TYPE_ALL_FEATURES_TASK)}) JOIN scaling USING (slot) GROUP BY line_id"""
