"""DuckDB SQL equivalents of :mod:`threatlens.queries.logs`, run against views named after the tables.

DuckDB's JSON parser accepts trailing commas and NaN, so lines are checked for both outside string literals.
It also returns the first value of a duplicate key, so objects are converted to maps that keep the last value.
"""

from threatlens.functions.log_fields import ATTACK_KEYWORDS
from threatlens.queries.uploads_sql import IS_BLANK, INTEGER_PATTERN, try_cast_text

_JSON_STRING_PATTERN = r'"([^"\\]|\\.)*"'
_STATUS = rf"""
CASE WHEN {IS_BLANK} THEN 'blank'
     WHEN NOT json_valid(line) OR regexp_matches(regexp_replace(line, '{_JSON_STRING_PATTERN}', '0', 'g'), '(?i),\s*[}}\]]|nan|inf')
     THEN 'malformed'
     WHEN json_type(line) = 'OBJECT' THEN 'accepted' ELSE 'non_object' END"""
_LINES = f"(SELECT *, {_STATUS} AS status FROM raw_logs)"


def _json_to_map(expr: str) -> str:
    keys = f"list_reverse(json_keys({expr}))"
    values = f"list_reverse(json_extract({expr}, '$.*'))"
    entries = f"list_transform(list_distinct({keys}), lambda k: (k, {values}[list_position({keys}, k)]))"
    return (
        f"CASE WHEN json_type({expr}) = 'OBJECT' THEN map_from_entries({entries}) END"
    )


_NESTED = ", ".join(
    f"{_json_to_map(f"top['{name}']")} AS in_{name}"
    for name in ("alert", "flow", "data", "rule")
)
_RECORDS = f"""(
SELECT *, {_NESTED} FROM (
    SELECT line_id, source, received_at, {_json_to_map("object")} AS top
    FROM (SELECT *, CASE WHEN status = 'accepted' THEN line END AS object FROM {_LINES}))
WHERE top IS NOT NULL)"""


def _first_present(*paths: str) -> str:
    """Build a SQL expression for the value of the first key present; ``parent/key`` denotes a nested key."""
    lookups = [
        f"in_{path.replace('/', "['")}']" if "/" in path else f"top['{path}']"
        for path in paths
    ]
    return f"coalesce({', '.join(lookups)})"


def _text(expr: str) -> str:
    return f"({expr} ->> '$')"


def _extract_field(expr: str, default: str = "NULL") -> str:
    return f"CASE WHEN {expr} IS NULL THEN {default} ELSE nullif({_text(expr)}, '') END"


def _parse_severity(expr: str) -> str:
    return f"""
CASE WHEN json_type({expr}) = 'BOOLEAN' THEN 1
     WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match({_text(expr)}, {INTEGER_PATTERN})
     THEN trunc({_text(expr)}::DOUBLE)
     ELSE MAP {{'critical': 8, 'high': 8, 'medium': 5, 'low': 2}}[lower({_text(expr)})] END"""


def _clamp_severity(level: str) -> str:
    return f"least(greatest(coalesce({level}, 5), 1), 10)::INT"


_SEARCH_FIELDS = [
    _first_present(f"alert/{key}", key)
    for key in ("signature", "category", "event_type", "message")
]
_SEARCH_TEXTS = rf"""list_transform(
    regexp_extract_all(concat_ws(',', {", ".join(_SEARCH_FIELDS)}, top['alert']), '{_JSON_STRING_PATTERN}|[^\[\]{{}},:"]+'),
    lambda token: lower(token ->> '$'))"""
_KEYWORDS = [keyword for keyword, _ in ATTACK_KEYWORDS]
_TIME = _first_present("timestamp", "time")
_SRC_KEYS = ("src_ip", "source_ip")
_DST_KEYS = ("dest_ip", "dst_ip", "destination_ip")
_SEVERITY_KEYS = ("severity", "alert/severity", "level")

_KEYWORD_CLASSIFICATION = f"""
list_filter({_KEYWORDS}, lambda word: list_bool_or(list_transform(texts, lambda t: contains(t, word))))[1] AS keyword,
coalesce(MAP {dict(ATTACK_KEYWORDS)}[keyword], 'Malware') AS attack_type"""
_DECODED = f"(SELECT *, {_SEARCH_TEXTS} AS texts FROM {_RECORDS})"

_FIELDS = f"""(
SELECT *, list_transform([{", ".join(_SEARCH_FIELDS)}, top['alert']], lambda held: lower(held ->> '$')) AS texts, {_KEYWORD_CLASSIFICATION},
       coalesce({_TIME}::VARCHAR, 'null') IN ('null', '""', '0', '0.0', 'false', '[]', '{{}}') AS lacks_time,
       CASE WHEN lacks_time THEN date_trunc('second', received_at AT TIME ZONE 'UTC')
            ELSE {try_cast_text(f"replace({_text(_TIME)}[1:19], 'T', ' ')", "timestamp")} END AS ts,
       {_parse_severity(_first_present(*_SEVERITY_KEYS))} AS level,
       {try_cast_text(_text(_first_present("flow/bytes_toserver")), "double")} AS byte_count,
       {_extract_field(_first_present(*_SRC_KEYS))} AS src_ip, {_extract_field(_first_present(*_DST_KEYS))} AS dst_ip
FROM {_RECORDS})"""

NORMALIZED_LOGS = f"""
SELECT line_id, ts, attack_type, {_clamp_severity("level")} AS severity,
       {_extract_field(_first_present("country"), "'Unknown'")} AS country, {_extract_field(_first_present("industry"), "'Unknown'")} AS industry,
       coalesce(printf('%.4f', byte_count / 1073741824)::DOUBLE, 0) AS data_gb,
       'Detected' AS outcome, 0 AS duration_min,
       src_ip, dst_ip, {_extract_field(_first_present("proto", "protocol"))} AS protocol, source,
       {_extract_field(_first_present("event_type"), "'unknown'")} AS raw_event_type
FROM {_FIELDS}"""

LINE_AUDIT = f"""
SELECT source, count(*) AS total_lines, count(*) FILTER (status = 'accepted') AS accepted_lines,
       count(*) FILTER (status = 'blank') AS blank_lines, count(*) FILTER (status = 'non_object') AS non_object_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines
FROM {_LINES} GROUP BY source"""

QUARANTINED_LINES = f"""
SELECT source, line_id, line, status AS reason FROM {_LINES} WHERE status IN ('non_object', 'malformed')"""

MATCHED_KEYWORDS = f"SELECT line_id, source, {_KEYWORD_CLASSIFICATION} FROM {_DECODED}"

SITE_RULE_CLASSIFICATIONS = f"""
SELECT line_id, min(rule_id) AS rule_id, coalesce(arg_min(matches.attack_type, rule_id), 'Malware') AS attack_type
FROM {_RECORDS} LEFT JOIN (
    SELECT line_id, rule_id, attack_type FROM (SELECT line_id, unnest(texts) AS text FROM {_DECODED})
    JOIN keyword_rules ON contains(text, lower(keyword))) matches USING (line_id)
GROUP BY line_id"""

EXTENDED_KEY_FIELDS = f"""
SELECT line_id, source, {_extract_field(_first_present(*_SRC_KEYS, "data/srcip", "id.orig_h"))} AS src_ip,
       {_extract_field(_first_present(*_DST_KEYS, "data/dstip", "id.resp_h"))} AS dst_ip,
       {_extract_field(_first_present("proto", "protocol", "data/protocol"))} AS protocol,
       {_clamp_severity(_parse_severity(_first_present(*_SEVERITY_KEYS, "rule/level")))} AS severity
FROM {_RECORDS}"""

FALLBACK_COUNTS = f"""
SELECT source, count(*) AS events, count(*) FILTER (lacks_time) AS missing_time,
       count(*) - count(ts) AS unreadable_time,
       count(*) - count(keyword) AS no_keyword, count(*) - count(level) AS default_severity,
       count(*) - count(byte_count) AS no_bytes, count(*) - count(src_ip) AS no_src_ip,
       count(*) - count(dst_ip) AS no_dst_ip
FROM {_FIELDS} GROUP BY source"""

KEY_INVENTORY = f"""
WITH top_keys AS (
    SELECT source, NULL::VARCHAR AS parent_key, unnest(map_keys(top)) AS key_name, unnest(map_values(top)) AS held
    FROM {_RECORDS}
), inner_keys AS (
    SELECT source, key_name, unnest(map_keys(inside)), unnest(map_values(inside))
    FROM (SELECT *, {_json_to_map("held")} AS inside FROM top_keys)
)
SELECT source, parent_key, key_name,
       CASE WHEN json_type(held) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(held) = 'VARCHAR' THEN 'string' ELSE lower(json_type(held)) END AS json_type,
       count(*) AS line_count
FROM (SELECT * FROM top_keys UNION ALL SELECT * FROM inner_keys) GROUP BY ALL"""

SOURCE_PROFILE = f"""
SELECT source, attack_type, count(*) AS events, avg(severity) AS avg_severity, sum(data_gb) AS total_data_gb,
       count(DISTINCT src_ip) AS unique_src_ips, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({NORMALIZED_LOGS}) GROUP BY source, attack_type"""
