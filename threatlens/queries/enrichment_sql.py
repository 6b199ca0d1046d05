"""DuckDB SQL equivalents of :mod:`threatlens.queries.enrichment`, run against views named after the tables."""

IS_KNOWN_ATTACK_TYPE = "attack_type IN ('DDoS', 'Malware', 'Man-in-the-Middle', 'Phishing', 'Ransomware', 'SQL Injection')"

_TIME_OF_DAY_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_UTC_TIME = rf"""
CASE WHEN regexp_full_match(ts, ' *\d{{4}}-\d\d-\d\d({_TIME_OF_DAY_PATTERN})? *') THEN try_cast(trim(ts) AS TIMESTAMP)
     WHEN regexp_full_match(ts, ' *\d{{4}}-\d\d-\d\d{_TIME_OF_DAY_PATTERN}(Z|[+-]\d\d(:?\d\d)?) *')
     THEN try_cast(trim(ts) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""


def nan_as_null(expr: str) -> str:
    """Build a SQL expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def select_valid_rows(table: str) -> str:
    """Build a query for rows with a known attack type and valid timestamp, adding ``event_time`` and ``year``."""
    return f"""
SELECT *, year(event_time)::INT AS year
FROM (SELECT *, {_UTC_TIME} AS event_time FROM {table} WHERE {IS_KNOWN_ATTACK_TYPE})
WHERE event_time IS NOT NULL"""


def clean_events(events: str) -> str:
    return f"""
SELECT event_id, event_time, year, source_ip, destination_ip, user_agent, attack_type, attack_severity,
       data_exfiltrated, threat_intel, response_action,
       list_position(['Low', 'Medium', 'High', 'Critical'], attack_severity) AS severity_score
FROM ({select_valid_rows(events)})"""


def event_profile(events: str) -> str:
    return f"""
SELECT attack_type, year, count(event_id) AS event_count, avg(severity_score) AS event_avg_severity,
       sum(data_exfiltrated::INT)::BIGINT AS event_exfiltrations, count(DISTINCT source_ip) AS event_unique_ips
FROM ({clean_events(events)}) GROUP BY attack_type, year"""


def session_profile(sessions: str) -> str:
    return f"""
SELECT attack_type, count(attacker_ip) AS session_count,
       avg({nan_as_null("data_compromised_gb")}) AS session_avg_data_gb,
       avg({nan_as_null("attack_duration_min")}) AS session_avg_duration_min,
       avg({nan_as_null("attack_severity")}) AS session_avg_severity,
       avg({nan_as_null("response_time_min")}) AS session_avg_response_min,
       count(DISTINCT mitigation_method) AS session_mitigations
FROM ({select_valid_rows(sessions)}) GROUP BY attack_type"""


def enriched(
    incidents: str = "incidents",
    events: str = "security_events",
    sessions: str = "attack_sessions",
) -> str:
    return f"""
SELECT i.* REPLACE (nullif(i.attack_type, '') AS attack_type),
       e.* EXCLUDE (attack_type, year), s.* EXCLUDE (attack_type)
FROM {incidents} i
LEFT JOIN ({event_profile(events)}) e ON e.attack_type = i.attack_type AND e.year = i.year
LEFT JOIN ({session_profile(sessions)}) s ON s.attack_type = i.attack_type"""


LOSS = nan_as_null("financial_loss_m")

CLEAN_SECURITY_EVENTS = clean_events("security_events")
CLEAN_ATTACK_SESSIONS = (
    f"SELECT * EXCLUDE (event_time) FROM ({select_valid_rows('attack_sessions')})"
)
EVENT_PROFILE = event_profile("security_events")
SESSION_PROFILE = session_profile("attack_sessions")
ENRICHED_INCIDENTS = enriched()

EXACT_UNIQUE_SOURCES = f"""
SELECT ['type_year', 'type', '', 'all'][1 + grouping(attack_type, year)] AS scope, attack_type, year,
       count(*) AS events, count(DISTINCT source_ip) AS unique_ips
FROM ({CLEAN_SECURITY_EVENTS}) GROUP BY ROLLUP (attack_type, year)"""

JOIN_COVERAGE = f"""
SELECT (SELECT count(*) FROM incidents) AS incident_rows, count(*) AS enriched_rows,
       count(event_count) AS event_matched, 100 * count(event_count) / nullif(count(*), 0) AS event_pct,
       count(session_count) AS session_matched, 100 * count(session_count) / nullif(count(*), 0) AS session_pct
FROM ({ENRICHED_INCIDENTS})"""

STAGE_COUNTS = f"""
SELECT 'incidents' AS input_table, 'loaded' AS stage, count(*) AS row_count FROM incidents
UNION ALL SELECT 'incidents', 'enriched', count(*) FROM ({ENRICHED_INCIDENTS})
UNION ALL SELECT 'security_events', 'loaded', count(*) FROM security_events
UNION ALL SELECT 'security_events', 'known_type', count(*) FROM security_events WHERE {IS_KNOWN_ATTACK_TYPE}
UNION ALL SELECT 'security_events', 'usable_time', count(*) FROM ({CLEAN_SECURITY_EVENTS})
UNION ALL SELECT 'security_events', 'profiled', count(*) FROM ({EVENT_PROFILE})
UNION ALL SELECT 'attack_sessions', 'loaded', count(*) FROM attack_sessions
UNION ALL SELECT 'attack_sessions', 'known_type', count(*) FROM attack_sessions WHERE {IS_KNOWN_ATTACK_TYPE}
UNION ALL SELECT 'attack_sessions', 'usable_time', count(*) FROM ({CLEAN_ATTACK_SESSIONS})
UNION ALL SELECT 'attack_sessions', 'profiled', count(*) FROM ({SESSION_PROFILE})"""

_IMPACT_AGGS = (
    f"avg({LOSS}) AS avg_loss_m, sum(affected_users)::BIGINT AS total_affected_users"
)
_CONTEXT_AGGS = "avg(event_avg_severity) AS avg_event_severity, avg(session_avg_data_gb) AS avg_data_gb"
_RANK_BY_LOSS = f"row_number() OVER (ORDER BY avg({LOSS}) DESC NULLS LAST, attack_type NULLS LAST)::INT AS rank"

IMPACT_BY_ATTACK = f"SELECT attack_type, {_IMPACT_AGGS}, {_RANK_BY_LOSS} FROM incidents GROUP BY attack_type"

YEARLY_TOTALS = f"SELECT year, sum({LOSS}) AS total_loss_m, count(*) AS incidents FROM incidents GROUP BY year"

SEVERITY_VS_DATA = f"SELECT attack_type, {_CONTEXT_AGGS} FROM ({ENRICHED_INCIDENTS}) GROUP BY attack_type"

ATTACK_OVERVIEW = f"""
SELECT attack_type, count(*) AS incidents, {_IMPACT_AGGS}, {_CONTEXT_AGGS}, {_RANK_BY_LOSS}
FROM ({ENRICHED_INCIDENTS}) GROUP BY attack_type"""

ENRICHED_PREVIEW = f"""
SELECT incident_id, country, year, attack_type, financial_loss_m, event_count, event_avg_severity, session_avg_data_gb
FROM ({ENRICHED_INCIDENTS}) ORDER BY incident_id LIMIT 5"""
