"""DuckDB SQL equivalents of :mod:`threatlens.queries.dashboard`, run against views named after the tables."""

from threatlens.queries.enrichment_sql import ENRICHED_INCIDENTS, LOSS
from threatlens.queries.feed_sql import LIVE_SUMMARY, PARSED_FEED_LINES
from threatlens.queries.uploads_sql import HISTORY_WITH_UPLOADS_AND_LATE_EVENTS

_HAS_DIMENSIONS = (
    "year IS NOT NULL AND attack_type IS NOT NULL AND target_industry IS NOT NULL"
)


def _join_saved_filters(incidents: str) -> str:
    return f"""(
SELECT f.filter_id, i.* FROM {incidents} i JOIN saved_filters f
  ON year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
 AND list_contains(coalesce(attack_types, [attack_type]), attack_type)
 AND list_contains(coalesce(industries, [target_industry]), target_industry)
WHERE {_HAS_DIMENSIONS})"""


def _rank(order_by: str) -> str:
    return (
        f"row_number() OVER (PARTITION BY filter_id ORDER BY {order_by})::INT AS rank"
    )


_FILTERED_INCIDENTS = _join_saved_filters("incidents")
_FILTERED_ENRICHED_INCIDENTS = _join_saved_filters(f"({ENRICHED_INCIDENTS})")
_TOTAL_LOSS = f"coalesce(sum({LOSS}), 0)"

_PANELS_SELECT = f"""
SELECT 'kpi' AS panel, 'incidents' AS label, NULL::INT AS year, count(*)::DOUBLE AS value FROM shown
UNION ALL SELECT 'kpi', 'loss_billions', NULL, {_TOTAL_LOSS} / 1000 FROM shown
UNION ALL SELECT 'kpi', 'users_billions', NULL, coalesce(sum(affected_users), 0) / 1e9 FROM shown
UNION ALL SELECT 'kpi', 'countries', NULL, count(DISTINCT country) FROM shown
UNION ALL SELECT 'kpi', 'live_events', NULL, count(*) FROM live_events
UNION ALL SELECT 'share', attack_type, NULL, 100 * count(*) / (SELECT count(*) FROM shown) FROM shown GROUP BY 2
UNION ALL SELECT 'loss_trend', attack_type, year, {_TOTAL_LOSS} FROM shown GROUP BY 2, 3
UNION ALL SELECT 'count_trend', attack_type, year, count(*) FROM shown GROUP BY 2, 3
UNION ALL SELECT 'avg_loss', attack_type, NULL, avg({LOSS}) FROM shown GROUP BY 2
UNION ALL SELECT 'severity', attack_type, NULL, avg(event_avg_severity) FROM shown
          WHERE event_avg_severity IS NOT NULL GROUP BY 2
UNION ALL SELECT 'data_gb', attack_type, NULL, avg(session_avg_data_gb) FROM shown
          WHERE session_avg_data_gb IS NOT NULL GROUP BY 2
UNION ALL SELECT 'industry', target_industry, NULL, count(*) FROM shown GROUP BY 2
UNION ALL (SELECT 'top_count', country, NULL, count(*) FROM shown WHERE country IS NOT NULL
           GROUP BY 2 ORDER BY count(*) DESC, country LIMIT 10)
UNION ALL (SELECT 'top_loss', country, NULL, {_TOTAL_LOSS} FROM shown WHERE country IS NOT NULL
           GROUP BY 2 ORDER BY round({_TOTAL_LOSS}, 6) DESC, country LIMIT 15)"""

DASHBOARD_PANELS = f"WITH shown AS (SELECT * FROM ({ENRICHED_INCIDENTS}) WHERE {_HAS_DIMENSIONS}) {_PANELS_SELECT}"

_FILTER_OPTION_PANELS = " UNION ALL ".join(
    f"""SELECT '{panel}_choices' AS panel, {name}::VARCHAR AS label, row_number() OVER (ORDER BY {name}) AS rank
        FROM published WHERE {name} IS NOT NULL GROUP BY {name}"""
    for panel, name in (
        ("year", "year"),
        ("type", "attack_type"),
        ("industry", "target_industry"),
    )
)

FULL_DASHBOARD = f"""
WITH published AS ({HISTORY_WITH_UPLOADS_AND_LATE_EVENTS}), shown AS (SELECT * FROM published WHERE {_HAS_DIMENSIONS}),
     live_events AS ({PARSED_FEED_LINES}), live AS ({LIVE_SUMMARY})
SELECT panel, label, year, NULL::BIGINT AS rank, value FROM ({_PANELS_SELECT})
UNION ALL BY NAME
SELECT 'detail' AS panel, origin AS label, year, record_id, country, attack_type, target_industry, financial_loss_m,
       affected_users, event_count, event_avg_severity, session_avg_data_gb,
       row_number() OVER (ORDER BY {LOSS} DESC NULLS LAST, origin, record_id) AS rank FROM shown
UNION ALL BY NAME ({_FILTER_OPTION_PANELS})
UNION ALL BY NAME
SELECT 'live' AS panel, unnest(['total_events', 'avg_severity', 'success_pct']) AS label,
       unnest([total_events, avg_severity, success_pct]) AS value FROM live
UNION ALL BY NAME SELECT 'live_top' AS panel, top_attack_type AS label FROM live
UNION ALL BY NAME
SELECT 'recent' AS panel, strftime(ts, '%H:%M:%S') AS label, severity AS value, attack_type, country,
       row_number() OVER (ORDER BY ts DESC NULLS LAST, attack_type, country, severity) AS rank
FROM live_events QUALIFY rank <= 15"""

DATASET_STATUS = f"""
SELECT true AS dataset_present, count(*) AS stored_rows, 21 AS stored_columns,
       count(DISTINCT {{'type': nullif(attack_type, ''), 'year': year}}) AS partitions,
       (SELECT count(*) FROM live_events) AS live_events
FROM incidents"""

CRITICAL_SERVICE_INCIDENTS = f"""
SELECT * FROM ({ENRICHED_INCIDENTS})
WHERE year BETWEEN 2018 AND 2023 AND attack_type IN ('DDoS', 'Phishing', 'Ransomware')
  AND target_industry IN ('Lending', 'Hospitals', 'Utilities')"""

FILTER_DOMAINS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}::VARCHAR AS value, row_number() OVER (ORDER BY {name})::INT AS rank
        FROM incidents WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("year", "attack_type", "target_industry")
)

INCIDENT_DETAIL = f"""
SELECT incident_id, row_number() OVER (ORDER BY {LOSS} DESC NULLS LAST, incident_id) AS rank, country, year,
       attack_type, target_industry, financial_loss_m, affected_users, event_count, event_avg_severity,
       session_avg_data_gb
FROM ({ENRICHED_INCIDENTS}) WHERE {_HAS_DIMENSIONS}"""

KPIS = f"""
SELECT filter_id, count(incident_id) AS incidents, {_TOTAL_LOSS} / 1000 AS loss_billions,
       coalesce(sum(affected_users), 0) / 1e9 AS users_billions, count(DISTINCT country) AS countries,
       (SELECT count(*) FROM live_events) AS live_events
FROM saved_filters LEFT JOIN {_FILTERED_INCIDENTS} USING (filter_id) GROUP BY filter_id"""

ATTACK_SHARE = f"""
SELECT filter_id, attack_type, count(*) AS incidents,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id) AS share_pct
FROM {_FILTERED_INCIDENTS} GROUP BY filter_id, attack_type"""

LOSS_BY_YEAR_ATTACK = f"""
SELECT filter_id, year, attack_type, {_TOTAL_LOSS} AS total_loss_m
FROM {_FILTERED_INCIDENTS} GROUP BY filter_id, year, attack_type"""

INCIDENTS_BY_YEAR_ATTACK = f"""
WITH selected AS {_FILTERED_INCIDENTS}
SELECT filter_id, year, attack_type, count(incident_id) AS incidents
FROM (SELECT DISTINCT filter_id, year FROM selected)
JOIN (SELECT DISTINCT filter_id, attack_type FROM selected) USING (filter_id)
LEFT JOIN selected USING (filter_id, year, attack_type)
GROUP BY filter_id, year, attack_type"""

AVG_LOSS_BY_ATTACK = f"""
SELECT filter_id, attack_type, avg({LOSS}) AS avg_loss_m, {_rank(f"avg({LOSS}) NULLS LAST, attack_type")}
FROM {_FILTERED_INCIDENTS} GROUP BY filter_id, attack_type"""

INCIDENTS_BY_INDUSTRY = f"""
SELECT filter_id, target_industry, count(*) AS incidents, {_rank("count(*) DESC, target_industry")}
FROM {_FILTERED_INCIDENTS} GROUP BY filter_id, target_industry"""

SEVERITY_BY_ATTACK = f"""
SELECT filter_id, attack_type, avg(event_avg_severity) AS avg_event_severity,
       {_rank("round(avg(event_avg_severity), 9) DESC, attack_type")}
FROM {_FILTERED_ENRICHED_INCIDENTS} WHERE event_avg_severity IS NOT NULL GROUP BY filter_id, attack_type"""

DATA_BY_ATTACK = f"""
SELECT filter_id, attack_type, session_avg_data_gb AS avg_data_gb, {_rank("session_avg_data_gb DESC, attack_type")}
FROM {_FILTERED_ENRICHED_INCIDENTS} WHERE session_avg_data_gb IS NOT NULL GROUP BY filter_id, attack_type, session_avg_data_gb"""

TOP_COUNTRIES_BY_INCIDENTS = f"""
SELECT filter_id, country, count(*) AS incidents, {_rank("count(*) DESC, country")}
FROM {_FILTERED_INCIDENTS} WHERE country IS NOT NULL GROUP BY filter_id, country QUALIFY rank <= 10"""

TOP_COUNTRIES_BY_LOSS = f"""
SELECT filter_id, country, {_TOTAL_LOSS} AS total_loss_m, {_rank(f"round({_TOTAL_LOSS}, 6) DESC, country")}
FROM {_FILTERED_INCIDENTS} WHERE country IS NOT NULL GROUP BY filter_id, country QUALIFY rank <= 15"""
