"""DuckDB SQL for the final outputs of the :mod:`threatlens.queries.streams` jobs that have no batch equivalent."""

from threatlens.queries.enrichment_sql import LOSS, SESSION_PROFILE
from threatlens.queries.feed_sql import (
    FEED_AS_WRITTEN,
    LIVE_IN_UTC,
    LIVE_SUMMARY,
    PARSED_FEED_LINES,
    SUCCESS_PCT,
    top_attack_type,
)
from threatlens.queries.logs_sql import NORMALIZED_LOGS
from threatlens.schemas import FEED_FIELDS

MONITORING_METRICS = f"""
WITH feed AS (SELECT NULL::BIGINT AS line_id, * FROM ({FEED_AS_WRITTEN}) UNION ALL {NORMALIZED_LOGS})
SELECT count(*) AS total_events, count(line_id) AS log_events, {top_attack_type("feed")} AS top_attack_type,
       avg(severity) AS avg_severity, {SUCCESS_PCT} AS success_pct, max(ts) AS latest_ts
FROM feed"""

HOURLY_METRICS = f"""
SELECT date_trunc('hour', ts) AS hour_start, attack_type, count(*) AS events, avg(severity) AS avg_severity,
       {SUCCESS_PCT} AS success_pct
FROM {LIVE_IN_UTC} WHERE ts IS NOT NULL GROUP BY 1, 2"""

ENRICHED_LIVE_EVENTS = f"""
SELECT live_id, ts, attack_type, severity, past_incidents, avg_loss_m, session_avg_data_gb, session_avg_response_min
FROM {LIVE_IN_UTC}
LEFT JOIN (SELECT attack_type, count(*) AS past_incidents, avg({LOSS}) AS avg_loss_m FROM incidents GROUP BY 1)
USING (attack_type)
LEFT JOIN ({SESSION_PROFILE}) USING (attack_type)"""

_FEED_ORDER = ", ".join(f"{name} NULLS LAST" for name in FEED_FIELDS.names[1:])

EXTERNAL_FEED_PANEL = f"""
WITH live_events AS (SELECT * EXCLUDE (line_id) FROM ({PARSED_FEED_LINES}))
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, {_FEED_ORDER})::INT AS rank,
       strftime(ts, '%H:%M:%S') AS clock_time, *
FROM live_events, ({LIVE_SUMMARY}) QUALIFY rank <= 15"""
