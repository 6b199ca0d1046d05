"""DuckDB SQL equivalents of :mod:`threatlens.queries.feed`, run against views named after the tables."""

from threatlens.queries.enrichment_sql import nan_as_null
from threatlens.queries.uploads_sql import CELLS, try_cast_text
from threatlens.schemas import FEED_FIELDS, TEXT

LIVE_IN_UTC = "(SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM live_events)"
SUCCESS_PCT = "100 * count(*) FILTER (outcome = 'Success') / nullif(count(*), 0)"

_TYPED_CELLS = ", ".join(
    f"{try_cast_text(f'cells[{index}]', field.dataType.simpleString())} AS {field.name}"
    for index, field in enumerate(FEED_FIELDS, start=1)
)
_EMPTY_STRINGS_AS_NULL = ", ".join(
    f"nullif({f.name}, '') AS {f.name}" for f in FEED_FIELDS if f.dataType == TEXT
)


def top_attack_type(events: str) -> str:
    return f"""(SELECT attack_type FROM {events} WHERE attack_type IS NOT NULL
                GROUP BY attack_type ORDER BY count(*) DESC, attack_type LIMIT 1)"""


PARSED_FEED_LINES = f"""
SELECT line_id, {_TYPED_CELLS} FROM (SELECT line_id, {CELLS} AS cells FROM feed_lines)
WHERE len(cells) IN (8, 13) AND cells[1] <> 'timestamp'"""

FEED_AS_WRITTEN = f"""
SELECT * EXCLUDE (live_id) REPLACE (date_trunc('second', ts) AS ts, {nan_as_null("data_gb")} AS data_gb, {_EMPTY_STRINGS_AS_NULL})
FROM {LIVE_IN_UTC}"""

LIVE_SUMMARY = f"""
SELECT count(*) AS total_events, {top_attack_type("live_events")} AS top_attack_type,
       avg(severity) AS avg_severity, {SUCCESS_PCT} AS success_pct
FROM live_events"""

RECENT_EVENTS = f"""
SELECT live_id, row_number() OVER (ORDER BY ts DESC NULLS LAST, live_id)::INT AS rank,
       strftime(ts, '%H:%M:%S') AS clock_time, * EXCLUDE (live_id)
FROM {LIVE_IN_UTC} QUALIFY rank <= 15"""

DEDUPLICATED_FEED = f"""
SELECT *, count(*) OVER same_event AS copies FROM {LIVE_IN_UTC}
WINDOW same_event AS (PARTITION BY {", ".join(FEED_FIELDS.names)})
QUALIFY live_id = min(live_id) OVER same_event"""

LIVE_VS_HISTORY = """
SELECT attack_type, coalesce(l.n, 0) AS live_events, coalesce(i.n, 0) AS incidents,
       100 * coalesce(l.n, 0) / sum(l.n) OVER () AS live_pct,
       100 * coalesce(i.n, 0) / sum(i.n) OVER () AS incident_pct,
       live_pct / nullif(incident_pct, 0) AS lift
FROM (SELECT attack_type, count(*) AS n FROM live_events WHERE attack_type IS NOT NULL GROUP BY 1) l
FULL JOIN (SELECT attack_type, count(*) AS n FROM incidents WHERE attack_type IS NOT NULL GROUP BY 1) i
USING (attack_type)"""

DAILY_METRICS = f"""
SELECT ts::DATE AS event_day, count(*) AS events, avg(severity) AS avg_severity,
       coalesce(sum({nan_as_null("data_gb")}), 0) AS total_data_gb, count(*) FILTER (outcome = 'Success') AS successes
FROM {LIVE_IN_UTC} GROUP BY 1"""
