"""Normalize plain-text syslog and firewall lines into live feed events.

A line may have a syslog header (RFC 3164 or RFC 5424), ``key=value`` fields, both or neither. Missing
fields get the same defaults as in JSON logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from threatlens.functions import log_fields
from threatlens.functions.json_values import TEXT_SEPARATOR
from threatlens.functions.times import feed_time, utc_day, truncate_to_second
from threatlens.functions.values import literal_at_index, empty_as_null, to_double
from threatlens.operators.logs import (
    MALFORMED,
    STANDARD_RULES,
    UNKNOWN_EVENT_TYPE,
    UNKNOWN_PLACE,
    LogRules,
    to_feed_events,
    parse_lines,
)
from threatlens.operators.shaping import evaluate_once
from threatlens.schemas import INT

PLAIN_TEXT = "plain_text"

# Case-insensitive firewall keys for each field. The leftmost key in the line that has a value is used.
FIELD_KEYS = {
    "src_ip": ("src", "srcip", "src_ip", "source_ip", "rhost"),
    "dst_ip": ("dst", "dstip", "dst_ip", "dest_ip", "destination_ip"),
    "protocol": ("proto", "protocol"),
    "byte_count": ("len", "length", "bytes", "sentbyte"),
    "level": ("severity", "level"),
    "country": ("country", "srccountry"),
    "industry": ("industry",),
    "action": ("action", "act"),
    "date": ("date",),
    "time": ("time",),
}

# Feed severities for the syslog levels emergency, alert, critical, error, warning, notice, info, debug.
SYSLOG_SEVERITIES = (10, 9, 8, 7, 5, 3, 2, 1)
MAX_SYSLOG_PRIORITY = 191

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_JSON_PREFIX_PATTERN = r'\A\s*+(?:\{|\[\s*+[{\["])'
_LINE_PREFIX_PATTERN = r"\A\s*+(?:<\d{1,3}>(?:1 )?)?"
_YEARLESS_TIMESTAMP_PATTERN = rf"(?:{'|'.join(MONTHS)})  ?\d\d? \d\d:\d\d:\d\d"
_FULL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_IP_ADDRESS_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}|[\da-fA-F:]{0,34}::[\da-fA-F:]*+|(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
# Matches a syslog header through the hostname, which is irrelevant to attack classification.
_SYSLOG_HEADER_PATTERN = rf"\A\s*+(?:<\d{{1,3}}>1 \S++ \S++ |(?:<\d{{1,3}}>)?(?:{_YEARLESS_TIMESTAMP_PATTERN}|{_FULL_TIMESTAMP_PATTERN}\S*+) [^\s:=]++ )"
# Match whole fields from left to right so that key=value text inside quoted values is skipped.
_KEY_VALUE_PATTERN = r'(?<![\w.-])[\w.-]++=(?:"(?:[^"\\]++|\\.)*+|[^\s,;|]*+)'
_EXTRACTION_PATTERNS = {
    "priority": r"\A\s*+<(\d{1,3})>",
    "full_time": rf"{_LINE_PREFIX_PATTERN}\[?({_FULL_TIMESTAMP_PATTERN})",
    "yearless_time": rf"{_LINE_PREFIX_PATTERN}({_YEARLESS_TIMESTAMP_PATTERN})",
    "program": rf"{_SYSLOG_HEADER_PATTERN}([\w./][\w./-]*+)(?!=)",
    "verdict": r"(?i)(?<![\w=./-])(pass|accept|allow|block|deny|drop|reject)(?![\w=./-])",
    "peer": rf"\bfrom ({_IP_ADDRESS_PATTERN})",
}


def _extract_field(fields: Column, keys: Sequence[str]) -> Column:
    """Extract the value of the first matching ``key=value`` or ``key="value"`` field, or an empty string if none."""
    value = regexp_extract(
        fields,
        rf'(?i){TEXT_SEPARATOR}(?:{"|".join(keys)})="?+([^{TEXT_SEPARATOR}]++)',
        1,
    )
    return replace(value, lit('\\"'), lit('"'))


def _parse_yearless_timestamp(timestamp_text: Column, received_at: Column) -> Column:
    """Parse ``Mmm d HH:mm:ss``, inferring the latest year that puts the date at most one day after ``received_at``."""
    parts = split(timestamp_text, " +")
    month = array_position(lit(list(MONTHS)), get(parts, 0))
    day = get(parts, 1).try_cast("int")
    max_date = date_add(utc_day(received_at), 1)
    year = F.year(max_date) - (
        month * 100 + day > F.month(max_date) * 100 + F.day(max_date)
    ).cast("int")
    return feed_time(
        format_string("%04d-%02d-%02d %s", year, month, day, get(parts, 2))
    )


def is_text() -> Column:
    """Return a predicate for parsed lines that are plain text: not blank, valid JSON or a truncated JSON record."""
    line = col("line")
    return (
        ~line.startswith("{")
        & ~line.rlike(_JSON_PREFIX_PATTERN)
        & (col("status") == MALFORMED)
    )


def normalize_text_logs(
    lines: DataFrame, rules: LogRules = STANDARD_RULES
) -> DataFrame:
    """Return one feed event per plain-text line. Other lines are skipped."""
    candidates = lines.filter(~col("line").startswith("{"))
    return normalize_text_lines(
        parse_lines(candidates).filter(is_text()).select(*lines.columns), rules
    )


def normalize_text_lines(
    lines: DataFrame, rules: LogRules = STANDARD_RULES
) -> DataFrame:
    """Return one feed event per line, assuming all lines are plain text.

    ``raw_event_type`` is the firewall action, falling back to the logging program. ``severity`` comes
    from a severity field, falling back to the syslog priority.
    """
    line = col("line")
    received_at = col("received_at")
    fields = concat_ws(
        TEXT_SEPARATOR, lit(""), regexp_extract_all(line, lit(_KEY_VALUE_PATTERN), 0)
    )
    with_fields = evaluate_once(lines, fields=fields)
    with_fields = with_fields.withColumns(
        {name: _extract_field(col("fields"), keys) for name, keys in FIELD_KEYS.items()}
    )
    extracted = evaluate_once(
        with_fields,
        **{
            name: regexp_extract(line, pattern, 1)
            for name, pattern in _EXTRACTION_PATTERNS.items()
        },
        text=lower(regexp_replace(line, _SYSLOG_HEADER_PATTERN, "")),
    ).withColumns(
        {
            name: empty_as_null(col(name))
            for name in [*FIELD_KEYS, *_EXTRACTION_PATTERNS]
        }
    )
    timestamp_text = coalesce("full_time", concat("date", lit(" "), "time"))
    ts = (
        when(timestamp_text.isNotNull(), log_fields.parse_log_time(timestamp_text))
        .when(
            col("yearless_time").isNotNull(),
            _parse_yearless_timestamp(col("yearless_time"), received_at),
        )
        .otherwise(truncate_to_second(received_at))
    )
    priority = col("priority").cast(INT)
    syslog_level = when(
        priority <= MAX_SYSLOG_PRIORITY, priority % len(SYSLOG_SEVERITIES)
    )
    syslog_severity = literal_at_index(SYSLOG_SEVERITIES, syslog_level, INT)
    normalized = evaluate_once(extracted, ts=ts).withColumns(
        {
            "named_attack": log_fields.infer_attack_type(
                col("text"), rules.keywords, rules.default_attack
            ),
            "level": coalesce(
                log_fields.parse_text_severity(col("level")), syslog_severity
            ),
            "byte_count": to_double(col("byte_count")),
            "src_ip": coalesce("src_ip", "peer"),
            "country": coalesce("country", lit(UNKNOWN_PLACE)),
            "industry": coalesce("industry", lit(UNKNOWN_PLACE)),
            "raw_event_type": coalesce(
                lower("action"), lower("verdict"), "program", lit(UNKNOWN_EVENT_TYPE)
            ),
        }
    )
    return to_feed_events(normalized)
