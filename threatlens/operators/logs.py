"""Normalize JSON security logs with arbitrary schemas into live feed events.

The input has ``line``, ``source`` and ``received_at`` columns; an optional ``line_id`` is passed
through. Every step is a projection, so normalization needs no shuffle and also supports streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from threatlens.functions import json_values, log_fields
from threatlens.functions.json_values import JsonValue, KeyPath, ObjectReader
from threatlens.functions.values import literal_at_index, is_blank, to_double
from threatlens.operators.shaping import evaluate_once
from threatlens.schemas import FEED_FIELDS, LONG

ACCEPTED, BLANK, NON_OBJECT, MALFORMED = LINE_STATUSES = (
    "accepted",
    "blank",
    "non_object",
    "malformed",
)

# Defaults for fields missing from a log line. A sensor reports a detection, not an outcome.
UNKNOWN_PLACE = "Unknown"
UNKNOWN_EVENT_TYPE = "unknown"
DETECTED = "Detected"

# Fields searched for keywords. A key inside the alert object takes precedence over the top-level one.
SEARCH_FIELD_PATHS = {
    "searched_signature": [("alert", "signature"), "signature"],
    "searched_category": [("alert", "category"), "category"],
    "searched_event_type": [("alert", "event_type"), "event_type"],
    "searched_message": [("alert", "message"), "message"],
    "searched_alert": ["alert"],
}


@dataclass(frozen=True)
class LogKeys:
    """Candidate key paths for each field. The first key present is used, even if its value is null."""

    time: Sequence[KeyPath] = ("timestamp", "time")
    severity: Sequence[KeyPath] = ("severity", ("alert", "severity"), "level")
    byte_count: Sequence[KeyPath] = (("flow", "bytes_toserver"),)
    src_ip: Sequence[KeyPath] = ("src_ip", "source_ip")
    dst_ip: Sequence[KeyPath] = ("dest_ip", "dst_ip", "destination_ip")
    protocol: Sequence[KeyPath] = ("proto", "protocol")
    country: Sequence[KeyPath] = ("country",)
    industry: Sequence[KeyPath] = ("industry",)
    event_type: Sequence[KeyPath] = ("event_type",)

    def extended(self, **extra_paths: Sequence[KeyPath]) -> LogKeys:
        """Return a copy with fallback key paths appended to the given fields."""
        return replace(
            self,
            **{
                name: (*getattr(self, name), *paths)
                for name, paths in extra_paths.items()
            },
        )


STANDARD_KEYS = LogKeys()

# Adds support for host agents, which nest their fields, and network monitors, whose keys contain dots.
EXTENDED_KEYS = STANDARD_KEYS.extended(
    src_ip=[("data", "srcip"), "id.orig_h"],
    dst_ip=[("data", "dstip"), "id.resp_h"],
    protocol=[("data", "protocol")],
    severity=[("rule", "level")],
)


@dataclass(frozen=True)
class LogRules:
    """Site-specific configuration: field key paths, keyword-to-attack mappings and the default attack type.

    Nested values are searched as JSON text, or as separate keys and values when ``decoded`` is set.
    """

    keys: LogKeys = STANDARD_KEYS
    keywords: Sequence[tuple[str, str]] = log_fields.ATTACK_KEYWORDS
    default_attack: str = log_fields.DEFAULT_ATTACK_TYPE
    decoded: bool = False


STANDARD_RULES = LogRules()


def build_site_rules(rules: DataFrame, keys: LogKeys = STANDARD_KEYS) -> LogRules:
    """Build rules from a ``rule_id, keyword, attack_type`` table, with the semantics of :func:`classify_by_rules`."""
    keywords = [
        (rule.keyword, rule.attack_type) for rule in rules.orderBy("rule_id").collect()
    ]
    return LogRules(keys, keywords, decoded=True)


def get_line_id_columns(lines: DataFrame) -> list[str]:
    """Return ``["line_id"]`` if that column exists, otherwise an empty list."""
    return [name for name in lines.columns if name == "line_id"]


def parse_lines(
    lines: DataFrame, wanted: Mapping[str, Sequence[KeyPath]] | None = None
) -> DataFrame:
    """Add each line's ``status`` and, for each ``wanted`` field, a variant column from the first key path present.

    A line is accepted only if it consists of exactly one JSON object.
    """
    json_values.allow_duplicate_keys(lines.sparkSession)
    wanted = wanted or {}
    reader = ObjectReader(path for paths in wanted.values() for path in paths)
    line, parsed = col("line"), col("parsed")
    status = (
        when(reader.is_object(parsed), ACCEPTED)
        .when(is_blank(line), BLANK)
        .when(
            parsed.isNull()
            & json_values.is_single_json_value(json_values.parse_wrapped_json(line)),
            NON_OBJECT,
        )
        .otherwise(MALFORMED)
    )
    values = [
        reader.first_present(col("picked"), paths).alias(f"{name}_value")
        for name, paths in wanted.items()
    ]
    return (
        evaluate_once(lines, parsed=reader.parse(line))
        .withColumn("picked", reader.picked(parsed))
        .select(*lines.columns, status.alias("status"), *values)
    )


def is_rejected() -> Column:
    """Return a predicate for parsed lines that are malformed or contain non-object JSON."""
    return col("status").isin(NON_OBJECT, MALFORMED)


def parse_log_lines(lines: DataFrame, keys: LogKeys = STANDARD_KEYS) -> DataFrame:
    """Run :func:`parse_lines` for all fields the normalizer reads."""
    return parse_lines(lines, {**vars(keys), **SEARCH_FIELD_PATHS})


def parse_json_records(lines: DataFrame) -> DataFrame:
    """Keep lines that contain a JSON object and add the full object as the variant column ``record``."""
    json_values.allow_duplicate_keys(lines.sparkSession)
    line, wrapped = col("line"), col("sealed")
    parsed = evaluate_once(
        lines.filter(json_values.starts_like_json_object(line)),
        sealed=json_values.parse_wrapped_json(line),
    )
    objects = parsed.filter(json_values.is_single_json_value(wrapped))
    return objects.select(
        *lines.columns, json_values.unwrap_json(wrapped).alias("record")
    )


def _extract_accepted_text_values(parsed: DataFrame) -> DataFrame:
    """Cast accepted lines' variants to strings in a separate projection, so each cast runs once or is pruned."""
    names = [
        name.removesuffix("_value")
        for name, dtype in parsed.dtypes
        if dtype == "variant"
    ]
    text_columns = {
        f"{name}_text": col(f"{name}_value").cast("string") for name in names
    }
    return parsed.filter(col("status") == ACCEPTED).withColumns(text_columns)


def _value(name: str) -> JsonValue:
    return JsonValue(col(f"{name}_value"), col(f"{name}_text"))


def _search_text(decoded: bool) -> Column:
    return log_fields.build_search_text(map(_value, SEARCH_FIELD_PATHS), decoded)


def extract_fields(parsed: DataFrame, rules: LogRules = STANDARD_RULES) -> DataFrame:
    """Extract event fields from lines accepted by :func:`parse_log_lines`, before :func:`with_defaults` is applied."""
    keywords = [keyword for keyword, _ in rules.keywords]
    attack_types = [attack for _, attack in rules.keywords]
    searchable = evaluate_once(
        _extract_accepted_text_values(parsed),
        text=_search_text(rules.decoded) if keywords else lit(""),
    )
    extracted = evaluate_once(
        searchable.withColumn(
            "rule", log_fields.find_first_keyword_index(col("text"), keywords)
        ),
        ts=log_fields.normalize_timestamp(_value("time"), col("received_at")),
        level=log_fields.parse_json_severity(_value("severity")),
        byte_count=to_double(_value("byte_count").text),
    )
    return extracted.select(
        *get_line_id_columns(parsed),
        "source",
        "ts",
        "level",
        "byte_count",
        log_fields.lacks_time(_value("time")).alias("lacks_time"),
        literal_at_index(keywords, col("rule")).alias("keyword"),
        literal_at_index(attack_types, col("rule")).alias("named_attack"),
        *[
            log_fields.text_field(_value(name)).alias(name)
            for name in ("src_ip", "dst_ip", "protocol")
        ],
        *[
            log_fields.text_field(_value(name), UNKNOWN_PLACE).alias(name)
            for name in ("country", "industry")
        ],
        log_fields.text_field(_value("event_type"), UNKNOWN_EVENT_TYPE).alias(
            "raw_event_type"
        ),
    )


def with_defaults(
    fields: DataFrame, default_attack: str = log_fields.DEFAULT_ATTACK_TYPE
) -> DataFrame:
    """Add derived and default values so that all thirteen feed columns are present."""
    return fields.withColumns(
        {
            "attack_type": coalesce("named_attack", lit(default_attack)),
            "severity": log_fields.normalize_severity(col("level")),
            "data_gb": log_fields.bytes_to_gb(col("byte_count")),
            "outcome": lit(DETECTED),
            "duration_min": lit(0),
        }
    )


def to_feed_events(
    fields: DataFrame, default_attack: str = log_fields.DEFAULT_ATTACK_TYPE
) -> DataFrame:
    """Apply defaults and project the extracted fields onto the feed schema."""
    return with_defaults(fields, default_attack).select(
        *get_line_id_columns(fields), *FEED_FIELDS.names
    )


def normalize_parsed(parsed: DataFrame, rules: LogRules = STANDARD_RULES) -> DataFrame:
    """Return one feed event per line accepted by :func:`parse_log_lines`."""
    return to_feed_events(extract_fields(parsed, rules), rules.default_attack)


def normalize_logs(lines: DataFrame, rules: LogRules = STANDARD_RULES) -> DataFrame:
    """Return one feed event per line that contains a JSON object. Other lines are skipped."""
    return normalize_parsed(parse_log_lines(lines, rules.keys), rules)


def explain_attack_types(lines: DataFrame) -> DataFrame:
    """Return each line's attack type and the built-in keyword it matched (null if the default type was used)."""
    events = with_defaults(
        extract_fields(parse_log_lines(lines), LogRules(decoded=True))
    )
    return events.select(
        *get_line_id_columns(lines), "source", "keyword", "attack_type"
    )


def classify_by_rules(
    lines: DataFrame,
    rules: DataFrame,
    default_attack: str = log_fields.DEFAULT_ATTACK_TYPE,
) -> DataFrame:
    """Classify each line using a ``rule_id, keyword, attack_type`` table; the lowest matching id takes precedence.

    The rules are site configuration and are embedded in the plan as literals, so no join is needed
    and any number of rules takes a single pass. Nested values are decoded before matching.
    """
    sorted_rules = (
        rules.select("rule_id", "keyword", "attack_type")
        .orderBy("rule_id")
        .toArrow()
        .to_pydict()
    )
    searchable = evaluate_once(
        _extract_accepted_text_values(parse_lines(lines, SEARCH_FIELD_PATHS)),
        text=_search_text(decoded=True),
    )
    return searchable.withColumn(
        "rule",
        log_fields.find_first_keyword_index(col("text"), sorted_rules["keyword"]),
    ).select(
        *get_line_id_columns(lines),
        literal_at_index(sorted_rules["rule_id"], col("rule"), LONG).alias("rule_id"),
        coalesce(
            literal_at_index(sorted_rules["attack_type"], col("rule")),
            lit(default_attack),
        ).alias("attack_type"),
    )
