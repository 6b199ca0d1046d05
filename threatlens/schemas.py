"""Schemas and categorical values shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TIME = TimestampType()
DATE = DateType()

# Attack types supported by enrichment, and the subset used as classes in the model comparison.
KNOWN_ATTACK_TYPES = (
    "DDoS",
    "Malware",
    "Man-in-the-Middle",
    "Phishing",
    "Ransomware",
    "SQL Injection",
)
MODELLED_ATTACK_TYPES = ("DDoS", "Malware", "Phishing", "Ransomware", "SQL Injection")

# Attack outcomes, from the attacker's perspective.
SUCCESS, FAILURE = "Success", "Failure"

SESSION_MEASURES = (
    "data_compromised_gb",
    "attack_duration_min",
    "attack_severity",
    "response_time_min",
)
SESSION_CATEGORIES = (
    "target_system",
    "outcome",
    "security_tools_used",
    "user_role",
    "industry",
    "mitigation_method",
)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


INCIDENT_FIELDS = build_schema(
    country=TEXT,
    year=INT,
    attack_type=TEXT,
    target_industry=TEXT,
    financial_loss_m=DOUBLE,
    affected_users=LONG,
    attack_source=TEXT,
    vulnerability_type=TEXT,
    defense_mechanism=TEXT,
    resolution_hours=DOUBLE,
)
EVENT_FIELDS = build_schema(
    event_id=TEXT,
    ts=TEXT,
    source_ip=TEXT,
    destination_ip=TEXT,
    user_agent=TEXT,
    attack_type=TEXT,
    attack_severity=TEXT,
    data_exfiltrated=FLAG,
    threat_intel=TEXT,
    response_action=TEXT,
)
SESSION_FIELDS = build_schema(
    ts=TEXT,
    attack_type=TEXT,
    attacker_ip=TEXT,
    data_compromised_gb=DOUBLE,
    attack_duration_min=DOUBLE,
    attack_severity=DOUBLE,
    response_time_min=DOUBLE,
    outcome=TEXT,
    target_system=TEXT,
    security_tools_used=TEXT,
    user_role=TEXT,
    industry=TEXT,
    mitigation_method=TEXT,
)
FEED_FIELDS = build_schema(
    ts=TIME,
    attack_type=TEXT,
    severity=INT,
    country=TEXT,
    industry=TEXT,
    data_gb=DOUBLE,
    outcome=TEXT,
    duration_min=INT,
    src_ip=TEXT,
    dst_ip=TEXT,
    protocol=TEXT,
    source=TEXT,
    raw_event_type=TEXT,
)
EVENT_METRIC_FIELDS = build_schema(
    event_count=LONG,
    event_avg_severity=DOUBLE,
    event_exfiltrations=LONG,
    event_unique_ips=LONG,
)
SESSION_METRIC_FIELDS = build_schema(
    session_count=LONG,
    session_avg_data_gb=DOUBLE,
    session_avg_duration_min=DOUBLE,
    session_avg_severity=DOUBLE,
    session_avg_response_min=DOUBLE,
    session_mitigations=LONG,
)

# Expected schemas of uploaded CSV files, keyed by dataset name.
UPLOAD_FIELDS = {
    "incidents": INCIDENT_FIELDS,
    "events": EVENT_FIELDS,
    "sessions": SESSION_FIELDS,
}

TABLE_SCHEMAS = {
    "incidents": build_schema(build_schema(incident_id=LONG), INCIDENT_FIELDS),
    "security_events": EVENT_FIELDS,
    "attack_sessions": build_schema(build_schema(session_id=LONG), SESSION_FIELDS),
    "live_events": build_schema(build_schema(live_id=LONG), FEED_FIELDS),
    "raw_logs": build_schema(line_id=LONG, source=TEXT, received_at=TIME, line=TEXT),
    "text_logs": build_schema(line_id=LONG, source=TEXT, received_at=TIME, line=TEXT),
    "feed_lines": build_schema(line_id=LONG, line=TEXT),
    "upload_lines": build_schema(
        line_id=LONG, file_id=LONG, dataset=TEXT, line_no=LONG, line=TEXT
    ),
    "model_verdicts": build_schema(
        case_id=LONG, model=TEXT, actual=TEXT, predicted=TEXT, score=DOUBLE
    ),
    "header_aliases": build_schema(header_text=TEXT, field_name=TEXT),
    "keyword_rules": build_schema(rule_id=LONG, keyword=TEXT, attack_type=TEXT),
    "saved_filters": build_schema(
        filter_id=LONG,
        year_from=INT,
        year_to=INT,
        attack_types=ArrayType(TEXT),
        industries=ArrayType(TEXT),
    ),
}


class SchemaError(ValueError):
    """Raised when an input doesn't have the columns, types or format that a job requires."""


def require_columns(
    df: DataFrame, required_schema: StructType, input_name: str
) -> DataFrame:
    """Validate and return ``df``, raising a ``SchemaError`` that lists all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in required_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
    return df
