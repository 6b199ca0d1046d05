"""Cleaning and normalization of incidents, security events and attack sessions for downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import NumericType, StructType

from threatlens.functions.times import event_year, usable_time
from threatlens.functions.values import empty_as_null, parse_as
from threatlens.operators.sampling import sample_exact
from threatlens.operators.shaping import evaluate_once
from threatlens.schemas import INCIDENT_FIELDS, KNOWN_ATTACK_TYPES

# Maps security event severity labels to scores. Matching is case-sensitive.
SEVERITY_SCORES = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}


def severity_score(severity: Column) -> Column:
    """Map a severity label to a score from 1 to 4; null for any other value."""
    return coalesce(
        *[when(severity == label, score) for label, score in SEVERITY_SCORES.items()]
    )


def filter_attack_types(
    df: DataFrame, allowed_types: Sequence[str] = KNOWN_ATTACK_TYPES
) -> DataFrame:
    """Keep the rows whose ``attack_type`` is exactly one of ``allowed_types``."""
    return df.filter(col("attack_type").isin(*allowed_types))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=None if columns is None else list(columns))


def coerce_numeric(df: DataFrame, schema: StructType = INCIDENT_FIELDS) -> DataFrame:
    """Cast the numeric columns of ``schema`` to their declared types. Unparseable values become null."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            field.name: parse_as(col(field.name).cast("string"), field.dataType)
            for field in schema
            if isinstance(field.dataType, NumericType)
            and actual_types.get(field.name) not in (None, field.dataType)
        }
    )


def clean_incidents(
    incidents: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast the incident columns. No row is dropped.

    An empty ``attack_type`` becomes null, because partition directories can't distinguish the two.
    """
    typed_df = coerce_numeric(incidents.withColumnsRenamed(dict(renames or {})))
    return typed_df.withColumn("attack_type", empty_as_null(col("attack_type")))


def with_valid_year(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``ts`` is a valid timestamp, and add its UTC ``year``."""
    return evaluate_once(df, year=event_year(col("ts"))).filter(col("year").isNotNull())


def clean_security_events(
    events: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Keep events with a known type and a valid timestamp; add ``year``, ``event_time`` and ``severity_score``."""
    known_type_df = filter_attack_types(events.withColumnsRenamed(dict(renames or {})))
    return with_valid_year(known_type_df).withColumns(
        {
            "event_time": usable_time(col("ts")),
            "severity_score": severity_score(col("attack_severity")),
        }
    )


def clean_attack_sessions(sessions: DataFrame, n: int | None = None) -> DataFrame:
    """Keep sessions with a known type and a valid timestamp, and add their ``year``.

    If ``n`` is set, that many sessions of a known type are sampled first, so fewer than ``n`` may remain.
    """
    known_type_df = filter_attack_types(sessions)
    return with_valid_year(
        known_type_df if n is None else sample_exact(known_type_df, ["session_id"], n)
    )
