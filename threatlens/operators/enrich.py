"""Enrichment of incidents with event and session statistics for their attack type.

The three inputs share no record key, only type and year. Events and sessions are therefore aggregated
into profiles first, so the joins can't fan out and the incidents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from threatlens.functions.values import nan_as_null
from threatlens.operators.clean import (
    clean_attack_sessions,
    clean_incidents,
    clean_security_events,
    filter_attack_types,
)
from threatlens.operators.sampling import sample_bernoulli
from threatlens.schemas import EVENT_METRIC_FIELDS, SESSION_METRIC_FIELDS

EVENT_GROUP_KEYS = ("attack_type", "year")

# The cleaned event columns required by the event profile.
EVENT_PROFILE_INPUT_COLUMNS = (
    *EVENT_GROUP_KEYS,
    "event_id",
    "source_ip",
    "severity_score",
    "data_exfiltrated",
)

# A valid timestamp has a four-digit year, which a time zone offset can shift by one.
FIRST_YEAR, LAST_YEAR = -1, 10_000

SESSION_AVG_COLUMNS = {
    "session_avg_data_gb": "data_compromised_gb",
    "session_avg_duration_min": "attack_duration_min",
    "session_avg_severity": "attack_severity",
    "session_avg_response_min": "response_time_min",
}

# 2**14 registers per sketch: a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def event_profile(clean_events: DataFrame) -> DataFrame:
    """Aggregate event count, mean severity, exfiltrations and exact distinct source IPs per type and year.

    The distinct count shuffles by IP after map-side deduplication, so neither a dominant type nor a
    dominant IP causes task skew.
    """
    return clean_events.groupBy(*EVENT_GROUP_KEYS).agg(
        count("event_id").alias("event_count"),
        avg("severity_score").alias("event_avg_severity"),
        F.sum(col("data_exfiltrated").cast("int")).alias("event_exfiltrations"),
        count_distinct("source_ip").alias("event_unique_ips"),
    )


def session_profile(clean_sessions: DataFrame) -> DataFrame:
    """Aggregate session count, the means of the four measures and distinct mitigations per type, over all years."""
    return clean_sessions.groupBy("attack_type").agg(
        count("attacker_ip").alias("session_count"),
        *[
            avg(nan_as_null(col(measure))).alias(name)
            for name, measure in SESSION_AVG_COLUMNS.items()
        ],
        count_distinct("mitigation_method").alias("session_mitigations"),
    )


def join_event_profile(incidents: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join the event metrics on type and year; unmatched rows get nulls.

    The filter bounds the broadcast size: six types times 10,002 years, a few megabytes at most.
    """
    bounded_profile = filter_attack_types(profile).filter(
        col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    joined = incidents.join(broadcast(bounded_profile), list(EVENT_GROUP_KEYS), "left")
    return joined.select(*incidents.columns, *EVENT_METRIC_FIELDS.names)


def join_session_profile(incidents: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join the session metrics on type; unmatched rows get nulls. At most six rows are broadcast."""
    joined = incidents.join(
        broadcast(filter_attack_types(profile)), "attack_type", "left"
    )
    return joined.select(*incidents.columns, *SESSION_METRIC_FIELDS.names)


def prepare_profile_events(
    events: DataFrame, fraction: float | None = None
) -> DataFrame:
    """Clean events and select the profile's input columns, optionally sampling rows with probability ``fraction``."""
    profile_input = clean_security_events(events).select(*EVENT_PROFILE_INPUT_COLUMNS)
    return (
        profile_input if fraction is None else sample_bernoulli(profile_input, fraction)
    )


def enrich_incidents(
    incidents: DataFrame,
    events: DataFrame,
    sessions: DataFrame,
    fraction: float | None = None,
    n: int | None = None,
) -> DataFrame:
    """Return one row per incident, with four event metrics and six session metrics added.

    Sample ``fraction`` of the events and ``n`` sessions for a quick estimate; counts aren't scaled up.
    """
    with_events = join_event_profile(
        clean_incidents(incidents),
        event_profile(prepare_profile_events(events, fraction)),
    )
    return join_session_profile(
        with_events, session_profile(clean_attack_sessions(sessions, n))
    )


def approx_unique_sources(clean_events: DataFrame) -> DataFrame:
    """Estimate distinct source IPs per type and year, per type, and overall.

    The events are scanned once into one fixed-size HyperLogLog sketch per group. The rollups merge those
    sketches, so an IP seen in several groups counts once and no IP is ever shuffled.
    """
    # Hash first: sketches skip empty strings, which count as a distinct IP here.
    ip_hash = when(col("source_ip").isNotNull(), xxhash64("source_ip"))
    sketches = clean_events.groupBy(*EVENT_GROUP_KEYS).agg(
        count("*").alias("events"),
        hll_sketch_agg(ip_hash, HLL_LG_CONFIG_K).alias("sketch"),
    )

    def roll_up(scope: str, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            F.sum("events").alias("events"), hll_union_agg("sketch").alias("sketch")
        )
        return merged.withColumn("scope", lit(scope))

    all_scopes = (
        sketches.withColumn("scope", lit("type_year"))
        .unionByName(roll_up("type", "attack_type"), allowMissingColumns=True)
        .unionByName(roll_up("all"), allowMissingColumns=True)
    )
    return all_scopes.select(
        "scope",
        *EVENT_GROUP_KEYS,
        zeroifnull("events").alias("events"),
        hll_sketch_estimate("sketch").alias("unique_ips"),
    )
