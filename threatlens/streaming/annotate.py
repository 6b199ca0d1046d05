"""Streaming enrichment with precomputed historical context or model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threatlens.ml.tasks import SESSION_KEY
from threatlens.ml.training import Classifier
from threatlens.operators.clean import clean_attack_sessions, filter_attack_types
from threatlens.operators.enrich import session_profile
from threatlens.operators.live import attack_context
from threatlens.operators.shaping import LookupTable
from threatlens.schemas import MODELLED_ATTACK_TYPES
from threatlens.sources.locations import PathLike
from threatlens.streaming.runtime import Run


def build_historical_context(incidents: DataFrame, sessions: DataFrame) -> LookupTable:
    """Precompute the context for each attack type. A lazy plan would rescan history in every micro-batch."""
    return LookupTable(
        attack_context(incidents, session_profile(clean_attack_sessions(sessions))),
        "attack_type",
    )


def enrich_live_events(
    events: DataFrame, context: LookupTable, path: PathLike, run: Run
) -> StreamingQuery:
    """Enrich each event with its attack type's historical cost and session metrics, and append it to a table."""
    event_cols = ["live_id", "ts", "attack_type", "severity"]
    metric_cols = [name for name in context.table.columns if name != context.key]
    enriched = context.add_to(
        events.select(*event_cols), metric_cols, spread_by=["live_id"]
    )
    return run.append_parquet(enriched.select(*event_cols, *metric_cols), path)


def score_live_sessions(
    sessions: DataFrame, model_path: PathLike, path: PathLike, run: Run
) -> StreamingQuery:
    """Append the saved model's prediction for each session with a modelled attack type and no missing features."""
    classifier = Classifier.load(sessions.sparkSession, model_path)
    scorable = filter_attack_types(sessions, MODELLED_ATTACK_TYPES).filter(
        classifier.encoding.is_complete()
    )
    return run.append_parquet(
        classifier.predict(scorable).select(
            *SESSION_KEY, "actual", "predicted", "score"
        ),
        path,
    )
