"""Classification task definitions: labels, feature columns and training session filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threatlens.operators.clean import (
    clean_attack_sessions,
    drop_incomplete,
    filter_attack_types,
)
from threatlens.schemas import (
    FAILURE,
    MODELLED_ATTACK_TYPES,
    SESSION_CATEGORIES,
    SESSION_MEASURES,
    SUCCESS,
)

SESSION_KEY = ("session_id",)


@dataclass(frozen=True)
class Task:
    """A label column and its features. ``classes`` sets the label index order, which defaults to frequency order."""

    label: str
    measures: tuple[str, ...]
    categories: tuple[str, ...] = ()
    classes: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.measures, *self.categories)


ATTACK_TYPE_NUMERIC_TASK = Task("attack_type", SESSION_MEASURES)

# Retrospective: outcome and mitigation are known only once the attack is over.
ATTACK_TYPE_ALL_FEATURES_TASK = Task(
    "attack_type", SESSION_MEASURES, SESSION_CATEGORIES
)

OUTCOME_TASK = Task(
    "outcome",
    measures=(
        "attack_severity",
        "attack_duration_min",
        "data_compromised_gb",
        "response_time_min",
    ),
    categories=(
        "attack_type",
        "target_system",
        "industry",
        "security_tools_used",
        "mitigation_method",
    ),
    classes=(FAILURE, SUCCESS),
)


def filter_sessions_with_measures(
    sessions: DataFrame, n: int | None = None
) -> DataFrame:
    """Keep sessions of the six known types with a valid timestamp and all four measures; sample ``n`` first if set."""
    return drop_incomplete(clean_attack_sessions(sessions, n), SESSION_MEASURES)


def filter_complete_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions of the five modelled types with no missing value in any column."""
    return drop_incomplete(filter_attack_types(sessions, MODELLED_ATTACK_TYPES))


def filter_binary_outcome_sessions(sessions: DataFrame) -> DataFrame:
    """Keep complete sessions whose outcome is success or failure."""
    return filter_complete_sessions(sessions).filter(
        col("outcome").isin(*OUTCOME_TASK.classes)
    )
