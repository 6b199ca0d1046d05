"""Feature engineering queries that prepare attack sessions for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.ml import encoding, tasks
from threatlens.ml.encoding import FeatureEncoder
from threatlens.operators.sampling import mark_split
from threatlens.plans.modelling import encode_sessions
from threatlens.queries.uploads import load_session_files
from threatlens.sources.tables import read_table


def drop_incomplete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with one of the five modelled attack types and no missing values, for model comparison."""
    return tasks.filter_complete_sessions(
        read_table(spark, data_dir, "attack_sessions")
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete session to train or test using a deterministic 80/20 split."""
    sessions = mark_split(drop_incomplete_sessions(spark, data_dir), tasks.SESSION_KEY)
    return sessions.select("session_id", "attack_type", "split")


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's cardinality and one-hot width, plus the total feature vector size."""
    return encoding.category_cardinality(
        drop_incomplete_sessions(spark, data_dir), tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value-to-index mappings used to encode and decode the label and categorical columns."""
    task = tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    return encoding.index_categories(
        drop_incomplete_sessions(spark, data_dir), [task.label, *task.categories]
    )


def one_hot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode complete sessions, with one array per categorical column so slots can be traced to values."""
    sessions = drop_incomplete_sessions(spark, data_dir)
    task = tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    encoder = FeatureEncoder.fit(sessions, task)
    return sessions.select(
        "session_id", *[encoder.one_hot(name).alias(name) for name in task.categories]
    )


def assemble_outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the outcome model's unscaled features (numeric, then one-hot) for sessions with a binary outcome."""
    sessions = tasks.filter_binary_outcome_sessions(
        read_table(spark, data_dir, "attack_sessions")
    )
    encoder = FeatureEncoder.fit(sessions, tasks.OUTCOME_TASK)
    return sessions.select(
        "session_id",
        encoder.label().alias("label"),
        encoder.assembled().alias("features"),
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric and one-hot features of each complete session for the attack-type models."""
    sessions = drop_incomplete_sessions(spark, data_dir)
    encoder = FeatureEncoder.fit(sessions, tasks.ATTACK_TYPE_ALL_FEATURES_TASK)
    return sessions.select(
        "session_id", encoder.label().alias("label"), encoder.scaled().alias("features")
    )


def encode_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the :func:`scale_features` encoding to uploaded sessions, dropping those that cannot be encoded."""
    encoder = FeatureEncoder.fit(
        drop_incomplete_sessions(spark, data_dir), tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    )
    return encode_sessions(
        load_session_files(spark, data_dir), encoder
    ).sessions.select("line_id", "features")
