"""Classifier evaluation from predictions: rows of ``model, actual, predicted, score``.

The predictions are scanned once, by :func:`prediction_distribution`. Every class metric of every model
is derived from that small table of *counts*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_entries,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from threatlens.functions.values import nan_as_null
from threatlens.operators.shaping import LookupTable
from threatlens.schemas import FAILURE, SUCCESS

ROC_GROUPS = 1_000


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Count predictions per model, actual class and predicted class. Null is treated as its own class."""
    return predictions.groupBy("model", "actual", "predicted").agg(
        count("*").alias("verdicts")
    )


def _explode_by_class(counts: DataFrame) -> DataFrame:
    """Emit each count for its actual class and, if different, its predicted class. Drop it if either is null."""
    valid_counts = counts.dropna(subset=["actual", "predicted"])
    return valid_counts.withColumn(
        "class_name", explode(array_distinct(array("actual", "predicted")))
    )


def _aggregate_by_class(counts: DataFrame) -> DataFrame:
    def sum_if(condition: Column) -> Column:
        return F.sum(when(condition, col("verdicts")).otherwise(0))

    class_counts = (
        _explode_by_class(counts)
        .groupBy("model", "class_name")
        .agg(
            sum_if(col("actual") == col("class_name")).alias("support"),
            sum_if(col("predicted") == col("class_name")).alias("claimed"),
            sum_if(col("actual") == col("predicted")).alias("correct"),
        )
    )
    return class_counts.withColumn(
        "class_f1", 2 * col("correct") / (col("support") + col("claimed"))
    )


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 per model and class. A zero denominator gives 0."""
    return _aggregate_by_class(counts).select(
        "model",
        "class_name",
        "support",
        zeroifnull(try_divide("correct", "claimed")).alias("class_precision"),
        zeroifnull(try_divide("correct", "support")).alias("class_recall"),
        "class_f1",
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Compute each model's valid prediction count, actual class count, accuracy and support-weighted F1."""
    return (
        _aggregate_by_class(counts)
        .groupBy("model")
        .agg(
            F.sum("support").alias("verdicts"),
            count_if(col("support") > 0).alias("classes"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            (F.sum(col("class_f1") * col("support")) / F.sum("support")).alias(
                "weighted_f1"
            ),
        )
    )


def compare_models(counts: DataFrame) -> DataFrame:
    """Return :func:`classification_metrics` with a random-guess accuracy baseline."""
    metrics = classification_metrics(counts).withColumn("chance", 1 / col("classes"))
    return metrics.withColumn("beats_chance", col("accuracy") > col("chance"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Build each model's square confusion matrix: one row per class, with ``counts`` in the order of ``labels``."""
    cell = when(col("actual") == col("class_name"), struct("predicted", "verdicts"))
    matrix_rows = (
        _explode_by_class(counts)
        .groupBy("model", "class_name")
        .agg(map_from_entries(collect_list(cell)).alias("cells"))
        .withColumn(
            "labels",
            sort_array(collect_list("class_name").over(Window.partitionBy("model"))),
        )
    )
    dense_counts = transform(
        "labels", lambda label: coalesce(try_element_at("cells", label), lit(0))
    )
    return matrix_rows.select(
        "model",
        col("class_name").alias("actual"),
        "labels",
        dense_counts.alias("counts"),
    )


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        col("actual").isin(SUCCESS, FAILURE) & nan_as_null(col("score")).isNotNull()
    )


def _group_tied_scores(scored: DataFrame, group_col: str) -> DataFrame:
    """Count positives and negatives per ``group_col``. Each tied positive-negative pair adds 0.5 to ``wins``."""
    positives = count_if(col("actual") == SUCCESS)
    negatives = count_if(col("actual") == FAILURE)
    return scored.groupBy("model", group_col).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        (positives / 2 * negatives).alias("wins"),
    )


def _merge_ordered_groups(
    groups: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ordered groups, adding to ``wins`` every pair of a positive and a negative from a lower group."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = zeroifnull(F.sum("negatives").over(preceding)).cast("double")
    pair_counts = groups.withColumn(
        "wins", col("wins") + col("positives") * negatives_below
    )
    return pair_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    )


def _compute_auc(model_totals: DataFrame) -> DataFrame:
    n_pairs = col("positives").cast("double") * col("negatives")
    return model_totals.select(
        "model", "positives", "negatives", try_divide("wins", n_pairs).alias("auc")
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact area under each model's ROC curve, with Success as the positive class.

    No single task processes all of a model's scores: they are range-partitioned, each partition is
    aggregated independently, and the final merge reads only one row per range.
    """
    n_ranges = int(predictions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = _group_tied_scores(
        _filter_valid_scores(predictions), "score"
    ).repartitionByRange(n_ranges, "model", "score")
    # Partitioning by id gives every task one range; hash partitioning would give some tasks several.
    partitioned = ranges.withColumn("range", spark_partition_id()).repartitionById(
        n_ranges, "range"
    )
    merged = _merge_ordered_groups(partitioned, ["range", "model"], "score")
    return _compute_auc(_merge_ordered_groups(merged, ["model"], "range"))


def approx_roc_auc(predictions: DataFrame, n_bins: int = ROC_GROUPS) -> DataFrame:
    """Approximate ROC AUC from about ``n_bins`` quantiles of each model's scores, without shuffling the scores.

    A score that equals a threshold gets its own bin, so frequent ties don't reduce accuracy. The
    worst-case error is about ``1 / n_bins``, regardless of class imbalance.
    """
    scored = _filter_valid_scores(predictions)
    fractions = lit(",".join(str(step / n_bins) for step in range(1, n_bins)))
    quantiles = approx_percentile(
        "score", split(fractions, ",").cast("array<double>"), 10 * n_bins
    )
    thresholds = LookupTable(
        scored.groupBy("model").agg(quantiles.alias("thresholds")), "model"
    )
    df = thresholds.add_to(scored, ["thresholds"], spread_by=scored.columns).withColumn(
        "below", lit(0)
    )
    n_below, score = col("below"), col("score")
    # Binary search for the number of thresholds below the score, one projection per step.
    for step in (1 << bit for bit in reversed(range(n_bins.bit_length()))):
        exceeds_threshold = get("thresholds", n_below + (step - 1)) < score
        df = df.withColumn(
            "below", when(exceeds_threshold, n_below + step).otherwise(n_below)
        )
    binned = df.withColumn(
        "group", 2 * n_below + get("thresholds", n_below).eqNullSafe(score).cast("int")
    )
    return _compute_auc(
        _merge_ordered_groups(_group_tied_scores(binned, "group"), ["model"], "group")
    )
