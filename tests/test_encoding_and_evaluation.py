"""Check feature encoding and evaluation metrics against MLlib and brute-force reference results."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, rand, when

from tests.support import (
    assert_same_rows,
    records,
    get_supplied_data_dir,
    table,
    collect_sorted_tuples,
)
from threatlens.ml import evaluation, tasks
from threatlens.ml.encoding import FeatureEncoder
from threatlens.plans.modelling import encode_sessions
from threatlens.queries import features, verdicts

TINY_TASK = tasks.Task("attack_type", ("attack_severity",), ("industry", "user_role"))


def test_encoding_matches_mllib_pipeline(spark):
    sessions = features.drop_incomplete_sessions(
        spark, get_supplied_data_dir("sf0.001")
    )
    task = tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in task.categories]
        for suffix in ("index", "block")
    )
    stages = [
        StringIndexer(
            inputCols=[task.label, *task.categories], outputCols=["label", *index_cols]
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*task.measures, *one_hot_cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
    ]
    mllib_encoded = Pipeline(stages=stages).fit(sessions).transform(sessions)
    expected = mllib_encoded.select(
        "session_id", col("label").cast("int"), vector_to_array(col("scaled"))
    )
    assert_same_rows(
        features.scale_features(spark, get_supplied_data_dir("sf0.001")), expected
    )


def test_encoder_handles_empty_strings_constant_columns_and_unseen_categories(spark):
    def make_sessions(*industries):
        base_row = {"attack_type": "DDoS", "attack_severity": 0.1, "user_role": "only"}
        return table(
            spark,
            "attack_sessions",
            [base_row | {"industry": industry} for industry in industries],
        )

    encoder = FeatureEncoder.fit(make_sessions("", "", "", "b"), TINY_TASK)
    assert FeatureEncoder.from_json(encoder.to_json()) == encoder
    new_sessions = make_sessions("", "b", "unseen", None)
    assert collect_sorted_tuples(
        new_sessions.select(
            "session_id",
            encoder.is_complete(),
            when(encoder.can_express(), encoder.scaled()),
        )
    ) == [
        (1, True, [0.0, 0.5]),
        (2, True, [0.0, -1.5]),
        (3, True, None),
        (4, False, None),
    ]
    encoded = encode_sessions(new_sessions, encoder)
    assert (encoded.sessions.count(), encoded.incomplete, encoded.unseen) == (2, 1, 1)


def test_encoder_handles_high_cardinality_columns(spark):
    base_row = {"attack_type": "DDoS", "attack_severity": 1.0, "user_role": "only"}
    sessions = table(
        spark,
        "attack_sessions",
        [base_row | {"industry": f"{i:04d}"} for i in range(6000)],
    )
    encoder = FeatureEncoder.fit(sessions, TINY_TASK)
    subset = (
        sessions.repartition(2)
        .filter("session_id IN (1, 5999, 6000)")
        .select("session_id", encoder.scaled())
    )
    scaled_zero = -(6000**-0.5)
    scaled_one = 5999 * 6000**-0.5
    for session_id, scaled in collect_sorted_tuples(subset):
        assert scaled == pytest.approx(
            [
                0.0,
                *(
                    scaled_one if index == session_id else scaled_zero
                    for index in range(1, 6000)
                ),
            ]
        )


def test_metrics_match_mllib_evaluators(spark):
    rng = random.Random(2)
    rows = [
        {"model": "m", "actual": rng.choice("0012"), "predicted": rng.choice("013")}
        for _ in range(200)
    ]
    predictions = table(spark, "model_verdicts", rows)
    mllib_input = predictions.selectExpr(
        "double(actual) AS label", "double(predicted) AS prediction"
    )
    (metrics,) = records(
        evaluation.classification_metrics(
            evaluation.prediction_distribution(predictions)
        )
    )
    for metric, mllib_metric in (("accuracy", "accuracy"), ("weighted_f1", "f1")):
        assert metrics[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
                mllib_input
            )
        )


def test_roc_auc_matches_pairwise_calculation(spark):
    rng = random.Random(4)
    positives, negatives = (
        [round(rng.gauss(mean, 1), 1) for _ in range(300)] for mean in (0.5, 0)
    )
    rows = [{"actual": "Success", "score": s} for s in positives] + [
        {"actual": "Failure", "score": s} for s in negatives
    ]
    expected_auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / 300**2
    )
    predictions = table(spark, "model_verdicts", [row | {"model": "m"} for row in rows])
    assert_same_rows(evaluation.roc_auc(predictions), [("m", 300, 300, expected_auc)])


def test_approx_auc_handles_rare_positives_near_tied_scores(spark):
    random_score = rand(1)
    negatives = spark.range(60_000).select(
        lit("Failure").alias("actual"),
        when(col("id") < 20_000, 0.5).otherwise(random_score),
    )
    positives = spark.range(20).select(lit("Success"), 0.5 + (col("id") - 5) * 1e-9)
    predictions = (
        negatives.union(positives).toDF("actual", "score").withColumn("model", lit("m"))
    )
    assert evaluation.approx_roc_auc(predictions).first().auc == pytest.approx(
        evaluation.roc_auc(predictions).first().auc, abs=0.002
    )


def test_approx_auc_is_close_to_exact_across_datasets(spark, odd_dir, empty_dir):
    for data_dir in (get_supplied_data_dir("sf0.1"), odd_dir, empty_dir):
        exact, estimated = (
            {
                row[:3]: row[3]
                for row in collect_sorted_tuples(auc_query(spark, data_dir))
            }
            for auc_query in (verdicts.roc_auc, verdicts.approx_roc_auc)
        )
        assert estimated == pytest.approx(exact, abs=0.002)
