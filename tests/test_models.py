"""Test fitted models for held-out accuracy and for invariants that do not depend on the learned parameters."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import records, get_supplied_data_dir, table, collect_sorted_tuples
from threatlens.ml import evaluation
from threatlens.operators.sampling import mark_split, split_train_test
from threatlens.plans import modelling
from threatlens.plans.batch_run import run_batch
from threatlens.schemas import (
    MODELLED_ATTACK_TYPES,
    SESSION_CATEGORIES,
    SESSION_MEASURES,
)
from threatlens.session import side_by_side


@pytest.fixture(scope="module")
def data():
    return get_supplied_data_dir("sf0.01")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic sessions where duration determines the attack type and response time determines the outcome."""
    rng, rows = random.Random(1), []
    for i in range(900):
        row = {name: rng.random() for name in SESSION_MEASURES} | {
            name: rng.choice("ab") for name in SESSION_CATEGORIES
        }
        row["attack_type"] = MODELLED_ATTACK_TYPES[int(row["attack_duration_min"] * 5)]
        row["outcome"] = "Success" if row["response_time_min"] > 0.3 else "Failure"
        rows.append(
            row
            | {"ts": "2024-01-01", "attacker_ip": "x"}
            | ({"industry": f"rare {i}"} if i < 12 else {})
        )
    edge_cases = [
        {"attack_severity": float("nan")},
        {"user_role": None},
        {"attack_type": "ddos"},
        {"outcome": "Pending"},
    ]
    return table(
        spark,
        "attack_sessions",
        rows + [rows[-1] | overrides for overrides in edge_cases],
    ).repartition(2)


def _accuracy_gain_over_baseline(rows):
    majority_class_count = Counter(row["actual"] for row in rows).most_common(1)[0][1]
    return (
        sum(row["actual"] == row["predicted"] for row in rows) - majority_class_count
    ) / len(rows)


def _compute_auc(predictions):
    return evaluation.roc_auc(predictions.withColumn("model", lit("m"))).first().auc


def test_prediction_is_null_only_for_categories_unseen_in_training(planted):
    result = modelling.label_attack_types(planted, modelling.TREE)
    predictions = result.sessions
    expected_accuracy = (
        predictions.filter("split = 'test'")
        .selectExpr("avg(int(actual = predicted))")
        .first()[0]
    )
    assert result.accuracy == pytest.approx(expected_accuracy)
    assert predictions.count() == 901
    unseen = collect_sorted_tuples(
        predictions.filter("split = 'test' AND (session_id <= 12 OR session_id = 904)")
    )
    assert unseen and unseen == collect_sorted_tuples(
        predictions.filter("predicted IS NULL")
    )


def _capture_concurrency_limits(module, monkeypatch):
    """Patch the module's `side_by_side` and return a list that records the concurrency limit of each call."""
    limits = []

    def record_limit_and_run(spark, jobs, at_once=8):
        limits.append(at_once)
        return side_by_side(spark, jobs, at_once)

    monkeypatch.setattr(module, "side_by_side", record_limit_and_run)
    return limits


def test_batch_run_publishes_dataset_and_reports(spark, data, tmp_path):
    (report,) = records(run_batch(spark, data, tmp_path))
    assert (
        report["stored_rows"]
        == report["incident_rows"]
        == spark.read.parquet(str(tmp_path / "enriched")).count()
    )
    assert abs(report["test_rows"] - report["model_rows"] / 5) <= 3 * math.sqrt(
        report["model_rows"]
    )
    assert min(report["accuracy"], report["weighted_f1"]) > 0.4
    assert {path.name for path in tmp_path.glob("reports/*/*")} == {
        *["run", "stage_counts", "preview", "forest_predictions"],
        *["impact_by_attack", "yearly_totals", "severity_vs_data"],
    }
