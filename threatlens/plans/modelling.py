"""Model training and evaluation jobs, using an 80/20 train/test split of the sessions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when, zeroifnull

from threatlens.ml import evaluation, tasks
from threatlens.ml.encoding import FeatureEncoder
from threatlens.ml.training import (
    Classifier,
    TrainingSet,
    feature_importance,
    train_boosted_trees,
    train_decision_tree,
    train_mlp,
    train_random_forest,
    training_set,
)
from threatlens.ml.tuning import (
    Grid,
    Setting,
    Tuning,
    cross_validate,
    tune_random_forest,
)
from threatlens.operators.sampling import TEST, mark_split, split_train_test
from threatlens.plans.reporting import deliver
from threatlens.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LONG,
    MODELLED_ATTACK_TYPES,
    build_schema,
)
from threatlens.session import side_by_side
from threatlens.sources.locations import PathLike
from threatlens.sources.tables import create_small_dataframe, ensure_min_partitions
from threatlens.sources.workspace import materialize

log = logging.getLogger(__name__)

Learner = Callable[[TrainingSet], Classifier]

FOREST = "RandomForest"
TREE = "DecisionTree"
NETWORK = "MLP"
BOOSTED_TREES = "GBT"
ATTACK_TYPE_LEARNERS = {
    FOREST: train_random_forest,
    TREE: train_decision_tree,
    NETWORK: train_mlp,
}

# Number of features listed in the feature importance reports.
TOP_FOREST_INPUTS, TOP_OUTCOME_INPUTS = 8, 6

_TUNING_RESULTS_SCHEMA = build_schema(
    trees=INT,
    depth=INT,
    cv_f1=DOUBLE,
    chosen=FLAG,
    model_rows=LONG,
    test_rows=LONG,
    test_accuracy=DOUBLE,
    test_f1=DOUBLE,
)


def fit_on_training_rows(
    eligible: DataFrame, task: tasks.Task, learner: Learner
) -> Classifier:
    """Fit the feature encoder and the model on the training split only."""
    train, _ = split_train_test(eligible, tasks.SESSION_KEY)
    with training_set(train, task) as training_data:
        return learner(training_data)


def held_out_counts(
    classifiers: Mapping[str, Classifier], test: DataFrame
) -> DataFrame:
    """Count test rows by model, actual class and predicted class."""
    predictions = [
        classifier.predict(test).select(
            lit(model_name).alias("model"), "actual", "predicted"
        )
        for model_name, classifier in classifiers.items()
    ]
    return evaluation.prediction_distribution(reduce(DataFrame.union, predictions))


def _compute_metrics(counts: DataFrame) -> Row:
    """Return one model's accuracy and weighted F1, or nulls if it made no test predictions."""
    metrics = (
        evaluation.classification_metrics(counts)
        .select("accuracy", "weighted_f1")
        .collect()
    )
    return metrics[0] if metrics else Row(accuracy=None, weighted_f1=None)


def _predict_sessions(
    eligible: DataFrame, classifier: Classifier, model_name: str
) -> tuple[DataFrame, DataFrame]:
    """Score the sessions once, and return all predictions and the test subset."""
    repartitioned = ensure_min_partitions(eligible, *tasks.SESSION_KEY)
    scored = classifier.predict(mark_split(repartitioned, tasks.SESSION_KEY))
    predictions = materialize(
        scored.select(*tasks.SESSION_KEY, "split", "actual", "predicted", "score"),
        "labelled",
    )
    return predictions, predictions.filter(col("split") == TEST).withColumn(
        "model", lit(model_name)
    )


@dataclass(frozen=True)
class LabellingResult:
    """Predictions for all eligible sessions, and the model's test metrics."""

    sessions: DataFrame
    accuracy: float | None
    weighted_f1: float | None


def label_attack_types(sessions: DataFrame, model_name: str) -> LabellingResult:
    """Train the named attack-type model, report its test metrics, and label every complete session."""
    eligible = tasks.filter_complete_sessions(sessions)
    classifier = fit_on_training_rows(
        eligible, tasks.ATTACK_TYPE_ALL_FEATURES_TASK, ATTACK_TYPE_LEARNERS[model_name]
    )
    predictions, test_predictions = _predict_sessions(eligible, classifier, model_name)
    metrics = _compute_metrics(evaluation.prediction_distribution(test_predictions))
    log.info("%s on held-out sessions: %s", model_name, metrics.asDict())
    return LabellingResult(
        predictions.drop("score"), metrics.accuracy, metrics.weighted_f1
    )


@dataclass(frozen=True)
class TunedForest:
    """A cross-validated random forest and its test results."""

    tuning: Tuning
    held_out: DataFrame
    test_rows: int
    accuracy: float | None
    weighted_f1: float | None

    @property
    def model_rows(self) -> int:
        return self.tuning.forest.encoding.size + self.test_rows

    def settings(self) -> DataFrame:
        """Return one row per hyperparameter combination. Only the best one has test metrics."""
        rows = []
        for params, cv_f1 in self.tuning.cv_f1.items():
            is_best = params == self.tuning.chosen
            metrics = (self.accuracy, self.weighted_f1) if is_best else (None, None)
            rows.append(
                (*params, cv_f1, is_best, self.model_rows, self.test_rows, *metrics)
            )
        return create_small_dataframe(
            self.held_out.sparkSession, rows, _TUNING_RESULTS_SCHEMA
        )


def tune_forest(
    eligible: DataFrame, task: tasks.Task, report_folder: PathLike, grid: Grid = Grid()
) -> TunedForest:
    """Tune a random forest on the training split, and save its test counts by actual and predicted type."""
    train, test = split_train_test(eligible, tasks.SESSION_KEY)
    tuning = tune_random_forest(train, task, grid)
    (counts,) = deliver(
        report_folder,
        {"forest_predictions": held_out_counts({FOREST: tuning.forest}, test)},
    ).values()
    ((test_rows,),) = counts.agg(zeroifnull(F.sum("verdicts"))).collect()
    metrics = _compute_metrics(counts)
    log.info(
        "chose %s; on %d held-out sessions: %s",
        tuning.chosen,
        test_rows,
        metrics.asDict(),
    )
    return TunedForest(tuning, counts, test_rows, metrics.accuracy, metrics.weighted_f1)


@dataclass(frozen=True)
class ModelComparison:
    """The three attack-type models, the random forest's hyperparameters, and the saved reports by name."""

    classifiers: dict[str, Classifier]
    forest_setting: Setting
    counts: DataFrame
    reports: dict[str, DataFrame]

    def cells(self) -> DataFrame:
        """Return every cell of each model's confusion matrix, including zeros, with the model's metrics."""
        attack_types = lit(list(MODELLED_ATTACK_TYPES))
        model_metrics = self.reports["model_scores"].select(
            "model", "accuracy", "weighted_f1"
        )
        class_pairs = model_metrics.withColumn(
            "actual", explode(attack_types)
        ).withColumn("predicted", explode(attack_types))
        return class_pairs.join(
            self.counts, ["model", "actual", "predicted"], "left"
        ).select(
            "model",
            "actual",
            "predicted",
            zeroifnull("verdicts").alias("sessions"),
            "accuracy",
            "weighted_f1",
        )


def compare_classifiers(
    sessions: DataFrame, report_folder: PathLike, grid: Grid = Grid()
) -> ModelComparison:
    """Train and evaluate a tuned random forest, a decision tree and an MLP on the same train/test split."""
    spark = sessions.sparkSession
    task = tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    train, test = split_train_test(
        tasks.filter_complete_sessions(sessions), tasks.SESSION_KEY
    )
    with training_set(train, task) as training_data:
        training_jobs = [
            partial(cross_validate, train, task, grid),
            partial(train_decision_tree, training_data),
            partial(train_mlp, training_data),
        ]
        cv_f1, tree, mlp = side_by_side(spark, training_jobs)
        best_params = max(cv_f1, key=cv_f1.get)
        classifiers = {
            FOREST: train_random_forest(training_data, *best_params),
            TREE: tree,
            NETWORK: mlp,
        }
    counts = materialize(held_out_counts(classifiers, test), "held-out-counts")
    forest_counts = counts.filter(col("model") == FOREST)
    reports = {
        "model_scores": evaluation.compare_models(counts),
        "forest_confusion": evaluation.confusion_matrix(forest_counts),
        "forest_per_class": evaluation.per_class_metrics(forest_counts),
        "forest_importance": feature_importance(
            spark, classifiers[FOREST], TOP_FOREST_INPUTS
        ),
    }
    ((test_rows,),) = forest_counts.agg(zeroifnull(F.sum("verdicts"))).collect()
    log.info(
        "trained on %d sessions and held out %d; chose %s",
        training_data.encoding.size,
        test_rows,
        best_params,
    )
    return ModelComparison(
        classifiers, best_params, counts, deliver(report_folder, reports)
    )


def fit_outcome_model(sessions: DataFrame) -> Classifier:
    """Fit gradient-boosted trees to classify attacks as successful or failed."""
    return fit_on_training_rows(
        tasks.filter_binary_outcome_sessions(sessions),
        tasks.OUTCOME_TASK,
        train_boosted_trees,
    )


@dataclass(frozen=True)
class OutcomeRun:
    """The outcome model, every eligible session with its score, and the saved reports by name."""

    classifier: Classifier
    sessions: DataFrame
    reports: dict[str, DataFrame]


def predict_outcomes(sessions: DataFrame, report_folder: PathLike) -> OutcomeRun:
    """Train the outcome model, score the sessions, and save its test metrics and top feature importances."""
    classifier = fit_outcome_model(sessions)
    predictions, test_predictions = _predict_sessions(
        tasks.filter_binary_outcome_sessions(sessions), classifier, BOOSTED_TREES
    )
    counts = evaluation.prediction_distribution(test_predictions)
    auc = evaluation.roc_auc(test_predictions).select("model", "auc")
    reports = {
        "outcome_scores": evaluation.compare_models(counts).join(auc, "model"),
        "outcome_predictions": counts,
        "outcome_importance": feature_importance(
            sessions.sparkSession, classifier, TOP_OUTCOME_INPUTS
        ),
    }
    run = OutcomeRun(classifier, predictions, deliver(report_folder, reports))
    log.info(
        "outcome model on held-out sessions: %s", run.reports["outcome_scores"].first()
    )
    return run


def build_model_leaderboard(
    sessions: DataFrame, report_folder: PathLike, grid: Grid = Grid()
) -> DataFrame:
    """Run both model jobs, and return the test metrics of all four models with their chance baselines."""
    jobs = [
        partial(compare_classifiers, sessions, report_folder, grid),
        partial(predict_outcomes, sessions, report_folder),
    ]
    comparison, outcome_run = side_by_side(sessions.sparkSession, jobs)
    return comparison.reports["model_scores"].unionByName(
        outcome_run.reports["outcome_scores"], allowMissingColumns=True
    )


def train_and_save_attack_type_model(
    sessions: DataFrame, model_path: PathLike, learner: Learner = train_decision_tree
) -> None:
    """Train on all complete sessions, with no test split, and save the model for :func:`score_sessions`."""
    with training_set(
        tasks.filter_complete_sessions(sessions), tasks.ATTACK_TYPE_ALL_FEATURES_TASK
    ) as training_data:
        learner(training_data).save(sessions.sparkSession, model_path)


def score_sessions(sessions: DataFrame, model_path: PathLike) -> DataFrame:
    """Score sessions with a saved model. ``status`` gives the reason when a row has no prediction."""
    classifier = Classifier.load(sessions.sparkSession, model_path)
    encoder = classifier.encoding
    status = (
        when(encoder.can_express(), "scored")
        .when(encoder.is_complete(), "unseen")
        .otherwise("incomplete")
    )
    return classifier.predict(sessions).withColumn("status", status)


@dataclass(frozen=True)
class EncodedSessions:
    """The sessions with their ``features``, and counts of rows dropped for missing and for unseen values."""

    sessions: DataFrame
    incomplete: int
    unseen: int


def encode_sessions(sessions: DataFrame, encoder: FeatureEncoder) -> EncodedSessions:
    """Add ``features`` using a fitted encoder. Rows that can't be encoded are dropped and counted."""
    is_complete = encoder.is_complete()
    is_encodable = encoder.can_express()
    ((incomplete_count, unseen_count),) = sessions.agg(
        count_if(~is_complete), count_if(is_complete & ~is_encodable)
    ).collect()
    log.info(
        "dropped %d sessions for missing and %d for unseen values",
        incomplete_count,
        unseen_count,
    )
    return EncodedSessions(
        sessions.filter(is_encodable).withColumn("features", encoder.scaled()),
        incomplete_count,
        unseen_count,
    )
