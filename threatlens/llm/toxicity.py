"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features, in :mod:`threatlens.llm.toxic_features`, are lexicon densities, proximity of offensive
words to second-person pronouns, capitalization, punctuation and obfuscation rates. Apart from a short
list of insults, the lexicon is learned from the labeled data, so it covers the same languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
)

from threatlens.functions.draws import SEED, uniform_draw
from threatlens.llm.tasks import Columns, map_texts, stored
from threatlens.llm.toxic_features import (
    CLEAN_PRIOR,
    STRENGTH_THRESHOLDS,
    Lexicon,
    build_lexicon,
    extract_text_features,
)
from threatlens.sources.workspace import cached

CALIBRATION_FRACTION = 0.25
EXAMPLES_PER_TASK = 10_000

_LEXICON_SCHEMA = "entries string, clean double, toxic double, heaviest_clean double"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. If training lacked either class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_lexicon_entries: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 3,
    seed: int = SEED,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_examples`` documents that ``labels`` marks ``toxic`` (1) or not (0).

    Null labels, null ids and labels with no matching document are ignored. Texts are deduplicated, and
    conflicting labels resolve to toxic. A quarter of the examples is held out to calibrate the trees.
    The lexicon is broadcast, and is limited to the ``max_lexicon_entries`` strongest entries.
    """
    examples = _sample_examples(documents, labels, max_examples, seed)
    n_examples, base_rate = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    is_train = col("draw") >= CALIBRATION_FRACTION
    if examples.filter(is_train).agg(F.max("label") - F.min("label")).first()[0] != 1:
        return ToxicityModel(base_rate)
    lexicon = _learn_lexicon(examples, max_lexicon_entries)
    extract = partial(
        _extract_features, documents.sparkSession.sparkContext.broadcast(lexicon), True
    )
    features = stored(
        map_texts(
            examples, extract, "label double, draw double, features array<double>"
        ),
        "toxic-features",
    )
    # Tree split points depend on row order, so sort by a content-derived key to keep training deterministic.
    sorted_df = (
        features.orderBy("draw")
        .limit(n_examples)
        .repartition(n_examples // EXAMPLES_PER_TASK + 1)
    )
    with cached(
        sorted_df.sortWithinPartitions("draw").withColumn(
            "features", array_to_vector("features")
        )
    ) as df:
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.2,
            maxBins=128,
            minInstancesPerNode=2,
        )
        trees = gbt.setSeed(seed).fit(df.filter(is_train))
        return ToxicityModel(
            base_rate,
            lexicon,
            trees,
            _fit_calibrator(trees.transform(df.filter(~is_train))),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` would be labeled toxic.

    Scores depend only on the text, and null is scored as an empty string. Rows with duplicate or null
    ids are scored like any other. Other columns are ignored; empty input gives empty output.
    """
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    if model.trees is None:
        return texts.select("doc_id", lit(model.base_rate).alias("score"))
    extract = partial(
        _extract_features,
        documents.sparkSession.sparkContext.broadcast(model.lexicon),
        False,
    )
    features = map_texts(texts, extract, "doc_id long, features array<double>")
    predictions = model.trees.transform(
        features.withColumn("features", array_to_vector("features"))
    )
    return model.calibration.transform(predictions).select("doc_id", "score")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample ``text``, ``label`` and ``draw`` rows. Ids are sampled first, so only the sampled texts are shuffled."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("double").alias("label")
    ).dropna()
    matched = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(
        uniform_draw(["doc_id"], "toxic", seed), "doc_id", "label"
    ).limit(max_examples)
    texts = documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    by_text = texts.groupBy(coalesce(make_valid_utf8("text"), lit("")).alias("text"))
    examples = by_text.agg(F.max("label").alias("label")).withColumn(
        "draw", uniform_draw(["text"], "calibrate", seed)
    )
    return stored(examples, "toxic-examples")


def _learn_lexicon(examples: DataFrame, max_entries: int) -> Lexicon:
    """Build a lexicon of the strongest entries whose best leave-one-out strength meets the lowest threshold."""
    counts = map_texts(examples, _count_entries, _LEXICON_SCHEMA)
    totals = counts.groupBy("entries").agg(
        F.sum("clean"), F.sum("toxic"), F.max("heaviest_clean")
    )
    strength = col("toxic") / (
        col("toxic") + col("clean") - col("heaviest_clean") + CLEAN_PRIOR
    )
    ranked = (
        totals.toDF(*counts.columns)
        .filter(strength >= STRENGTH_THRESHOLDS[0])
        .orderBy(strength.desc(), "entries")
    )
    entries, *stats = ranked.limit(max_entries).toArrow().columns
    return Lexicon(entries.combine_chunks(), *(column.to_numpy() for column in stats))


def _fit_calibrator(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit the isotonic calibrator. Two synthetic rows anchor it at 0 and 1, which a small sample may not cover."""
    label = col("id").cast("double")
    endpoints = predictions.sparkSession.range(0, 2, 1, 1).select(
        array_to_vector(array(1 - label, label)), label
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return calibrator.fit(predictions.select("probability", "label").union(endpoints))


def _count_entries(rows: pa.RecordBatch) -> Columns:
    return vars(build_lexicon(rows["text"], rows["label"].to_numpy()))


def _extract_features(
    lexicon: Broadcast, is_counted: bool, rows: pa.RecordBatch
) -> Columns:
    matrix = extract_text_features(
        rows["text"], lexicon.value, rows["label"].to_numpy() if is_counted else None
    )
    features = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * matrix.shape[1], matrix.ravel()
    )
    return {name: rows[name] for name in rows.schema.names if name != "text"} | {
        "features": features
    }
