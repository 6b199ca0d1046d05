"""Tests for toxicity features (hand-computed values) and the model (held-out accuracy). The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import records, get_supplied_data_dir, collect_sorted_tuples
from threatlens.llm import queries, toxicity
from threatlens.llm.toxic_features import FEATURES, build_lexicon, extract_text_features

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_example_text(rng, is_toxic):
    slurs = (
        [f"grumb{suffix}" for suffix in rng.sample("aeiouxyz", 2)] if is_toxic else []
    )
    return " ".join(
        [generate_text(rng, rng.randint(5, 40)), *slurs, generate_text(rng, 5)]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [(n, generate_example_text(rng, n % 5 == 0)) for n in range(500)] + [
        (500, None),
        (None, "no id"),
        (501, "unlabelled"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (500, 0),
        (501, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    return add_conflicting_columns(documents(spark, texts)), add_conflicting_columns(
        create_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train_toxicity_model(*labelled, max_examples=400, n_trees=5)


def test_features_match_hand_computed_values():
    lexicon = build_lexicon(
        pa.array(["Blorps!", "blorped, fine"] * 10 + ["fine"] * 30),
        np.repeat([1, 0], [20, 30]),
    )
    texts = pa.array(
        ["YOU are an 1d!ot, sooo bl0rpy!", "you", "idiot… fine a b c", None]
    )
    targeted, _, untargeted, empty = (
        dict(zip(FEATURES, row, strict=True))
        for row in extract_text_features(texts, lexicon)
    )
    assert targeted == pytest.approx(
        {
            "n_words": 6,
            "strongest_entry": 20 / 21.5,
            **{f"hits_{name}": 1 for name in (0.5, 0.7, 0.85, "insults")},
            **{f"density_{name}": 1 / 6 for name in (0.5, 0.7, 0.85, "insults")},
            "hits_0.95": 0,
            "density_0.95": 0,
            "second_person_rate": 1 / 6,
            "second_person_closeness": 1 / 3,
            "hits_near_second_person": 2,
            "capital_rate": 3 / 20,
            "exclamation_rate": 2 / 6,
            "punctuation_rate": 3 / 6,
            "stand_in_rate": 2 / 6,
            "stretched_letter_rate": 1 / 6,
            "spaced_letter_rate": 0,
            "disguised_hits": 2,
        }
    )
    assert (
        untargeted["hits_insults"],
        untargeted["second_person_closeness"],
        untargeted["spaced_letter_rate"],
    ) == (1, 0, 1 / 5)
    assert set(empty.values()) == {0}


def test_lexicon_weights_increase_with_density_and_distinct_words_but_not_repetition():
    texts = [
        "grumba Grumbo GRUMBO",
        "grumba " * 9,
        "grumba" + " x" * 399,
        "grumbi grumbu" + " x" * 398,
        "",
        None,
    ]
    lexicon = build_lexicon(pa.array(texts), np.array([1, 1, 0, 0, 1, 0]))
    weights = zip(lexicon.toxic, lexicon.clean, lexicon.heaviest_clean, strict=True)
    weights_by_entry = dict(zip(lexicon.entries.to_pylist(), weights, strict=True))
    assert weights_by_entry["grumb-"] == (2 + 1, 0.25 + 0.5, 0.5)
    assert weights_by_entry["grumba"] == (1 + 1, 0.25, 0.25)
    assert len(build_lexicon(pa.array(["", None]), np.ones(2)).entries) == 0


def test_leave_one_out_features_match_rebuilt_lexicon():
    rng, labels = random.Random(3), np.arange(12) % 2
    texts = [
        f"{generate_example_text(rng, is_toxic)} {generate_text(rng, rng.randrange(300))}"
        for is_toxic in labels
    ]
    features = extract_text_features(
        pa.array(texts), build_lexicon(pa.array(texts), labels), labels
    )
    for i, text in enumerate(texts):
        rebuilt_lexicon = build_lexicon(
            pa.array(texts[:i] + texts[i + 1 :]), np.delete(labels, i)
        )
        assert (
            features[i].tolist()
            == extract_text_features(pa.array([text]), rebuilt_lexicon)[0].tolist()
        )


def test_leave_one_out_prevents_label_leakage():
    texts = pa.array(["rare words"] * 2)
    labels = np.ones(2)
    lexicon = build_lexicon(texts, labels)
    feature_idx = FEATURES.index("strongest_entry")
    assert (
        extract_text_features(texts, lexicon)[0, feature_idx]
        > 0
        == extract_text_features(texts, lexicon, labels)[0, feature_idx]
    )


def test_classifies_unseen_and_obfuscated_texts(spark, model):
    rng = random.Random(2)
    texts = {n: generate_example_text(rng, n % 2) for n in range(200)} | {
        201: "Kalo GRUMB0S mitu grumb1sh."
    }
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, texts), model)
    )
    assert all(score > 0.7 if doc_id % 2 else score < 0.3 for doc_id, score in scores)


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = toxicity.train_toxicity_model(
        *[df.repartition(7) for df in labelled], max_examples=400, n_trees=5
    )
    assert (
        retrained.trees.toDebugString.splitlines()[1:]
        == model.trees.toDebugString.splitlines()[1:]
    )


def test_edge_case_rows(spark, model):
    texts = [
        (1, None),
        (2, ""),
        (3, "grumbe grumbo"),
        (3, "grumbe grumbo"),
        (None, "\x00 * …"),
        (4, "ka " * 900_000),
    ]
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(add_conflicting_columns(documents(spark, texts)), model)
    )
    assert [(doc_id, round(score)) for doc_id, score in scores] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
    ]
    assert (
        collect_sorted_tuples(toxicity.score_toxicity(documents(spark, {}), model))
        == []
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, {1: "one", 2: "two"})
    model = toxicity.train_toxicity_model(
        docs_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(toxicity.score_toxicity(docs_df, model)) == [
        (1, score),
        (2, score),
    ]


def test_examples_without_words_yield_empty_lexicon(spark):
    docs_df = documents(spark, {n: "-" * n for n in range(20)})
    model = toxicity.train_toxicity_model(
        docs_df,
        create_df(spark, [(n, n % 2) for n in range(20)], LABELS_SCHEMA),
        n_trees=2,
    )
    assert len(model.lexicon.entries) == 0
    assert all(
        0 <= score <= 1
        for _, score in collect_sorted_tuples(toxicity.score_toxicity(docs_df, model))
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark):
    data_dir = get_supplied_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = records(scored_df.filter(col("held_out")))
    true_positives = sum(row["toxic"] and row["predicted"] for row in rows)
    assert true_positives >= 0.9 * sum(
        row["toxic"] for row in rows
    ) and true_positives >= 0.9 * sum(row["predicted"] for row in rows)
    assert np.mean([row["score"] for row in rows]) == pytest.approx(
        np.mean([row["toxic"] for row in rows]), abs=0.02
    )
