"""Per-stage and end-to-end tests for the corpus pipeline. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import create_df, generate_text, add_conflicting_columns
from tests.support import records, get_supplied_data_dir, collect_sorted_tuples
from threatlens.llm.tasks import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs_df):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs_df, "unused"), name)
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return list(map(records, results))


def test_each_stage_handles_injected_cases(spark):
    rng = random.Random(1)
    clean = {
        n: (generate_text(rng, 100, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 45)
    }
    passage = " ".join(clean[4][0].split()[:60])
    unique_text = generate_text(rng, 80)
    injected = {
        100: (None, "aa"),
        101: ("12 34", "aa"),
        102: ("未知の言語", None),
        103: clean[0],
        104: (clean[2][0] + " kalo", None),
        105: (f"{passage} {unique_text}", "aa"),
        106: (passage, "aa"),
    }
    rows = [
        (n, text, lang, ["x", "y", None][n % 3], len(text or ""))
        for n, (text, lang) in (clean | injected).items()
    ]
    docs_df = add_conflicting_columns(
        create_df(
            spark,
            [*rows, rows[7], (None, generate_text(rng, 100), None, None, None)],
            DOCUMENTS_SCHEMA,
        )
    )
    identified, deduplicated, passages_removed, mixed, packed = collect_stage_results(
        spark, docs_df
    )

    def count_ids(stage_rows):
        return Counter(row["doc_id"] for row in stage_rows)

    assert count_ids(identified) == Counter([*clean, 7, None, 103, 104, 105, 106])
    assert count_ids(deduplicated) == Counter([*clean, None, 105, 106])
    texts = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in passages_removed
        if row["doc_id"] is not None
    }
    assert texts == {n: (text, len(text)) for n, (text, _) in clean.items()} | {
        105: (unique_text, len(unique_text))
    }
    words_by_source = Counter()
    for row in mixed:
        words_by_source[row["source"]] += len(row["text"].split())
    assert words_by_source == pytest.approx(
        {"x": 9180 * 5 / 8, "y": 9180 * 2 / 8, None: 9180 / 8}, abs=60
    )
    assert count_ids(packed) == count_ids(mixed) and max(count_ids(mixed).values()) == 2


def test_empty_table(spark):
    assert (
        collect_stage_results(spark, create_df(spark, [], DOCUMENTS_SCHEMA)) == [[]] * 5
    )


def test_end_to_end_run_packs_sequences_near_capacity(spark):
    packed_df = corpus_pipeline.run(spark, get_supplied_data_dir("sf0.001"))
    sequences = collect_sorted_tuples(
        packed_df.groupBy("sequence_id", "capacity").sum("n_tokens")
    )
    assert sum(n_tokens for _, _, n_tokens in sequences) > 0.97 * sum(
        capacity for _, capacity, _ in sequences
    )
