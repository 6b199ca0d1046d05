"""Tests for the Jaccard join and connected components against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_sql_on_tables,
    documents,
    create_df,
    generate_unique_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_supplied_data_dir, collect_sorted_tuples
from threatlens.llm import components, jaccard, queries, queries_sql, shingles
from threatlens.llm.arrays import lengths_to_offsets
from threatlens.llm.components import connected_components
from threatlens.llm.prefix_filter import TokenSets


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_jaccard_components(texts, width=5, percent=80):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component_ids = reference_connected_components(sets, edges)
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in sets
    ]


def generate_near_duplicates(seed, n_texts):
    """Generate texts by lightly editing earlier ones, so that similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_unique_words(rng, size) for size in (3, 7, 30, 90, 200)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(2)] = rng.choices(
                ["a", "B", "é"], k=rng.randrange(3)
            )
        texts.append(words)
    return dict(
        zip(
            rng.sample(range(-(2**61), 2**61), n_texts),
            map(" ".join, texts),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("width", "percent", "tight"), [(5, 80, False), (5, 80, True), (2, 55, True)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, tight
):
    if tight:
        monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 8 * jaccard.SET_WEIGHT)
        monkeypatch.setattr(shingles, "MAX_BROADCAST_COPIES", 0)
        monkeypatch.setattr(shingles, "HOT_HOLDERS", 10)
        monkeypatch.setattr(shingles, "HOT_SHINGLES", 150)
        monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 500)
    texts = generate_near_duplicates(width, 300)
    assert_same_rows(
        jaccard.jaccard_join(documents(spark, texts), width, percent),
        brute_force_jaccard_components(texts, width, percent),
    )


def test_skipping_already_connected_pairs_preserves_components(spark):
    texts = generate_near_duplicates(7, 300)
    actual_df = jaccard.jaccard_join(documents(spark, texts), count_links=False)
    assert_same_rows(
        actual_df, [row[:3] for row in brute_force_jaccard_components(texts)]
    )


def test_every_pair_of_sets_is_verified_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 5 * jaccard.SET_WEIGHT)
    texts = generate_near_duplicates(3, 150)
    min_id_by_set = {
        shingle_set(text, 5): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
        if text
    }
    expected = [
        (
            max(min_id_by_set[a], min_id_by_set[b]),
            min(min_id_by_set[a], min_id_by_set[b]),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(min_id_by_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert_same_rows(jaccard.find_similar_pairs(documents(spark, texts)), expected)


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_candidate_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    sets = [sorted(rng.sample(range(30), rng.randint(1, 30))) for _ in range(200)]
    sizes = np.array(
        [
            len(tokens) + rng.randrange(len(tokens) * (100 - percent) // percent + 1)
            for tokens in sets
        ]
    )
    indices = np.arange(len(sets))
    token_sets = TokenSets(
        np.concatenate(sets),
        lengths_to_offsets([len(tokens) for tokens in sets]),
        sizes,
        percent,
    )
    actual = [
        (match, probe)
        for probe, matches, _ in token_sets.similar(indices, indices)
        for match in matches
    ]
    overlaps = {
        (a, b): len(set(sets[a]) & set(sets[b])) for a, b in combinations(indices, 2)
    }
    assert sorted(actual) == [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (sizes[a] + sizes[b] - n)
    ]


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_unique_words(random.Random(1), 300_000)
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: "Only three words",
        5: "only\x0bTHREE\r\nwords ",
        6: "É a",
        7: "é a",
        8: "a b c d e f g h",
        9: "a b c d e f g h i",
        10: "a b",
        11: "a b",
        12: "x " * 50,
        13: "x " * 5,
        2**63 - 1: " ".join(long_doc_words),
        -(2**63): " ".join(long_doc_words[1000:]),
    }
    df = add_conflicting_columns(
        documents(spark, [*texts.items(), (4, texts[4]), (9, "a"), (None, texts[8])])
    )
    assert_same_rows(jaccard.jaccard_join(df), brute_force_jaccard_components(texts))
    deduplicated_df = jaccard.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [None, -(2**63), 1, 2, 3, 4, 6, 7, 8, 10, 11, 12]


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(jaccard.jaccard_join(documents(spark, {}))) == []


def test_query_matches_reference_sql(spark):
    data_dir = get_supplied_data_dir("sf0.001")
    actual_df = queries.jaccard_join(spark, data_dir)
    assert_matches_sql_on_tables(
        actual_df,
        queries_sql.JACCARD_COMPONENTS,
        documents=queries.read_corpus_table(spark, data_dir),
    )


def test_connected_components_on_path_star_and_random_graphs(
    spark, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(components, "EDGES_PER_TASK", 50)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(2000, n) for n in range(1000, 1300)]
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(250)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(
            collect_sorted_tuples(
                connected_components(create_df(spark, edges, "node long, other long"))
            )
        )
        == expected
    )
