"""Tests for nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    records,
    get_supplied_data_dir,
    collect_sorted_tuples,
)
from threatlens.llm import neighbours, queries
from threatlens.llm.forest import RandomProjectionForest

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(matrix, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = matrix.astype(float) @ matrix[query_id].astype(float)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return expected


def test_exhaustive_search_is_exact_and_calibrated_search_maintains_recall(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(3000, 16)) * rng.lognormal(sigma=0.5, size=(3000, 1))
    ).astype(np.float32)
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)

    def search(recall):
        index = neighbours.build_index(
            vectors_df, recall=recall, n_trees=6, leaf_size=16, numbers_per_shard=16_000
        )
        assert index.count() == 3
        return neighbours.search_index(
            index, vectors_df.filter("vec_id % 20 = 0"), queries_per_block=60
        )

    exact_df = search(1.0)
    assert_same_rows(exact_df, brute_force_neighbours(matrix, range(0, 3000, 20), 20))
    assert neighbours.measure_recall(search(0.95), exact_df) >= 0.9


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(100, 32)).repeat(80, axis=0) + 0.2 * rng.normal(
        size=(8000, 32)
    )
    forest = RandomProjectionForest.grow(
        np.arange(8000), matrix, n_trees=8, leaf_size=64, seed=1
    ).calibrated(k=20, recall=0.97)
    assert forest.budget <= 3 * 8
    forest = RandomProjectionForest.from_bytes(forest.to_bytes())
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            matrix, range(7, 8000, 80), 20
        )
    }
    actual = {
        (query_id, vec_id)
        for query_id in range(7, 8000, 80)
        for vec_id in forest.nearest(matrix[query_id], 20, query_id)[0]
    }
    assert len(actual & expected) >= 0.9 * len(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (-4, [2.0, 5.0]),
        (9, [-3e38, 1.0]),
        (20, [1.0] * 3),
    ]
    df = add_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 40), (None, [9.0, 9.0])],
            VECTORS_SCHEMA,
        )
    )
    actual_df = neighbours.search_index(
        neighbours.build_index(df), df.filter("vec_id NOT IN (7, -4, 9)")
    )
    assert collect_sorted_tuples(actual_df) == [
        (0, 1, -4, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 9, float(np.float32(-3e38))),
    ]


def test_ties_among_many_duplicate_vectors_are_broken_by_smallest_id(spark):
    matrix = np.random.default_rng(3).normal(size=(1500, 8)).astype(np.float32)
    matrix[::3] = 4 * matrix[0]
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    actual_df = neighbours.search_index(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id = 600")
    )
    assert [row[2] for row in collect_sorted_tuples(actual_df)] == list(range(0, 60, 3))


def test_handles_empty_input(spark):
    df = create_df(spark, [], VECTORS_SCHEMA)
    assert (
        collect_sorted_tuples(neighbours.search_index(neighbours.build_index(df), df))
        == []
    )


def test_query_meets_recall_target_with_exact_scores(spark):
    data_dir = get_supplied_data_dir("sf0.1")
    embedding_rows = records(
        queries.read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id")
    )
    matrix = np.array([row["embedding"] for row in embedding_rows])
    actual_df = queries.nearest_neighbours(spark, data_dir)
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_tuples(actual_df)
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            matrix, range(0, len(matrix), 20), 20
        )
    }
    assert len(scores) == len(expected) and len(expected & scores.keys()) >= 0.9 * len(
        expected
    )
    assert scores == pytest.approx(
        {
            (query_id, vec_id): matrix[query_id] @ matrix[vec_id]
            for query_id, vec_id in scores
        },
        rel=1e-12,
    )
