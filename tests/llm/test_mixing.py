"""Tests for source mixing against reference implementations of block allocation and per-source targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import records, get_supplied_data_dir, collect_sorted_tuples
from threatlens.llm import mixing, queries

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def reference_source_targets(source_sizes, weights):
    targets, remaining = {}, sum(source_sizes.values())
    while True:
        active_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped = {
            source: 3 * source_sizes[source]
            for source in shares
            if shares[source] > 3 * source_sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def reference_block_allocation(n_blocks, weights, source_sizes, block_size):
    """Return block counts per ``(shard, source)`` using Sainte-Lague apportionment, with 100 blocks per shard."""
    allocated_blocks, quotas = Counter(), Counter()
    for block_index in range(n_blocks):
        eligible = [
            source
            for source in weights
            if allocated_blocks[source] * block_size < 3 * source_sizes[source]
        ]
        selected = max(
            eligible,
            key=lambda source: Fraction(
                weights[source], 2 * allocated_blocks[source] + 1
            ),
        )
        allocated_blocks[selected] += 1
        quotas[block_index // 100, selected] += 1
    return quotas


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(1)
    sources = ["hot"] * 400 + ["b"] * 150 + ["c"] * 60 + ["tiny"] * 2 + [None] * 100
    return create_df(
        spark,
        [(doc_id, source, rng.randrange(300)) for doc_id, source in enumerate(sources)],
        SIZES,
    )


def test_quotas_match_reference_allocation_and_are_filled(spark, sizes):
    weights = {"b": 5, "c": 2, "hot": 1, "tiny": 5, None: 2}
    mix = mixing.mix_sources(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), blocks_per_shard=100
    )
    documents = records(mix.documents)
    source_sizes = {row["source"]: row["source_size"] for row in documents}
    assert {row["source"]: row["target"] for row in documents} == pytest.approx(
        reference_source_targets(source_sizes, weights)
    )

    quotas = {
        (shard, source): blocks
        for shard, source, blocks in collect_sorted_tuples(mix.quotas)
    }
    expected = reference_block_allocation(
        sum(quotas.values()), weights, source_sizes, mix.block_size
    )
    assert quotas == expected and mix.block_size > 1

    tokens_by_shard_source = Counter()
    tokens_by_doc = Counter()
    excerpts = collect_sorted_tuples(mix.excerpts)
    for shard, source, doc_id, _, _, length in excerpts:
        tokens_by_shard_source[shard, source] += length
        tokens_by_doc[doc_id] += length
    assert {
        key: -(-tokens // mix.block_size)
        for key, tokens in tokens_by_shard_source.items()
    } == quotas
    assert len({excerpt[2:5] for excerpt in excerpts}) == len(excerpts)
    assert all(
        row["taken"] == tokens_by_doc[row["doc_id"]] <= 3 * row["size"]
        for row in documents
    )


def test_small_budget_on_huge_sources_fills_quotas_without_enumerating_all_blocks(
    spark,
):
    weights = {"a": 31, "b": 1, "c": 1, "d": 2, "e": 1, "tiny": 7}
    source_sizes = dict.fromkeys(weights, 10**14) | {"tiny": 10}
    sizes_df = create_df(
        spark,
        [(doc_id, *source) for doc_id, source in enumerate(source_sizes.items())],
        SIZES,
    )
    weights_df = create_df(
        spark, [(source, float(weight)) for source, weight in weights.items()], WEIGHTS
    )
    mix = mixing.mix_sources(sizes_df, weights_df, budget=1e-10, blocks_per_shard=100)
    quotas = {
        (shard, source): blocks
        for shard, source, blocks in collect_sorted_tuples(mix.quotas)
    }
    assert quotas == reference_block_allocation(
        50_000 // mix.block_size, weights, source_sizes, mix.block_size
    )
    assert sum(row["taken"] for row in records(mix.documents)) == 50_000


def test_sampling_depends_on_seed_not_partitioning(spark, sizes):
    weights_df = create_df(spark, [("hot", 1.0), ("b", 3.0)], WEIGHTS)
    baseline = collect_sorted_tuples(
        mixing.mix_sources(sizes, weights_df, budget=0.3).excerpts
    )
    assert baseline == collect_sorted_tuples(
        mixing.mix_sources(sizes.repartition(5), weights_df, budget=0.3).excerpts
    )
    assert baseline != collect_sorted_tuples(
        mixing.mix_sources(sizes, weights_df, budget=0.3, seed=1).excerpts
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, None, 2),
        (2, "a", None),
        (3, "empty", 0),
        (4, "unweighted", 12),
    ]
    df = add_conflicting_columns(create_df(spark, rows, SIZES))
    mix = mixing.mix_sources(
        df,
        create_df(
            spark, [("a", 1.0), (None, 1.0), ("empty", 9.0), ("absent", 9.0)], WEIGHTS
        ),
    )
    assert collect_sorted_tuples(mix.documents) == [
        (None, 2, 2, 6.0, 6, None),
        (1, 4, 8, 16.0, 8, "a"),
        (1, 4, 8, 16.0, 8, "a"),
        (2, 0, 8, 16.0, 0, "a"),
        (3, 0, 0, 0.0, 0, "empty"),
        (4, 12, 12, 0.0, 0, "unweighted"),
    ]
    repeated_df = mixing.repeat_documents(df, mix)
    assert repeated_df.columns == df.columns
    assert Counter(collect_sorted_tuples(repeated_df.select("doc_id", "row"))) == {
        (None, "extra"): 3,
        (1, "extra"): 4,
    }


def test_handles_empty_input(spark):
    df = create_df(spark, [], SIZES)
    assert (
        collect_sorted_tuples(
            mixing.mix_sources(df, mixing.assign_cyclic_weights(df, (1,))).documents
        )
        == []
    )


def test_query_meets_source_targets_within_tolerance(spark):
    rows = records(queries.source_mix(spark, get_supplied_data_dir("sf0.01")))
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    weights = {
        source: (5, 2, 1)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    assert sampled_sizes == pytest.approx(
        reference_source_targets(source_sizes, weights), rel=0.005
    )
    assert sum(row["taken"] % row["size"] > 0 for row in rows) <= len(source_sizes)
