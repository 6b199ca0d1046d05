"""Tests for sequence packing, using hand-computed examples and packing invariants."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    physical_plan,
    records,
    get_supplied_data_dir,
    collect_sorted_tuples,
)
from threatlens.llm import packing, queries, token_files
from threatlens.llm.tokens import resolve_tokenizer_path

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(pieces, expected_lengths, costs):
    """Assert the packing invariants and return the fill ratio.

    Every token is packed exactly once, pieces are contiguous, and each sequence uses the cheapest capacity that fits.
    """
    sequences = defaultdict(list)
    packed_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        sequences[piece["sequence_id"], piece["capacity"]].append(
            (piece["offset"], piece["n_tokens"])
        )
        assert (
            piece["start"] == packed_lengths[piece["doc_id"], piece["copy"]]
            and piece["start"] % max(costs) == 0
        )
        packed_lengths[piece["doc_id"], piece["copy"]] += piece["n_tokens"]
    assert packed_lengths == expected_lengths
    for (_, capacity), spans in sequences.items():
        used_tokens = 0
        for offset, n_tokens in sorted(spans):
            assert offset == used_tokens
            used_tokens += n_tokens
        assert capacity == min(
            (size for size in costs if size >= used_tokens), key=costs.get
        )
    return sum(expected_lengths.values()) / sum(capacity for _, capacity in sequences)


def test_best_fit_matches_hand_computed_examples():
    costs = {4: 5.0, 10: 10.0, 20: 30.0}
    # 12 needs the most expensive capacity and 7 fits in the same bin. The 6s open bins with the lowest
    # cost per token, and 4 goes to the bin with the least remaining space that fits it.
    assert packing.pack_best_fit([12, 7, 6, 6, 4, 1], costs) == (
        [0, 0, 1, 2, 1, 0],
        [0, 12, 0, 0, 6, 19],
        [20, 10, 10],
    )
    # The last bin is sized for 3 + 1 + 1 + 1 tokens, then downsized because the 1s fit in other bins.
    assert packing.pack_best_fit([9, 9, 9, 3, 1, 1, 1], costs)[2] == [10, 10, 10, 4]


def test_grouped_packing_is_dense_and_deterministic(spark):
    rng = random.Random(1)
    lengths = [
        (doc_id, int(rng.lognormvariate(6.5, 1.3)) + 1) for doc_id in range(4000)
    ]
    df = create_df(spark, lengths, LENGTHS_SCHEMA)
    packed_df = packing.pack_sequences(df, pieces_per_group=1000)
    pieces = records(packed_df)
    assert (
        assert_valid_packing(
            pieces, {(doc_id, 0): n for doc_id, n in lengths}, packing.SEQUENCE_COSTS
        )
        > 0.99
    )
    assert len({piece["capacity"] for piece in pieces}) > 3
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        packing.pack_sequences(df.repartition(7), pieces_per_group=1000)
    )


def test_handles_edge_case_rows(spark):
    lengths = [(1, 5), (1, 5), (None, 3), (2, None), (3, 0), (4, -1), (5, 1003), (6, 8)]
    costs = {4: 1.0, 8: 1.5}
    pieces = records(
        packing.pack_sequences(
            add_conflicting_columns(create_df(spark, lengths, LENGTHS_SCHEMA)), costs
        )
    )
    assert_valid_packing(
        pieces, {(1, 0): 5, (1, 1): 5, (None, 0): 3, (5, 0): 1003, (6, 0): 8}, costs
    )


def test_handles_empty_input_and_rejects_empty_costs(spark):
    assert (
        collect_sorted_tuples(
            packing.pack_sequences(create_df(spark, [], LENGTHS_SCHEMA))
        )
        == []
    )
    with pytest.raises(ValueError, match="permitted length"):
        packing.pack_sequences(create_df(spark, [], LENGTHS_SCHEMA), {})


@pytest.mark.parametrize("n_texts", [0, 60])
def test_filled_sequences_round_trip_every_document(spark, tmp_path, n_texts):
    rng, eos_id, pad_id = random.Random(2), 2, 70_000
    edge_cases = [
        (1, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(rng, 5000)),
    ]
    texts = [
        *edge_cases,
        *((doc_id, generate_text(rng, rng.randrange(30))) for doc_id in range(55)),
    ][:n_texts]
    token_files.write_token_files(
        documents(spark, texts), tmp_path, resolve_tokenizer_path(), eos_id
    )
    tokens_df = add_conflicting_columns(token_files.read_token_files(spark, tmp_path))
    sequences_df = packing.fill_sequences(tokens_df, pad_id, {16: 1.0, 64: 3.0})
    actual = []
    for sequence in records(sequences_df):
        ids, used_tokens = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == used_tokens
            used_tokens += piece["n_tokens"]
            actual.append(
                (piece["doc_id"], piece["start"], ids[piece["offset"] : used_tokens])
            )
        assert ids[used_tokens:] == [pad_id] * (sequence["capacity"] - used_tokens)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in texts
    ]
    assert sorted(actual) == sorted(
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert "Broadcast" not in physical_plan(sequences_df)


def test_query_packs_every_token(spark):
    data_dir = get_supplied_data_dir("sf0.001")
    lengths = {
        (doc_id, 0): n_tokens
        for doc_id, _, n_tokens, _ in collect_sorted_tuples(
            queries.bit_packed_tokens(spark, data_dir)
        )
    }
    assert (
        assert_valid_packing(
            records(queries.best_fit_packing(spark, data_dir)),
            lengths,
            packing.SEQUENCE_COSTS,
        )
        > 0.97
    )
