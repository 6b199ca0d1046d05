"""Round-trip tests for token encoding and bit-packed files, checked against the reference tokenizer."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import records, get_supplied_data_dir, collect_sorted_tuples
from threatlens.llm import queries, token_files, tokens
from threatlens.llm.tokens import Encoder, resolve_tokenizer_path


def reference_token_ids(texts, name=tokens.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name=name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 1000)
    # Build random synthetic texts from the boundary cases of the split pattern.
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0 　.,(*'!$aZ9éж語🙂́",
        "'s",
        "'ll",
        "  ",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(10_000)),
    ]
    with open(resolve_tokenizer_path(name=name), encoding="utf-8") as tokenizer_file:
        encoder = Encoder(tokenizer_file.read())
    for batch in (texts[:2], texts[:5000], texts, texts[:100]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_from_offset(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=101, dtype=np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert packed == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    ).to_bytes(-(-101 * bits // 8), "little")
    assert (
        token_files.unpack_bits(packed, bits, 37 * bits, 64).tolist()
        == ids[37:].tolist()
    )


@pytest.mark.parametrize(("end_id", "bits"), [(2, 16), (70_000, 17)])
def test_edge_case_rows_round_trip_across_shards(
    spark, setting, tmp_path, end_id, bits
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    output_dir = tmp_path / "token files"
    texts = [
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(rng, 400_000)),
    ]
    texts += [(doc_id, generate_text(rng, 20, "cc")) for doc_id in range(10, 200, 3)]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, "no id"), *reversed(texts)])
    )
    token_files.write_token_files(docs_df, output_dir, resolve_tokenizer_path(), end_id)

    expected = [
        [*ids, end_id] for ids in reference_token_ids(text for _, text in texts)
    ]
    actual = records(token_files.read_token_files(spark, output_dir).orderBy("start"))
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in texts]
    assert [row["start"] for row in actual] == [0, *accumulate(map(len, expected[:-1]))]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected

    shards = sorted(output_dir.glob("*.bin"))
    assert len(shards) > 1
    assert (
        0
        < sum(shard.stat().st_size for shard in shards)
        - sum(map(len, expected)) * bits / 8
        < 3000
    )
    assert token_files.read_document(spark, output_dir, 2).tolist() == expected[4]
    assert token_files.read_document(spark, output_dir, 199).tolist() == expected[-1]
    for missing_id in (11, 1000):
        with pytest.raises(KeyError):
            token_files.read_document(spark, output_dir, missing_id)


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, {}), tmp_path, resolve_tokenizer_path(), 2
    )
    assert collect_sorted_tuples(token_files.read_token_files(spark, tmp_path)) == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, {1: "text"}), tmp_path, resolve_tokenizer_path(), 2
        )


def test_query_checksums_match_reference_tokenizer(spark):
    data_dir = get_supplied_data_dir("sf0.001")
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
        ),
        strict=True,
    )
    encoded = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    starts = [0, *accumulate(map(len, encoded[:-1]))]
    expected = list(
        zip(doc_ids, starts, map(len, encoded), map(zlib.crc32, encoded), strict=True)
    )
    assert collect_sorted_tuples(queries.bit_packed_tokens(spark, data_dir)) == expected
