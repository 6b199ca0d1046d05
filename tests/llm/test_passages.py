"""Tests for repeated passage detection, using a brute-force window comparison and injected duplicates."""

import random
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_unique_words, add_conflicting_columns
from tests.support import records, get_supplied_data_dir, collect_sorted_tuples
from threatlens.llm import contexts, passages, queries, tasks
from threatlens.llm.chaining import (
    PassageRules,
    align_chain,
    find_collinear_chains,
    find_candidate_spans,
)


def find_repeated_word_positions(texts, window_size):
    """Return (doc_id, position) for each word in a window that also occurs in a document with a lower ID."""
    first_doc_ids, positions = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + window_size])), doc_id
                )
                < doc_id
            ):
                positions.update(
                    (doc_id, pos) for pos in range(start, start + window_size)
                )
    return positions


def get_covered_positions(passages_df):
    return {
        (row["doc_id"], pos)
        for row in records(passages_df)
        for pos in range(row["start"], row["end"])
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_finds_all_exact_repeats_in_spliced_and_periodic_texts(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(passages, "CHAINS_PER_SOURCE_ROW", 3)
    rng = random.Random(seed)
    pool = [
        generate_unique_words(rng, 60),
        rng.choices("ab", k=80),
        ["x"] * 60,
        ["p", "q", "r"] * 20,
    ]
    texts = {}
    for doc_id in range(150):
        parts = [
            part[rng.randrange(len(part)) :][: rng.randrange(30)]
            for part in rng.choices(pool, k=3)
        ]
        texts[doc_id] = " ".join(
            word
            for part in parts
            for word in part + generate_unique_words(rng, rng.randrange(2))
        )
    expected = find_repeated_word_positions(texts, 15)
    docs_df = documents(spark, texts)
    assert len(expected) > 1000
    assert (
        get_covered_positions(
            passages.find_passages(
                docs_df, PassageRules(15, min_identity=0.999, seed_words=3)
            )
        )
        == expected
    )
    assert (
        get_covered_positions(
            passages.find_passages(docs_df, PassageRules(15, seed_words=4))
        )
        >= expected
    )


@pytest.mark.parametrize("broadcast_bytes", [tasks.BROADCAST_BYTES, -1])
def test_removes_only_injected_passages(spark, setting, monkeypatch, broadcast_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(tasks, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    shared = generate_unique_words(rng, 200)
    other = generate_unique_words(rng, 60)
    edited = [
        *shared[:30],
        "changed",
        *shared[31:70],
        "put",
        "in",
        *shared[70:110],
        *shared[113:],
    ]
    head = " ".join(generate_unique_words(rng, 10))
    tail = " ".join(generate_unique_words(rng, 10))
    texts = {
        1: " ".join(shared),
        2: f"  {head}\n{' '.join(edited).upper()}\n\n{tail}\n",
        3: " ".join(shared[:49]),
        4: "own " + " ".join(shared[20:70]),
        5: " ".join(other[:49]),
        6: " ".join(other[11:]),
        7: " ".join(other[5:54]),
        8: " ".join(other),
        9: " ".join(other) + " own",
        10: " ".join(generate_unique_words(rng, 80) * 2),
    }
    docs_df = documents(spark, texts)
    passages_df = passages.find_passages(docs_df)
    assert collect_sorted_tuples(passages_df.drop("text_hash")) == [
        (2, 10, 209, 1, 0, pytest.approx(196 / 202)),
        (4, 1, 51, 1, 20, 1.0),
        (9, 0, 60, 8, 0, 1.0),
    ]
    cleaned_df = passages.remove_passages(docs_df, passages_df)
    assert dict(collect_sorted_tuples(cleaned_df.select("doc_id", "text"))) == texts | {
        2: f"  {head}\n{tail}\n",
        4: "own ",
        9: "own",
    }


def replace_words(words, positions):
    """Return a synthetic near-duplicate with the words at the given positions replaced."""
    return [
        f"not-{word}" if pos in positions else word for pos, word in enumerate(words)
    ]


def test_finds_near_duplicate_with_single_shared_seed(spark, monkeypatch):
    monkeypatch.setattr(passages, "TEXT_BYTES_PER_BUCKET", 10_000, raising=False)
    rng, texts, expected = random.Random(6), {}, []
    single_seed_edits = [4, 9, 14, 19, *range(28, 54, 5)]
    for size, positions in [
        (51, [7, 43]),
        (60, [30, 38, 46, 54]),
        (60, range(5, 60, 10)),
        (58, single_seed_edits),
    ] * 10:
        source = generate_unique_words(rng, size)
        source_id = len(texts)
        texts |= {
            source_id: " ".join(source),
            source_id + 1: " ".join(replace_words(source, positions)),
        }
        expected.append(
            (
                source_id + 1,
                0,
                size,
                source_id,
                0,
                pytest.approx(1 - len(positions) / size),
            )
        )
    assert (
        sorted(
            collect_sorted_tuples(
                passages.find_passages(documents(spark, texts)).drop("text_hash")
            )
        )
        == expected
    )


def test_near_duplicate_matches_source_despite_earlier_partial_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(contexts, "SEEDS_PER_TILE_SIDE", 4)
    rng, texts, expected = random.Random(7), {}, []
    for size, positions, padding in [
        (60, [30], 0),
        (60, [30], 40),
        (51, [7, 43], 40),
        (60, range(12, 56, 6), 40),
    ]:
        source = generate_unique_words(rng, size)
        source_id = len(texts) + 6
        for part in [
            *[source[:49], source[11:], source[5:54]] * 2,
            source,
            replace_words(source, positions),
        ]:
            texts[len(texts)] = " ".join(
                generate_unique_words(rng, padding)
                + part
                + generate_unique_words(rng, padding)
            )
        identity = pytest.approx(1 - len(positions) / size)
        expected.append(
            (source_id + 1, padding, padding + size, source_id, padding, identity)
        )
    short = generate_unique_words(rng, 44)
    longer = [
        *short[:14],
        *generate_unique_words(rng, 3),
        *short[14:30],
        *generate_unique_words(rng, 3),
        *short[30:],
    ]
    texts |= {
        100 + i: " ".join(part)
        for i, part in enumerate([short[:30], short[14:], short, longer])
    }
    expected.append((103, 0, 50, 102, 0, pytest.approx(44 / 50)))
    assert (
        sorted(
            collect_sorted_tuples(
                passages.find_passages(documents(spark, texts)).drop("text_hash")
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_identity", [0.5, 0.7, 0.8, 0.95])
def test_candidate_spans_cover_every_aligned_passage(min_identity):
    rng = random.Random(8)
    rules = PassageRules(min_identity=min_identity)
    count = 0
    k = rules.anchor_words
    for _ in range(300):
        source = generate_unique_words(rng, 150)
        target, weights = [], [3 * min_identity, *[1 - min_identity] * 3]
        for word in source:
            target += rng.choices([[word], [], ["edit"], [word, "edit"]], weights)[0]
        positions = {tuple(source[y : y + k]): y for y in range(len(source) - k + 1)}
        chain = [
            (x, positions[ngram], k)
            for x in range(len(target))
            if (ngram := tuple(target[x : x + k])) in positions
        ]
        spans = find_candidate_spans(
            [(x, x + k) for x, _, _ in chain], rules.min_words, rules
        )
        for passage in align_chain(target, source, chain, rules):
            assert any(
                start <= passage.start and passage.end <= end for start, end in spans
            )
            count += 1
    assert count > 50
    assert (
        find_candidate_spans([(0, 4), (40, 70), (110, 114)], 50, PassageRules()) == []
    )


def capture_results(monkeypatch, func_name):
    """Spy on a function in ``passages`` and return a list that collects its return values."""
    results = []
    original = getattr(passages, func_name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(passages, func_name, spy)
    return results


def test_shuffles_seeds_in_batches_and_deletes_temp_files(spark, monkeypatch):
    monkeypatch.setattr(passages, "TEXT_BYTES_PER_BUCKET", 1_000)
    rng = random.Random(9)
    mapped_dfs = capture_results(monkeypatch, "map_texts")
    texts = {doc_id: " ".join(generate_unique_words(rng, 107)) for doc_id in range(39)}
    passages_df = passages.find_passages(documents(spark, texts | {39: texts[0]}))
    assert collect_sorted_tuples(passages_df.drop("text_hash")) == [
        (39, 0, 107, 0, 0, 1.0)
    ]
    shuffled_dfs = [df for df in mapped_dfs if "bucket" in df.columns]
    seed_counts = [
        sum(len(row.seed) // 8 for row in df.collect()) for df in shuffled_dfs
    ]
    assert sum(seed_counts) == 4000 and max(seed_counts) < 1600
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert not [
        path
        for name in ("matches", "region-seeds")
        for path in checkpoint_dir.glob(f"*/{name}-*/**/*.parquet")
    ]


def test_packed_seeds_compress_well_with_distinct_doc_ids_per_bucket():
    rng, count = np.random.default_rng(14), 3000
    seeds = {
        "doc_id": np.arange(count) - 5,
        "start": rng.integers(2000, size=count, dtype=np.int32),
        "length": np.full(count, 8, np.int32),
        "seed": rng.integers(-(2**63), 2**63, size=count),
    }
    packed = pa.table(
        passages._pack_by_bucket(seeds, np.arange(count) // 700, np.arange(count))
    )
    unpacked = passages._unpack_columns(packed, passages._SEED_TYPES)
    assert all(np.array_equal(unpacked[name], column) for name, column in seeds.items())
    assert (
        len(
            pa.compress(
                b"".join(row[name] for row in packed.to_pylist() for name in seeds),
                "lz4",
            )
        )
        < 12 * count
    )
    empty = np.arange(0)
    assert (
        len(
            pa.table(
                passages._pack_by_bucket(
                    {name: column[:0] for name, column in seeds.items()}, empty, empty
                )
            )
        )
        == 0
    )


def test_overlap_below_min_length_yields_no_candidate_pairs(spark, monkeypatch):
    rng = random.Random(10)
    pair_dfs = capture_results(monkeypatch, "candidate_pairs")
    parts = [generate_unique_words(rng, 46), ["again"] * 46] * 20
    texts = {
        n: " ".join(
            generate_unique_words(rng, 30) + part + generate_unique_words(rng, 30)
        )
        for n, part in enumerate(parts, 100)
    }
    # Earlier documents contain the surrounding words, so only a pairwise comparison can rule out a passage.
    texts |= {
        n - 100: " ".join(text.split()[:30] + text.split()[-30:])
        for n, text in texts.items()
    }
    passages_df = passages.find_passages(documents(spark, texts))
    assert collect_sorted_tuples(passages_df) == []
    assert pair_dfs[0].filter("source_id >= 100").count() == 0


def test_pairs_near_duplicates_with_all_sources_without_quadratic_row_growth(
    spark, monkeypatch
):
    monkeypatch.setattr(contexts, "PAGES_PER_BLOCK_SIDE", 40, raising=False)
    pair_dfs = capture_results(monkeypatch, "candidate_pairs")
    stored_dfs = capture_results(monkeypatch, "stored")
    words = generate_unique_words(random.Random(12), 60)
    max_row_counts = []
    for n_copies in (30, 60):
        parts = [
            words[:49],
            words[11:],
            *[words] * n_copies,
            *[replace_words(words, [30])] * n_copies,
        ]
        # Give each near-duplicate a unique word so that it is not an exact duplicate of the previous one.
        texts = {
            doc_id: " ".join(part).replace("not-", f"not-{doc_id}-")
            for doc_id, part in enumerate(parts)
        }
        passages_df = passages.find_passages(documents(spark, texts))
        identities = [1.0] * (n_copies - 1) + [pytest.approx(59 / 60)] * n_copies
        expected = [
            (doc_id, 0, 60, 2, 0, identity)
            for doc_id, identity in enumerate(identities, 3)
        ]
        assert sorted(collect_sorted_tuples(passages_df.drop("text_hash"))) == expected
        max_row_counts.append(max(df.count() for df in [pair_dfs[-1], *stored_dfs]))
    assert max_row_counts[1] < 2.1 * max_row_counts[0]
    blocks_df = contexts.partition_pairs_into_blocks(pair_dfs[-1])
    pairs = sorted(
        collect_sorted_tuples(
            blocks_df.filter("doc_id >= 2").selectExpr("explode(targets)", "doc_id")
        )
    )
    assert pairs == [
        (target, source) for target in range(62, 122) for source in range(2, target)
    ]
    assert (
        blocks_df.count() < len(pairs) / 5
        and blocks_df.groupBy("block").count().filter("count > 100").isEmpty()
    )


def test_drops_only_nested_passages_from_block():
    expected = [(0, 60, 7, 0.9, 2), (10, 70, 0, 1.0, 5), (70, 120, 0, 1.0, 4)]
    nested = [(0, 60, 0, 1.0, 3), (0, 59, 0, 1.0, 1), (20, 70, 0, 1.0, 1)]
    assert list(passages._drop_nested_passages(iter(nested + expected))) == expected


def test_sources_and_targets_are_shuffled_in_separate_steps(
    spark, monkeypatch, tmp_path
):
    shared = " ".join(generate_unique_words(random.Random(13), 60))
    scan_counts = []
    original = tasks._stored_at
    documents(spark, {1: shared, 2: shared}).write.parquet(str(tmp_path / "texts"))

    def count_text_scans(path, df, *args):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        scan_counts.append(plan.getvalue().count("text:string"))
        return original(path, df, *args)

    monkeypatch.setattr(tasks, "_stored_at", count_text_scans)
    passages_df = passages.find_passages(spark.read.parquet(str(tmp_path / "texts")))
    assert collect_sorted_tuples(passages_df.drop("text_hash")) == [
        (2, 0, 60, 1, 0, 1.0)
    ]
    assert max(scan_counts) == 1
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("*/excerpts-*/**/*.parquet")
    )


@pytest.mark.parametrize("min_identity", [0.5, 0.7, 0.8, 0.95])
def test_context_filter_has_no_false_negatives(min_identity):
    rng = random.Random(11)
    rules = PassageRules(min_identity=min_identity)
    count = 0
    k = rules.seed_words
    for _ in range(200):
        source = generate_unique_words(rng, rng.choice([55, 70, 100, 250]))
        target, weights = generate_unique_words(rng, rng.randrange(60)), [
            4 * min_identity,
            *[1 - min_identity] * 3,
        ]
        for word in source:
            target += rng.choices([[word], [], ["edit"], [word, "edit"]], weights)[0]
        positions = {tuple(source[y : y + k]): y for y in range(len(source) - k + 1)}
        chain = [
            (x, positions[ngram], k)
            for x in range(len(target))
            if (ngram := tuple(target[x : x + k])) in positions
        ]
        if align_chain(target, source, chain, rules):
            match_starts = [
                (x, y) for x, y, _ in chain if (x - 1, y - 1, k) not in chain
            ]
            assert any(
                is_candidate_pair(target, source, x, y, rules) for x, y in match_starts
            )
            count += 1
    assert count > 30


def is_candidate_pair(target, source, x, y, rules):
    columns = {
        "doc_id": [2, 1],
        "text": [" ".join(target), " ".join(source)],
        "seeds": [[{"start": x}], [{"start": y}]],
    }
    (seed_contexts,) = contexts._extract_contexts(
        rules, [pa.RecordBatch.from_pydict(columns)]
    )
    tile = pa.table(
        seed_contexts
        | {"is_target": [True, False], "is_source": [False, True], "follows": [0, 0]}
    )
    return len(contexts._filter_candidate_pairs(rules, tile)["doc_id"]) == 1


def chain_score(chain, gap_cost):
    gaps = sum(
        x - (px + n) + y - (py + n)
        for (px, py, n), (x, y, _) in zip(chain, chain[1:], strict=False)
    )
    return sum(n for _, _, n in chain) - gap_cost * gaps


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_recurrence(seed):
    rng = random.Random(seed)
    rules = PassageRules(max_gap=1000, gap_cost=0.1)
    fragments = sorted(
        {
            (rng.randrange(300), rng.randrange(300), rng.randint(1, 20))
            for _ in range(60)
        }
    )
    best_scores = {}
    for x, y, n in fragments:
        predecessors = [
            (px + pn, py + pn, score) for (px, py, pn), score in best_scores.items()
        ]
        best_scores[x, y, n] = n + max(
            [
                0,
                *(
                    s - 0.1 * (x - ex + y - ey)
                    for ex, ey, s in predecessors
                    if ex <= x and ey <= y
                ),
            ]
        )
    chains = find_collinear_chains(fragments, rules)
    assert chain_score(chains[0], 0.1) == pytest.approx(max(best_scores.values()))
    assert sorted(fragment for chain in chains for fragment in chain) == fragments


def test_alignment_extends_past_seeds_and_stops_at_unrelated_words():
    rng = random.Random(4)
    source = generate_unique_words(rng, 100)
    target = [
        word if pos % 7 != 6 else "edit" for pos, word in enumerate(source[:69])
    ] + generate_unique_words(rng, 30)
    ((start, end, source_start, identity),) = align_chain(
        target + source[-1:], source, [(28, 28, 6)], PassageRules()
    )
    assert (start, end, source_start, identity) == (0, 69, 0, pytest.approx(60 / 69))
    assert align_chain(target, source, [(70, 70, 8)], PassageRules()) == []


def test_edge_case_rows(spark):
    rng = random.Random(5)
    long = " ".join(generate_unique_words(rng, 200_000))
    short = " ".join(generate_unique_words(rng, 50))
    texts = [
        (1, None),
        (2, ""),
        (-3, long),
        (4, f"{long} end"),
        (5, short),
        (5, short),
        (None, short),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, (6, short), (6, short), (6, "another text")])
    )
    cleaned_df = passages.remove_passages(docs_df, passages.find_passages(docs_df))
    assert cleaned_df.columns == [*docs_df.columns, "removed_words"]
    assert collect_sorted_tuples(
        cleaned_df.filter("removed_words > 0").select("doc_id", "text", "row")
    ) == [
        (4, "end", "extra"),
        (6, "", "extra"),
        (6, "", "extra"),
    ]
    assert cleaned_df.count() == 10 and cleaned_df.filter("text IS NULL").count() == 1


def test_empty_table(spark):
    docs_df = documents(spark, {})
    assert (
        collect_sorted_tuples(
            passages.remove_passages(docs_df, passages.find_passages(docs_df))
        )
        == []
    )


def test_query_finds_every_exact_repeat(spark):
    data_dir = get_supplied_data_dir("sf0.01")
    texts = dict(
        collect_sorted_tuples(
            queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )
    covered = get_covered_positions(
        queries.substring_dedup(spark, data_dir).selectExpr(
            "doc_id", "inline(passages)"
        )
    )
    assert covered >= find_repeated_word_positions(texts, 50)
    assert {doc_id for doc_id, _ in covered} <= {
        doc_id for doc_id, _ in find_repeated_word_positions(texts, 8)
    }
