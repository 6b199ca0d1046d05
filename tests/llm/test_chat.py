"""Tests for reply tree ranking and the chat template. All chat turns are synthetic."""

import random
import re

from pyspark.sql.functions import col

from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import physical_plan, records, collect_sorted_tuples
from threatlens.llm import chat

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_conversations(formatted_df):
    """Return the parsed turns and loss span texts, keyed by ``(conv_id, branch)``."""
    turns = chat.parse_turns(col("text"))
    loss_texts = chat.extract_loss_texts(col("text"), col("loss_spans"))
    rows = records(
        formatted_df.select(
            "conv_id", "branch", turns.alias("turns"), loss_texts.alias("learned")
        )
    )
    return {
        (row["conv_id"], row["branch"]): (
            [tuple(turn.values()) for turn in row["turns"]],
            row["learned"],
        )
        for row in rows
    }


def test_formats_highest_scoring_branch(spark):
    messages = [
        (1, 1, None, "user", "é?", None),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "a </s> b", 0.9),
        (1, 4, 2, "user", "fine", 1.0),
    ]
    formatted_df = chat.format_reply_trees(create_df(spark, messages, MESSAGES_SCHEMA))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(formatted_df)
    )
    assert records(formatted_df) == [
        {
            "conv_id": 1,
            "leaf_id": 3,
            "branch": 1,
            "score": 0.9,
            "text": "<s>[ROLE]user[/ROLE]é?</s>[ROLE]assistant[/ROLE]a <\\/s> b</s>",
            "loss_spans": [{"start": 49, "length": 9}],
        }
    ]


def test_branch_ranking_matches_reference_on_random_trees(spark):
    rng, messages, expected = random.Random(1), [], {}
    for conv_id in range(12):
        paths = {0: []}
        for message_id in range(1, rng.randrange(2, 60)):
            parent = (
                rng.randrange(max(message_id - 3, 1), message_id)
                if message_id > 1
                else 0
            )
            message = (
                conv_id,
                message_id,
                parent,
                rng.choice(["user", "assistant"]),
                f"m{message_id}",
                rng.randrange(3),
            )
            paths[message_id] = [*paths[parent], message]
            messages.append(message)
        parents = {path[-1][2] for path in paths.values() if path}
        leaf_paths = [
            path for message_id, path in paths.items() if message_id not in parents
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(message[5] for message in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        for branch, path in enumerate(leaf_paths, 1):
            turns = [message[3:5] for message in path]
            expected[conv_id, branch] = (
                turns,
                [text for role, text in turns if role == "assistant"],
            )
    df = create_df(spark, messages, MESSAGES_SCHEMA)
    assert (
        parse_formatted_conversations(chat.format_reply_trees(df, branches=None))
        == expected
    )
    assert parse_formatted_conversations(chat.format_reply_trees(df, 2)) == {
        key: path for key, path in expected.items() if key[1] <= 2
    }


def test_template_round_trips_arbitrary_text_and_roles(spark):
    parts = [
        "<s>",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "<|",
        *"<[\\\\/|\n🙂$",
        "s>",
        "/s>",
        "ROLE]",
        "/INST]",
        "$1",
    ]
    rng = random.Random(2)

    def generate_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    turns = [
        (
            n // 5,
            n % 5,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(3000)
    ]
    formatted_df = chat.format_reply_trees(
        chat.turns_to_messages(create_df(spark, turns, TURNS_SCHEMA))
    )
    for (conv_id, _), (parsed_turns, loss_texts) in parse_formatted_conversations(
        formatted_df
    ).items():
        assert parsed_turns == [
            turn[2:] for turn in turns[5 * conv_id : 5 * conv_id + 5]
        ]
        assert loss_texts == [
            text for role, text in parsed_turns if role == "assistant"
        ]
    markers = {
        tuple(re.findall(r"</?s>|<\||\[/?(?:ROLE|INST)]", text))
        for (text,) in collect_sorted_tuples(formatted_df.select("text"))
    }
    assert markers == {("<s>", *["[ROLE]", "[/ROLE]", "</s>"] * 5)}


def test_handles_edge_case_turns(spark):
    edge_cases = [
        (1, None, "assistant", "last"),
        (1, 5, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
    ]
    long_chat_turns = [(2, turn, "assistant", str(turn)) for turn in range(700)] + [
        (3, 0, "assistant", "ж" * 2_000_000)
    ]
    df = create_df(
        spark,
        [
            *edge_cases,
            (1, 2, "assistant", ""),
            (None, 0, "user", "nowhere"),
            *long_chat_turns,
        ],
        TURNS_SCHEMA,
    )
    parsed = parse_formatted_conversations(
        chat.format_reply_trees(
            add_conflicting_columns(chat.turns_to_messages(add_conflicting_columns(df)))
        )
    )
    expected_turns = [
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("", ""),
        ("assistant", "last"),
    ]
    assert parsed.pop((1, 1)) == (expected_turns, ["", "last"])
    assert [text for key in sorted(parsed) for text in parsed[key][1]] == [
        turn[3] for turn in long_chat_turns
    ]


def test_handles_orphans_cycles_duplicates_and_missing_scores(spark):
    messages = [
        (1, 1, 99, "user", "orphan", float("nan")),
        (1, 1, 99, "user", "orphan", float("nan")),
        (1, 2, None, "user", "scored", -5.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (3, 1, 1, "user", "own parent", 1.0),
        (4, None, None, "user", "no id", 1.0),
    ]
    parsed = parse_formatted_conversations(
        chat.format_reply_trees(
            create_df(spark, messages, MESSAGES_SCHEMA), branches=None
        )
    )
    assert parsed == {
        (1, 1): ([("user", "scored")], []),
        (1, 2): ([("user", "orphan")], []),
    }


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            chat.format_reply_trees(
                chat.turns_to_messages(create_df(spark, [], TURNS_SCHEMA))
            )
        )
        == []
    )
