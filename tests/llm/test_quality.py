"""Tests for quality rules against hand-computed values and reference SQL. All texts are synthetic."""

import random
import re

from tests.llm.corpus import (
    assert_matches_sql_on_tables,
    documents,
    generate_unique_words,
    add_conflicting_columns,
)
from tests.support import (
    physical_plan,
    records,
    get_supplied_data_dir,
    collect_sorted_tuples,
)
from threatlens.llm import queries, queries_sql
from threatlens.llm.quality import QualityRules, clean_lines

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def test_line_rules_apply_before_document_rules(spark):
    prose = " ".join(generate_unique_words(random.Random(1), 60)) + "."
    noise_lines = [
        "Home | News | Shop.",
        "Read more.",
        "© 2020 Nobody. All Rights Reserved.",
        "no sentence ends here",
        "BUY!! NOW!! $$$",
    ]
    texts = {
        1: "\n".join([noise_lines[0], prose, "", *noise_lines[1:], "Bye.", "Bye."]),
        2: "\n".join([*noise_lines, "Bye."]),
    }
    mostly_prose, mostly_noise = records(
        clean_lines(documents(spark, texts)).orderBy("doc_id")
    )
    assert (mostly_prose["clean_text"], mostly_prose["n_lost_words"]) == (
        f"{prose}\nBye.",
        21,
    )
    assert [
        mostly_prose[f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [2, 1, 2]
    assert (
        mostly_prose["kept"]
        and not mostly_noise["kept"]
        and not mostly_noise["base_failed"]
    )
    lenient_df = clean_lines(
        documents(spark, texts),
        QualityRules(max_lost_percent=100, boilerplate_phrases=()),
    )
    assert (
        collect_sorted_tuples(lenient_df.select("kept", "n_boilerplate_lines"))
        == [(True, 0)] * 2
    )


def test_edge_case_rows(spark):
    long_text = " ".join(generate_unique_words(random.Random(2), 150_000))
    texts = [
        (None, None),
        (1, ""),
        (2, " \n\t\n \n"),
        (3, "a b 🙂\x0b<c>\r\n \nx\nx\nx\r"),
        (4, "a a a a a a"),
        (4, "a a a a a a"),
        (5, "a b c d e X a b\nc d e Y A b c d e"),
        (6, f"{long_text} {long_text}"),
    ]
    assert collect_sorted_tuples(
        clean_lines(add_conflicting_columns(documents(spark, texts))).select(
            "doc_id", *BASE_COLUMNS
        )
    ) == [
        (None, 0, 0, 0, 0, 0, True, False),
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        (3, 6, 10, 2, 1, 0, True, False),
        (4, 6, 6, 0, 0, 6, True, False),
        (4, 6, 6, 0, 0, 6, True, False),
        (5, 17, 17, 0, 0, 10, True, False),
        (6, 300_000, 2 * len(long_text.replace(" ", "")), 0, 0, 300_000, True, False),
    ]
    assert collect_sorted_tuples(clean_lines(documents(spark, {}))) == []


def test_random_texts_match_sql(spark):
    rng = random.Random(3)
    parts = [
        "a ",
        "a ",
        "b ",
        "b. ",
        "\n",
        "\n",
        "| ",
        "é# ",
        "!!",
        " > ",
        "sign in ",
        "©",
        "\t",
    ]
    docs_df = documents(
        spark,
        {
            n: "".join(rng.choices(parts[: rng.randint(3, 13)], k=n % 60))
            for n in range(1500)
        },
    )
    assert_matches_sql_on_tables(
        clean_lines(docs_df), queries_sql.CLEANED_LINES, documents=docs_df
    )


def test_query_matches_sql_without_python_udfs_or_shuffle(spark):
    data_dir = get_supplied_data_dir("sf0.01")
    docs_df = queries.read_corpus_table(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", physical_plan(clean_lines(docs_df))
    )
    assert_matches_sql_on_tables(
        queries.quality_rules(spark, data_dir),
        queries_sql.CLEANED_LINES,
        documents=docs_df,
    )
