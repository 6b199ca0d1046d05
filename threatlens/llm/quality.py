"""Rule-based quality filtering: drop non-prose lines, then reject documents that lose too many words.

Implemented entirely as projections of built-in functions, with no shuffle. The cost per text is
O(n log n) in its word count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threatlens.llm.expressions import let, total
from threatlens.llm.words import word_count, words
from threatlens.operators.shaping import evaluate_once

SYMBOLS = "#*$%&|<>"
NOISE = (*SYMBOLS, "!!", "??")
# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
SENTENCE_END = "[.!?…。！？؟।]"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", " > ", " » ", "›", "•", "·")
# Lowercase link and button labels, and phrases from legal and technical notices.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    A line fails as navigation if it has two or more menu separators and at most ``words_per_separator``
    words per separator, or a navigation phrase and at most ``navigation_words`` words. It fails as
    boilerplate if it has a boilerplate phrase and at most ``boilerplate_words`` words. It fails on
    punctuation if it has no sentence-ending mark, or more than ``max_marks_percent`` symbols and
    doubled ``!`` or ``?`` per hundred words.
    """

    words_per_separator: int = 6
    navigation_words: int = 6
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_marks_percent: int = 40
    max_lost_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to each row's full ``text`` and return its ``doc_id``, metrics and cleaned text.

    Raw text metrics: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, non-blank lines that duplicate an earlier one; ``n_repeat_words``, words in repeated
    n-grams; and ``base_failed``, true if there are too few words or too many repeated ones.

    Cleaning results: the number of distinct lines that failed each rule (``n_navigation_lines`` etc.);
    ``clean_text``, with failed, duplicate and blank lines removed; ``n_lost_words``; and ``kept``,
    true unless the base checks failed or too large a fraction of the words was removed.

    Null text is treated as empty and fails the base checks. Rows are evaluated independently, even with
    duplicate or null ids. Other columns are ignored, and an empty input produces an empty result.
    """
    df = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    lines = transform(
        split("text", "\n"),
        lambda line: struct(line.alias("line"), words(line).alias("words")),
    )
    df = evaluate_once(df, lines=F.filter(lines, lambda line: size(line["words"]) > 0))
    df = evaluate_once(
        df,
        base=let(
            flatten("lines.words"),
            lambda all_words: _compute_base_metrics(all_words, rules),
        ),
        judged=transform(
            array_distinct("lines.line"), lambda line: _evaluate_line(line, rules)
        ),
    )
    valid_lines = F.filter("judged", lambda line: line["fault"].isNull())
    n_words = col("base.n_words")
    n_repeat_words = col("base.n_repeat_words")
    n_lost_words = n_words - total(valid_lines, lambda line: line["n_words"])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return df.select(
        "doc_id",
        "base.n_words",
        "base.word_chars",
        regexp_count("text", lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (size("lines") - size("judged")).cast("long").alias("n_dup_lines"),
        "base.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (100 * n_lost_words <= rules.max_lost_percent * n_words)).alias(
            "kept"
        ),
        *[
            _count_failed_lines(reason).alias(f"n_{reason}_lines")
            for reason in FAILURE_REASONS
        ],
        n_lost_words.alias("n_lost_words"),
        array_join(valid_lines["line"], "\n").alias("clean_text"),
    )


def _count_failed_lines(reason: str) -> Column:
    return size(
        F.filter("judged.fault", lambda line_reason: line_reason == reason)
    ).cast("long")


def _count_occurrences(text: Column, substrings: str | tuple[str, ...]) -> Column:
    """Count all occurrences of the substrings from the change in byte length when each is removed."""
    n_bytes = octet_length(text)
    counts = [
        (n_bytes - octet_length(replace(text, lit(substring))))
        / len(substring.encode())
        for substring in substrings
    ]
    return sum(counts[1:], counts[0]).cast("long")


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of ``line``, ``n_words`` and ``fault``, which is the first failed rule or null."""

    def contains_any(phrases: tuple[str, ...]) -> Column:
        phrase_array = array(*map(lit, phrases)).cast("array<string>")
        return let(
            lower(line),
            lambda lowercased: exists(
                phrase_array, lambda phrase: lowercased.contains(phrase)
            ),
        )

    def apply_rules(stats: Column) -> Column:
        n_words = stats["n_words"]
        n_separators, n_noise_marks = (
            when(stats["has_marks"], _count_occurrences(line, marks))
            for marks in (MENU_SEPARATORS, NOISE)
        )
        is_menu = n_separators >= greatest(n_words / rules.words_per_separator, lit(2))
        is_noisy = 100 * n_noise_marks > rules.max_marks_percent * n_words
        failure_reason = (
            when(
                is_menu
                | (
                    (n_words <= rules.navigation_words)
                    & contains_any(rules.navigation_phrases)
                ),
                "navigation",
            )
            .when(
                (n_words <= rules.boilerplate_words)
                & contains_any(rules.boilerplate_phrases),
                "boilerplate",
            )
            .when(is_noisy | ~line.rlike(SENTENCE_END), "punctuation")
        )
        return struct(
            line.alias("line"), n_words.alias("n_words"), failure_reason.alias("fault")
        )

    has_marks = line.rlike(
        f"[{''.join(mark.strip() for mark in (*MENU_SEPARATORS, *NOISE))}]"
    )
    return let(
        struct(word_count(line).alias("n_words"), has_marks.alias("has_marks")),
        apply_rules,
    )


def _compute_base_metrics(all_words: Column, rules: QualityRules) -> Column:
    return struct(
        size(all_words).cast("long").alias("n_words"),
        F.length(concat_ws("", all_words)).cast("long").alias("word_chars"),
        _count_repeated_words(all_words, rules.repeat_window).alias("n_repeat_words"),
    )


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Candidate duplicates are found by hash, and only those are compared as text. The truncated n-grams
    at the end of the text all have different lengths, so they never match another.
    """

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(all_words, start + 1, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(ngram_size)),
        )
        return total(lengths, lambda length: length)

    def count_from_hashes(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 31).bitwiseOR(start)
        )
        candidates = transform(
            _find_duplicates_by_key(keys, lambda key: shiftright(key, 31)), decode_ngram
        )
        starts = sort_array(
            _find_duplicates_by_key(candidates, lambda ngram: ngram["text"])["start"]
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    ngrams = arrays_zip(
        *[
            F.slice(all_words, offset + 1, size(all_words))
            for offset in range(ngram_size)
        ]
    )
    return let(transform(ngrams, lambda ngram: xxhash64(ngram)), count_from_hashes)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. The items' natural sort order must be by ``key`` first."""

    def find_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), find_duplicates)
