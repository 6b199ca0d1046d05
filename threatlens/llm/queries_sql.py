"""DuckDB SQL equivalents of :mod:`threatlens.llm.queries`, run against a view named ``documents``."""

from threatlens.llm.quality import (
    BOILERPLATE_PHRASES,
    MENU_SEPARATORS,
    NAVIGATION_PHRASES,
    SENTENCE_END,
    SYMBOLS,
)
from threatlens.llm.words import WORD_PATTERN

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _count_matches_sql(column: str, pattern: str) -> str:
    return f"len(regexp_extract_all({column}, '{pattern}'))"


def _contains_any_sql(phrases: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(f"contains(lower(line), '{phrase}')" for phrase in phrases)
        + ")"
    )


JACCARD_COMPONENTS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '{WORD_PATTERN}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(w) - 4, 1)), lambda i: array_to_string(w[i + 1:i + 5], ' '))) AS s
    FROM worded WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT own, other FROM (
        SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (s) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2)
    JOIN sizes x ON own = x.doc_id JOIN sizes y ON other = y.doc_id WHERE 100 * common >= 80 * (x.n + y.n - common)),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON node = own)
SELECT doc_id, n AS n_shingles, min(node) AS component_id, (SELECT count(*) FROM links WHERE own = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

_SEPARATOR_COUNT = " + ".join(
    f"len(string_split(line, '{sep}')) - 1" for sep in MENU_SEPARATORS
)

CLEANED_LINES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS w,
           string_split(whole, chr(10)) AS all_lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(w) - 4)) AS start,
           unnest(list_transform(range(len(w) - 4), lambda i: array_to_string(w[i + 1:i + 5], ' '))) AS five
    FROM texts),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS words FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
    GROUP BY 1),
lines AS (
    SELECT doc_id, line, min(place) AS place, count(*) AS times, {_count_matches_sql("line", WORD_PATTERN)} AS n
    FROM (SELECT doc_id, unnest(all_lines) AS line, unnest(range(len(all_lines))) AS place FROM texts)
    GROUP BY 1, 2),
judged AS (
    SELECT *, CASE
        WHEN {_SEPARATOR_COUNT} >= greatest(n / 6, 2) OR n <= 6 AND {_contains_any_sql(NAVIGATION_PHRASES)} THEN 'navigation'
        WHEN n <= 30 AND {_contains_any_sql(BOILERPLATE_PHRASES)} THEN 'boilerplate'
        WHEN 100 * {_count_matches_sql("line", f"[{SYMBOLS}]|!!|[?][?]")} > 40 * n OR NOT regexp_matches(line, '{SENTENCE_END}')
        THEN 'punctuation' END AS fault
    FROM lines WHERE n > 0),
cleaned AS (
    SELECT doc_id, coalesce(sum(times - 1), 0)::BIGINT AS n_dup_lines,
           count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
           count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(n) FILTER (fault IS NULL), 0)::BIGINT AS words_left,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (fault IS NULL), '') AS clean_text
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
       {_count_matches_sql("whole", f"[{SYMBOLS}]")} AS n_symbols, n_dup_lines, coalesce(repeated.words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * (n_words - words_left) <= 40 * n_words AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, n_words - words_left AS n_lost_words, clean_text
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeated USING (doc_id)"""
