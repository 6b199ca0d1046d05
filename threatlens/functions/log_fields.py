"""Parse and normalize feed event fields from log record values.

The ``parse_*`` functions return null for missing or invalid values; the others apply defaults.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    replace,
    rint,
    substring,
    transform,
    try_element_at,
    when,
)

from threatlens.functions.json_values import TEXT_SEPARATOR, JsonValue, decoded_tokens
from threatlens.functions.times import feed_time, truncate_to_second
from threatlens.functions.values import (
    INTEGER_PATTERN,
    literal_at_index,
    literal_array,
    empty_as_null,
)
from threatlens.schemas import INT

# (keyword, attack type) pairs in priority order. The first matching rule is used.
ATTACK_KEYWORDS = (
    ("ransom", "Ransomware"),
    ("ddos", "DDoS"),
    ("denial", "DDoS"),
    ("phish", "Phishing"),
    ("sql", "SQL Injection"),
    ("injection", "SQL Injection"),
    ("malware", "Malware"),
    ("trojan", "Malware"),
    ("mitm", "Man-in-the-Middle"),
    ("man in the middle", "Man-in-the-Middle"),
)
DEFAULT_ATTACK_TYPE = "Malware"

# Severity labels mapped to the feed's 1-10 scale.
SEVERITY_WORDS = {"critical": 8, "high": 8, "medium": 5, "low": 2}
LOWEST_SEVERITY = 1
DEFAULT_SEVERITY = 5
HIGHEST_SEVERITY = 10

BYTES_PER_GB = 2**30

# Non-string, non-null JSON values that are treated as a missing timestamp.
_MISSING_TIME_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")


def build_search_text(values: Iterable[JsonValue], decode_nested: bool) -> Column:
    """Concatenate ``values`` as lowercase text, with a separator that prevents matches across values.

    Objects and arrays contribute their raw JSON. With ``decode_nested``, they contribute their
    unescaped keys and values at every depth instead, omitting nulls.
    """

    def to_search_text(value: JsonValue) -> Column:
        is_nested = substring(value.text, 1, 1).isin("{", "[") & ~value.is_string()
        return (
            when(is_nested, decoded_tokens(value.text)).otherwise(value.text)
            if decode_nested
            else value.text
        )

    return lower(
        concat_ws(TEXT_SEPARATOR, *[to_search_text(value) for value in values])
    )


def find_first_keyword_index(text: Column, keywords: Sequence[str]) -> Column:
    """Return the zero-based index of the first entry in ``keywords`` found in the lowercase text, or null."""
    matches = transform(
        literal_array([keyword.lower() for keyword in keywords]),
        lambda keyword: text.contains(keyword),
    )
    return literal_at_index(
        [None, *range(len(keywords))], array_position(matches, True), INT
    )


def infer_attack_type(
    text: Column,
    rules: Sequence[tuple[str, str]] = ATTACK_KEYWORDS,
    default: str = DEFAULT_ATTACK_TYPE,
) -> Column:
    """Infer the attack type from lowercase text. Priority follows ``rules`` order, not position in the text."""
    rule_index = find_first_keyword_index(text, [keyword for keyword, _ in rules])
    return coalesce(
        literal_at_index([attack for _, attack in rules], rule_index), lit(default)
    )


def lacks_time(value: JsonValue) -> Column:
    """Return whether the value is absent, null, empty, 0 or false."""
    return (
        value.text.isNull()
        | (value.text == "")
        | (value.text.isin(*_MISSING_TIME_VALUES) & ~value.is_string())
    )


def parse_log_time(text: Column) -> Column:
    """Parse the first 19 characters as a UTC timestamp, ignoring fractional seconds and any zone offset."""
    return feed_time(replace(substring(text, 1, 19), lit("T"), lit(" ")))


def normalize_timestamp(value: JsonValue, received_at: Column) -> Column:
    """Return the event timestamp, defaulting to ``received_at`` if missing. Invalid values become null."""
    return when(lacks_time(value), truncate_to_second(received_at)).otherwise(
        parse_log_time(value.text)
    )


def parse_text_severity(text: Column) -> Column:
    """Parse an integer or a case-insensitive severity label, without clamping."""
    severity_map = map_from_arrays(
        lit(list(SEVERITY_WORDS)), lit(list(SEVERITY_WORDS.values()))
    )
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("double")).otherwise(
        try_element_at(severity_map, lower(text))
    )


def parse_json_severity(value: JsonValue) -> Column:
    """Parse a JSON value as a severity, without clamping. Booleans map to the lowest severity."""
    unquoted = when(value.text.isin("true", "false"), float(LOWEST_SEVERITY)).otherwise(
        value.text.try_cast("double")
    )
    return coalesce(parse_text_severity(value.text), when(~value.is_string(), unquoted))


def normalize_severity(level: Column) -> Column:
    """Clamp the severity to the feed's scale and truncate it to an integer, using the default for null."""
    severity = coalesce(level, lit(DEFAULT_SEVERITY))
    return least(greatest(severity, lit(LOWEST_SEVERITY)), lit(HIGHEST_SEVERITY)).cast(
        "int"
    )


def bytes_to_gb(byte_count: Column) -> Column:
    """Convert bytes to gigabytes, rounded half to even at four decimal places. Null becomes 0.

    Dividing by a power of two is exact, so ``rint`` handles ties correctly without decimal arithmetic.
    """
    return coalesce(rint(byte_count / BYTES_PER_GB * 1e4) / 1e4, lit(0.0))


def text_field(value: JsonValue, if_absent: str | None = None) -> Column:
    """Return the value as a string, null if it is null or empty, or ``if_absent`` if its key is missing."""
    return when(value.is_absent(), if_absent).otherwise(empty_as_null(value.text))
