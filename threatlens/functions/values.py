"""Null handling and safe casts for manually entered text. Unparseable strings return null instead of raising."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit, nanvl, nullif, try_divide, when
from pyspark.sql.types import ArrayType, DataType

from threatlens.functions.times import feed_time
from threatlens.schemas import DOUBLE, FLAG, INT, LONG, TEXT, TIME

# Spark's casts also accept NaN, Infinity, hexadecimal and suffixes such as 1d; these patterns don't.
INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_ZERO_PATTERN = r"\A *[+-]?[0.]++(?:[eE ]|\z)"


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null so that aggregations ignore both."""
    return nanvl(number, lit(None).cast("double"))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return text.rlike(r"\A\s*+\z")


def literal_array(values: Sequence, kind: DataType = TEXT) -> Column:
    """Build an array of strings or numbers as a single literal in the query plan, regardless of length."""
    return from_json(lit(json.dumps(list(values))), ArrayType(kind))


def literal_at_index(values: Sequence, index: Column, kind: DataType = TEXT) -> Column:
    """Return the literal at a zero-based index, or null if the index is out of bounds."""
    return get(literal_array(values, kind), index.cast("int"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def to_double(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Return null on overflow."""
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def to_whole(text: Column, kind: DataType = LONG) -> Column:
    """Parse an integral value (including ``2019.0`` and ``2e3``) within the range of ``kind``.

    The value is cast via an exact decimal because a double can't represent every 64-bit integer. The
    double is only used to guard that cast against extreme exponents.
    """
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = text.try_cast("decimal(38,19)")
    return (
        when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN), lit(0).cast(kind))
        .when(
            magnitude.between(1.0, 1e19) & (decimal_value % 1 == 0),
            decimal_value.try_cast(kind),
        )
    )


def to_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse the string as the data type ``kind``. Empty strings become null."""
    if kind == TEXT:
        return empty_as_null(text)
    if kind == DOUBLE:
        return to_double(text)
    if kind in (INT, LONG):
        return to_whole(text, kind)
    if kind == FLAG:
        return to_flag(text)
    if kind == TIME:
        return feed_time(text)
    raise TypeError(f"text can't be read as {kind.simpleString()}")
