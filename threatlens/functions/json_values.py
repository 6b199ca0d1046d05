"""Parse semi-structured JSON into Spark variants.

A key in a security log may be absent, null, a number, a string or an object, each with a different
meaning. A string or numeric schema loses these distinctions; variants preserve them. An absent
key is SQL null here, while an explicit JSON null is a variant that holds null.

Spark's parsers stop after the first value and ignore trailing content. To check that a line contains
exactly one value, it is parsed as ``[line, sentinel]``, and the sentinel must be the second element.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from threatlens.schemas import FLAG, TEXT, build_schema

# A top-level key (dots are treated literally) or a tuple of nested keys.
KeyPath = str | tuple[str, ...]

# Separates strings concatenated for searching, so that no keyword matches across a boundary.
TEXT_SEPARATOR = "\uffff"

# Randomized so that input lines cannot forge it. It never appears in the output.
_SENTINEL = f"seal_{uuid4().hex}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


class JsonValue(NamedTuple):
    """A variant and its text form: strings are unchanged, null stays null, and other values are serialized as JSON."""

    variant: Column
    text: Column

    def is_absent(self) -> Column:
        return self.variant.isNull()

    def is_string(self) -> Column:
        """Check for a JSON string (``"7.5"`` vs. ``7.5``). Expensive, so use it only when the text is ambiguous."""
        return schema_of_variant(self.variant) == "STRING"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole line."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_wrapped_json(line: Column) -> Column:
    """Parse ``[line, sentinel]`` as a variant for :func:`is_single_json_value` and :func:`unwrap_json`."""
    return try_parse_json(concat(lit("["), line, lit(f',"{_SENTINEL}"]')))


def is_single_json_value(wrapped: Column) -> Column:
    """Return whether the wrapped line contains exactly one JSON value."""
    return try_variant_get(wrapped, "$[1]", "string").eqNullSafe(_SENTINEL)


def unwrap_json(wrapped: Column) -> Column:
    """Extract the variant from a wrapped line that contains exactly one JSON value."""
    return try_variant_get(wrapped, "$[0]", "variant")


def starts_like_json_object(line: Column) -> Column:
    """Return whether the line starts with ``{``, ignoring leading whitespace."""
    return line.startswith("{") | line.rlike(r"\A\s++\{")


class ObjectReader:
    """Extract selected keys from JSON objects in a single pass over their text.

    This is about twice as fast as parsing the whole object and looking up each key, because
    most keys are absent and Spark throws an exception internally for every failed lookup.
    """

    def __init__(self, paths: Iterable[KeyPath]):
        self._top_keys = list(dict.fromkeys(_path_segments(path)[0] for path in paths))

    def parse(self, line: Column) -> Column:
        """Parse the line, returning null unless it starts like a JSON object."""
        item_schema = build_schema(
            **dict.fromkeys(self._top_keys, VariantType()), **{_SENTINEL: FLAG}
        )
        # Corrupt records can only be reported on the outermost object, so a wrapper is needed.
        wrapper_schema = build_schema(
            **{_SENTINEL: ArrayType(item_schema)}, corrupt=TEXT
        )
        wrapped = concat(
            lit(f'{{"{_SENTINEL}":['), line, lit(f',{{"{_SENTINEL}":true}}]}}')
        )
        return from_json(
            when(starts_like_json_object(line), wrapped), wrapper_schema, _STRICT_JSON
        )

    def is_object(self, parsed: Column) -> Column:
        """Return whether the parsed line contains exactly one JSON object."""
        return (
            parsed["corrupt"].isNull()
            & get(parsed[_SENTINEL], 1)[_SENTINEL].isNotNull()
        )

    def picked(self, parsed: Column) -> Column:
        """Return the selected keys as a struct, named by position because Spark field names are case-insensitive."""
        fields = {f"key_{index}": VariantType() for index in range(len(self._top_keys))}
        return get(parsed[_SENTINEL], 0).cast(build_schema(**fields, seal=FLAG))

    def first_present(
        self, selected_fields: Column, paths: Sequence[KeyPath]
    ) -> Column:
        """Return the variant at the first key path that is present, even if its value is JSON null."""
        return coalesce(
            *[self._member(selected_fields, path) for path in paths],
            lit(None).cast("variant"),
        )

    def _member(self, selected_fields: Column, path: KeyPath) -> Column:
        top_key, *nested_keys = _path_segments(path)
        value = selected_fields[f"key_{self._top_keys.index(top_key)}"]
        for key in nested_keys:
            value = try_element_at(members(value), lit(key))
        return value


def _path_segments(path: KeyPath) -> tuple[str, ...]:
    return (path,) if isinstance(path, str) else path


def members(variant: Column) -> Column:
    """Cast a JSON object to a map of variants. Return null for any other value."""
    return variant.try_cast("map<string,variant>")


def json_type(variant: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    schema = schema_of_variant(variant)
    return (
        when(schema == "STRING", "string")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def decoded_tokens(json_text: Column) -> Column:
    """Return all JSON keys and scalar values at any depth, unescaped and joined with ``TEXT_SEPARATOR``."""
    tokens = regexp_extract_all(
        json_text, lit(r'"(?:[^"\\]++|\\.)*+"|[^\[\]{},:"]++'), 0
    )
    tokens_json = concat(lit("["), array_join(tokens, ","), lit("]"))
    return array_join(
        try_parse_json(tokens_json).try_cast("array<string>"), TEXT_SEPARATOR
    )
