"""Strict JSON parsing and serialization, entirely in the JVM.

Spark's JSON parsers stop after the first value and ignore the rest, so concatenated messages or a
message with trailing text would be accepted as valid. Each payload is therefore wrapped in an
envelope that only validates if it contains exactly one complete value. The envelope ends with a
random sentinel, so a crafted payload cannot close it early.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_json,
    get,
    ifnull,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MILLISECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Schema for a value of any JSON type. ``text`` holds the string value if ``is_string``, else serialized JSON.
JSON_VALUE = StructType().add("text", StringType()).add("is_string", BooleanType())

_SENTINEL = f"_{secrets.token_hex(8)}"
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_SENTINEL}_unreadable",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'


def _parse_with_envelope(payload: Column, value_type: DataType) -> Column:
    if isinstance(value_type, StructType):
        value_type = StructType([*value_type, StructField(_SENTINEL, StringType())])
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(value_type))
        .add(_STRICT_JSON_OPTIONS["columnNameOfCorruptRecord"], StringType())
    )
    return from_json(
        concat(lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"{_SENTINEL}":"-"}}]}}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(envelope: Column, value_type: DataType) -> Column:
    trailer = get(envelope[_SENTINEL], 1)
    has_sentinel = (
        trailer == f'{{"{_SENTINEL}":"-"}}'
        if value_type == StringType()
        else trailer[_SENTINEL].isNotNull()
    )
    return (
        envelope[_STRICT_JSON_OPTIONS["columnNameOfCorruptRecord"]].isNull()
        & has_sentinel
    )


def _with_parsed_json(
    df: DataFrame, output_col: str, payload: Column, value_type: DataType
) -> DataFrame:
    """Parse the payload into ``output_col``; null unless it is exactly one valid JSON value of ``value_type``.

    The single-element ``explode`` blocks predicate pushdown. Without it, the optimizer inlines the
    parse expression into every downstream filter and each payload is parsed several times.
    """
    envelope = col("_envelope")
    return (
        df.withColumn(
            "_envelope", explode(array(_parse_with_envelope(payload, value_type)))
        )
        .withColumn(
            output_col,
            when(_is_single_json_value(envelope, value_type), envelope[_SENTINEL][0]),
        )
        .drop("_envelope")
    )


def _mark_string_values(payload: Column, field_names: Collection[str]) -> Column:
    """Prefix the given fields' string values with the sentinel, also matching Unicode-escaped field names."""
    name_patterns = (
        "".join(rf"(?:\x{{{ord(c):x}}}|\\u(?i:{ord(c):04x}))" for c in name)
        for name in field_names
    )
    return regexp_replace(
        payload, rf'"(?:{"|".join(name_patterns)})"\s*+:\s*+"', f"$0{_SENTINEL}"
    )


def with_json_fields(
    df: DataFrame,
    payload: Column,
    field_names: Collection[str],
    typed: Collection[str] = (),
) -> DataFrame:
    """Add ``is_object`` and the given top-level fields, as ``JSON_VALUE`` structs if in ``typed``, else strings.

    Any JSON value can be parsed as a string, so a type mismatch in one field cannot corrupt the others.
    """
    schema = StructType([StructField(name, StringType()) for name in field_names])
    message = col("_message")

    def extract_field(name: str) -> Column:
        text = replace(message[name], lit(_SENTINEL)) if typed else message[name]
        is_string = message[name].startswith(_SENTINEL)
        return (
            struct(text.alias("text"), is_string.alias("is_string"))
            if name in typed
            else text
        )

    parsed = _with_parsed_json(
        df,
        "_message",
        _mark_string_values(payload, typed) if typed else payload,
        schema,
    )
    fields = {"is_object": message.isNotNull()} | {
        name: extract_field(name) for name in field_names
    }
    return parsed.withColumns(fields).drop("_message")


def is_json(payload: Column) -> Column:
    """Return whether the payload is exactly one valid JSON value of any type; never null."""
    return coalesce(
        _is_single_json_value(
            _parse_with_envelope(payload, StringType()), StringType()
        ),
        lit(False),
    )


def json_boolean(value: Column) -> Column:
    """Extract a boolean from a ``JSON_VALUE``; null for other types, including ``"false"`` and ``0``."""
    return when(
        ~value["is_string"] & value["text"].isin("true", "false"),
        value["text"] == "true",
    )


def json_string(value: Column) -> Column:
    """Extract a string from a ``JSON_VALUE``; null for other types."""
    return when(value["is_string"], value["text"])


def json_elements(value: Column) -> Column:
    """Extract the elements of a ``JSON_VALUE`` array as strings; null for other types."""
    is_array = ~value["is_string"] & value["text"].startswith("[")
    return when(
        is_array,
        from_json(value["text"], ArrayType(StringType()), _STRICT_JSON_OPTIONS),
    )


def _with_marked_entries(df: DataFrame, payload: Column) -> DataFrame:
    """Add the top-level ``_entries`` of a JSON object as strings; null for any other payload.

    ``4624`` and ``"4624"`` are indistinguishable when parsed as strings, so every string literal is
    first prefixed with ``s``. The first character of a value then identifies its type. For duplicate
    keys, the last value is kept.
    """
    marked = regexp_replace(payload, _STRING_LITERAL, '"s$1')
    parsed = _with_parsed_json(
        df, "_fields", marked, MapType(StringType(), StringType())
    )
    keys = map_keys("_fields")
    entries = map_entries("_fields")
    deduplicated_entries = when(
        size(array_distinct(keys)) == size(keys), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry.key
            ),
        )
    )
    return parsed.select(*df.columns, deduplicated_entries.alias("_entries"))


def with_leaf_texts(df: DataFrame, payload: Column) -> DataFrame:
    """Add ``texts``: a JSON object's string and integer values at any depth, or the raw payload for non-objects."""

    def extract_leaves(value: Column) -> Column:
        tokens = regexp_extract_all(
            value, lit(rf"{_STRING_LITERAL}\s*+:?|[-+.\w]++"), 0
        )
        leaf_tokens = F.filter(
            tokens, lambda token: token.rlike(r'\A-?\d+\z|\A"s(?s:.*)"\s*\z')
        )
        leaves = from_json(
            concat(lit("["), array_join(leaf_tokens, ","), lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        return when(value.startswith("s"), array(value)).otherwise(
            ifnull(leaves, array())
        )

    leaf_texts = transform(
        flatten(transform("_entries.value", extract_leaves)),
        lambda text: regexp_replace(text, "^s", ""),
    )
    return _with_marked_entries(df, payload).select(
        *df.columns, ifnull(leaf_texts, array(payload)).alias("texts")
    )


def explode_fields(df: DataFrame, payload: Column) -> DataFrame:
    """Explode each JSON object into one row per top-level ``field_name``, with its ``json_type``."""
    first_char = substring("_entry.value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        _with_marked_entries(df, payload)
        .withColumn("_entry", explode("_entries"))
        .select(
            *df.columns,
            substr("_entry.key", lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )
    )


def row_as_json(time_format: str = MILLISECOND_TIMESTAMP_FORMAT) -> Column:
    """Serialize all columns as one compact JSON object, with UTC timestamps and null fields omitted."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": time_format,
        "ignoreNullFields": "true",
    }
    return to_json(struct("*"), options)
