"""Strict JSON (RFC 8259) parsing using Spark's variant type, which distinguishes the string "5" from the number 5."""

import json
import secrets

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    is_variant_null,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

from shipseal.functions import deep_json
from shipseal.functions.values import evaluate_once, first_matching_label
from shipseal.session import limit_arrow_batch_size, ship_package

_HIGH_SURROGATE = r"[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = rf"\\u(?:{_HIGH_SURROGATE}(?!\\u{_LOW_SURROGATE})|(?<!\\u{_HIGH_SURROGATE}\\u){_LOW_SURROGATE})"
_INVALID_ESCAPE = r"\\u(?!\p{XDigit}{4})"
_SURROGATE_OR_INVALID_ESCAPE = r"\\u(?:[dD]|(?!\p{XDigit}{4}))"
# Each failed parse throws an expensive exception, so skip text that cannot start a JSON value, such as error pages.
_VALUE_START = r'\A[ \t\r\n]*+[\[{"tfn0-9-]'

# Spark ignores content after the first JSON value. Parsing [text, sentinel] detects trailing content,
# and the sentinel is random so that senders cannot forge it.
_END_SENTINEL = secrets.token_hex(12)
# Spark traverses variants recursively, so cap their depth. Deeper levels are validated, then read from the raw text.
_MAX_VARIANT_DEPTH = 100
_MAX_ARRAY_SIZE = 2**31 - 1


def _sanitize_escapes(text: Column) -> Column:
    """Spell lone surrogates as U+FFFD, which Spark would read as "?", and refuse escapes that it would misread."""
    normalized = replace(text, lit("\\\\"), lit("\\u005c"))
    sanitized = when(
        ~normalized.rlike(_INVALID_ESCAPE),
        regexp_replace(normalized, _LONE_SURROGATE, r"\\ufffd"),
    )
    return when(
        text.contains("\\u") & text.rlike(_SURROGATE_OR_INVALID_ESCAPE), sanitized
    ).otherwise(text)


def _truncate_depth(value: object, depth: int) -> object:
    if isinstance(value, dict):
        return {
            key: _truncate_depth(child, depth - 1)
            for key, child in value.items()
            if depth
        }
    return (
        [_truncate_depth(child, depth - 1) for child in value if depth]
        if isinstance(value, list)
        else value
    )


def _parse_variant(text: str) -> tuple[bytes, bytes] | None:
    try:
        value = deep_json.loads(
            text, lambda digits: int(digits) if len(digits) <= 20 else float(digits)
        )
    except ValueError:
        return None
    return VariantBuilder(_MAX_ARRAY_SIZE).build(
        json.dumps(_truncate_depth(value, _MAX_VARIANT_DEPTH))
    )


def _parse_with_python_fallback(unparsed_text: Column) -> Column:
    """Retry failed parses in Python, since Spark rejects valid JSON with deep nesting, long numbers or long keys."""

    @arrow_udf(VariantType())
    def parse_fallback(texts: pa.Array) -> pa.Array:
        variants = [None] * len(texts)
        for index in pc.indices_nonzero(texts.is_valid()).to_pylist():
            variants[index] = _parse_variant(texts[index].as_py())
        return pa.array(variants, to_arrow_type(VariantType()))

    return parse_fallback.asNondeterministic()(make_valid_utf8(unparsed_text))


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``, which is null unless the text is exactly one JSON value.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    candidate = when(text.rlike(_VALUE_START), _sanitize_escapes(text))
    wrapped = try_parse_json(concat(lit("["), candidate, lit(f',"{_END_SENTINEL}"]')))
    is_complete = try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    value = when(is_complete, try_variant_get(output_col, "$[0]", "variant"))
    parsed = coalesce(
        value,
        _parse_with_python_fallback(when(~is_complete.eqNullSafe(True), candidate)),
    )
    return df.withColumn(output_col, evaluate_once(wrapped)).withColumn(
        output_col, parsed
    )


def get_member(value: Column | str, name: str) -> Column:
    """Extract an object member as a variant, or null if it is missing or ``value`` is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def as_string(value: Column | str, path: str = "$") -> Column:
    """Extract a JSON string, or null for any other type.

    Casts through binary because any JSON value can be cast to string, but only strings can be cast to binary.
    """
    return try_variant_get(value, path, "binary").cast("string")


def get_string_member(value: Column | str, name: str) -> Column:
    """Extract a string member as a column aliased to ``name``."""
    return as_string(value, f"$.{name}").alias(name)


def as_map(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column | str) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_array(value: Column | str) -> Column:
    return try_variant_get(value, "$", "array<struct<>>").isNotNull()


def is_absent(value: Column) -> Column:
    """Check whether a member is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type (string, object, array, boolean or number), or null for a missing or JSON null value."""
    type_checks = {
        "string": as_string(value).isNotNull(),
        "object": is_object(value),
        "array": is_array(value),
        "boolean": schema_of_variant(value) == "BOOLEAN",
    }
    return when(
        ~is_absent(value), first_matching_label(type_checks, otherwise="number")
    )


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent, or null for any other value."""
    number = value.try_cast("long")
    return when(number.isNotNull() & (schema_of_variant(value) == "BIGINT"), number)


def equals_number(value: Column, number: Column) -> Column:
    """Check whether ``value`` is a JSON number, in any notation, equal to the integer ``number``."""
    is_equal = (value.try_cast("long") == number) & (
        value.try_cast("double") == number.cast("double")
    )
    return (json_type(value) == "number") & is_equal
