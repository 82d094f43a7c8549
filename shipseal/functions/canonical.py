"""Canonical JSON (RFC 8785): deterministic serialization for signing and verification."""

import json
import math
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    replace,
    struct,
    to_json,
)
from pyspark.sql.types import StringType

from shipseal.functions import deep_json

# Control characters with no short escape whose hex code contains a letter. Spark emits that letter in uppercase.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)
_SURROGATE = re.compile("[\ud800-\udfff]")


def canonical_object(**members: Column) -> Column:
    """The canonical text of an object of strings and integers, in the JVM. Integers keep all their digits."""
    fields = [members[name].alias(name) for name in sorted(members)]
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    replacements = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_CONTROL_CODES
    ]
    # Temporarily hex-encode escaped backslashes so they are not mistaken for the start of an escape sequence.
    for old, new in [(r"\\", r"\u005c"), *replacements, (r"\u005c", r"\\")]:
        text = replace(text, lit(old), lit(new))
    return text


def canonical_json(text: Column, member: str | None = None) -> Column:
    """Canonicalize any valid JSON text, or one of its members. Null input returns null.

    Uses a Python UDF because Spark cannot sort keys by UTF-16 code unit or format numbers as ECMAScript does.
    """

    @arrow_udf(StringType())
    def canonicalize(texts: pa.Array) -> pa.Array:
        results = [
            None if value is None else canonicalize_json_text(value, member)
            for value in texts.to_pylist()
        ]
        return pa.array(results, pa.string())

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF wherever its result is used.
    return canonicalize.asNondeterministic()(make_valid_utf8(text))


def canonicalize_json_text(text: str, member: str | None = None) -> str:
    """Canonicalize a single JSON string, using an explicit stack to avoid Python's recursion limit."""
    parsed = deep_json.loads(text, parse_int=float)
    chunks = []
    stack = [("", parsed if member is None else parsed[member], "")]
    while stack:
        prefix, value, suffix = stack.pop()
        if value and isinstance(value, dict):
            keys = sorted(
                value, key=lambda key: key.encode("utf-16-be", "surrogatepass")
            )
            items = [(f"{_serialize_scalar(key)}:", value[key]) for key in keys]
            brackets = "{}"
        elif value and isinstance(value, list):
            items = [("", item) for item in value]
            brackets = "[]"
        else:
            chunks.append(prefix + _serialize_scalar(value) + suffix)
            continue
        for index, (key_prefix, item) in reversed(list(enumerate(items))):
            item_prefix = "," if index else prefix + brackets[0]
            stack.append(
                (
                    item_prefix + key_prefix,
                    item,
                    brackets[1] + suffix if index == len(items) - 1 else "",
                )
            )
    return _SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", "".join(chunks))


def _serialize_scalar(value: object) -> str:
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    if not isinstance(value, float):
        return json.dumps(value)
    if math.isinf(value):
        return "null"
    if value == 0:
        return "0"
    return format(
        Decimal(repr(value)).normalize(), "f" if 1e-6 <= abs(value) < 1e21 else "e"
    )
