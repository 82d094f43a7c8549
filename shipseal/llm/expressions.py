"""Column expressions for words and spans of text."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a higher-order function, Spark would otherwise recompute ``value`` for every array element.
    """
    return transform(array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, omitting empty tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, an array of (start, stop) structs that must be sorted by start."""
    zero = lit(0).cast("long")

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        added_length = max_stop - greatest(acc["reach"], span["start"])
        return struct(
            max_stop.alias("reach"), (acc["total"] + added_length).alias("total")
        )

    return aggregate(
        spans,
        struct(zero.alias("reach"), zero.alias("total")),
        merge_span,
        lambda acc: acc["total"],
    )
