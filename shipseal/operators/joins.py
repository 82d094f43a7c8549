"""Join helpers for skewed keys and for joins where few rows match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a ``lookup_table`` that has few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle and no
    later step reuses the join's partitioning. A plain join next to an aggregate on the same key meets neither
    condition. A null-safe join shuffles on its own derived expressions, so it always meets both. There is no
    broadcast hint: Spark broadcasts a side automatically when it is small enough.
    """
    key_cols = [key] if isinstance(key, str) else key
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(
        lookup_table.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def possible_matches(
    rows: DataFrame, probes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` to those that may match ``probes`` on ``key`` (null-safe), without shuffling ``rows``.

    The probes are broadcast as a bounded-size Bloom filter. False positives increase with the number of probes,
    so an exact match must follow. The key columns must have the same types on both sides.
    """
    return split_possible_matches(rows, probes, key)[0]


def split_possible_matches(
    rows: DataFrame, probes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``possible_matches`` and definite non-matches. Rows with the same ``key`` stay together."""
    key_hash = xxhash64(*key)
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    bit1, bit2 = (
        call_function(
            "shiftleft", lit(1).cast("long"), _extract_six_bits(key_hash, offset)
        )
        for offset in (52, 58)
    )
    mask = bit1.bitwiseOR(bit2)
    bloom_filter = probes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), may_match, "left_semi"), rows.join(
        broadcast(bloom_filter), may_match, "left_anti"
    )


def _extract_six_bits(key_hash: Column, offset: int) -> Column:
    return shiftright(key_hash, offset).bitwiseAND(63).cast("int")
