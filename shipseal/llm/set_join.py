"""Exact Jaccard similarity joins. Each set is a ``node`` id with an array of distinct hashed ``elements``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shipseal.operators.joins import lookup
from shipseal.scratch import materialize

_BITMAP_WORDS = 16


def _meets_similarity_threshold(
    overlap: Column, total_size: Column, threshold_pct: int
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap.cast("long") * (100 + threshold_pct)
        >= total_size.cast("long") * threshold_pct
    )


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the distinct node ``pairs`` (a, b) with a Jaccard similarity of at least ``threshold_pct`` percent."""
    pairs = pairs.toDF("a", "b").distinct()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            sets.select(col("node").alias(side), col("elements").alias(f"in_{side}")),
            side,
            "inner",
        )
    overlap = F.size(array_intersect("in_a", "in_b"))
    total_size = F.size("in_a") + F.size("in_b")
    return pairs.filter(
        _meets_similarity_threshold(overlap, total_size, threshold_pct)
    ).select("a", "b")


def _build_prefix_index(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an inverted index of each set's prefix elements. ``rest`` is the maximum overlap from that element on.

    Only elements that also occur in another group are considered, rarest first. A similar set must contain a prefix
    element, and a set with too few cross-group elements has an empty prefix. ``foreign`` counts the cross-group
    elements, each of which toggles one bit in the ``bits`` bitmap.
    """
    size = F.size("elements").cast("long").alias("size")
    exploded = sets.select("node", "group", size, explode("elements").alias("element"))
    is_cross_group = (F.min("group") != F.max("group")).alias("mixed")
    frequencies = (
        exploded.groupBy("element")
        .agg(count("*").alias("holders"), is_cross_group)
        .filter("mixed")
    )
    ranked = sort_array(collect_list(struct("holders", "element")))["element"].alias(
        "ranked"
    )
    word_idx = pmod(shiftright("element", 6), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(element & 63))")
    bitmap = array(
        *(
            bit_xor(when(word_idx == i, bit_mask).otherwise(0))
            for i in range(_BITMAP_WORDS)
        )
    ).alias("bits")
    ranked_sets = (
        lookup(exploded, frequencies, "element", "inner")
        .groupBy("node", "group", "size")
        .agg(ranked, bitmap)
    )
    max_unmatched = F.size("ranked") - ceil(col("size") * threshold_pct / 100).cast(
        "int"
    )
    prefix = F.slice("ranked", 1, greatest(max_unmatched + 1, lit(0)))
    entries = inline(
        transform(
            prefix, lambda element, index: struct(element, F.size("ranked") - index)
        )
    )
    cross_group_count = F.size("ranked").alias("foreign")
    return ranked_sets.select(
        "node",
        "group",
        "size",
        cross_group_count,
        "bits",
        entries.alias("element", "rest"),
    )


def _passes_bitmap_filter(
    smaller: Column, larger: Column, threshold_pct: int
) -> Column:
    """Apply the positional and bitmap filters. Each differing bit implies an unshared element (Sandes et al., 2020)."""
    hamming_distance = sum(
        bit_count(smaller["bits"][i].bitwiseXOR(larger["bits"][i]))
        for i in range(_BITMAP_WORDS)
    )
    positional_bound = least(smaller["rest"], larger["rest"])
    total_size = smaller["size"] + larger["size"]
    bitmap_bound = shiftright(
        smaller["foreign"] + larger["foreign"] - hamming_distance, 1
    )
    return _meets_similarity_threshold(
        positional_bound, total_size, threshold_pct
    ) & _meets_similarity_threshold(bitmap_bound, total_size, threshold_pct)


def find_cross_group_candidates(
    sets: DataFrame, threshold_pct: int, lane_size: int = 1000
) -> DataFrame:
    """Return the node pairs with different ``group`` values that pass the size, positional and bitmap filters.

    Uses the prefix filter of Xiao et al. (2008), which has no false negatives. For each element, members of the
    largest group are joined only to other groups, never to each other. The join is salted into buckets of about
    ``lane_size`` sets to limit the number held by one task.
    """
    entries = materialize(_build_prefix_index(sets, threshold_pct))
    largest_group = F.max(struct("count", "group")).alias("largest")
    counts = (
        entries.groupBy("element", "group")
        .count()
        .groupBy("element")
        .agg(largest_group, F.sum("count").alias("total"))
    )
    entries = lookup(entries, counts, "element", "inner").withColumn(
        "major", col("group") == col("largest.group")
    )
    set_summary = struct("node", "group", "size", "foreign", "bits", "rest")
    rows_per_key = when(col("major"), col("largest.count")).otherwise(
        col("total") - col("largest.count")
    )
    n_salts = floor(rows_per_key / lane_size) + 1

    larger = entries.select(
        "element",
        "major",
        pmod(xxhash64("node"), n_salts).alias("lane"),
        set_summary.alias("b"),
    )
    target_flags = when(col("major"), array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    smaller = (
        entries.filter(
            _meets_similarity_threshold(col("rest"), 2 * col("size"), threshold_pct)
        )
        .withColumn("major", explode(target_flags))
        .select(
            "element",
            "major",
            explode(sequence(lit(0), n_salts - 1)).alias("lane"),
            set_summary.alias("a"),
        )
    )
    is_ordered_cross_group = expr(
        "if(a.size = b.size, a.group < b.group, a.size < b.size AND a.group != b.group)"
    )
    pairs = smaller.join(larger, ["element", "major", "lane"])
    return pairs.filter(
        is_ordered_cross_group
        & _passes_bitmap_filter(col("a"), col("b"), threshold_pct)
    ).select("a.node", "b.node")
