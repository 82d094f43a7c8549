"""Prefix scans over numbered rows, computed in two levels to keep window partitions small."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, shiftright, struct

_TIER_BITS = 12


def exclusive_prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Mapping[str, str],
    max_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the rows with the same ``group_cols`` and a smaller ``order_col``.

    ``sum_cols`` and ``max_cols`` map output names to input columns, which must be non-negative. Both aggregates are 0
    when there are no preceding rows. Rows are scanned within tiers of 4,096 ``order_col`` values, then the per-tier
    aggregates are scanned and combined with the local results.
    """
    aggs = {name: F.sum(column) for name, column in sum_cols.items()}
    aggs |= {name: F.max(column) for name, column in (max_cols or {}).items()}
    df = df.withColumn("tier", shiftright(order_col, _TIER_BITS))
    row_window = (
        Window.partitionBy(*group_cols, "tier")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tier_window = (
        Window.partitionBy(*group_cols)
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    tiers = df.groupBy(*group_cols, "tier").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    carries = (
        (F.sum if name in sum_cols else F.max)(name).over(tier_window).alias(name)
        for name in aggs
    )
    with_carry = df.join(
        tiers.select(*group_cols, "tier", struct(*carries).alias("carry")),
        [*group_cols, "tier"],
    )

    results = {}
    for name, agg in aggs.items():
        local_scan = coalesce(agg.over(row_window), lit(0))
        carry = coalesce(col("carry")[name], lit(0))
        results[name] = (
            local_scan + carry if name in sum_cols else greatest(local_scan, carry)
        )
    return with_carry.withColumns(results).drop("tier", "carry")
