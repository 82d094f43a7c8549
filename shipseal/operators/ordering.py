"""Row numbers and exact quantiles without a window that would move a table or a skewed group into one partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from shipseal.scratch import checkpoint

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def sort_rows(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort and checkpoint ``df`` for ``add_row_numbers``. Rows that tie on ``sort_cols`` share a range partition."""
    return checkpoint(df.orderBy(*sort_cols))


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to the output of ``sort_rows``, or to a filtered subset of it.

    Collects only one row count per partition and does not reshuffle the rows.
    """
    row_counts = dict(
        sorted_df.select(spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = list(
        accumulate(
            (
                row_counts.get(partition, 0)
                for partition in range(max(row_counts, default=0))
            ),
            initial=1,
        )
    )
    offset_array = from_json(lit(json.dumps(offsets)), "array<bigint>")
    return sorted_df.withColumn(
        output_col, get(offset_array, spark_partition_id()) + index_in_partition()
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    All rows are ranked in one range-partitioned sort, so a group of any size is spread across tasks. The remaining
    columns of ``df`` break ties, which also spreads heavily repeated values. The result includes each group's size
    (``members``) and ``first_rank``; groups occupy consecutive rank ranges in ascending order.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in (*group_cols, value_col)
    ]
    salted = df.select(
        *group_cols, value_col, xxhash64(value_col, *tiebreak_cols).alias("tie")
    )
    ranked = add_row_numbers(sort_rows(salted, *group_cols, value_col, "tie"), "rank")
    rank_ranges = ranked.groupBy(*group_cols).agg(
        F.min("rank").alias("first_rank"), count("*").alias("members")
    )
    target_ranks = rank_ranges.withColumn(
        "percent", explode(lit(list(percentiles.values())))
    ).withColumn("rank", expr("first_rank + (members * percent + 99) div 100 - 1"))
    aggs = [
        F.max(when(col("percent") == percent, col(value_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        target_ranks.join(ranked.select("rank", value_col), "rank")
        .groupBy(*group_cols, "first_rank", "members")
        .agg(*aggs)
    )
