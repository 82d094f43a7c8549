"""Component-level manifest reports: recalls, size regressions, withdrawal rates and storage.

The data is skewed towards a few components, so nothing here sorts or collects all of a component's rows in one task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    split,
    unix_seconds,
    when,
    zeroifnull,
)

from shipseal.functions.values import (
    first_matching_label,
    narrow_to_long,
    sum_bytes,
    utc_month,
    widen_to_decimal,
)
from shipseal.operators import reconcile
from shipseal.operators.joins import lookup
from shipseal.operators.ordering import exact_percentiles
from shipseal.scratch import materialize, materialize_with_counts, short_lived
from shipseal.session import get_parallelism, temporary_settings

_VERSION_NUMBER = r"(?:0|[1-9][0-9]{0,8})"
_PLAIN_VERSION = rf"\A{_VERSION_NUMBER}\.{_VERSION_NUMBER}\.{_VERSION_NUMBER}\z"

# Spark sizes tasks by compressed bytes, but a distinct count at four levels needs four hash entries for a row of a
# few bytes. The rollup therefore sizes tasks by row count: one small file each, and little post-shuffle coalescing.
_ROLLUP_ROWS_PER_TASK = 500_000
_SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def recall_exposure(manifest: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count the published and pending bundles that still contain each component version with a cancelled build."""
    builds = reconcile.get_builds_with_status(manifest).dropna(
        subset=["entry_id", "component_id", "version"]
    )
    is_surviving = ~col("cancelled")
    surviving_bundle_id = when(is_surviving, col("bundle_id")).alias("bundle_id")
    bundle_stats = builds.groupBy("component_id", "version", surviving_bundle_id).agg(
        count_if("cancelled").alias("cancelled"),
        count_if(is_surviving).alias("surviving"),
        F.sum(widen_to_decimal(col("size_bytes"))).alias("bytes"),
    )
    is_published = isnotnull("published")
    return (
        lookup(
            bundle_stats,
            receipts.select("bundle_id", lit(True).alias("published")),
            "bundle_id",
        )
        .groupBy("component_id", "version")
        .agg(
            F.sum("cancelled").alias("cancelled_builds"),
            F.sum("surviving").alias("surviving_builds"),
            count_if(is_published).alias("published_bundles"),
            count_if(~is_published & isnotnull("bundle_id")).alias("pending_bundles"),
            zeroifnull(sum_bytes(when(is_published, col("bytes")))).alias(
                "published_bytes"
            ),
        )
        .filter(col("cancelled_builds") > 0)
    )


def size_regressions(surviving_builds: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Find plain x.y.z versions whose median size exceeds the previous version's by more than ``tolerance``.

    A single sort by component, version and size yields both the exact medians and each version's predecessor: the
    group whose rank range immediately precedes its own.
    """
    eligible_builds = surviving_builds.filter(
        (col("size_bytes") > 0)
        & isnotnull("component_id")
        & col("version").rlike(_PLAIN_VERSION)
    )
    version_sizes = eligible_builds.select(
        "component_id",
        split("version", r"\.").cast("array<int>").alias("numbers"),
        "size_bytes",
        reconcile.record_hash().alias("build"),
    )
    medians = exact_percentiles(
        version_sizes, ["component_id", "numbers"], "size_bytes", {"median_bytes": 50}
    ).withColumn("version", array_join(col("numbers").cast("array<string>"), "."))
    previous_medians = medians.select(
        "component_id",
        (col("first_rank") + col("members")).alias("first_rank"),
        col("version").alias("previous_version"),
        col("median_bytes").alias("previous_bytes"),
    )
    max_ratio = 1 + Fraction(str(tolerance))
    size = col("median_bytes")
    previous_size = col("previous_bytes")
    return (
        medians.join(previous_medians, ["component_id", "first_rank"])
        .filter(
            widen_to_decimal(size) * max_ratio.denominator
            > widen_to_decimal(previous_size) * max_ratio.numerator
        )
        .select(
            "component_id",
            "version",
            size,
            "previous_version",
            previous_size,
            (size / previous_size - 1).alias("growth"),
        )
    )


def withdrawal_rates(manifest: DataFrame) -> DataFrame:
    """Compute the build withdrawal rate and exact withdrawal delay percentiles for each component."""
    delay = unix_seconds("withdrawn_at") - unix_seconds("recorded_time")
    builds = materialize(
        reconcile.get_builds_with_status(manifest)
        .filter(isnotnull("entry_id"))
        .withColumns(
            {
                "delay": when(delay >= 0, delay),
                "build": when(delay >= 0, reconcile.record_hash()),
            }
        )
        .select("component_id", "cancelled", "delay", "build")
    )
    counts = builds.groupBy("component_id").agg(
        count("*").alias("builds"), count_if("cancelled").alias("cancelled")
    )
    delay_percentiles = exact_percentiles(
        builds.filter(isnotnull("delay")),
        ["component_id"],
        "delay",
        {"median_delay_s": 50, "p90_delay_s": 90},
    )
    return lookup(counts, delay_percentiles, "component_id").select(
        *counts.columns,
        (col("cancelled") / col("builds")).alias("rate"),
        zeroifnull("members").alias("timed"),
        "median_delay_s",
        "p90_delay_s",
    )


def _storage_groups(dated: DataFrame) -> DataFrame:
    by_component = grouping("component_id") == 0
    by_month = grouping("month") == 0
    levels = {
        "COMPONENT_MONTH": by_component & by_month,
        "COMPONENT": by_component,
        "MONTH": by_month,
    }
    return dated.cube("component_id", "month").agg(
        first_matching_label(levels, otherwise="TOTAL").alias("level"),
        count("*").alias("artifacts"),
        count_distinct("bundle_id").alias("bundles"),
        zeroifnull(sum_bytes(col("size_bytes"))).alias("total_bytes"),
    )


def storage_rollup(surviving_builds: DataFrame) -> DataFrame:
    """Aggregate artifacts, bundles and bytes by component and month, with subtotals and monthly running totals."""
    spark = surviving_builds.sparkSession
    dated = surviving_builds.select(
        "component_id",
        utc_month("recorded_time").alias("month"),
        "bundle_id",
        "size_bytes",
    )
    with short_lived(spark) as materialize_result, temporary_settings(
        spark, _SMALL_TASKS
    ):
        with temporary_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": str(_ROLLUP_ROWS_PER_TASK)}
        ):
            dated, counts = materialize_with_counts(
                dated.filter(isnotnull("month")), builds=lit(True)
            )
        num_partitions = max(
            get_parallelism(spark), counts["builds"] // _ROLLUP_ROWS_PER_TASK
        )
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            totals = materialize_result(_storage_groups(dated))
    running_total = F.sum(widen_to_decimal(col("total_bytes"))).over(
        Window.partitionBy("level", "component_id").orderBy("month")
    )
    return totals.select(
        "level",
        "component_id",
        "month",
        "artifacts",
        "bundles",
        "total_bytes",
        when(isnotnull("month"), narrow_to_long(running_total)).alias("running_bytes"),
    )
