"""Approximate metrics computed from bounded-size sketches or samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from shipseal.functions.values import utc_day, utc_month
from shipseal.operators import reconcile, requests, signing
from shipseal.operators.joins import lookup
from shipseal.scratch import materialize

# KLL's rank error at this size is about 0.14%, and HyperLogLog's standard error about 0.8%.
_KLL_SIZE = 2000
_HLL_LOG_SIZE = 14
# The frequent-items sketch's error is at most 3.5 / (4/3 * tracked) of all requests: under 0.07%.
_TRACKED_TOKENS = 4000
# Pre-aggregate into this many buckets so that no single task receives a partial result from every other task.
_FAN_IN = 256


def size_quantiles(surviving_builds: DataFrame) -> DataFrame:
    """Count each component's artifacts of known size and estimate their median, 95th and 99th percentile size.

    A KLL sketch stores 64-bit values losslessly, so every estimate is a size present in the input.
    """
    sketches = (
        surviving_builds.filter(isnotnull("size_bytes"))
        .groupBy("component_id")
        .agg(
            count("*").alias("artifacts"),
            kll_sketch_agg_bigint("size_bytes", _KLL_SIZE).alias("sketch"),
        )
    )
    return sketches.select(
        "component_id",
        "artifacts",
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}_bytes")
            for p in (50, 95, 99)
        ),
    )


def build_bundle_sketches(manifest: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the bundle ids for each component and build month."""
    builds = reconcile.filter_builds(manifest).withColumn(
        "month", utc_month(reconcile.recorded_time())
    )
    # Hash the ids first: the sketch ignores the empty string, which is a valid bundle id.
    sketch = hll_sketch_agg(xxhash64("bundle_id"), _HLL_LOG_SIZE).alias("sketch")
    return (
        builds.dropna(subset=["component_id", "bundle_id", "month"])
        .groupBy("component_id", "month")
        .agg(sketch)
    )


def estimate_monthly_bundles(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct bundles per component from ``build_bundle_sketches`` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("component_id").orderBy("month")
    )
    return sketches.select(
        "component_id",
        "month",
        hll_sketch_estimate("sketch").alias("bundles"),
        hll_sketch_estimate(cumulative_sketch).alias("bundles_to_date"),
    )


def estimate_bundles_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct bundles per component over an inclusive YYYY-MM range from ``build_bundle_sketches`` output."""
    in_range = sketches.filter(col("month").between(first_month, last_month))
    return in_range.groupBy("component_id").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("bundles")
    )


def find_heavy_hitter_tokens(
    submissions: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find tokens estimated to account for at least ``min_share`` of all requests. Only sketches are shuffled."""
    tokens = requests.parse_requests(submissions).filter(isnotnull("request_token"))
    partial_sketch = expr(
        f"approx_top_k_accumulate(request_token, {_TRACKED_TOKENS})"
    ).alias("sketch")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_TRACKED_TOKENS})").alias(
        "sketch"
    )
    counts = inline(expr(f"approx_top_k_estimate(sketch, {_TRACKED_TOKENS})")).alias(
        "request_token", "requests"
    )
    return (
        tokens.withColumn("lane", pmod(spark_partition_id(), lit(_FAN_IN)))
        .groupBy("lane")
        .agg(partial_sketch, count("*").alias("total"))
        # Without a grouping key Spark would also combine the sketches of an empty partition, which fails.
        .groupBy(lit("all"))
        .agg(merged_sketch, F.sum("total").alias("total"))
        .select(counts, "total")
        .filter(col("requests") >= min_share * col("total"))
    )


def estimate_untrusted_rate(
    submissions: DataFrame, certificate: str, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the untrusted rate per UTC day by verifying only a uniform sample of that day's valid requests.

    Sampling takes the requests with the smallest hashes of ``seq``, so it is deterministic across reruns. Rows are
    first ranked within salted buckets, which avoids sorting a high-volume day in one task.
    """
    valid_requests = requests.parse_requests(submissions).filter(isnull("error"))
    population = materialize(
        valid_requests.select("seq", utc_day("received_at").alias("day"))
    )
    candidates = population.withColumn("lane", pmod(F.hash("seq"), lit(_FAN_IN)))
    for partition_cols in (["day", "lane"], ["day"]):
        sample_rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                xxhash64("seq", lit(seed)), "seq"
            )
        )
        candidates = candidates.withColumn("draw", sample_rank).filter(
            col("draw") <= sample_size
        )
    sample = submissions.join(materialize(candidates.select("seq", "day")), "seq")
    daily_rates = (
        signing.verify(requests.prepare_for_verification(sample), certificate)
        .groupBy("day")
        .agg(
            count("*").alias("sampled"),
            (count_if(~col("trusted")) / count("*")).alias("untrusted_share"),
        )
    )
    return lookup(
        population.groupBy("day").agg(count("*").alias("submissions")),
        daily_rates,
        "day",
    )
