"""Aggregate the current and historical contents of bundles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    lead,
    lit,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from shipseal.functions.values import (
    narrow_to_long,
    row_digest,
    sum_bytes,
    utc_day,
    widen_to_decimal,
)
from shipseal.operators import reconcile
from shipseal.operators.joins import lookup

_HASH_LANES = 3


def build_totals_history(manifest_df: DataFrame) -> DataFrame:
    """Return an SCD Type 2 history of bundle totals, with ``[valid_from, valid_to)`` intervals in UTC days.

    Builds are pre-aggregated into one delta per bundle and day, so each window partition has at most one row per
    calendar day, regardless of bundle size.
    """
    built_date = col("built")
    withdrawn_date = col("withdrawn")
    builds_df = reconcile.filter_builds(manifest_df).filter(
        isnotnull("entry_id") & isnotnull("bundle_id")
    )
    intervals_df = (
        reconcile.with_cancellation_status(
            reconcile.deduplicate_records(builds_df), manifest_df
        )
        .withColumns(
            {"built": utc_day("recorded_time"), "withdrawn": utc_day("withdrawn_at")}
        )
        .filter(
            built_date.isNotNull()
            & (withdrawn_date.isNull() | (withdrawn_date > built_date))
        )
    )
    events_df = intervals_df.select(
        "bundle_id",
        "size_bytes",
        stack(lit(2), built_date, lit(1), withdrawn_date, lit(-1)).alias(
            "valid_from", "sign"
        ),
    )
    deltas_df = (
        events_df.filter(isnotnull("valid_from"))
        .groupBy("bundle_id", "valid_from")
        .agg(
            F.sum("sign").alias("builds"),
            F.sum(col("sign") * widen_to_decimal(zeroifnull("size_bytes"))).alias(
                "bytes"
            ),
        )
        .filter((col("builds") != 0) | (col("bytes") != 0))
    )
    bundle_window = Window.partitionBy("bundle_id").orderBy("valid_from")
    return deltas_df.select(
        "bundle_id",
        "valid_from",
        lead("valid_from").over(bundle_window).alias("valid_to"),
        F.sum("builds").over(bundle_window).alias("artifact_count"),
        narrow_to_long(F.sum("bytes").over(bundle_window)).alias("total_bytes"),
    ).filter(col("artifact_count") > 0)


def build_bill_of_materials(active_builds_df: DataFrame) -> DataFrame:
    """Return the build count, total bytes, distinct version count and latest build per bundle and component."""
    latest_build = F.max(struct("recorded_time", "entry_id", "version"))
    return active_builds_df.groupBy("bundle_id", "component_id").agg(
        count("*").alias("builds"),
        sum_bytes(col("size_bytes")).alias("total_bytes"),
        count_distinct("version").alias("versions"),
        latest_build["entry_id"].alias("latest_entry_id"),
        latest_build["version"].alias("latest_version"),
    )


def find_identical_bundles(active_builds_df: DataFrame) -> DataFrame:
    """Return bundles that share the same multiset of (component, version, size), with their duplicate group.

    A fingerprint is the artifact count plus the sum of 192 bits derived from each artifact's SHA-256. Sums are
    order-independent and combine map-side, which avoids collecting a bundle's artifacts or comparing bundles pairwise.
    """
    hash_sums = (
        F.sum(widen_to_decimal(xxhash64(lit(lane), "digest")))
        for lane in range(_HASH_LANES)
    )
    fingerprints_df = (
        active_builds_df.filter(isnotnull("bundle_id"))
        .withColumn("digest", row_digest("component_id", "version", "size_bytes"))
        .groupBy("bundle_id")
        .agg(
            count("*").alias("artifact_count"),
            concat_ws("/", count("*"), *hash_sums).alias("fingerprint"),
        )
    )
    duplicate_groups_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("bundle_id").alias("group_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    duplicates_df = lookup(fingerprints_df, duplicate_groups_df, "fingerprint", "inner")
    return duplicates_df.select("bundle_id", "group_id", "group_size", "artifact_count")
