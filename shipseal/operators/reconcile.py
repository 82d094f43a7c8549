"""Reconcile the raw manifest into publishable bundles: deduplicate, drop withdrawn builds and aggregate the rest.

A *record* is a distinct manifest row, with sizes compared as numbers. A withdrawal's *target* is the entry id that
it references. A build is *cancelled* if its id is a target, regardless of bundle or timestamp, and is *active*
otherwise. Because any withdrawal can cancel any build, these functions always need the full manifest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from shipseal.functions.release import BUILD, WITHDRAWAL
from shipseal.functions.values import (
    first_matching_label,
    parse_size,
    parse_time,
    sum_bytes,
    widen_to_decimal,
)
from shipseal.operators.joins import lookup
from shipseal.operators.ordering import add_row_numbers, sort_rows
from shipseal.schemas import MANIFEST_COLUMNS


def recorded_time() -> Column:
    """Parse ``recorded_at`` as a timestamp, returning null for undated rows."""
    return parse_time(col("recorded_at"))


def record_hash() -> Column:
    """Hash a typed manifest row, for use as a salt that spreads records with the same key across tasks."""
    return xxhash64(*MANIFEST_COLUMNS)


def cast_manifest(manifest: DataFrame) -> DataFrame:
    """Select the eight manifest columns and cast ``size_bytes`` to a number."""
    return manifest.select(*MANIFEST_COLUMNS).withColumn(
        "size_bytes", parse_size(col("size_bytes"))
    )


def deduplicate_records(manifest: DataFrame) -> DataFrame:
    """Deduplicate the manifest, adding each record's row count (``copies``) and ``recorded_time``."""
    deduplicated = (
        cast_manifest(manifest)
        .groupBy(*MANIFEST_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    return deduplicated.select(
        *MANIFEST_COLUMNS, recorded_time().alias("recorded_time"), "copies"
    )


def filter_builds(df: DataFrame) -> DataFrame:
    return df.filter(col("record_type") == BUILD)


def _is_targeted_withdrawal() -> Column:
    return (col("record_type") == WITHDRAWAL) & (col("supersedes_id") != "")


def _cancelled_ids() -> Column:
    return array("supersedes_id", lit(None))


def filter_withdrawals(df: DataFrame) -> DataFrame:
    """Return the withdrawals that have a target."""
    return df.filter(_is_targeted_withdrawal())


def get_cancellations(manifest: DataFrame) -> DataFrame:
    """Explode each withdrawal into two rows, one per ``entry_id`` it cancels: its target and null.

    A build with a null id cannot be ruled out as a target, so the first withdrawal cancels all such builds.
    """
    return filter_withdrawals(manifest).select(
        explode(_cancelled_ids()).alias("entry_id"), "recorded_at"
    )


def get_builds_and_cancellations(manifest: DataFrame, record_type: str) -> DataFrame:
    """Return typed builds and cancellations in one pass. Cancellations have only an id and the given ``record_type``."""
    is_build = col("record_type") == BUILD
    columns = {name: when(is_build, col(name)) for name in MANIFEST_COLUMNS} | {
        "entry_id": explode(
            when(is_build, array("entry_id")).when(
                _is_targeted_withdrawal(), _cancelled_ids()
            )
        ),
        "record_type": when(is_build, BUILD).otherwise(record_type),
    }
    return cast_manifest(manifest).select(
        *(expr.alias(name) for name, expr in columns.items())
    )


def get_withdrawn_ids(manifest: DataFrame) -> DataFrame:
    """Return one row per cancelled ``entry_id``, with its earliest withdrawal time, if known."""
    return (
        get_cancellations(manifest)
        .groupBy("entry_id")
        .agg(F.min(recorded_time()).alias("withdrawn_at"))
    )


def with_cancellation_status(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``cancelled`` and ``withdrawn_at`` by looking up each entry id in the withdrawals of ``manifest``."""
    joined = lookup(
        df, get_withdrawn_ids(manifest).withColumn("cancelled", lit(True)), "entry_id"
    )
    return joined.withColumn("cancelled", isnotnull("cancelled"))


def get_builds_with_status(manifest: DataFrame) -> DataFrame:
    """Return all distinct builds with their cancellation status."""
    return with_cancellation_status(
        deduplicate_records(filter_builds(manifest)), manifest
    )


def get_active_builds(manifest: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return the distinct builds that are not cancelled, optionally limited to the manifest rows in ``among``."""
    candidates = deduplicate_records(
        filter_builds(manifest if among is None else among)
    )
    return lookup(candidates, get_withdrawn_ids(manifest), "entry_id", "left_anti")


def aggregate_bundle_totals(active_builds: DataFrame) -> DataFrame:
    """Aggregate build count and total size per bundle. Builds with a null ``bundle_id`` form their own group."""
    return active_builds.groupBy("bundle_id").agg(
        count("*").alias("artifact_count"),
        sum_bytes(col("size_bytes")).alias("total_bytes"),
    )


def get_publishable_bundles(manifest: DataFrame) -> DataFrame:
    """Return the totals of every bundle with at least one active build."""
    return aggregate_bundle_totals(get_active_builds(manifest))


def compute_bundle_deltas(builds: DataFrame, sign: Column) -> DataFrame:
    """Compute each build's delta to its bundle's totals for ``merge_totals``. ``sign`` is 1 to add, -1 to subtract.

    ``sized_count`` later distinguishes a total of 0 from one whose last known size has been subtracted.
    """
    size = col("size_bytes")
    return builds.select(
        "bundle_id",
        sign.alias("artifact_count"),
        (sign * widen_to_decimal(size)).alias("total_bytes"),
        when(size.isNotNull(), sign).otherwise(0).alias("sized_count"),
    )


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum stored totals and deltas per bundle. A bundle with no remaining builds is kept with a count of 0."""
    return partial_totals.groupBy("bundle_id").agg(
        F.sum("artifact_count").alias("artifact_count"),
        when(F.sum("sized_count") > 0, sum_bytes(col("total_bytes"))).alias(
            "total_bytes"
        ),
        F.sum("sized_count").alias("sized_count"),
    )


def sort_for_release(bundles: DataFrame) -> DataFrame:
    """Sort by ``bundle_id`` in binary order, nulls last, and add a 1-based ``position``."""
    return add_row_numbers(sort_rows(bundles, asc_nulls_last("bundle_id")), "position")


def get_bundles_as_of(manifest: DataFrame, cutoff: Column) -> DataFrame:
    """Return bundle totals from records dated before ``cutoff``, and how many of those builds were cancelled since."""
    withdrawn_before_cutoff = (col("withdrawn_at") < cutoff).eqNullSafe(True)
    builds_before_cutoff = deduplicate_records(
        filter_builds(manifest).filter(recorded_time() < cutoff)
    )
    return (
        with_cancellation_status(builds_before_cutoff, manifest)
        .filter(~withdrawn_before_cutoff)
        .groupBy("bundle_id")
        .agg(
            count("*").alias("artifact_count"),
            sum_bytes(col("size_bytes")).alias("total_bytes"),
            count_if("cancelled").alias("cancelled_since"),
        )
    )


def diff_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two snapshots of bundle totals and return an INSERT, UPDATE or DELETE row per changed bundle."""
    before = old.withColumnsRenamed(
        {"artifact_count": "old_count", "total_bytes": "old_bytes"}
    )
    after = new.withColumnsRenamed(
        {"artifact_count": "new_count", "total_bytes": "new_bytes"}
    )
    metric_columns = ["old_count", "old_bytes", "new_count", "new_bytes"]
    combined = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("bundle_id")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )
    change_type = first_matching_label(
        {"INSERT": isnull("old_count"), "DELETE": isnull("new_count")},
        otherwise="UPDATE",
    )
    is_unchanged = equal_null("old_count", "new_count") & equal_null(
        "old_bytes", "new_bytes"
    )
    return combined.filter(~is_unchanged).select(
        "bundle_id", change_type.alias("change"), *metric_columns
    )
