"""Data quality checks on the manifest that show what reconciliation silently drops, merges or cancels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from shipseal.functions.release import BUILD, WITHDRAWAL
from shipseal.functions.values import (
    all_matching_labels,
    first_matching_label,
    is_blank,
    parse_size,
    sum_bytes,
)
from shipseal.operators import reconcile
from shipseal.operators.joins import lookup
from shipseal.schemas import MANIFEST_COLUMNS


def _has_type(record_type: str) -> Column:
    return col("record_type").eqNullSafe(record_type)


def find_invalid_rows(manifest: DataFrame) -> DataFrame:
    """Return each distinct raw row that fails validation, with all its ``defects`` and its number of ``copies``."""
    defects = {
        "NO_ENTRY_ID": is_blank("entry_id"),
        "NO_BUNDLE_ID": is_blank("bundle_id"),
        "BAD_TYPE": ~_has_type(BUILD) & ~_has_type(WITHDRAWAL),
        "BAD_SIZE": _has_type(BUILD)
        & ~(parse_size(col("size_bytes")) >= 0).eqNullSafe(True),
        "NO_TARGET": _has_type(WITHDRAWAL) & is_blank("supersedes_id"),
        "BAD_TIME": reconcile.recorded_time().isNull(),
    }
    invalid_rows = manifest.withColumn("defects", all_matching_labels(defects)).filter(
        col("defects") != ""
    )
    return invalid_rows.groupBy(*MANIFEST_COLUMNS, "defects").agg(
        count("*").alias("copies")
    )


def entry_id_conflicts(manifest: DataFrame) -> DataFrame:
    """Find entry ids shared by distinct records. These all count towards totals, and one withdrawal cancels them all."""

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicts = (
        reconcile.deduplicate_records(manifest.filter(isnotnull("entry_id")))
        .groupBy("entry_id")
        .agg(
            count("*").alias("records"),
            count_if(_has_type(BUILD)).alias("builds"),
            all_matching_labels(
                {name: has_multiple_values(name) for name in MANIFEST_COLUMNS[1:]}
            ).alias("differing_columns"),
        )
        .filter(col("records") > 1)
    )
    return reconcile.with_cancellation_status(conflicts, manifest).select(
        *conflicts.columns, col("cancelled").alias("withdrawn")
    )


def withdrawal_effects(manifest: DataFrame) -> DataFrame:
    """Report what each target's withdrawals cancel, and whether any crosses bundles or precedes its build.

    Withdrawals and builds are each aggregated to min/max values per id first, which avoids a many-to-many join.
    """

    def bundle_id_range(condition: Column) -> Column:
        bundle_id = when(condition, col("bundle_id"))
        return struct(
            F.min(bundle_id).alias("least"), F.max(bundle_id).alias("greatest")
        )

    is_build = _has_type(BUILD)
    withdrawal_stats = (
        reconcile.deduplicate_records(reconcile.filter_withdrawals(manifest))
        .groupBy(col("supersedes_id").alias("target_id"))
        .agg(
            count("*").alias("withdrawals"),
            bundle_id_range(lit(True)).alias("filed_in"),
            F.min("recorded_time").alias("first_withdrawn"),
        )
    )
    records = reconcile.deduplicate_records(manifest.filter(isnotnull("entry_id")))
    build_stats = (
        lookup(records, reconcile.get_withdrawn_ids(manifest), "entry_id", "semi")
        .groupBy(col("entry_id").alias("target_id"))
        .agg(
            count_if(is_build).alias("builds"),
            sum_bytes(when(is_build, col("size_bytes"))).alias("bytes"),
            bundle_id_range(is_build).alias("built_in"),
            F.max(when(is_build, col("recorded_time"))).alias("last_built"),
        )
    )
    effects = {"CANCELS": col("builds") > 0, "NOT_A_BUILD": col("builds") == 0}
    filed_in = col("filed_in")
    built_in = col("built_in")
    return withdrawal_stats.join(build_stats, "target_id", "left").select(
        "target_id",
        "withdrawals",
        zeroifnull("builds").alias("builds_cancelled"),
        zeroifnull("bytes").alias("bytes_cancelled"),
        first_matching_label(effects, otherwise="UNKNOWN_ENTRY").alias("effect"),
        ((filed_in.least != built_in.greatest) | (filed_in.greatest != built_in.least))
        .eqNullSafe(True)
        .alias("cross_bundle"),
        (col("first_withdrawn") < col("last_built"))
        .eqNullSafe(True)
        .alias("premature"),
    )


def bundle_breakdown(manifest: DataFrame) -> DataFrame:
    """Count each bundle's raw rows by outcome: duplicate, withdrawal, ignored, cancelled or surviving."""
    is_surviving = _has_type(BUILD) & ~col("cancelled")
    counts = (
        reconcile.with_cancellation_status(
            reconcile.deduplicate_records(manifest), manifest
        )
        .groupBy("bundle_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_if(_has_type(WITHDRAWAL)).alias("withdrawals"),
            count_if(~_has_type(BUILD) & ~_has_type(WITHDRAWAL)).alias("ignored"),
            count_if(_has_type(BUILD) & col("cancelled")).alias("cancelled"),
            count_if(is_surviving).alias("survivors"),
            count_if(is_surviving & isnull("size_bytes")).alias("unsized"),
        )
    )
    states = {"PUBLISHABLE": col("survivors") > 0, "EMPTIED": col("cancelled") > 0}
    return counts.withColumn(
        "state", first_matching_label(states, otherwise="NO_BUILDS")
    )
