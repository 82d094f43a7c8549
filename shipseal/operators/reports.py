"""Build the publisher's status report and compare saved reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    lit,
    struct,
    when,
)

from shipseal.functions import release
from shipseal.functions.values import first_matching_label
from shipseal.operators.reconcile import sort_for_release


def build_report_lines(receipts: DataFrame) -> DataFrame:
    """Build two lines per receipt, ordered by ``line_no``. ``masked_line`` has a placeholder for the receipt id."""
    plain = release.report_lines()
    masked = release.report_lines(lit(release.MASKED_ID))
    lines = struct(plain.alias("plain"), masked.alias("masked"))
    ordered = sort_for_release(
        receipts.select(
            "bundle_id", "request_token", "publication_id", "status", "key_id"
        )
    )
    return ordered.select(
        "bundle_id", "position", lines.alias("lines"), explode(lit([0, 1])).alias("at")
    ).select(
        (2 * col("position") - 1 + col("at")).alias("line_no"),
        "bundle_id",
        get("lines.plain", "at").alias("line"),
        get("lines.masked", "at").alias("masked_line"),
    )


def _pivot_by_kind(reports: DataFrame, *kinds: str) -> DataFrame:
    """Pivot report lines to one row per run and line number, with one column per report kind."""
    line_columns = (
        F.max(when(col("kind") == kind, col("line"))).alias(kind) for kind in kinds
    )
    return reports.groupBy("run_id", "line_no").agg(*line_columns)


def compare_with_golden(reports: DataFrame) -> DataFrame:
    """Compare each run's first report with its golden report, ignoring receipt ids, and locate the first mismatch."""
    pivoted = _pivot_by_kind(reports, "golden", "first").withColumns(
        {kind: release.mask_receipt_ids(kind) for kind in ("golden", "first")}
    )
    is_mismatch = ~equal_null("golden", "first")
    difference = struct(
        col("line_no").alias("first_difference"),
        col("golden").alias("expected_line"),
        col("first").alias("actual_line"),
    )
    per_run = pivoted.groupBy("run_id").agg(
        count("golden").alias("golden_lines"),
        count("first").alias("actual_lines"),
        count_if(is_mismatch).alias("differing_lines"),
        F.min(when(is_mismatch, difference)).alias("difference"),
    )
    return per_run.select(
        *per_run.columns[:-1],
        "difference.*",
        (col("differing_lines") == 0).alias("matches")
    )


def diff_rerun_reports(reports: DataFrame) -> DataFrame:
    """Return the distinct lines that were REMOVED, ADDED, RECOUNTED or MOVED in each run's second report."""
    pivoted = _pivot_by_kind(
        reports.filter(col("kind").isin("first", "second")), "first", "second"
    )
    flagged = pivoted.withColumn("displaced", ~equal_null("first", "second"))
    occurrences = flagged.unpivot(
        ["run_id", "displaced"], ["first", "second"], "kind", "line"
    ).dropna(subset="line")
    per_line = occurrences.groupBy("run_id", "line").agg(
        count_if(col("kind") == "first").alias("first_count"),
        count_if(col("kind") == "second").alias("second_count"),
        bool_or("displaced").alias("displaced"),
    )
    change_rules = {
        "REMOVED": col("second_count") == 0,
        "ADDED": col("first_count") == 0,
        "RECOUNTED": col("first_count") != col("second_count"),
    }
    return (
        per_line.filter("displaced")
        .drop("displaced")
        .withColumn("change", first_matching_label(change_rules, otherwise="MOVED"))
    )


def compare_row_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count each distinct row in two tables with the same schema, as ``rows_first`` and ``rows_second``."""
    tagged = first.withColumn("in_first", lit(True)).unionByName(
        second.withColumn("in_first", lit(False))
    )
    return tagged.groupBy(*first.columns).agg(
        count_if("in_first").alias("rows_first"),
        count_if(~col("in_first")).alias("rows_second"),
    )
