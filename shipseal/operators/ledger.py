"""Audit the publications in the gateway's ledger and merge other ledgers into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from shipseal.functions import release, strict_json
from shipseal.functions.values import evaluate_once, first_matching_label
from shipseal.operators.joins import lookup


def _with_descriptor_claims(ledger: DataFrame) -> DataFrame:
    """Parse each descriptor into a ``claims`` struct. The gateway accepts any text, so any field may be null."""
    claims = struct(
        strict_json.get_string_member("claims", "bundle_id"),
        strict_json.as_integer(
            strict_json.get_member("claims", "artifact_count")
        ).alias("count"),
        strict_json.as_integer(strict_json.get_member("claims", "total_bytes")).alias(
            "bytes"
        ),
    )
    return strict_json.with_parsed_json(ledger, "claims", col("descriptor")).withColumn(
        "claims", evaluate_once(claims)
    )


def descriptor_drift(ledger: DataFrame, bundles: DataFrame) -> DataFrame:
    """Compare each ledger entry's signed totals with the bundle's current totals.

    A difference that overflows 64 bits is null, so one descriptor with extreme values cannot abort the audit.
    """
    has_totals = isnotnull("claims.count") & isnotnull("claims.bytes")
    signed_totals = _with_descriptor_claims(ledger).select(
        "request_token",
        when(has_totals, col("claims.bundle_id")).alias("bundle_id"),
        "claims.count",
        "claims.bytes",
    )
    current_totals = bundles.filter(isnotnull("bundle_id")).withColumn(
        "total_bytes", zeroifnull("total_bytes")
    )
    verdicts = {
        "UNREADABLE": isnull("bundle_id"),
        "NOT_PUBLISHABLE": isnull("artifact_count"),
        "CURRENT": (col("artifact_count") == col("count"))
        & (col("total_bytes") == col("bytes")),
    }
    return lookup(signed_totals, current_totals, "bundle_id").select(
        "request_token",
        "bundle_id",
        first_matching_label(verdicts, otherwise="STALE").alias("verdict"),
        try_subtract("artifact_count", "count").alias("count_change"),
        try_subtract("total_bytes", "bytes").alias("bytes_change"),
    )


def find_duplicate_publications(ledger: DataFrame) -> DataFrame:
    """Find bundles with multiple ledger entries. Idempotent replay cannot prevent these, as their tokens differ."""
    entries = (
        _with_descriptor_claims(ledger)
        .withColumn("bundle_id", col("claims.bundle_id"))
        .filter(isnotnull("bundle_id"))
    )
    has_standard_token = col("request_token") == release.request_token("bundle_id")
    return (
        entries.groupBy("bundle_id")
        .agg(
            count("*").alias("publications"),
            count_distinct("descriptor").alias("descriptors"),
            F.max(when(has_standard_token, col("publication_id"))).alias("standard_id"),
            F.min(when(~has_standard_token, col("request_token"))).alias(
                "first_other_token"
            ),
        )
        .filter(col("publications") > 1)
    )


def resolve_import_conflicts(ledger: DataFrame, imported: DataFrame) -> DataFrame:
    """Join each imported record to its token's ``winner`` and add a ``reason`` if the record must be rejected.

    A record is ``usable`` if it is complete and listed in its file's index. An existing ledger entry always takes
    precedence; otherwise the usable record from the first file by name does.
    """
    is_complete = (
        isnotnull("publication_id") & isnotnull("status") & isnotnull("descriptor")
    )
    imported = imported.withColumn("usable", col("indexed") & is_complete)
    matched_entries = ledger.join(
        imported.select("request_token").distinct(), "request_token", "left_semi"
    )
    existing_entries = matched_entries.withColumn("file_name", lit(None).cast("string"))
    # A null file name sorts first, which gives the existing entry precedence.
    entry = struct("file_name", "publication_id", "descriptor").alias("entry")
    winners = (
        existing_entries.select("request_token", entry)
        .union(imported.filter("usable").select("request_token", entry))
        .groupBy("request_token")
        .agg(F.min("entry").alias("winner"))
    )
    has_conflict = (col("publication_id") != col("winner.publication_id")) | (
        col("descriptor") != col("winner.descriptor")
    )
    reasons = {
        "NOT_INDEXED": ~col("indexed"),
        "INCOMPLETE": ~col("usable"),
        "CONFLICT": has_conflict,
    }
    return lookup(imported, winners, "request_token").withColumn(
        "reason", first_matching_label(reasons)
    )


def import_summary(resolved_imports: DataFrame) -> DataFrame:
    """Count ``imports`` and ``conflicts`` per token, with the winner's ``source_file`` (null for an existing entry)."""
    return (
        resolved_imports.filter("usable")
        .groupBy("request_token", col("winner.file_name").alias("source_file"))
        .agg(count("*").alias("imports"), count("reason").alias("conflicts"))
    )
