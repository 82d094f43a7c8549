"""Analysis of the publisher's delivery log: receipts, failed attempts, outages, lead times and provenance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from shipseal.functions import release, strict_json
from shipseal.functions.release import PUBLISHED
from shipseal.functions.values import evaluate_once, first_matching_label
from shipseal.operators import reconcile
from shipseal.operators.joins import lookup
from shipseal.operators.ordering import add_row_numbers, sort_rows
from shipseal.scratch import materialize

OK = "OK"
_TOO_MANY_REQUESTS = 429
_RESPONSE_FIELDS = ("publication_id", "request_token", "status", "error")


def with_verdict(log: DataFrame) -> DataFrame:
    """Replace ``response_body`` with a ``verdict``, the ``publication_id`` of a valid receipt and any ``error``.

    A response is OK if it has a 2xx HTTP status, a string id, the attempt's request token and the status PUBLISHED.
    """
    response_fields = (
        strict_json.get_string_member("answer", name) for name in _RESPONSE_FIELDS
    )
    is_receipt = (
        isnotnull("answer.publication_id")
        & (col("answer.request_token") == col("request_token"))
        & (col("answer.status") == PUBLISHED)
    )
    verdicts = {
        "NO_RESPONSE": isnull("http_status"),
        "HTTP_ERROR": ~col("http_status").between(200, 299),
        OK: is_receipt,
    }
    return (
        strict_json.with_parsed_json(log, "answer", col("response_body"))
        .withColumn("answer", evaluate_once(struct(*response_fields)))
        .withColumn("verdict", first_matching_label(verdicts, otherwise="BAD_RECEIPT"))
        .withColumn(
            "publication_id", when(col("verdict") == OK, col("answer.publication_id"))
        )
        .withColumn("error", col("answer.error"))
        .drop("answer", "response_body")
    )


def deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``attempt_id`` with ``columns`` from ``with_verdict``. Assumes duplicates are identical."""
    return with_verdict(log).select("attempt_id", *columns).distinct()


def with_failure_reason(log: DataFrame) -> DataFrame:
    """Add the ``reason`` an attempt cannot produce a receipt, or null if it can."""
    missing_id_reason = first_matching_label(
        {"NO_BUNDLE_ID": isnull("bundle_id"), "NO_KEY_ID": isnull("key_id")}
    )
    reason = when(col("verdict") == OK, missing_id_reason).otherwise(col("verdict"))
    return with_verdict(log).withColumn("reason", reason)


def extract_receipts(attempts: DataFrame) -> DataFrame:
    """Return the receipt of each bundle's first successful attempt in the output of ``with_failure_reason``."""
    receipt = struct(
        "request_token",
        "publication_id",
        lit(PUBLISHED).alias("status"),
        "key_id",
        "descriptor",
    )
    earliest = (
        attempts.filter(isnull("reason"))
        .groupBy("bundle_id")
        .agg(min_by(receipt, "attempt_id").alias("first"))
    )
    return earliest.select("bundle_id", "first.*")


def get_failed_attempts(attempts: DataFrame) -> DataFrame:
    """Return the distinct failed attempts in the output of ``with_failure_reason``."""
    failed = attempts.filter(isnotnull("reason"))
    return failed.select(
        "attempt_id", "bundle_id", "request_token", "http_status", "reason", "error"
    ).distinct()


def find_outages(log: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find runs of consecutive attempts where the gateway was unavailable, and count each run's unrecovered tokens.

    Uses gaps and islands: the difference between an attempt's overall rank and its rank among gateway failures is
    constant within a run, so it identifies the run without a window over the whole log.
    """
    status = col("http_status")
    attempts = deduplicate_attempts(
        log, "request_token", "sent_at", "http_status", "verdict"
    )
    ranked = add_row_numbers(sort_rows(attempts, "attempt_id"), "rank")
    failures = add_row_numbers(
        ranked.filter(
            status.isNull() | (status == _TOO_MANY_REQUESTS) | (status >= 500)
        ),
        "down_rank",
    )
    affected_tokens = failures.groupBy(
        (col("rank") - col("down_rank")).alias("outage"), "request_token"
    ).agg(
        F.min("attempt_id").alias("first_id"),
        F.max("attempt_id").alias("last_id"),
        count("*").alias("attempts"),
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
    )
    successes = (
        ranked.filter(col("verdict") == OK)
        .groupBy("request_token")
        .agg(F.max("attempt_id").alias("last_ok"))
    )
    return (
        lookup(affected_tokens, successes, "request_token")
        .groupBy("outage")
        .agg(
            F.min("first_id").alias("first_attempt_id"),
            F.max("last_id").alias("last_attempt_id"),
            F.sum("attempts").alias("attempts"),
            count("*").alias("tokens"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count_if(isnull("last_ok") | (col("last_ok") < col("last_id"))).alias(
                "unrecovered"
            ),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("outage")
    )


def compute_lead_times(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each published bundle's time from last prior build to first receipt, and count any later builds."""
    delivered = with_verdict(
        log.filter(isnotnull("bundle_id") & isnotnull("sent_at"))
    ).filter(col("verdict") == OK)
    publish_times = delivered.groupBy("bundle_id").agg(
        F.min("sent_at").alias("published_at")
    )
    build_times = reconcile.deduplicate_records(
        reconcile.filter_builds(manifest)
    ).select("bundle_id", "recorded_time")
    is_prior_build = col("recorded_time") <= col("published_at")
    return (
        lookup(build_times, publish_times, "bundle_id", "inner")
        .unionByName(publish_times, allowMissingColumns=True)
        .groupBy("bundle_id", "published_at")
        .agg(
            count_if(is_prior_build).alias("builds_before"),
            count_if(~is_prior_build).alias("builds_after"),
            F.max(when(is_prior_build, col("recorded_time"))).alias("last_build_at"),
        )
        .withColumn(
            "lead_seconds", unix_seconds("published_at") - unix_seconds("last_build_at")
        )
    )


def trace_provenance(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """List the builds in each bundle's first delivered release and check that they reproduce its signed descriptor.

    A release with no builds gets one row with null build columns. A point-in-time filter avoids reconciling each
    release separately: a build was active at a given time if it was recorded by then and its first withdrawal was not.
    """
    delivered = with_verdict(
        log.filter(isnotnull("bundle_id") & isnotnull("sent_at"))
    ).filter(col("verdict") == OK)
    attempt = struct(
        col("sent_at").alias("published_at"),
        "attempt_id",
        "publication_id",
        "descriptor",
    )
    releases = materialize(
        delivered.groupBy("bundle_id")
        .agg(F.min(attempt).alias("it"))
        .select("bundle_id", "it.*")
    )
    publish_times = releases.select("bundle_id", "published_at")
    builds = lookup(
        reconcile.get_builds_with_status(manifest), publish_times, "bundle_id", "inner"
    )
    active_builds = builds.filter(
        "recorded_time <= published_at AND (withdrawn_at <= published_at) IS NOT TRUE"
    )
    build_cols = ("entry_id", "component_id", "version", "size_bytes")
    released_builds = materialize(
        active_builds.select(
            "bundle_id", *build_cols, col("cancelled").alias("cancelled_since")
        )
    )
    has_builds = isnotnull("artifact_count")
    checked = releases.join(
        reconcile.aggregate_bundle_totals(released_builds), "bundle_id", "left"
    )
    checked = checked.withColumn(
        "reproduced", has_builds & (release.descriptor() == col("descriptor"))
    )
    provenance = lookup(released_builds, checked, "bundle_id", "inner")
    provenance = provenance.unionByName(
        checked.filter(~has_builds), allowMissingColumns=True
    )
    return provenance.select(
        "bundle_id",
        "publication_id",
        "published_at",
        *build_cols,
        "cancelled_since",
        "reproduced"
    )
