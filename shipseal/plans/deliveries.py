"""Queries over the publisher's delivery log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shipseal.jobs import publisher
from shipseal.operators import deliveries
from shipseal.plans.rehearsal import create_scratch_publisher_state
from shipseal.plans.sql import ATTEMPTS_CTES, DESCRIPTOR_EXPR, RECONCILED_CTES
from shipseal.sources.inputs import Inputs


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each logged response as a valid receipt, a malformed receipt, an HTTP error or no response."""
    delivery_log = Inputs(spark, folder).delivery_log
    return deliveries.deduplicate_attempts(
        delivery_log, "request_token", "verdict", "publication_id", "error"
    )


VALIDATE_RESPONSES_SQL = f"""
WITH {ATTEMPTS_CTES} SELECT attempt_id, request_token, verdict, publication_id, error FROM attempts"""


def store_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing receipts from the delivery log and return the table, with new rows flagged as ``added``."""
    inputs = Inputs(spark, folder)
    state = create_scratch_publisher_state(spark, inputs.receipts)
    added = publisher.recover_receipts(inputs.delivery_log, state).select(
        "bundle_id", lit(True).alias("added")
    )
    return (
        state.receipts.read().join(added, "bundle_id", "left").fillna(False, ["added"])
    )


STORE_RECEIPTS_SQL = f"""
WITH {ATTEMPTS_CTES}
SELECT *, false AS added FROM stored_receipts
UNION ALL BY NAME
SELECT bundle_id, request_token, publication_id, 'PUBLISHED' AS status, key_id, descriptor, true AS added
FROM attempts ANTI JOIN stored_receipts USING (bundle_id)
WHERE verdict = 'OK' AND bundle_id IS NOT NULL AND key_id IS NOT NULL
QUALIFY attempt_id = min(attempt_id) OVER (PARTITION BY bundle_id)"""


def delivery_outages(
    spark: SparkSession, folder: str, min_attempts: int = 3
) -> DataFrame:
    """Find gateway outages spanning at least ``min_attempts`` attempts and count the releases that never recovered."""
    return deliveries.find_outages(Inputs(spark, folder).delivery_log, min_attempts)


DELIVERY_OUTAGES_SQL = f"""
WITH {ATTEMPTS_CTES},
marked AS (
    SELECT *, coalesce(http_status = 429 OR http_status >= 500, true) AS down,
        count(*) FILTER (NOT down) OVER (ORDER BY attempt_id) AS outage,
        max(attempt_id) FILTER (verdict = 'OK') OVER (PARTITION BY request_token) AS last_ok
    FROM attempts
),
downs AS (SELECT *, max(attempt_id) OVER (PARTITION BY outage) AS last_id FROM marked WHERE down)
SELECT min(attempt_id) AS first_attempt_id, max(attempt_id) AS last_attempt_id, count(*) AS attempts,
    count(DISTINCT request_token) AS tokens, min(sent_at) AS started_at, max(sent_at) AS ended_at,
    count(DISTINCT request_token) FILTER ((last_ok > last_id) IS NOT TRUE) AS unrecovered
FROM downs GROUP BY outage HAVING count(*) >= 3"""


def publish_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bundle's lead time from last build to publication, and count the builds recorded afterwards."""
    inputs = Inputs(spark, folder)
    return deliveries.compute_lead_times(inputs.delivery_log, inputs.manifest)


PUBLISH_LEAD_TIME_SQL = f"""
WITH {RECONCILED_CTES}, {ATTEMPTS_CTES},
published AS (
    SELECT bundle_id, min(sent_at) AS published_at FROM attempts
    WHERE verdict = 'OK' AND bundle_id IS NOT NULL AND sent_at IS NOT NULL GROUP BY bundle_id
)
SELECT bundle_id, published_at, count(*) FILTER (recorded_time <= published_at) AS builds_before,
    count(*) FILTER (recorded_time > published_at) AS builds_after,
    max(recorded_time) FILTER (recorded_time <= published_at) AS last_build_at,
    (epoch_us(published_at) - epoch_us(last_build_at)) // 1000000 AS lead_seconds
FROM published LEFT JOIN builds USING (bundle_id) GROUP BY bundle_id, published_at"""


def release_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the builds in each release as of its delivery, and whether they reproduce the signed descriptor."""
    inputs = Inputs(spark, folder)
    return deliveries.trace_provenance(inputs.delivery_log, inputs.manifest)


RELEASE_PROVENANCE_SQL = f"""
WITH {RECONCILED_CTES}, {ATTEMPTS_CTES},
releases AS (
    SELECT bundle_id, publication_id, sent_at AS published_at, descriptor FROM attempts
    WHERE verdict = 'OK' AND bundle_id IS NOT NULL AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY sent_at, attempt_id) = 1
),
covered AS (
    SELECT b.* FROM builds b JOIN releases USING (bundle_id)
    WHERE b.recorded_time <= published_at AND NOT EXISTS (
        FROM withdrawals w WHERE w.recorded_time <= published_at AND (w.supersedes_id = b.entry_id) IS NOT FALSE)
),
totals AS (SELECT bundle_id, count(*) AS artifact_count, sum(size_bytes) AS total_bytes FROM covered GROUP BY bundle_id)
SELECT bundle_id, publication_id, published_at, entry_id, component_id, version, size_bytes,
    cancelled AS cancelled_since, (descriptor = {DESCRIPTOR_EXPR}) IS TRUE AS reproduced
FROM releases LEFT JOIN covered USING (bundle_id) LEFT JOIN totals USING (bundle_id)"""
