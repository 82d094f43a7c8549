"""Replay full tables through the streaming jobs, restarting between batches, and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from shipseal.operators import admission, receipts
from shipseal.plans.rehearsal import (
    prepare_dry_run,
    create_scratch_gateway_state,
    create_scratch_publisher_state,
    trusted_certificate,
)
from shipseal.plans.sql import ATTEMPTS_CTES, RECONCILED_CTES, REQUESTS_CTES
from shipseal.sources.inputs import Inputs
from shipseal.streaming import deliveries, gateway, manifest
from shipseal.streaming.replay import ordered_batch_number, replay_in_batches


def manifest_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV exports as they arrive and deduplicate their records."""
    state = create_scratch_publisher_state(spark)
    replay_in_batches(
        Inputs(spark, folder).manifest_files,
        lambda files: manifest.ingest_exports(files, state),
    )
    return manifest.records_table(state).read()


def reconcile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the totals of publishable bundles as manifest rows arrive."""
    state = create_scratch_publisher_state(spark)
    replay_in_batches(
        Inputs(spark, folder).manifest,
        lambda df: manifest.start_reconcile_stream(df, state),
    )
    return manifest.running_totals(state)


RECONCILE_STREAM_SQL = f"WITH {RECONCILED_CTES} SELECT * FROM bundles"


def publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each bundle once, after the first batch that makes it publishable, and return the active receipts."""
    inputs = Inputs(spark, folder)
    dry_run = prepare_dry_run(inputs)
    replay_in_batches(
        inputs.manifest, lambda df: manifest.start_publish_stream(df, *dry_run)
    )
    active_receipts = receipts.published(
        manifest.running_totals(dry_run.state), dry_run.state.receipts.read()
    )
    return receipts.trace_receipts(
        active_receipts, inputs.receipts, dry_run.gateway.state.ledger.read()
    ).select(
        "bundle_id",
        "added",
        "request_token",
        "key_id",
        "status",
        "ledger_entries",
        "publication_id",
        "descriptor",
    )


def withdrawal_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a build is withdrawn from an already published bundle."""
    inputs = Inputs(spark, folder)
    state = create_scratch_publisher_state(spark)
    replay_in_batches(
        inputs.manifest,
        lambda df: manifest.alert_on_withdrawals(df, inputs.receipts, state),
    )
    return manifest.alerts_table(state).read()


WITHDRAWAL_ALERT_STREAM_SQL = f"""
WITH {RECONCILED_CTES}
SELECT DISTINCT bundle_id, entry_id, publication_id, key_id
FROM builds JOIN stored_receipts USING (bundle_id) WHERE cancelled AND entry_id IS NOT NULL"""


def admit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Admit requests as they arrive, once per token, and return the stored outcome of each."""
    inputs = Inputs(spark, folder)
    state = create_scratch_gateway_state(spark, inputs.ledger)
    certificate = trusted_certificate(inputs)
    batch_number = ordered_batch_number(inputs.submissions, "seq")
    replay_in_batches(
        inputs.submissions,
        lambda requests: gateway.start_admission_stream(requests, state, certificate),
        batch_number,
    )
    responses = admission.with_prior_id(state.answers.read())
    return responses.select(
        "seq", "request_token", "outcome", "publication_id", "prior_id"
    )


def rejection_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of invalid and untrusted requests over one-hour windows that slide every 15 minutes."""
    inputs = Inputs(spark, folder)
    state = create_scratch_gateway_state(spark)
    certificate = trusted_certificate(inputs)
    replay_in_batches(
        inputs.submissions,
        lambda requests: gateway.track_rejection_rates(requests, state, certificate),
    )
    return gateway.rejection_rates_table(state).read()


def retry_session_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each token's requests, starting a new session after a gap of more than ten minutes."""
    state = create_scratch_gateway_state(spark)
    replay_in_batches(
        Inputs(spark, folder).submissions,
        lambda requests: gateway.track_retry_sessions(requests, state),
    )
    return gateway.sessions_table(state).read()


RETRY_SESSION_STREAM_SQL = f"""
WITH {REQUESTS_CTES},
timed AS (
    SELECT request_token, received_at AT TIME ZONE 'UTC' AS moment, strlen(body) AS bytes,
        epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY request_token ORDER BY moment) AS pause
    FROM requests WHERE request_token IS NOT NULL AND received_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY request_token ORDER BY moment) AS burst FROM timed
)
SELECT request_token, min(moment) AS first_at, max(moment) AS last_at, count(*) AS requests,
    sum(bytes)::BIGINT AS body_bytes
FROM numbered GROUP BY request_token, burst"""


def delivery_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivery log and maintain one status row per token."""
    state = create_scratch_publisher_state(spark)
    replay_in_batches(
        Inputs(spark, folder).delivery_log,
        lambda log: deliveries.track_status(log, state),
    )
    return deliveries.status_table(state).read()


DELIVERY_STATUS_STREAM_SQL = f"""
WITH {ATTEMPTS_CTES}
SELECT request_token, count(*) AS attempts, count(*) FILTER (verdict <> 'OK') AS failures,
    max(attempt_id) AS last_attempt_id, arg_max(verdict, attempt_id) AS last_verdict,
    bool_or(verdict = 'OK') AS delivered,
    arg_min(publication_id, attempt_id) FILTER (verdict = 'OK') AS publication_id
FROM attempts GROUP BY request_token"""
