"""Validate, verify, admit and audit gateway requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, octet_length, when, zeroifnull

from shipseal.jobs.gateway import admit
from shipseal.jobs.state import GatewayState
from shipseal.operators import admission, estimates, request_audit, requests, signing
from shipseal.plans.rehearsal import (
    simulate_partial_admission,
    create_scratch_gateway_state,
    trusted_certificate,
)
from shipseal.plans.sql import REQUESTS_CTES
from shipseal.sources.inputs import Inputs
from shipseal.streaming.replay import ordered_batch_number


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's first validation error, its token and the JSON type of its descriptor."""
    parsed = requests.parse_requests(Inputs(spark, folder).submissions)
    return parsed.select("seq", "error", "request_token", "descriptor_type")


VALIDATE_SUBMISSIONS_SQL = f"""
WITH {REQUESTS_CTES}
SELECT seq, error, request_token, CASE WHEN error IS NULL THEN
    CASE json_type(descriptor) WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END END AS descriptor_type
FROM requests"""


def canonical_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact payload that each valid request's signature must cover."""
    valid_requests = requests.get_valid_requests(Inputs(spark, folder).submissions)
    payload_bytes = octet_length("payload").cast("long")
    return valid_requests.select(
        "seq", "canonicalized", "payload", payload_bytes.alias("payload_bytes")
    )


def payload_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Group submitted and published payloads by fingerprint to find duplicate content across tokens."""
    inputs = Inputs(spark, folder)
    return request_audit.count_payload_fingerprints(inputs.submissions, inputs.ledger)


def verify_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each valid request's signature against the current certificate and report any failure reason."""
    inputs = Inputs(spark, folder)
    valid_requests = requests.get_valid_requests(
        signing.repartition_evenly(inputs.submissions, "seq")
    )
    return signing.verify(valid_requests, trusted_certificate(inputs)).select(
        "seq", "trusted", "detail"
    )


def signature_forensics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid request's signer and signing time, and the failure reason for untrusted signatures."""
    inputs = Inputs(spark, folder)
    valid_requests = requests.get_valid_requests(
        signing.repartition_evenly(inputs.submissions, "seq")
    )
    return signing.diagnose_signatures(valid_requests, inputs.keys).select(
        "seq", "finding", "signer_key_id", "signed_at"
    )


def signature_spot_check(
    spark: SparkSession, folder: str, sample_size: int = 1000
) -> DataFrame:
    """Estimate the daily rate of untrusted requests from a random sample of ``sample_size``."""
    inputs = Inputs(spark, folder)
    return estimates.estimate_untrusted_rate(
        inputs.submissions, trusted_certificate(inputs), sample_size
    )


def admit_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Run admission for all requests against a copy of the ledger and return the stored response to each."""
    inputs = Inputs(spark, folder)
    state = create_scratch_gateway_state(spark, inputs.ledger)
    responses = admission.with_prior_id(
        admit(inputs.submissions, state, trusted_certificate(inputs))
    )
    return responses.select(
        "seq", "request_token", "outcome", "http_status", "publication_id", "prior_id"
    )


def admit_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after three batches, with one retried after a partial failure and one submitted twice."""
    inputs = Inputs(spark, folder)
    state = create_scratch_gateway_state(spark, inputs.ledger)
    certificate = trusted_certificate(inputs)
    submissions = inputs.submissions.select("seq", "body")
    batch_number = ordered_batch_number(submissions, "seq", batches=3)
    first_batch, second_batch, third_batch = (
        submissions.filter(batch_number == i) for i in range(3)
    )
    admit(first_batch, state, certificate)
    simulate_partial_admission(second_batch, state, certificate)
    for batch in (second_batch, first_batch, third_batch):
        admit(batch, state, certificate)
    entries = admission.with_prior_id(state.ledger.read())
    return entries.select(
        "request_token",
        "publication_id",
        "prior_id",
        "status",
        "descriptor",
        "accepted_seq",
    )


def unguessable_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Show that two ledgers generate independent ids for the same requests, and a reopened ledger replays its ids."""
    inputs = Inputs(spark, folder)
    certificate = trusted_certificate(inputs)
    states = [create_scratch_gateway_state(spark, inputs.ledger) for _ in range(2)]
    for state in states:
        admit(inputs.submissions, state, certificate)
    ledgers = {
        "id_a": states[0].ledger.read(),
        "id_b": states[1].ledger.read(),
        "prior_id": inputs.ledger,
    }
    ids_a, ids_b, prior_ids = (
        df.select("request_token", df.publication_id.alias(name))
        for name, df in ledgers.items()
    )
    reopened_state = GatewayState(spark, states[0].folder)
    replayed = admit(inputs.submissions, reopened_state, certificate).filter(
        col("outcome") == admission.REPLAYED
    )
    replay_counts = replayed.groupBy("request_token", "publication_id").count()
    changed_id_count = when(~equal_null("publication_id", "id_a"), col("count"))
    return (
        reopened_state.ledger.read()
        .select("request_token")
        .join(ids_a, "request_token", "full")
        .join(ids_b, "request_token", "full")
        .join(prior_ids, "request_token", "left")
        .join(replay_counts, "request_token", "left")
        .groupBy(
            "request_token",
            "prior_id",
            "id_a",
            "id_b",
            equal_null("id_a", "id_b").alias("same_id"),
        )
        .agg(
            zeroifnull(F.sum("count")).alias("replays"),
            zeroifnull(F.sum(changed_id_count)).alias("changed_ids"),
        )
    )


def token_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize attempt outcomes per token to find releases that are stuck or needed many retries."""
    inputs = Inputs(spark, folder)
    return request_audit.summarize_token_outcomes(
        inputs.submissions, inputs.ledger, trusted_certificate(inputs)
    )


def replay_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find replayed requests that received a receipt despite a mismatched payload or an untrusted signature."""
    inputs = Inputs(spark, folder)
    return request_audit.find_replay_conflicts(
        inputs.submissions, inputs.ledger, trusted_certificate(inputs)
    )


def signature_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Find signatures that were sent with more than one token."""
    inputs = Inputs(spark, folder)
    return request_audit.find_reused_signatures(
        inputs.submissions, inputs.ledger, trusted_certificate(inputs)
    )


def sender_key_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Report which senders have switched to the current key and which still sign with a revoked key."""
    inputs = Inputs(spark, folder)
    return request_audit.summarize_key_adoption(inputs.submissions, inputs.keys)


def approx_heavy_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter tokens in gateway traffic, with estimated request counts."""
    return estimates.find_heavy_hitter_tokens(Inputs(spark, folder).submissions)
