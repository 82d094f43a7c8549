"""Audit gateway traffic for stuck tokens, replay conflicts, reused signatures and senders still on revoked keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nullifzero,
    octet_length,
    when,
)

from shipseal.functions.release import fingerprint
from shipseal.functions.values import first_matching_label
from shipseal.operators import admission, requests, signing
from shipseal.operators.admission import ACCEPTED, REPLAYED, UNTRUSTED_SIGNATURE
from shipseal.operators.joins import lookup
from shipseal.scratch import materialize


def summarize_token_outcomes(
    submissions: DataFrame, ledger: DataFrame, certificate: str
) -> DataFrame:
    """Summarize attempt outcomes per token and label it KNOWN (already in the ledger), PUBLISHED or STUCK."""
    outcome = col("outcome")
    resolved = admission.resolve_outcomes(
        admission.validate_submissions(submissions, ledger, certificate)
    ).filter(isnotnull("request_token"))
    up_to_acceptance = isnull("known_id") & (col("seq") <= col("accepted_seq"))
    state_rules = {
        "KNOWN": count("known_id") > 0,
        "PUBLISHED": bool_or(outcome == ACCEPTED),
    }
    return resolved.groupBy("request_token").agg(
        count("*").alias("attempts"),
        count_if(
            outcome.isin(requests.MISSING_SIGNATURE, requests.MISSING_DESCRIPTOR)
        ).alias("invalid"),
        count_if(outcome == UNTRUSTED_SIGNATURE).alias("untrusted"),
        count_if(outcome == REPLAYED).alias("replayed"),
        F.max(when(outcome == ACCEPTED, col("seq"))).alias("accepted_seq"),
        nullifzero(count_if(up_to_acceptance)).alias("attempts_to_accept"),
        max_by(outcome, "seq").alias("last_outcome"),
        first_matching_label(state_rules, otherwise="STUCK").alias("state"),
    )


def find_replay_conflicts(
    submissions: DataFrame, ledger: DataFrame, certificate: str
) -> DataFrame:
    """Find replayed requests that received a receipt despite a mismatched payload or an untrusted signature."""
    resolved = admission.resolve_outcomes(
        admission.validate_submissions(
            submissions, ledger, certificate, verify_known=True
        ),
        "payload",
    )
    accepted = resolved.filter(col("outcome") == ACCEPTED).select(
        "request_token", "payload"
    )
    published = ledger.select(
        "request_token", col("descriptor").alias("published_descriptor")
    ).union(accepted)
    return (
        lookup(resolved.filter(col("outcome") == REPLAYED), published, "request_token")
        .select(
            "seq",
            "request_token",
            col("payload").alias("sent_payload"),
            "published_descriptor",
            (col("payload") != col("published_descriptor")).alias("payload_differs"),
            "trusted",
        )
        .filter(col("payload_differs") | ~col("trusted"))
    )


def find_reused_signatures(
    submissions: DataFrame, ledger: DataFrame, certificate: str
) -> DataFrame:
    """Find signatures sent with multiple tokens. Tokens aren't signed, so a copied signature can publish again."""
    valid_requests = admission.validate_submissions(
        submissions, ledger, certificate
    ).filter(isnull("error"))
    resolved = admission.resolve_outcomes(
        valid_requests.withColumn("signature_sha256", fingerprint("signature")),
        "signature_sha256",
        "sender",
    )
    return (
        resolved.groupBy("signature_sha256")
        .agg(
            count("*").alias("submissions"),
            count_distinct("request_token").alias("tokens"),
            count_distinct("sender").alias("senders"),
            F.min("seq").alias("first_seq"),
            min_by("request_token", "seq").alias("first_token"),
            count_if(col("outcome") == ACCEPTED).alias("accepted"),
        )
        .filter(col("tokens") > 1)
    )


def summarize_key_adoption(submissions: DataFrame, keys: DataFrame) -> DataFrame:
    """Summarize each sender's use of current and revoked keys, and find the request that completed its switch."""
    valid_requests = requests.prepare_for_verification(
        submissions.filter(isnotnull("sender"))
    ).filter(isnull("error"))
    diagnosed = signing.diagnose_signatures(valid_requests, keys)
    verified = diagnosed.filter(col("finding").isin("TRUSTED", "REVOKED_KEY"))
    key_usage = materialize(verified.select("sender", "seq", "trusted"))
    last_revoked = (
        key_usage.filter(~col("trusted"))
        .groupBy("sender")
        .agg(F.max("seq").alias("last_revoked_seq"))
    )
    per_sender = (
        lookup(key_usage, last_revoked, "sender")
        .groupBy("sender")
        .agg(
            count_if("trusted").alias("current_count"),
            count_if(~col("trusted")).alias("revoked_count"),
            F.max("last_revoked_seq").alias("last_revoked_seq"),
            F.min(when(col("seq") > col("last_revoked_seq"), col("seq"))).alias(
                "switched_seq"
            ),
        )
    )
    state_rules = {
        "CURRENT_ONLY": col("revoked_count") == 0,
        "SWITCHED": isnotnull("switched_seq"),
    }
    return per_sender.withColumn(
        "state", first_matching_label(state_rules, otherwise="STILL_REVOKED")
    )


def count_payload_fingerprints(submissions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count submissions, ledger entries and distinct tokens for each submitted or published payload.

    Payloads are hashed before the shuffle, so their size doesn't affect shuffle volume.
    """
    submitted = requests.get_valid_requests(submissions).select(
        "request_token", "payload", lit(True).alias("submitted")
    )
    published = ledger.select("request_token", "descriptor", lit(False))
    return (
        submitted.union(published)
        .withColumns(
            {
                "fingerprint": fingerprint("payload"),
                "payload_bytes": octet_length("payload").cast("long"),
            }
        )
        .groupBy("fingerprint", "payload_bytes")
        .agg(
            count_if("submitted").alias("submissions"),
            count_if(~col("submitted")).alias("ledger_entries"),
            count_distinct("request_token").alias("tokens"),
        )
    )
