"""Apply the gateway's admission rules to a batch of requests.

Outcomes match sequential processing in ``seq`` order: validate, replay tokens already in the ledger, verify the
signature, then publish. A rejected request doesn't reserve its token, so each token is published by its first trusted
request. That request is found with an aggregation, so even a hot token with a third of all requests stays distributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from shipseal.functions import release
from shipseal.functions.values import first_matching_label
from shipseal.operators import requests, signing
from shipseal.operators.joins import lookup
from shipseal.scratch import materialize

ACCEPTED = "ACCEPTED"
REPLAYED = "REPLAYED"
UNTRUSTED_SIGNATURE = "UNTRUSTED_SIGNATURE"

_VERDICT_COLUMNS = ("seq", "request_token", "error", "known_id", "known_seq", "trusted")
_ERROR_HINTS = {
    requests.PAYLOAD_TOO_LARGE: f"Keep the body within {requests.MAX_BODY_BYTES} bytes.",
    requests.MALFORMED_JSON: "Send one JSON object.",
    requests.MISSING_REQUEST_TOKEN: "Send request_token as a non-empty string.",
    requests.MISSING_SIGNATURE: "Send signature as a non-empty string.",
    requests.MISSING_DESCRIPTOR: "Send a descriptor other than null.",
    UNTRUSTED_SIGNATURE: "Sign exactly the descriptor's bytes with the key in force.",
}


def with_ledger_entry(parsed_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add ``known_id`` and ``known_seq`` from the ledger entry for each request's token, and repartition evenly.

    The ledger is semi-joined to the batch's tokens, so a small batch avoids shuffling it. Only row ids are shuffled by
    token. The wide request rows are shuffled once, evenly, regardless of skewed or null tokens.
    """
    indexed_df = materialize(
        parsed_df.withColumn("_row", monotonically_increasing_id())
    )
    tokens_df = indexed_df.select("_row", "request_token").filter(
        isnotnull("request_token")
    )
    entries_df = ledger_df.join(
        tokens_df.select("request_token").distinct(), "request_token", "left_semi"
    ).select(
        "request_token",
        col("publication_id").alias("known_id"),
        col("accepted_seq").alias("known_seq"),
    )
    matched_df = lookup(tokens_df, entries_df, "request_token", "inner").drop(
        "request_token"
    )
    return (
        signing.repartition_evenly(indexed_df, "_row")
        .join(matched_df, "_row", "left")
        .drop("_row")
    )


def validate_submissions(
    submissions_df: DataFrame,
    ledger_df: DataFrame,
    certificate: str,
    verify_known: bool = False,
) -> DataFrame:
    """Parse requests, look up tokens and verify signatures. Known tokens are verified only with ``verify_known``."""
    enriched_df = with_ledger_entry(requests.parse_requests(submissions_df), ledger_df)
    should_verify = isnull("error") & (lit(verify_known) | isnull("known_id"))
    masked_df = enriched_df.withColumn(
        "payload_source", when(should_verify, col("payload_source"))
    )
    return signing.verify(
        requests.with_payload(masked_df), certificate, only=should_verify
    )


def _filter_publish_candidates(verdicts_df: DataFrame) -> DataFrame:
    return verdicts_df.filter(col("trusted") & isnull("known_id"))


def _with_outcome(verdicts_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Add ``outcome``. ``accepted_df`` holds the ``accepted_seq`` of each token published by this batch."""
    outcome_conditions = {
        REPLAYED: isnotnull("known_id") | (col("seq") > col("accepted_seq")),
        ACCEPTED: col("trusted") & (col("seq") == col("accepted_seq")),
    }
    return (
        lookup(verdicts_df, accepted_df, "request_token")
        .withColumn(
            "outcome",
            coalesce(
                "error",
                first_matching_label(outcome_conditions, otherwise=UNTRUSTED_SIGNATURE),
            ),
        )
        .withColumn("accepted_seq", coalesce("accepted_seq", "known_seq"))
        .drop("error", "known_seq")
    )


def resolve_outcomes(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Add each validated request's ``outcome`` and the ``accepted_seq`` that published its token, if any.

    The verdicts are materialized first, along with ``passthrough_cols``, because they are read twice.
    """
    verdicts_df = materialize(validated_df.select(*_VERDICT_COLUMNS, *passthrough_cols))
    return _with_outcome(
        verdicts_df,
        _filter_publish_candidates(verdicts_df)
        .groupBy("request_token")
        .agg(F.min("seq").alias("accepted_seq")),
    )


def evaluate_submissions(
    submissions_df: DataFrame, ledger_df: DataFrame, certificate: str
) -> DataFrame:
    """Return a materialized verdict per request, passing through any input columns besides ``seq`` and ``body``."""
    passthrough_cols = [
        name for name in submissions_df.columns if name not in ("seq", "body")
    ]
    trusted_payload = when(col("trusted"), col("payload")).alias("payload")
    return materialize(
        validate_submissions(submissions_df, ledger_df, certificate).select(
            *_VERDICT_COLUMNS, trusted_payload, *passthrough_cols
        )
    )


def build_ledger_entries(verdicts_df: DataFrame) -> DataFrame:
    """Build one ledger entry per newly published token. The ids are nondeterministic, so materialize the result."""
    first_requests_df = (
        _filter_publish_candidates(verdicts_df)
        .groupBy("request_token")
        .agg(F.min(struct("seq", "payload")).alias("first"))
    )
    return first_requests_df.select(
        "request_token",
        release.new_publication_id().alias("publication_id"),
        lit(release.PUBLISHED).alias("status"),
        col("first.payload").alias("descriptor"),
        col("first.seq").alias("accepted_seq"),
    )


def build_responses(verdicts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Build each request's outcome and HTTP response, given the materialized output of ``build_ledger_entries``."""
    is_published = col("outcome").isin(ACCEPTED, REPLAYED)
    publication_id = when(is_published, coalesce("known_id", "publication_id"))
    http_status = (
        when(is_published, 200)
        .when(col("outcome") == requests.PAYLOAD_TOO_LARGE, 413)
        .otherwise(400)
    )
    success_body = struct(
        "publication_id", "request_token", lit(release.PUBLISHED).alias("status")
    )
    error_hint = first_matching_label(
        {hint: col("outcome") == error for error, hint in _ERROR_HINTS.items()}
    )
    error_body = struct(col("outcome").alias("error"), error_hint.alias("message"))
    return (
        _with_outcome(
            verdicts_df.drop("payload"),
            entries_df.select("request_token", "publication_id", "accepted_seq"),
        )
        .withColumns({"http_status": http_status, "publication_id": publication_id})
        .withColumn(
            "response_body",
            when(is_published, to_json(success_body)).otherwise(to_json(error_body)),
        )
    )


def with_prior_id(df: DataFrame) -> DataFrame:
    """Add ``prior_id``: the ``publication_id`` of entries that were imported into the ledger rather than admitted."""
    return df.withColumn(
        "prior_id", when(isnull("accepted_seq"), col("publication_id"))
    )
