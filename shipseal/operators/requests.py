"""Parse and validate raw request bodies, and extract the payloads that their signatures must cover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    octet_length,
    struct,
    when,
)

from shipseal.functions import strict_json
from shipseal.functions.canonical import canonical_json
from shipseal.functions.values import evaluate_once, first_matching_label, is_blank
from shipseal.operators.signing import repartition_evenly
from shipseal.session import ship_package

MAX_BODY_BYTES = 1_048_576

# Request validation errors, in order of precedence.
PAYLOAD_TOO_LARGE = "PAYLOAD_TOO_LARGE"
MALFORMED_JSON = "MALFORMED_JSON"
MISSING_REQUEST_TOKEN = "MISSING_REQUEST_TOKEN"
MISSING_SIGNATURE = "MISSING_SIGNATURE"
MISSING_DESCRIPTOR = "MISSING_DESCRIPTOR"


def parse_requests(submissions: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed fields. Runs in the JVM and supports batch and streaming input.

    ``error`` is the first validation error, or null for a valid request. ``request_token`` is set whenever it can
    be parsed. Only valid requests have a ``signature``, a ``descriptor_type`` and a ``payload_source``, which is
    the descriptor if that is a string and the whole body otherwise. An empty body or an array has no members.
    """
    body = when(is_blank("body"), "{}").otherwise(col("body"))
    is_too_large = octet_length(body) > MAX_BODY_BYTES
    descriptor = strict_json.get_member("json", "descriptor")
    members = struct(
        (strict_json.is_object("json") | strict_json.is_array("json")).alias(
            "readable"
        ),
        strict_json.get_string_member("json", "request_token").alias("token"),
        strict_json.get_string_member("json", "signature"),
        strict_json.json_type(descriptor).alias("type"),
        strict_json.as_string(descriptor).alias("text"),
    )
    error = first_matching_label(
        {
            PAYLOAD_TOO_LARGE: is_too_large,
            MALFORMED_JSON: ~col("members.readable"),
            MISSING_REQUEST_TOKEN: is_blank("members.token"),
            MISSING_SIGNATURE: is_blank("members.signature"),
            MISSING_DESCRIPTOR: isnull("members.type"),
        }
    )
    is_valid = isnull("error")
    return (
        strict_json.with_parsed_json(submissions, "json", when(~is_too_large, body))
        .withColumn("members", evaluate_once(members))
        .withColumn("error", evaluate_once(error))
        .select(
            *(name for name in submissions.columns if name != "body"),
            "error",
            nullif("members.token", lit("")).alias("request_token"),
            when(is_valid, col("members.signature")).alias("signature"),
            when(is_valid, col("members.type")).alias("descriptor_type"),
            when(is_valid, coalesce("members.text", "body")).alias("payload_source"),
        )
    )


def with_payload(requests: DataFrame) -> DataFrame:
    """Add ``payload`` to parsed requests: string descriptors unchanged, and all others as canonical JSON.

    Only structured descriptors, flagged as ``canonicalized``, are passed to the Python UDF.
    """
    ship_package(requests.sparkSession)
    is_structured = col("descriptor_type") != "string"
    canonical = canonical_json(
        when(is_structured, col("payload_source")), member="descriptor"
    )
    payload = when(is_structured, canonical).otherwise(col("payload_source"))
    return requests.withColumns(
        {"canonicalized": is_structured, "payload": payload}
    ).drop("payload_source")


def get_valid_requests(submissions: DataFrame) -> DataFrame:
    """Return the valid requests with their payloads."""
    return with_payload(parse_requests(submissions).filter(isnull("error")))


def prepare_for_verification(submissions: DataFrame) -> DataFrame:
    """Repartition all requests evenly for verification, parse them and add payloads to the valid ones."""
    return with_payload(parse_requests(repartition_evenly(submissions, "seq")))
