"""Constants and text formats shared by manifests, publishers and gateways."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    lit,
    reflect,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    zeroifnull,
)

from shipseal.functions.canonical import canonical_object

# Manifest record types, signing key states and the receipt success status.
BUILD = "BUILD"
WITHDRAWAL = "WITHDRAWAL"
CURRENT = "current"
REVOKED = "revoked"
PUBLISHED = "PUBLISHED"

# Formats of tokens, publication ids and report lines.
TOKEN_PREFIX = "token-"
PUBLICATION_PREFIX = "pub_"
PUBLICATION_DIGITS = 24
SIGNED_LINE = "BUNDLE %s SIGNED KEY=%s"
PUBLISHED_LINE = "BUNDLE %s PUBLISHED RECEIPT=%s TOKEN=%s STATUS=%s"
RECEIPT_FIELD = "RECEIPT=[^ ]+"
MASKED_ID = "<id>"


def request_token(bundle_id: Column | str) -> Column:
    """Build the idempotency token used to publish a bundle."""
    return concat(lit(TOKEN_PREFIX), bundle_id)


def descriptor() -> Column:
    """Build the canonical JSON payload to sign for a row of bundle totals. A null byte total is serialized as 0."""
    return canonical_object(
        artifact_count=col("artifact_count"),
        bundle_id=col("bundle_id"),
        total_bytes=zeroifnull("total_bytes"),
    )


def request_body() -> Column:
    """Serialize a signed row as the JSON body of a gateway request."""
    return to_json(struct("descriptor", "signature", "request_token"))


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 hash of the UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def new_publication_id() -> Column:
    """Generate an id with the JVM's secure RNG, since Spark's random functions are seeded and predictable."""
    random_uuid = reflect(lit("java.util.UUID"), lit("randomUUID"))
    return concat(
        lit(PUBLICATION_PREFIX),
        substring(fingerprint(random_uuid), 1, PUBLICATION_DIGITS),
    )


def report_lines(receipt_id: Column | str = "publication_id") -> Column:
    """Format a receipt's SIGNED and PUBLISHED report lines as an array."""
    return array(
        format_string(SIGNED_LINE, "bundle_id", "key_id"),
        format_string(
            PUBLISHED_LINE, "bundle_id", receipt_id, "request_token", "status"
        ),
    )


def mask_receipt_ids(line: Column | str) -> Column:
    """Mask the receipt ids in a report line so that reports from different ledgers can be compared."""
    return regexp_replace(line, RECEIPT_FIELD, f"RECEIPT={MASKED_ID}")
