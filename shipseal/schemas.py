"""Schemas for the input tables and the stored tables shared across jobs."""

from pyspark.sql import types
from pyspark.sql.types import DataType, StructField, StructType

STRING = types.StringType()
LONG = types.LongType()
INT = types.IntegerType()
BOOLEAN = types.BooleanType()
TIMESTAMP = types.TimestampType()


def columns(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with ``fields`` added, overriding the type of any that already exist."""
    return columns(**{**{field.name: field.dataType for field in schema}, **fields})


MANIFEST = columns(
    entry_id=STRING,
    bundle_id=STRING,
    component_id=STRING,
    version=STRING,
    size_bytes=STRING,
    record_type=STRING,
    supersedes_id=STRING,
    recorded_at=STRING,
)
MANIFEST_COLUMNS = tuple(MANIFEST.names)
RECORDS = extend_schema(MANIFEST, size_bytes=LONG)
BUNDLES = columns(bundle_id=STRING, artifact_count=LONG, total_bytes=LONG)
RUNNING_BUNDLE_TOTALS = extend_schema(BUNDLES, sized_count=LONG)

FILES = columns(file_name=STRING, content=STRING)
REJECTED_FILES = columns(file_name=STRING, reason=STRING)

KEY_METADATA = columns(
    key_id=STRING, algorithm=STRING, certificate_ref=STRING, status=STRING
)
SIGNING_KEYS = extend_schema(KEY_METADATA, certificate_pem=STRING)

RECEIPTS = columns(
    bundle_id=STRING,
    request_token=STRING,
    publication_id=STRING,
    status=STRING,
    key_id=STRING,
    descriptor=STRING,
)
DELIVERY_LOG = columns(
    attempt_id=LONG,
    sent_at=TIMESTAMP,
    bundle_id=STRING,
    request_token=STRING,
    key_id=STRING,
    descriptor=STRING,
    http_status=INT,
    response_body=STRING,
)
SAVED_REPORTS = columns(run_id=LONG, kind=STRING, line_no=INT, line=STRING)

SUBMISSIONS = columns(seq=LONG, received_at=TIMESTAMP, sender=STRING, body=STRING)
PUBLICATIONS = columns(
    request_token=STRING, publication_id=STRING, status=STRING, descriptor=STRING
)
# accepted_seq identifies the request that created the entry. It is null for imported entries.
LEDGER = extend_schema(PUBLICATIONS, accepted_seq=LONG)
