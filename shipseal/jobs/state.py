"""State table definitions for the publisher and the gateway."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shipseal import schemas
from shipseal.schemas import BOOLEAN, INT, LONG, STRING
from shipseal.sources.table import Table

_MANIFEST_TABLE_SCHEMA = schemas.columns(
    file_name=STRING, **dict.fromkeys(schemas.MANIFEST_COLUMNS, STRING)
)
_OUTBOX_SCHEMA = schemas.columns(
    bundle_id=STRING,
    request_token=STRING,
    key_id=STRING,
    descriptor=STRING,
    signature=STRING,
    request_body=STRING,
)
_FAILURES_SCHEMA = schemas.columns(
    attempt_id=LONG,
    bundle_id=STRING,
    request_token=STRING,
    http_status=INT,
    reason=STRING,
    error=STRING,
)
_RESPONSES_SCHEMA = schemas.columns(
    seq=LONG,
    request_token=STRING,
    outcome=STRING,
    http_status=INT,
    publication_id=STRING,
    accepted_seq=LONG,
    response_body=STRING,
)
_IMPORTED_SCHEMA = schemas.columns(
    file_name=STRING,
    map_key=STRING,
    publication_id=STRING,
    request_token=STRING,
    status=STRING,
    descriptor=STRING,
    indexed=BOOLEAN,
)
_IMPORT_SUMMARY_SCHEMA = schemas.columns(
    request_token=STRING, source_file=STRING, imports=LONG, conflicts=LONG
)


@dataclass(frozen=True)
class StateFolder:
    """A directory of state tables. Each table reads as empty until its first write."""

    spark: SparkSession
    folder: str

    def table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...] = (),
        required: tuple[str, ...] = (),
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, key, required)

    @property
    def rejected_files(self) -> Table:
        """Rejected input files and their rejection reasons."""
        return self.table("rejected_files", schemas.REJECTED_FILES)


class PublisherState(StateFolder):
    @property
    def manifest(self) -> Table:
        """Raw manifest records as string columns, with the source file name of each row."""
        return self.table(
            "manifest", _MANIFEST_TABLE_SCHEMA, required=schemas.MANIFEST_COLUMNS
        )

    @property
    def bundles(self) -> Table:
        """Aggregated totals for each publishable bundle."""
        return self.table("bundles", schemas.RUNNING_BUNDLE_TOTALS, key=("bundle_id",))

    @property
    def outbox(self) -> Table:
        """Signed requests that have not been sent."""
        return self.table("outbox", _OUTBOX_SCHEMA)

    @property
    def deliveries(self) -> Table:
        """Log of every request sent and its raw response."""
        return self.table("deliveries", schemas.DELIVERY_LOG)

    @property
    def receipts(self) -> Table:
        """One receipt per bundle, with all fields required."""
        return self.table(
            "receipts",
            schemas.RECEIPTS,
            key=("bundle_id",),
            required=tuple(schemas.RECEIPTS.names),
        )

    @property
    def failures(self) -> Table:
        """Bundles and delivery attempts that produced no receipt in the latest job, with failure reasons."""
        return self.table("failures", _FAILURES_SCHEMA)

    @property
    def report_folder(self) -> str:
        return f"{self.folder}/report"


class GatewayState(StateFolder):
    @property
    def ledger(self) -> Table:
        """One publication per request token, with all publication fields required."""
        return self.table(
            "ledger",
            schemas.LEDGER,
            key=("request_token",),
            required=tuple(schemas.PUBLICATIONS.names),
        )

    @property
    def answers(self) -> Table:
        """The response (receipt or error) returned for each request."""
        return self.table("answers", _RESPONSES_SCHEMA)

    @property
    def imported(self) -> Table:
        """Records from the latest JSON ledger import."""
        return self.table("imported", _IMPORTED_SCHEMA)

    @property
    def set_aside(self) -> Table:
        """Imported records quarantined by the latest merge, with rejection reasons."""
        return self.table(
            "set_aside", schemas.extend_schema(_IMPORTED_SCHEMA, reason=STRING)
        )

    @property
    def import_summary(self) -> Table:
        """Per-token import and conflict counts from the latest merge, with the source file of the retained entry."""
        return self.table("import_summary", _IMPORT_SUMMARY_SCHEMA)
