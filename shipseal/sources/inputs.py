"""Readers for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shipseal import schemas


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet`` with an explicit schema to avoid schema inference from Parquet footers."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def manifest(self) -> DataFrame:
        """Raw builds and withdrawals logged by the build farms, with all columns as strings."""
        return self._read("build_manifest", schemas.MANIFEST)

    @property
    def manifest_files(self) -> DataFrame:
        """CSV exports of the manifest that have not been loaded yet, one row per file."""
        return self._read("manifest_files", schemas.FILES)

    @property
    def keys(self) -> DataFrame:
        """Metadata and certificate of every signing key."""
        return self._read("signing_keys", schemas.SIGNING_KEYS)

    @property
    def receipts(self) -> DataFrame:
        """The publisher's receipts, one per bundle."""
        return self._read("stored_receipts", schemas.RECEIPTS)

    @property
    def ledger(self) -> DataFrame:
        """The gateway's publications, one per request token."""
        return self._read("gateway_ledger", schemas.LEDGER)

    @property
    def ledger_files(self) -> DataFrame:
        """JSON ledger documents from decommissioned gateways and backups, one row per file."""
        return self._read("ledger_files", schemas.FILES)

    @property
    def submissions(self) -> DataFrame:
        """Raw requests that the gateway has not admitted yet."""
        return self._read("submissions", schemas.SUBMISSIONS)

    @property
    def delivery_log(self) -> DataFrame:
        """The publisher's delivery attempts and their raw responses."""
        return self._read("delivery_log", schemas.DELIVERY_LOG)

    @property
    def saved_reports(self) -> DataFrame:
        """The approved, first and second reports of each dry run, one row per line."""
        return self._read("saved_reports", schemas.SAVED_REPORTS)
