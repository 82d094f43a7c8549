"""Publisher jobs: sign and deliver pending bundles, store their receipts and write the report.

Receipts are stored after delivery, and the gateway returns the original receipt for a known idempotency token.
A run can therefore fail at any point: the next run sends every bundle without a receipt, and nothing is published
twice. If two runs overlap, one fails with ConflictError and can safely be retried.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shipseal.errors import DeliveryError
from shipseal.jobs.manifest import load_exports, refresh_totals
from shipseal.jobs.state import PublisherState
from shipseal.jobs.transport import Gateway
from shipseal.operators import deliveries, receipts, reports, signing
from shipseal.operators.ordering import index_in_partition
from shipseal.scratch import materialize, materialize_with_counts, short_lived
from shipseal.sources import commits
from shipseal.sources.keys import KeyFiles

_MAX_PARTITIONS = 1 << 20


class PublishRun(NamedTuple):
    """Results of a publish run. The DataFrames read from stored tables, so actions on them never send requests."""

    attempts: DataFrame
    receipts: DataFrame
    report: DataFrame


def publish_exports(
    exports: str | DataFrame,
    state: PublisherState,
    key_files: KeyFiles,
    gateway: Gateway,
    split_files: bool = False,
) -> PublishRun:
    """Load the manifest from a directory or DataFrame of CSV files using ``load_exports``, then publish it."""
    return publish_manifest(
        load_exports(exports, state, split_files), state, key_files, gateway
    )


def publish_manifest(
    manifest: DataFrame, state: PublisherState, key_files: KeyFiles, gateway: Gateway
) -> PublishRun:
    """Reconcile a manifest and publish its bundles."""
    return publish(refresh_totals(manifest, state), state, key_files, gateway)


def publish(
    bundles: DataFrame, state: PublisherState, key_files: KeyFiles, gateway: Gateway
) -> PublishRun:
    """Publish the stored ``bundles`` that have no receipt and write a report covering all published bundles."""
    attempts = send_pending(bundles, state, key_files, gateway)
    published = receipts.published(bundles, state.receipts.read())
    return PublishRun(attempts, published, write_report(published, state.report_folder))


def send_pending(
    bundles: DataFrame, state: PublisherState, key_files: KeyFiles, gateway: Gateway
) -> DataFrame:
    """Deliver bundles that have no receipt, store the new receipts and return the delivery attempts.

    Bundles with a null id are recorded as failures and not sent. Deliveries that are rejected or get no response
    are also recorded, and raise DeliveryError after all other receipts have been stored.
    """
    # Filter the receipts to these bundles first to avoid shuffling the receipts table when there are few bundles.
    releases = receipts.pending(
        bundles,
        receipts.published(bundles, state.receipts.read()),
        gateway.current_key_id(),
    )
    attempts = deliveries.with_failure_reason(
        deliver(releases, state, key_files, gateway)
    )
    with short_lived(state.spark):
        materialized_attempts = materialize(attempts)
        state.receipts.insert(deliveries.extract_receipts(materialized_attempts))
        null_id_failures = bundles.filter(isnull("bundle_id")).select(
            lit("NO_BUNDLE_ID").alias("reason")
        )
        _record_failures(
            deliveries.get_failed_attempts(materialized_attempts).unionByName(
                null_id_failures, allowMissingColumns=True
            ),
            state,
        )
    return attempts


def deliver(
    releases: DataFrame, state: PublisherState, key_files: KeyFiles, gateway: Gateway
) -> DataFrame:
    """Sign and submit releases, append every response to the delivery log and return the appended rows."""
    version = state.deliveries.version()
    delivery_log = state.deliveries.read_newest()
    next_id = delivery_log.agg(zeroifnull(F.max("attempt_id")) + 1).first()[0]
    attempt_id = next_id + index_in_partition() * _MAX_PARTITIONS + spark_partition_id()
    with short_lived(state.spark):
        releases, counts = materialize_with_counts(
            releases.withColumn("attempt_id", attempt_id), releases=lit(True)
        )
        requests = signing.sign(releases, key_files).drop("signature")
        if not counts["releases"]:
            return delivery_log.limit(0)
        return state.deliveries.append(gateway.submit(requests), based_on=version)


def _record_failures(failures: DataFrame, state: PublisherState) -> None:
    failed_attempts = state.failures.replace(failures).filter(isnotnull("attempt_id"))
    count, sample_error = failed_attempts.agg(
        F.count("*"), F.min(coalesce("error", "reason"))
    ).first()
    if count:
        raise DeliveryError(
            f"{count} deliveries got no receipt, such as for {sample_error}; see {state.failures.path}"
        )


def write_report(published: DataFrame, output_dir: str) -> DataFrame:
    """Write the report as text files ordered by part number and return its numbered lines."""
    lines = reports.build_report_lines(published)
    with commits.new_commit(published.sparkSession, output_dir) as path:
        lines.select("line").write.text(path)
    return lines


def write_outbox(
    bundles: DataFrame, state: PublisherState, key_files: KeyFiles, key_id: str
) -> DataFrame:
    """Sign pending bundles without sending them, overwrite the outbox table and return it."""
    return state.outbox.replace(
        signing.sign(
            receipts.pending(bundles, state.receipts.read(), key_id), key_files
        )
    )


def recover_receipts(delivery_log: DataFrame, state: PublisherState) -> DataFrame:
    """Backfill missing receipts from a delivery log and return the inserted rows."""
    with short_lived(state.spark):
        attempts = materialize(deliveries.with_failure_reason(delivery_log))
        state.failures.replace(deliveries.get_failed_attempts(attempts))
        missing_receipts = deliveries.extract_receipts(attempts).join(
            state.receipts.read(), "bundle_id", "left_anti"
        )
        return state.receipts.insert(missing_receipts)


def republish_revoked(
    bundles: DataFrame,
    keys: DataFrame,
    state: PublisherState,
    key_files: KeyFiles,
    gateway: Gateway,
) -> DataFrame:
    """Republish every active bundle that was signed with a revoked key and upsert its receipt.

    Returns the new receipts, with each previous receipt in the ``old`` struct column.
    """
    old_receipts = state.receipts.read()
    releases = receipts.reissue_revoked_releases(
        bundles, old_receipts, keys, gateway.current_key_id()
    )
    attempts = deliveries.with_failure_reason(
        deliver(releases, state, key_files, gateway)
    )
    new_receipts = deliveries.extract_receipts(attempts)
    state.receipts.merge(new_receipts)
    _record_failures(deliveries.get_failed_attempts(attempts), state)
    old_receipt_col = struct("key_id", "publication_id", "descriptor").alias("old")
    return new_receipts.join(
        old_receipts.select("bundle_id", old_receipt_col), "bundle_id"
    )
