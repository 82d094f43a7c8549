"""Receipt audits and publisher dry runs against a gateway that verifies signatures and maintains a ledger."""

import logging
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from shipseal import schemas
from shipseal.errors import ConflictError, DeliveryError
from shipseal.jobs import publisher
from shipseal.jobs.manifest import load_exports, refresh_totals
from shipseal.jobs.state import PublisherState
from shipseal.jobs.transport import Gateway
from shipseal.operators import (
    deliveries,
    keys,
    receipts,
    reconcile,
    reports,
    requests,
    signing,
)
from shipseal.operators.joins import lookup
from shipseal.plans.rehearsal import (
    LostResponseGateway,
    PartialOutageGateway,
    with_concurrent_writer,
    prepare_dry_run,
    create_scratch_publisher_state,
)
from shipseal.plans.sql import CURRENT_KEY_ID_EXPR, PENDING_CTE, RECONCILED_CTES
from shipseal.scratch import materialize, new_scratch_path
from shipseal.sources.inputs import Inputs
from shipseal.sources.keys import (
    KeyFiles,
    read_key_metadata,
    generate_temp_key_files,
    write_key_metadata,
)


def current_signing_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write the key metadata as one JSON file per key, read it back, and return the current key."""
    files = write_key_metadata(
        Inputs(spark, folder).keys, new_scratch_path(spark, "key-metadata")
    )
    metadata = read_key_metadata(spark, files)
    return keys.filter_usable_keys(metadata).filter(
        col("key_id") == keys.get_current_key(metadata).key_id
    )


CURRENT_SIGNING_KEY_SQL = f"""
SELECT key_id, algorithm, certificate_ref, status FROM signing_keys WHERE key_id = {CURRENT_KEY_ID_EXPR}"""


def pending_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the bundles that would be sent, each with its token, key and exact descriptor."""
    inputs = Inputs(spark, folder)
    bundles = reconcile.get_publishable_bundles(inputs.manifest)
    return receipts.pending(
        bundles, inputs.receipts, keys.get_current_key(inputs.keys).key_id
    )


PENDING_BUNDLES_SQL = f"WITH {RECONCILED_CTES}, {PENDING_CTE} SELECT * FROM pending"


def sign_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Write signed requests to the outbox and return them with the signature check result in ``verified``."""
    inputs = Inputs(spark, folder)
    key_files = generate_temp_key_files(spark)
    bundles = reconcile.get_publishable_bundles(inputs.manifest)
    key_id = keys.get_current_key(inputs.keys).key_id
    outbox = publisher.write_outbox(
        bundles,
        create_scratch_publisher_state(spark, inputs.receipts),
        key_files,
        key_id,
    )
    submissions = outbox.select(
        struct("*").alias("outbox"), col("request_body").alias("body")
    )
    parsed = requests.with_payload(requests.parse_requests(submissions))
    verification_results = signing.verify(parsed, key_files.read_certificate(spark))
    return verification_results.select("outbox.*", col("trusted").alias("verified"))


def publish_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the CSV exports starting from empty state and return the numbered report lines."""
    inputs = Inputs(spark, folder)
    return publisher.publish_exports(
        inputs.manifest_files, *prepare_dry_run(inputs, from_stored_state=False)
    ).report


def publish_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Publish incrementally and label each receipt as already STORED, REPLAYED by the gateway, or NEW."""
    inputs = Inputs(spark, folder)
    run = publisher.publish_manifest(inputs.manifest, *prepare_dry_run(inputs))
    sent_bundles = (
        run.attempts.select("bundle_id", "request_token")
        .join(inputs.ledger, "request_token", "left")
        .select(
            "bundle_id",
            when(isnull("publication_id"), "NEW").otherwise("REPLAYED").alias("source"),
        )
    )
    source = coalesce("source", lit("STORED"))
    return run.receipts.join(sent_bundles, "bundle_id", "left").select(
        "bundle_id",
        source.alias("source"),
        "request_token",
        "publication_id",
        when(source != "NEW", col("publication_id")).alias("prior_id"),
        "status",
        "key_id",
        "descriptor",
    )


def deliver_to_remote_gateway(
    spark: SparkSession, folder: str, key_files: KeyFiles, remote: Gateway
) -> DataFrame:
    """Post pending bundles to a remote gateway using its current key ID and return the delivery log.

    ``prior_id`` is the publication ID if it already appeared in the stored ledger or an earlier response.
    """
    inputs = Inputs(spark, folder)
    state = create_scratch_publisher_state(spark, inputs.receipts)
    with suppress(DeliveryError):
        publisher.send_pending(
            refresh_totals(inputs.manifest, state), state, key_files, remote
        )
    join_keys = ["request_token", "publication_id"]
    history = inputs.ledger.select(join_keys).union(
        deliveries.with_verdict(inputs.delivery_log).select(join_keys)
    )
    prior_ids = history.distinct().withColumn("prior_id", col("publication_id"))
    delivery_log = deliveries.with_verdict(state.deliveries.read()).join(
        prior_ids, join_keys, "left"
    )
    request_columns = ("bundle_id", "request_token", "key_id", "descriptor", "sent_at")
    return delivery_log.select(
        *request_columns,
        "http_status",
        "verdict",
        "publication_id",
        "prior_id",
        "error",
    )


def publish_overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipts after two concurrent runs. The second includes the new exports and retries on conflict."""
    inputs = Inputs(spark, folder)
    state, key_files, gateway = prepare_dry_run(inputs)
    exported = load_exports(
        inputs.manifest_files, create_scratch_publisher_state(spark)
    ).drop("file_name")
    manifests = inputs.manifest, inputs.manifest.unionByName(exported)
    first_bundles, second_bundles = (
        materialize(reconcile.get_publishable_bundles(manifest))
        for manifest in manifests
    )
    receipt_snapshots = []

    def run_first_publisher() -> None:
        publisher.send_pending(
            first_bundles, PublisherState(spark, state.folder), key_files, gateway
        )
        receipt_snapshots.append(state.receipts.read())

    try:
        publisher.send_pending(
            second_bundles,
            state,
            key_files,
            with_concurrent_writer(gateway, run_first_publisher),
        )
    except ConflictError as error:
        logging.getLogger(__name__).warning("The second run starts again: %s", error)
    if (
        not receipt_snapshots
    ):  # The second run had nothing to send, so it never triggered the first.
        run_first_publisher()
    publisher.publish(second_bundles, state, key_files, gateway)

    ledger = gateway.state.ledger.read()
    first_run = receipt_snapshots[0].select("bundle_id", lit("FIRST").alias("run"))
    origin = (
        when(col("added"), coalesce("run", lit("SECOND")))
        .otherwise("STORED")
        .alias("origin")
    )
    traced = receipts.trace_receipts(
        state.receipts.read(), inputs.receipts, ledger
    ).join(first_run, "bundle_id", "left")
    entries = ledger.select(
        "request_token", col("descriptor").alias("ledger_descriptor")
    )
    audit_columns = ("ledger_entries", "ledger_descriptor", "id_matches")
    return lookup(traced, entries, "request_token").select(
        "bundle_id", origin, *schemas.RECEIPTS.names[1:], *audit_columns
    )


def publish_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipts after three runs: a partial outage, a crash before commit, and a successful retry."""
    inputs = Inputs(spark, folder)
    state, key_files, gateway = prepare_dry_run(inputs)
    refresh_totals(inputs.manifest, state)
    with suppress(DeliveryError):
        publisher.publish(
            state.bundles.read(), state, key_files, PartialOutageGateway(gateway)
        )
    with suppress(ConnectionAbortedError):
        publisher.publish(
            state.bundles.read(), state, key_files, LostResponseGateway(gateway)
        )
    publisher.publish(state.bundles.read(), state, key_files, gateway)
    return receipts.trace_receipts(
        state.receipts.read(), inputs.receipts, gateway.state.ledger.read()
    )


def publish_after_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new receipts after a rejected run with a revoked key and a retry with the current key."""
    inputs = Inputs(spark, folder)
    state, current_key_files, gateway = prepare_dry_run(inputs)
    bundles = refresh_totals(inputs.manifest, state)
    with suppress(DeliveryError):
        publisher.publish(bundles, state, generate_temp_key_files(spark), gateway)
    tokens_before_retry = gateway.state.ledger.read().select(
        "request_token", lit(True).alias("known")
    )
    publisher.publish(bundles, state, current_key_files, gateway)
    final_ledger = gateway.state.ledger.read().select(
        "request_token", col("descriptor").alias("ledger_descriptor")
    )
    return (
        state.receipts.read()
        .join(inputs.receipts, "bundle_id", "left_anti")
        .join(tokens_before_retry, "request_token", "left")
        .join(final_ledger, "request_token", "left")
        .withColumn("in_ledger_after_first", isnotnull("known"))
        .select(
            "bundle_id",
            "in_ledger_after_first",
            "request_token",
            "status",
            "key_id",
            "descriptor",
            "ledger_descriptor",
        )
    )


PUBLISH_AFTER_ROTATION_SQL = f"""
WITH {RECONCILED_CTES}, {PENDING_CTE}
SELECT bundle_id, l.descriptor IS NOT NULL AS in_ledger_after_first, request_token, 'PUBLISHED' AS status, key_id,
    p.descriptor, coalesce(l.descriptor, p.descriptor) AS ledger_descriptor
FROM pending p LEFT JOIN gateway_ledger l USING (request_token)"""


def _snapshot_two_runs(inputs: Inputs) -> list[dict[str, DataFrame]]:
    """Publish twice and capture the outputs of each run. Table reads are snapshots, unaffected by later writes."""
    state, key_files, gateway = prepare_dry_run(inputs)
    snapshots = []
    for _ in range(2):
        run = publisher.publish_manifest(inputs.manifest, state, key_files, gateway)
        snapshots.append(
            {
                "receipts": state.receipts.read(),
                "ledger": gateway.state.ledger.read(),
                "report": run.report.select("line_no", "line"),
                "sent": run.attempts.select("request_token"),
            }
        )
    return snapshots


def rerun_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipt, ledger, report and sent-token rows that differ between two consecutive runs, as JSON."""
    return _compare_rerun_rows(Inputs(spark, folder)).filter(
        col("rows_first") != col("rows_second")
    )


def _compare_rerun_rows(inputs: Inputs) -> DataFrame:
    def union_as_json(snapshot: dict[str, DataFrame]) -> DataFrame:
        row_json = to_json(struct("*")).alias("row")
        labeled_dfs = (
            df.select(lit(name).alias("item"), row_json)
            for name, df in snapshot.items()
        )
        return reduce(DataFrame.union, labeled_dfs)

    return reports.compare_row_counts(*map(union_as_json, _snapshot_two_runs(inputs)))


def publish_rerun_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Check idempotency: a rerun should send nothing and leave the receipts, ledger and report unchanged."""
    metrics = {
        "rows_first": col("rows_first"),
        "rows_second": col("rows_second"),
        "differing": F.abs(col("rows_first") - col("rows_second")),
    }
    output_names = spark.range(1).select(
        explode(lit(["receipts", "ledger", "report", "sent"])).alias("item")
    )
    return (
        _compare_rerun_rows(Inputs(spark, folder))
        .unionByName(output_names, allowMissingColumns=True)
        .groupBy("item")
        .agg(*(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()))
    )


PUBLISH_RERUN_DIFF_SQL = f"""
WITH {RECONCILED_CTES}, {PENDING_CTE},
sizes (item, n) AS (
    SELECT 'receipts', count(*) FROM (SELECT bundle_id FROM stored_receipts UNION SELECT bundle_id FROM pending)
    UNION ALL
    SELECT 'ledger', count(*) FROM (SELECT request_token FROM gateway_ledger UNION SELECT request_token FROM pending)
    UNION ALL
    SELECT 'report', 2 * count(bundle_id) FROM bundles
)
SELECT item, n AS rows_first, n AS rows_second, 0::BIGINT AS differing FROM sizes
UNION ALL SELECT 'sent', count(*), 0, count(*) FROM pending"""


def resign_after_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Use the current key to republish every active release that was signed with a revoked key."""
    inputs = Inputs(spark, folder)
    bundles = reconcile.get_publishable_bundles(inputs.manifest)
    republished = publisher.republish_revoked(
        bundles, inputs.keys, *prepare_dry_run(inputs)
    )
    return republished.select(
        "bundle_id",
        col("old.key_id").alias("old_key_id"),
        col("old.publication_id").alias("old_publication_id"),
        "request_token",
        "key_id",
        "descriptor",
        (col("descriptor") != col("old.descriptor")).alias("descriptor_changed"),
        "status",
        "publication_id",
    )


def receipt_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate receipts against the manifest: bundle coverage, token, status, key, totals and format."""
    inputs = Inputs(spark, folder)
    bundles = reconcile.get_publishable_bundles(inputs.manifest)
    return receipts.audit_receipts(
        bundles, inputs.receipts, keys.get_current_key(inputs.keys).key_id
    )


def key_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate published releases and bytes by signing key."""
    inputs = Inputs(spark, folder)
    return keys.compute_revocation_impact(
        inputs.keys, inputs.receipts, reconcile.get_publishable_bundles(inputs.manifest)
    )


KEY_EXPOSURE_SQL = f"""
WITH {RECONCILED_CTES}
SELECT key_id,
    CASE WHEN key_id = {CURRENT_KEY_ID_EXPR} THEN 'CURRENT' WHEN min(k.status) = 'revoked' THEN 'REVOKED'
        WHEN min(k.status) IS NOT NULL THEN 'INACTIVE' ELSE 'UNKNOWN' END AS key_state,
    count(request_token) AS receipts, count(artifact_count) AS live_bundles,
    coalesce(sum(artifact_count), 0)::BIGINT AS live_artifacts, coalesce(sum(total_bytes), 0)::BIGINT AS live_bytes
FROM stored_receipts LEFT JOIN bundles USING (bundle_id) FULL JOIN signing_keys k USING (key_id) GROUP BY key_id"""
