"""Individual publisher and gateway stages, for tracing an unexpected result back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from shipseal.functions import release, strict_json
from shipseal.functions.canonical import canonical_json
from shipseal.functions.values import parse_size
from shipseal.jobs import publisher
from shipseal.jobs.gateway import admit
from shipseal.operators import (
    admission,
    keys,
    manifest_audit,
    receipts,
    reconcile,
    reports,
    requests,
    signing,
)
from shipseal.plans.deliveries import STORE_RECEIPTS_SQL
from shipseal.plans.publishing import pending_bundles
from shipseal.plans.rehearsal import (
    prepare_dry_run,
    create_scratch_gateway_state,
    create_scratch_publisher_state,
    trusted_certificate,
)
from shipseal.plans.sql import (
    CURRENT_KEY_ID_EXPR,
    DESCRIPTOR_EXPR,
    RECONCILED_CTES,
    REQUESTS_CTES,
    SIZE_EXPR,
)
from shipseal.schemas import MANIFEST_COLUMNS
from shipseal.scratch import materialize
from shipseal.session import ship_package
from shipseal.sources import commits, manifest_csv
from shipseal.sources.inputs import Inputs
from shipseal.sources.keys import generate_temp_key_files


def manifest_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from valid CSV exports, plus one row with a ``reason`` for each invalid export."""
    return manifest_csv.parse_exports(Inputs(spark, folder).manifest_files)


def manifest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest as stored by the publisher."""
    return (
        create_scratch_publisher_state(spark)
        .manifest.replace(Inputs(spark, folder).manifest)
        .drop("file_name")
    )


MANIFEST_SNAPSHOT_SQL = "SELECT * FROM build_manifest"


def size_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed size of each row."""
    manifest = Inputs(spark, folder).manifest
    return manifest.select(
        "entry_id", "size_bytes", parse_size(col("size_bytes")).alias("size")
    )


SIZE_CAST_SQL = f"SELECT entry_id, size_bytes, {SIZE_EXPR} AS size FROM build_manifest"


def manifest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated manifest records."""
    return reconcile.deduplicate_records(Inputs(spark, folder).manifest).select(
        *MANIFEST_COLUMNS
    )


MANIFEST_DEDUP_SQL = (
    f"WITH {RECONCILED_CTES} SELECT * EXCLUDE (recorded_time, copies) FROM records"
)


def build_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct builds before withdrawals are applied."""
    return reconcile.filter_builds(manifest_dedup(spark, folder)).drop(
        "record_type", "supersedes_id"
    )


BUILD_FILTER_SQL = f"""
WITH {RECONCILED_CTES} SELECT entry_id, bundle_id, component_id, version, size_bytes, recorded_at FROM builds"""


def withdrawal_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct withdrawals that reference a target entry."""
    return reconcile.filter_withdrawals(manifest_dedup(spark, folder))


WITHDRAWAL_FILTER_SQL = (
    f"WITH {RECONCILED_CTES} SELECT * EXCLUDE (recorded_time, copies) FROM withdrawals"
)


def withdrawn_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each withdrawn entry id with its earliest withdrawal time."""
    return reconcile.get_withdrawn_ids(Inputs(spark, folder).manifest).filter(
        isnotnull("entry_id")
    )


WITHDRAWN_IDS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT supersedes_id AS entry_id, min(recorded_time) AS withdrawn_at FROM withdrawals GROUP BY supersedes_id"""


def bundle_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total size of each bundle's non-withdrawn builds, unsorted."""
    return reconcile.get_publishable_bundles(Inputs(spark, folder).manifest)


BUNDLE_TOTALS_SQL = f"WITH {RECONCILED_CTES} SELECT * FROM bundles"


def publishable_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the remaining and cancelled build counts for bundles that are not fully withdrawn."""
    breakdown = manifest_audit.bundle_breakdown(Inputs(spark, folder).manifest)
    return breakdown.filter(col("survivors") > 0).select(
        "bundle_id", "survivors", "cancelled"
    )


PUBLISHABLE_FILTER_SQL = f"""
WITH {RECONCILED_CTES}
SELECT bundle_id, count(*) FILTER (NOT builds.cancelled) AS survivors, count(*) FILTER (builds.cancelled) AS cancelled
FROM builds GROUP BY bundle_id HAVING NOT bool_and(builds.cancelled)"""


def bundle_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each publishable bundle in the report."""
    return reconcile.sort_for_release(bundle_totals(spark, folder).select("bundle_id"))


BUNDLE_ORDER_SQL = f"""
WITH {RECONCILED_CTES} SELECT bundle_id, row_number() OVER (ORDER BY bundle_id NULLS LAST) AS position FROM bundles"""


def _non_null_bundle_totals(spark: SparkSession, folder: str) -> DataFrame:
    return bundle_totals(spark, folder).filter(isnotnull("bundle_id"))


def request_token(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request token of each publishable bundle."""
    return _non_null_bundle_totals(spark, folder).select(
        "bundle_id", release.request_token("bundle_id").alias("request_token")
    )


REQUEST_TOKEN_SQL = f"""
WITH {RECONCILED_CTES} SELECT bundle_id, 'token-' || bundle_id AS request_token FROM bundles WHERE bundle_id IS NOT NULL"""


def release_descriptor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current descriptor of each publishable bundle, whether or not it has a receipt."""
    return _non_null_bundle_totals(spark, folder).select(
        "bundle_id", release.descriptor().alias("descriptor")
    )


RELEASE_DESCRIPTOR_SQL = f"""
WITH {RECONCILED_CTES} SELECT bundle_id, {DESCRIPTOR_EXPR} AS descriptor FROM bundles WHERE bundle_id IS NOT NULL"""


def receipts_open(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipt table as of publisher startup."""
    return create_scratch_publisher_state(
        spark, Inputs(spark, folder).receipts
    ).receipts.read()


RECEIPTS_OPEN_SQL = "SELECT * FROM stored_receipts"


def stored_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the publishable bundles to their stored receipts."""
    return bundle_totals(spark, folder).join(
        Inputs(spark, folder).receipts, "bundle_id", "left"
    )


STORED_RECEIPTS_SQL = f"WITH {RECONCILED_CTES} SELECT * FROM bundles LEFT JOIN stored_receipts USING (bundle_id)"


def key_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key id reported for each bundle: its receipt's key, falling back to the current key."""
    current_key_id = keys.get_current_key(Inputs(spark, folder).keys).key_id
    bundles = stored_receipts(spark, folder).filter(isnotnull("bundle_id"))
    return bundles.select(
        "bundle_id", coalesce("key_id", lit(current_key_id)).alias("key_id")
    )


KEY_STAMP_SQL = f"""
SELECT bundle_id, coalesce(key_id, {CURRENT_KEY_ID_EXPR}) AS key_id
FROM ({STORED_RECEIPTS_SQL}) WHERE bundle_id IS NOT NULL"""


def submission_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request body of each pending bundle, signed with a temporary key."""
    return signing.sign(
        pending_bundles(spark, folder), generate_temp_key_files(spark)
    ).select("bundle_id", "request_body")


def submission_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the submission for each pending bundle with the gateway's raw response."""
    delivery_log = publisher.deliver(
        pending_bundles(spark, folder), *prepare_dry_run(Inputs(spark, folder))
    )
    return delivery_log.drop("attempt_id", "sent_at")


def receipts_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipts recovered from the delivery log and appended to the receipt table."""
    inputs = Inputs(spark, folder)
    return publisher.recover_receipts(
        inputs.delivery_log, create_scratch_publisher_state(spark, inputs.receipts)
    )


RECEIPTS_APPEND_SQL = (
    f"SELECT * EXCLUDE (added) FROM ({STORE_RECEIPTS_SQL}) WHERE added"
)


def receipts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Send the pending bundles and return one receipt per publishable bundle, preferring the existing receipt."""
    dry_run = prepare_dry_run(Inputs(spark, folder))
    bundles = dry_run.state.bundles.replace(bundle_totals(spark, folder))
    publisher.send_pending(bundles, *dry_run)
    return receipts.published(bundles, dry_run.state.receipts.read())


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report lines for all stored receipts, including bundles that are no longer publishable."""
    return reports.build_report_lines(Inputs(spark, folder).receipts)


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report for all stored receipts to text files and read its lines back."""
    report_folder = create_scratch_publisher_state(spark).report_folder
    publisher.write_report(Inputs(spark, folder).receipts, report_folder)
    return spark.read.text(
        commits.get_latest_path(spark, report_folder), lineSep="\n"
    ).toDF("line")


def report_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved reports with receipt ids masked."""
    return Inputs(spark, folder).saved_reports.withColumn(
        "line", release.mask_receipt_ids("line")
    )


REPORT_MASK_SQL = """
SELECT * REPLACE (regexp_replace(line, 'RECEIPT=[^ ]+', 'RECEIPT=<id>', 'g') AS line) FROM saved_reports"""


def submission_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's access log columns and parsed body fields."""
    return requests.parse_requests(Inputs(spark, folder).submissions).drop(
        "payload_source"
    )


def token_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid requests whose token is in the initial ledger, with the existing publication id."""
    inputs = Inputs(spark, folder)
    joined = admission.with_ledger_entry(
        requests.parse_requests(inputs.submissions), inputs.ledger
    )
    replays = joined.filter(isnull("error") & isnotnull("known_id"))
    return replays.select(
        "seq", "request_token", col("known_id").alias("publication_id")
    )


TOKEN_REPLAY_SQL = f"""
WITH {REQUESTS_CTES}
SELECT seq, request_token, publication_id FROM requests JOIN gateway_ledger USING (request_token) WHERE error IS NULL"""


def _compute_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return admission.evaluate_submissions(
        inputs.submissions, inputs.ledger, trusted_certificate(inputs)
    )


def _compute_decisions(spark: SparkSession, folder: str) -> DataFrame:
    verdicts = _compute_verdicts(spark, folder)
    return admission.build_responses(
        verdicts, materialize(admission.build_ledger_entries(verdicts))
    )


def trust_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests rejected for an untrusted signature, with their senders."""
    rejected = _compute_decisions(spark, folder).filter(
        col("outcome") == admission.UNTRUSTED_SIGNATURE
    )
    return rejected.select(
        "seq", "sender", "request_token", "http_status", "response_body"
    )


def first_accepted_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return every attempt for each newly published token, with the sequence number of the accepted attempt."""
    attempts = _compute_decisions(spark, folder).filter(
        isnull("known_id") & isnotnull("accepted_seq")
    )
    return attempts.select("request_token", "seq", "accepted_seq", "outcome")


def publication_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publication id generated for each accepted request."""
    return materialize(
        admission.build_ledger_entries(_compute_verdicts(spark, folder)).select(
            "request_token", "publication_id"
        )
    )


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Process all requests in one batch and return the stored ledger."""
    inputs = Inputs(spark, folder)
    state = create_scratch_gateway_state(spark, inputs.ledger)
    admit(inputs.submissions.select("seq", "body"), state, trusted_certificate(inputs))
    return state.ledger.read()


def receipt_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gateway's receipt for each ledger entry."""
    return Inputs(spark, folder).ledger.select(
        "publication_id", "request_token", "status"
    )


RECEIPT_PROJECT_SQL = "SELECT publication_id, request_token, status FROM gateway_ledger"


def ledger_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the publications in the ledger."""
    return Inputs(spark, folder).ledger.agg(count("*").alias("publications"))


LEDGER_SIZE_SQL = "SELECT count(*) AS publications FROM gateway_ledger"


def content_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fingerprint of each ledger entry's descriptor."""
    return Inputs(spark, folder).ledger.select(
        "request_token", release.fingerprint("descriptor").alias("fingerprint")
    )


CONTENT_FINGERPRINT_SQL = (
    "SELECT request_token, sha256(descriptor) AS fingerprint FROM gateway_ledger"
)


def canonical_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published descriptor with its canonical form, which is null for invalid JSON."""
    ship_package(spark)
    entries = strict_json.with_parsed_json(
        Inputs(spark, folder).ledger, "json", col("descriptor")
    )
    canonical = canonical_json(when(isnotnull("json"), col("descriptor")))
    return entries.select("request_token", "descriptor", canonical.alias("canonical"))
