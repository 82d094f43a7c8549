"""Load, reconcile and validate the manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shipseal.jobs import manifest as manifest_jobs
from shipseal.operators import lineage, manifest_audit, reconcile
from shipseal.plans.rehearsal import create_scratch_publisher_state
from shipseal.plans.sql import RECONCILED_CTES, SIZE_EXPR, RECORDED_TIME_EXPR
from shipseal.schemas import MANIFEST_COLUMNS
from shipseal.sources.inputs import Inputs


def load_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports into the manifest table and return each row with its source file."""
    return manifest_jobs.load_exports(
        Inputs(spark, folder).manifest_files, create_scratch_publisher_state(spark)
    )


def manifest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the CSV exports into the stored manifest and return the changes in bundle totals."""
    inputs = Inputs(spark, folder)
    state = create_scratch_publisher_state(spark)
    state.manifest.replace(inputs.manifest)
    return manifest_jobs.merge_exports(inputs.manifest_files, state)


def manifest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, deduplicated manifest records with their occurrence counts."""
    return reconcile.deduplicate_records(Inputs(spark, folder).manifest)


MANIFEST_RECORDS_SQL = f"WITH {RECONCILED_CTES} SELECT * FROM records"


def surviving_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active (not withdrawn) builds that make up the releases."""
    active_builds = reconcile.get_active_builds(Inputs(spark, folder).manifest)
    return active_builds.select(
        "entry_id", "bundle_id", "component_id", "version", "size_bytes", "recorded_at"
    )


SURVIVING_BUILDS_SQL = f"""
WITH {RECONCILED_CTES} SELECT entry_id, bundle_id, component_id, version, size_bytes, recorded_at FROM survivors"""


def reconcile_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publishable bundles with their totals and position in release order."""
    return reconcile.sort_for_release(
        reconcile.get_publishable_bundles(Inputs(spark, folder).manifest)
    )


RECONCILE_MANIFEST_SQL = f"""
WITH {RECONCILED_CTES} SELECT *, row_number() OVER (ORDER BY bundle_id NULLS LAST) AS position FROM bundles"""


def reconcile_as_of(
    spark: SparkSession, folder: str, cutoff: str = "2025-07-01T00:00:00Z"
) -> DataFrame:
    """Return each bundle's totals as of ``cutoff`` and the number of its builds withdrawn since."""
    return reconcile.get_bundles_as_of(
        Inputs(spark, folder).manifest, lit(cutoff).cast("timestamp")
    )


RECONCILE_AS_OF_SQL = f"""
WITH {RECONCILED_CTES}
SELECT bundle_id, count(*) AS artifact_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (cancelled) AS cancelled_since
FROM builds
WHERE recorded_time < '2025-07-01'
    AND entry_id NOT IN (SELECT supersedes_id FROM withdrawals WHERE recorded_time < '2025-07-01')
GROUP BY bundle_id"""


def manifest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that reconciliation would drop or miscount, and return them with all validation errors."""
    return manifest_jobs.quarantine(
        Inputs(spark, folder).manifest, create_scratch_publisher_state(spark)
    )


MANIFEST_QUARANTINE_SQL = f"""
SELECT *, count(*) AS copies FROM (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(entry_id, '') = '' THEN 'NO_ENTRY_ID' END,
        CASE WHEN coalesce(bundle_id, '') = '' THEN 'NO_BUNDLE_ID' END,
        CASE WHEN coalesce(record_type, '') NOT IN ('BUILD', 'WITHDRAWAL') THEN 'BAD_TYPE' END,
        CASE WHEN record_type = 'BUILD' AND coalesce({SIZE_EXPR}, -1) < 0 THEN 'BAD_SIZE' END,
        CASE WHEN record_type = 'WITHDRAWAL' AND coalesce(supersedes_id, '') = '' THEN 'NO_TARGET' END,
        CASE WHEN {RECORDED_TIME_EXPR} IS NULL THEN 'BAD_TIME' END) AS defects
    FROM build_manifest
) WHERE defects <> '' GROUP BY ALL"""


def entry_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find entry IDs shared by multiple distinct records and list the columns that differ."""
    return manifest_audit.entry_id_conflicts(Inputs(spark, folder).manifest)


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in MANIFEST_COLUMNS[1:]
)
ENTRY_ID_CONFLICTS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT entry_id, count(*) AS records, count(*) FILTER (record_type = 'BUILD') AS builds,
    concat_ws(',', {_DIFFERING}) AS differing_columns, entry_id IN (SELECT supersedes_id FROM withdrawals) AS withdrawn
FROM records WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1"""


def withdrawal_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cancellations per withdrawn ID, flagging dangling, repeated, cross-bundle and premature withdrawals."""
    return manifest_audit.withdrawal_effects(Inputs(spark, folder).manifest)


WITHDRAWAL_AUDIT_SQL = f"""
WITH {RECONCILED_CTES},
targets AS (SELECT supersedes_id AS target_id, count(*) AS withdrawals FROM withdrawals GROUP BY ALL),
hits AS (SELECT entry_id AS target_id, count(*) AS n, sum(size_bytes)::BIGINT AS bytes FROM builds GROUP BY ALL),
pairs AS (
    SELECT b.entry_id AS target_id, bool_or(w.bundle_id <> b.bundle_id) AS crossed,
        bool_or(w.recorded_time < b.recorded_time) AS early
    FROM withdrawals w JOIN builds b ON b.entry_id = w.supersedes_id GROUP BY ALL
)
SELECT target_id, withdrawals, coalesce(n, 0) AS builds_cancelled, coalesce(bytes, 0) AS bytes_cancelled,
    CASE WHEN n > 0 THEN 'CANCELS' WHEN target_id IN (SELECT entry_id FROM records) THEN 'NOT_A_BUILD'
        ELSE 'UNKNOWN_ENTRY' END AS effect,
    crossed IS TRUE AS cross_bundle, early IS TRUE AS premature
FROM targets LEFT JOIN hits USING (target_id) LEFT JOIN pairs USING (target_id)"""


def bundle_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count each bundle's manifest rows by reconciliation outcome, including fully withdrawn bundles."""
    return manifest_audit.bundle_breakdown(Inputs(spark, folder).manifest)


BUNDLE_BREAKDOWN_SQL = f"""
WITH {RECONCILED_CTES},
fated AS (FROM builds UNION ALL BY NAME FROM records WHERE record_type IS DISTINCT FROM 'BUILD')
SELECT bundle_id, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (record_type = 'WITHDRAWAL') AS withdrawals,
    count(*) FILTER (coalesce(record_type, '') NOT IN ('BUILD', 'WITHDRAWAL')) AS ignored,
    count(*) FILTER (fated.cancelled) AS cancelled, count(*) FILTER (NOT fated.cancelled) AS survivors,
    count(*) FILTER (NOT fated.cancelled AND size_bytes IS NULL) AS unsized,
    CASE bool_and(fated.cancelled) WHEN false THEN 'PUBLISHABLE' WHEN true THEN 'EMPTIED' ELSE 'NO_BUILDS' END AS state
FROM fated GROUP BY bundle_id"""


def supersession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each superseding entry to the root of its chain, detecting cycles and dangling references."""
    return lineage.supersession_chains(Inputs(spark, folder).manifest)


SUPERSESSION_CHAINS_SQL = """
WITH RECURSIVE
links AS (
    SELECT entry_id, min(supersedes_id) AS parent FROM build_manifest
    WHERE entry_id IS NOT NULL AND supersedes_id <> '' GROUP BY entry_id
),
walk AS (
    SELECT entry_id, parent AS root_id, 1::BIGINT AS depth FROM links WHERE parent NOT IN (SELECT entry_id FROM links)
    UNION ALL
    SELECT links.entry_id, root_id, depth + 1 FROM links JOIN walk ON links.parent = walk.entry_id
)
SELECT entry_id, root_id, depth,
    CASE WHEN root_id IS NULL THEN 'CYCLE' WHEN root_id IN (SELECT entry_id FROM build_manifest) THEN 'ROOTED'
        ELSE 'DANGLING' END AS state
FROM links LEFT JOIN walk USING (entry_id)"""


def reconcile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of bundles linked by shared entry IDs, to archive or reconcile together."""
    return lineage.bundle_groups(Inputs(spark, folder).manifest)


RECONCILE_GROUPS_SQL = """
WITH RECURSIVE
touches AS (
    SELECT DISTINCT bundle_id,
        CASE record_type WHEN 'BUILD' THEN entry_id WHEN 'WITHDRAWAL' THEN supersedes_id END AS id
    FROM build_manifest WHERE bundle_id IS NOT NULL
),
spokes AS (SELECT bundle_id AS a, min(bundle_id) OVER (PARTITION BY id) AS b FROM touches WHERE id <> ''),
links AS (SELECT a, b FROM spokes WHERE a <> b UNION SELECT b, a FROM spokes WHERE a <> b),
reached AS (
    SELECT bundle_id, bundle_id AS origin FROM touches WHERE bundle_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = bundle_id WHERE origin < b
),
labels AS (SELECT bundle_id, min(origin) AS group_id FROM reached GROUP BY bundle_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels"""
