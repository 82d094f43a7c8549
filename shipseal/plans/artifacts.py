"""Queries for bundle contents and component metrics."""

from pyspark.sql import DataFrame, SparkSession

from shipseal.operators import bundles, components, estimates, reconcile
from shipseal.plans.rehearsal import create_scratch_publisher_state
from shipseal.plans.sql import RECONCILED_CTES
from shipseal.sources.inputs import Inputs


def _load_active_builds(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.get_active_builds(Inputs(spark, folder).manifest)


def bundle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each bundle's daily totals as validity intervals (SCD Type 2)."""
    return bundles.build_totals_history(Inputs(spark, folder).manifest)


BUNDLE_HISTORY_SQL = f"""
WITH {RECONCILED_CTES},
lives AS (
    SELECT bundle_id, size_bytes, recorded_time::DATE AS built,
        (SELECT min(w.recorded_time)::DATE FROM withdrawals w WHERE w.supersedes_id = b.entry_id) AS gone
    FROM builds b WHERE entry_id IS NOT NULL AND bundle_id IS NOT NULL AND recorded_time IS NOT NULL
),
days AS (SELECT bundle_id, built AS day FROM lives UNION SELECT bundle_id, gone FROM lives WHERE gone IS NOT NULL),
daily AS (
    SELECT d.bundle_id, day, count(built) AS artifact_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM days d LEFT JOIN lives l ON l.bundle_id = d.bundle_id AND built <= day AND day < coalesce(gone, 'infinity')
    GROUP BY ALL
),
turns AS (
    FROM daily QUALIFY [artifact_count, total_bytes]
        IS DISTINCT FROM lag([artifact_count, total_bytes]) OVER (PARTITION BY bundle_id ORDER BY day)
)
SELECT bundle_id, day AS valid_from, lead(day) OVER (PARTITION BY bundle_id ORDER BY day) AS valid_to,
    artifact_count, total_bytes
FROM turns QUALIFY artifact_count > 0"""


def bundle_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bill of materials for every publishable bundle."""
    return bundles.build_bill_of_materials(_load_active_builds(spark, folder))


BUNDLE_CONTENTS_SQL = f"""
WITH {RECONCILED_CTES}
SELECT bundle_id, component_id, count(*) AS builds, sum(size_bytes)::BIGINT AS total_bytes,
    count(DISTINCT version) AS versions,
    first(entry_id ORDER BY recorded_time DESC NULLS LAST, entry_id DESC NULLS LAST) AS latest_entry_id,
    first(version ORDER BY recorded_time DESC NULLS LAST, entry_id DESC NULLS LAST, version DESC NULLS LAST)
        AS latest_version
FROM survivors GROUP BY bundle_id, component_id"""


def identical_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find bundles that would release the same artifacts under different ids."""
    return bundles.find_identical_bundles(_load_active_builds(spark, folder))


IDENTICAL_BUNDLES_SQL = f"""
WITH {RECONCILED_CTES},
listed AS (
    SELECT bundle_id, count(*) AS artifact_count,
        list_sort(list(json_array(component_id, version, size_bytes)::VARCHAR)) AS artifacts
    FROM survivors WHERE bundle_id IS NOT NULL GROUP BY bundle_id
)
SELECT bundle_id, min(bundle_id) OVER same AS group_id, count(*) OVER same AS group_size, artifact_count
FROM listed WINDOW same AS (PARTITION BY artifacts) QUALIFY group_size > 1"""


def recall_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """For each component version with a withdrawn build, count the bundles that still contain that version."""
    inputs = Inputs(spark, folder)
    return components.recall_exposure(inputs.manifest, inputs.receipts)


RECALL_EXPOSURE_SQL = f"""
WITH {RECONCILED_CTES}
SELECT component_id, version, count(*) FILTER (cancelled) AS cancelled_builds,
    count(*) FILTER (NOT cancelled) AS surviving_builds,
    count(DISTINCT bundle_id) FILTER (NOT cancelled AND key_id IS NOT NULL) AS published_bundles,
    count(DISTINCT bundle_id) FILTER (NOT cancelled AND key_id IS NULL) AS pending_bundles,
    coalesce(sum(size_bytes) FILTER (NOT cancelled AND key_id IS NOT NULL), 0)::BIGINT AS published_bytes
FROM builds LEFT JOIN stored_receipts USING (bundle_id)
WHERE entry_id IS NOT NULL AND component_id IS NOT NULL AND version IS NOT NULL
GROUP BY component_id, version HAVING bool_or(cancelled)"""


def size_regressions(
    spark: SparkSession, folder: str, tolerance: float = 0.2
) -> DataFrame:
    """Find component versions whose median size grew by more than ``tolerance`` relative to the previous version."""
    return components.size_regressions(_load_active_builds(spark, folder), tolerance)


SIZE_REGRESSIONS_SQL = rf"""
WITH {RECONCILED_CTES},
medians AS (
    SELECT component_id, version, list_sort(list(size_bytes))[(count(*) + 1) // 2] AS median_bytes FROM survivors
    WHERE size_bytes > 0 AND component_id IS NOT NULL
        AND regexp_full_match(version, '(0|[1-9]\d{{0,8}})(\.(0|[1-9]\d{{0,8}})){{2}}')
    GROUP BY component_id, version
)
SELECT *, lag(version) OVER releases AS previous_version, lag(median_bytes) OVER releases AS previous_bytes,
    median_bytes / previous_bytes - 1 AS growth
FROM medians WINDOW releases AS (PARTITION BY component_id ORDER BY string_split(version, '.')::INT[])
QUALIFY median_bytes::HUGEINT * 5 > previous_bytes::HUGEINT * 6"""


def withdrawal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the build withdrawal rate and time to withdrawal per component."""
    return components.withdrawal_rates(Inputs(spark, folder).manifest)


WITHDRAWAL_RATES_SQL = f"""
WITH {RECONCILED_CTES},
waits AS (
    SELECT component_id, cancelled AS fell, date_diff('second', recorded_time,
        (SELECT min(w.recorded_time) FROM withdrawals w WHERE w.supersedes_id = b.entry_id)) AS delay
    FROM builds b WHERE entry_id IS NOT NULL
),
grouped AS (
    SELECT component_id, count(*) AS builds, count(*) FILTER (fell) AS cancelled, count(*) FILTER (delay >= 0) AS timed,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM waits GROUP BY component_id
)
SELECT component_id, builds, cancelled, cancelled / builds AS rate, timed,
    delays[(timed + 1) // 2] AS median_delay_s, delays[(timed * 9 + 9) // 10] AS p90_delay_s
FROM grouped"""


def storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active artifact sizes by component and month, with subtotals and running totals."""
    return components.storage_rollup(_load_active_builds(spark, folder))


STORAGE_ROLLUP_SQL = f"""
WITH {RECONCILED_CTES},
dated AS (SELECT *, strftime(recorded_time, '%Y-%m') AS month FROM survivors WHERE recorded_time IS NOT NULL),
cells AS (
    SELECT ['COMPONENT_MONTH', 'COMPONENT', 'MONTH', 'TOTAL'][1 + grouping(component_id, month)] AS level,
        component_id, month, count(*) AS artifacts, count(DISTINCT bundle_id) AS bundles,
        coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM dated GROUP BY CUBE (component_id, month) HAVING count(*) > 0
)
SELECT *, CASE WHEN month IS NOT NULL
    THEN (sum(total_bytes) OVER (PARTITION BY level, component_id ORDER BY month))::BIGINT END AS running_bytes
FROM cells"""


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of active artifact sizes per component."""
    return estimates.size_quantiles(_load_active_builds(spark, folder))


def approx_component_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per component and month, then estimate monthly and cumulative distinct bundle counts."""
    sketches = estimates.build_bundle_sketches(Inputs(spark, folder).manifest)
    return estimates.estimate_monthly_bundles(
        create_scratch_publisher_state(spark)
        .table("component_reach", sketches.schema)
        .replace(sketches)
    )
