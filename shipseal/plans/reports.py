"""Write the status report and compare dry-run reports."""

from pyspark.sql import DataFrame, SparkSession

from shipseal.jobs import publisher
from shipseal.operators import receipts, reconcile, reports
from shipseal.plans.sql import RECONCILED_CTES
from shipseal.scratch import new_scratch_path
from shipseal.sources.inputs import Inputs


def release_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sorted report of published bundles using only stored receipts, and return its lines."""
    inputs = Inputs(spark, folder)
    published = receipts.published(
        reconcile.get_publishable_bundles(inputs.manifest), inputs.receipts
    )
    return publisher.write_report(published, new_scratch_path(spark, "report")).drop(
        "masked_line"
    )


RELEASE_REPORT_SQL = f"""
WITH {RECONCILED_CTES},
lines AS (
    SELECT bundle_id, unnest([1, 2]) AS place, unnest([
        'BUNDLE ' || bundle_id || ' SIGNED KEY=' || key_id,
        'BUNDLE ' || bundle_id || ' PUBLISHED RECEIPT=' || publication_id || ' TOKEN=' || request_token
            || ' STATUS=' || status]) AS line
    FROM stored_receipts SEMI JOIN bundles USING (bundle_id)
)
SELECT row_number() OVER (ORDER BY bundle_id, place) AS line_no, bundle_id, line FROM lines"""


def report_golden_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's report with its golden report line by line, with receipt IDs masked."""
    return reports.compare_with_golden(Inputs(spark, folder).saved_reports)


REPORT_GOLDEN_CHECK_SQL = """
WITH masked AS (SELECT *, regexp_replace(line, 'RECEIPT=[^ ]+', 'RECEIPT=<id>', 'g') AS text FROM saved_reports),
pairs AS (
    SELECT run_id, line_no, g.text AS expected, a.text AS actual, g.text IS DISTINCT FROM a.text AS differs
    FROM (FROM masked WHERE kind = 'golden') g FULL JOIN (FROM masked WHERE kind = 'first') a USING (run_id, line_no)
)
SELECT run_id, count(expected) AS golden_lines, count(actual) AS actual_lines,
    count(*) FILTER (differs) AS differing_lines, min(line_no) FILTER (differs) AS first_difference,
    first(expected ORDER BY line_no) FILTER (differs) AS expected_line,
    first(actual ORDER BY line_no) FILTER (differs) AS actual_line, differing_lines = 0 AS matches
FROM (SELECT DISTINCT run_id FROM saved_reports) LEFT JOIN pairs USING (run_id) GROUP BY run_id"""


def report_rerun_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the first and second reports of each run, which should be identical."""
    return reports.diff_rerun_reports(Inputs(spark, folder).saved_reports)


REPORT_RERUN_DIFF_SQL = """
SELECT run_id, line, count(*) FILTER (kind = 'first') AS first_count, count(*) FILTER (kind = 'second') AS second_count,
    CASE WHEN second_count = 0 THEN 'REMOVED' WHEN first_count = 0 THEN 'ADDED'
        WHEN first_count <> second_count THEN 'RECOUNTED' ELSE 'MOVED' END AS change
FROM saved_reports GROUP BY run_id, line
HAVING list(line_no ORDER BY line_no) FILTER (kind = 'first')
    IS DISTINCT FROM list(line_no ORDER BY line_no) FILTER (kind = 'second')"""
