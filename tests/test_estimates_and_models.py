"""Tests that compare sketch estimates with exact results and evaluate models on holdout data."""

import math
import statistics
from datetime import date

from pyspark.sql.functions import col, struct, to_json, when

from shipseal.models import sender_anomaly
from shipseal.operators import estimates
from shipseal.plans import artifacts, predictions
from shipseal.plans.sql import RECONCILED_CTES
from shipseal.sources.inputs import Inputs
from tests import brute_force
from tests.support import Dataset, assert_same_rows

CUTOFF = "2025-10-01"


def assert_quantiles_within_tolerance(row, sizes):
    sizes = sorted(sizes)
    assert row.artifacts == len(sizes)
    for quantile, estimate in zip((0.5, 0.95, 0.99), row[2:]):
        min_rank = math.floor((quantile - 0.005) * len(sizes))
        max_rank = math.ceil((quantile + 0.005) * len(sizes))
        assert estimate in sizes[max(min_rank, 1) - 1 : max_rank]


def test_size_quantiles(dataset):
    builds_with_size = (
        build
        for build in brute_force.get_active_builds(brute_force.manifest(dataset))
        if build.size_bytes is not None
    )
    groups = brute_force.group_by(builds_with_size, lambda build: build.component_id)
    rows = dataset.run(artifacts.approx_size_quantiles)
    assert len(rows) == len(groups)
    for row in rows:
        assert_quantiles_within_tolerance(
            row, [build.size_bytes for build in groups[row.component_id]]
        )


def test_size_quantiles_when_group_exceeds_sketch_capacity(spark):
    sizes = range(2**60, 2**60 + 900_000, 3)
    builds = spark.range(sizes.start, sizes.stop, sizes.step).selectExpr(
        "'C' AS component_id", "id AS size_bytes"
    )
    assert_quantiles_within_tolerance(estimates.size_quantiles(builds).first(), sizes)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    token = (
        when(col("id") < 2000, "heavy")
        .when(col("id") < 2999, "light")
        .otherwise(col("id").cast("string"))
    )
    submissions = spark.range(200_000).select(
        to_json(struct(token.alias("request_token"))).alias("body")
    )
    (row,) = estimates.find_heavy_hitter_tokens(submissions.repartition(8)).collect()
    assert (row.request_token, row.total) == ("heavy", 200_000) and abs(
        row.requests - 2000
    ) <= 400


def test_no_heavy_hitters_without_request_tokens(spark):
    assert estimates.find_heavy_hitter_tokens(
        spark.range(8).selectExpr("'{}' AS body")
    ).isEmpty()


def test_component_reach(dataset):
    _, exact = dataset.sql(
        f"""
        WITH {RECONCILED_CTES}, dated AS (
            SELECT DISTINCT component_id, strftime(recorded_time, '%Y-%m') AS month, bundle_id FROM builds
            WHERE recorded_time IS NOT NULL AND component_id IS NOT NULL AND bundle_id IS NOT NULL)
        SELECT DISTINCT component_id, month, count(*) OVER (PARTITION BY component_id, month),
            count(DISTINCT bundle_id) OVER (PARTITION BY component_id ORDER BY month) FROM dated"""
    )
    rows = sorted(dataset.run(artifacts.approx_component_reach))
    for row, exact_row in zip(rows, sorted(exact), strict=True):
        assert row[:2] == exact_row[:2]
        assert all(
            estimate >= 1 and abs(estimate - n) <= max(1, 0.05 * n)
            for estimate, n in zip(row[2:], exact_row[2:])
        )


def test_distinct_bundle_estimate_over_month_range(spark, awkward):
    _, exact = awkward.sql(f"""
        WITH {RECONCILED_CTES} SELECT component_id, count(DISTINCT bundle_id) FROM builds
        WHERE recorded_time >= '2025-06-01' AND recorded_time < '2025-08-01' AND component_id IS NOT NULL
        GROUP BY component_id""")
    sketches = estimates.build_bundle_sketches(
        Inputs(spark, str(awkward.folder)).manifest
    )
    assert_same_rows(
        estimates.estimate_bundles_between(sketches, "2025-06", "2025-07"), exact
    )


def area_under_roc(rows):
    concordant_pairs, negatives_below = 0.0, 0
    for _, tied_rows in sorted(
        brute_force.group_by(rows, lambda row: row.risk).items()
    ):
        positives = sum(row.cancelled for row in tied_rows)
        concordant_pairs += positives * (
            negatives_below + (len(tied_rows) - positives) / 2
        )
        negatives_below += len(tied_rows) - positives
    return concordant_pairs / negatives_below / (len(rows) - negatives_below)


def test_withdrawal_risk_is_predictive_without_data_leakage(spark, sample, tmp_path):
    rows = sample.run(predictions.withdrawal_risk_model)
    assert area_under_roc(rows) >= 0.66
    assert abs(statistics.mean(row.risk - row.cancelled for row in rows)) <= 0.03

    _, censored_manifest = sample.sql(f"""
        WITH {RECONCILED_CTES}
        SELECT * EXCLUDE (recorded_time, copies) REPLACE (size_bytes::VARCHAR AS size_bytes) FROM records
        WHERE record_type = 'BUILD' OR recorded_time < '{CUTOFF}'""")
    censored_rows = Dataset.of(spark, tmp_path, build_manifest=censored_manifest).run(
        predictions.withdrawal_risk_model
    )
    assert_same_rows(
        [(*row[:4], row.risk) for row in censored_rows],
        [(*row[:4], row.risk) for row in rows],
    )


def test_withdrawal_risk_scores_all_builds_since_cutoff(awkward):
    _, expected = awkward.sql(f"""
        WITH {RECONCILED_CTES} SELECT entry_id, bundle_id, component_id, recorded_at, cancelled FROM builds
        WHERE entry_id IS NOT NULL AND recorded_time >= '{CUTOFF}'""")
    rows = awkward.run(predictions.withdrawal_risk_model)
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_size_estimates_cover_missing_sizes_and_holdout(awkward):
    _, expected = awkward.sql(
        f"""
        WITH {RECONCILED_CTES}
        SELECT entry_id, bundle_id, component_id, version, if(size_bytes IS NULL, 'MISSING', 'HOLDOUT'), size_bytes,
            (component_id IN (SELECT component_id FROM builds WHERE size_bytes > 0 AND recorded_time < '{CUTOFF}'))
                IS TRUE
        FROM survivors WHERE size_bytes IS NULL OR (size_bytes > 0 AND recorded_time >= '{CUTOFF}')"""
    )
    rows = awkward.run(predictions.size_estimate_model)
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(0 < row.estimated_bytes < math.inf for row in rows)


def test_size_estimate_holdout_error_is_within_tolerance(sample):
    rows = sample.run(predictions.size_estimate_model)
    holdout = [row for row in rows if row.role == "HOLDOUT" and row.known_component]
    assert (
        statistics.median(
            abs(row.estimated_bytes / row.size_bytes - 1) for row in holdout
        )
        <= 0.05
    )


def test_sender_behavior_change_is_flagged_as_anomalous(spark, tmp_path):
    def make_activity_df(*sender_days):
        rows = [
            (
                sender,
                date(2026, 1, day),
                sum(counts.values()),
                *(counts.get(kind, 0) for kind in sender_anomaly.REQUEST_KINDS),
            )
            for sender, day, counts in sender_days
        ]
        return spark.createDataFrame(
            rows, ["sender", "day", "requests", *sender_anomaly.REQUEST_KINDS]
        )

    normal_counts = {"accepted": 40, "replayed": 10}
    revoked_counts = {"revoked_key": 50}
    history = [
        (sender, day, normal_counts)
        for sender in ("steady", "stolen", "looping", "broken")
        for day in (1, 2, 3)
    ]
    model = sender_anomaly.fit(
        make_activity_df(
            *history, *(("lagging", day, revoked_counts) for day in (1, 2, 3))
        ),
        str(tmp_path),
    )
    scoring_df = make_activity_df(
        ("broken", 3, normal_counts),
        ("steady", 4, {"accepted": 44, "replayed": 8, "invalid": 1}),
        ("lagging", 4, revoked_counts),
        ("stolen", 4, {"accepted": 30, "foreign_key": 20}),
        ("looping", 4, {"accepted": 400, "replayed": 100}),
    )
    scores_df = sender_anomaly.score(
        sender_anomaly.fill_inactive_days(scoring_df), model
    )
    anomalies = {
        (row.sender, row.day.day): row.main_signal
        for row in scores_df.collect()
        if row.anomalous
    }
    assert anomalies == {
        ("stolen", 4): "foreign_key",
        ("looping", 4): "volume",
        ("broken", 4): "volume",
    }


def test_daily_sender_counts_include_all_requests(awkward):
    rows = awkward.run(predictions.sender_anomaly_model)
    first_day = min(row.day for row in rows)
    scored_requests = (
        r
        for r in brute_force.requests(awkward)
        if r.received_at and r.received_at.date() >= first_day
    )
    by_sender_day = brute_force.group_by(
        scored_requests, lambda r: (r.sender, r.received_at.date())
    )
    expected = [
        (*key, len(group), sum(r.outcome == "ACCEPTED" for r in group))
        for key, group in by_sender_day.items()
    ]
    active_days = {
        (r.sender, r.received_at.date())
        for r in brute_force.requests(awkward)
        if r.received_at
    }
    expected_days = {
        (sender, day)
        for sender, active_day in active_days
        for _, day in by_sender_day
        if day > active_day
    }
    expected += [(*key, 0, 0) for key in expected_days - active_days]
    assert_same_rows([(*row[:3], row.accepted) for row in rows], expected)
    assert all(
        row.score >= 0
        and row.requests == sum(row[kind] for kind in sender_anomaly.REQUEST_KINDS)
        for row in rows
    )
