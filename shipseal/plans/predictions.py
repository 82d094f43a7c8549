"""Fit each model on the earlier data, save it, and score the later data with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx

from shipseal.functions.values import first_matching_label
from shipseal.models import artifact_size, sender_anomaly, store, withdrawal_risk
from shipseal.operators import reconcile
from shipseal.scratch import materialize, new_scratch_path
from shipseal.sources.inputs import Inputs

DEFAULT_CUTOFF = "2025-10-01T00:00:00Z"


def withdrawal_risk_model(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict withdrawal ``risk`` for builds at or after ``cutoff``, alongside the actual ``cancelled`` label."""
    cutoff_ts = lit(cutoff).cast("timestamp")
    builds = reconcile.get_builds_with_status(Inputs(spark, folder).manifest).dropna(
        subset=["entry_id", "recorded_time"]
    )
    builds = materialize(builds.drop("size_bytes", "record_type", "copies"))
    model = withdrawal_risk.fit(
        builds, cutoff_ts, new_scratch_path(spark, "withdrawal-risk")
    )
    predictions = withdrawal_risk.score(
        builds.filter(col("recorded_time") >= cutoff_ts), model
    )
    store.report_quality(spark, model, withdrawal_risk.evaluate(predictions))
    return predictions.select(
        "entry_id", "bundle_id", "component_id", "recorded_at", "cancelled", "risk"
    )


def size_estimate_model(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate sizes for active builds with a MISSING size and for a HOLDOUT set at or after ``cutoff``."""
    cutoff_ts = lit(cutoff).cast("timestamp")
    builds = reconcile.get_builds_with_status(Inputs(spark, folder).manifest)
    builds = materialize(
        builds.drop(
            "record_type", "supersedes_id", "recorded_at", "copies", "withdrawn_at"
        )
    )
    model = artifact_size.fit(
        builds, cutoff_ts, new_scratch_path(spark, "artifact-size")
    )
    size = col("size_bytes")
    roles = {
        "MISSING": size.isNull(),
        "HOLDOUT": (size > 0) & (col("recorded_time") >= cutoff_ts),
    }
    to_score = builds.withColumn("role", first_matching_label(roles)).filter(
        ~col("cancelled") & isnotnull("role")
    )
    predictions = artifact_size.score(to_score, model)
    store.report_quality(spark, model, artifact_size.evaluate(predictions))
    return predictions.select(
        "entry_id",
        "bundle_id",
        "component_id",
        "version",
        "role",
        "size_bytes",
        "known_component",
        "estimated_bytes",
    )


def sender_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-sender baselines on activity before the median day and score the remaining days for anomalies."""
    inputs = Inputs(spark, folder)
    activity = materialize(
        sender_anomaly.daily_activity(inputs.submissions, inputs.keys, inputs.ledger)
    )
    median_day = activity.agg(percentile_approx("day", 0.5)).first()[0]
    activity = materialize(sender_anomaly.fill_inactive_days(activity))
    in_scoring_period = col("day") >= lit(median_day)
    model = sender_anomaly.fit(
        activity.filter(~in_scoring_period), new_scratch_path(spark, "sender-profiles")
    )
    return sender_anomaly.score(activity.filter(in_scoring_period), model)
