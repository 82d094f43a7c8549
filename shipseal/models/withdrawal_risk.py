"""Predict a new build's withdrawal probability with logistic regression on component history and build features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    pmod,
    unix_seconds,
    zeroifnull,
)

from shipseal.models import store
from shipseal.operators.joins import lookup
from shipseal.scratch import materialize
from shipseal.sources import commits

# Number of builds at which a component's withdrawal rate has the same weight as the global rate.
_PRIOR_BUILDS = 15
_HOURS = range(24)


def _build_indicators() -> Column:
    """Return binary features: is a pre-release, supersedes another build, and the one-hot encoded UTC hour."""
    utc_hour = pmod(floor(unix_seconds("recorded_time") / 3600), lit(len(_HOURS)))
    indicators = (
        col("version").contains("-"),
        col("supersedes_id") != "",
        *(utc_hour == hour for hour in _HOURS),
    )
    return array(*(indicator.eqNullSafe(True).cast("int") for indicator in indicators))


def _smoothed_log_odds(
    build_count: Column, withdrawn_count: Column, base_rate: float
) -> Column:
    """Return a component's smoothed log-odds of withdrawal, rounded to one decimal place."""
    rate = (withdrawn_count + _PRIOR_BUILDS * base_rate) / (build_count + _PRIOR_BUILDS)
    return F.round(log(rate / (1 - rate)), 1)


def _assemble_features(log_odds: Column, indicators: Column) -> Column:
    return array_to_vector(array_prepend(indicators.cast("array<double>"), log_odds))


def fit(builds_df: DataFrame, cutoff: Column, folder: str) -> str:
    """Fit on builds and their withdrawal status as known before ``cutoff``, and return the saved model's path.

    Component rates use leave-one-out target encoding. The features have bounded cardinality, so the regression
    iterates over one small partition of weighted feature combinations instead of individual builds.
    """
    spark = builds_df.sparkSession
    label = (col("withdrawn_at") < cutoff).eqNullSafe(True).cast("int")
    training_df = builds_df.filter(col("recorded_time") < cutoff)
    counts_df = materialize(
        training_df.groupBy(
            "component_id", _build_indicators().alias("traits"), label.alias("label")
        ).count()
    )
    history_df = counts_df.groupBy("component_id").agg(
        F.sum("count").alias("builds"),
        F.sum(col("count") * col("label")).alias("withdrawn"),
    )
    with commits.new_commit(spark, folder) as model_path:
        history_df = store.save_table(history_df, model_path, "components")
        build_count, withdrawn_count = history_df.agg(
            zeroifnull(F.sum("builds")), zeroifnull(F.sum("withdrawn"))
        ).first()
        base_rate = (withdrawn_count + 1) / (build_count + 2)
        has_both_classes = 0 < withdrawn_count < build_count
        if has_both_classes:
            log_odds = _smoothed_log_odds(
                col("builds") - 1, col("withdrawn") - col("label"), base_rate
            )
            weighted_df = (
                lookup(counts_df, history_df, "component_id")
                .groupBy(log_odds.alias("log_odds"), "traits", "label")
                .agg(F.sum("count").alias("weight"))
                .repartition(1)
                .sortWithinPartitions("log_odds", "traits", "label")
                .withColumn(
                    "features", _assemble_features(col("log_odds"), col("traits"))
                )
            )
            estimator = LogisticRegression(
                weightCol="weight", regParam=1 / build_count, tol=1e-5
            )
            estimator.fit(weighted_df).save(f"{model_path}/regression")
        store.save_parameters(
            spark, model_path, base_rate=base_rate, learnable=has_both_classes
        )
    return model_path


def score(builds_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk`` to each dated build. Falls back to the smoothed base rate if training lacked either class."""
    spark = builds_df.sparkSession
    parameters = store.load_parameters(spark, model_path)
    if not parameters["learnable"]:
        return builds_df.withColumn("risk", lit(parameters["base_rate"]))
    log_odds = _smoothed_log_odds(
        zeroifnull("builds"), zeroifnull("withdrawn"), parameters["base_rate"]
    )
    enriched_df = lookup(
        builds_df, store.load_table(spark, model_path, "components"), "component_id"
    )
    model = LogisticRegressionModel.load(f"{model_path}/regression")
    scored_df = model.transform(
        enriched_df.withColumn(
            "features", _assemble_features(log_odds, _build_indicators())
        )
    )
    return scored_df.select(
        *builds_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate(scored_df: DataFrame) -> dict:
    """Return ROC AUC and calibration metrics for ``risk`` against the ``cancelled`` label."""
    labelled_df = scored_df.select(
        "risk", col("cancelled").cast("double").alias("label")
    )
    build_count, positive_rate, mean_risk = labelled_df.agg(
        count("*"), avg("label"), avg("risk")
    ).first()
    has_both_classes = build_count > 0 and 0 < positive_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
        if has_both_classes
        else None
    )
    return {
        "builds": build_count,
        "cancelled_share": positive_rate,
        "mean_risk": mean_risk,
        "area_under_roc": auc,
    }
