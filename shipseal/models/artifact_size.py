"""Estimate artifact size from the version median, falling back to the component median, then the global median.

Sizes barely vary within a version and have rare, extreme outliers, which medians handle better than a regression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from shipseal.models import store
from shipseal.operators.joins import lookup
from shipseal.sources import commits


def _median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5, 1000).cast("double")


def fit(builds_df: DataFrame, cutoff: Column, folder: str) -> str:
    """Fit on builds with a positive size recorded before ``cutoff``, and return the saved model's path.

    Each level is the median of the level below, so frequently rebuilt versions don't dominate the estimate.
    """
    spark = builds_df.sparkSession
    training_df = builds_df.filter(
        (col("size_bytes") > 0) & (col("recorded_time") < cutoff)
    )
    with commits.new_commit(spark, folder) as model_path:
        versions_df = training_df.groupBy("component_id", "version").agg(
            _median("size_bytes").alias("version_bytes")
        )
        versions_df = store.save_table(versions_df, model_path, "versions")
        components_df = versions_df.groupBy("component_id").agg(
            _median("version_bytes").alias("component_bytes")
        )
        global_median = (
            store.save_table(components_df, model_path, "components")
            .agg(_median("component_bytes"))
            .first()[0]
        )
        store.save_parameters(spark, model_path, overall_bytes=global_median or 1.0)
    return model_path


def score(builds_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``estimated_bytes`` and a ``known_component`` flag. The build's actual size is not used."""
    spark = builds_df.sparkSession
    enriched_df = builds_df
    for level, join_keys in (
        ("versions", ["component_id", "version"]),
        ("components", ["component_id"]),
    ):
        enriched_df = lookup(
            enriched_df,
            store.load_table(spark, model_path, level).dropna(subset=join_keys),
            join_keys,
        )
    global_median = lit(store.load_parameters(spark, model_path)["overall_bytes"])
    return enriched_df.select(
        *builds_df.columns,
        isnotnull("component_bytes").alias("known_component"),
        coalesce("version_bytes", "component_bytes", global_median).alias(
            "estimated_bytes"
        ),
    )


def evaluate(scored_df: DataFrame) -> dict:
    """Return the median relative error on builds with a positive size, for known and unknown components."""
    relative_error = F.abs(col("estimated_bytes") / col("size_bytes") - 1)
    metrics_df = scored_df.filter(col("size_bytes") > 0).agg(
        count("*").alias("builds"),
        _median(when(col("known_component"), relative_error)).alias(
            "known_component_error"
        ),
        _median(when(~col("known_component"), relative_error)).alias(
            "unknown_component_error"
        ),
    )
    return metrics_df.first().asDict()
