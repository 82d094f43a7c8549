"""Persist models as folders: Parquet tables for state that grows with the data, and JSON for the rest."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from shipseal import storage

_log = logging.getLogger(__name__)


def save_table(df: DataFrame, model_path: str, table_name: str) -> DataFrame:
    """Write a model table to Parquet and return a DataFrame backed by the written files."""
    df.write.parquet(f"{model_path}/{table_name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{model_path}/{table_name}")


def load_table(spark: SparkSession, model_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{model_path}/{table_name}")


def save_parameters(spark: SparkSession, model_path: str, **parameters: object) -> None:
    storage.write_bytes(
        spark, f"{model_path}/parameters.json", json.dumps(parameters).encode()
    )


def load_parameters(spark: SparkSession, model_path: str) -> dict:
    return json.loads(storage.read_bytes(spark, f"{model_path}/parameters.json"))


def report_quality(spark: SparkSession, model_path: str, metrics: dict) -> None:
    """Log a model's holdout metrics and save them alongside the model."""
    _log.info("Quality of %s: %s", model_path, metrics)
    storage.write_bytes(
        spark, f"{model_path}/quality.json", json.dumps(metrics).encode()
    )
