"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there instead of being cached, so they outlive a lost executor.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from shipseal import storage
from shipseal.errors import ShipsealError

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _scratch_root(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it on first use."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(
                f"{storage.qualify_path(spark, configured_dir)}/"
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ShipsealError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="shipseal-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in scratch space."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reload(
    df: DataFrame, reader: SparkSession, cleanup_paths: list[str]
) -> DataFrame:
    path = new_scratch_path(reader, "rows")
    cleanup_paths.append(path)
    df.write.parquet(path)
    return reader.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once and store it as Parquet, giving downstream joins accurate size statistics."""
    return _write_and_reload(df, reader or df.sparkSession, _scoped_paths.get([]))


def materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and count the rows matching each named condition in the same pass."""
    observation = Observation()
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    materialized = materialize(df.observe(observation, *counts))
    return materialized, observation.get


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit, even if it raises.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    outer_paths = _scoped_paths.get([])
    inner_paths = []
    token = _scoped_paths.set(inner_paths)
    try:
        yield lambda df: _write_and_reload(df, spark, outer_paths)
    finally:
        _scoped_paths.reset(token)
        for path in inner_paths:
            storage.delete_own_folder(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and the row order within each partition."""
    _scratch_root(df.sparkSession)
    return df.checkpoint()
