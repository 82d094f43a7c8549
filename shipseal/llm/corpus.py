"""Shared helpers for corpus operators: document keys and storage of intermediate results.

A documents DataFrame requires an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Each input row produces one output row, and empty input produces empty output.
- Null text is treated as empty. Text is never truncated.
- Rows with the same ID and text are one document and get the same result. Rows with the same ID but different text
  are distinct documents, ordered by text hash. Documents with a null ID sort last.
- Extra columns pass through, but are overwritten by result columns of the same name.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from shipseal.scratch import materialize_with_counts, short_lived

# Composite key that identifies a document in intermediate tables. Neither column is ever null.
DOC_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

_MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_ROW_BYTES = 200
_SPARK_CONF_OVERRIDES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> tuple[Column, Column]:
    """Return the expressions that compute ``DOC_KEY`` for a document row."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)), xxhash64(
        text_or_empty()
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY`` and ``text``, so other columns are pruned and cannot cause name collisions."""
    doc, variant = key_columns()
    return docs.select(
        doc.alias("doc"), variant.alias("variant"), text_or_empty().alias("text")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _with_columns_via_temp_names(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Apply ``withColumns`` through temporary column names.

    Otherwise, inside a higher-order function Spark would resolve a reference to an existing column to its replacement.
    """
    temp_names = {name: temp_column_name() for name in columns}
    computed = df.withColumns(
        {temp_names[name]: expr for name, expr in columns.items()}
    )
    return computed.withColumns(
        {name: col(temp_name) for name, temp_name in temp_names.items()}
    ).drop(*temp_names.values())


def with_derived_columns(
    docs: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from ``value``, evaluating ``value`` once per row."""
    temp_name = temp_column_name()
    return _with_columns_via_temp_names(
        docs.withColumn(temp_name, value), build_columns(col(temp_name))
    ).drop(temp_name)


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` on ``DOC_KEY`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null for unmatched documents.
    """
    temp_name = temp_column_name()
    annotation, (doc, variant) = col(temp_name), key_columns()
    annotation_structs = annotations.select(struct("*").alias(temp_name))
    joined = docs.join(
        annotation_structs,
        (doc == annotation["doc"]) & (variant == annotation["variant"]),
        "left",
    )
    return _with_columns_via_temp_names(joined, build_columns(annotation)).drop(
        temp_name
    )


def filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], *required_cols: str
) -> DataFrame:
    """Filter rows with ``filter_fn``, preserving the original columns.

    ``filter_fn`` can only reference ``doc_id``, ``text`` and ``required_cols``.
    """
    aliases = [
        name if name in ("doc_id", "text", *required_cols) else temp_column_name()
        for name in docs.columns
    ]
    return filter_fn(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its row count and row sizes are within the broadcast limits."""
    is_wide = octet_length(to_json(struct(*df.columns))) > _MAX_BROADCAST_ROW_BYTES
    materialized, counts = materialize_with_counts(df, written=lit(True), wide=is_wide)
    return (
        broadcast(materialized)
        if counts["written"] <= _MAX_BROADCAST_ROWS and not counts["wide"]
        else materialized
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``short_lived`` scope tuned for intermediate results that are about as large as the corpus.

    Tables use stronger compression, and each step's shuffle files are deleted as soon as its table is written. Peak
    disk usage then depends on the largest step rather than the sum of all steps.
    """
    original_conf = {name: spark.conf.get(name) for name in _SPARK_CONF_OVERRIDES}
    for name, value in _SPARK_CONF_OVERRIDES.items():
        spark.conf.set(name, value)
    try:
        with short_lived(spark) as persist_result:
            yield persist_result
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
