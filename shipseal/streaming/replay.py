"""Replay a stored table through a streaming job, for backfills and restart testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, rand
from pyspark.sql.streaming import StreamingQuery

from shipseal import storage
from shipseal.scratch import new_scratch_path
from shipseal.session import temporary_settings
from shipseal.sources.table import PLAIN_PARQUET

DEFAULT_BATCHES = 3
# One concurrent writer per batch partition lets a task skip the sort before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def arbitrary_batch_number(batches: int = DEFAULT_BATCHES) -> Column:
    """Return a random batch number, so duplicates and related rows can arrive separately and in any order."""
    return floor(rand(seed=0) * batches)


def ordered_batch_number(
    df: DataFrame, column: str, batches: int = DEFAULT_BATCHES
) -> Column:
    """Return a batch number by quantile of a numeric column, giving ascending batches of roughly equal size."""
    quantiles = df.approxQuantile(
        column, [i / batches for i in range(1, batches)], 0.01
    )
    return sum(((col(column) > quantile).cast("int") for quantile in quantiles), lit(0))


def replay_in_batches(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    batch_number: Column | None = None,
) -> None:
    """Replay ``df`` as a file stream, one batch at a time, restarting the query from its checkpoint for each batch."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    staging_path = f"{folder}/waiting"
    landing_path = f"{folder}/landed"
    batched_df = df.withColumn(
        "arrival", arbitrary_batch_number() if batch_number is None else batch_number
    )
    with temporary_settings(spark, _UNSORTED_WRITE_CONF):
        batched_df.write.options(**PLAIN_PARQUET).partitionBy("arrival").parquet(
            staging_path
        )
    partition_values = [
        path.rpartition("/arrival=")[2]
        for path in storage.list_children(spark, staging_path)
    ]
    for batch_id in sorted(int(value) for value in partition_values if value.isdigit()):
        storage.move(
            spark, f"{staging_path}/arrival={batch_id}", f"{landing_path}/{batch_id}"
        )
        stream = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(landing_path)
        )
        start_query(stream).awaitTermination()
