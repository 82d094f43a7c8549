"""Start streaming queries that write each micro-batch to tables exactly once."""

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shipseal import scratch, storage
from shipseal.jobs.state import StateFolder
from shipseal.session import get_parallelism, temporary_settings

_STATE_STORE = "spark.sql.streaming.stateStore"
# Rows can arrive arbitrarily late, so state never expires. RocksDB keeps it off the heap.
_ROCKSDB = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def checkpoint_folder(state: StateFolder, name: str) -> str:
    return f"{state.folder}/checkpoints/{name}"


def start(
    stream: DataFrame,
    state: StateFolder,
    name: str,
    store: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
    stateful: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``store`` with each micro-batch of ``stream`` and a batch id that is stable across retries.

    The query triggers every ``interval``, such as "1 minute". Without one, it processes the available data and stops.
    """
    spark = state.spark
    checkpoint = checkpoint_folder(state, name)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = json.loads(storage.read_bytes(spark, f"{checkpoint}/metadata"))["id"]
        with scratch.short_lived(spark):
            if stateful:
                # State is committed only when a batch is fully computed, so materialize it even if it is already written.
                # Reading it back in the outer session restores adaptive query execution, which stateful queries disable.
                batch_df = scratch.materialize(batch_df, reader=spark)
            store(batch_df, f"{query_id}_{epoch_id}")

    state_store_conf = {
        key: spark.conf.get(key, default) for key, default in _ROCKSDB.items()
    }
    # A query copies the session config at startup, so the overrides are only needed until it has started.
    with _start_lock, temporary_settings(
        spark,
        {
            **state_store_conf,
            "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        },
    ):
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(process_batch).start()
