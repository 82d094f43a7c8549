"""Streaming jobs that ingest manifest records, maintain totals, publish bundles and raise alerts.

Records and alerts use Spark's state store. Totals need every build retained indefinitely, which is far cheaper in a
table: each batch scans it, shuffles entry id hashes, and compares full rows only for ids that may have multiple rows.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shipseal import schemas, storage
from shipseal.errors import ShipsealError
from shipseal.functions.values import parse_size
from shipseal.jobs import publisher
from shipseal.jobs.manifest import adjust_totals
from shipseal.jobs.state import PublisherState
from shipseal.jobs.transport import Gateway
from shipseal.operators import reconcile
from shipseal.operators.joins import lookup, possible_matches, split_possible_matches
from shipseal.schemas import MANIFEST_COLUMNS, STRING
from shipseal.scratch import materialize
from shipseal.session import get_parallelism
from shipseal.sources import manifest_csv
from shipseal.sources.files import list_empty_files, list_hidden_files, stream_files
from shipseal.sources.keys import KeyFiles
from shipseal.sources.table import PLAIN_PARQUET, Table
from shipseal.streaming import runner
from shipseal.streaming.copies import deduplicate_within_batch

# Streaming state cannot be repartitioned later, so every entry id's builds are salted into buckets ("lanes") up front,
# and each cancellation is replicated to all of its buckets. Null entry ids are by far the likeliest source of skew.
_FEWEST_LANES = 8
_LANES_WITHOUT_ID = 1024

# Record type of the tombstone stored alongside the builds for a cancelled entry id.
_CANCELLED = "CANCELLED"

_ALERTS = schemas.columns(
    bundle_id=STRING, entry_id=STRING, publication_id=STRING, key_id=STRING
)


def records_table(state: PublisherState) -> Table:
    return state.table("records", schemas.RECORDS)


def alerts_table(state: PublisherState) -> Table:
    return state.table("alerts", _ALERTS)


def _seen_table(state: PublisherState) -> Table:
    """Return the table of builds and cancelled entry ids processed for the running totals, including duplicates."""
    return replace(
        state.table("running_records", schemas.RECORDS), write_options=PLAIN_PARQUET
    )


def _totals_table(state: PublisherState) -> Table:
    return state.table(
        "running_totals", schemas.RUNNING_BUNDLE_TOTALS, key=("bundle_id",)
    )


def running_totals(state: PublisherState) -> DataFrame:
    """Return the publishable bundles as of the latest batch of ``start_reconcile_stream``."""
    return _totals_table(state).read().select(*schemas.BUNDLES.names)


def ingest_exports(
    exports: str | DataFrame, state: PublisherState, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated records from incoming CSV files to ``records_table``, and record rejected files.

    ``exports`` is a folder or a stream of files. For a folder, each batch also records new empty and hidden files.
    """
    spark = state.spark
    files_df = stream_files(spark, exports) if isinstance(exports, str) else exports
    parsed_df = manifest_csv.parse_exports(files_df).withColumns(
        {
            "size_bytes": parse_size(col("size_bytes")),
            "file_name": when(isnotnull("reason"), col("file_name")),
        }
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        records_table(state).append(manifest_csv.filter_accepted_rows(batch_df), batch)
        rejected_df = manifest_csv.rejected_files(batch_df)
        if isinstance(exports, str):
            empty_files_df = manifest_csv.rejected_files(
                manifest_csv.parse_exports(list_empty_files(spark, exports))
            )
            rejected_df = rejected_df.union(
                empty_files_df.union(list_hidden_files(spark, exports)).subtract(
                    state.rejected_files.read()
                )
            )
        state.rejected_files.append(rejected_df, batch)

    return runner.start(
        deduplicate_within_batch(parsed_df).dropDuplicates(),
        state,
        "ingest",
        write_batch,
        interval,
    )


def _get_salt_bucket_count(state: PublisherState, name: str) -> int:
    """Return the number of salt buckets per entry id, chosen on first start and persisted with the checkpoint.

    More buckets reduce skew from hot keys, but every cancellation is replicated to each bucket. The two costs balance
    near the square root of the number of state partitions.
    """
    spark = state.spark
    checkpoint = runner.checkpoint_folder(state, name)
    if not storage.exists(spark, f"{checkpoint}/lanes"):
        is_legacy_checkpoint = storage.exists(spark, f"{checkpoint}/metadata")
        num_buckets = (
            _FEWEST_LANES
            if is_legacy_checkpoint
            else max(_FEWEST_LANES, math.isqrt(4 * get_parallelism(spark)))
        )
        storage.write_bytes(spark, f"{checkpoint}/lanes", str(num_buckets).encode())
    return int(storage.read_bytes(spark, f"{checkpoint}/lanes"))


def _join_withdrawals(
    builds: DataFrame, manifest_df: DataFrame, salt: Column, num_buckets: int
) -> DataFrame:
    """Join ``builds`` to withdrawals on salted entry id, emitting each build once, as soon as both have arrived."""
    buckets_for_key = when(isnull("entry_id"), _LANES_WITHOUT_ID).otherwise(num_buckets)
    cancellations_df = (
        deduplicate_within_batch(
            reconcile.get_cancellations(manifest_df).select("entry_id")
        )
        .dropDuplicates()
        .withColumn("lane", explode(sequence(lit(0), buckets_for_key - 1)))
    )
    salted_builds_df = builds.withColumn(
        "lane", pmod(salt, buckets_for_key).cast("int")
    )
    return lookup(
        salted_builds_df, cancellations_df, ["entry_id", "lane"], "inner"
    ).drop("lane")


def _find_duplicate_codes(new: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the entry id hashes (``code``) in ``new`` that occur more than once across ``new`` and ``history_df``."""
    candidates_df = possible_matches(history_df, new, ["entry_id"])
    hashes_df = new.select("code", "is_new").union(
        candidates_df.select("code", "is_new")
    )
    flagged_df = hashes_df.groupBy("code").agg(
        ((count("*") > 1) & bool_or("is_new")).alias("contested")
    )
    return flagged_df.filter("contested").select("code")


def _compute_active_build_deltas(candidates_df: DataFrame) -> DataFrame:
    """Return bundle deltas for the active builds a batch adds or cancels, given all rows for their entry ids."""
    records_df = materialize(
        candidates_df.groupBy(*MANIFEST_COLUMNS).agg(bool_and("is_new").alias("is_new"))
    )
    is_new = col("is_new")
    cancellations_df = records_df.filter(col("record_type") == _CANCELLED).select(
        "entry_id", is_new.alias("cancelled_now")
    )
    sign = when(is_new & isnull("cancelled_now"), 1).when(
        ~is_new & col("cancelled_now"), -1
    )
    changed_df = lookup(
        reconcile.filter_builds(records_df), cancellations_df, "entry_id"
    ).filter(sign.isNotNull())
    return reconcile.compute_bundle_deltas(changed_df, sign)


def _ingest_batch(batch_df: DataFrame, seen_table: Table, batch: str) -> DataFrame:
    """Store a batch of manifest rows and return the resulting delta for each bundle.

    A build with a unique entry id is neither a duplicate nor cancelled, so it is aggregated without shuffling its row.
    """
    # Predicate pushdown and column pruning do not reach a micro-batch's source, so read it only once.
    seen_table.append(
        reconcile.get_builds_and_cancellations(batch_df, _CANCELLED), batch
    )
    entry_id_hash = xxhash64("entry_id")
    new_df = seen_table.read_batch(batch).withColumns(
        {"code": entry_id_hash, "is_new": lit(True)}
    )
    history_df = seen_table.read(before=batch).withColumns(
        {"code": entry_id_hash, "is_new": lit(False)}
    )

    candidates_df, unique_df = split_possible_matches(
        new_df.union(history_df),
        materialize(_find_duplicate_codes(new_df, history_df)),
        ["code"],
    )
    deltas_df = reconcile.compute_bundle_deltas(
        reconcile.filter_builds(unique_df.filter("is_new")), lit(1)
    ).union(_compute_active_build_deltas(candidates_df))
    return deltas_df.groupBy("bundle_id").agg(
        *(F.sum(name).alias(name) for name in deltas_df.columns if name != "bundle_id")
    )


def start_reconcile_stream(
    manifest_df: DataFrame,
    state: PublisherState,
    interval: str | None = None,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Incrementally reconcile manifest rows into ``running_totals``, regardless of arrival order.

    A build is added to its bundle's totals when first seen, unless already cancelled, and subtracted when its id is
    first withdrawn. ``after_batch`` receives the updated totals of bundles where the batch added or cancelled an
    active build, and always the totals for builds with a null bundle id.
    """
    seen_table = _seen_table(state)
    totals_table = _totals_table(state)
    if totals_table.last_batch() and not seen_table.last_batch():
        raise ShipsealError(
            f"{seen_table.path} lacks the builds behind the totals; replay the manifest into a new folder"
        )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        deltas_df = materialize(_ingest_batch(batch_df, seen_table, batch))
        adjust_totals(totals_table, deltas_df, batch)
        if after_batch:
            affected_ids_df = deltas_df.select("bundle_id").union(
                state.spark.range(1).select(lit(None))
            )
            after_batch(
                materialize(
                    lookup(
                        running_totals(state), affected_ids_df, "bundle_id", "left_semi"
                    )
                )
            )

    return runner.start(
        manifest_df, state, "reconcile", write_batch, interval, stateful=False
    )


def start_publish_stream(
    manifest_df: DataFrame,
    state: PublisherState,
    key_files: KeyFiles,
    gateway: Gateway,
    interval: str | None = None,
) -> StreamingQuery:
    """Reconcile the manifest stream and, after each batch, send the affected publishable bundles that have no receipt.

    A failed delivery terminates the query. On restart the batch is reprocessed and only that delivery is retried.
    """

    def publish_bundles(bundles_df: DataFrame) -> None:
        publisher.send_pending(bundles_df, state, key_files, gateway)

    return start_reconcile_stream(
        manifest_df, state, interval, after_batch=publish_bundles
    )


def alert_on_withdrawals(
    manifest_df: DataFrame,
    receipts: DataFrame,
    state: PublisherState,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert to ``alerts_table`` for each entry withdrawn from a bundle that has a receipt.

    ``receipts`` is static, so only the builds of its bundles are kept in the join state.
    """
    builds_df = deduplicate_within_batch(
        reconcile.filter_builds(manifest_df).select("bundle_id", "entry_id").dropna()
    )
    published_df = builds_df.join(receipts, "bundle_id", "left_semi")
    withdrawn_df = _join_withdrawals(
        published_df,
        manifest_df,
        xxhash64("bundle_id"),
        _get_salt_bucket_count(state, "alerts"),
    ).dropDuplicates()

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        alerts_table(state).append(
            lookup(batch_df, receipts, "bundle_id", "inner"), batch
        )

    return runner.start(withdrawn_df, state, "alerts", write_batch, interval)
