"""Restart tests for streaming jobs that fail after writing a batch but before Spark commits it to the checkpoint."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id, xxhash64

from shipseal import schemas
from shipseal.errors import ShipsealError
from shipseal.jobs.state import GatewayState, PublisherState
from shipseal.jobs.transport import LedgerGateway
from shipseal.operators import reconcile
from shipseal.streaming import deliveries, gateway, manifest, runner
from tests.support import (
    HEADER,
    make_arrow_table,
    assert_same_rows,
    body,
    build,
    make_df,
    make_withdrawal,
)

NOON = datetime(2026, 1, 1, 12)


class StreamHarness:
    """Writes input files for a streaming job and simulates a failure and restart."""

    def __init__(self, spark, input_dir: Path):
        self.spark, self.folder = spark, input_dir
        input_dir.mkdir()

    def land(self, rows, schema):
        pq.write_table(
            make_arrow_table(rows, schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return self.spark.readStream.schema(schema).parquet(str(self.folder))

    @staticmethod
    def run_with_a_stop(start_job):
        original_start = runner.start

        def start_with_failure(stream, state, name, write_batch, *args, **kwargs):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("stopped on purpose")

            return original_start(stream, state, name, write_then_fail, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(runner, "start", start_with_failure)
            start_job().awaitTermination()
        start_job().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "landed")


def make_request(seq, offset_seconds, payload):
    return (
        seq,
        (NOON + timedelta(seconds=offset_seconds)).replace(tzinfo=timezone.utc),
        None,
        payload,
    )


def test_running_totals_update_after_each_batch(spark, feed, tmp_path):
    state = PublisherState(spark, str(tmp_path / "state"))
    first_batch = [
        build("E1", "A"),
        build("E2", "A", "?"),
        build("E3", "B"),
        build(None, "C"),
    ]
    stream = feed.land(first_batch, schemas.MANIFEST)
    manifest.start_reconcile_stream(stream, state).awaitTermination()
    assert_same_rows(
        manifest.running_totals(state), [("A", 2, 10), ("B", 1, 10), ("C", 1, 10)]
    )

    feed.land(
        [
            make_withdrawal("E1"),
            make_withdrawal("E3", "X"),
            build("E2", "A", "n/a"),
            build("E4", None),
        ],
        schemas.MANIFEST,
    )
    feed.run_with_a_stop(lambda: manifest.start_reconcile_stream(stream, state))
    assert_same_rows(manifest.running_totals(state), [("A", 1, None), (None, 1, 10)])


def test_withdrawal_alert_is_emitted_once_regardless_of_arrival_order(
    spark, feed, tmp_path
):
    state = PublisherState(spark, str(tmp_path / "state"))
    receipts_df = make_df(
        spark, [("A", "token-A", "pub", "PUBLISHED", "key", "d")], schemas.RECEIPTS
    )
    stream = feed.land(
        [build("E1", "A"), make_withdrawal("E2", "X"), build("E1", "unpublished")],
        schemas.MANIFEST,
    )
    manifest.alert_on_withdrawals(stream, receipts_df, state).awaitTermination()
    assert manifest.alerts_table(state).read().isEmpty()

    feed.land(
        [
            make_withdrawal("E1"),
            make_withdrawal("E1", "X"),
            build("E2", "A"),
            build("E2", "A", "5"),
        ],
        schemas.MANIFEST,
    )
    feed.run_with_a_stop(
        lambda: manifest.alert_on_withdrawals(stream, receipts_df, state)
    )
    assert_same_rows(
        manifest.alerts_table(state).read(),
        [("A", entry_id, "pub", "key") for entry_id in ("E1", "E2")],
    )


def test_salt_bucket_count_is_derived_once_then_read_from_checkpoint(spark, tmp_path):
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "2500")
    states = [
        PublisherState(session, str(tmp_path)) for session in (large_session, spark)
    ]
    assert [
        manifest._get_salt_bucket_count(state, "reconcile") for state in states
    ] == [100, 100]


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_skewed_entry_id_is_spread_across_partitions(spark, feed, tmp_path, hot_id):
    state = PublisherState(spark, str(tmp_path / "state"))
    matched_rows = []
    stream = feed.land(
        [build(f"E{i}" if i % 3 else hot_id, f"B{i}") for i in range(3000)],
        schemas.MANIFEST,
    )
    withdrawn_df = manifest._join_withdrawals(
        reconcile.filter_builds(stream),
        stream,
        xxhash64("bundle_id"),
        manifest._get_salt_bucket_count(state, "spread"),
    )
    partition_ids_df = withdrawn_df.select(
        "bundle_id", spark_partition_id().alias("partition")
    )

    def run_stream():
        runner.start(
            partition_ids_df,
            state,
            "spread",
            lambda batch_df, batch_id: matched_rows.extend(batch_df.collect()),
        ).awaitTermination()

    run_stream()
    feed.land([make_withdrawal("hot")] * 1000, schemas.MANIFEST)
    run_stream()
    assert sorted(row.bundle_id for row in matched_rows) == sorted(
        f"B{i}" for i in range(0, 3000, 3)
    )
    assert (
        max(Counter(row.partition for row in matched_rows).values())
        < len(matched_rows) / 2
    )


def test_null_bundle_id_failure_persists_across_batches(spark, feed, keyring, tmp_path):
    state = PublisherState(spark, str(tmp_path / "state"))
    keys_df = make_df(
        spark, [keyring.key_row("current", "current")], schemas.SIGNING_KEYS
    )
    ledger_gateway = LedgerGateway(
        GatewayState(spark, str(tmp_path / "gateway")),
        keys_df,
        keyring.certificate("current"),
    )
    for row in (build("E1", None), build("E2", "A")):
        stream = feed.land([row], schemas.MANIFEST)
        manifest.start_publish_stream(
            stream, state, keyring.files("current"), ledger_gateway
        ).awaitTermination()
    assert_same_rows(
        state.failures.read().select("bundle_id", "reason"), [(None, "NO_BUNDLE_ID")]
    )
    assert state.receipts.read().first().bundle_id == "A"


def test_csv_files_are_ingested_or_rejected_exactly_once(spark, feed, tmp_path):
    state = PublisherState(spark, str(tmp_path / "state"))
    input_dir = str(feed.folder)
    for name, content in {
        "1.csv": f"{HEADER}\nE1,,,,5,,,\n",
        "_hidden.csv": HEADER,
    }.items():
        (feed.folder / name).write_text(content)
    manifest.ingest_exports(input_dir, state).awaitTermination()
    (feed.folder / "later").mkdir()
    (feed.folder / "later/2.csv").write_text(f"{HEADER}\nE1,,,,05,,,\nE2,,,,5,,,\n")
    (feed.folder / "3.csv").write_text(f"{HEADER}\nE3,")
    feed.run_with_a_stop(lambda: manifest.ingest_exports(input_dir, state))
    (feed.folder / "4.csv").touch()
    manifest.ingest_exports(input_dir, state).awaitTermination()
    assert_same_rows(
        manifest.records_table(state).read().select("entry_id", "size_bytes"),
        [("E1", 5), ("E2", 5)],
    )
    expected_rejections = [
        ("_hidden.csv", "HIDDEN_NAME"),
        ("3.csv", "RAGGED_RECORD"),
        ("4.csv", "EMPTY"),
    ]
    assert_same_rows(state.rejected_files.read(), expected_rejections)


def test_replayed_request_batch_preserves_outcomes(spark, feed, keyring, tmp_path):
    state = GatewayState(spark, str(tmp_path / "state"))
    certificate = keyring.certificate("current")
    signers = enumerate(["revoked", "current", "revoked"])
    requests = [
        make_request(seq, 0, body("d", keyring.sign("d", key), "t"))
        for seq, key in signers
    ]
    stream = feed.land(requests, schemas.SUBMISSIONS)
    # A regular file at the answers table path makes the batch fail after the ledger write.
    blocking_file = Path(state.answers.path)
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        gateway.start_admission_stream(stream, state, certificate).awaitTermination()
    (ledger_entry,) = state.ledger.read().collect()
    blocking_file.unlink()

    feed.run_with_a_stop(
        lambda: gateway.start_admission_stream(stream, state, certificate)
    )
    publication_id = ledger_entry.publication_id
    expected = [
        (0, "UNTRUSTED_SIGNATURE", None),
        (1, "ACCEPTED", publication_id),
        (2, "REPLAYED", publication_id),
    ]
    assert_same_rows(
        state.answers.read().select("seq", "outcome", "publication_id"), expected
    )
    assert state.ledger.read().collect() == [ledger_entry]


def test_late_request_merges_two_sessions(spark, feed, tmp_path):
    state = GatewayState(spark, str(tmp_path / "state"))
    payload = '{"request_token":"t"}'
    stream = feed.land(
        [
            make_request(seq, offset, payload)
            for seq, offset in enumerate([0, 1200, 1801])
        ],
        schemas.SUBMISSIONS,
    )
    gateway.track_retry_sessions(stream, state).awaitTermination()
    assert gateway.sessions_table(state).read().count() == 3

    feed.land(
        [make_request(3, 600, payload), make_request(4, -600, payload)],
        schemas.SUBMISSIONS,
    )
    feed.run_with_a_stop(lambda: gateway.track_retry_sessions(stream, state))
    expected = [
        (
            "t",
            NOON + timedelta(seconds=start),
            NOON + timedelta(seconds=end),
            count,
            count * len(payload),
        )
        for start, end, count in [(-600, 1200, 4), (1801, 1801, 1)]
    ]
    assert_same_rows(gateway.sessions_table(state).read(), expected)


def test_sliding_windows_count_replayed_batch_once(spark, feed, keyring, tmp_path):
    state = GatewayState(spark, str(tmp_path / "state"))
    requests = [
        make_request(1, 0, "{"),
        make_request(2, 1, body("d", keyring.sign("d"), "t")),
    ]
    stream = feed.land(requests, schemas.SUBMISSIONS)
    feed.run_with_a_stop(
        lambda: gateway.track_rejection_rates(
            stream, state, keyring.certificate("current")
        )
    )
    expected = [(NOON - timedelta(minutes=15 * i), 2, 1, 0, 0.5) for i in range(4)]
    assert_same_rows(gateway.rejection_rates_table(state).read(), expected)


def test_out_of_order_attempt_does_not_overwrite_latest_attempt(spark, feed, tmp_path):
    state = PublisherState(spark, str(tmp_path / "state"))
    failed_attempt = (9, None, "B", "t", "k", "d", None, None)
    older_attempt = (
        1,
        *failed_attempt[1:6],
        200,
        '{"publication_id":"p","request_token":"t","status":"PUBLISHED"}',
    )
    stream = feed.land([failed_attempt], schemas.DELIVERY_LOG)
    deliveries.track_status(stream, state).awaitTermination()
    feed.land([older_attempt, failed_attempt], schemas.DELIVERY_LOG)
    feed.run_with_a_stop(lambda: deliveries.track_status(stream, state))
    assert_same_rows(
        deliveries.status_table(state).read(),
        [("t", 2, 1, 9, "NO_RESPONSE", True, "p")],
    )


def test_publish_stream_deduplicates_and_applies_withdrawals_without_state_store(
    spark, feed, keyring, tmp_path
):
    state = PublisherState(spark, str(tmp_path / "state"))
    keys_df = make_df(
        spark, [keyring.key_row("current", "current")], schemas.SIGNING_KEYS
    )
    ledger_gateway = LedgerGateway(
        GatewayState(spark, str(tmp_path / "gateway")),
        keys_df,
        keyring.certificate("current"),
    )
    first_batch = [build("E1", "A"), make_withdrawal("E2"), build(None, "C")]
    second_batch = [
        build("E1", "A", "010"),
        build("E2", "B"),
        build("E3", "A"),
        make_withdrawal("E2", "X"),
        build(None, "D"),
    ]
    for rows in (first_batch, second_batch):
        stream = feed.land(rows, schemas.MANIFEST)
        query = manifest.start_publish_stream(
            stream, state, keyring.files("current"), ledger_gateway
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert_same_rows(manifest.running_totals(state), [("A", 2, 20)])
    expected_deliveries = [
        ("A", '{"artifact_count":1,"bundle_id":"A","total_bytes":10}')
    ]
    assert_same_rows(
        state.deliveries.read().select("bundle_id", "descriptor"), expected_deliveries
    )


def test_resuming_from_totals_without_build_history_raises(spark, feed, tmp_path):
    state = PublisherState(spark, str(tmp_path / "state"))
    manifest._totals_table(state).merge(
        make_df(spark, [("A", 1, 10, 1)], schemas.RUNNING_BUNDLE_TOTALS), "earlier"
    )
    with pytest.raises(ShipsealError, match="replay the manifest"):
        manifest.start_reconcile_stream(
            feed.land([make_withdrawal("E1")], schemas.MANIFEST), state
        ).awaitTermination()


def test_small_batch_prefilters_history_to_matching_entries(
    spark, feed, tmp_path, monkeypatch
):
    state = PublisherState(spark, str(tmp_path / "state"))
    candidate_rows = []
    prefilter = manifest.possible_matches
    history = [*(build(f"E{i}", "A") for i in range(3000)), make_withdrawal("E0")]
    stream = feed.land(history, schemas.MANIFEST)
    manifest.start_reconcile_stream(stream, state).awaitTermination()

    def prefilter_spy(*args):
        candidate_rows.extend(
            prefilter(*args).select("entry_id", "bundle_id").collect()
        )
        return prefilter(*args)

    monkeypatch.setattr(manifest, "possible_matches", prefilter_spy)
    feed.land(
        [
            make_withdrawal("E0", "X"),
            make_withdrawal("E1"),
            build("E2", "A"),
            build("E2", "A", "5"),
        ],
        schemas.MANIFEST,
    )
    manifest.start_reconcile_stream(stream, state).awaitTermination()
    assert_same_rows(
        candidate_rows,
        [("E0", "A"), ("E0", None), ("E1", "A"), ("E2", "A"), (None, None)],
    )
    assert_same_rows(manifest.running_totals(state), [("A", 2999, 29_985)])


def test_totals_stay_exact_when_prefilter_is_saturated(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr("shipseal.operators.joins._FILTER_WORDS", 1)
    state = PublisherState(spark, str(tmp_path / "state"))
    first_batch = [
        build("kept", "A"),
        build("gone", "A"),
        make_withdrawal("gone"),
        build("late", "A", "7"),
    ]
    for rows in (
        first_batch,
        [*(build(f"E{i}", "B") for i in range(1000)), make_withdrawal("late")],
    ):
        manifest.start_reconcile_stream(
            feed.land(rows, schemas.MANIFEST), state
        ).awaitTermination()
    assert_same_rows(
        manifest.running_totals(state), [("A", 1, 10), ("B", 1000, 10_000)]
    )


@pytest.fixture
def compared_whole(spark, monkeypatch):
    """Capture the entry IDs of rows grouped by all manifest columns during a test."""
    entry_ids = []
    dataframe_cls = type(spark.range(0))
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *columns):
        if {column for column in columns if isinstance(column, str)} >= set(
            schemas.MANIFEST_COLUMNS
        ):
            entry_ids.extend(row.entry_id for row in df.collect())
        return original_group_by(df, *columns)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    return entry_ids


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_full_row_comparison_is_limited_to_shared_entry_ids(
    spark, feed, tmp_path, monkeypatch, compared_whole, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(manifest, "possible_matches", lambda df, keys_df, key: df)
    state = PublisherState(spark, str(tmp_path / "state"))
    first_batch = [build(f"E{i}", "A") for i in range(1000)]
    second_batch = [
        *(build(f"N{i}", "B") for i in range(1000)),
        build("E1", "A"),
        make_withdrawal("E2"),
        make_withdrawal("N3"),
    ]
    for rows in (first_batch, second_batch):
        manifest.start_reconcile_stream(
            feed.land(rows, schemas.MANIFEST), state
        ).awaitTermination()
    assert Counter(compared_whole) == {"E1": 2, "E2": 2, "N3": 2, None: 2}
    assert_same_rows(
        manifest.running_totals(state), [("A", 999, 9990), ("B", 999, 9990)]
    )
