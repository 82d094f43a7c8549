"""Tests for the publisher's persisted state after failures and retries."""

import json
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark import cloudpickle

from shipseal import schemas
from shipseal.errors import ConflictError, DeliveryError, SigningKeyError
from shipseal.jobs import publisher
from shipseal.jobs.state import GatewayState, PublisherState
from shipseal.jobs.transport import HttpGateway, LedgerGateway
from shipseal.plans.rehearsal import (
    LostResponseGateway,
    PartialOutageGateway,
    with_concurrent_writer,
)
from shipseal.sources import commits
from shipseal.sources.inputs import Inputs
from tests import fake_http
from tests.support import HEADER, assert_same_rows, make_df

cloudpickle.register_pickle_by_value(fake_http)


@pytest.fixture
def state(spark, tmp_path):
    return PublisherState(spark, str(tmp_path / "publisher"))


@pytest.fixture
def gateway(spark, tmp_path, keyring):
    keys_df = make_df(
        spark,
        [keyring.key_row(name, name) for name in ("current", "revoked")],
        schemas.SIGNING_KEYS,
    )
    return LedgerGateway(
        GatewayState(spark, str(tmp_path / "gateway")),
        keys_df,
        keyring.certificate("current"),
    )


def bundles(spark, *bundle_ids):
    return make_df(
        spark, [(bundle_id, 1, 10) for bundle_id in bundle_ids], schemas.BUNDLES
    )


def ids_by_token(table):
    return sorted(
        map(tuple, table.read().select("request_token", "publication_id").collect())
    )


def read_report_text(state):
    report_dir = Path(
        urlsplit(commits.get_latest_path(state.spark, state.report_folder)).path
    )
    return "".join(part.read_text() for part in sorted(report_dir.glob("part-*")))


def test_publish_exports_writes_report_and_does_not_resend_changed_bundle(
    state, gateway, keyring, tmp_path
):
    export_path = tmp_path / "exports" / "manifest.csv"
    export_path.parent.mkdir()
    export_path.write_text(
        f"{HEADER}\nE1,B-9,C,1,5,BUILD,,t\nE2,B-10,C,1,5,BUILD,,t\nE3,,C,1,5,BUILD,,t\n"
    )
    publisher.publish_exports(
        str(export_path.parent), state, keyring.files("current"), gateway
    )
    publication_ids = dict(ids_by_token(gateway.state.ledger))
    report_text = read_report_text(state)
    assert report_text.splitlines() == [
        "BUNDLE B-10 SIGNED KEY=current",
        f"BUNDLE B-10 PUBLISHED RECEIPT={publication_ids['token-B-10']} TOKEN=token-B-10 STATUS=PUBLISHED",
        "BUNDLE B-9 SIGNED KEY=current",
        f"BUNDLE B-9 PUBLISHED RECEIPT={publication_ids['token-B-9']} TOKEN=token-B-9 STATUS=PUBLISHED",
    ]
    assert_same_rows(
        state.failures.read().select("bundle_id", "reason"), [(None, "NO_BUNDLE_ID")]
    )

    export_path.write_text(export_path.read_text() + "E4,B-9,C,1,7,BUILD,,t\n")
    rerun = publisher.publish_exports(
        str(export_path.parent),
        state,
        keyring.files("current"),
        LostResponseGateway(gateway),
    )
    assert rerun.attempts.isEmpty() and read_report_text(state) == report_text


def test_retry_recovers_from_failed_deliveries_and_lost_responses(
    spark, state, gateway, keyring
):
    bundle_ids = [f"B{i}" for i in range(12)]
    key_files = keyring.files("current")
    with pytest.raises(DeliveryError):
        publisher.publish(
            bundles(spark, *bundle_ids), state, key_files, PartialOutageGateway(gateway)
        )
    initial_receipt_count = state.receipts.read().count()
    assert (
        0 < initial_receipt_count < 12
        and state.failures.read().count() == 12 - initial_receipt_count
    )

    with pytest.raises(ConnectionAbortedError):
        publisher.publish(
            bundles(spark, *bundle_ids), state, key_files, LostResponseGateway(gateway)
        )
    ledger_entries = ids_by_token(gateway.state.ledger)
    assert (
        len(ledger_entries) == 12
        and state.receipts.read().count() == initial_receipt_count
    )

    run = publisher.publish(bundles(spark, *bundle_ids), state, key_files, gateway)
    assert (
        run.attempts.count() == 12 - initial_receipt_count
        and state.failures.read().isEmpty()
    )
    assert (
        ids_by_token(state.receipts)
        == ids_by_token(gateway.state.ledger)
        == ledger_entries
    )
    attempt_ids = [row.attempt_id for row in state.deliveries.read().collect()]
    assert len(set(attempt_ids)) == len(attempt_ids) == 24 - initial_receipt_count


def test_revoked_key_publishes_nothing(spark, state, gateway, keyring):
    with pytest.raises(DeliveryError, match="UNTRUSTED_SIGNATURE"):
        publisher.publish(bundles(spark, "B"), state, keyring.files("revoked"), gateway)
    assert state.receipts.read().isEmpty() and gateway.state.ledger.read().isEmpty()
    failures_df = state.failures.read().select("bundle_id", "http_status", "error")
    assert_same_rows(failures_df, [("B", 400, "UNTRUSTED_SIGNATURE")])


def test_republish_revoked_updates_only_active_bundles_and_is_idempotent(
    spark, state, gateway, keyring
):
    key_by_bundle = {"live": "revoked", "gone": "revoked", "fine": "current"}
    stored_receipts = [
        (bundle_id, f"token-{bundle_id}", "old", "PUBLISHED", key_id, "d")
        for bundle_id, key_id in key_by_bundle.items()
    ]
    state.receipts.insert(make_df(spark, stored_receipts, schemas.RECEIPTS))
    args = bundles(spark, "live", "fine"), gateway.keys, state, keyring.files("current")
    (new_receipt,) = publisher.republish_revoked(*args, gateway).collect()
    assert publisher.republish_revoked(*args, LostResponseGateway(gateway)).isEmpty()
    assert new_receipt.request_token == "token-live@current"
    assert_same_rows(state.receipts.read(), [new_receipt[:6], *stored_receipts[1:]])


def test_recover_receipts_is_idempotent(spark, awkward, state):
    log_df = Inputs(spark, str(awkward.folder)).delivery_log
    assert not publisher.recover_receipts(log_df, state).isEmpty()
    assert publisher.recover_receipts(log_df, state).isEmpty()
    reasons = {row.reason for row in state.failures.read().collect()}
    assert reasons == {
        "NO_RESPONSE",
        "HTTP_ERROR",
        "BAD_RECEIPT",
        "NO_BUNDLE_ID",
        "NO_KEY_ID",
    }


def test_http_delivery_logs_all_attempts_and_stores_valid_receipts(
    spark, state, keyring
):
    http_gateway = HttpGateway(
        "https://gateway.invalid/base/",
        connections=2,
        connect=fake_http.ScriptedGateway(),
    )
    bundle_ids = ["a", "silent", "busy", "confused", "é"]
    with pytest.raises(DeliveryError, match="3 deliveries"):
        publisher.publish(
            bundles(spark, *bundle_ids), state, keyring.files("current"), http_gateway
        )
    receipts_df = state.receipts.read().select("bundle_id", "publication_id", "key_id")
    assert_same_rows(
        receipts_df,
        [(bundle_id, f"id of token-{bundle_id}", "remote") for bundle_id in "aé"],
    )
    expected_failures = [
        ("silent", "NO_RESPONSE"),
        ("busy", "HTTP_ERROR"),
        ("confused", "BAD_RECEIPT"),
    ]
    assert_same_rows(
        state.failures.read().select("bundle_id", "reason"), expected_failures
    )
    assert state.deliveries.read().count() == 5


def test_submit_continues_after_missing_responses_and_timestamps_each_request(spark):
    tokens = [*(f"silent {i}" for i in range(25)), "answered", "answered too"]
    rows = [(token, json.dumps({"request_token": token})) for token in tokens]
    requests_df = spark.createDataFrame(
        rows, "request_token string, request_body string"
    ).coalesce(1)
    http_gateway = HttpGateway(
        "http://gateway.invalid/base",
        longest_pause=0.01,
        connect=fake_http.ScriptedGateway(),
    )
    responses = http_gateway.submit(requests_df).collect()
    assert [row.http_status for row in responses] == [None] * 25 + [200, 200]
    intervals = [
        (current.sent_at - previous.sent_at).total_seconds()
        for previous, current in pairwise(responses)
    ]
    assert min(intervals[:25]) >= 0.01 and intervals[25] > 0


def test_concurrent_run_causes_conflict_and_scratch_tables_are_cleaned_up(
    spark, state, gateway, keyring
):
    def list_scratch_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows-*"))

    initial_tables = list_scratch_tables()
    key_files = keyring.files("current")
    conflicting_gateway = with_concurrent_writer(
        gateway,
        lambda: publisher.publish(bundles(spark, "A"), state, key_files, gateway),
    )
    with pytest.raises(ConflictError):
        publisher.publish(
            bundles(spark, "A", "B"), state, key_files, conflicting_gateway
        )
    assert [token for token, _ in ids_by_token(gateway.state.ledger)] == ["token-A"]
    assert (
        ids_by_token(state.receipts) == ids_by_token(gateway.state.ledger)
        and list_scratch_tables() <= initial_tables
    )


@pytest.mark.parametrize(
    "answer",
    [
        (500, '{"key_id":"k","algorithm":"rsa","status":"current"}'),
        (200, '{"key_id":"k","algorithm":"rsa","status":"revoked"}'),
        (200, '{"key_id":"k","status":"current"}'),
        (200, "[]"),
        (200, "<html>"),
    ],
)
def test_invalid_remote_key_response_raises(answer):
    with pytest.raises(SigningKeyError):
        HttpGateway(
            "http://gateway.invalid/base", connect=fake_http.ScriptedGateway(answer)
        ).current_key_id()
