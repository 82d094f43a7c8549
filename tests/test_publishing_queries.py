"""Tests comparing the publishing queries with a pure Python reference implementation."""

import json
import re
from functools import cache
from types import SimpleNamespace

import pytest

from shipseal.plans import publishing, steps, streams
from tests import brute_force
from tests.support import assert_same_rows, run_openssl, running_ahead

PUBLICATION_ID_PATTERN = re.compile("pub_[0-9a-f]{24}")


@pytest.fixture(scope="module", autouse=True)
def head_start(awkward, sample):
    slow_queries = [
        streams.publish_stream,
        publishing.publish_resume,
        publishing.rerun_diff,
        publishing.publish_incremental,
    ]
    slow_queries += [
        publishing.resign_after_rotation,
        steps.submission_delivery,
        steps.receipts_merge,
    ]
    slow_queries += [publishing.publish_overlapping_runs]
    with running_ahead(
        [
            (sample, publishing.publish_incremental),
            *((awkward, query) for query in slow_queries),
        ]
    ):
        yield


@cache
def facts(dataset):
    totals = brute_force.aggregate_bundle_totals(brute_force.manifest(dataset))
    totals.pop(None, None)
    stored_receipts = {
        receipt.bundle_id: receipt for receipt in dataset.rows("stored_receipts")
    }
    descriptors = {
        bundle: brute_force.descriptor(bundle, *total)
        for bundle, total in totals.items()
    }
    return SimpleNamespace(
        descriptors=descriptors,
        stored=stored_receipts,
        pending={
            bundle: descriptor
            for bundle, descriptor in descriptors.items()
            if bundle not in stored_receipts
        },
        ledger={
            entry.request_token: entry.publication_id
            for entry in dataset.rows("gateway_ledger")
        },
        key_id=brute_force.current_key(dataset).key_id,
    )


def assert_expected_receipts(rows, reference, descriptors_are_final=True):
    for row in rows:
        if row.bundle_id in reference.stored:
            assert vars(reference.stored[row.bundle_id]).items() <= row.asDict().items()
            continue
        assert (row.request_token, row.status, row.key_id) == (
            f"token-{row.bundle_id}",
            "PUBLISHED",
            reference.key_id,
        )
        assert row.publication_id == reference.ledger.get(
            row.request_token, row.publication_id
        )
        assert PUBLICATION_ID_PATTERN.fullmatch(row.publication_id)
        assert json.loads(row.descriptor)["bundle_id"] == row.bundle_id
        assert (
            row.descriptor == reference.pending[row.bundle_id]
            or not descriptors_are_final
        )


def test_initial_publish_from_files_reports_every_bundle(awkward):
    rows = sorted(awkward.run(publishing.publish_from_files))
    expected = []
    for bundle in sorted(
        brute_force.aggregate_bundle_totals(brute_force.exported_rows(awkward)).keys()
        - {None},
        key=str.encode,
    ):
        expected.append(
            (len(expected) + 1, bundle, f"BUNDLE {bundle} SIGNED KEY=current")
        )
        published_line = f"BUNDLE {bundle} PUBLISHED RECEIPT=<id> TOKEN=token-{bundle} STATUS=PUBLISHED"
        expected.append((len(expected) + 1, bundle, published_line))
    assert [(row.line_no, row.bundle_id, row.masked_line) for row in rows] == expected
    assert [PUBLICATION_ID_PATTERN.sub("<id>", row.line) for row in rows] == [
        row.masked_line for row in rows
    ]
    assert (
        len({PUBLICATION_ID_PATTERN.search(row.line)[0] for row in rows[1::2]})
        == len(rows) // 2
    )


def test_incremental_publish_reports_receipt_source(dataset):
    reference = facts(dataset)
    rows = dataset.run(publishing.publish_incremental)
    assert_expected_receipts(rows, reference)
    active_stored_ids = reference.stored.keys() & reference.descriptors.keys()
    expected = [
        (bundle, "STORED", reference.stored[bundle].publication_id)
        for bundle in active_stored_ids
    ]
    for bundle in reference.pending:
        prior_id = reference.ledger.get(f"token-{bundle}")
        expected.append((bundle, "REPLAYED" if prior_id else "NEW", prior_id))
    assert_same_rows(
        [(row.bundle_id, row.source, row.prior_id) for row in rows], expected
    )


def test_resumed_run_publishes_pending_bundles_exactly_once(awkward):
    reference = facts(awkward)
    rows = awkward.run(publishing.publish_resume)
    assert_expected_receipts(rows, reference)
    expected = [(bundle, True, 1, True) for bundle in reference.pending]
    for bundle, receipt in reference.stored.items():
        ledger_id = reference.ledger.get(receipt.request_token)
        expected.append(
            (
                bundle,
                False,
                int(ledger_id is not None),
                ledger_id == receipt.publication_id,
            )
        )
    assert_same_rows(
        [
            (row.bundle_id, row.added, row.ledger_entries, row.id_matches)
            for row in rows
        ],
        expected,
    )


def test_overlapping_runs_publish_each_bundle_exactly_once(awkward):
    reference = facts(awkward)
    rows = awkward.run(publishing.publish_overlapping_runs)
    merged_totals = brute_force.aggregate_bundle_totals(
        brute_force.manifest(awkward) + brute_force.exported_rows(awkward)
    )
    origins = dict.fromkeys(merged_totals.keys() - {None}, "SECOND") | dict.fromkeys(
        reference.pending, "FIRST"
    )
    assert_same_rows(
        [row[:2] for row in rows],
        (origins | dict.fromkeys(reference.stored, "STORED")).items(),
    )
    assert_expected_receipts([row for row in rows if row.origin != "SECOND"], reference)
    assert all(
        row.ledger_entries == 1 and row.id_matches
        for row in rows
        if row.origin != "STORED"
    )
    second_run_rows = [row for row in rows if row.origin == "SECOND"]
    assert second_run_rows and all(
        row.descriptor == brute_force.descriptor(row[0], *merged_totals[row[0]])
        for row in second_run_rows
    )


def test_stream_publishes_pending_bundles_exactly_once(awkward):
    reference = facts(awkward)
    rows = awkward.run(streams.publish_stream)
    assert_expected_receipts(rows, reference, descriptors_are_final=False)
    assert_same_rows(
        [row[:2] for row in rows],
        [(bundle, bundle in reference.pending) for bundle in reference.descriptors],
    )
    assert all(
        row.ledger_entries == (row.added or row.request_token in reference.ledger)
        for row in rows
    )


def test_republishes_after_key_revocation(awkward):
    reference = facts(awkward)
    rows = awkward.run(publishing.resign_after_rotation)
    expected = [
        (
            bundle,
            "revoked",
            receipt.publication_id,
            f"token-{bundle}@current",
            "current",
            descriptor,
            descriptor != receipt.descriptor,
        )
        for bundle, receipt in reference.stored.items()
        if receipt.key_id == "revoked"
        and (descriptor := reference.descriptors.get(bundle))
    ]
    assert_same_rows(
        [row[:-1] for row in rows], [(*row, "PUBLISHED") for row in expected]
    )
    assert all(
        row.publication_id
        == reference.ledger.get(row.request_token, row.publication_id)
        for row in rows
    )


def test_outbox_contains_valid_signed_requests(awkward, tmp_path):
    reference = facts(awkward)
    rows = awkward.run(publishing.sign_descriptors)
    expected = [
        (bundle, f"token-{bundle}", "current", descriptor)
        for bundle, descriptor in reference.pending.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        expected_fields = [
            (name, row[name]) for name in ("descriptor", "signature", "request_token")
        ]
        assert (
            row.verified
            and list(json.loads(row.request_body).items()) == expected_fields
        )
        run_openssl(
            "cms",
            "-cmsout",
            "-inform",
            "PEM",
            "-certsout",
            tmp_path / "signer",
            data=row.signature.encode(),
        )
        certificate = (tmp_path / "signer").read_text()
        assert brute_force.verifies(row.descriptor, row.signature, certificate)
        assert not brute_force.verifies(
            row.descriptor + "\n", row.signature, certificate
        )


def test_receipt_audit_matches_reference(dataset):
    reference = facts(dataset)
    expected = [
        (bundle, "NO_RECEIPT", *[None] * 5, False) for bundle in reference.pending
    ]
    for bundle, receipt in reference.stored.items():
        if bundle not in reference.descriptors:
            expected.append((bundle, "NOT_PUBLISHABLE", *[None] * 5, False))
            continue
        parsed_exact = brute_force.parse_json(receipt.descriptor, int)
        parsed_as_doubles = brute_force.parse_json(receipt.descriptor)
        checks = (
            receipt.request_token == f"token-{bundle}",
            receipt.status == "PUBLISHED",
            receipt.key_id == reference.key_id,
            parsed_exact == json.loads(reference.descriptors[bundle])
            and bool not in map(type, parsed_exact.values()),
            parsed_as_doubles is not brute_force.INVALID_JSON
            and brute_force.canonical(parsed_as_doubles) == receipt.descriptor,
        )
        expected.append((bundle, "BOTH", *checks, all(checks)))
    assert_same_rows(dataset.run(publishing.receipt_audit), expected)


def test_rerun_differs_only_in_sent_tokens(awkward):
    actual = [
        (row.item, json.loads(row.row)["request_token"], *row[2:])
        for row in awkward.run(publishing.rerun_diff)
    ]
    assert_same_rows(
        actual, [("sent", f"token-{bundle}", 1, 0) for bundle in facts(awkward).pending]
    )


def test_individual_stages_match_reference(awkward):
    reference = facts(awkward)
    envelopes = awkward.run(steps.submission_envelope)
    assert {
        row.bundle_id: json.loads(row.request_body)["descriptor"] for row in envelopes
    } == reference.pending
    delivery_log = awkward.run(steps.submission_delivery)
    assert_same_rows(
        [(row.bundle_id, row.http_status) for row in delivery_log],
        [(bundle, 200) for bundle in reference.pending],
    )
    merged_receipts = awkward.run(steps.receipts_merge)
    assert_expected_receipts(merged_receipts, reference)
    assert sorted(row.bundle_id for row in merged_receipts) == sorted(
        reference.descriptors
    )
    lines = sorted(awkward.run(steps.report_lines))
    assert [row.bundle_id for row in lines[::2]] == sorted(
        reference.stored, key=str.encode
    )
    assert_same_rows(awkward.run(steps.report_sink), [(row.line,) for row in lines])
