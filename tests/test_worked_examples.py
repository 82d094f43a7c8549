"""Tests for reports and audits against hand-computed results, covering both sides of every boundary."""

import json
from datetime import date, datetime, timezone

import pytest

from shipseal.plans import (
    artifacts,
    deliveries,
    ledgers,
    manifest,
    publishing,
    reports,
    steps,
)
from tests.support import Dataset, assert_same_rows, build, make_withdrawal

KEYS = [
    (status, "rsa", "ref", status, "unused")
    for status in ("current", "revoked", "staged")
]


@pytest.fixture
def expect(spark, tmp_path):
    return lambda query, expected, **tables: assert_same_rows(
        Dataset.of(spark, tmp_path, **tables).run(query), expected
    )


def march_timestamp(day, time="12:00:00"):
    return f"2025-03-{day:02d}T{time}Z"


def march_noon(day):
    return datetime(2025, 3, day, 12)


def make_receipt(
    bundle_id,
    key_id="current",
    publication_id="p",
    descriptor="d",
    status="PUBLISHED",
    token=None,
):
    return (
        bundle_id,
        token or f"token-{bundle_id}",
        publication_id,
        status,
        key_id,
        descriptor,
    )


def descriptor(bundle_id, artifact_count, total_bytes):
    return f'{{"artifact_count":{artifact_count},"bundle_id":"{bundle_id}","total_bytes":{total_bytes}}}'


def make_attempt(attempt_number, bundle_id, status=200, day=None, signed="d"):
    response_body = json.dumps(
        {
            "publication_id": f"p{attempt_number}",
            "request_token": bundle_id,
            "status": "PUBLISHED",
        }
    )
    return (
        attempt_number,
        day and march_noon(day).replace(tzinfo=timezone.utc),
        bundle_id,
        bundle_id,
        "k",
        signed,
        status,
        response_body,
    )


def report(run_id, kind, *lines):
    return [
        (run_id, kind, line_number, line) for line_number, line in enumerate(lines, 1)
    ]


def test_reconcile_as_of_excludes_records_at_cutoff(expect):
    cutoff = "2025-07-01T00:00:00Z"
    just_before = "2025-06-30T23:59:59Z"
    rows = [
        build("in", at=just_before),
        build("out", at=cutoff),
        build("undated", at="soon"),
        build("x", None, "?"),
    ]
    rows += [
        build("early"),
        make_withdrawal("early", at=just_before),
        build("late"),
        make_withdrawal("late", at=cutoff),
    ]
    rows += [build("sometime"), make_withdrawal("sometime", at=None)]
    expect(
        manifest.reconcile_as_of,
        [("B1", 3, 30, 2), (None, 1, None, 0)],
        build_manifest=rows,
    )


def test_invalid_manifest_records_are_quarantined(expect):
    negative_size = build("E", size="-1")
    missing_target = make_withdrawal("")
    invalid_date = build("E", at="2025-02-29T00:00:00Z")
    multiple_errors = ("", None, "C", "1", "?", "build", None, None)
    expected = [
        (*negative_size, "BAD_SIZE", 2),
        (*missing_target, "NO_TARGET", 1),
        (*invalid_date, "BAD_TIME", 1),
    ]
    expected += [(*multiple_errors, "NO_ENTRY_ID,NO_BUNDLE_ID,BAD_TYPE,BAD_TIME", 1)]
    rows = [
        build("E", size=" +00 "),
        negative_size,
        negative_size,
        missing_target,
        invalid_date,
        multiple_errors,
    ]
    expect(manifest.manifest_quarantine, expected, build_manifest=rows)


def test_entry_id_conflicts(expect):
    rows = [
        build("same"),
        build("same", size="010"),
        build(None),
        build(None, "B2"),
        build("E"),
        build("E", None, "1"),
    ]
    rows += [make_withdrawal("E"), make_withdrawal("E", at=march_timestamp(3))]
    expected = [
        ("E", 2, 2, "bundle_id,size_bytes", True),
        ("W-E", 2, 0, "recorded_at", False),
    ]
    expect(manifest.entry_id_conflicts, expected, build_manifest=rows)


def test_withdrawal_audit(expect):
    rows = [
        build("A"),
        build("A", size="?"),
        make_withdrawal("A", None, march_timestamp(1)),
        make_withdrawal("W-A"),
        make_withdrawal("nobody"),
    ]
    rows += [
        build("B"),
        make_withdrawal("B"),
        make_withdrawal("B"),
        make_withdrawal("B", "B2", march_timestamp(1, "11:59:59")),
    ]
    expected = [
        ("A", 1, 2, 10, "CANCELS", False, False),
        ("B", 2, 1, 10, "CANCELS", True, True),
    ]
    expected += [
        ("W-A", 1, 0, 0, "NOT_A_BUILD", False, False),
        ("nobody", 1, 0, 0, "UNKNOWN_ENTRY", False, False),
    ]
    expect(manifest.withdrawal_audit, expected, build_manifest=rows)


def test_bundle_breakdown(expect):
    rows = [
        build("A"),
        build("A", size="+10"),
        build("B", size=""),
        build("C"),
        build("C", "B2"),
    ]
    rows += [make_withdrawal("C", None), ("N", "B1", "C", "1", "1", "NOTE", None, None)]
    expected = [
        ("B1", 5, 1, 0, 1, 1, 2, 1, "PUBLISHABLE"),
        ("B2", 1, 0, 0, 0, 1, 0, 0, "EMPTIED"),
    ]
    expect(
        manifest.bundle_breakdown,
        [*expected, (None, 1, 0, 1, 0, 0, 0, 0, "NO_BUILDS")],
        build_manifest=rows,
    )
    expect(steps.publishable_filter, [("B1", 2, 1)], build_manifest=rows)


def test_bundle_history_skips_days_with_no_net_change(expect):
    rows = [
        build("A"),
        build("brief", at=march_timestamp(2)),
        make_withdrawal("brief", at=march_timestamp(2, "23:59:59")),
    ]
    rows += [
        make_withdrawal("A", at=march_timestamp(3)),
        build("B", at=march_timestamp(3)),
        make_withdrawal("B", "B2", march_timestamp(5, "00:00:00")),
    ]
    rows += [build("C", size="?", at=march_timestamp(7))]
    expected = [
        ("B1", date(2025, 3, 1), date(2025, 3, 5), 1, 10),
        ("B1", date(2025, 3, 7), None, 1, 0),
    ]
    expect(artifacts.bundle_history, expected, build_manifest=rows)


def test_bundle_contents(expect):
    rows = [
        build("E10", version="3"),
        build("E9", version="1"),
        build("E9", version="2"),
    ]
    rows += [build("Z", at=None, version=None), build("N", None, "?", component=None)]
    expected = [
        ("B1", "C1", 4, 40, 3, "E9", "2"),
        (None, None, 1, None, 1, "N", "1.0.0"),
    ]
    expect(artifacts.bundle_contents, expected, build_manifest=rows)


def test_recall_exposure(expect):
    rows = [
        build("bad", "gone"),
        build("bad", version="2"),
        make_withdrawal("bad"),
        build("fine", version="3"),
    ]
    rows += [build("A"), build("B", size="5"), build("C", "pending"), build("D", None)]
    expected = [("C1", "1.0.0", 1, 4, 1, 1, 15), ("C1", "2", 1, 0, 0, 0, 0)]
    expect(
        artifacts.recall_exposure,
        expected,
        build_manifest=rows,
        stored_receipts=[make_receipt("B1"), make_receipt("gone")],
    )


def test_size_growth_of_exactly_20_percent_is_not_a_regression(expect):
    version_sizes = [
        ("1.8.0", 100),
        ("1.9.0", 120),
        ("1.9.0", 900),
        ("1.09.5", 1),
        ("1.9.5", 0),
        ("1.10.0", 150),
    ]
    rows = [
        build(str(i), size=str(size), version=version)
        for i, (version, size) in enumerate(version_sizes)
    ]
    expect(
        artifacts.size_regressions,
        [("C1", "1.10.0", 150, "1.9.0", 120, 0.25)],
        build_manifest=rows,
    )


def test_withdrawal_rates(expect):
    rows = [
        *map(build, "ABCDE"),
        build("F", component=None),
        make_withdrawal("A", at=march_timestamp(1)),
        make_withdrawal("A"),
    ]
    rows += [
        make_withdrawal("B", at=march_timestamp(1, "12:01:00")),
        make_withdrawal("C", at=march_timestamp(1, "11:59:59")),
        make_withdrawal("D", at=""),
    ]
    expected = [("C1", 5, 4, 0.8, 2, 0, 60), (None, 1, 0, 0.0, 0, None, None)]
    expect(artifacts.withdrawal_rates, expected, build_manifest=rows)


def test_storage_rollup(expect):
    april = "2025-04-01T00:00:00Z"
    rows = [
        build("A", at=march_timestamp(31, "23:59:59")),
        build("B", size="5", at=april),
        build("C", None, "?", april, None),
    ]
    expected = [
        ("COMPONENT_MONTH", "C1", "2025-03", 1, 1, 10, 10),
        ("COMPONENT_MONTH", "C1", "2025-04", 1, 1, 5, 15),
        ("COMPONENT_MONTH", None, "2025-04", 1, 0, 0, 0),
        ("COMPONENT", "C1", None, 2, 1, 15, None),
        ("COMPONENT", None, None, 1, 0, 0, None),
        ("MONTH", None, "2025-03", 1, 1, 10, 10),
        ("MONTH", None, "2025-04", 2, 1, 5, 15),
        ("TOTAL", None, None, 3, 1, 15, None),
    ]
    expect(
        artifacts.storage_rollup,
        expected,
        build_manifest=[*rows, build("undated", at=None)],
    )


def test_signing_key_exposure_and_assignment(expect):
    tables = {
        "build_manifest": [
            build("A"),
            build("B"),
            build("C", "B2", "?"),
            build("D", "new"),
            build("E", None),
        ],
        "stored_receipts": [
            make_receipt("B1", "revoked"),
            make_receipt("gone", "revoked"),
            make_receipt("B2", "Current"),
        ],
        "signing_keys": KEYS,
    }
    unused_keys = [
        ("current", "CURRENT", 0, 0, 0, 0),
        ("staged", "INACTIVE", 0, 0, 0, 0),
    ]
    used_keys = [
        ("revoked", "REVOKED", 2, 1, 2, 20),
        ("Current", "UNKNOWN", 1, 1, 1, 0),
    ]
    expect(publishing.key_exposure, unused_keys + used_keys, **tables)
    expect(
        steps.key_stamp,
        [("B1", "revoked"), ("B2", "Current"), ("new", "current")],
        **tables,
    )


def test_ledger_file_check(expect):
    records = {
        "p": {"publication_id": "p", "request_token": "t"},
        "q": {"request_token": "u"},
    }
    inconsistent_ledger = json.dumps(
        {
            "publications": records,
            "tokenIndex": {"t": "p", "x": "p", "y": "gone", "z": 5},
        }
    )
    files = [
        ("mixed", inconsistent_ledger),
        ("bare", '{"publications":null}'),
        ("lost", None),
        ("empty", ""),
    ]
    expected = [
        ("mixed", "READABLE", 2, 4, 2, 1, 1, 1),
        ("bare", "READABLE", *[0] * 6),
        ("lost", "MISSING", *[0] * 6),
    ]
    expect(
        ledgers.ledger_file_check,
        [*expected, ("empty", "CORRUPT", *[None] * 6)],
        ledger_files=files,
    )


def test_receipt_ledger_reconciliation(expect):
    cases = {
        "MATCH": {},
        "ID_DIFFERS": {"publication_id": "q", "descriptor": "e"},
        "DESCRIPTOR_DIFFERS": {"descriptor": "d ", "status": "x"},
        "STATUS_DIFFERS": {"status": "published"},
    }
    receipts = [
        make_receipt("alone"),
        *(
            make_receipt(name, token="t", **overrides)
            for name, overrides in cases.items()
        ),
    ]
    expected = [
        ("t", name, overrides.get("publication_id", "p"), "p", name)
        for name, overrides in cases.items()
    ]
    expected += [
        ("token-alone", "alone", "p", None, "RECEIPT_ONLY"),
        ("u", None, None, "r", "LEDGER_ONLY"),
    ]
    ledger = [("t", "p", "PUBLISHED", "d"), ("u", "r", "PUBLISHED", "d")]
    expect(
        ledgers.receipts_ledger_match,
        expected,
        stored_receipts=receipts,
        gateway_ledger=ledger,
    )


def test_descriptor_drift_and_duplicate_publications(expect):
    cases = {
        "token-B1": (descriptor("B1", 1, 10), "B1", "CURRENT", 0, 0),
        "b": (descriptor("B1", 1, 10), "B1", "CURRENT", 0, 0),
        "Z": (descriptor("B1", 3, -(2**63)), "B1", "STALE", -2, None),
        "c": (descriptor("B1", 1.0, 10), None, "UNREADABLE", None, None),
        "d": (descriptor("b1", 1, 10), "b1", "NOT_PUBLISHABLE", None, None),
    }
    ledger = [
        (token, f"id {token}", "PUBLISHED", case[0]) for token, case in cases.items()
    ]
    expected = [(token, *case[1:]) for token, case in cases.items()]
    expect(
        ledgers.ledger_descriptor_audit,
        expected,
        gateway_ledger=ledger,
        build_manifest=[build("A")],
    )
    expect(
        ledgers.double_publications,
        [("B1", 4, 3, "id token-B1", "Z")],
        gateway_ledger=ledger,
    )


def test_outage_requires_three_consecutive_failures(expect):
    attempts = [
        make_attempt(1, "A", 500),
        make_attempt(2, "A", 503),
        make_attempt(2, "A", 503),
        make_attempt(3, "A"),
        make_attempt(4, "C", 499),
    ]
    attempts += [
        make_attempt(10, "A", None, day=2),
        make_attempt(20, "B", 429),
        make_attempt(30, "B", 500, day=1),
        make_attempt(31, "B"),
    ]
    expect(
        deliveries.delivery_outages,
        [(10, 30, 3, 2, march_noon(1), march_noon(2), 1)],
        delivery_log=attempts,
    )


def test_release_includes_records_at_publication_time(expect):
    rows = [
        build("A"),
        make_withdrawal("A", at=march_timestamp(2)),
        build("B", at=march_timestamp(2)),
        make_withdrawal("B", at=march_timestamp(2, "12:00:01")),
    ]
    rows += [
        build("C", at=march_timestamp(2, "12:00:01")),
        build("D", "B2"),
        build("E", "B2", at=None),
    ]
    attempts = [
        make_attempt(1, "B1", 500, 1),
        make_attempt(2, "B1", day=3),
        make_attempt(3, "B1", day=2, signed=descriptor("B1", 1, 10)),
    ]
    tables = {
        "build_manifest": rows,
        "delivery_log": [
            *attempts,
            make_attempt(4, "B2", day=2),
            make_attempt(5, "bare", day=2),
        ],
    }
    expected_lead_times = [
        ("B1", march_noon(2), 2, 1, march_noon(2), 0),
        ("B2", march_noon(2), 1, 0, march_noon(1), 86_400),
    ]
    expect(
        deliveries.publish_lead_time,
        [*expected_lead_times, ("bare", march_noon(2), 0, 0, None, None)],
        **tables,
    )
    expected_provenance = [
        ("B1", "p3", march_noon(2), "B", "C1", "1.0.0", 10, True, True),
        ("B2", "p4", march_noon(2), "D", "C1", "1.0.0", 10, False, False),
        ("bare", "p5", march_noon(2), *[None] * 5, False),
    ]
    expect(deliveries.release_provenance, expected_provenance, **tables)


def test_report_masking_and_golden_comparison(expect):
    lines = (
        report(1, "golden", "RECEIPT=a X")
        + report(1, "first", "RECEIPT=b=c X")
        + report(3, "second", "RECEIPT= X")
    )
    masked_lines = [
        (*line[:3], text)
        for line, text in zip(lines, ["RECEIPT=<id> X", "RECEIPT=<id> X", "RECEIPT= X"])
    ]
    expect(steps.report_mask, masked_lines, saved_reports=lines)
    lines += report(2, "golden", "a", "b", "c") + report(2, "first", "a", "b ")
    expected = [
        (1, 1, 1, 0, *[None] * 3, True),
        (2, 3, 2, 2, 2, "b", "b ", False),
        (3, 0, 0, 0, *[None] * 3, True),
    ]
    expect(reports.report_golden_check, expected, saved_reports=lines)


def test_report_rerun_diff(expect):
    lines = report(1, "first", "same", "moved", "gone", "twice") + report(
        2, "golden", "ignored"
    )
    lines += report(1, "second", "same", "new", "moved", "twice", "twice")
    changes = [
        (1, "moved", 1, 1, "MOVED"),
        (1, "gone", 1, 0, "REMOVED"),
        (1, "new", 0, 1, "ADDED"),
    ]
    expect(
        reports.report_rerun_diff,
        [*changes, (1, "twice", 1, 2, "RECOUNTED")],
        saved_reports=lines,
    )
