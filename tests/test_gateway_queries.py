"""Tests that compare queries over raw requests with a sequential reference implementation of the gateway."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from shipseal.plans import gateway, steps, streams
from tests import brute_force
from tests.brute_force import group_by, sha256
from tests.support import assert_same_rows, running_ahead


@pytest.fixture(scope="module", autouse=True)
def head_start(awkward, sample):
    slow_queries = (
        streams.admit_stream,
        gateway.admit_resume,
        streams.rejection_rate_stream,
        gateway.unguessable_receipts,
    )
    audit_queries = (
        gateway.token_outcomes,
        gateway.replay_conflicts,
        gateway.signature_reuse,
        gateway.sender_key_adoption,
    )
    with running_ahead(
        [(awkward, query) for query in slow_queries + audit_queries]
        + [(sample, query) for query in audit_queries]
    ):
        yield


def assert_valid_publication_ids(rows):
    """Assert that tokens map one-to-one to publication IDs, each the prior ID or, if none, a well-formed new ID."""
    token_id_pairs = {
        (row.request_token, row.publication_id) for row in rows if row.publication_id
    }
    assert (
        len(token_id_pairs)
        == len(dict(token_id_pairs))
        == len(set(dict(token_id_pairs).values()))
    )
    for row in rows:
        if row.publication_id and row.publication_id != row.prior_id:
            assert row.prior_id is None and re.fullmatch(
                "pub_[0-9a-f]{24}", row.publication_id
            )


def test_validation(dataset):
    json_types = {
        str: "string",
        dict: "object",
        list: "array",
        bool: "boolean",
        float: "number",
    }
    expected = [
        (r.seq, r.error, r.token, None if r.error else json_types[type(r.descriptor)])
        for r in brute_force.requests(dataset)
    ]
    assert_same_rows(dataset.run(gateway.validate_submissions), expected)


def test_canonical_payloads(dataset):
    valid_requests = brute_force.valid_requests(dataset)
    expected = [
        (r.seq, not isinstance(r.descriptor, str), r.payload, len(r.payload.encode()))
        for r in valid_requests
    ]
    assert_same_rows(dataset.run(gateway.canonical_payloads), expected)


def test_payload_fingerprints(dataset):
    occurrences = [
        (r.payload, r.token, True) for r in brute_force.valid_requests(dataset)
    ]
    occurrences += [
        (entry.descriptor, entry.request_token, False)
        for entry in dataset.rows("gateway_ledger")
    ]
    expected = []
    for payload, group in group_by(
        occurrences, lambda occurrence: occurrence[0]
    ).items():
        _, tokens, submitted = zip(*group)
        expected.append(
            (
                sha256(payload),
                len(payload.encode()),
                sum(submitted),
                submitted.count(False),
                len(set(tokens)),
            )
        )
    assert_same_rows(dataset.run(gateway.payload_fingerprints), expected)


def test_signature_verification_matches_openssl(dataset):
    rows = dataset.run(gateway.verify_signatures)
    expected = [
        (r.seq, r.trusted, not r.trusted) for r in brute_force.valid_requests(dataset)
    ]
    assert_same_rows(
        [(row.seq, row.trusted, bool(row.detail)) for row in rows], expected
    )


def test_signature_forensics(dataset):
    expected = [
        (seq, *finding) for seq, finding in brute_force.forensics(dataset).items()
    ]
    assert_same_rows(dataset.run(gateway.signature_forensics), expected)


def test_admission(dataset):
    status_codes = {"ACCEPTED": 200, "REPLAYED": 200, "PAYLOAD_TOO_LARGE": 413}
    expected = [
        (
            r.seq,
            r.token,
            r.outcome,
            status_codes.get(r.outcome, 400),
            r.published,
            r.prior_id,
        )
        for r in brute_force.requests(dataset)
    ]
    rows = dataset.run(gateway.admit_submissions)
    assert_same_rows(
        [(*row[:4], row.publication_id is not None, row.prior_id) for row in rows],
        expected,
    )
    assert_valid_publication_ids(rows)


def test_streaming_admission(awkward):
    rows = awkward.run(streams.admit_stream)
    expected = [
        (r.seq, r.token, r.outcome, r.published, r.prior_id)
        for r in brute_force.requests(awkward)
    ]
    assert_same_rows(
        [(*row[:3], row.publication_id is not None, row.prior_id) for row in rows],
        expected,
    )
    assert_valid_publication_ids(rows)


def expected_final_ledger(dataset):
    entries = [
        (e.request_token, "PUBLISHED", e.descriptor, None)
        for e in dataset.rows("gateway_ledger")
    ]
    accepted = [r for r in brute_force.requests(dataset) if r.outcome == "ACCEPTED"]
    return entries + [(r.token, "PUBLISHED", r.payload, r.seq) for r in accepted]


def test_ledger_after_interrupted_and_replayed_batches(awkward):
    rows = awkward.run(gateway.admit_resume)
    assert_same_rows(
        [(row.request_token, *row[3:]) for row in rows], expected_final_ledger(awkward)
    )
    assert_valid_publication_ids(rows)


def test_independent_ledgers_generate_distinct_stable_ids(awkward):
    rows = awkward.run(gateway.unguessable_receipts)
    prior_ids = {
        entry.request_token: entry.publication_id
        for entry in awkward.rows("gateway_ledger")
    }
    valid_counts = Counter(
        r.token for r in brute_force.requests(awkward) if not r.error
    )
    expected = [
        (token, prior_ids.get(token), token in prior_ids, valid_counts[token], 0)
        for token, *_ in expected_final_ledger(awkward)
    ]
    assert_same_rows([(*row[:2], *row[4:]) for row in rows], expected)
    generated_ids = [
        pub_id
        for row in rows
        for pub_id in (row.id_a, row.id_b)
        if pub_id != row.prior_id
    ]
    assert len(set(generated_ids)) == 2 * (len(rows) - len(prior_ids)) > 0
    assert all(re.fullmatch("pub_[0-9a-f]{24}", pub_id) for pub_id in generated_ids)


def test_token_outcomes(dataset):
    ledger_tokens = {entry.request_token for entry in dataset.rows("gateway_ledger")}
    expected = []
    for token, attempts in group_by(
        (r for r in brute_force.requests(dataset) if r.token), lambda r: r.token
    ).items():
        outcomes = [r.outcome for r in attempts]
        counts = (
            sum(bool(r.error) for r in attempts),
            outcomes.count("UNTRUSTED_SIGNATURE"),
            outcomes.count("REPLAYED"),
        )
        accepted = [
            (r.seq, attempt_number)
            for attempt_number, r in enumerate(attempts, 1)
            if r.outcome == "ACCEPTED"
        ]
        state = (
            "KNOWN" if token in ledger_tokens else "PUBLISHED" if accepted else "STUCK"
        )
        expected.append(
            (
                token,
                len(attempts),
                *counts,
                *(accepted[0] if accepted else (None, None)),
                outcomes[-1],
                state,
            )
        )
    assert_same_rows(dataset.run(gateway.token_outcomes), expected)


def test_replay_conflicts(dataset):
    expected = [
        (
            r.seq,
            r.token,
            r.payload,
            r.published_text,
            r.payload != r.published_text,
            r.trusted,
        )
        for r in brute_force.requests(dataset)
        if r.outcome == "REPLAYED" and (r.payload != r.published_text or not r.trusted)
    ]
    assert_same_rows(dataset.run(gateway.replay_conflicts), expected)


def test_signature_reuse(dataset):
    expected = []
    for signature, requests in group_by(
        brute_force.valid_requests(dataset), lambda r: r.signature
    ).items():
        tokens = {r.token for r in requests}
        senders = {r.sender for r in requests} - {None}
        accepted_count = sum(r.outcome == "ACCEPTED" for r in requests)
        if len(tokens) > 1:
            first_use = requests[0].seq, requests[0].token
            expected.append(
                (
                    sha256(signature),
                    len(requests),
                    len(tokens),
                    len(senders),
                    *first_use,
                    accepted_count,
                )
            )
    assert_same_rows(dataset.run(gateway.signature_reuse), expected)


def test_key_adoption(dataset):
    findings = brute_force.forensics(dataset)
    expected = []
    for sender, requests in group_by(
        brute_force.valid_requests(dataset), lambda r: r.sender
    ).items():
        current, revoked = (
            [r.seq for r in requests if findings[r.seq][0] == kind]
            for kind in ("TRUSTED", "REVOKED_KEY")
        )
        switch_seq = min(
            (seq for seq in current if revoked and seq > max(revoked)), default=None
        )
        state = (
            "CURRENT_ONLY"
            if not revoked
            else "STILL_REVOKED" if switch_seq is None else "SWITCHED"
        )
        if sender is not None and (current or revoked):
            expected.append(
                (
                    sender,
                    len(current),
                    len(revoked),
                    max(revoked, default=None),
                    switch_seq,
                    state,
                )
            )
    assert_same_rows(dataset.run(gateway.sender_key_adoption), expected)


def test_rejection_rates(awkward):
    windows = {}
    for request in (r for r in brute_force.requests(awkward) if r.received_at):
        event_time = request.received_at.replace(second=0, microsecond=0, tzinfo=None)
        for slide in range(4):
            windows.setdefault(
                event_time - timedelta(minutes=event_time.minute % 15 + 15 * slide), []
            ).append(request)
    expected = []
    for window_start, requests in windows.items():
        invalid = sum(bool(r.error) for r in requests)
        rejected = sum(not r.trusted for r in requests)
        expected.append(
            (
                window_start,
                len(requests),
                invalid,
                rejected - invalid,
                rejected / len(requests),
            )
        )
    assert_same_rows(awkward.run(streams.rejection_rate_stream), expected)


@pytest.mark.parametrize("sample_size", [5, 1000])
def test_spot_check(awkward, sample_size):
    by_day = group_by(
        brute_force.valid_requests(awkward),
        lambda r: r.received_at and r.received_at.date(),
    )
    rows = awkward.run(gateway.signature_spot_check, sample_size=sample_size)
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (day, len(group), min(len(group), sample_size))
            for day, group in by_day.items()
        ],
    )
    for row in (row for row in rows if row.sampled == row.submissions):
        assert (
            row.untrusted_share
            == sum(not r.trusted for r in by_day[row.day]) / row.submissions
        )


def test_spot_check_is_deterministic_and_within_tolerance(sample):
    rows = sample.run(gateway.signature_spot_check, sample_size=100)
    assert_same_rows(sample.run(gateway.signature_spot_check, sample_size=100), rows)
    valid_requests = brute_force.valid_requests(sample)
    estimate = sum(row.untrusted_share * row.submissions for row in rows)
    assert abs(estimate - sum(not r.trusted for r in valid_requests)) < 0.04 * len(
        valid_requests
    )


def test_heavy_hitter_tokens(dataset):
    counts = Counter(r.token for r in brute_force.requests(dataset) if r.token)
    expected = [
        (token, n, counts.total())
        for token, n in counts.items()
        if n >= 0.0075 * counts.total()
    ]
    assert_same_rows(dataset.run(gateway.approx_heavy_tokens), expected)


def test_individual_admission_steps(awkward):
    requests = brute_force.requests(awkward)
    accepted_seqs = {r.token: r.seq for r in requests if r.outcome == "ACCEPTED"}
    parsed = [
        (row.seq, row.sender, row.request_token, row.signature)
        for row in awkward.run(steps.submission_parse)
    ]
    assert_same_rows(
        parsed, [(r.seq, r.sender, r.token, r.signature) for r in requests]
    )
    rejected = [
        (r.seq, r.sender, r.token, 400)
        for r in requests
        if r.outcome == "UNTRUSTED_SIGNATURE"
    ]
    assert_same_rows([row[:4] for row in awkward.run(steps.trust_gate)], rejected)
    attempts = [
        (r.token, r.seq, accepted_seqs[r.token], r.outcome)
        for r in requests
        if r.token in accepted_seqs
    ]
    assert_same_rows(awkward.run(steps.first_accepted_wins), attempts)
    generated_ids = dict(awkward.run(steps.publication_id))
    assert generated_ids.keys() == accepted_seqs.keys() and len(
        set(generated_ids.values())
    ) == len(generated_ids)
    assert_same_rows(
        [(row.request_token, *row[2:]) for row in awkward.run(steps.ledger_append)],
        expected_final_ledger(awkward),
    )
