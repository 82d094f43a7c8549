"""Edge-case input tables. All data, including the malformed text, is synthetic and exists only for testing."""

import json
import random
from datetime import datetime, timedelta, timezone

from tests import brute_force
from tests.support import HEADER, body, build, make_withdrawal

START_TIME = datetime(2026, 1, 1, 23, 0, tzinfo=timezone.utc)
BUNDLE_IDS = [
    *(None, "", "B-10", "B-9", "b-9", "B-9 ", "RECEIPT=x %s"),
    *('q"\\u001B\\', "esc\x1b\x0b\t\x7f", "～", "\U0001f6f0"),
]
SIZES = [
    *("12", "012", "+12", " 12 ", "-5", "0", "0" * 25 + "7", "500"),
    *(None, "", "\t12", "12\n", "12.0", "1e3", "١٢", "9" * 20),
]
TIMESTAMPS = [
    *(
        f"2025-{day}T{time}Z"
        for day in ("01-31", "06-30", "07-01", "10-01")
        for time in ("00:00:00", "23:59:59")
    ),
    *(
        "1969-12-31T23:59:59Z",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T10:00:60Z",
    ),
    *("2025-03-01T10:00:00Z\n", "2025-03-01 10:00:00", "0000-01-01T00:00:00Z", None),
]
VERSIONS = [None, "", "1.9.0", "1.10.0", "01.2.3", "2.0.0", "2.0.0-rc1"]
RECORD_TYPES = ["BUILD"] * 14 + ["WITHDRAWAL"] * 2 + ["build", "WITHDRAWAL ", None]

CSV_FILES = {
    "plain": f"{HEADER}\nF1,N1,C,1,10,BUILD,,t\nF1,N1,C,1,010,BUILD,,t\nF2,,C,1,x,BUILD,,t\n",
    "overlap": f"{HEADER}\nF1,N1,C,1,10,BUILD,,t\nF3,N2,C,1,,BUILD,,t\nF4,N3,C,1,1,BUILD,,t",
    "late": f"{HEADER}\nW,N9,C,1,0,WITHDRAWAL,F4,t\nW,N9,C,1,0,WITHDRAWAL,solo,t\ngone,N4,C,1,1,BUILD,,t\n",
    "update": f"{HEADER}\nF5,twin-a,C,1,3,BUILD,,t\nF6,unsized,C,1,,BUILD,,t\nW,,,,,WITHDRAWAL,u1,\n",
    "marked crlf": f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\nF7, N5 ,a\rb,back\\,1,BUILD,,\r\n\n",
    "quoted+%41": f'"note",{HEADER}\n"a\n\nb","F8","N,""6""\r\n","","""",1,BUILD,"",t\n',
    "reordered": ",".join(reversed(HEADER.split(",")))
    + ",,x,x\nt,,BUILD,4,1,C,N7,F9,,,\n",
    "header only": HEADER,
    "missing": None,
    "empty": "",
    "blank": "\N{BYTE ORDER MARK}\n\r\n",
    "short header": "entry_id,bundle_id\na,b\n",
    "doubled column": f"{HEADER},version\n1,2,3,4,5,6,7,8,9\n",
    "padded header": f" {HEADER}\n1,2,3,4,5,6,7,8\n",
    "short record": f"{HEADER}\n1,2,3,4,5,6,7,8\n1,2,3\n",
    "long record": f"{HEADER}\n1,2,3,4,5,6,7,8,\n",
    "spaces for a line": f"{HEADER}\n \n",
    "open quote": f'{HEADER}\n1,2,3,4,5,6,7,"8\n',
    "stray quote": f'{HEADER}\n1,2,3,4,5,6,7,a"b"\n',
    "after quote": f'{HEADER}\n1,2,3,4,5,6,7,"a"b\n',
}


def _make_manifest(rng):
    ids = [None, "", *(f"E{n}" for n in range(120))]
    rows = [
        tuple(
            map(
                rng.choice,
                (
                    ids,
                    BUNDLE_IDS,
                    [None, "", "C1", "C2"],
                    VERSIONS,
                    SIZES,
                    RECORD_TYPES,
                    ids + [None] * 60,
                    TIMESTAMPS,
                ),
            )
        )
        for _ in range(400)
    ]
    rows += rng.sample(rows, 40)
    rows += [
        build("solo", "solo"),
        build("gone", "emptied"),
        make_withdrawal("gone", "elsewhere", "2025-01-01T00:00:00Z"),
    ]
    rows += [
        make_withdrawal("W-gone", "no builds"),
        make_withdrawal("never logged"),
        build("u1", "unsized", "n/a"),
    ]
    rows += [
        build(f"h{n}", "huge", str(size), component="H")
        for n, size in enumerate([2**62, 2**53 + 1, -(2**61)])
    ]
    for bundle_id, sizes in {
        "twin-a": "112",
        "twin-b": "211",
        "twin-c": "121",
        "near": "122",
        "same total": "13",
    }.items():
        rows += [
            build(f"{bundle_id}{n}", bundle_id, size, component=None)
            for n, size in enumerate(sizes)
        ]
    rows += [
        build("s1", "swap-a", component="x", version=None),
        build("s2", "swap-b", component=None, version="x"),
    ]
    for version, size in {
        "1.2.0": 100,
        "1.9.0": 120,
        "1.10.0": 145,
        "1.10.1": 10,
        "999999999.0.0": 13,
    }.items():
        rows.append(
            build(f"v{version}", "growing", str(size), component="G", version=version)
        )
    rows += [build(f"link{n}", "chain", follows=f"link{n - 1}") for n in range(1, 20)]
    return rows + [
        build("self", "chain", follows="self"),
        build("tail", "chain", follows="self"),
    ]


def _make_receipts(bundle_totals):
    def make_row_with_overrides(bundle_id, **overrides):
        descriptor = brute_force.descriptor(
            bundle_id, *bundle_totals.get(bundle_id, (1, 1))
        )
        defaults = dict(
            token=f"token-{bundle_id}",
            id=f"pub-{bundle_id}",
            status="PUBLISHED",
            key="current",
            text=descriptor,
        )
        return bundle_id, *{**defaults, **overrides}.values()

    return [
        make_row_with_overrides("B-10"),
        make_row_with_overrides("huge"),
        make_row_with_overrides("emptied", key="revoked"),
        make_row_with_overrides("esc\x1b\x0b\t\x7f", key="revoked"),
        make_row_with_overrides("\uff5e", key="revoked", text="{"),
        make_row_with_overrides(
            "\U0001f6f0", status="published", key="unheard of", text="[1.0]"
        ),
        make_row_with_overrides(
            "solo",
            token="token-B-10",
            text='{"total_bytes":1e1,"bundle_id":"sol\\u006f","artifact_count":1.0}',
        ),
        make_row_with_overrides(
            "twin-a",
            key="staged",
            text='{"artifact_count":3,"bundle_id":"twin-a","total_bytes":"4"}',
        ),
        make_row_with_overrides(
            "twin-b",
            id="",
            text='{"artifact_count":9,"artifact_count":3,"bundle_id":"twin-b","total_bytes":4}',
        ),
        make_row_with_overrides(
            "twin-c",
            text='{"artifact_count":3,"bundle_id":"twin-c","more":null,"total_bytes":4}',
        ),
        make_row_with_overrides(
            "near", text='{"artifact_count":3.5,"bundle_id":"near","total_bytes":5}'
        ),
        make_row_with_overrides(
            "swap-a",
            text='{"artifact_count":true,"bundle_id":"swap-a","total_bytes":10}',
        ),
        make_row_with_overrides(
            "swap-b",
            text='{"artifact_count":1,"bundle_id":"swap-b","total_bytes":10}\n',
        ),
    ]


def _make_ledger(receipts):
    descriptors_by_token = {
        "token-chain": '{"artifact_count":1,"bundle_id":"chain","total_bytes":-3}',
        "by hand 1": '{"bundle_id":"ch\\u0061in","artifact_count":21,"total_bytes":210,"note":[]}',
        "by hand 2": '{"artifact_count":21.0,"bundle_id":"chain","total_bytes":210}',
        "by hand 3": '{"artifact_count":1,"bundle_id":"solo","total_bytes":-9223372036854775808}',
        "by hand 4": '{"artifact_count":1,"bundle_id":"solo","total_bytes":9223372036854775808}',
        "by hand 5": '{"artifact_count":1,"bundle_id":7,"total_bytes":1}',
        "by hand 6": '{"artifact_count":1,"bundle_id":"solo","total_bytes":1},',
        "token-\uff5e@current": "an earlier attempt to publish again",
        'known "\\\0\x1f\u2028\U0001f6f0': "line\nbreak \\u001F \x1f",
        "known": "",
    }
    entries = [
        (token, f"pub-{bundle_id}", "PUBLISHED", descriptor)
        for bundle_id, token, *_, descriptor in receipts
        if bundle_id != "solo"
    ]
    return entries[:-1] + [
        (token, f"pub_{n:024x}", "PUBLISHED", descriptor)
        for n, (token, descriptor) in enumerate(descriptors_by_token.items())
    ]


def _make_ledger_files():
    def make_publication(publication_id, token, descriptor="d"):
        return {
            "publication_id": publication_id,
            "request_token": token,
            "status": "PUBLISHED",
            "descriptor": descriptor,
        }

    inconsistent_ledger = {
        "publications": {
            "p1": make_publication("p1", "t1", "other"),
            "p2": make_publication("elsewhere", "t2"),
            "p3": make_publication("p3", "t3", {"not": "text"}),
            "p4": make_publication("p4", "unlisted"),
            "p5": make_publication("p5", "known"),
            "7": make_publication(7, 7),
            "": {},
        },
        "tokenIndex": {
            "t1": "p1",
            "t2": "p2",
            "t3": "p3",
            "known": "p5",
            "7": 7,
            "a.b": "p1",
            "x": "gone",
            "y": None,
        },
    }
    bulk_publications = {
        f"m{n}": make_publication(f"m{n}", f"many-{n}") for n in range(80)
    }
    documents = [
        json.dumps(
            {
                "publications": {"p1": make_publication("p1", "t1")},
                "tokenIndex": {"t1": "p1"},
            },
            indent=2,
        ),
        json.dumps(
            {
                "publications": {"p1": make_publication("p1", "t1")},
                "tokenIndex": {"t1": "p1"},
            }
        ),
        json.dumps(inconsistent_ledger),
        json.dumps(
            {
                "publications": bulk_publications,
                "tokenIndex": {
                    record["request_token"]: key
                    for key, record in bulk_publications.items()
                },
            }
        ),
        '{"publications":3,"publications":{"p":7,"p":{"request_token":1,"request_token":"b"}},"tokenIndex":{"b":"p"}}',
        *(None, "{}", '{"publications":null}', '{"tokenIndex":{"t":"p"}}'),
        *("", " ", "[]", "null", '{"publications":{"p":{}'),
        *(
            '{"publications":[]}',
            '{"tokenIndex":"{}"}',
            '{"publications":{"p":null}}',
            '{"publications":{},}',
            "{} {}",
        ),
    ]
    return [(f"ledger-{n:02d}.json", text) for n, text in enumerate(documents)]


def _make_request_bodies(keyring):
    sign = keyring.sign
    raw_json = '{"b":1.0,"a":{"9":1e3,"10":[2,-0.0,1E21,1e999,1e-7],"z":null,"z":"\\ud800\\u001F"},"～":0,"\U0001f6f0":{}}'
    canonical_json = brute_force.canonical(brute_force.parse_json(raw_json))
    size_limit_body = body("d", sign("d"), "at limit")
    return [
        body("d", sign("d", "revoked"), "retried"),
        body("d", "", "retried"),
        body("d", sign("d"), "retried"),
        body("other", sign("other"), "retried"),
        body("d", "junk", "retried"),
        body(None, "junk", "retried"),
        body("d", "junk", "known"),
        body("", sign(""), "known"),
        body("", sign(""), "empty payload"),
        body("d", sign("d"), "Retried"),
        body("d", sign("d", "current", "-noattr"), "no attributes"),
        body("d", sign("d", "current", "-nocerts"), "no certificate"),
        body("d", sign("d", "current", "-keyid"), "by key id"),
        body("d", sign("d", "current", "-stream"), "indefinite lengths"),
        body("d", sign("d", "revoked", "-keyid", "-nocerts"), "revoked by key id"),
        body("d", sign("d", "delegate", issuer="current"), "chained"),
        body("d", sign("d", "staged"), "staged"),
        body("d", sign("d", "stranger"), "same subject"),
        body("d", sign("d").replace("\n", "\r\n"), "crlf"),
        body("d", sign("d")[:400], "cut"),
        body("d", sign("d")[:410] + "\n-----END CMS-----\n", "cut inside"),
        body("d\n", sign("d"), "added byte"),
        body("d\r\n\0", sign("d\r\n\0"), "binary"),
        body("x", sign("d", "current", "-nodetach"), "attached other content"),
        body("x", sign("d", "revoked"), "revoked and altered"),
        body(
            "a\udc00\\ud800\U0001f6f0",
            sign("a\ufffd\\ud800\U0001f6f0"),
            "lone surrogate",
        ),
        body(False, sign("false"), "false"),
        body(0, sign("0"), "zero"),
        body([], sign("[]"), "array"),
        body(canonical_json, sign(canonical_json), "canonical text"),
        body("?", sign(canonical_json), "structured").replace('"?"', raw_json),
        '\r\n {"request_token":"draft",'
        + body("d", sign("d"), "last name counts")[1:]
        + "\t",
        size_limit_body.ljust(2**20),
        size_limit_body.ljust(2**20 + 1),
        body("d", sign("d"), 5),
        body("d", {"pem": "x"}, "object signature"),
        *(
            body("d", sign("d"), "t") + suffix
            for suffix in (" ok", ",", "]", ',"x"]', "{}", "\x0c")
        ),
        *(
            None,
            "",
            " ",
            "[]",
            "null",
            "5",
            '"text"',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\t"}',
            '{"a":1,}',
        ),
        *(
            "\N{BYTE ORDER MARK}{}",
            '{"a":"\\u\u0130\u0130\u0134\u0131"}',
            '{"Request_Token":"t"}',
        ),
        *[body("d", sign("d", "revoked"), "storm")] * 30,
    ]


def _make_submissions(rng, keyring):
    offsets = [
        0,
        1,
        600,
        1200,
        1800.000001,
        2400,
        2700,
        3300,
        3599.999999,
        3600,
        9000,
        86_400,
        172_800,
    ]
    timestamps = [None, *(START_TIME + timedelta(seconds=offset) for offset in offsets)]
    senders = [None, "", "agent", "Agent"]
    rows = [
        (7 * n - 20, rng.choice(timestamps), rng.choice(senders), request_body)
        for n, request_body in enumerate(_make_request_bodies(keyring))
    ]
    return rng.sample(rows, len(rows))


def _make_delivery_log(rng):
    rows = []
    for attempt in range(-5, 150):
        bundle_id = rng.choice(BUNDLE_IDS + ["unknown"])
        token = f"token-{bundle_id}"
        receipt = {
            "publication_id": f"pub{attempt}",
            "request_token": token,
            "status": "PUBLISHED",
        }
        receipt_overrides = [{}] * 8 + [
            {"publication_id": ""},
            {"publication_id": 1},
            {"request_token": "x"},
            {"error": "also"},
        ]
        responses = [
            json.dumps({**receipt, **override}) for override in receipt_overrides
        ]
        responses += [responses[0] + "x", '{"status":1,' + responses[0][1:]]
        responses += [None, "", "<html>", "[]", '{"error":5}', '{"error":"NO"}']
        sent_at = rng.choice(
            [
                None,
                START_TIME,
                datetime(2025, 7, 1, 0, 0, 0, rng.choice([0, 999_999]), timezone.utc),
            ]
        )
        http_status = rng.choice(
            [None, None, 199, 200, 200, 200, 299, 300, 400, 429, 499, 500, 503, 503]
        )
        key_id = rng.choice([None, "k", "k"])
        rows.append(
            (
                attempt * 3,
                sent_at,
                bundle_id,
                token,
                key_id,
                "d",
                http_status,
                rng.choice(responses),
            )
        )
    rows.append((999, START_TIME, None, token, "k", "d", 200, json.dumps(receipt)))
    rows += rng.sample(rows, 30)
    return rng.sample(rows, len(rows))


def _make_saved_reports(rng):
    lines = [
        "a",
        "a",
        "a ",
        "",
        "x RECEIPT=1 y",
        "x RECEIPT=2\t3 y",
        "x RECEIPT= y",
        "RECEIPT=1 RECEIPT=\n",
    ]
    rows = [
        (0, "golden", 1, "RECEIPT=x"),
        (0, "first", 1, "RECEIPT=1"),
        (0, "second", 1, "RECEIPT=1"),
        (1, "?", 1, ""),
    ]
    for run_id in range(2, 30):
        for report_type in rng.sample(
            ["golden", "first", "second"], rng.choice([1, 2, 3, 3])
        ):
            rows += [
                (run_id, report_type, line_number, rng.choice(lines))
                for line_number in rng.sample(range(1, 5), 3)
            ]
    return rows


def make_tables(keyring):
    rng = random.Random(7)
    manifest = _make_manifest(rng)
    receipts = _make_receipts(brute_force.aggregate_bundle_totals(manifest))
    signing_keys = [
        keyring.key_row(name, name) for name in ("current", "revoked", "staged")
    ]
    signing_keys.append(("no algorithm", "", "x", "current", "unreadable"))
    signing_keys.append(("staged twice", *keyring.key_row("staged", "Current")[1:]))
    return {
        "build_manifest": manifest,
        "manifest_files": list(CSV_FILES.items()),
        "signing_keys": signing_keys,
        "stored_receipts": receipts,
        "gateway_ledger": _make_ledger(receipts),
        "ledger_files": _make_ledger_files(),
        "submissions": _make_submissions(rng, keyring),
        "delivery_log": _make_delivery_log(rng),
        "saved_reports": _make_saved_reports(rng),
    }
