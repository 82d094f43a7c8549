"""Row-by-row reference implementation that uses the openssl CLI for cryptography. Shares no code with the library."""

import hashlib
import json
import math
import re
import tempfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

from tests.support import HEADER, run_openssl

COLUMNS = HEADER.split(",")
INVALID_JSON = object()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def parse_size(text):
    size = int(text) if text and re.fullmatch(r" *[+-]?[0-9]+ *", text) else None
    return size if size is not None and -(2**63) <= size < 2**63 else None


def deduplicate_records(rows):
    return {(*row[:4], parse_size(row[4]), *row[5:]) for row in rows}


def get_active_builds(rows):
    records = [
        SimpleNamespace(**dict(zip(COLUMNS, record)))
        for record in deduplicate_records(rows)
    ]
    withdrawn_ids = {
        r.supersedes_id
        for r in records
        if r.record_type == "WITHDRAWAL" and r.supersedes_id
    }
    excluded_ids = withdrawn_ids | {None} if withdrawn_ids else set()
    return [
        r
        for r in records
        if r.record_type == "BUILD" and r.entry_id not in excluded_ids
    ]


def aggregate_bundle_totals(rows):
    totals = {}
    for bundle_id, builds in group_by(
        get_active_builds(rows), lambda r: r.bundle_id
    ).items():
        sizes = [r.size_bytes for r in builds if r.size_bytes is not None]
        totals[bundle_id] = (len(builds), sum(sizes) if sizes else None)
    return totals


def manifest(dataset):
    return [tuple(vars(row).values()) for row in dataset.rows("build_manifest")]


def descriptor(bundle_id, artifact_count, total_bytes):
    fields = {
        "artifact_count": artifact_count,
        "bundle_id": bundle_id,
        "total_bytes": total_bytes or 0,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def current_key(dataset):
    (key,) = (
        k
        for k in dataset.rows("signing_keys")
        if k.status == "current" and k.key_id and k.algorithm
    )
    return key


def parse_csv_rows(content):
    """Parse CSV content into manifest rows, or return None if the file is invalid."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    rows, fields, field, state, pos = [], [], "", "start", 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        pair = text[pos : pos + 2]
        if state == "quoted":
            if not char:
                return None
            state = "closed" if char == '"' and pair != '""' else state
            field += char if state == "quoted" else ""
            pos += pair == '""'
        elif char in ("", ",", "\n") or pair == "\r\n":
            is_blank_line = char != "," and not fields and state == "start"
            fields = [*fields, field or None]
            field = ""
            state = "start"
            if char != ",":
                rows, fields = rows if is_blank_line else [*rows, fields], []
            pos += pair == "\r\n"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = field + char, "plain"
        pos += 1
    if (
        not rows
        or any(rows[0].count(name) != 1 for name in COLUMNS)
        or len(set(map(len, rows))) > 1
    ):
        return None
    return [tuple(row[rows[0].index(name)] for name in COLUMNS) for row in rows[1:]]


def exported_rows(dataset):
    return [
        row
        for file in dataset.rows("manifest_files")
        for row in parse_csv_rows(file.content) or []
    ]


def parse_json(text, parse_int=float):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=parse_int)
    except ValueError:
        return INVALID_JSON


def format_js_number(value):
    """Format a number per ECMA-262 Number::toString, with infinities serialized as JSON null."""
    if math.isinf(value) or value == 0:
        return "0" if value == 0 else "null"
    shortest = next(
        text
        for precision in range(17)
        if float(text := f"{abs(value):.{precision}e}") == abs(value)
    )
    decimal_pos = int(shortest.split("e")[1]) + 1
    digits = repr(abs(value)).split("e")[0].replace(".", "").strip("0")
    if len(digits) <= decimal_pos <= 21:
        text = digits.ljust(decimal_pos, "0")
    elif 0 < decimal_pos <= 21:
        text = f"{digits[:decimal_pos]}.{digits[decimal_pos:]}"
    elif -6 < decimal_pos <= 0:
        text = "0." + "0" * -decimal_pos + digits
    else:
        text = f"{digits[0]}.{digits[1:]}".rstrip(".") + f"e{decimal_pos - 1:+d}"
    return "-" + text if value < 0 else text


def canonical(value):
    if isinstance(value, dict):
        keys = sorted(
            value,
            key=lambda key: list(
                memoryview(key.encode("utf-16", "surrogatepass")).cast("H")
            ),
        )
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, str):
        return (
            '"'
            + "".join(
                json.dumps(c, ensure_ascii=0xD800 <= ord(c) <= 0xDFFF)[1:-1]
                for c in value
            )
            + '"'
        )
    return format_js_number(value) if isinstance(value, float) else json.dumps(value)


def _normalize_string(value):
    return (
        value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if isinstance(value, str)
        else None
    )


def parse_request(submission):
    request = SimpleNamespace(
        **vars(submission), token=None, signature=None, payload=None, trusted=False
    )
    parsed = parse_json(submission.body or "{}")
    fields = parsed if isinstance(parsed, dict) else {}
    token = _normalize_string(fields.get("request_token"))
    signature = _normalize_string(fields.get("signature"))
    request.descriptor = fields.get("descriptor")
    errors = {
        "PAYLOAD_TOO_LARGE": len((submission.body or "").encode()) > 2**20,
        "MALFORMED_JSON": not isinstance(parsed, (dict, list)),
        "MISSING_REQUEST_TOKEN": not token,
        "MISSING_SIGNATURE": not signature,
        "MISSING_DESCRIPTOR": request.descriptor is None,
    }
    request.error = next((error for error, applies in errors.items() if applies), None)
    if request.error not in list(errors)[:3]:
        request.token = token
    if not request.error:
        request.signature = signature
        is_string = isinstance(request.descriptor, str)
        request.payload = (
            _normalize_string(request.descriptor)
            if is_string
            else canonical(request.descriptor)
        )
    return request


@cache
def verifies(payload, signature, certificate):
    with tempfile.TemporaryDirectory() as tmp_dir:
        content_path = Path(tmp_dir, "content")
        cert_path = Path(tmp_dir, "anchor")
        content_path.write_bytes(payload.encode())
        cert_path.write_text(certificate)
        trust_args = [
            "-certfile",
            cert_path,
            "-CAfile",
            cert_path,
            *"-no-CApath -no-CAstore -purpose any -no_check_time".split(),
        ]
        command = [
            "cms",
            "-verify",
            "-binary",
            "-inform",
            "PEM",
            "-content",
            content_path,
            *trust_args,
        ]
        return run_openssl(*command, data=signature.encode()).returncode == 0


@cache
def requests(dataset):
    """Parse and verify all submissions, then simulate a gateway processing them sequentially in arrival order."""
    parsed = [
        parse_request(row)
        for row in sorted(dataset.rows("submissions"), key=lambda row: row.seq)
    ]
    certificate = current_key(dataset).certificate_pem
    with ThreadPoolExecutor(8) as pool:
        trusted_flags = list(
            pool.map(
                lambda r: not r.error and verifies(r.payload, r.signature, certificate),
                parsed,
            )
        )
    ledger = {
        entry.request_token: (entry.publication_id, entry.descriptor)
        for entry in dataset.rows("gateway_ledger")
    }
    for request, trusted in zip(parsed, trusted_flags):
        request.trusted = trusted
        if request.error or request.token in ledger:
            request.outcome = request.error or "REPLAYED"
        elif trusted:
            request.outcome, ledger[request.token] = "ACCEPTED", (None, request.payload)
        else:
            request.outcome = "UNTRUSTED_SIGNATURE"
        request.published = request.outcome in ("ACCEPTED", "REPLAYED")
        request.prior_id, request.published_text = (
            ledger[request.token] if request.published else (None, None)
        )
    return parsed


def valid_requests(dataset):
    return [request for request in requests(dataset) if not request.error]


@cache
def _certificate_ids(certificate):
    command = ["x509", "-noout", "-serial", "-ext", "subjectKeyIdentifier"]
    output = run_openssl(*command, data=certificate.encode()).stdout.decode()
    return {
        int(digits.replace(":", ""), 16)
        for digits in re.findall(r"[0-9A-F:]{16,}", output)
    }


def _diagnose_signature(request, keys):
    result = run_openssl(
        "cms", "-cmsout", "-print", "-inform", "PEM", data=request.signature.encode()
    )
    _, signer_header, signer_info = result.stdout.decode(errors="replace").partition(
        "signerInfos:"
    )
    if result.returncode or not signer_header:
        return "UNREADABLE", None, None
    id_section = signer_info.partition("digestAlgorithm")[0]
    key_id_hex = (
        "".join(re.findall(r"[0-9a-f]{4} - ((?:[0-9a-f]{2}[ -])+)", id_section))
        .replace(" ", "")
        .replace("-", "")
    )
    signer_id = (
        int(key_id_hex, 16)
        if key_id_hex
        else int(re.search(r"serialNumber: (\w+)", id_section)[1], 0)
    )
    key = min(
        (k for k in keys if signer_id in _certificate_ids(k.certificate_pem)),
        key=lambda k: k.key_id,
        default=None,
    )
    time_match = re.search(r"UTCTIME:(.*) GMT", signer_info)
    if request.trusted or not key:
        finding = "TRUSTED" if request.trusted else "UNKNOWN_SIGNER"
    elif not verifies(request.payload, request.signature, key.certificate_pem):
        finding = "MISMATCH"
    else:
        finding = "REVOKED_KEY" if key.status == "revoked" else "INACTIVE_KEY"
    return (
        finding,
        key and key.key_id,
        time_match and datetime.strptime(time_match[1], "%b %d %H:%M:%S %Y"),
    )


@cache
def forensics(dataset):
    """Map each valid request's ``seq`` to its finding, signer key ID and signing time."""
    valid = valid_requests(dataset)
    keys = dataset.rows("signing_keys")
    with ThreadPoolExecutor(8) as pool:
        return dict(
            zip(
                (request.seq for request in valid),
                pool.map(lambda request: _diagnose_signature(request, keys), valid),
            )
        )
