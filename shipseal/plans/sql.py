"""DuckDB SQL fragments shared across queries."""

SIZE_EXPR = "CASE WHEN regexp_full_match(size_bytes, ' *[+-]?[0-9]+ *') THEN try_cast(size_bytes AS BIGINT) END"

RECORDED_TIME_EXPR = r"""CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
    AND recorded_at NOT LIKE '0000%' THEN try_strptime(recorded_at, '%Y-%m-%dT%H:%M:%SZ') END"""

# CTEs that reconcile the raw manifest into bundle totals.
RECONCILED_CTES = f"""
records AS (
    SELECT *, {RECORDED_TIME_EXPR} AS recorded_time, count(*) AS copies
    FROM (SELECT * REPLACE ({SIZE_EXPR} AS size_bytes) FROM build_manifest) GROUP BY ALL
),
withdrawals AS (SELECT * FROM records WHERE record_type = 'WITHDRAWAL' AND supersedes_id <> ''),
builds AS (
    SELECT *, (entry_id NOT IN (SELECT supersedes_id FROM withdrawals)) IS NOT TRUE AS cancelled
    FROM records WHERE record_type = 'BUILD'
),
survivors AS (SELECT * FROM builds WHERE NOT cancelled),
bundles AS (
    SELECT bundle_id, count(*) AS artifact_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM survivors GROUP BY bundle_id
)"""

CURRENT_KEY_ID_EXPR = "(SELECT key_id FROM signing_keys WHERE status = 'current' AND key_id <> '' AND algorithm <> '')"


def json_string(text: str) -> str:
    """Build SQL that encodes ``text`` as a canonical JSON string, lowercasing DuckDB's uppercase hex escapes."""
    return rf"""array_to_string(list_transform(regexp_extract_all(to_json({text})::VARCHAR, '\\u....|\\.|[^\\]+'),
        lambda piece: CASE WHEN piece LIKE '\u%' THEN lower(piece) ELSE piece END), '')"""


DESCRIPTOR_EXPR = f"""'{{"artifact_count":' || artifact_count || ',"bundle_id":' || {json_string("bundle_id")}
    || ',"total_bytes":' || coalesce(total_bytes, 0) || '}}'"""


def strict_json(text: str) -> str:
    """``text`` as JSON or null. DuckDB alone would accept trailing commas and NaN, and refuse lone surrogates."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    surrogate = r"\\ud[89a-f][\da-f]{2}"
    pair = r"\\ud[89ab]..\\ud[c-f].."
    sanitized = rf"""array_to_string(list_transform(regexp_extract_all({text}, '(?is){pair}|{surrogate}|\\.?|[^\\]+'),
        lambda piece: CASE WHEN regexp_full_match(piece, '(?i){surrogate}') THEN '\ufffd' ELSE piece END), '')"""
    return rf"""CASE WHEN NOT regexp_matches({without_strings}, ',\s*[}}\]]|(?i:nan|inf)')
        THEN try_cast({sanitized} AS JSON) END"""


def json_member(document: str, name: str) -> str:
    """Build SQL that extracts the last value for the key ``name``. A DuckDB JSON path would return the first."""
    return f"json_extract({document}, '$.*')[-list_position(list_reverse(json_keys({document})), '{name}')]"


def string_value(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def string_member(document: str, name: str) -> str:
    return string_value(json_member(document, name))


# One row per submission, with its parsed fields and validation error.
REQUESTS_CTES = f"""
bodies AS (SELECT *, {strict_json("coalesce(nullif(body, ''), '{}')")} AS doc FROM submissions),
validated AS (
    SELECT *, nullif({string_member("doc", "request_token")}, '') AS token,
        nullif({string_member("doc", "signature")}, '') AS signature, {json_member("doc", "descriptor")} AS descriptor,
        CASE WHEN strlen(body) > 1048576 THEN 'PAYLOAD_TOO_LARGE'
            WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'MALFORMED_JSON'
            WHEN token IS NULL THEN 'MISSING_REQUEST_TOKEN'
            WHEN signature IS NULL THEN 'MISSING_SIGNATURE'
            WHEN coalesce(json_type(descriptor), 'NULL') = 'NULL' THEN 'MISSING_DESCRIPTOR' END AS error
    FROM bodies
),
requests AS (
    SELECT *, CASE WHEN error IS DISTINCT FROM 'PAYLOAD_TOO_LARGE' THEN token END AS request_token FROM validated
)"""

# One row per logged delivery attempt, with its response classified in `verdict`.
ATTEMPTS_CTES = f"""
answers AS (
    SELECT * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at), {strict_json("response_body")} AS doc
    FROM (SELECT DISTINCT * FROM delivery_log)
),
attempts AS (
    SELECT *, {string_member("doc", "publication_id")} AS answered_id, {string_member("doc", "error")} AS error,
        CASE WHEN http_status IS NULL THEN 'NO_RESPONSE'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'HTTP_ERROR'
            WHEN answered_id IS NOT NULL AND {string_member("doc", "request_token")} = request_token
                AND {string_member("doc", "status")} = 'PUBLISHED' THEN 'OK'
            ELSE 'BAD_RECEIPT' END AS verdict,
        CASE WHEN verdict = 'OK' THEN answered_id END AS publication_id
    FROM answers
)"""

# Bundles pending publication. Must come after RECONCILED_CTES.
PENDING_CTE = f"""
pending AS (
    SELECT bundle_id, 'token-' || bundle_id AS request_token, {CURRENT_KEY_ID_EXPR} AS key_id, {DESCRIPTOR_EXPR} AS descriptor
    FROM bundles ANTI JOIN stored_receipts USING (bundle_id) WHERE bundle_id IS NOT NULL
)"""
