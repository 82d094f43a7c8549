"""Import, export, merge and audit ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipseal.errors import ShipsealError
from shipseal.functions.canonical import canonical_object
from shipseal.jobs import gateway
from shipseal.operators import ledger, receipts, reconcile
from shipseal.plans.rehearsal import create_scratch_gateway_state
from shipseal.plans.sql import (
    RECONCILED_CTES,
    json_member,
    strict_json,
    string_member,
    string_value,
)
from shipseal.scratch import new_scratch_path
from shipseal.sources import ledger_json
from shipseal.sources.inputs import Inputs


def _members_sql(column: str) -> str:
    """Build SQL that explodes a JSON object column of ``documents``, keeping the last value for duplicate keys."""
    return f"""SELECT * FROM (
        SELECT file_name, unnest(json_keys({column})) AS name, unnest(json_extract({column}, '$.*')) AS value,
            generate_subscripts(json_keys({column}), 1) AS place
        FROM documents WHERE json_type({column}) = 'OBJECT'
    ) QUALIFY place = max(place) OVER (PARTITION BY file_name, name)"""


_DOCUMENTS_SQL = f"""
documents AS (
    SELECT *, {json_member("doc", "publications")} AS records, {json_member("doc", "tokenIndex")} AS tokens
    FROM (SELECT *, {strict_json("content")} AS doc FROM ledger_files)
),
record_members AS ({_members_sql("records")}),
index_members AS ({_members_sql("tokens")}),
files AS (
    SELECT file_name, CASE WHEN content IS NULL THEN 'MISSING'
        WHEN json_type(doc) = 'OBJECT' AND coalesce(json_type(records), 'NULL') IN ('OBJECT', 'NULL')
            AND coalesce(json_type(tokens), 'NULL') IN ('OBJECT', 'NULL')
            AND file_name NOT IN (SELECT file_name FROM record_members WHERE json_type(value) IS DISTINCT FROM 'OBJECT')
        THEN 'READABLE' ELSE 'CORRUPT' END AS state
    FROM documents
),
pointers AS (SELECT file_name, name AS token, {string_value("value")} AS map_key FROM index_members),
filed AS (
    SELECT file_name, name AS map_key,
        {", ".join(f"{string_member('value', name)} AS {name}" for name in ledger_json.RECORD_FIELDS)}
    FROM record_members JOIN files USING (file_name) WHERE state = 'READABLE'
),
imported AS (
    SELECT f.*, p.token IS NOT NULL AS indexed
    FROM filed f LEFT JOIN pointers p ON p.file_name = f.file_name AND p.map_key = f.map_key AND token = request_token
)"""


def ledger_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nested JSON ledgers into a flat table of publications."""
    return gateway.import_documents(
        Inputs(spark, folder).ledger_files, create_scratch_gateway_state(spark)
    )


LEDGER_IMPORT_SQL = f"WITH {_DOCUMENTS_SQL} SELECT * FROM imported"


def ledger_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the publications in each JSON ledger and validate its token index against its records."""
    return ledger_json.check_documents(
        ledger_json.read_documents(spark, Inputs(spark, folder).ledger_files)
    )


LEDGER_FILE_CHECK_SQL = f"""
WITH {_DOCUMENTS_SQL},
of_records AS (
    SELECT file_name, count(*) AS publications, count(*) FILTER (NOT indexed) AS unindexed_records,
        count(*) FILTER (publication_id IS DISTINCT FROM map_key) AS misfiled_records
    FROM imported GROUP BY file_name
),
of_index AS (
    SELECT file_name, count(*) AS tokens, count(*) FILTER (indexed IS NULL) AS dangling_tokens,
        count(*) FILTER (indexed IS NOT NULL AND request_token IS DISTINCT FROM token) AS crossed_tokens
    FROM pointers LEFT JOIN imported USING (file_name, map_key) GROUP BY file_name
),
counted AS (
    SELECT file_name, state, publications, tokens, dangling_tokens, crossed_tokens, unindexed_records, misfiled_records
    FROM files LEFT JOIN of_records USING (file_name) LEFT JOIN of_index USING (file_name)
)
SELECT file_name, state, CASE WHEN state <> 'CORRUPT' THEN coalesce(COLUMNS(* EXCLUDE (file_name, state)), 0) END
FROM counted"""


def ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the JSON ledgers into a copy of the live ledger, deduplicating by token and counting conflicts."""
    inputs = Inputs(spark, folder)
    return gateway.merge_documents(
        inputs.ledger_files, create_scratch_gateway_state(spark, inputs.ledger)
    )


LEDGER_MERGE_SQL = f"""
WITH {_DOCUMENTS_SQL},
usable AS (
    SELECT request_token, publication_id, status, descriptor, file_name AS source_file FROM imported
    WHERE indexed AND publication_id IS NOT NULL AND status IS NOT NULL AND descriptor IS NOT NULL
),
winners AS (
    FROM (FROM usable UNION ALL BY NAME FROM gateway_ledger)
    QUALIFY row_number() OVER (PARTITION BY request_token ORDER BY source_file NULLS FIRST) = 1
)
SELECT w.*, count(u.source_file) AS imports,
    count(*) FILTER (u.publication_id <> w.publication_id OR u.descriptor <> w.descriptor) AS conflicts
FROM winners w LEFT JOIN usable u ON u.request_token = w.request_token GROUP BY ALL"""


def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger as JSON documents that can bootstrap a gateway, then read every record back."""
    exported_files = ledger_json.write_documents(
        Inputs(spark, folder).ledger, new_scratch_path(spark, "export")
    )
    documents = ledger_json.read_documents(spark, exported_files)
    if corrupt_file := ledger_json.get_corrupt_files(documents).first():
        raise ShipsealError(
            f"The exported document {corrupt_file.file_name} cannot be read back"
        )
    record_json = canonical_object(
        **{name: col(name) for name in ledger_json.RECORD_FIELDS}
    )
    return (
        ledger_json.explode_records(documents)
        .join(
            ledger_json.explode_token_index(documents), ["file_name", "map_key"], "left"
        )
        .select(
            "map_key", "indexed_token", record_json.alias("record_json"), "file_name"
        )
    )


def receipts_ledger_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile publisher receipts with the gateway ledger to find missing and mismatched records."""
    inputs = Inputs(spark, folder)
    return receipts.reconcile_with_ledger(inputs.receipts, inputs.ledger)


RECEIPTS_LEDGER_MATCH_SQL = """
SELECT request_token, bundle_id, r.publication_id AS receipt_id, l.publication_id AS ledger_id,
    CASE WHEN bundle_id IS NULL THEN 'LEDGER_ONLY' WHEN l.publication_id IS NULL THEN 'RECEIPT_ONLY'
        WHEN r.publication_id <> l.publication_id THEN 'ID_DIFFERS'
        WHEN r.descriptor <> l.descriptor THEN 'DESCRIPTOR_DIFFERS'
        WHEN r.status <> l.status THEN 'STATUS_DIFFERS' ELSE 'MATCH' END AS finding
FROM stored_receipts r FULL JOIN gateway_ledger l USING (request_token)"""

_ENTRIES_SQL = f"""
entries AS (
    SELECT *, {string_member("doc", "bundle_id")} AS named
    FROM (SELECT *, {strict_json("descriptor")} AS doc FROM gateway_ledger)
)"""


def ledger_descriptor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare published descriptors with the current manifest and measure drift in the signed totals."""
    inputs = Inputs(spark, folder)
    return ledger.descriptor_drift(
        inputs.ledger, reconcile.get_publishable_bundles(inputs.manifest)
    )


LEDGER_DESCRIPTOR_AUDIT_SQL = f"""
WITH {RECONCILED_CTES}, {_ENTRIES_SQL},
claims AS (
    SELECT request_token, list_transform([{json_member("doc", "artifact_count")}, {json_member("doc", "total_bytes")}],
            lambda n: CASE WHEN json_type(n) IN ('BIGINT', 'UBIGINT') THEN try_cast(n::VARCHAR AS BIGINT) END
        ) AS figures,
        CASE WHEN list_count(figures) = 2 THEN named END AS bundle_id
    FROM entries
),
drift AS (
    SELECT request_token, bundle_id, artifact_count, artifact_count::HUGEINT - figures[1] AS counts,
        CASE WHEN artifact_count > 0 THEN coalesce(total_bytes, 0)::HUGEINT - figures[2] END AS bytes
    FROM claims LEFT JOIN bundles USING (bundle_id)
)
SELECT request_token, bundle_id,
    CASE WHEN bundle_id IS NULL THEN 'UNREADABLE' WHEN artifact_count IS NULL THEN 'NOT_PUBLISHABLE'
        WHEN counts = 0 AND bytes = 0 THEN 'CURRENT' ELSE 'STALE' END AS verdict,
    try_cast(counts AS BIGINT) AS count_change, try_cast(bytes AS BIGINT) AS bytes_change
FROM drift"""


def double_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Find bundles that were published more than once under different tokens."""
    return ledger.find_duplicate_publications(Inputs(spark, folder).ledger)


DOUBLE_PUBLICATIONS_SQL = f"""
WITH {_ENTRIES_SQL}
SELECT named AS bundle_id, count(*) AS publications, count(DISTINCT descriptor) AS descriptors,
    min(publication_id) FILTER (request_token = 'token-' || named) AS standard_id,
    min(request_token) FILTER (request_token <> 'token-' || named) AS first_other_token
FROM entries WHERE named IS NOT NULL GROUP BY named HAVING count(*) > 1"""
