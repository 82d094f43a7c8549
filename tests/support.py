"""Helpers for building inputs and comparing results."""

import json
import subprocess
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shipseal import schemas
from shipseal.sources.keys import KeyFiles

TABLE_SCHEMAS = {
    "build_manifest": schemas.MANIFEST,
    "manifest_files": schemas.FILES,
    "signing_keys": schemas.SIGNING_KEYS,
    "stored_receipts": schemas.RECEIPTS,
    "gateway_ledger": schemas.PUBLICATIONS,
    "ledger_files": schemas.FILES,
    "submissions": schemas.SUBMISSIONS,
    "delivery_log": schemas.DELIVERY_LOG,
    "saved_reports": schemas.SAVED_REPORTS,
}
HEADER = ",".join(schemas.MANIFEST_COLUMNS)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets. ``actual`` is a DataFrame or an iterable of rows."""
    actual_counts = Counter(
        map(tuple, actual.collect() if hasattr(actual, "collect") else actual)
    )
    expected_counts = Counter(map(tuple, expected))
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), f"unexpected: {str(list(actual_counts - expected_counts)[:3]):.1500}\nmissing: {str(list(expected_counts - actual_counts)[:3]):.1500}"


def build(
    entry_id,
    bundle_id="B1",
    size="10",
    at="2025-03-01T12:00:00Z",
    component="C1",
    version="1.0.0",
    follows=None,
):
    return entry_id, bundle_id, component, version, size, "BUILD", follows, at


def make_withdrawal(target_id, bundle_id="B1", at="2025-03-02T12:00:00Z"):
    return f"W-{target_id}", bundle_id, "C1", "1.0.0", "0", "WITHDRAWAL", target_id, at


def body(descriptor, signature, token):
    return json.dumps(
        {"descriptor": descriptor, "signature": signature, "request_token": token}
    )


class Dataset:
    """A directory of Parquet input tables, readable from Spark, DuckDB and plain Python."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.started = {}

    @classmethod
    def of(cls, spark, folder, **rows_by_table):
        """Create a dataset by writing the given tables. Unspecified tables are written empty."""
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(rows_by_table.get(name, []), schema),
                folder / f"{name}.parquet",
            )
        return cls(spark, folder)

    def run(self, query, **parameters):
        """Return the query's rows, using the result prefetched by ``running_ahead`` if available."""
        if query in self.started and not parameters:
            return self.started.pop(query).result()
        return self.compute(query, **parameters)

    def compute(self, query, **parameters):
        return query(self.spark, str(self.folder), **parameters).collect()

    def rows(self, table_name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()
        ]

    def sql(self, statement):
        """Execute a DuckDB statement and return its column names and rows."""
        result = self._database.execute(statement)
        return [column[0] for column in result.description], result.fetchall()

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder / name}.parquet'"
            )
        return connection


@contextmanager
def running_ahead(cases):
    """Prefetch (dataset, query) results concurrently, since one query on these small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    for dataset, query in cases:
        dataset.started[query] = pool.submit(dataset.compute, query)
    try:
        yield
    finally:
        pool.shutdown(cancel_futures=True)
        for dataset, query in cases:
            dataset.started.pop(query, None)


def run_openssl(*args, data=b""):
    return subprocess.run(
        ["openssl", *map(str, args)], input=data, capture_output=True, timeout=60
    )


class Keyring:
    """Generate test key pairs and signatures with the OpenSSL CLI. All self-signed certificates share a subject."""

    def __init__(self, folder: Path):
        self.folder = folder

    @cache
    def files(self, name, issuer=None):
        key_files = KeyFiles(
            str(self.folder / f"{name}.key"), str(self.folder / f"{name}.crt")
        )
        issuer_args = (
            ["-CA", self.files(issuer).certificate, "-CAkey", self.files(issuer).key]
            if issuer
            else []
        )
        command = [
            "req",
            "-x509",
            "-newkey",
            "rsa:2048",
            "-noenc",
            "-subj",
            "/CN=delegate" if issuer else "/CN=test",
        ]
        run_openssl(
            *command,
            "-keyout",
            key_files.key,
            "-out",
            key_files.certificate,
            *issuer_args,
        ).check_returncode()
        return key_files

    def certificate(self, name):
        return Path(self.files(name).certificate).read_text()

    def key_row(self, name, status):
        return (
            name,
            "sha256WithRSAEncryption",
            f"trust/{name}.crt",
            status,
            self.certificate(name),
        )

    @cache
    def sign(self, payload, name="current", *options, issuer=None):
        key_files = self.files(name, issuer) if issuer else self.files(name)
        command = [
            "cms",
            "-sign",
            "-binary",
            "-outform",
            "PEM",
            "-signer",
            key_files.certificate,
            "-inkey",
            key_files.key,
        ]
        result = run_openssl(*command, *options, data=payload.encode())
        result.check_returncode()
        return result.stdout.decode()
