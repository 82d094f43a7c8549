"""Tests that Python worker memory stays bounded regardless of the number of rows per task."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from shipseal import schemas
from shipseal.operators import deliveries, signing
from tests.support import make_df

MEGABYTE = 1 << 20


def measure_max_batch_bytes(df, column):
    """Return the size in bytes of the largest Arrow batch of ``column`` sent to Python when evaluating ``df``."""

    @arrow_udf("long")
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values), pa.int64())

    return df.agg(F.max(get_batch_bytes(column))).first()[0]


def make_large_requests(session):
    """Create about 12 MB of requests with synthetic signatures in a single partition."""
    return session.range(6000, numPartitions=1).selectExpr(
        "'d' AS payload", "repeat(md5(string(id)), 64) AS signature"
    )


def test_signature_diagnosis_limits_arrow_batch_size(spark, keyring):
    session = spark.newSession()
    keys_df = make_df(
        session, [keyring.key_row("current", "current")], schemas.SIGNING_KEYS
    )
    diagnosed_df = signing.diagnose_signatures(
        make_large_requests(session), keys_df
    ).filter("finding = 'UNREADABLE'")
    assert (
        measure_max_batch_bytes(diagnosed_df, "signature") < 2 * MEGABYTE
        and diagnosed_df.count() == 6000
    )


def test_respects_session_arrow_batch_limit(spark, keyring):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    verified_df = signing.verify(
        make_large_requests(session), keyring.certificate("current")
    )
    assert (
        3 * MEGABYTE < measure_max_batch_bytes(verified_df, "signature") < 5 * MEGABYTE
    )


def test_response_validation_limits_arrow_batch_size(spark):
    # The truncated responses are synthetic.
    log_df = (
        spark.newSession()
        .range(6000, numPartitions=1)
        .selectExpr(
            "'t' AS request_token",
            "200 AS http_status",
            "concat('[', repeat(' ', 2000), id) AS response_body",
        )
    )
    invalid_df = deliveries.with_verdict(
        log_df.withColumn("text", col("response_body"))
    ).filter("verdict = 'BAD_RECEIPT'")
    assert (
        measure_max_batch_bytes(invalid_df, "text") < 2 * MEGABYTE
        and invalid_df.count() == 6000
    )


def test_signing_limits_downstream_arrow_batch_size(spark, keyring):
    releases_df = (
        spark.newSession()
        .range(1000)
        .selectExpr("'t' request_token", "repeat(md5(string(id)), 64) descriptor")
    )
    assert (
        measure_max_batch_bytes(
            signing.sign(releases_df, keyring.files("current")), "request_body"
        )
        < 2 * MEGABYTE
    )
