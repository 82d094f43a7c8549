"""Streaming jobs that admit gateway requests, track rejection rates and detect retry storms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from shipseal import schemas
from shipseal.jobs.gateway import admit
from shipseal.jobs.state import GatewayState
from shipseal.operators import requests, signing
from shipseal.operators.joins import lookup
from shipseal.schemas import LONG, STRING, TIMESTAMP
from shipseal.sources.table import DELETED, Table
from shipseal.streaming import runner

_REJECTION_RATES_SCHEMA = schemas.columns(
    window_start=TIMESTAMP,
    submissions=LONG,
    invalid=LONG,
    untrusted=LONG,
    bad_share=DoubleType(),
)
_SESSIONS_SCHEMA = schemas.columns(
    request_token=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    requests=LONG,
    body_bytes=LONG,
)


def rejection_rates_table(state: GatewayState) -> Table:
    return state.table(
        "rejection_rates", _REJECTION_RATES_SCHEMA, key=("window_start",)
    )


def sessions_table(state: GatewayState) -> Table:
    return state.table(
        "retry_sessions", _SESSIONS_SCHEMA, key=("request_token", "first_at")
    )


def start_admission_stream(
    submissions_df: DataFrame,
    state: GatewayState,
    certificate: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Admit requests in micro-batches. The stored ledger is the only state, so batch jobs can resume from it."""

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        admit(batch_df, state, certificate, batch)

    return runner.start(
        submissions_df.select("seq", "body"),
        state,
        "admit",
        write_batch,
        interval,
        stateful=False,
    )


def track_rejection_rates(
    submissions_df: DataFrame,
    state: GatewayState,
    certificate: str,
    interval: str | None = None,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the rate of invalid and untrusted requests per sliding window in ``rejection_rates_table``.

    There is no watermark because late requests must be counted. The state is one small row per window.
    """
    is_valid = isnull("error")
    prepared_df = requests.prepare_for_verification(
        submissions_df.filter(isnotnull("received_at"))
    )
    rates_df = (
        signing.verify(prepared_df, certificate, only=is_valid)
        .groupBy(window("received_at", window_duration, slide_duration))
        .agg(
            count("*").alias("submissions"),
            count_if(~is_valid).alias("invalid"),
            count_if(is_valid & ~col("trusted")).alias("untrusted"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn(
            "bad_share", (col("invalid") + col("untrusted")) / col("submissions")
        )
    )
    return runner.start(
        rates_df,
        state,
        "rejections",
        rejection_rates_table(state).merge,
        interval,
        "update",
    )


def track_retry_sessions(
    submissions_df: DataFrame,
    state: GatewayState,
    interval: str | None = None,
    gap_seconds: int = 600,
) -> StreamingQuery:
    """Sessionize requests by token into ``sessions_table``. A gap longer than ``gap_seconds`` ends a session.

    A late request may merge two sessions of any age. Spark's session windows could only support that by emitting all
    sessions with every batch, so the stored table serves as the state.
    """
    with_size_df = submissions_df.filter(isnotnull("received_at")).withColumn(
        "body_bytes", octet_length("body")
    )
    parsed_df = requests.parse_requests(with_size_df).filter(isnotnull("request_token"))

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table = sessions_table(state)
        table.merge(
            _compute_session_changes(batch_df, table.read(before=batch), gap_seconds),
            batch,
        )

    return runner.start(
        parsed_df.select("request_token", "received_at", "body_bytes"),
        state,
        "sessions",
        write_batch,
        interval,
    )


def _compute_session_changes(
    batch_df: DataFrame, sessions_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return upserts for new or extended sessions, and deletes for stored sessions merged into them.

    Requests in the same tumbling window of ``gap_seconds`` always share a session, so they are pre-aggregated. The
    window functions then process at most one new row per tumbling window, however many requests a token has.
    """
    windowed_df = batch_df.groupBy(
        "request_token", window("received_at", f"{gap_seconds} seconds")
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("requests"),
        F.sum("body_bytes").alias("body_bytes"),
        lit(True).alias("is_new"),
    )
    existing_df = lookup(
        sessions_df,
        batch_df.select("request_token").distinct(),
        "request_token",
        "left_semi",
    )
    token_window = Window.partitionBy("request_token").orderBy("first_at", "is_new")
    previous_end = F.max("last_at").over(
        token_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        unix_micros("first_at") - unix_micros(previous_end) <= gap_seconds * 1_000_000
    )
    segments_df = (
        existing_df.withColumn("is_new", lit(False))
        .unionByName(windowed_df.drop("window"))
        .withColumn("start", when(~is_within_gap.eqNullSafe(True), col("first_at")))
        .withColumn("start", F.max("start").over(token_window))
    )
    upserts_df = (
        segments_df.groupBy("request_token", col("start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
            F.sum("body_bytes").alias("body_bytes"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    deletes_df = segments_df.filter(
        ~col("is_new") & (col("first_at") != col("start"))
    ).drop("start")
    return upserts_df.unionByName(deletes_df).withColumn(DELETED, ~col("is_new"))
