"""Track delivery status from the delivery log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from shipseal import schemas
from shipseal.jobs.state import PublisherState
from shipseal.operators.deliveries import OK, with_verdict
from shipseal.schemas import BOOLEAN, LONG, STRING
from shipseal.sources.table import Table
from shipseal.streaming import runner
from shipseal.streaming.copies import deduplicate_within_batch

_STATUS_SCHEMA = schemas.columns(
    request_token=STRING,
    attempts=LONG,
    failures=LONG,
    last_attempt_id=LONG,
    last_verdict=STRING,
    delivered=BOOLEAN,
    publication_id=STRING,
)


def status_table(state: PublisherState) -> Table:
    return state.table("delivery_status", _STATUS_SCHEMA, key=("request_token",))


def track_status(
    log_df: DataFrame, state: PublisherState, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per token into ``status_table``. Attempts are deduplicated and ordered by id, not arrival time."""
    succeeded = col("verdict") == OK
    status_df = (
        deduplicate_within_batch(
            with_verdict(log_df).select(
                "attempt_id", "request_token", "verdict", "publication_id"
            )
        )
        .dropDuplicates(["attempt_id"])
        .groupBy("request_token")
        .agg(
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failures"),
            F.max("attempt_id").alias("last_attempt_id"),
            max_by("verdict", "attempt_id").alias("last_verdict"),
            bool_or(succeeded).alias("delivered"),
            min_by("publication_id", when(succeeded, col("attempt_id"))).alias(
                "publication_id"
            ),
        )
    )
    return runner.start(
        status_df,
        state,
        "delivery_status",
        status_table(state).merge,
        interval,
        "update",
    )
