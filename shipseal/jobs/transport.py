"""Gateway clients that the publisher uses to submit requests."""

import http.client
import json
import time
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type

from shipseal import schemas
from shipseal.errors import SigningKeyError
from shipseal.functions.release import CURRENT
from shipseal.jobs.gateway import admit
from shipseal.jobs.state import GatewayState
from shipseal.operators.keys import get_current_key
from shipseal.session import ship_package

# Gateway API endpoints.
CURRENT_KEY_PATH = "/v1/signing-key/current"
PUBLICATIONS_PATH = "/v1/publications"

RESPONSE_SCHEMA = schemas.columns(
    sent_at=schemas.TIMESTAMP, http_status=schemas.INT, response_body=schemas.STRING
)


class Gateway(Protocol):
    def current_key_id(self) -> str:
        """Return the current signing key's ID. Raise SigningKeyError unless exactly one key is current."""

    def submit(self, requests: DataFrame) -> DataFrame:
        """Submit requests, replacing ``request_body`` with the ``RESPONSE_SCHEMA`` columns.

        Each request must have a unique ``attempt_id``. Evaluating the result may send the requests, so callers must
        materialize it once and read from the stored copy.
        """


@dataclass(frozen=True)
class LedgerGateway:
    """A gateway implemented as a Spark job that admits requests to a persisted ledger in ``attempt_id`` order."""

    state: GatewayState
    keys: DataFrame
    certificate: str

    def current_key_id(self) -> str:
        return get_current_key(self.keys).key_id

    def submit(self, requests: DataFrame) -> DataFrame:
        incoming = requests.select(
            col("attempt_id").alias("seq"), col("request_body").alias("body")
        )
        sent = requests.drop("request_body").withColumn(
            "sent_at", lit(datetime.now(UTC))
        )
        responses = admit(incoming, self.state, self.certificate)
        return sent.join(
            responses.select(
                col("seq").alias("attempt_id"), "http_status", "response_body"
            ),
            "attempt_id",
        )


def open_connection(url: str, timeout: float) -> http.client.HTTPConnection:
    parsed_url = urlsplit(url)
    connection_types = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }
    return connection_types[parsed_url.scheme](parsed_url.netloc, timeout=timeout)


@dataclass(frozen=True)
class HttpGateway:
    """HTTP client for a remote gateway. Each Spark task uses its own keep-alive connection.

    ``connections`` caps the number of tasks to avoid overloading the gateway. A retried task resends its rows, which
    is safe because requests are idempotent by token. A failed request does not stop the others, but when one gets no
    response the task backs off exponentially, from ``pause`` seconds up to ``longest_pause``.
    """

    url: str
    connections: int | None = None
    timeout: float = 30.0
    pause: float = 0.05
    longest_pause: float = 5.0
    connect: Callable[[str, float], http.client.HTTPConnection] = open_connection

    def current_key_id(self) -> str:
        with closing(self.connect(self.url, self.timeout)) as connection:
            status, text = self._call(connection, CURRENT_KEY_PATH)
        try:
            key = json.loads(text) if status in range(200, 300) else None
        except ValueError:
            key = None
        if not (
            isinstance(key, dict)
            and key.get("key_id")
            and key.get("algorithm")
            and key.get("status") == CURRENT
        ):
            raise SigningKeyError(
                f"{self.url} named no usable current key (HTTP status {status})"
            )
        return str(key["key_id"])

    def submit(self, requests: DataFrame) -> DataFrame:
        @arrow_udf(RESPONSE_SCHEMA)
        def post(bodies: pa.Array) -> pa.Array:
            return self.post_all(bodies)

        ship_package(requests.sparkSession)
        partitioned = (
            requests.repartition(self.connections, "request_token")
            if self.connections
            else requests
        )
        responses = partitioned.withColumn(
            "answer", post.asNondeterministic()("request_body")
        )
        return responses.select("*", "answer.*").drop("answer", "request_body")

    def post_all(self, bodies: pa.Array) -> pa.Array:
        """POST a batch of request bodies sequentially and return a ``RESPONSE_SCHEMA`` struct for each."""
        responses, backoff = [], 0.0
        with closing(self.connect(self.url, self.timeout)) as connection:
            for body in bodies.to_pylist():
                time.sleep(backoff)
                sent_at, (status, text) = datetime.now(UTC), self._call(
                    connection, PUBLICATIONS_PATH, body
                )
                responses.append((sent_at, status, text))
                backoff = (
                    0.0
                    if status
                    else min(2 * backoff or self.pause, self.longest_pause)
                )
        return pa.array(responses, to_arrow_type(RESPONSE_SCHEMA))

    def _call(
        self, connection: http.client.HTTPConnection, path: str, body: str | None = None
    ) -> tuple[int, str] | tuple[None, None]:
        """Send a request and return the response status and body, or ``(None, None)`` if there is no response.

        Retries once on a connection error, since the keep-alive connection may have been dropped.
        """
        target = urlsplit(self.url).path.rstrip("/") + path
        for _ in range(2):
            try:
                if body is None:
                    connection.request("GET", target)
                else:
                    connection.request(
                        "POST",
                        target,
                        body.encode(),
                        {"Content-Type": "application/json"},
                    )
                response = connection.getresponse()
                return response.status, response.read().decode(errors="replace")
            except (OSError, http.client.HTTPException) as error:
                connection.close()
                if not isinstance(error, ConnectionError):
                    break
        return None, None
