"""Set up a publisher and a gateway in scratch space so jobs can run without modifying production state."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, xxhash64

from shipseal.jobs.state import GatewayState, PublisherState
from shipseal.jobs.transport import Gateway, LedgerGateway
from shipseal.operators import admission
from shipseal.operators.keys import get_current_key
from shipseal.scratch import new_scratch_path
from shipseal.sources.inputs import Inputs
from shipseal.sources.keys import KeyFiles, generate_temp_key_files
from shipseal.sources.table import Table

_SERVICE_UNAVAILABLE = 503


def create_scratch_publisher_state(
    spark: SparkSession, receipts: DataFrame | None = None
) -> PublisherState:
    state = PublisherState(spark, new_scratch_path(spark, "publisher"))
    if receipts is not None:
        state.receipts.replace(receipts)
    return state


def create_scratch_gateway_state(
    spark: SparkSession, ledger: DataFrame | None = None
) -> GatewayState:
    state = GatewayState(spark, new_scratch_path(spark, "gateway"))
    if ledger is not None:
        state.ledger.replace(ledger)
    return state


def trusted_certificate(inputs: Inputs) -> str:
    return get_current_key(inputs.keys).certificate_pem


class DryRunContext(NamedTuple):
    """The last three arguments of the publishing jobs.

    Both the publisher and the gateway use a temporary key pair in place of the current key.
    """

    state: PublisherState
    key_files: KeyFiles
    gateway: LedgerGateway


def prepare_dry_run(inputs: Inputs, from_stored_state: bool = True) -> DryRunContext:
    """Create a scratch publisher and gateway, optionally seeded with copies of the stored receipts and ledger."""
    spark = inputs.spark
    receipts, ledger = (
        (inputs.receipts, inputs.ledger) if from_stored_state else (None, None)
    )
    key_files = generate_temp_key_files(spark)
    gateway = LedgerGateway(
        create_scratch_gateway_state(spark, ledger),
        inputs.keys,
        key_files.read_certificate(spark),
    )
    return DryRunContext(
        create_scratch_publisher_state(spark, receipts), key_files, gateway
    )


def _is_exempt_from_failure() -> Column:
    """Return a hash-based predicate that exempts about half of all tokens from simulated failures."""
    return xxhash64("request_token") >= 0


def simulate_partial_admission(
    submissions: DataFrame, state: GatewayState, certificate: str
) -> None:
    """Simulate a batch that crashed after writing some of its ledger entries and none of its responses."""
    decisions = admission.evaluate_submissions(
        submissions, state.ledger.read(), certificate
    )
    state.ledger.append(
        admission.build_ledger_entries(decisions).filter(_is_exempt_from_failure())
    )


def with_concurrent_writer(
    gateway: LedgerGateway, concurrent_job: Callable[[], object]
) -> LedgerGateway:
    """Return a gateway that runs ``concurrent_job`` between evaluating requests and appending to the ledger."""

    class DelayedLedger(Table):
        def append(
            self, rows: DataFrame, batch: str | None = None, based_on: int | None = None
        ) -> DataFrame:
            concurrent_job()
            return super().append(rows, batch, based_on)

    class DelayedGatewayState(GatewayState):
        ledger = DelayedLedger(**vars(gateway.state.ledger))

    return replace(
        gateway, state=DelayedGatewayState(gateway.state.spark, gateway.state.folder)
    )


@dataclass(frozen=True)
class PartialOutageGateway:
    """A gateway wrapper that returns HTTP 503 for about half of the requests."""

    gateway: Gateway

    def current_key_id(self) -> str:
        return self.gateway.current_key_id()

    def submit(self, requests: DataFrame) -> DataFrame:
        failure_columns = {
            "sent_at": current_timestamp(),
            "http_status": lit(_SERVICE_UNAVAILABLE),
        }
        failed_attempts = requests.filter(~_is_exempt_from_failure()).withColumns(
            failure_columns
        )
        responses = self.gateway.submit(requests.filter(_is_exempt_from_failure()))
        return responses.unionByName(
            failed_attempts.drop("request_body"), allowMissingColumns=True
        )


@dataclass(frozen=True)
class LostResponseGateway:
    """A gateway wrapper that processes requests, then simulates a publisher crash before any response arrives."""

    gateway: LedgerGateway

    def current_key_id(self) -> str:
        return self.gateway.current_key_id()

    def submit(self, requests: DataFrame) -> DataFrame:
        self.gateway.submit(requests)
        raise ConnectionAbortedError(
            "The publisher stopped between delivering and storing"
        )
