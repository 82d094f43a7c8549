"""Gateway jobs: admit requests to the ledger table, and import and merge JSON ledger documents."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from shipseal.jobs.state import GatewayState
from shipseal.operators import admission, ledger
from shipseal.scratch import materialize, short_lived
from shipseal.sources import ledger_json
from shipseal.sources.files import list_hidden_files

_log = logging.getLogger(__name__)


def admit(
    submissions: DataFrame,
    state: GatewayState,
    certificate: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Admit requests (``seq``, ``body``) verified by the trusted PEM ``certificate`` and return the stored responses.

    Responses are built from committed ledger entries, so a receipt is only issued once its entry is durable.
    If another job appends to the ledger concurrently, this job commits nothing and raises ConflictError.
    Resubmitted requests are treated as replays. With a ``batch_id``, retries are idempotent: requests keep their
    original outcomes and are stored only once.
    """
    version = state.ledger.version()
    with short_lived(state.spark):
        evaluated = admission.evaluate_submissions(
            submissions.select("seq", "body"),
            state.ledger.read(before=batch_id),
            certificate,
        )
        entries = state.ledger.append(
            admission.build_ledger_entries(evaluated), batch_id, based_on=version
        )
        responses = admission.build_responses(
            evaluated, state.ledger.read_batch(batch_id) if batch_id else entries
        )
        stored_responses = state.answers.append(responses, batch_id)
    return state.answers.read_batch(batch_id) if batch_id else stored_responses


def import_documents(documents: str | DataFrame, state: GatewayState) -> DataFrame:
    """Flatten a directory or DataFrame of JSON ledgers, overwrite the ``imported`` table and return it.

    Corrupt and hidden files are recorded in ``rejected_files`` and logged as an error, never treated as empty ledgers.
    """
    with short_lived(state.spark):
        parsed = ledger_json.read_documents(state.spark, documents)
        rejected = ledger_json.get_corrupt_files(parsed).union(
            list_hidden_files(state.spark, documents)
        )
        if rejected_count := state.rejected_files.replace(rejected).count():
            _log.error(
                "%d ledger documents are corrupt or hidden; see %s",
                rejected_count,
                state.rejected_files.path,
            )
        return state.imported.replace(ledger_json.flatten(parsed))


def merge_documents(documents: str | DataFrame, state: GatewayState) -> DataFrame:
    """Insert new tokens from JSON ledgers into the ledger table and return it with per-token import statistics.

    Existing entries are never updated. Invalid and conflicting records are quarantined in the ``set_aside`` table.
    """
    with short_lived(state.spark):
        resolved = materialize(
            ledger.resolve_import_conflicts(
                state.ledger.read(), import_documents(documents, state)
            )
        )
        state.set_aside.replace(resolved.filter(isnotnull("reason")))
        state.ledger.insert(
            resolved.filter(
                col("usable") & (col("file_name") == col("winner.file_name"))
            )
        )
        summary = state.import_summary.replace(ledger.import_summary(resolved))
    merged = (
        state.ledger.read().drop("accepted_seq").join(summary, "request_token", "left")
    )
    return merged.fillna(0, ["imports", "conflicts"])
