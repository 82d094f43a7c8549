"""Jobs that maintain the manifest table and its bundle totals."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shipseal.functions.values import parse_size
from shipseal.jobs.state import PublisherState
from shipseal.operators import manifest_audit, reconcile
from shipseal.operators.joins import lookup, possible_matches
from shipseal.schemas import MANIFEST_COLUMNS
from shipseal.scratch import materialize, short_lived
from shipseal.sources import manifest_csv
from shipseal.sources.files import list_hidden_files, read_files
from shipseal.sources.table import DELETED, Table


def _ingest_exports(
    exports: str | DataFrame, state: PublisherState, split_files: bool
) -> DataFrame:
    if split_files:
        records, rejected = manifest_csv.parse_large_exports(state.spark, exports)
    else:
        parsed = materialize(
            manifest_csv.parse_exports(read_files(state.spark, exports))
        )
        records = manifest_csv.filter_accepted_rows(parsed)
        rejected = manifest_csv.rejected_files(parsed)
    state.rejected_files.replace(
        rejected.union(list_hidden_files(state.spark, exports))
    )
    return records


def load_exports(
    exports: str | DataFrame, state: PublisherState, split_files: bool = False
) -> DataFrame:
    """Overwrite the manifest table from a directory or DataFrame of CSV files and return it, recording rejected files.

    By default, each file is read by a single task. With ``split_files``, files in a directory are split across tasks
    by line and can be any size, but files with a line break inside a quoted field are rejected.
    """
    with short_lived(state.spark):
        return state.manifest.replace(_ingest_exports(exports, state, split_files))


def refresh_totals(manifest: DataFrame, state: PublisherState) -> DataFrame:
    """Recompute the bundle totals table from the full manifest and return it."""
    return state.bundles.replace(
        reconcile.merge_totals(
            reconcile.compute_bundle_deltas(
                reconcile.get_active_builds(manifest), lit(1)
            )
        )
    )


def adjust_totals(totals: Table, deltas: DataFrame, batch_id: str) -> None:
    """Merge materialized ``reconcile.compute_bundle_deltas`` output into ``totals``, writing only affected bundles."""
    affected_totals = lookup(
        totals.read(), deltas.select("bundle_id").distinct(), "bundle_id", "left_semi"
    )
    updated = reconcile.merge_totals(affected_totals.unionByName(deltas))
    totals.merge(updated.withColumn(DELETED, col("artifact_count") == 0), batch_id)


def merge_exports(
    exports: str | DataFrame, state: PublisherState, split_files: bool = False
) -> DataFrame:
    """Append new CSV records to the manifest table, update the totals incrementally and return their changes.

    New active builds are added to the totals and newly withdrawn builds are subtracted, so no bundle is fully
    recomputed. Both tables are written with the same batch id. If their latest batch ids are missing or differ,
    as on the first run or after a failure between the two writes, the totals are fully refreshed first.
    """
    stored = state.manifest.read()
    batch_id = f"merge-{uuid.uuid4().hex}"
    if (
        not state.manifest.last_batch()
        or state.manifest.last_batch() != state.bundles.last_batch()
    ):
        refresh_totals(stored, state)
    old_totals = state.bundles.read()

    with short_lived(state.spark):
        new_records = state.manifest.append(
            _find_new_records(_ingest_exports(exports, state, split_files), stored),
            batch_id,
        )
        build_deltas = reconcile.compute_bundle_deltas(
            reconcile.get_active_builds(state.manifest.read(), among=new_records),
            lit(1),
        )
        matched_builds = find_matching_records(
            reconcile.filter_builds(stored),
            materialize(reconcile.get_withdrawn_ids(new_records)),
            ["entry_id"],
        )
        newly_withdrawn = lookup(
            matched_builds, reconcile.get_withdrawn_ids(stored), "entry_id", "left_anti"
        )
        deltas = materialize(
            build_deltas.union(
                reconcile.compute_bundle_deltas(newly_withdrawn, lit(-1))
            )
        )
        adjust_totals(state.bundles, deltas, batch_id)

        affected_ids = deltas.select("bundle_id").distinct()
        old, new = (
            lookup(totals, affected_ids, "bundle_id", "left_semi")
            for totals in (old_totals, state.bundles.read())
        )
        changes = reconcile.diff_totals(old, new)
        return state.table("total_changes", changes.schema).replace(changes)


def find_matching_records(
    manifest: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the deduplicated manifest records that match ``lookup_df`` on the join key ``key``.

    Most non-matching rows are filtered out during the scan, even if ``lookup_df`` is too large to broadcast.
    Duplicates are removed before the exact semi join.
    """
    return lookup(
        possible_matches(reconcile.deduplicate_records(manifest), lookup_df, key),
        lookup_df,
        key,
        "left_semi",
    )


def _find_new_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one raw row for each distinct incoming record that is not already in the stored manifest."""
    candidates = (
        incoming.withColumns(
            {
                "size_text": col("size_bytes"),
                "size_bytes": parse_size(col("size_bytes")),
            }
        )
        .groupBy(*MANIFEST_COLUMNS)
        .agg(F.min(struct("file_name", "size_text")).alias("origin"))
    )
    candidates = materialize(candidates)
    new_records = lookup(
        candidates,
        find_matching_records(stored, candidates, MANIFEST_COLUMNS),
        MANIFEST_COLUMNS,
        "left_anti",
    )
    return new_records.withColumns(
        {"file_name": col("origin.file_name"), "size_bytes": col("origin.size_text")}
    )


def quarantine(manifest: DataFrame, state: PublisherState) -> DataFrame:
    """Overwrite the quarantine table with the manifest's invalid rows and return it. The manifest is not modified."""
    invalid_rows = manifest_audit.find_invalid_rows(manifest)
    return state.table("quarantine", invalid_rows.schema).replace(invalid_rows)
