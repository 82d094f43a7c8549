"""State tables stored as Parquet commits in a folder."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, isnull, lit, max_by
from pyspark.sql.types import StructType

from shipseal import schemas
from shipseal.errors import ConflictError, ConstraintError
from shipseal.operators.joins import lookup
from shipseal.sources import commits
from shipseal.sources.commits import APPEND, CHANGES, FOLD, FOLDED_AT_ONCE, FULL

DELETED = "deleted"
# Changes are merged on read. After this many merges the table is fully rewritten.
MERGES_BEFORE_REWRITE = 16
# For files only read by full scans, where dictionary encoding and statistics cost more time than they save.
PLAIN_PARQUET = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class Table:
    """A table with atomic append, merge and replace operations.

    A missing folder reads as an empty table, existing plain Parquet files form the initial contents, and unreadable
    data raises an error. Writes with a ``batch`` id are idempotent, so a job can retry a batch after a restart.
    If two writes run concurrently, the later one raises ConflictError.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict, compare=False)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot from before the given batch was written."""
        active_commits = commits.get_active_commits(self.spark, self.path, before)
        external_paths = (
            []
            if any(commit.kind == FULL for commit in active_commits)
            else self._adopted_files()
        )
        base_paths = [
            commit.path
            for commit in takewhile(
                lambda commit: commit.kind != CHANGES, active_commits
            )
        ]
        df = self._scan(external_paths + base_paths)
        for is_merge, group in groupby(
            active_commits[len(base_paths) :], lambda commit: commit.kind == CHANGES
        ):
            paths = [commit.path for commit in group]
            df = (
                self._apply(self._net_changes(paths), df)
                if is_merge
                else df.union(self._scan(paths))
            )
        return df

    def read_newest(self) -> DataFrame:
        """Read only the rows from the latest write."""
        latest_commit = self._newest_write()
        return self._scan(
            [latest_commit.path] if latest_commit else self._adopted_files()
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written with the given batch id."""
        return self._scan(
            [
                commit.path
                for commit in commits.list_commits(self.spark, self.path)
                if commit.batch == batch
            ]
        )

    def last_batch(self) -> str | None:
        """Return the batch id of the latest write, if any."""
        latest_commit = self._newest_write()
        return latest_commit and latest_commit.batch

    def version(self) -> int:
        """Return the version, which changes with every write. Capture it before reading data a later write depends on."""
        return commits.version(self.spark, self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        return self._write(df, FULL)

    def append(
        self, df: DataFrame, batch: str | None = None, based_on: int | None = None
    ) -> DataFrame:
        """Append ``df`` without constraint checks. If ``based_on`` is given, the table must still be at that version.

        Returns the rows written by this call.
        """
        return self._write(df, APPEND, batch, based_on=based_on)

    def insert(self, df: DataFrame) -> DataFrame:
        """Append ``df``, rejecting the entire write if any row has a null required field or a duplicate key."""
        return self._write(df, APPEND, checked=True)

    def merge(self, changes_df: DataFrame, batch: str | None = None) -> None:
        """Upsert one row per key, or delete the key if the optional ``deleted`` column is true."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, lit(False))
        active_commits = commits.get_active_commits(self.spark, self.path)
        if (
            sum(commit.kind == CHANGES for commit in active_commits)
            < MERGES_BEFORE_REWRITE
        ):
            self._write(changes_df, CHANGES, batch)
        else:
            self._write(
                self._apply(changes_df, self.read()),
                FULL,
                batch,
                based_on=active_commits[-1].number,
            )

    def compact(self) -> None:
        """Rewrite the table as one full commit, after which all older subfolders may be expired."""
        version = self.version()
        self._write(self.read().hint("rebalance"), FULL, based_on=version)

    def _newest_write(self) -> commits.Commit | None:
        return next(
            (
                commit
                for commit in reversed(commits.list_commits(self.spark, self.path))
                if commit.kind != FOLD
            ),
            None,
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: str | None = None,
        checked: bool = False,
        based_on: int | None = None,
    ) -> DataFrame:
        if batch and any(
            commit.batch == batch
            for commit in commits.list_commits(self.spark, self.path)
        ):
            return self._scan([])
        with commits.new_commit(self.spark, self.path, kind, batch, based_on) as path:
            writer = df.to(
                self._change_schema if kind == CHANGES else self.schema
            ).write
            writer.options(**self.write_options).parquet(path)
            written_df = self._scan([path])
            if checked:
                self._check(written_df)
        if kind in (APPEND, FOLD):
            self._fold_appends()
        return written_df

    def _fold_appends(self) -> None:
        """Run tiered compaction on appends, so readers open few folders however long the commit history grows."""
        recent = commits.get_active_commits(self.spark, self.path)[-FOLDED_AT_ONCE:]
        if (
            sum(
                commit.kind in (APPEND, FOLD) and commit.folds == recent[-1].folds
                for commit in recent
            )
            == FOLDED_AT_ONCE
        ):
            df = self._scan([commit.path for commit in recent]).hint("rebalance")
            with suppress(ConflictError):
                self._write(df, FOLD, based_on=recent[-1].number)

    def _check(self, df: DataFrame) -> None:
        """Validate constraints on staged rows (written but uncommitted) to avoid computing them twice."""
        is_incomplete = reduce(
            lambda acc, name: acc | isnull(name), self.required, lit(False)
        )
        existing_df = self.read().join(df, list(self.key), "left_semi")
        keys_df = df.select(*self.key, is_incomplete.alias("incomplete")).union(
            existing_df.select(*self.key, lit(False))
        )
        key_stats_df = keys_df.groupBy(*self.key).agg(
            count("*").alias("uses"), bool_or("incomplete").alias("incomplete")
        )
        violation = key_stats_df.filter((col("uses") > 1) | col("incomplete")).first()
        if violation:
            reason = (
                "lacks a required field"
                if violation.incomplete
                else "would occur twice"
            )
            raise ConstraintError(
                f"{self.path}: the row with key {violation[: len(self.key)]!r} {reason}"
            )

    @property
    def _change_schema(self) -> StructType:
        return schemas.extend_schema(self.schema, **{DELETED: schemas.BOOLEAN})

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            # limit(0) tells Catalyst the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _adopted_files(self) -> list[str]:
        paths = commits.list_external_paths(self.spark, self.path)
        if paths:
            missing = set(self.required or self.schema.names) - set(
                self.spark.read.parquet(*paths).columns
            )
            if missing:
                raise ConstraintError(
                    f"{self.path} holds files without the columns {sorted(missing)}"
                )
        return paths

    def _net_changes(self, paths: list[str]) -> DataFrame:
        """Return the latest change for each key."""
        reader = self.spark.read.schema(self._change_schema)
        commit_dfs = [
            reader.parquet(path).withColumn("_commit", lit(i))
            for i, path in enumerate(paths)
        ]
        value_columns = [
            name for name in self._change_schema.names if name not in self.key
        ]
        # Separate numeric columns allow hash aggregation; a struct of them would sort all rows twice.
        latest_values = [max_by(name, "_commit").alias(name) for name in value_columns]
        return (
            reduce(DataFrame.union, commit_dfs).groupBy(*self.key).agg(*latest_values)
        )

    def _apply(self, changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
        unchanged_df = lookup(target_df, changes_df, self.key, "left_anti")
        return unchanged_df.union(
            changes_df.filter(~col(DELETED).eqNullSafe(True)).select(*self.schema.names)
        )
