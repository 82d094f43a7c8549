"""Tests for table storage and scratch directories."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull

from shipseal import schemas, scratch, storage
from shipseal.errors import ConflictError, ConstraintError, ShipsealError
from shipseal.sources import commits
from shipseal.sources import table as table_module
from shipseal.sources.table import Table
from tests.support import assert_same_rows, make_df

SCHEMA = schemas.columns(key=schemas.STRING, value=schemas.LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), SCHEMA, key=("key",), required=("key", "value")
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_missing_table_reads_empty_and_replace_preserves_existing_snapshots(
    table, rows
):
    assert table.read().collect() == [] and table.read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])


@pytest.mark.parametrize(
    "bad", [[("b", None)], [(None, 1)], [("a", 2)], [("b", 1), ("b", 1)]]
)
def test_constraint_violation_rejects_entire_insert(table, rows, bad):
    table.insert(rows(("a", 1)))
    with pytest.raises(ConstraintError):
        table.insert(rows(("fine", 1), *bad))
    assert_same_rows(table.read(), [("a", 1)])


def test_reads_plain_parquet_and_rejects_wrong_schema_or_format(table, rows):
    rows(("a", 1)).write.parquet(table.path)
    table.insert(rows(("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    with pytest.raises(ConstraintError):
        Table(table.spark, table.path, schemas.RECEIPTS).read()
    Path(table.path, "notes.txt").write_text("not a table")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.read().collect()


def test_batch_append_is_idempotent_and_supports_time_travel(table, rows):
    table.append(rows(("a", 1)), "first")
    table.append(rows(("b", 2)), "second")
    table.append(rows(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before="second"), [("a", 1)])
    assert table.read(before="third").count() == 2


def test_read_after_merge_into_empty_table_avoids_join(table, rows, capsys):
    table.merge(rows(("a", 1)))
    table.read().explain()
    assert "Join" not in capsys.readouterr().out


def test_compaction_preserves_rows_and_committed_batch_ids(table, rows):
    table.append(rows(("a", 1)), "first")
    table.append(rows(("b", 2)), "second")
    assert_same_rows(table.read_newest(), [("b", 2)])
    table.compact()
    table.append(rows(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert len(table.read().inputFiles()) == 1


def test_merges_apply_in_order_and_trigger_rewrite_at_threshold(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MERGES_BEFORE_REWRITE", 2)
    table.replace(rows(("kept", 0), ("changed", 0), (None, 0)))
    expected = {"kept": 0, "changed": 0, None: 0}
    for changes in (
        {"changed": 1, None: None},
        {"changed": None, "new": 2},
        {None: 3},
        {"changed": 4, "new": None},
    ):
        table.merge(rows(*changes.items()).withColumn("deleted", isnull("value")))
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    commit_kinds = [
        commit.kind for commit in commits.list_commits(table.spark, table.path)
    ]
    assert commit_kinds == ["full", "changes", "changes", "full", "changes"]


def test_later_merge_can_set_value_to_null(table, rows):
    table.merge(rows(("emptied", 1), ("filled", None)))
    table.merge(rows(("emptied", None), ("filled", 2)))
    assert_same_rows(table.read(), [("emptied", None), ("filled", 2)])


def test_concurrent_write_conflict_rejects_later_commit(table, rows):
    initial_version = table.version()
    with pytest.raises(ConflictError), commits.new_commit(
        table.spark, table.path, commits.APPEND
    ) as path:
        rows(("a", 2)).write.parquet(path)
        table.insert(rows(("a", 1)))
    with pytest.raises(ConflictError):
        table.append(rows(("a", 3)), based_on=initial_version)
    assert_same_rows(table.read(), [("a", 1)])
    assert not Path(path).exists()


def test_read_ignores_uncommitted_write_and_accepts_legacy_commit_marker(table, rows):
    rows(("old", 1)).write.parquet(f"{table.path}/0000000001.append.0a")
    Path(table.path, "0000000001.append.0a", "_COMMITTED").touch()
    rows(("cut off", 1)).write.parquet(f"{table.path}/0000000002.append.0b")
    table.append(rows(("new", 1)))
    assert_same_rows(table.read(), [("old", 1), ("new", 1)])


def test_version_lookup_makes_constant_number_of_storage_calls(
    spark, tmp_path, monkeypatch
):
    def count_storage_calls(num_commits):
        (tmp_path / f"{num_commits}/_commits").mkdir(parents=True)
        for version in range(1, num_commits + 1):
            (tmp_path / f"{num_commits}/{version:010d}.append.0a").mkdir()
            (tmp_path / f"{num_commits}/_commits/{version:010d}").touch()
        storage.locate.reset_mock()
        assert commits.version(spark, f"{tmp_path}/{num_commits}") == num_commits
        return storage.locate.call_count

    monkeypatch.setattr(storage, "locate", Mock(wraps=storage.locate))
    assert count_storage_calls(10) == count_storage_calls(1000) == 2


def test_auto_compaction_of_appends_preserves_batch_history(table, rows, monkeypatch):
    for module in (commits, table_module):
        monkeypatch.setattr(module, "FOLDED_AT_ONCE", 2)
    for i in [*range(7), 2]:
        table.append(rows(("a", i)), f"batch-{i}")
    assert [
        commit.folds for commit in commits.get_active_commits(table.spark, table.path)
    ] == [2, 1, 0]
    assert_same_rows(table.read(), [("a", i) for i in range(7)])
    assert (
        table.read(before="batch-3").count() == 3
        and table.read_batch("batch-3").first().value == 3
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.short_lived(spark):
        scoped_file = Path(urlsplit(scratch.materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and outer_df.count() == 1


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    with pytest.raises(ShipsealError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "anything")
