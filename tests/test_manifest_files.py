"""Tests for reading, loading and merging CSV exports."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shipseal import schemas
from shipseal.jobs import manifest as jobs
from shipseal.jobs.state import PublisherState
from shipseal.plans import manifest, steps, streams
from shipseal.sources import manifest_csv
from shipseal.sources.files import read_lines
from tests import brute_force
from tests.awkward_data import CSV_FILES
from tests.support import HEADER, assert_same_rows, build, make_df

FILES_BY_REJECTION_REASON = {
    "MISSING": ["missing"],
    "EMPTY": ["empty", "blank"],
    "BAD_HEADER": ["short header", "doubled column", "padded header"],
    "RAGGED_RECORD": ["short record", "long record", "spaces for a line"],
    "BROKEN_QUOTING": ["open quote", "stray quote", "after quote"],
}
REJECTIONS = [
    (name, reason)
    for reason, names in FILES_BY_REJECTION_REASON.items()
    for name in names
]


def parse_file_rows(files):
    return [
        (name, *row)
        for name, content in files
        for row in brute_force.parse_csv_rows(content) or []
    ]


def test_load_matches_reference_parser(dataset):
    expected = parse_file_rows(
        (file.file_name, file.content) for file in dataset.rows("manifest_files")
    )
    assert_same_rows(dataset.run(manifest.load_manifest_files), expected)


def test_reports_rejection_reason_for_each_invalid_file(awkward):
    rows = awkward.run(steps.manifest_csv_scan)
    assert_same_rows(
        [(row.file_name, row.reason) for row in rows if row.reason], REJECTIONS
    )


def test_fuzzed_files_match_reference_parser(spark):
    # The corruption is synthetic.
    rng, files = random.Random(1), []
    for file_index in range(3000):
        chars = list('a,"b",,"",e,"f""",g,h\r\n1,2,3,4,5,6,7,"8\n"\n')
        for _ in range(rng.randrange(4)):
            chars[rng.randrange(len(chars))] = rng.choice(
                ["", '"', '""', ",", "\r", "\n", "\r\n", "x", "\\", "\u2028"]
            )
        files.append((str(file_index), f"{HEADER}\n{''.join(chars)}"))
    parsed_df = manifest_csv.parse_exports(make_df(spark, files, schemas.FILES))
    assert_same_rows(
        manifest_csv.filter_accepted_rows(parsed_df), parse_file_rows(files)
    )


def test_parses_large_file_with_long_quoted_field(spark):
    content = (
        f"{HEADER}\n"
        + '1,2,3,"4",5,6,7,8\n' * 50_000
        + '1,2,3,4,5,6,7,"'
        + 'x""\n' * 100_000
        + '"'
    )
    parsed_df = manifest_csv.parse_exports(
        make_df(spark, [("long", content)], schemas.FILES)
    )
    assert_same_rows(
        parsed_df.groupBy("recorded_at").count(), [("8", 50_000), ('x"\n' * 100_000, 1)]
    )


@pytest.mark.parametrize("split_files", [False, True])
def test_every_export_in_directory_is_loaded_or_rejected(spark, tmp_path, split_files):
    exports_dir = tmp_path / "my exports"
    state = PublisherState(spark, str(tmp_path / "state"))
    valid_files = ["a.csv", "2026-01/a.csv", "day=1/deep/b +%.csv"]
    hidden_files = ["_c.csv", "2026-01/.d.csv"]
    for name in [
        *valid_files,
        *hidden_files,
        "_old/_e.csv",
        "_SUCCESS",
        "2026-01/empty.csv",
    ]:
        (exports_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (exports_dir / name).write_text(
            "" if "empty" in name else f"{HEADER}\nE,,,,,,,\n"
        )
    assert_same_rows(
        jobs.load_exports(str(exports_dir), state, split_files).select("file_name"),
        zip(valid_files),
    )
    expected = [
        ("2026-01/empty.csv", "EMPTY"),
        *((name, "HIDDEN_NAME") for name in [*hidden_files, "_old"]),
    ]
    assert_same_rows(state.rejected_files.read(), expected)
    assert (
        jobs.load_exports(str(exports_dir / "a.csv"), state, split_files)
        .first()
        .file_name
        == "a.csv"
    )


def test_split_files_are_read_in_parallel_and_rejected_at_file_level(spark, tmp_path):
    session = spark.newSession()
    exports_dir = tmp_path / "exports"
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    large_csv = f"\n{HEADER}\r\n" + "".join(
        f'{entry_id},"B,""1",3,4,5,6,7,8\r\n' for entry_id in range(20_000)
    )
    files = {
        name: content for name, content in CSV_FILES.items() if content is not None
    }
    files |= {
        "large": large_csv,
        "cut": large_csv[:-5],
        "two lines": f'{HEADER}\n1,2,3,4,5,6,7,"8\n"',
    }
    exports_dir.mkdir()
    for name, content in files.items():
        (exports_dir / name).write_bytes(content.encode())
    assert read_lines(session, str(exports_dir / "large")).rdd.getNumPartitions() > 4

    state = PublisherState(session, str(tmp_path / "state"))
    rows = parse_file_rows(files.items())
    multiline_files = {
        name for name, *fields in rows if "\n" in "".join(filter(None, fields))
    }
    expected = [row for row in rows if row[0] not in multiline_files]
    assert_same_rows(
        jobs.load_exports(str(exports_dir), state, split_files=True), expected
    )
    rejected = [
        *REJECTIONS[1:],
        ("cut", "RAGGED_RECORD"),
        *((name, "BROKEN_QUOTING") for name in multiline_files),
    ]
    assert_same_rows(state.rejected_files.read(), rejected)


def test_directory_load_overwrites_snapshot_and_records_rejected_files(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    state = PublisherState(spark, str(tmp_path / "state"))
    exports_dir.mkdir()
    files = [
        (name, content) for name, content in CSV_FILES.items() if content is not None
    ]
    for name, content in files:
        (exports_dir / name).write_bytes(content.encode())
    (exports_dir / "latin").write_bytes(
        f"{HEADER}\n\xe9,2,3,4,5,6,7,8".encode("latin-1")
    )
    for _ in range(2):
        jobs.load_exports(str(exports_dir), state)
    assert_same_rows(state.manifest.read(), parse_file_rows(files))
    assert_same_rows(
        state.rejected_files.read(), [*REJECTIONS[1:], ("latin", "NOT_UTF8")]
    )


def test_large_manifest_reader_maps_columns_by_name_and_rejects_mismatched_headers(
    spark, tmp_path
):
    reversed_header = ";".join(reversed(HEADER.split(",")))
    (tmp_path / "a.csv").write_text(
        f'extra;{reversed_header}\nx;t;;BUILD;012;1;C;"B""1";E\n'
    )
    manifest_df = manifest_csv.read_large_manifest(spark, str(tmp_path), sep=";")
    assert_same_rows(manifest_df, [("E", 'B"1', "C", "1", "012", "BUILD", None, "t")])
    (tmp_path / "b.csv").write_text(
        HEADER.replace(",", ";") + ";extra\n1;2;3;4;5;6;7;8;9\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        manifest_csv.read_large_manifest(spark, str(tmp_path), sep=";").collect()


def expected_bundle_changes(old_rows, new_rows):
    old = brute_force.aggregate_bundle_totals(old_rows)
    new = brute_force.aggregate_bundle_totals(new_rows)
    changed_ids = [
        bundle
        for bundle in old.keys() | new.keys()
        if old.get(bundle) != new.get(bundle)
    ]
    change_types = {
        (False, True): "INSERT",
        (True, False): "DELETE",
        (True, True): "UPDATE",
    }
    return [
        (
            b,
            change_types[b in old, b in new],
            *old.get(b, (None, None)),
            *new.get(b, (None, None)),
        )
        for b in changed_ids
    ]


def test_merge_changes_match_full_reconciliation(dataset):
    stored_rows = brute_force.manifest(dataset)
    expected = expected_bundle_changes(
        stored_rows, stored_rows + brute_force.exported_rows(dataset)
    )
    assert_same_rows(dataset.run(manifest.manifest_merge), expected)


def test_merge_updates_state_tables_idempotently(spark, tmp_path):
    stored_rows = [
        build("E1", "kept", "012"),
        build("E2", "emptied"),
        build(None, "anonymous"),
        build("E3", None),
    ]
    export_csv = (
        f"{HEADER}\nE1,kept,C1,1.0.0,12,BUILD,,2025-03-01T12:00:00Z\nW,x,,,,WITHDRAWAL,E2,\n"
        "E4,,C,1,5,BUILD,,t\nE4,,C,1,+5,BUILD,,t\nE5,new,C,1,,BUILD,,t\n"
    )
    merged_rows = stored_rows + brute_force.parse_csv_rows(export_csv)
    state = PublisherState(spark, str(tmp_path))
    jobs.refresh_totals(
        state.manifest.replace(make_df(spark, stored_rows, schemas.MANIFEST)), state
    )
    files_df = make_df(spark, [("export", export_csv), ("bad", "x")], schemas.FILES)

    assert_same_rows(
        jobs.merge_exports(files_df, state),
        expected_bundle_changes(stored_rows, merged_rows),
    )
    assert jobs.merge_exports(files_df, state).isEmpty()
    assert state.manifest.read().count() == len(
        brute_force.deduplicate_records(merged_rows)
    )
    sized_counts = Counter(
        build.bundle_id
        for build in brute_force.get_active_builds(merged_rows)
        if build.size_bytes is not None
    )
    expected = [
        (bundle, *total, sized_counts[bundle])
        for bundle, total in brute_force.aggregate_bundle_totals(merged_rows).items()
    ]
    assert_same_rows(state.bundles.read(), expected)
    assert_same_rows(state.rejected_files.read(), [("bad", "BAD_HEADER")])


def test_merge_recovers_from_failure_between_writes(spark, tmp_path, monkeypatch):
    def make_export_df(entry_id):
        return make_df(
            spark, [(entry_id, f"{HEADER}\n{entry_id},B,C,1,5,BUILD,,t")], schemas.FILES
        )

    state = PublisherState(spark, str(tmp_path))
    jobs.merge_exports(make_export_df("E1"), state)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs, "adjust_totals", Mock(side_effect=OSError))
        jobs.merge_exports(make_export_df("E2"), state)
    jobs.merge_exports(make_export_df("E3"), state)
    assert_same_rows(state.bundles.read(), [("B", 3, 15, 3)])


def test_streaming_ingest_deduplicates_exported_records(awkward):
    expected = brute_force.deduplicate_records(brute_force.exported_rows(awkward))
    assert_same_rows(awkward.run(streams.manifest_ingest_stream), expected)
