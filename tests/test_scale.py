"""Scalability tests for cross-partition ranking, deep graph traversal, skew handling and query plan efficiency."""

import math
import random
import re

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from shipseal import schemas
from shipseal.jobs import publisher
from shipseal.jobs.manifest import find_matching_records
from shipseal.models import artifact_size
from shipseal.operators import (
    admission,
    bundles,
    components,
    graph,
    lineage,
    manifest_audit,
    ordering,
    reconcile,
    requests,
    signing,
)
from shipseal.plans import deliveries, gateway, ledgers, steps
from shipseal.scratch import materialize
from shipseal.sources.inputs import Inputs
from shipseal.streaming.copies import deduplicate_within_batch
from tests.support import assert_same_rows


@pytest.fixture
def strained(spark):
    """Return a session configured so that small inputs trigger the shuffles and skew handling seen at cluster scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_hot_entry_id_triggers_skew_join(strained, capsys, hot_id):
    id_col = col("id").cast("string")
    manifest_df = strained.range(60_000).select(
        when(col("id") < 20_000, lit(hot_id)).otherwise(id_col).alias("entry_id"),
        lit("B").alias("bundle_id"),
        *(
            id_col.alias(name)
            for name in ("component_id", "version", "size_bytes", "recorded_at")
        ),
        when(col("id") < 59_000, "BUILD").otherwise("WITHDRAWAL").alias("record_type"),
        (col("id") - 1000).cast("string").alias("supersedes_id"),
    )
    totals_df = reconcile.get_publishable_bundles(manifest_df)
    assert totals_df.collect()[0].artifact_count == (58_000 if hot_id else 38_000)
    assert "skew=true" in get_query_plan(totals_df, capsys)


def test_hot_request_token_triggers_skew_join(strained, capsys):
    validated_df = strained.range(60_000).select(
        xxhash64("id").alias("seq"),
        greatest("id", lit(19_999)).cast("string").alias("request_token"),
        *(lit(None).cast("string").alias(name) for name in ("error", "known_id")),
        lit(None).cast("long").alias("known_seq"),
        lit(True).alias("trusted"),
    )
    outcomes_df = admission.resolve_outcomes(validated_df).groupBy("outcome").count()
    assert_same_rows(outcomes_df, [("ACCEPTED", 40_001), ("REPLAYED", 19_999)])
    assert "skew=true" in get_query_plan(outcomes_df, capsys)


def exchanges(df, capsys):
    """Return the input columns and partitioning of each shuffle exchange in the query plan."""
    df.explain("formatted")
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out
    )


def test_small_batch_avoids_ledger_shuffle(spark, sample, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    ledger_df = session.range(50_000).selectExpr(
        "uuid() request_token", "uuid() publication_id", "id accepted_seq"
    )
    batch_df = requests.parse_requests(
        Inputs(session, str(sample.folder)).submissions.limit(20)
    )
    plan = get_query_plan(
        admission.with_ledger_entry(batch_df, materialize(ledger_df)), capsys
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*FileScan.*accepted_seq", plan
    )


def test_signatures_are_not_shuffled_by_token(strained, sample, keyring, capsys):
    inputs = Inputs(strained, str(sample.folder))
    shuffles = exchanges(
        admission.validate_submissions(
            inputs.submissions, inputs.ledger, keyring.certificate("current")
        ),
        capsys,
    )
    assert any("request_token" in partitioning for _, partitioning in shuffles)
    assert [
        "request_token" in partitioning
        for columns, partitioning in shuffles
        if "signature" in columns
    ] == [False]


def test_heavily_duplicated_records_are_deduplicated_before_joins(strained, capsys):
    manifest_df = strained.range(60_000).selectExpr(
        "string(greatest(id, 19999)) AS entry_id",
        *(
            f"'{name}' AS {name}"
            for name in (
                "bundle_id",
                "component_id",
                "version",
                "size_bytes",
                "recorded_at",
            )
        ),
        "if(id < 59999, 'BUILD', 'WITHDRAWAL') AS record_type",
        "'19999' AS supersedes_id",
    )
    manifest_df = materialize(manifest_df)
    audit_df = manifest_audit.withdrawal_effects(manifest_df)
    assert all(
        "version" in partitioning
        for columns, partitioning in exchanges(audit_df, capsys)
        if "version" in columns
    )
    assert_same_rows(audit_df.select("target_id", "builds_cancelled"), [("19999", 1)])
    matched_df = find_matching_records(
        manifest_df, reconcile.get_withdrawn_ids(manifest_df), ["entry_id"]
    )
    assert all(
        re.search("count|copies", columns)
        for columns, _ in exchanges(matched_df, capsys)
        if "version" in columns
    )
    assert_same_rows(matched_df.select("entry_id", "copies"), [("19999", 20_000)])


def test_small_merge_filters_manifest_before_shuffle(spark, sample, capsys):
    manifest_df = Inputs(spark, str(sample.folder)).manifest
    lookup_df = materialize(reconcile.cast_manifest(manifest_df).limit(5))
    plan = get_query_plan(
        find_matching_records(manifest_df, lookup_df, schemas.MANIFEST_COLUMNS), capsys
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_hot_component_and_bundle_group_trigger_skew_joins(strained, tmp_path, capsys):
    skewed_key_expr = "if(id < 20000, 'hot', string(id))"
    builds_df = strained.range(60_000, numPartitions=12).selectExpr(
        f"{skewed_key_expr} AS entry_id",
        "md5(string(id)) AS bundle_id",
        f"{skewed_key_expr} AS component_id",
        "string(id div 30000) AS version",
        "10 AS size_bytes",
        "'BUILD' AS record_type",
        "'' AS supersedes_id",
        "timestamp_seconds(0) AS recorded_time",
    )
    scored_df = artifact_size.score(
        builds_df,
        artifact_size.fit(builds_df, timestamp_seconds(lit(1)), str(tmp_path)),
    )
    estimates_df = scored_df.groupBy("estimated_bytes").agg(count_distinct("bundle_id"))
    groups_df = (
        lineage.bundle_groups(builds_df)
        .groupBy("group_size")
        .agg(count_distinct("bundle_id"))
    )
    assert_same_rows(estimates_df, [(10, 60_000)])
    assert_same_rows(groups_df, [(20_000, 20_000), (1, 40_000)])
    assert "skew=true" in get_query_plan(
        estimates_df, capsys
    ) and "skew=true" in get_query_plan(groups_df, capsys)


def test_many_identical_bundles_trigger_skew_join(strained, capsys):
    active_builds_df = strained.range(60_000).selectExpr(
        "md5(string(id)) AS bundle_id",
        "'C' AS component_id",
        "'' AS version",
        "greatest(id div 2, 9999) AS size_bytes",
    )
    group_sizes_df = (
        bundles.find_identical_bundles(active_builds_df)
        .groupBy("group_size")
        .agg(count_distinct("bundle_id"))
    )
    assert_same_rows(group_sizes_df, [(20_000, 20_000), (2, 40_000)])
    assert "skew=true" in get_query_plan(group_sizes_df, capsys)


def test_row_numbers_are_consecutive_across_partitions_and_after_filter(strained):
    sorted_df = ordering.sort_rows(strained.range(5000), desc("id"))
    ranked_df = ordering.add_row_numbers(
        ordering.add_row_numbers(sorted_df, "rank").filter("id < 700"), "among_kept"
    )
    assert sorted_df.rdd.getNumPartitions() > 8
    assert_same_rows(
        ranked_df, [(row_id, 5000 - row_id, 700 - row_id) for row_id in range(700)]
    )


def test_report_is_ordered_across_part_files(strained, tmp_path):
    receipts_df = strained.range(3000).select(
        *(col("id").cast("string").alias(name) for name in schemas.RECEIPTS.names)
    )
    lines = sorted(publisher.write_report(receipts_df, str(tmp_path)).collect())
    part_files = sorted(tmp_path.glob("*/part-*"))
    assert len(part_files) > 8 and [row.bundle_id for row in lines[::2]] == sorted(
        map(str, range(3000))
    )
    assert "".join(part.read_text() for part in part_files) == "".join(
        f"{row.line}\n" for row in lines
    )


def test_deduplicate_within_batch_removes_most_duplicates(spark):
    batch_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "if(id < 89990, null, id) AS number", "'x' AS text"
    )
    deduplicated_rows = deduplicate_within_batch(batch_df).collect()
    assert (
        set(deduplicated_rows) == set(batch_df.distinct().collect())
        and len(deduplicated_rows) < 25
    )


def test_exact_percentiles_for_groups_spanning_partitions(strained):
    rng = random.Random(4)
    groups = {
        "wide": rng.choices(range(10**6), k=3000),
        "flat": [7] * 2000 + [9] * 300,
        None: [2, 1],
        "one": [5],
    }
    rows = [
        (group, value, index)
        for group, values in groups.items()
        for index, value in enumerate(values)
    ]
    values_df = strained.createDataFrame(rows, "group string, value long, id long")
    percentiles_df = ordering.exact_percentiles(
        values_df, ["group"], "value", {"median": 50, "tail": 90}
    )
    expected = [
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in (50, 90)
            ),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(percentiles_df.drop("first_rank"), expected)


def test_find_roots_handles_long_chain_and_cycle(spark):
    edges = [(n, n - 1) for n in range(1, 3000)] + [
        (5000 + n, 5000 + (n + 1) % 64) for n in range(100)
    ]
    roots_df = graph.find_roots(spark.createDataFrame(edges, "node long, parent long"))
    assert_same_rows(
        roots_df,
        [(node, 0, node) if node < 5000 else (node, None, None) for node, _ in edges],
    )


def test_connected_components_handles_random_path_and_star_centered_on_max_node(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 999)),
        (300, 300),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in range(1, 200)]
        + [(node, 500) for node in range(501, 1000)],
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.release_descriptor,
        steps.manifest_csv_scan,
        gateway.validate_submissions,
        deliveries.validate_responses,
        ledgers.ledger_file_check,
    ],
)
def test_reconciliation_and_parsing_use_python_udfs_only_for_json_fallback(
    spark, sample, capsys, query
):
    plan = get_query_plan(query(spark, str(sample.folder)), capsys)
    assert plan.count("Python") == plan.count("ArrowEvalPython [parse_refused(")
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_withdrawal_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, capsys
):
    steps.bundle_totals(spark, str(sample.folder)).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(record_type,WITHDRAWAL)" in plan
        and "struct<record_type:string,supersedes_id:string>" in plan
    )


def test_filtered_requests_are_parsed_canonicalized_and_verified_once(
    spark, sample, keyring, capsys
):
    valid_df = requests.get_valid_requests(
        Inputs(spark, str(sample.folder)).submissions
    )
    plan = get_query_plan(
        signing.verify(valid_df, keyring.certificate("current")).filter(
            "trusted AND payload != ''"
        ),
        capsys,
    )
    assert [plan.count(step) for step in ("parseJson", "canonicalize(", "verify(")] == [
        1,
        1,
        1,
    ]


def test_merge_above_broadcast_threshold_filters_manifest_before_shuffle(
    strained, capsys
):
    columns = (
        f"nullif(string(id), '0') AS {name}" for name in schemas.MANIFEST_COLUMNS
    )
    manifest_df = materialize(strained.range(20_000).selectExpr(*columns))
    lookup_df = materialize(
        reconcile.cast_manifest(manifest_df).filter(
            "entry_id IS NULL OR size_bytes % 10 = 0"
        )
    )
    matched_df = find_matching_records(manifest_df, lookup_df, schemas.MANIFEST_COLUMNS)
    assert re.search(
        r"partial_count.*\n(?:(?!.*Exchange).*\n)*?.*BroadcastHashJoin",
        get_query_plan(matched_df, capsys),
    )
    assert_same_rows(
        matched_df.select("size_bytes"),
        [(size or None,) for size in range(0, 20_000, 10)],
    )


def test_storage_rollup_scales_partitions_with_build_count(spark, monkeypatch):
    session = spark.newSession()
    calls = []
    original_aggregate = components._storage_groups

    def spy_on_aggregate(df):
        calls.append(
            (len(df.inputFiles()), session.conf.get("spark.sql.shuffle.partitions"))
        )
        return original_aggregate(df)

    monkeypatch.setattr(components, "_ROLLUP_ROWS_PER_TASK", 100)
    monkeypatch.setattr(components, "_storage_groups", spy_on_aggregate)
    active_builds_df = session.range(2000, numPartitions=1).selectExpr(
        "'C' AS component_id",
        "string(id % 7) AS bundle_id",
        "3L AS size_bytes",
        "timestamp_seconds(id) recorded_time",
    )
    rollup_df = components.storage_rollup(active_builds_df).select(
        "level", "artifacts", "bundles", "total_bytes"
    )
    assert_same_rows(
        rollup_df,
        [
            (level, 2000, 7, 6000)
            for level in ("COMPONENT_MONTH", "COMPONENT", "MONTH", "TOTAL")
        ],
    )
    assert (
        calls == [(20, "20")]
        and session.conf.get("spark.sql.shuffle.partitions") == "8"
    )
