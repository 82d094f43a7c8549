"""Tests for the reconciliation rules, each using a minimal manifest."""

import pytest
from pyspark.errors import PySparkException

from shipseal import schemas
from shipseal.functions import release
from shipseal.operators import reconcile
from tests.support import assert_same_rows, build, make_df, make_withdrawal

MAX_LONG = 2**63 - 1
EARLIER_TIMESTAMP = "2020-01-01T00:00:00Z"
RULE_CASES = {
    "respelled sizes are one record": (
        [build("E", size="12"), build("E", size=" +012 ")],
        [("B1", 1, 12)],
    ),
    "unreadable sizes count but add nothing": (
        [build("E", size="1e3"), build("E", size="12.5")],
        [("B1", 1, None)],
    ),
    "an entry id is no key": (
        [build("E"), build("E", at=EARLIER_TIMESTAMP)],
        [("B1", 2, 20)],
    ),
    "one withdrawal cancels every build of its id": (
        [build("E"), build("E", "B2"), make_withdrawal("E")],
        [],
    ),
    "a withdrawal is final wherever it is filed": (
        [
            build("E"),
            make_withdrawal("E", "B2", EARLIER_TIMESTAMP),
            make_withdrawal("W-E"),
        ],
        [],
    ),
    "a null id outlives empty withdrawals": (
        [build(None), make_withdrawal(""), make_withdrawal(None)],
        [("B1", 1, 10)],
    ),
    "but not a real one": (
        [build(None), build("", "B2"), make_withdrawal("other")],
        [("B2", 1, 10)],
    ),
    "a build cancels nothing": ([build("E"), build("F", follows="E")], [("B1", 2, 20)]),
    "only the final total must fit": (
        [
            build("E", size=str(MAX_LONG)),
            build("F", size=str(MAX_LONG)),
            build("G", size=str(-MAX_LONG)),
        ],
        [("B1", 3, MAX_LONG)],
    ),
}


def reconcile_rows(spark, rows):
    return reconcile.get_publishable_bundles(make_df(spark, rows, schemas.MANIFEST))


@pytest.mark.parametrize(("rows", "expected"), RULE_CASES.values(), ids=RULE_CASES)
def test_reconciliation_rule(spark, rows, expected):
    assert_same_rows(reconcile_rows(spark, rows), expected)


def test_total_overflow_raises_with_ansi_mode_disabled(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="overflows"):
        reconcile_rows(
            non_ansi_session, [build("E", size=str(MAX_LONG)), build("F", size="1")]
        ).collect()


def test_release_sort_uses_byte_order_with_nulls_last(spark):
    bundle_ids = ["B-10", "B-9", "a", "\uff5e", "\U0001f6f0", None]
    sorted_df = reconcile.sort_for_release(
        reconcile_rows(
            spark, [build("E", bundle_id) for bundle_id in reversed(bundle_ids)]
        )
    )
    assert [(row.position, row.bundle_id) for row in sorted_df.collect()] == list(
        enumerate(bundle_ids, 1)
    )


def test_descriptor_preserves_precision_and_serializes_null_total_as_zero(spark):
    bundles_df = reconcile_rows(
        spark, [build("E", "é\x1b", "9007199254740993"), build("F", "B", "?")]
    )
    expected = [
        ('{"artifact_count":1,"bundle_id":"é\\u001b","total_bytes":9007199254740993}',),
        ('{"artifact_count":1,"bundle_id":"B","total_bytes":0}',),
    ]
    assert_same_rows(bundles_df.select(release.descriptor()), expected)
