"""Tests for dataset mixing with Poisson replication."""

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from statistics import correlation

import pytest
from pyspark.sql.functions import col, lit, when

from shipseal.llm import mixing
from tests.llm.corpora import preserves_other_columns, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.fixture
def docs(spark):
    """Create equal-length documents from three sources: 16,000 web, 4,000 books and 1,000 with a null source."""
    source = when(col("id") < 16_000, "web").when(col("id") < 20_000, "books")
    return spark.range(21_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(4000)
        )
        return bisect_right(list(accumulate(pmf)), probability) if mean else 0

    cases = [
        (mean, p)
        for mean in (None, 0.0, 0.01, 1.0, 7.5, 3000.0)
        for p in (1e-6, 0.36, 0.37, 0.9, 1 - 1e-6)
    ]
    input_df = spark.createDataFrame(cases, "mean double, p double")
    actual_df = input_df.withColumn("k", mixing.poisson_quantile(col("mean"), col("p")))
    assert_same_rows(actual_df, [(*case, compute_quantile(*case)) for case in cases])


def test_computes_temperature_sampling_rates(docs):
    rates = {
        row.source: (row.weight, row.rate)
        for row in mixing.compute_sampling_rates(docs).collect()
    }
    expected = {"web": (4 / 7, 0.75), "books": (2 / 7, 1.5), None: (1 / 7, 3.0)}
    assert rates == {source: pytest.approx(pair) for source, pair in expected.items()}


def test_replication_matches_weights_with_poisson_counts(docs):
    rows = mixing.replicate(
        docs,
        mixing.compute_sampling_rates(docs, {"web": 1, None: 3, "absent": 9}, epochs=2),
    ).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 10_500, None: 31_500}, rel=0.03
    )
    unsampled_fraction = (
        1 - len({row.doc_id for row in rows if row.source == "web"}) / 16_000
    )
    assert unsampled_fraction == pytest.approx(math.exp(-10_500 / 16_000), abs=0.015)


def test_shuffle_order_is_random_and_depends_only_on_seed(docs):
    def collect_order(df, seed):
        return (
            mixing.replicate(df, mixing.compute_sampling_rates(df), seed)
            .select("doc_id", "copy")
            .collect()
        )

    shuffled = collect_order(docs, 0)
    assert shuffled == collect_order(docs.repartition(5), 0) != collect_order(docs, 1)
    assert (
        abs(correlation(range(len(shuffled)), [row.doc_id for row in shuffled])) < 0.03
    )


def test_restores_shuffle_order(docs):
    mixed_df = mixing.replicate(docs, mixing.compute_sampling_rates(docs), seed=3)
    assert_same_rows(
        mixing.restore_shuffle(mixed_df.select(docs.columns), seed=3),
        mixed_df.drop("source").collect(),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "x" * 200_000, "a"),
        (1, None, "a"),
        (2, "y", "a"),
        (2, "y", "a"),
        (3, "", "sizeless"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    mixed_rows = mixing.replicate(
        docs, mixing.compute_sampling_rates(docs, epochs=20)
    ).collect()
    copy_counts = Counter((row.doc_id, row.copy) for row in mixed_rows)
    assert {(doc_id, count) for (doc_id, _), count in copy_counts.items()} == {
        (None, 1),
        (1, 1),
        (2, 2),
    }
    assert preserves_other_columns(mixed_rows, "copy", "shuffle_key")
    assert (
        mixing.replicate(
            docs.limit(0), mixing.compute_sampling_rates(docs.limit(0))
        ).collect()
        == []
    )
