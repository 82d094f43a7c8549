"""Tests for the predefined queries on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shipseal.llm import queries
from shipseal.llm.tokenizing import Vocabulary
from tests.llm import brute_force
from tests.support import assert_same_rows


def ids_and_texts(tables):
    docs = pq.read_table(tables / "documents.parquet", columns=["doc_id", "text"])
    return docs.sort_by("doc_id").to_pydict().values()


@pytest.mark.parametrize(
    "name",
    [
        name.removesuffix("_SQL").lower()
        for name in dir(queries)
        if name.endswith("_SQL")
    ],
)
def test_query_matches_sql(spark, tables, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{tables / table}.parquet'")
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
    actual = getattr(queries, name)(spark, str(tables))
    expected_types = (
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    )
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


def test_suffix_array_dedup(spark, tables):
    ids, texts = ids_and_texts(tables)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(runs),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (runs, deduped) in zip(
            ids, texts, brute_force.remove_duplicate_bytes(texts, 100)
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, str(tables)), expected)


def test_token_planes(spark, tables):
    ids, texts = ids_and_texts(tables)
    tokenizer = Tokenizer.from_str(Vocabulary.from_file().definition)
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts
    ]
    expected = zip(
        ids,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert_same_rows(queries.token_planes(spark, str(tables)), expected)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.source_mixture, queries.quality_verdicts],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, tables, plans, query
):
    query(spark, str(tables)).write.format("noop").mode("append").save()
    assert len(plans) > 1
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
