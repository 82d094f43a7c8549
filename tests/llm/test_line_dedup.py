"""Tests for the perfect hash and the line deduplication built on it."""

import numpy as np
import pytest

from shipseal.llm.line_dedup import build_index, drop_shared_lines
from shipseal.llm.perfect_hash import PerfectHash, Shard
from tests.llm.corpora import (
    documents,
    preserves_other_columns,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PARAMETRIZE_STRATEGIES = pytest.mark.parametrize(
    "way", [{}, {"broadcast_keys": -1, "probes_per_task": 500}], ids=str
)


def random_keys(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, (2, count), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = random_keys(1, count)
    perfect_hash = PerfectHash.build(*keys)
    assert sorted(perfect_hash.slots(*keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 256


def test_shard_probe_matches_only_indexed_keys():
    keys = random_keys(1, 5000)
    values = np.arange(1, 5001)
    shard = Shard.build(*keys, values, -values)
    assert np.array_equal(shard.probe(*keys), [values, -values])
    assert not shard.probe(*random_keys(2, 50_000))[0].any()


@PARAMETRIZE_STRATEGIES
def test_line_length_and_document_count_thresholds(spark, way):
    shared_line = "é" * 39 + "x"
    short_line = "é" * 39
    rare_line = "r" * 40
    texts = [f"{shared_line}\n{short_line}\n{rare_line}\n{rare_line}"] * 3
    texts += [
        f" \t{short_line}X\r\n{short_line}\n{rare_line}\n",
        f"{shared_line}\n{short_line}\n{shared_line}",
    ]
    docs = documents(spark, [*texts, shared_line.upper(), None, ""])
    deduped_df = drop_shared_lines(docs, build_index(docs, shard_size=1), **way)
    expected = [
        (i, f"{short_line}\n{rare_line}\n{rare_line}", 4, [0]) for i in range(3)
    ] + [(3, f"{short_line}\n{rare_line}\n", 4, [0])]
    expected += [
        (4, texts[4], 3, []),
        (5, shared_line.upper(), 1, []),
        (6, "", 1, []),
        (7, "", 1, []),
    ]
    assert sorted(map(tuple, deduped_df.collect())) == expected


@PARAMETRIZE_STRATEGIES
def test_handles_skewed_line_and_very_long_document(spark, way):
    footer = make_random_text("footer", 12)
    unique_lines = [make_random_text(i, 12) for i in range(900)]
    docs = documents(
        spark,
        ["\n".join([footer] * 20_000), *(f"{line}\n{footer}" for line in unique_lines)],
    )
    deduped_df = drop_shared_lines(docs, build_index(docs), **way).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduped_df, enumerate(["", *unique_lines[:-1], f"{unique_lines[-1]}\n{footer}"])
    )


@PARAMETRIZE_STRATEGIES
def test_handles_edge_case_rows(spark, way):
    rows = [
        (1, "twice\nshared"),
        (1, "twice\nshared"),
        (1, "shared"),
        (None, "shared\nlast"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = drop_shared_lines(
        docs, build_index(docs, min_chars=1), min_documents=2, **way
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(1, "twice"), (1, "twice"), (1, ""), rows[3], (None, "")],
    )
    assert preserves_other_columns(actual, "dropped")


@PARAMETRIZE_STRATEGIES
def test_handles_empty_input_and_empty_index(spark, way):
    index = build_index(documents(spark, []))
    assert drop_shared_lines(documents(spark, []), index, **way).collect() == []
    assert (
        drop_shared_lines(documents(spark, ["x" * 50]), index, **way).first().text
        == "x" * 50
    )


def test_small_index_lookup_avoids_shuffle(spark, capsys):
    docs = documents(spark, ["x" * 50] * 5)
    drop_shared_lines(docs, build_index(docs)).explain()
    assert "Exchange" not in capsys.readouterr().out
