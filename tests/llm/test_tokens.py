"""Tests for tokenization, bit-plane storage of token IDs, and token counting in flat files."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from tokenizers import Tokenizer

from shipseal.llm import tokenizing
from shipseal.llm.prefix_scan import exclusive_prefix_scan
from shipseal.llm.token_counts import count_tokens, list_token_files
from shipseal.llm.token_planes import compress_planes, decompress_planes, write_tokens
from shipseal.llm.tokenizing import Vocabulary
from tests.llm.corpora import documents, make_random_text, with_conflicting_columns
from tests.support import assert_same_rows

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}'.sé中",
    "  ",
    "\n\n",
]
FRAGMENTS += ["the", "42", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(file, specials_as_text):
    vocabulary = Vocabulary.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], file)), specials_as_text
    )
    encode = make_reference_encoder(vocabulary)

    @settings(database=None, deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = vocabulary.encode(pa.array(texts), EOS_TOKEN_ID)
        assert [list(part) for part in np.split(ids, offsets[1:-1])] == list(
            map(encode, texts)
        )

    assert_matches_reference()


def test_encoder_cache_resets_when_full_and_is_evicted_when_idle(monkeypatch):
    monkeypatch.setattr(tokenizing, "_POOL_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_IDLE_SECONDS", 0.5)
    vocabulary = Vocabulary.from_file()
    encode = make_reference_encoder(vocabulary)
    for text in (make_random_text(1, word_count) for word_count in (10, 20, 80, 40)):
        assert list(vocabulary.encode(pa.array([text]), EOS_TOKEN_ID)[0]) == encode(
            text
        )
    tokenizing._idle_timers[-1].join()
    assert not tokenizing._get_encoder.cache_info().currsize


@pytest.mark.parametrize(
    ("largest", "bits"), [(0, 1), (255, 8), (50_256, 16), (2**32 - 1, 32)]
)
def test_planes_round_trip(largest, bits):
    ids = np.append(
        np.random.default_rng(0).integers(0, largest + 1, 1000), largest
    ).astype(np.uint32)
    for plane_bits in (1, 8):
        planes = compress_planes(ids, plane_bits)
        assert len(planes) == -(-bits // plane_bits)
        assert np.array_equal(decompress_planes(planes, plane_bits, 1001), ids)


@pytest.mark.parametrize(("chunk_size", "plane_bits"), [(500, 8), (1 << 16, 1)])
def test_documents_round_trip_in_order_across_shards(
    spark, tmp_path, chunk_size, plane_bits
):
    session = spark.newSession()
    vocabulary = Vocabulary.from_file()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (-5, None),
        (-4, ""),
        (-3, "# is the end id"),
        (-2, "again"),
        (-2, "again"),
        (-1, make_random_text("long", 30_000)),
    ]
    rows += [*((i, make_random_text(i, i)) for i in range(60)), (None, "no id")]
    docs = with_conflicting_columns(documents(session, rows[::-1]))
    files = write_tokens(
        docs,
        str(tmp_path),
        vocabulary,
        EOS_TOKEN_ID,
        chunk_size=chunk_size,
        plane_bits=plane_bits,
    )

    encoded = list(map(make_reference_encoder(vocabulary), (text for _, text in rows)))
    rows_with_offsets = zip(rows, accumulate(map(len, encoded), initial=0), encoded)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in rows_with_offsets
    ]
    assert_same_rows(files.documents(), expected)
    index = files.index().orderBy("start").collect()
    assert [entry.start for entry in index] == list(
        accumulate((entry.n_tokens for entry in index[:-1]), initial=0)
    )
    assert (
        sum(entry.n_tokens != chunk_size for entry in index)
        <= len({entry.shard for entry in index})
        > 4
    )
    assert list(files.ids_between(65_400, 65_600)) == sum(encoded, [])[65_400:65_600]


def test_write_tokens_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    files = write_tokens(
        documents(spark, []), str(tmp_path), Vocabulary.from_file(), EOS_TOKEN_ID
    )
    assert files.documents().collect() == [] and len(files.ids_between(0, 5)) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, ["x"]), str(tmp_path), Vocabulary.from_file(), EOS_TOKEN_ID
        )


def test_prefix_scan_propagates_across_levels(spark):
    df = spark.range(0, 30_000, 7).selectExpr("id % 2 AS kind", "id", "1 AS one")
    scanned_df = exclusive_prefix_scan(
        df, ["kind"], "id", {"earlier": "one"}, {"previous": "id"}
    )
    expected = [
        (row_id, row_id // 14, max(row_id - 14, 0)) for row_id in range(0, 30_000, 7)
    ]
    assert_same_rows(scanned_df.select("id", "earlier", "previous"), expected)


@pytest.mark.parametrize(("id_bytes", "block_size"), [(2, 1), (2, 7), (4, 1 << 21)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, id_bytes, block_size
):
    separator, expected = 0x0101, []
    layouts = {"a b%.bin": ([0, 0, 4, 6, 5000, 1, 0], 9), "deep/closed.bin": ([6], 0)}
    layouts |= {"open.bin": ([], 20), "empty.bin": ([], 0)}
    (tmp_path / "deep").mkdir()
    for name, (lengths, tail_length) in layouts.items():
        # The separator's bytes appear across adjacent IDs, so an unaligned byte search would find false matches.
        ids = np.resize([0x0100, 0x0001], sum(lengths) + len(lengths) + tail_length)
        starts = list(accumulate((length + 1 for length in lengths), initial=0))
        ids[np.array(starts[1:], int) - 1] = separator
        ids.astype(f"<u{id_bytes}").tofile(tmp_path / name)
        path, sizes = f"file:{tmp_path / name}", (
            [*lengths, tail_length] if tail_length else lengths
        )
        expected += [
            (path, i, starts[i], size, i < len(lengths)) for i, size in enumerate(sizes)
        ]
    assert_same_rows(
        count_tokens(
            list_token_files(spark, str(tmp_path)), separator, id_bytes, block_size
        ),
        expected,
    )


def test_count_tokens_file_listing_edge_cases(spark, tmp_path):
    def make_listing(*rows):
        return with_conflicting_columns(
            spark.createDataFrame(list(rows), "path string, length long")
        )

    path = str(tmp_path / "ids")
    np.array([5, EOS_TOKEN_ID], "<u2").tofile(path)
    assert_same_rows(
        count_tokens(
            make_listing((path, 4), (path, 4), (None, 4), ("x", None)), EOS_TOKEN_ID
        ),
        [(path, 0, 0, 1, True)],
    )
    assert count_tokens(make_listing(), EOS_TOKEN_ID).collect() == []
    for length in (3, 6):
        with pytest.raises((PySparkException, Py4JJavaError), match="whole ids"):
            count_tokens(make_listing((path, length)), EOS_TOKEN_ID)
