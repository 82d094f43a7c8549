"""Deduplicate lines across documents using a sharded minimal perfect hash index.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. The index maps the hash of each distinct
key to its document frequency and its *owner*, the document with the largest id that contains it. Keys that occur in
only one document are not indexed: they never cause a drop, and the fingerprint check rejects them on lookup.

A small index is broadcast, so documents are deduplicated in one pass without a shuffle. A larger index stays
distributed, and line hashes are shuffled to the matching shard. The line text itself is never joined.

Lines are delimited by line feeds, and a null or empty text is one empty line. Duplicate rows count as one document.
See ``corpus`` for the handling of ids, extra columns and empty tables.
"""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shipseal.llm import arrays, corpus
from shipseal.llm.corpus import DOC_KEY
from shipseal.llm.expressions import let
from shipseal.llm.perfect_hash import Shard
from shipseal.scratch import materialize, materialize_with_counts
from shipseal.session import ship_package


@dataclass(frozen=True)
class LineIndex:
    """A line index with ``n_shards`` shards. ``shards`` holds the id and ``Shard`` columns of each non-empty one."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_chars: int


def _hash_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row index, line number and both hash halves of each key with at least ``min_chars`` characters."""
    lines = pc.split_pattern(texts, "\n")
    row_idx, line_idx = arrays.expand_indices(lines.value_lengths().to_numpy())
    keys = pc.ascii_trim_whitespace(lines.flatten())
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    encoded = (
        pc.ascii_lower(keys.take(eligible))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    high, low = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, encoded)), "<i8")
        .reshape(-1, 2)
        .T.copy()
    )
    return row_idx[eligible], {
        "line": line_idx[eligible].astype(np.int32),
        "high": high,
        "low": low,
    }


def _hash_document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            row_idx, keys = _hash_keys(batch["text"], min_chars)
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in DOC_KEY} | keys
            )

    return corpus.select_keyed_texts(docs).mapInArrow(
        hash_lines, "doc long, variant long, line int, high long, low long"
    )


def _get_hash_halves(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["high"].to_numpy().view(np.uint64), table["low"].to_numpy().view(
        np.uint64
    )


def build_index(
    docs: DataFrame, min_chars: int = 40, shard_size: int = 100_000
) -> LineIndex:
    """Index the keys of at least ``min_chars`` code points, in shards of about ``shard_size`` keys."""

    def build_shard(keys: pa.Table) -> pa.Table:
        shard = Shard.build(
            *_get_hash_halves(keys),
            keys["documents"].to_numpy(),
            keys["owner"].to_numpy(),
        )
        return pa.Table.from_pylist(
            [{"shard": keys["shard"][0].as_py(), **asdict(shard)}]
        )

    ship_package(docs.sparkSession)
    with corpus.working_space(docs.sparkSession) as persist_result:
        line_hashes = _hash_document_lines(docs, min_chars).drop("line").distinct()
        owner = xxhash64(F.max(struct(*DOC_KEY))).alias("owner")
        key_stats = line_hashes.groupBy("high", "low").agg(
            count("*").alias("documents"), owner
        )
        shared_keys, counts = materialize_with_counts(
            key_stats.filter("documents > 1"), keys=lit(True)
        )
        n_shards = counts["keys"] // shard_size + 1
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in Shard.columns())]
        )
        shards = shared_keys.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
            "shard"
        )
        return LineIndex(
            persist_result(shards.applyInArrow(build_shard, schema)),
            n_shards,
            counts["keys"],
            min_chars,
        )


def _load_shard(row: Mapping[str, bytes]) -> Shard:
    return Shard(*(bytes(row[name]) for name in Shard.columns()))


def _is_duplicate_line(
    shard: Shard, probes: pa.Table, min_documents: int
) -> np.ndarray:
    counts, owners = shard.probe(*_get_hash_halves(probes))
    return (counts >= min_documents) & (owners != probes["holder"].to_numpy())


def _probe_broadcast_index(index: LineIndex, min_documents: int) -> Column:
    """Broadcast the full index and return a column of each document's duplicate line numbers."""
    shards_by_id = {row["shard"]: _load_shard(row) for row in index.shards.collect()}
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards
    min_chars = index.min_chars

    def probe_batch(batch: pa.RecordBatch) -> pa.Array:
        row_idx, keys = _hash_keys(batch["text"], min_chars)
        probes = pa.table(keys | {"holder": batch["holder"].take(row_idx)})
        is_duplicate = np.zeros(len(row_idx), bool)
        shard_ids = keys["high"] % n_shards
        for shard_id, shard in broadcast_shards.value.items():
            probe_idx = np.flatnonzero(shard_ids == shard_id)
            is_duplicate[probe_idx] = _is_duplicate_line(
                shard, probes.take(probe_idx), min_documents
            )
        offsets = np.searchsorted(
            row_idx[is_duplicate], np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, keys["line"][is_duplicate])

    @arrow_udf("array<int>")
    def find_duplicate_lines(texts: pa.Array, doc_key_hashes: pa.Array) -> pa.Array:
        batches = arrays.slice_text_batches(
            [pa.record_batch({"text": texts, "holder": doc_key_hashes})]
        )
        return pa.concat_arrays([probe_batch(batch) for batch in batches])

    return find_duplicate_lines(corpus.text_or_empty(), xxhash64(*corpus.key_columns()))


def _probe_by_shard(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Return duplicate line numbers (``lines``) per ``DOC_KEY``. Hot shards are salted and replicated to limit skew."""

    def probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
        if not shards.num_rows:
            return probes.select([*DOC_KEY, "line"]).slice(0, 0)
        return probes.select([*DOC_KEY, "line"]).filter(
            _is_duplicate_line(
                _load_shard(shards.to_pylist()[0]), probes, min_documents
            )
        )

    shard_id = pmod("high", lit(index.n_shards))
    lines = materialize(
        _hash_document_lines(docs, index.min_chars)
        .distinct()
        .withColumn("shard", shard_id)
    )
    salt_counts = corpus.materialize_lookup_table(
        lines.groupBy("shard").agg(ceil(count("*") / probes_per_task).alias("lanes"))
    )
    salt = pmod(xxhash64(*DOC_KEY, "line"), col("lanes"))
    probes = lines.join(salt_counts, "shard").withColumns(
        {"lane": salt, "holder": xxhash64(*DOC_KEY)}
    )
    replicas = index.shards.join(salt_counts, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    cogrouped = (
        probes.drop("lanes")
        .groupBy("shard", "lane")
        .cogroup(replicas.drop("lanes").groupBy("shard", "lane"))
    )
    duplicates = cogrouped.applyInArrow(probe_shard, "doc long, variant long, line int")
    return duplicates.groupBy(DOC_KEY).agg(
        sort_array(collect_list("line")).alias("lines")
    )


def _line_removal_columns(dropped: Column) -> dict[str, Column]:
    def get_remaining_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
        )

    lines = split(corpus.text_or_empty(), "\n")
    return {
        "text": concat_ws("\n", let(lines, get_remaining_lines)),
        "n_lines": size(lines).cast("long"),
        "dropped": dropped,
    }


def drop_shared_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    broadcast_keys: int = 2_000_000,
    probes_per_task: int = 1_000_000,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, keeping them only in the key's owner.

    Replaces ``text`` and adds ``n_lines`` (the original line count) and ``dropped`` (zero-based line numbers). An
    index of up to ``broadcast_keys`` keys (about 21 bytes each) is broadcast. Neither ``broadcast_keys`` nor
    ``probes_per_task`` affects the result.
    """
    if min_documents < 2:
        raise ValueError("A shared line takes at least two documents.")
    ship_package(docs.sparkSession)
    if index.n_keys <= broadcast_keys:
        return corpus.with_derived_columns(
            docs, _probe_broadcast_index(index, min_documents), _line_removal_columns
        )
    with corpus.working_space(docs.sparkSession) as persist_result:
        duplicates = persist_result(
            _probe_by_shard(docs, index, min_documents, probes_per_task)
        )
    return corpus.annotate(
        docs,
        duplicates,
        lambda row: _line_removal_columns(coalesce(row["lines"], array())),
    )
