"""Cluster near-duplicate documents using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets a small set of *half keys*, each combining a few minhashes, and every pair of half keys is the key
of one LSH table. 24 half keys of 3 minhashes give 276 tables of 6 from only 72 minhashes, where standard banding would
need 1,656. The false negative rate across all tables is then below one in a million at a similarity of 0.8.

Every candidate pair is verified on the full shingle sets, but all pairs in a bucket are never enumerated. Members are
compared with the bucket's most central member, which resolves a near-duplicate cluster of any size. If a bucket still
spans several connected components, an exact prefix filter finds the edges between them.

A document is represented by its set of distinct shingles of lowercased (A-Z) words, stored as 64-bit hashes. A text
shorter than the shingle width is a single shingle. Null and empty texts have no shingles and match nothing, not even
each other. See ``corpus`` for the handling of ids, duplicate rows, extra columns and empty tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shipseal.llm import arrays
from shipseal.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    annotate,
    filter_preserving_columns,
    select_keyed_texts,
    working_space,
)
from shipseal.llm.set_join import verify_candidate_pairs, find_cross_group_candidates
from shipseal.operators.graph import connected_components
from shipseal.operators.joins import lookup
from shipseal.scratch import materialize, materialize_with_counts
from shipseal.session import ship_package

_NODE_FIELD = "node struct<doc long, variant long>"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings: the shingle width in words (``shingle_words``) and inclusive Jaccard threshold (``percent``).

    Each signature has ``halves`` half keys of ``half_size`` minhashes. For a ``percent`` below 80, increase ``halves``
    or decrease ``half_size`` to maintain the same recall.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 24
    half_size: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.half_size, self.halves - 1) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, with two half keys at least, and percent at most 100."
            )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = arrays.split_words(*arrays.flatten_bytes(pc.ascii_lower(texts)))
    hashes = words.hashes()
    shingles = arrays.ngram_hashes(hashes, width)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            sets.append(
                arrays.ngram_hashes(hashes[start:stop], stop - start)
                + np.uint64(stop - start)
            )
        else:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(doc_shingles[arrays.group_start_mask(doc_shingles)])
    return sets


def compute_half_keys(sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Return one row of half keys per shingle set. All sets must be non-empty."""
    hashes = np.concatenate(sets)
    starts = arrays.sizes_to_offsets([len(s) for s in sets])[:-1]
    keys = np.zeros((len(sets), config.halves), np.uint64)
    for seed in range(config.halves * config.half_size):
        permuted = hashes * np.uint64(xxhash.xxh3_64_intdigest(b"", seed) | 1)
        half_idx = seed % config.halves
        keys[:, half_idx] = arrays.mix64(keys[:, half_idx]) + np.minimum.reduceat(
            permuted, starts
        )
    return keys


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(sizes).astype(np.int32), values.view(np.int64)
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the shingle set ``size``, ``digest`` and half keys of each ``node``. An empty set has only a size."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            sets = _shingle_sets(batch["text"], config.shingle_words)
            sizes = np.array([len(s) for s in sets])
            non_empty_sets = [s for s in sets if len(s)]
            digests = pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            )
            keys = (
                compute_half_keys(non_empty_sets, config).ravel()
                if non_empty_sets
                else np.empty(0, np.uint64)
            )
            columns = [
                batch["node"],
                sizes,
                digests,
                _to_list_array(keys, config.halves * (sizes > 0)),
            ]
            yield pa.record_batch(columns, ["node", "size", "digest", "halves"])

    return texts.mapInArrow(
        compute_batch_signatures,
        f"{_NODE_FIELD}, size long, digest binary, halves array<long>",
    )


def _build_shingle_table(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            elements = _to_list_array(
                np.concatenate(sets), np.array([len(s) for s in sets])
            )
            yield pa.record_batch({"node": batch["node"], "elements": elements})

    return texts.mapInArrow(compute_shingles, f"{_NODE_FIELD}, elements array<long>")


def _bucket_members(unique_signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for every LSH bucket member except the centre itself.

    Half keys unique to one node cannot cause a collision and are skipped. The rest are replaced by a hash of the nodes
    that share them, so tables in which the same nodes collide collapse into one bucket. The centre is the member with
    the highest total half key frequency.
    """
    half_keys = unique_signatures.select("node", explode("halves").alias("half"))
    key_stats = half_keys.groupBy("half").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("name")
    )
    keys_by_node = lookup(
        half_keys, key_stats.filter("holders > 1"), "half", "inner"
    ).groupBy("node")
    nodes = keys_by_node.agg(
        sort_array(collect_list("name")).alias("names"), F.sum("holders").alias("pull")
    )

    def hash_with_preceding_keys(key: Column, index: Column) -> Column:
        return transform(
            F.slice("names", 1, index),
            lambda preceding_key: xxhash64(preceding_key, key),
        )

    bucket_keys = array_distinct(flatten(transform("names", hash_with_preceding_keys)))
    members = materialize(
        nodes.select("node", "pull", explode(bucket_keys).alias("bucket"))
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("pull", "node"))["node"].alias("centre")
    )
    return (
        lookup(members, centres, "bucket", "inner")
        .filter("node != centre")
        .select("bucket", "node", "centre")
    )


def _with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(nodes, components, "node").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` (its component hash) for members of buckets that span multiple components."""
    labelled = materialize(
        _with_root(members, components).select(
            "bucket", "node", xxhash64("root").alias("group")
        )
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup(labelled, mixed_buckets, "bucket", "left_semi")
        .select("node", "group")
        .distinct()
    )


def _cluster_similar_sets(
    unique_signatures: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Map nodes with distinct shingle sets to the smallest node in their component of the similarity graph."""
    members = materialize(_bucket_members(unique_signatures))
    threshold = config.percent
    candidate_nodes = members.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    candidate_texts = lookup(
        texts, candidate_nodes, "node", "left_semi"
    ).dropDuplicates(["node"])
    sets = materialize(_build_shingle_table(candidate_texts, config.shingle_words))
    components = materialize(
        connected_components(
            verify_candidate_pairs(members.select("node", "centre"), sets, threshold)
        )
    )
    pairs = find_cross_group_candidates(
        materialize(sets.join(_find_unresolved_members(members, components), "node")),
        threshold,
    )
    cross_edges, counts = materialize_with_counts(
        verify_candidate_pairs(pairs, sets, threshold), bridges=lit(True)
    )
    return (
        connected_components(cross_edges.union(components))
        if counts["bridges"]
        else components
    )


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group similar documents into connected components. Identical shingle sets are first collapsed into one node.

    Adds ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (true for that id's document).
    """
    ship_package(docs.sparkSession)
    texts = select_keyed_texts(docs).select(struct(*DOC_KEY).alias("node"), "text")
    with working_space(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_signatures(texts, config))
        representatives = (
            signatures.filter("size > 0")
            .groupBy("digest")
            .agg(F.min(struct("node", "halves")).alias("first"))
        )
        unique_signatures = materialize(representatives.select("digest", "first.*"))
        roots = _with_root(
            unique_signatures.drop("halves"),
            _cluster_similar_sets(unique_signatures, texts, config),
        ).drop("node")
        labelled = lookup(signatures.drop("halves").distinct(), roots, "digest")
        groups = persist_result(
            labelled.select("node.*", "size", coalesce("root", "node").alias("root"))
        )

    def build_output_columns(row: Column) -> dict[str, Column]:
        root = row["root"]
        return {
            "n_shingles": row["size"],
            "component_id": nullif(root["doc"], lit(NULL_ID_SENTINEL)),
            "kept": (root["doc"] == row["doc"]) & (root["variant"] == row["variant"]),
        }

    return annotate(docs, groups, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per group found by ``group_near_duplicates``, preserving the input columns."""

    def select_representatives(df: DataFrame) -> DataFrame:
        return (
            group_near_duplicates(df, config)
            .filter("kept")
            .dropDuplicates(["doc_id", "text"])
        )

    return filter_preserving_columns(docs, select_representatives)
