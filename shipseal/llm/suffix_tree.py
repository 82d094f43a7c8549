"""Remove passages that occur more than once in the corpus, using a suffix tree partitioned by prefix.

The tree is word-level and sparse: it only indexes suffixes that start at a shared anchor (see ``repeats``), since
every long repeat contains one. Prefixes are extended until each partition fits in memory, so "the" is split further
while a rare word is not (Mansour et al., 2011). Each task then builds the subtrees for its prefixes. A sufficiently
deep internal node is a right-maximal repeat. Extending it to the left, for as long as it matches another leaf of the
same node, gives a maximal repeat.

Words are split on ASCII whitespace and compared without normalization. Repeats never cross documents, and texts
shorter than the minimum repeat length keep all their words. A duplicate row counts as another occurrence, so the text
is removed from both rows. See ``corpus`` for the handling of nulls, extra columns and empty tables.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from shipseal.llm import arrays, repeats
from shipseal.llm.corpus import (
    annotate,
    materialize_lookup_table,
    text_or_empty,
    working_space,
)
from shipseal.llm.expressions import let, split_on_whitespace
from shipseal.scratch import materialize

_SUFFIX_BATCH_SIZE = 4096


class SuffixForest(NamedTuple):
    """Compact suffix trees. Internal node i has a string depth of ``depths[i]`` words and ``sizes[i]`` leaves.

    Its leaves are stored contiguously in ``leaves`` from ``firsts[i]``, so its descendants are the nodes in that range.
    """

    leaves: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray


def build_forest(suffixes: np.ndarray, root_mask: np.ndarray) -> SuffixForest:
    """Build one tree per row group, top-down. ``root_mask`` marks group starts. Rows must end in unique sentinels."""
    leaves = np.arange(len(suffixes))
    is_start = root_mask.copy()
    nodes = [np.empty((3, 0), np.int64)]
    active = np.flatnonzero(arrays.duplicate_mask(is_start))
    depth = 0
    while len(active):
        starts, sizes = arrays.group_starts_and_sizes(is_start[active])
        words = suffixes[leaves[active], depth]
        is_branch = np.minimum.reduceat(words, starts) != np.maximum.reduceat(
            words, starts
        )
        nodes.append(
            np.stack(
                [
                    active[starts[is_branch]],
                    sizes[is_branch],
                    np.full(is_branch.sum(), depth),
                ]
            )
        )
        branch_idx = np.flatnonzero(np.repeat(is_branch, sizes))
        sorted_idx = branch_idx[
            np.lexsort(
                (words[branch_idx], np.repeat(starts[is_branch], sizes[is_branch]))
            )
        ]
        leaves[active[branch_idx]] = leaves[active[sorted_idx]]
        is_start[active[branch_idx]] |= arrays.group_start_mask(words[sorted_idx])
        active = active[arrays.duplicate_mask(is_start[active])]
        depth = depth + 1
    return SuffixForest(leaves, *np.concatenate(nodes, axis=1))


def _find_anchor_positions(
    words: np.ndarray, bounds: np.ndarray, anchor_offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and position of every occurrence of a segment's anchor within that segment."""
    segment_idx = arrays.expand_indices(np.diff(bounds))[0]
    anchors = bounds[:-1] + anchor_offsets
    offsets = np.arange(ngram_size)
    positions = np.flatnonzero(words == words[anchors][segment_idx])
    positions = positions[positions + ngram_size <= bounds[segment_idx[positions] + 1]]
    positions = positions[
        (
            words[positions[:, None] + offsets]
            == words[anchors[segment_idx[positions], None] + offsets]
        ).all(axis=1)
    ]
    return segment_idx[positions], positions


def _merge_overlaps(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans to reduce task output, since a leaf yields one repeat per deep ancestor."""
    starts, stops, is_start = (
        np.sort(starts),
        np.sort(stops),
        np.ones(len(starts), bool),
    )
    is_start[1:] = starts[1:] >= stops[:-1]
    return starts[is_start], stops[np.roll(is_start, -1)]


def _find_maximal_repeats(
    segments: pa.RecordBatch, config: repeats.WindowConfig
) -> pa.RecordBatch:
    """Return repeat spans of at least ``config.length`` words around anchors. ``segments`` must be sorted by prefix."""
    encoded, bounds, _, _ = arrays.split_words(*arrays.flatten_bytes(segments["body"]))
    words = encoded.indices.to_numpy()
    offsets = np.arange(config.length)
    segment_idx, anchor_positions = _find_anchor_positions(
        words, bounds, segments["lead"].to_numpy(), config.gram
    )

    def gather_words(shifts: np.ndarray) -> np.ndarray:
        """Gather words at ``shifts`` from each anchor. A unique sentinel ends each row and pads outside the segment."""
        positions = anchor_positions[:, None] + shifts
        sentinels = -1 - np.arange(len(anchor_positions), dtype=words.dtype)[:, None]
        in_bounds = (positions >= bounds[segment_idx, None]) & (
            positions < bounds[segment_idx + 1, None]
        )
        return np.hstack(
            [
                np.where(in_bounds, words.take(positions, mode="clip"), sentinels),
                sentinels,
            ]
        )

    root_mask = arrays.group_start_mask(segments["prefix"].to_numpy()[segment_idx])
    left_contexts = gather_words(-1 - offsets)
    forest = build_forest(gather_words(offsets), root_mask)

    deep_nodes = np.flatnonzero(forest.depths >= config.gram)
    node, leaf_offset = arrays.expand_indices(forest.sizes[deep_nodes])
    leaf = forest.leaves[forest.firsts[deep_nodes][node] + leaf_offset]
    depth = forest.depths[deep_nodes][node]
    # Sorting a node's leaves by left context puts each leaf next to its longest match.
    leaf = leaf[
        np.lexsort(
            (np.argsort(build_forest(left_contexts, root_mask).leaves)[leaf], node)
        )
    ]
    match_length = np.where(
        leaf_offset > 0,
        (left_contexts[leaf] != left_contexts[np.roll(leaf, 1)]).argmax(axis=1),
        0,
    )
    left_extension = np.maximum(match_length, np.roll(match_length, -1))

    meets_length = left_extension + depth >= config.length
    starts, stops = _merge_overlaps(
        (anchor_positions[leaf] - left_extension)[meets_length],
        (anchor_positions[leaf] + depth)[meets_length],
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    return repeats.build_span_batch(
        segments, rows, starts - bounds[rows], stops - bounds[rows]
    )


def _prefix_lengths(config: repeats.WindowConfig) -> list[int]:
    """Return prefix lengths of 1, 2, 4, ... words up to the n-gram size, which suffices as the anchor is not hot."""
    return [2**power for power in range(config.gram.bit_length() - 1)] + [config.gram]


def _prefix_hashes(config: repeats.WindowConfig) -> Column:
    """Hash progressively longer prefixes of the suffix that starts at a segment's anchor."""
    anchor_words = F.slice(
        split_on_whitespace(col("body").cast("string")), col("lead") + 1, config.gram
    )
    return let(
        anchor_words,
        lambda words: array(
            *(xxhash64(F.slice(words, 1, n)) for n in _prefix_lengths(config))
        ),
    )


def partition_by_prefix(suffixes: DataFrame, levels: int, group_size: int) -> DataFrame:
    """Replace the ``levels`` hashes in ``prefixes`` with a single ``prefix`` partition key.

    The key is the first hash shared by at most ``group_size`` rows, falling back to the last hash.
    """
    short_prefixes = suffixes.select(
        explode(F.slice("prefixes", 1, levels - 1)).alias("full")
    )
    hot_prefixes = materialize_lookup_table(
        short_prefixes.groupBy("full")
        .count()
        .filter(col("count") > group_size)
        .select("full")
    )
    suffixes = suffixes.withColumn("prefix", col("prefixes")[0])
    for level in range(1, levels):
        next_prefix = when(col("full").isNull(), col("prefix")).otherwise(
            col("prefixes")[level]
        )
        suffixes = suffixes.join(hot_prefixes, col("prefix") == col("full"), "left")
        suffixes = suffixes.withColumn("prefix", next_prefix).drop("full")
    return suffixes.drop("prefixes")


def remove_repeated_passages(
    docs: DataFrame, length: int = 35, group_size: int = 1024
) -> DataFrame:
    """Remove every word covered by a sequence of ``length`` words that also starts elsewhere in the corpus.

    All occurrences are removed, including the first. Duplicates are detected on the original input. Adds ``n_words``,
    the ``removed`` spans (start and stop, in words) and ``n_removed``. Each word in the output ``text`` keeps its
    trailing whitespace.

    ``group_size`` is the maximum number of suffixes per subtree. It has no effect on the result.
    """
    config = repeats.WindowConfig(length, by_word=True, crowd=group_size)

    def find_repeat_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            batches, "prefix", "uses", _SUFFIX_BATCH_SIZE
        ):
            yield _find_maximal_repeats(batch, config)

    with working_space(docs.sparkSession) as persist_result:
        segments = materialize(
            repeats.find_candidate_segments(docs, config).withColumn(
                "prefixes", _prefix_hashes(config)
            )
        )
        split_segments, confirmed_spans = repeats.split_hot_anchors(
            segments, config, spare_first=False
        )
        groups = partition_by_prefix(
            segments.filter("not crowded"), len(_prefix_lengths(config)), group_size
        )
        # The anchor of a split segment is already the hash of a sufficiently long prefix.
        groups = groups.unionByName(split_segments.withColumn("prefix", col("anchor")))
        spans = (
            groups.repartition("prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(find_repeat_spans, repeats.SPANS_SCHEMA)
        )
        spans_to_remove = persist_result(
            repeats.merge_spans_by_document(spans.union(confirmed_spans))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        text = text_or_empty()
        removed = repeats.spans_or_empty(result["spans"])

        def extract_retained_words(words: Column) -> Column:
            gaps = repeats.gaps_between(removed, size(words))
            return flatten(
                transform(gaps, lambda gap: F.slice(words, gap["first"], gap["size"]))
            )

        retained_words = let(
            regexp_extract_all(text, lit(r"\S+\s*"), 0), extract_retained_words
        )
        return {
            "text": when(result.isNull(), text).otherwise(
                concat_ws("", regexp_extract(text, r"^\s*", 0), retained_words)
            ),
            "n_words": size(split_on_whitespace(text)).cast("long"),
            "removed": removed,
            "n_removed": repeats.total_length(removed),
        }

    return annotate(docs, spans_to_remove, build_output_columns)
