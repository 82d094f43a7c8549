"""Remove byte strings that occurred earlier in the corpus, using a bucketed suffix array.

On one machine, deep-shallow sorting buckets suffixes by their first two bytes. On a cluster that would shuffle every
suffix separately, at a hundred times the size of the text. Here suffixes are bucketed by anchor and distance to the
anchor (see ``repeats``). Suffixes with a long common prefix still share a bucket, and adjacent ones are shuffled
together. In each suffix array range that shares such a prefix, all but the earliest occurrence are duplicates.

Texts are treated as UTF-8 bytes, and repeats never cross documents. Texts shorter than the minimum repeat length are
unchanged. Rows with the same id and text are tied, so neither counts as earlier. See ``corpus`` for the handling of
nulls, extra columns and empty tables.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    make_valid_utf8,
    octet_length,
    substring,
    transform,
)

from shipseal.llm import arrays, repeats
from shipseal.llm.corpus import DOC_KEY, annotate, text_or_empty, working_space
from shipseal.llm.deep_shallow import sort_suffixes
from shipseal.llm.expressions import let
from shipseal.scratch import materialize

_SUFFIX_BATCH_SIZE = 1 << 15


def _find_later_occurrences(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of windows that have an earlier occurrence. ``segments`` must be sorted by anchor."""
    text, bounds = arrays.flatten_bytes(segments["body"])
    doc, variant, start, anchor_offset, anchor_count = (
        segments[name].to_numpy() for name in (*DOC_KEY, "start", "lead", "uses")
    )
    segment_idx, offset = arrays.expand_indices(segments["windows"].to_numpy())
    anchor_id = np.cumsum(arrays.group_start_mask(segments["anchor"].to_numpy()))
    # The distance is ambiguous when an anchor recurs within a segment, so all its suffixes share a bucket.
    distance = np.where(
        np.isin(anchor_id, anchor_id[anchor_count > 1])[segment_idx],
        0,
        anchor_offset[segment_idx] - offset,
    )
    order, is_start = sort_suffixes(
        text,
        bounds[segment_idx] + offset,
        anchor_id[segment_idx] * length - distance,
        length,
    )

    doc_order = np.lexsort((variant, doc))
    doc_rank = np.empty(len(doc), np.int64)
    doc_rank[doc_order] = np.cumsum(
        arrays.group_start_mask(doc[doc_order])
        | arrays.group_start_mask(variant[doc_order])
    )
    position = (((doc_rank << 32) + start)[segment_idx] + offset)[order]
    run_starts, sizes = arrays.group_starts_and_sizes(is_start)
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = position > np.repeat(
        np.minimum.reduceat(position, run_starts), sizes
    )

    run_starts, sizes = arrays.group_starts_and_sizes(
        arrays.group_start_mask(is_repeat) | (offset == 0)
    )
    run_starts, sizes = run_starts[is_repeat[run_starts]], sizes[is_repeat[run_starts]]
    return repeats.build_span_batch(
        segments,
        segment_idx[run_starts],
        offset[run_starts],
        offset[run_starts] + sizes + length - 1,
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, bucket_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Duplicates are detected on the original input. Adds
    ``n_bytes``, the ``removed`` spans (start and stop, in bytes), ``n_removed`` and ``kept_bytes``. A span boundary
    may split a multi-byte character, in which case its remaining bytes become U+FFFD in the output ``text``.

    ``bucket_size`` is the maximum number of anchor occurrences sorted together. It has no effect on the result.
    """
    config = repeats.WindowConfig(length, by_word=False, crowd=bucket_size)

    def find_repeat_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            batches, "anchor", "windows", _SUFFIX_BATCH_SIZE
        ):
            yield _find_later_occurrences(batch, length)

    with working_space(docs.sparkSession) as persist_result:
        segments = materialize(repeats.find_candidate_segments(docs, config))
        split_segments, confirmed_spans = repeats.split_hot_anchors(
            segments, config, spare_first=True
        )
        buckets = (
            segments.filter("not crowded")
            .unionByName(split_segments)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        spans = buckets.mapInArrow(find_repeat_spans, repeats.SPANS_SCHEMA)
        spans_to_remove = persist_result(
            repeats.merge_spans_by_document(spans.union(confirmed_spans))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = repeats.spans_or_empty(result["spans"])
        n_bytes = octet_length(text_or_empty())

        def extract_retained_bytes(data: Column) -> Column:
            gaps = repeats.gaps_between(removed, n_bytes)
            return transform(
                gaps,
                lambda gap: substring(data, gap["first"], gap["size"]).cast("string"),
            )

        retained_text = concat_ws(
            "", let(text_or_empty().cast("binary"), extract_retained_bytes)
        )
        return {
            "text": make_valid_utf8(retained_text),
            "n_bytes": n_bytes.cast("long"),
            "removed": removed,
            "n_removed": repeats.total_length(removed),
            "kept_bytes": retained_text.cast("binary"),
        }

    return annotate(docs, spans_to_remove, build_output_columns)
