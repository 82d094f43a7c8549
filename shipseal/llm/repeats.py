"""Find candidate segments that may contain repeats, for the two substring deduplicators.

A *window* is a fixed-length sequence of symbols (bytes or words) in one document. Its *anchor* (minimizer) is the
minimum hash of its n-grams, so identical windows have the same anchor at the same offset. Adjacent windows usually
share an anchor and are grouped into one *segment*. Most segments have a unique anchor and so contain no repeat. They
are filtered out using hashes alone, so only the text of the remaining segments is sorted. A hash collision only adds
a false positive candidate.

An anchor is *hot* (``crowded``) if it is too frequent for one task, as in boilerplate or a long row of dashes. The
share of text under hot anchors grows with the corpus, so it must also be shuffled by segment rather than by window.
Duplicate segments are resolved by aggregation, and the rest are re-anchored on longer, more selective n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from shipseal.llm import arrays
from shipseal.llm.corpus import DOC_KEY, select_keyed_texts
from shipseal.llm.expressions import let, split_on_whitespace
from shipseal.scratch import materialize, materialize_with_counts, short_lived
from shipseal.session import ship_package

SPANS_SCHEMA = "doc long, variant long, start int, stop int"

_SPAN_BOUND_COLUMNS = ("start", "stop")
_SEGMENT_FIELDS = ("start", "windows", "lead", "uses", "first_byte", "n_bytes")
_PART_COLUMNS = (*DOC_KEY, "start", "windows", "lead", "uses", "anchor", "body")
_PARTS_SCHEMA = "doc long, variant long, start int, windows int, lead int, uses int, anchor long, body binary"
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class WindowConfig:
    """Settings for windows of ``length`` bytes or words. An anchor is hot if it occurs more than ``crowd`` times."""

    length: int
    by_word: bool
    crowd: int
    level: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or self.crowd < 1:
            raise ValueError(
                "The length of a repeat and the size of a group must be positive."
            )

    @property
    def gram(self) -> int:
        """The n-gram size, initially a third of a window: long enough to be rare, short enough to anchor many windows.

        Each additional ``level`` divides the difference between the window length and the n-gram size by three.
        """
        return self.length - 2 * self.length // 3 ** (self.level + 1)


def _split_into_segments(
    symbols: np.ndarray,
    bounds: np.ndarray,
    config: WindowConfig,
    *split_points: np.ndarray,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of segments from flattened texts, with their row, first symbol, window count and anchor fields."""
    ngrams_per_window = config.length - config.gram + 1
    boundaries = np.concatenate([bounds, bounds - config.length + 1, *split_points])
    for base in range(0, len(symbols) - config.length + 1, _WINDOW_BATCH_SIZE):
        hashes = arrays.ngram_hashes(
            symbols[base : base + _WINDOW_BATCH_SIZE + config.length - 1], config.gram
        )
        anchors = arrays.rolling_reduce(hashes, ngrams_per_window, np.minimum)
        is_start = arrays.group_start_mask(anchors)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_start))]
            - base
        ] = True
        starts, sizes = arrays.group_starts_and_sizes(is_start)
        anchor_recurs = (hashes[: len(anchors)] == anchors) & ~np.roll(is_start, -1)
        rows = np.searchsorted(bounds, base + starts, "right") - 1
        segments = {
            "row": rows,
            "first": base + starts,
            "windows": sizes,
            "anchor": anchors[starts].view(np.int64),
            "lead": np.lib.stride_tricks.sliding_window_view(hashes, ngrams_per_window)[
                starts
            ].argmin(axis=1),
            "uses": 1 + np.add.reduceat(anchor_recurs, starts, dtype=np.int32),
        }
        in_bounds = base + starts + config.length <= bounds[rows + 1]
        yield {name: values[in_bounds] for name, values in segments.items()}


def _locate_segments(
    data: np.ndarray,
    byte_bounds: np.ndarray,
    words: arrays.Words | None,
    config: WindowConfig,
    *split_points: np.ndarray,
) -> dict[str, np.ndarray]:
    """Collect all segments and add their offsets within each text. Each of ``split_points`` forces a new segment."""
    symbols, bounds = (words.hashes(), words.bounds) if words else (data, byte_bounds)
    batches = list(_split_into_segments(symbols, bounds, config, *split_points))
    if not batches:
        return {}
    segments = {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }
    row = segments["row"]
    first = segments["first"]
    last = segments["first"] + segments["windows"] + config.length - 2
    byte_start, byte_stop = (
        (words.starts[first], words.stops[last]) if words else (first, last + 1)
    )
    return segments | {
        "start": first - bounds[row],
        "first_byte": byte_start - byte_bounds[row],
        "n_bytes": byte_stop - byte_start,
    }


def _extract_segments(texts: DataFrame, config: WindowConfig) -> DataFrame:
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            data, byte_bounds = arrays.flatten_bytes(batch["text"])
            words = arrays.split_words(data, byte_bounds) if config.by_word else None
            segments = _locate_segments(data, byte_bounds, words, config)
            if not segments:
                continue
            columns = {name: batch[name].take(segments["row"]) for name in DOC_KEY} | {
                "anchor": segments["anchor"]
            }
            yield pa.record_batch(
                columns
                | {name: segments[name].astype(np.int32) for name in _SEGMENT_FIELDS}
            )

    fields = ", ".join(f"{name} int" for name in _SEGMENT_FIELDS)
    return texts.mapInArrow(
        extract_partition, f"doc long, variant long, anchor long, {fields}"
    )


def _find_shared_anchors(segments: DataFrame, config: WindowConfig) -> DataFrame:
    anchor_counts = (
        segments.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    return anchor_counts.select("anchor", (col("uses") > config.crowd).alias("crowded"))


def find_candidate_segments(docs: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the segments that may contain a repeat.

    Each row has ``DOC_KEY``, ``start`` (offset in the document), ``windows`` (window count), ``body`` (bytes),
    ``anchor``, ``lead`` (number of symbols before the anchor) and ``crowded`` (whether the anchor is hot). In text with
    a short period, the windows of one segment match the anchor at several positions, so ``uses`` is greater than 1.
    """
    ship_package(docs.sparkSession)
    texts = select_keyed_texts(docs)
    with short_lived(docs.sparkSession) as persist_result:
        segments = materialize(_extract_segments(texts, config))
        shared_anchors = materialize(_find_shared_anchors(segments, config))
        segment_set = collect_set(struct("anchor", "crowded", *_SEGMENT_FIELDS)).alias(
            "pieces"
        )
        candidates = persist_result(
            segments.join(shared_anchors, "anchor").groupBy(DOC_KEY).agg(segment_set)
        )

    def with_bodies(data: Column) -> Column:
        def with_body(segment: Column) -> Column:
            return segment.withField(
                "body", substring(data, segment["first_byte"] + 1, segment["n_bytes"])
            )

        return transform("pieces", with_body)

    enriched = texts.join(candidates, DOC_KEY).select(
        *DOC_KEY, inline(let(col("text").cast("binary"), with_bodies))
    )
    return enriched.drop("first_byte", "n_bytes")


def _find_duplicate_spans(spans: DataFrame, spare_first: bool) -> DataFrame:
    """Return the distinct ``spans`` that share a ``digest`` with another span.

    At most one span per digest is excluded: the first with ``spare_first``, otherwise a sole occurrence. It is
    excluded by position, so the other occurrences of a common passage are never shuffled by digest.
    """
    span_key = [*DOC_KEY, "start", "stop"]
    by_digest = spans.groupBy("digest")
    if spare_first:
        excluded = by_digest.agg(F.min(struct(*span_key)).alias("first")).select(
            "first.*"
        )
    else:
        excluded = by_digest.agg(
            count("*").alias("copies"), *(F.min(name).alias(name) for name in span_key)
        )
        excluded = excluded.filter("copies = 1")
    flagged = spans.select(*span_key, lit(False).alias("spared")).union(
        excluded.select(*span_key, lit(True))
    )
    return (
        flagged.groupBy(span_key)
        .agg(bool_or("spared").alias("spared"))
        .filter("not spared")
        .drop("spared")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge the overlapping or adjacent spans in an array and return them in order.

    Starts and stops are sorted independently. A merged span ends where the next start exceeds the current stop.
    """

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(stops, index - 1), lit(True)),
        )
        merged_stops = F.filter(
            stops,
            lambda stop, index: coalesce(get(starts, index + 1) > stop, lit(True)),
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    endpoints = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["stop"]).alias("stops"),
    )
    return let(endpoints, merge_endpoints)


def _find_cyclic_repeats(
    symbols: np.ndarray, bounds: np.ndarray, is_cyclic: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of window starts: those with a later, and an earlier, duplicate in the same cyclic segment."""
    segment_idx, offset = arrays.expand_indices(
        np.where(is_cyclic, np.diff(bounds) - length + 1, 0)
    )
    starts = bounds[segment_idx] + offset
    starts = starts[
        np.lexsort((arrays.ngram_hashes(symbols, length)[starts], segment_idx))
    ]
    is_start = arrays.group_start_mask(segment_idx)
    for step in range(length):
        is_start |= arrays.group_start_mask(symbols[step:][starts])
    occurs_later, occurs_earlier = np.zeros((2, len(symbols)), bool)
    occurs_later[starts], occurs_earlier[starts] = ~np.roll(is_start, -1), ~is_start
    return occurs_later, occurs_earlier


def _split_segment_batch(
    segments: pa.RecordBatch, config: WindowConfig, spare_first: bool
) -> pa.Table:
    data, byte_bounds = arrays.flatten_bytes(segments["text"])
    words = arrays.split_words(data, byte_bounds) if config.by_word else None
    symbols, bounds = (
        (words.encoded.indices.to_numpy(), words.bounds)
        if words
        else (data, byte_bounds)
    )
    occurs_later, occurs_earlier = _find_cyclic_repeats(
        symbols, bounds, segments["uses"].to_numpy() > 1, config.length
    )

    def build_run_columns(
        run_starts: np.ndarray, sizes: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        rows = np.searchsorted(bounds, run_starts, "right") - 1
        starts = segments["start"].to_numpy()[rows] + run_starts - bounds[rows]
        positions = {
            "start": starts.astype(np.int32),
            "windows": sizes.astype(np.int32),
        }
        return {name: segments[name].take(rows) for name in DOC_KEY} | positions

    splits = _locate_segments(
        data,
        byte_bounds,
        words,
        config,
        np.flatnonzero(arrays.group_start_mask(occurs_earlier)),
    )
    is_first_occurrence = ~occurs_earlier[splits["first"]]
    splits = {name: values[is_first_occurrence] for name, values in splits.items()}
    part_idx, offset = arrays.expand_indices(splits["n_bytes"])
    byte_starts = byte_bounds[splits["row"]] + splits["first_byte"]
    bodies = arrays.unflatten_bytes(
        data[byte_starts[part_idx] + offset], arrays.sizes_to_offsets(splits["n_bytes"])
    )
    parts = build_run_columns(splits["first"], splits["windows"]) | {
        name: splits[name].astype(np.int32) for name in ("lead", "uses")
    }
    parts |= {"anchor": splits["anchor"], "body": bodies.cast(pa.binary())}

    is_repeat = occurs_earlier if spare_first else occurs_later | occurs_earlier
    is_start = arrays.group_start_mask(is_repeat)
    is_start[bounds[:-1]] = True
    run_starts, sizes = arrays.group_starts_and_sizes(is_start)
    cyclic_repeats = build_run_columns(
        run_starts[is_repeat[run_starts]], sizes[is_repeat[run_starts]]
    )
    return pa.concat_tables(
        [pa.table(parts), pa.table(cyclic_repeats)], promote_options="default"
    )


def _split_segments(
    segments: DataFrame, config: WindowConfig, spare_first: bool
) -> DataFrame:
    """Split segments on the anchors for ``config``. Cycles yield one period, plus a null-body row for the repeats."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            yield from _split_segment_batch(batch, config, spare_first).to_batches()

    return segments.select(
        *DOC_KEY, "start", "uses", col("body").alias("text")
    ).mapInArrow(split_partition, _PARTS_SCHEMA)


def split_hot_anchors(
    segments: DataFrame, config: WindowConfig, spare_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Split segments with hot anchors into segments with non-hot anchors and confirmed repeats (``SPANS_SCHEMA``).

    Segments with identical symbols are deduplicated, ignoring the spacing between words, and only the first is kept.
    If an anchor is still hot, its segments are split using longer n-grams and the process repeats, at most until an
    n-gram covers a whole window. Identical windows share an anchor at every level, so the remaining duplicates are
    still grouped together. With ``spare_first``, the spans exclude the first occurrence of each window.
    """
    content = (
        concat_ws(" ", split_on_whitespace(col("body").cast("string")))
        if config.by_word
        else col("body")
    )
    stop = col("start") + col("windows") + config.length - 1
    derived_columns = {
        "stop": stop,
        "digest": substring(unhex(sha2(content, 256)), 1, 16),
    }
    first = F.min(struct(*_PART_COLUMNS)).alias("first")

    parts = segments.filter("crowded").withColumns(derived_columns)
    non_hot_parts = []
    spans = []
    while True:
        spans.append(_find_duplicate_spans(parts, spare_first))
        deduplicated = materialize(parts.groupBy("digest").agg(first).select("first.*"))
        anchors, counts = materialize_with_counts(
            _find_shared_anchors(deduplicated, config), crowded=col("crowded")
        )
        candidates = deduplicated.join(anchors, "anchor")
        if not counts["crowded"] or (config.level and config.gram == config.length):
            return reduce(DataFrame.union, non_hot_parts, candidates), reduce(
                DataFrame.union, spans
            )
        non_hot_parts.append(candidates.filter("not crowded"))
        config = replace(config, level=config.level + 1)
        splits = materialize(
            _split_segments(
                candidates.filter("crowded"), config, spare_first
            ).withColumns(derived_columns)
        )
        spans.append(
            splits.filter(isnull("body")).select(*DOC_KEY, *_SPAN_BOUND_COLUMNS)
        )
        parts = splits.filter(isnotnull("body"))


def build_span_batch(
    segments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Build a ``SPANS_SCHEMA`` batch from offsets relative to the start of the segment in each of ``rows``."""
    segment_starts = segments["start"].to_numpy()[rows]
    positions = {
        "start": (segment_starts + starts).astype(np.int32),
        "stop": (segment_starts + stops).astype(np.int32),
    }
    return pa.record_batch(
        {name: segments[name].take(rows) for name in DOC_KEY} | positions
    )


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Group ``SPANS_SCHEMA`` rows by ``DOC_KEY`` into a sorted array of merged ``spans``."""
    doc_spans = spans.groupBy(DOC_KEY).agg(
        collect_set(struct(*_SPAN_BOUND_COLUMNS)).alias("spans")
    )
    return doc_spans.withColumn("spans", _merge_spans(col("spans")))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast("array<struct<start int, stop int>>"))


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges of ``length`` symbols outside sorted ``spans``, as (1-based ``first``, ``size``) structs."""

    def build_gap(start: Column, stop: Column) -> Column:
        return struct((start + 1).alias("first"), (stop - start).alias("size"))

    return zip_with(
        concat(array(lit(0)), spans["stop"]),
        concat(spans["start"], array(length)),
        build_gap,
    )
