"""Arrow and NumPy helpers for code that runs inside tasks.

Many sequences are held as one flat array and their ``bounds``: sequence i is ``flat[bounds[i]:bounds[i + 1]]``.
Groups of neighbouring elements are given by ``opens``, which is true for the first element of each group.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _slice_by_weight(
    batch: pa.RecordBatch, weights: pa.Array, total: int
) -> Iterator[pa.RecordBatch]:
    for start, size in zip(
        *group_starts_and_sizes(
            group_start_mask(np.cumsum(weights.to_numpy(), dtype=np.int64) // total)
        )
    ):
        yield batch.slice(start, size)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about a megabyte of ``text``, since working arrays are many times as large."""
    for batch in batches:
        yield from _slice_by_weight(
            batch, pc.binary_length(batch["text"]), _SLICE_BYTES
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, weight: str, total: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` into blocks of about ``total`` in ``weight``, never inside a group."""
    waiting = []
    for batch in batches:
        for part in _slice_by_weight(batch, batch[weight], total):
            block = pa.concat_batches([*waiting, part])
            last_group = np.flatnonzero(group_start_mask(block[key].to_numpy()))[-1]
            if last_group:
                yield block.slice(0, last_group)
            waiting = [block.slice(last_group)]
    yield from waiting


def group_start_mask(values: np.ndarray) -> np.ndarray:
    """``opens`` for the runs of equal values."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def group_starts_and_sizes(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of every group."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def duplicate_mask(opens: np.ndarray) -> np.ndarray:
    """Which elements belong to a group of two or more."""
    return ~(opens & np.roll(opens, -1))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of sequences with these sizes, its sequence and its place in that."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - sizes_to_offsets(sizes)[owner]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binary values, of which none is null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


class Words(NamedTuple):
    """The words of several texts. ``starts`` and ``stops`` are byte positions in the texts laid end to end."""

    encoded: pa.DictionaryArray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def hashes(self) -> np.ndarray:
        vocabulary = self.encoded.dictionary.to_numpy(zero_copy_only=False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashed[self.encoded.indices.to_numpy()]


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split flat texts at ASCII white space."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = solid[1:] & solid[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(solid & ~continues[:-1])
    stops = np.flatnonzero(solid & ~continues[1:]) + 1
    encoded = unflatten_bytes(
        data[solid], sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    return Words(encoded, np.searchsorted(starts, bounds), starts, stops)


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values that sends similar ones far apart."""
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every ``width`` consecutive values, in log(width) passes. The two halves of a fold may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols."""
    return mix64(
        rolling_reduce(
            symbols.astype(np.uint64), width, lambda left, right: mix64(left) + right
        )
    )
