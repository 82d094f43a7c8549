"""One shard of the line index: a minimal perfect hash (Limasset et al., 2017) and the arrays that it indexes.

Keys are 128-bit hashes, passed as two uint64 arrays of high and low halves. The keys themselves are not stored.
"""

from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

from shipseal.llm.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def _bit_position(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (
        mix64(mix64(mix64(high + np.uint64(level)) + low)) % np.uint64(size)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function that maps n keys to slots 0 to n - 1 using about 3.3 bits per key.

    A key that hashes to a first-level bit without a collision sets that bit. Colliding keys are rehashed at the next,
    smaller level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build the hash function. The keys must be distinct."""
        levels = []
        while len(high):
            size = -(-_BITS_PER_KEY * len(high) // 64) * 64
            positions = _bit_position(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            has_collision = ~levels[-1][positions]
            high = high[has_collision]
            low = low[has_collision]
        packed = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], "<u8"), packed.view("<u8")
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            index, shift = np.divmod(
                level_start + _bit_position(high[pending], low[pending], level, size),
                64,
            )
            word = self.words[index]
            bit = np.uint64(1) << shift.astype(np.uint64)
            found = word & bit > 0
            slots[pending[found]] = (
                self._set_before[index] + np.bitwise_count(word & (bit - np.uint64(1)))
            )[found]
            pending = pending[~found]
            level_start = level_start + size
        return slots


@dataclass(frozen=True)
class Shard:
    """A shard serialized as little-endian arrays. Each key takes 20 bytes plus a few bits for the perfect hash."""

    level_sizes: bytes
    words: bytes
    fingerprints: bytes
    counts: bytes
    owners: bytes

    @classmethod
    def columns(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def build(
        cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> Self:
        """Build a shard from keys and their counts and owners. Counts are capped at the uint32 maximum."""
        hash_fn = PerfectHash.build(high, low)
        order = np.argsort(hash_fn.slots(high, low))
        values = (
            low.astype("<u8"),
            np.minimum(counts, 2**32 - 1).astype("<u4"),
            owners.astype("<i8"),
        )
        return cls(
            hash_fn.level_sizes.tobytes(),
            hash_fn.words.tobytes(),
            *(arr[order].tobytes() for arr in values)
        )

    @cached_property
    def _function(self) -> PerfectHash:
        return PerfectHash(
            np.frombuffer(self.level_sizes, "<u8"), np.frombuffer(self.words, "<u8")
        )

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and owner of each key. Unknown keys fail the fingerprint check and get a count of 0."""
        slots = self._function.slots(high, low)
        found = (slots >= 0) & (np.frombuffer(self.fingerprints, "<u8")[slots] == low)
        return (
            np.frombuffer(self.counts, "<u4")[slots] * found,
            np.frombuffer(self.owners, "<i8")[slots],
        )
