"""Encode texts inside a task with a tokenizer of the ``tokenizers`` library."""

import json
import os
import threading
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shipseal.llm import arrays

_SLOTS = 1 << 21
_POOL_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_IDLE_SECONDS = 10
# Every white space character of Unicode starts with one of these bytes in UTF-8.
_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_idle_timers: list[threading.Timer] = []


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition. It travels with the tasks, so executors need not have the file.

    With ``specials_as_text``, the string of a special token inside a text is encoded like any other string.
    """

    definition: str
    specials_as_text: bool = False

    @classmethod
    def from_file(cls, path: str | None = None, specials_as_text: bool = False) -> Self:
        """``path`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        return cls(file.read_text(encoding="utf-8"), specials_as_text)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The flat ids and the bounds of whole ``texts``, with ``end_id`` after each and no other id added."""
        ids, bounds = _get_encoder(self).encode(texts)
        _schedule_encoder_eviction()
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _supports_word_encoding(definition: dict) -> bool:
    """Whether ids spell a text byte for byte, and none reaches over the last white space before a word."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not definition.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(letter in model["vocab"] for letter in ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


class _TextEncoder:
    """Gives the tokenizer whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core, and the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.sizes_to_offsets(list(map(len, ids)))


class _CachingWordEncoder(_TextEncoder):
    """Gives the tokenizer only the words that it has not seen lately, which makes for the same ids much sooner.

    Ids are remembered in a pool, under a 128-bit hash of their word. A word takes over the slot of an earlier one,
    and all are forgotten when the pool is full.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        spellings = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        self._id_bytes = np.zeros(max(spellings.values()) + 1, np.int64)
        self._id_bytes[list(spellings.values())] = list(map(len, spellings))
        self._id_bytes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            _SPACE_LEADS + [token.content.encode()[0] for token in added.values()]
        ] = False
        self._slots = np.zeros(_SLOTS, [("key", "u8"), ("start", "i4"), ("size", "i4")])
        self._pool = bytearray()

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which positions hold a space or a line feed that a word of the same text follows."""
        is_cut = np.zeros(len(data) + 1, bool)
        blanks = np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10))
        is_cut[blanks] = self._opens_word[data[blanks + 1]]
        is_cut[bounds - 1] = False
        return is_cut

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in runs, since a call costs more than a word, and part the ids by the bytes that they spell."""
        data, bounds = arrays.flatten_bytes(words)
        opens_run = ~self._cuts(data, bounds)[bounds]
        opens_run[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(arrays.unflatten_bytes(data, bounds[opens_run]))
        return ids, np.searchsorted(
            arrays.sizes_to_offsets(self._id_bytes[ids]), bounds
        )

    def _find(self, words: pa.Array) -> np.ndarray:
        """The slots that say where in the pool the ids of distinct ``words`` lie."""
        if len(self._pool) > _POOL_BYTES:
            self._slots["key"], self._pool = 0, bytearray()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, words.to_numpy(zero_copy_only=False))
        )
        places, keys = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        found = self._slots[places % _SLOTS]
        new = np.flatnonzero(found["key"] != keys)
        ids, bounds = self._encode_new(words.take(new))
        found[new] = np.rec.fromarrays(
            [keys[new], len(self._pool) // 4 + bounds[:-1], np.diff(bounds)],
            found.dtype,
        )
        self._slots[places[new] % _SLOTS] = found[new]
        self._pool += ids.tobytes()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = arrays.flatten_bytes(texts)
        is_cut = self._cuts(data, bounds)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = arrays.unflatten_bytes(data, cuts).dictionary_encode()
        found = self._find(words.dictionary)
        numbers = words.indices.to_numpy()
        sizes = found["size"][numbers]
        ends = arrays.sizes_to_offsets(sizes)
        places = np.repeat(found["start"][numbers] - ends[:-1], sizes) + np.arange(
            ends[-1]
        )
        return (
            np.frombuffer(self._pool, np.uint32)[places],
            ends[np.searchsorted(cuts, bounds)],
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _TextEncoder:
    """One per Python worker, so that what it remembers outlasts a task."""
    return (
        _CachingWordEncoder
        if _supports_word_encoding(json.loads(vocabulary.definition))
        else _TextEncoder
    )(vocabulary)


def _schedule_encoder_eviction() -> None:
    """Python workers live on after a job, and should not hold on to its memory while the next job needs that."""

    def drop() -> None:
        _get_encoder.cache_clear()
        pa.default_memory_pool().release_unused()

    while _idle_timers:
        _idle_timers.pop().cancel()
    timer = threading.Timer(_IDLE_SECONDS, drop)
    timer.daemon = True
    timer.start()
    _idle_timers.append(timer)
