"""Brute-force reference implementations of the operators. Input texts must be ordered by ID."""

import re
from collections import Counter
from itertools import combinations, groupby


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def merge_into_spans(positions):
    """Merge consecutive positions into maximal half-open (start, stop) spans."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def sliding_windows(tokens, length):
    return [
        (start, tuple(tokens[start : start + length]))
        for start in range(len(tokens) - length + 1)
    ]


def remove_duplicate_bytes(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed_positions = set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_positions.update(range(start, start + length))
            seen.add(data[start : start + length])
        yield merge_into_spans(removed_positions), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )


def remove_repeated_words(texts, length):
    """Yield the removed spans and remaining words for each text."""
    tokenized_texts = [split_words(text) for text in texts]
    counts = Counter(
        window
        for words in tokenized_texts
        for _, window in sliding_windows(words, length)
    )
    for words in tokenized_texts:
        repeat_starts = [
            start
            for start, window in sliding_windows(words, length)
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(length)
        }
        yield merge_into_spans(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def shingles(text, width):
    words = split_words(lower(text))
    return {
        window for _, window in sliding_windows(words, min(width, len(words))) if window
    }


def components(texts, width, threshold_percent=80):
    """Return each text's shingle count and the smallest index in its connected component."""
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


def search_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))


def find_matches(texts, items, window_size, slop):
    """Yield (doc_id, item_id, start, stop, is_exact) for each phrase match."""
    tokenized_texts = [dict(enumerate(search_words(text))) for text in texts]
    counts = Counter(word for words in tokenized_texts for word in words.values())
    for item_id, item_words in enumerate(map(search_words, items)):
        for phrase in {
            phrase
            for _, phrase in sliding_windows(
                item_words, min(window_size, len(item_words))
            )
            if phrase
        }:
            rarest_index = min(range(len(phrase)), key=lambda i: counts[phrase[i]])
            for doc_id, words in enumerate(tokenized_texts):
                for start in (
                    pos - rarest_index
                    for pos, word in words.items()
                    if word == phrase[rarest_index]
                ):
                    expected = list(enumerate(phrase, start))
                    if all(
                        word in map(words.get, range(pos - slop, pos + slop + 1))
                        for pos, word in expected
                    ):
                        yield doc_id, str(item_id), start, start + len(phrase), all(
                            words.get(pos) == word for pos, word in expected
                        )
