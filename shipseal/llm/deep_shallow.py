"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) over all buckets in a single task's block of text.

Suffixes are compared eight bytes at a time. Each step is vectorized across all unsorted groups.
"""

import numpy as np

from shipseal.llm.arrays import group_start_mask, group_starts_and_sizes, duplicate_mask

_SYMBOL_BYTES = 8


def _pack_symbols(text: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    """Pack ``n_bytes`` from each start offset into a row of big-endian integers, preserving lexicographic order."""
    width = -(-n_bytes // _SYMBOL_BYTES) * _SYMBOL_BYTES
    rows = np.lib.stride_tricks.sliding_window_view(text, width)[starts]
    rows[:, n_bytes:] = 0
    return rows.view(">u8")


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    start_mask: np.ndarray,
    max_depth: int,
) -> None:
    """Sort each group in place by three-way partitioning. Only suffixes tied with the pivot advance a symbol."""
    symbol_at = np.ndarray(len(text) - _SYMBOL_BYTES + 1, ">u8", text, strides=(1,))
    active_idx = np.flatnonzero(duplicate_mask(start_mask) & (max_depth > 0))
    depth = np.zeros(len(active_idx), np.int64)
    while len(active_idx):
        suffix_ids, (group_starts, sizes) = order[active_idx], group_starts_and_sizes(
            start_mask[active_idx]
        )
        symbols = symbol_at[starts[suffix_ids] + depth].astype(np.uint64)
        pivots = np.repeat(symbols[group_starts + sizes // 2], sizes)
        partition_ids = (
            np.repeat(3 * group_starts, sizes)
            + (symbols >= pivots)
            + (symbols > pivots)
        )
        sort_idx = np.argsort(partition_ids, kind="stable")
        order[active_idx], start_mask[active_idx] = suffix_ids[
            sort_idx
        ], group_start_mask(partition_ids[sort_idx])
        depth += _SYMBOL_BYTES * (symbols == pivots)[sort_idx]
        unsorted = duplicate_mask(start_mask[active_idx]) & (depth < max_depth)
        active_idx = active_idx[unsorted]
        depth = depth[unsorted]


def _blind_trie_sort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    start_mask: np.ndarray,
    max_depth: int,
) -> None:
    """Sort each group in place by building a blind trie level by level and taking its leaves in order.

    Each node stores only a skip length and branches on the symbol at that offset. A long common prefix therefore
    costs one comparison, whereas quicksort would partition once per symbol.
    """
    active_idx = np.flatnonzero(duplicate_mask(start_mask))
    suffixes = _pack_symbols(text, starts[order[active_idx]], max_depth)
    while len(active_idx):
        group_starts, sizes = group_starts_and_sizes(start_mask[active_idx])
        raw = suffixes.view(np.uint64)
        leaf_depth = suffixes.shape[1]
        mismatches = np.ones((len(active_idx), leaf_depth + 1), bool)
        mismatches[1:, :-1] = raw[1:] != raw[:-1]
        lcp_lengths = mismatches.argmax(axis=1)
        lcp_lengths[group_starts] = leaf_depth
        skip = np.repeat(np.minimum.reduceat(lcp_lengths, group_starts), sizes)
        branching = np.flatnonzero(skip < leaf_depth)
        node = np.repeat(group_starts, sizes)[branching]
        edge = suffixes[branching, skip[branching]].astype(np.uint64)
        sort_idx = np.lexsort((edge, node))
        active_idx = active_idx[branching]
        order[active_idx] = order[active_idx[sort_idx]]
        start_mask[active_idx] |= group_start_mask(edge[sort_idx])
        unsorted = duplicate_mask(start_mask[active_idx])
        active_idx = active_idx[unsorted]
        suffixes = suffixes[branching[sort_idx][unsorted]]


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Multikey quicksort handles the first ``shallow_depth`` bytes,
    and blind tries sort the groups that are still tied.

    Returns the suffix array, as indices into ``starts``, and a start mask for runs with the same bucket and prefix.
    """
    text = np.concatenate([text, np.zeros(_SYMBOL_BYTES, np.uint8)])
    shallow_depth = min(shallow_depth, depth - 1) // _SYMBOL_BYTES * _SYMBOL_BYTES
    order = np.argsort(buckets, kind="stable")
    start_mask = group_start_mask(buckets[order])
    _multikey_quicksort(text, starts, order, start_mask, shallow_depth)
    _blind_trie_sort(
        text, starts + shallow_depth, order, start_mask, depth - shallow_depth
    )
    return order, start_mask
