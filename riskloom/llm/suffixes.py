"""Vectorised operations on the suffixes of a byte string, each truncated to a fixed-length window.

Throughout, `words` is the byte string in the form returned by `sliding_uint64`.
"""

import numpy as np

from riskloom.llm.batches import mix64

_POSITION_BITS = 24


def unique_windows(
    words: np.ndarray, starts: np.ndarray, groups: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the suffixes at `starts` whose first `window` bytes are unique within their group.

    Uses a most-significant-digit (MSD) radix sort limited to that depth. Each pass sorts the groups by their next
    eight-byte digit and splits them where it changes. Singleton groups are dropped from the sort, so the groups
    that remain after the last pass are exactly the duplicate windows.
    """
    order = np.argsort(groups, kind="stable")
    is_group_start = run_start_mask(groups[order])
    for depth in range(0, window, 8):
        order, is_group_start = _drop_singletons(order, is_group_start)
        digits = _leading_bytes(words[starts[order] + depth], window - depth)
        if (split_mask := run_start_mask(digits) & ~is_group_start).any():
            group_ids = np.cumsum(is_group_start)
            unsorted_idx = np.flatnonzero(
                np.bincount(group_ids[split_mask], minlength=group_ids[-1] + 1)[
                    group_ids
                ]
            )
            sorted_idx = unsorted_idx[
                np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
            ]
            order[unsorted_idx], digits[unsorted_idx] = (
                order[sorted_idx],
                digits[sorted_idx],
            )
            is_group_start |= run_start_mask(digits)
    is_unique = np.ones(len(starts), bool)
    is_unique[_drop_singletons(order, is_group_start)[0]] = False
    return is_unique


def find_anchors(words: np.ndarray, n_candidates: int, anchor_bytes: int) -> np.ndarray:
    """Return each position's minimizer: the one of the next `n_candidates` positions whose bytes hash lowest.

    Ties go to the first position. The anchor depends only on a window's content, and adjacent windows usually
    share it.
    """
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    min_hashes = mix64(
        _leading_bytes(words, anchor_bytes)
    ) & ~position_mask | np.arange(len(words), dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return (min_hashes & position_mask).view(np.int64)


def fingerprints(
    words: np.ndarray, starts: np.ndarray, length: int, seeds: np.ndarray | int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start offset."""
    state = (np.zeros(len(starts), np.int64) + seeds).view(np.uint64)
    for depth in range(0, length, 8):
        state = mix64(state + _leading_bytes(words[starts + depth], length - depth))
    return state.view(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a run-start mask into the start index and length of each run."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _leading_bytes(words: np.ndarray, n_bytes: int) -> np.ndarray:
    return words if n_bytes >= 8 else words >> np.uint64(64 - 8 * n_bytes)


def _drop_singletons(
    order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return order[non_singleton_mask], is_group_start[non_singleton_mask]
