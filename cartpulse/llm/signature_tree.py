"""Signature tree for a set-similarity self-join within a single task.

Based on Deppisch (1986) and Mamoulis, Cheung and Lian (2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartpulse.llm.arrays import sizes_to_offsets, sizes_to_segment_ids

_FAN_OUT = 4
_BITS_PER_TOKEN = 8

# Size limits in 64-bit words: for all leaf bitmaps combined, and for one comparison step.
_MAX_WORDS = 2**21
_WORDS_PER_STEP = 2**16


class Level(NamedTuple):
    """One level of the tree. The children of node i start at index `_FAN_OUT * i`.

    Each node stores the bitwise OR of its sets' bitmaps and their minimum and maximum sizes.
    `hidden` is the maximum number of tokens any of its sets lost to bit collisions within that set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return self._make(
            reducer.reduceat(field, starts) for reducer, field in zip(reducers, self)
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each node pair, return an upper bound on the overlap between a set from each node."""
        shared_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, np.int64
        )
        upper_bound = shared_bits + np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            upper_bound, np.minimum(self.largest[left], self.largest[right])
        )


def build_tree(tokens: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Build the tree levels from leaves to root. Tokens that occur in only one set need no bit."""
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    target_words = min(is_shared.sum(), _BITS_PER_TOKEN * sizes.max()) // 64
    n_words = min(target_words, _MAX_WORDS // len(sizes)) + 1

    set_ids = sizes_to_segment_ids(sizes)[is_shared[token_ids]]
    token_ids = token_ids[is_shared[token_ids]]
    bits = np.cumsum(is_shared)[token_ids] % (64 * n_words)
    bitmaps = np.zeros((len(sizes), n_words), np.uint64)
    np.bitwise_or.at(
        bitmaps.ravel(),
        set_ids * n_words + bits // 64,
        1 << (bits % 64).view(np.uint64),
    )
    bit_counts = np.bitwise_count(bitmaps).sum(1, np.int64)
    levels = [
        Level(
            bitmaps,
            sizes,
            sizes,
            np.bincount(set_ids, minlength=len(sizes)) - bit_counts,
        )
    ]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    return levels


def _child_pairs(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left = np.add.outer(left * _FAN_OUT, left_child)
    right = np.add.outer(right * _FAN_OUT, right_child)
    is_valid = (left <= right) & (right < n_nodes)
    return left[is_valid], right[is_valid]


def find_similar_pairs(
    tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int, int]]:
    """Yield cross-group set pairs with Jaccard similarity >= `threshold_pct`, and their overlap.

    A node pair is pruned if its overlap upper bound is too low even for its smallest sets, or if
    all its sets are in the same group. The caller may merge `groups` in place between yields.
    """
    levels = build_tree(tokens, sizes)
    sets = np.split(tokens, sizes_to_offsets(sizes)[1:-1])
    batch_size = _WORDS_PER_STEP // (levels[0].bitmaps.shape[1] + 16) + 1

    def meets_threshold(level: Level, left, right, overlap):
        return 100 * overlap >= threshold_pct * (
            level.smallest[left] + level.smallest[right] - overlap
        )

    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left, right = stack.pop()
        if len(left) > batch_size:
            stack.append((height, left[batch_size:], right[batch_size:]))
            left, right = left[:batch_size], right[:batch_size]
        level, starts = levels[height], np.arange(0, len(sizes), _FAN_OUT**height)
        min_group = np.minimum.reduceat(groups, starts)
        max_group = np.maximum.reduceat(groups, starts)
        is_cross_group = (min_group[left] != max_group[right]) | (
            min_group[right] != max_group[left]
        )
        left, right = left[is_cross_group], right[is_cross_group]
        is_candidate = meets_threshold(
            level, left, right, level.most_overlap(left, right)
        )
        left, right = left[is_candidate], right[is_candidate]
        if height:
            stack.append(
                (height - 1, *_child_pairs(left, right, len(levels[height - 1].hidden)))
            )
            continue
        for left_id, right_id in zip(left.tolist(), right.tolist()):
            if groups[left_id] != groups[right_id]:
                overlap = len(
                    np.intersect1d(sets[left_id], sets[right_id], assume_unique=True)
                )
                if meets_threshold(level, left_id, right_id, overlap):
                    yield left_id, right_id, overlap


def merge_similar_groups(
    tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge the groups of similar sets under the smallest group id and return each set's group.

    Each merge prunes the remaining traversal, so n near-duplicates take about n comparisons.
    """
    groups = groups.copy()
    for left_id, right_id, _ in find_similar_pairs(
        tokens, sizes, groups, threshold_pct
    ):
        target_group, source_group = sorted([groups[left_id], groups[right_id]])
        groups[groups == source_group] = target_group
    return groups
