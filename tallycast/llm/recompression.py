"""Recompression of word sequences (Jeż, "Recompression: A Simple and Powerful Technique", 2016).

The algorithm alternates between block compression, which merges each run of identical symbols, and
pair compression, which merges each left symbol with a following right symbol. A symbol's `name` is
a hash of the symbols it replaces, and a hash of that name assigns it to the left or right set, so
all tasks produce consistent names without a shared dictionary.

Each merge depends only on adjacent symbols. Every symbol therefore has a *context*, the span of
words that determines it, and is produced wherever that span occurs. Identical passages may be
parsed differently at their boundaries, but they have the same interior symbols: those whose context
lies entirely within the passage.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from tallycast.llm.arrays import GOLDEN_GAMMA, SPLITMIX_MULTIPLIERS, mix64


class Symbols(NamedTuple):
    """Symbol i represents words[start[i]:stop[i]], and its context is words[left[i]:right[i]]."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def pick(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def _extend_context(
    level: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    """Extend each indexed symbol's context to include that of the neighbour it depends on."""
    left = level.left.copy()
    right = level.right.copy()
    for indices, neighbours in (
        (depends_on_prev, depends_on_prev - 1),
        (depends_on_next, depends_on_next + 1),
    ):
        left[indices] = np.minimum(left[indices], level.left[neighbours])
        right[indices] = np.maximum(right[indices], level.right[neighbours])
    return level._replace(left=left, right=right)


def _replace(level: Symbols, merge_with_next: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each flagged group of adjacent symbols. Return the new level and its new symbols."""
    merge_indices = np.flatnonzero(merge_with_next)
    if not len(merge_indices):
        return level, level.pick(merge_indices)
    group_starts = np.flatnonzero(np.diff(merge_indices, prepend=-2) != 1)
    first = merge_indices[group_starts]
    last = first + np.diff(group_starts, append=len(merge_indices))
    combined_hash = (
        level.name[first] * GOLDEN_GAMMA + level.name[last] * SPLITMIX_MULTIPLIERS[0]
    )
    new_symbols = Symbols(
        mix64(combined_hash + (last - first).astype(np.uint64)),
        level.start[first],
        level.stop[last],
        np.minimum(
            np.minimum.reduceat(level.left[merge_indices], group_starts),
            level.left[last],
        ),
        np.maximum(
            np.maximum.reduceat(level.right[merge_indices], group_starts),
            level.right[last],
        ),
    )
    next_level = level.pick(np.flatnonzero(np.append(True, ~merge_with_next)))
    for field, values in zip(next_level, new_symbols):
        field[first - group_starts] = values
    return next_level, new_symbols


def recompress(word_hashes: np.ndarray, offsets: np.ndarray) -> Symbols:
    """Compress each row of a ragged array of word hashes to one symbol; return all symbols created."""
    is_text_start = np.zeros(len(word_hashes) + 1, bool)
    is_text_start[offsets] = True
    position = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, position, position + 1, position - 1, position + 2)
    new_symbols = []
    for round_number in count(1):
        # Two symbols differ if their first or last words differ, and a context always includes
        # one word of each neighbour. It only needs extending when that word matches.
        last_words = word_hashes[level.stop - 1]
        first_words = word_hashes[level.start]
        level = _extend_context(
            level,
            np.flatnonzero(last_words[1:] == last_words[:-1]) + 1,
            np.flatnonzero(first_words[:-1] == first_words[1:]),
        )
        equals_next = level.name[:-1] == level.name[1:]
        level, runs = _replace(level, equals_next & ~is_text_start[level.start[1:]])

        is_left = mix64(level.name + np.uint64(round_number)) >> 63 == 0
        level = _extend_context(
            level, np.flatnonzero(~is_left[1:]) + 1, np.flatnonzero(is_left[:-1])
        )
        is_pair_start = is_left[:-1] & ~is_left[1:]
        level, pairs = _replace(level, is_pair_start & ~is_text_start[level.start[1:]])

        new_symbols += runs, pairs
        if is_text_start[level.start].all():
            return Symbols(*map(np.concatenate, zip(*new_symbols)))
