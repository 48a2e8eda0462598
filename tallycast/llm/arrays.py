"""Flat NumPy representations of text for vectorized processing on executors.

A ragged array is a flat array of values plus `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text, so process it in slices.
SLICE_BYTES = 1 << 20

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about `slice_bytes` bytes each, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // slice_bytes)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts as a ragged array."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordSpans:
    """Word boundaries in a batch: word j is data[starts[j]:stops[j]]; `offsets` groups by text."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = text_bytes(texts)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorized in 8-byte chunks for words up to 32 bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        for offset in range(0, 32, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            excess_bits = 8 * np.maximum(offset + 8 - lengths[active], 0).astype(
                np.uint64
            )
            chunk = uint64_windows[self.starts[active] + offset] << excess_bits
            hashes[active] = mix64(hashes[active] ^ chunk)
        for idx in np.flatnonzero(lengths > 32):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.stops[idx]]
            )
        return hashes


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word span in constant time.

    Hashers with different seeds are independent of each other.
    """

    def __init__(self, word_hashes: np.ndarray, seed: int = 0):
        count = len(word_hashes) + 1
        powers = np.cumprod(np.full(count, GOLDEN_GAMMA))
        self.inverse_powers = np.cumprod(
            np.full(count, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )
        self.sums = np.zeros(count, np.uint64)
        np.cumsum(mix64(word_hashes + np.uint64(seed)) * powers[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self.sums[stops] - self.sums[starts]) * self.inverse_powers[starts]
        )
