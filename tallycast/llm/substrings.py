"""Deduplicate passages across documents using recompression.

A window is a fixed number of consecutive words. A word is removed if it is covered by a window that
also occurs in a document with a smaller id. Two grouping passes find these windows exactly:

1. Recompress the texts and group their symbols by hash (`name`). A long symbol that occurs in an
   earlier document confirms all its windows as duplicates. Each window also has an *anchor*, chosen
   from its interior symbols, so identical windows have identical anchors. A window is ruled out if
   its anchor occurs in no other document. One anchor covers about five windows.
2. Verify the remaining candidate windows individually. These lie at the boundaries of long
   duplicate passages and within short ones.

Duplicates are confirmed by comparing 128 hash bits. To avoid skew, each task resolves duplicates
within its own rows and emits only the first document's occurrences under a frequent hash.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.arrays import (
    SpanHasher,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from tallycast.llm.frames import (
    map_slices,
    checkpoint_and_release_shuffle,
    text_or_empty,
)
from tallycast.llm.recompression import Symbols, recompress

# Minimum length, in window widths, at which a symbol is worth looking up to confirm duplicates.
LONG_SYMBOL = 4
# An anchor of this many words, together with its context, rarely matches by chance.
RARE_ANCHOR = 3
NO_ANCHOR = np.uint64((1 << 64) - 1)

ROW_KEY = ["doc_id", "text_hash"]
# `windows` packs a run of windows into one integer: start word index * 2^32 + run length.
OCCURRENCE_SCHEMA = """name long, check long, doc_id long, text_hash int, windows long,
    is_proof boolean, settled boolean"""
REMOVAL_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long,
    removed array<struct<start long, length long>>, text string"""


class Occurrences(NamedTuple):
    """Hash occurrences in a batch, in text order. Each covers `count` windows from `start`."""

    name: np.ndarray
    check: np.ndarray
    start: np.ndarray
    count: np.ndarray


class Combiner:
    """Map-side combiner that resolves occurrences whose hash appears in an earlier row of the task."""

    def __init__(self, is_proof: bool):
        self.is_proof = is_proof
        # Hash, checksum and first doc id of keys repeated in the last batch, including all hot keys.
        self.recent = np.zeros((3, 0), np.int64)

    def __call__(
        self, occurrences: Occurrences, words: WordSpans, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        row = np.searchsorted(words.offsets, occurrences.start, "right") - 1
        doc_id = batch["doc_id"].to_numpy()[row]
        current = np.stack(
            [occurrences.name.view(np.int64), occurrences.check.view(np.int64), doc_id]
        )
        hashes, checksums, ids = seen = np.concatenate([self.recent, current], axis=1)
        codes, _ = pd.factorize(hashes)
        first = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]
        is_duplicate = (ids > ids[first]) & (checksums == checksums[first])
        has_duplicate = np.zeros(len(ids), bool)
        has_duplicate[first[is_duplicate]] = True
        current_slice = slice(self.recent.shape[1], None)
        self.recent = seen[:, has_duplicate]
        # Local duplicates need no further comparison, so use their doc id as the shuffle key.
        return pa.record_batch(
            {
                "name": np.where(is_duplicate, ids, hashes)[current_slice],
                "check": np.where(is_duplicate, -1, checksums)[current_slice],
                "doc_id": doc_id,
                "text_hash": batch["text_hash"].take(row),
                "windows": (occurrences.start - words.offsets[row]) << 32
                | occurrences.count,
                "is_proof": np.full(len(row), self.is_proof),
                "settled": (is_duplicate if self.is_proof else has_duplicate[first])[
                    current_slice
                ],
            }
        )


def _select_anchors(
    symbols: Symbols, words: WordSpans, hasher: SpanHasher, width: int
) -> Occurrences:
    """Return one occurrence per run of windows with the same anchor, keyed by its context hash.

    A window's anchor is its longest interior symbol, with length capped at `RARE_ANCHOR` words. Ties
    go to the shortest context, which covers the most windows. Windows with no interior symbol share
    the `NO_ANCHOR` key.
    """
    fits_window = (symbols.right - symbols.left <= width) & (symbols.left >= 0)
    _, start, stop, left, right = symbols.pick(
        np.flatnonzero(fits_window & (symbols.right <= len(words)))
    )
    penalty = np.maximum(RARE_ANCHOR - (stop - start), 0) * 64 + np.minimum(
        right - left, 63
    )
    key = penalty.astype(np.uint64) << 56 | hasher(left, right) >> 8
    first_window = np.maximum(right - width, 0)
    n_windows = left - first_window + 1
    min_keys = np.full(len(words), NO_ANCHOR)
    np.minimum.at(
        min_keys, concat_ranges(first_window, n_windows), np.repeat(key, n_windows)
    )

    windows = concat_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))
    anchor_keys = min_keys[windows]
    rows = offsets_to_row_indices(words.offsets)[windows]
    runs = np.flatnonzero(run_start_mask(anchor_keys) | run_start_mask(rows))
    counts = np.diff(runs, append=len(windows))
    return Occurrences(
        anchor_keys[runs], np.zeros(len(runs), np.uint64), windows[runs], counts
    )


def _covered_word_mask(
    runs: pa.Array, words: WordSpans, extra_words: int = 0
) -> np.ndarray:
    """Return a mask of the words covered by the rows' packed runs, each extended by `extra_words`."""
    packed = runs.flatten().to_numpy()
    starts = words.offsets[runs.value_parent_indices().to_numpy()] + (packed >> 32)
    stops = starts + (packed & 0xFFFFFFFF) + extra_words
    size = len(words) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    return coverage[:-1] > 0


def _symbol_occurrences(texts_df: DataFrame, width: int) -> DataFrame:
    combine_anchors = Combiner(is_proof=False)
    combine_long_symbols = Combiner(is_proof=True)

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans(batch["text"])
        hashes = words.hashes()
        hasher = SpanHasher(hashes)
        symbols = recompress(hashes, words.offsets)
        long_indices = np.flatnonzero(
            symbols.stop - symbols.start >= LONG_SYMBOL * width
        )
        symbol_hash, start, stop, _, _ = symbols.pick(
            long_indices[np.argsort(symbols.start[long_indices])]
        )
        long_symbols = Occurrences(
            symbol_hash, hasher(start, stop), start, stop - start - width + 1
        )
        anchors = _select_anchors(symbols, words, hasher, width)
        return pa.concat_batches(
            [
                combine_anchors(anchors, words, batch),
                combine_long_symbols(long_symbols, words, batch),
            ]
        )

    return _map_in_id_order(texts_df, extract_occurrences)


def _window_occurrences(flagged_df: DataFrame, width: int) -> DataFrame:
    combine = Combiner(is_proof=True)

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans(batch["text"])
        hashes = words.hashes()
        is_candidate = _covered_word_mask(
            batch["suspected"], words
        ) & ~_covered_word_mask(batch["proven"], words)
        start = np.flatnonzero(is_candidate)
        window_hash, checksum = (
            SpanHasher(hashes, seed)(start, start + width) for seed in (0, 1)
        )
        return combine(
            Occurrences(window_hash, checksum, start, np.ones_like(start)), words, batch
        )

    return _map_in_id_order(flagged_df, extract_occurrences)


def _map_in_id_order(texts_df: DataFrame, extract_occurrences) -> DataFrame:
    """Map batches in ascending id order, which `Combiner` requires and makes retries deterministic."""
    return map_slices(
        texts_df.sortWithinPartitions(*ROW_KEY), extract_occurrences, OCCURRENCE_SCHEMA
    )


def _find_shared_windows(occurrences_df: DataFrame) -> DataFrame:
    """Collect each text's runs of confirmed (`proven`) and candidate (`suspected`) duplicate windows."""
    doc_id = F.col("doc_id")
    is_proof = F.col("is_proof")
    by_hash = Window.partitionBy("name", "check")
    has_earlier = doc_id > F.min(doc_id).over(by_hash)
    has_later = doc_id < F.max(doc_id).over(by_hash)
    return (
        occurrences_df.withColumn(
            "shared", F.col("settled") | has_earlier | (has_later & ~is_proof)
        )
        .where("shared")
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.when(is_proof, F.col("windows"))).alias("proven"),
            F.collect_set(F.when(~is_proof, F.col("windows"))).alias("suspected"),
        )
    )


def _remove_confirmed_windows(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Remove the words in confirmed duplicate windows, along with their trailing whitespace."""
    words = WordSpans(batch["text"])
    is_removed = _covered_word_mask(batch["proven"], words, width - 1)
    rows = offsets_to_row_indices(words.offsets)
    bounds = np.flatnonzero(run_start_mask(is_removed) | run_start_mask(rows))
    start = bounds[is_removed[bounds]]
    length = np.diff(bounds, append=len(is_removed))[is_removed[bounds]]
    start_in_text = start - words.offsets[rows[start]]
    spans = pa.StructArray.from_arrays([start_in_text, length], ["start", "length"])

    next_word_start = np.append(words.starts, len(words.data))[start + length]
    n_bytes = (
        np.minimum(next_word_start, words.byte_offsets[rows[start] + 1])
        - words.starts[start]
    )
    data = np.delete(words.data, concat_ranges(words.starts[start], n_bytes))
    span_offsets = np.searchsorted(start, words.offsets)
    offsets = (words.byte_offsets - lengths_to_offsets(n_bytes)[span_offsets]).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(length)[span_offsets]),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "text": pa.StringArray.from_buffers(
                len(batch), *map(pa.py_buffer, (offsets, data))
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one row per input row: doc_id, n_words, n_removed, removed (word spans) and the
    remaining text.

    Words must match exactly. Windows of `width` words are matched against the original input,
    before any removal. Texts shorter than a window are unchanged, and duplicates within one text
    or between rows with the same id are kept. Rows with a null id are unchanged and never cause
    removals from other rows.
    """
    text = text_or_empty(text_col)
    texts_df = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
    )
    non_null_id_df = texts_df.where("doc_id IS NOT NULL")
    symbol_matches_df = checkpoint_and_release_shuffle(
        _find_shared_windows(_symbol_occurrences(non_null_id_df, width))
    )
    window_matches_df = checkpoint_and_release_shuffle(
        _find_shared_windows(
            _window_occurrences(texts_df.join(symbol_matches_df, ROW_KEY), width)
        )
    )
    confirmed_df = (
        symbol_matches_df.union(window_matches_df)
        .groupBy(*ROW_KEY)
        .agg(F.flatten(F.collect_list("proven")).alias("proven"))
    )
    return map_slices(
        texts_df.join(confirmed_df, ROW_KEY, "left"),
        lambda batch: _remove_confirmed_windows(batch, width),
        REMOVAL_RESULT_SCHEMA,
    )
