"""Count tokens for a SentencePiece BPE model using vectorized merges.

The distinct pre-tokens in a batch of texts are stored as one ragged array of symbols. Each
iteration merges the lowest-ranked pair of every pre-token in a few array operations and drops
pre-tokens with no merges left. The remaining symbols are the tokens.

The sentencepiece library is used only to load the model and normalize the texts.
"""

import heapq
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallycast.functions.columns import named
from tallycast.llm.arrays import lengths_to_offsets, text_bytes
from tallycast.llm.frames import make_text_udf, text_or_empty

SPACE_MARKER = "▁"
NO_MERGE = (1 << 31) - 1
COUNT_BATCH_BYTES = 2 << 20
# Vectorized merging is quadratic in sequence length, so longer sequences use a heap instead.
MAX_VECTORIZED_LENGTH = 256


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class MergeTable:
    """Array-backed BPE vocabulary. Symbols are piece ids, or `unknown` for any other character."""

    def __init__(self, model: SentencePieceProcessor):
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in reserved_checks)
        ]
        self.pieces = pieces = {model.id_to_piece(i): i for i in ids}
        self.unknown = model.vocab_size()
        char_ids = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
        self.letters = pd.Index(list(char_ids), dtype=np.uint32)
        self.letter_ids = np.array([*char_ids.values(), self.unknown])

        # Any two symbols that concatenate to a piece can merge. Equal scores share a rank.
        splits = [
            (pieces[piece[:pos]], pieces[piece[pos:]], i)
            for piece, i in pieces.items()
            for pos in range(1, len(piece))
            if piece[:pos] in pieces and piece[pos:] in pieces
        ]
        left, right, merged = np.array(splits).T
        _, ranks = np.unique(
            [-model.get_score(i) for i in merged.tolist()], return_inverse=True
        )
        self.pairs = pd.Index(left << 32 | right)
        self.ranks, self.merged = np.append(ranks, NO_MERGE), np.append(
            merged, self.unknown
        )

        bigrams = {
            piece[pos : pos + 2] for piece in pieces for pos in range(len(piece) - 1)
        }
        bigram_symbols = self.symbols(_code_points("".join(sorted(bigrams))))
        self.neighbours = pd.Index(
            np.unique(bigram_symbols[::2] << 32 | bigram_symbols[1::2])
        )

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self.letter_ids[self.letters.get_indexer(code_points)]

    def rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in `ranks` and `merged`, or -1 (the sentinel) if it cannot merge."""
        return self.pairs.get_indexer(left << 32 | right)

    def separable(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent character pairs that do not occur in any piece."""
        return self.neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0


def merge_vectorized(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each sequence's BPE token count. Sequences must be non-empty; ties merge leftmost first."""
    token_counts = lengths.copy()
    active = np.arange(len(lengths))
    symbols = symbols.copy()
    rules = table.rules(symbols, np.roll(symbols, -1))
    rules[np.cumsum(lengths) - 1] = -1
    while len(active):
        lengths = token_counts[active]
        offsets = lengths_to_offsets(lengths)
        best = np.minimum.reduceat(
            table.ranks[rules] << 32 | np.arange(len(rules)), offsets[:-1]
        )
        can_merge = best >> 32 != NO_MERGE
        pos = best[can_merge] & 0xFFFFFFFF
        symbols[pos] = table.merged[rules[pos]]
        rules[pos] = -1
        pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
        pos_with_prev = pos[pos > offsets[:-1][can_merge]]
        rules[pos_with_next] = table.rules(
            symbols[pos_with_next], symbols[pos_with_next + 2]
        )
        rules[pos_with_prev - 1] = table.rules(
            symbols[pos_with_prev - 1], symbols[pos_with_prev]
        )
        keep_mask = np.repeat(can_merge, lengths)
        keep_mask[pos + 1] = False
        symbols = symbols[keep_mask]
        rules = rules[keep_mask]
        active = active[can_merge]
        token_counts[active] -= 1
    return token_counts


def merge_by_heap(table: MergeTable, symbols: np.ndarray) -> int:
    """Return the same count as `merge_vectorized` for one long sequence, in O(n log n) time."""
    count = len(symbols)
    # Append an unknown symbol, which never merges, as the sentinel of a circular linked list.
    symbols = np.append(symbols, table.unknown)
    prev_pos = np.roll(np.arange(count + 1), 1)
    next_pos = np.roll(np.arange(count + 1), -1)
    rules = table.rules(symbols, symbols[next_pos])
    heap = (table.ranks[rules] << 32 | np.arange(count + 1))[rules >= 0].tolist()
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if table.ranks[rules[pos]] != rank:
            continue
        symbols[pos], rules[next_pos[pos]] = table.merged[rules[pos]], -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        count -= 1
        for pair_pos in (int(prev_pos[pos]), pos):
            pair = int(symbols[pair_pos]) << 32 | int(symbols[next_pos[pair_pos]])
            rules[pair_pos] = table.pairs.get_loc(pair) if pair in table.pairs else -1
            if rules[pair_pos] >= 0:
                heapq.heappush(heap, int(table.ranks[rules[pair_pos]]) << 32 | pair_pos)
    return count


def _count_pre_tokens(table: MergeTable, pre_tokens: pa.Array) -> np.ndarray:
    """Count the tokens in each pre-token. Unknown characters yield one token per UTF-8 byte."""
    code_points = _code_points(text_bytes(pre_tokens)[0].tobytes().decode())
    symbols = table.symbols(code_points)
    offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
    is_start = np.ones(len(symbols) + 1, bool)
    is_start[1:-1] = table.separable(symbols)
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    starts, lengths = bounds[:-1], np.diff(bounds)

    token_counts = np.zeros(len(symbols), np.int64)
    is_short = lengths <= MAX_VECTORIZED_LENGTH
    token_counts[starts[is_short]] = merge_vectorized(
        table, symbols[np.repeat(is_short, lengths)], lengths[is_short]
    )
    for start, length in zip(starts[~is_short], lengths[~is_short]):
        token_counts[start] = merge_by_heap(table, symbols[start : start + length])
    is_unknown = symbols == table.unknown
    token_counts[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    return np.diff(lengths_to_offsets(token_counts)[offsets])


def _count_tokens_per_text(
    model: SentencePieceProcessor, table: MergeTable, texts: pa.Array
) -> np.ndarray:
    """Count the tokens in each text, starting a new pre-token at each run of space markers."""
    normalized = [model.normalize(text) for text in texts.to_pylist()]
    data, text_offsets = text_bytes(pa.array(normalized, pa.large_string()))
    byte0, byte1, byte2 = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = is_boundary[
        text_offsets
    ] = True
    bounds = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    token_counts = _count_pre_tokens(table, pre_tokens.dictionary)[
        pre_tokens.indices.to_numpy()
    ]
    return np.diff(
        lengths_to_offsets(token_counts)[np.searchsorted(bounds, text_offsets)]
    )


def count_tokens(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each input row, excluding BOS and EOS tokens.

    Empty texts have no tokens, and strings such as `<s>` are treated as plain text. Raises
    ValueError unless the model is a BPE model with byte fallback whose pieces do not span words.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    table = MergeTable(model)
    probes = [*table.pieces, 2 * chr(sys.maxunicode)]
    expected = [len(ids) for ids in model.encode(probes, num_threads=1)]
    if _count_tokens_per_text(model, table, pa.array(probes)).tolist() != expected:
        raise ValueError(
            f"{model_path} is not a word-bounded BPE model with byte fallback."
        )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_count_tokens_per_text(model, table, texts))

    text = text_or_empty(text_col)
    return docs.select(
        named(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        make_text_udf(count_batch_tokens, "long", COUNT_BATCH_BYTES)(
            F.make_valid_utf8(text)
        ).alias("n_tokens"),
    )
