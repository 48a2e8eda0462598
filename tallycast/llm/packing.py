"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes each partition and assigns local token offsets starting at 0. Prefix sums
of the partition totals convert these to offsets in a global token stream, which the second pass
splits into fixed windows. Tokens are never shuffled, and only the last sequence needs padding.
"""

import os
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallycast.functions.columns import named
from tallycast.llm.arrays import lengths_to_offsets, iter_text_slices
from tallycast.llm.frames import checkpoint_and_release_shuffle, text_or_empty
from tallycast.runtime import create_local_df

BYTES_PER_TOKEN_ID = 4
ENCODE_BATCH_BYTES = 8 << 20
MAX_CACHE_BYTES = 48 << 20


class Encoder:
    """Encode texts as token ids, stored as little-endian unsigned 32-bit integers.

    If the tokenizer splits on whitespace and discards it, a word's ids do not depend on context.
    In that case words are deduplicated before encoding, and the first ones seen, which include the
    frequent ones, are cached. Otherwise each text is encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " In  New York,\tit 's 1 2\r\n. .\x0bé\x0c中 " + " ".join(added_tokens)
        text_ids, *word_ids = self._ids(pa.array([probe, *probe.split()])).to_pylist()
        self.word_by_word = text_ids == b"".join(word_ids)

    def _ids(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for rows in iter_text_slices(texts, 1 << 16):
            encodings = self.tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [array("I", enc.ids).tobytes() for enc in encodings], pa.binary()
                )
            )
        return pa.concat_arrays(chunks)

    def _recalled_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache. `words` is far smaller, so it is the lookup set."""
        matches = pc.index_in(self.words, value_set=words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._ids(words.take(misses))
        all_ids = pa.concat_arrays([self.word_ids.filter(matches.is_valid()), new_ids])
        if self.words.nbytes + self.word_ids.nbytes < MAX_CACHE_BYTES:
            self.words = pa.concat_arrays([self.words, words.take(misses)])
            self.word_ids = pa.concat_arrays([self.word_ids, new_ids])
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.word_by_word:
            return self._ids(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        word_ids = self._recalled_ids(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids_by_text = pa.ListArray.from_arrays(word_lists.offsets, word_ids)
        return pc.binary_join(ids_by_text, b"")


def _tokenize(
    shared: Broadcast, eos_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its token ids, token count and start offset within the task.

    A `run` is a group of consecutive rows in the task that come from the same file split.
    """
    # Workers reuse broadcast values across tasks, so cache the encoder there.
    if "encoder" not in shared.value:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shared.value["encoder"] = Encoder(shared.value["definition"])
    encode = shared.value["encoder"]
    eos_bytes = eos_id.to_bytes(BYTES_PER_TOKEN_ID, "little")
    local_offset = last_run = last_split = 0
    for batch in batches:
        for rows in iter_text_slices(batch["text"], ENCODE_BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                encode(batch["text"][rows]), eos_bytes, b""
            )
            counts = (
                pc.binary_length(ids).cast(pa.int64()).to_numpy() // BYTES_PER_TOKEN_ID
            )
            starts = local_offset + lengths_to_offsets(counts)
            splits = batch["split_hash"][rows].to_numpy()
            runs = last_run + np.cumsum(np.diff(splits, prepend=last_split) != 0)
            local_offset = starts[-1]
            last_run = runs[-1]
            last_split = splits[-1]
            passthrough = batch[rows].select(["doc_id", "split", "task"])
            yield pa.record_batch(
                [*passthrough.columns, runs, ids, counts, starts[:-1]],
                [*passthrough.column_names, "run", "ids", "doc_tokens", "local_start"],
            )


def _with_file_split(texts_df: DataFrame) -> DataFrame:
    """Add a `split` column that identifies each row's input file split and sorts in file order.

    The value is constant if the DataFrame has been shuffled or reads from multiple sources.
    """
    label = F.format_string("%s %020d", F.input_file_name(), F.input_file_block_start())
    try:
        return texts_df.withColumn("split", label)
    except AnalysisException:
        return texts_df.withColumn("split", F.lit(""))


def _compute_split_offsets(tokens_df: DataFrame) -> DataFrame:
    """Compute the shift from local to global token offsets, with one row per input split."""
    totals_df = tokens_df.groupBy("split", "task", "run").agg(
        F.min("local_start"), F.sum("doc_tokens")
    )
    rows, global_offset = [], 0
    for _, task, run, local_start, count in sorted(totals_df.collect()):
        rows.append((task, run, global_offset - local_start))
        global_offset += count
    return create_local_df(
        tokens_df.sparkSession, rows, "task int, run long, shift long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents with a `tokenizers` JSON file, append `eos_id`, and split into sequences.

    Input read directly from files is packed by file name and then row order, which preserves a
    sorted curriculum. Any other input is packed in partition order.

    Returns one boundary record per document chunk: doc_id, start (token offset in the document),
    length, ids (little-endian uint32), doc_tokens, sequence_id and offset (within that sequence).
    An empty text yields only `eos_id`. All rows are packed, even those with null or duplicate ids.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts_df = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        F.spark_partition_id().alias("task"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    texts_df = _with_file_split(texts_df).withColumn("split_hash", F.xxhash64("split"))
    # Checkpoint to fix the row order, so both passes agree even if tasks are retried.
    tokens_df = checkpoint_and_release_shuffle(
        texts_df.mapInArrow(
            partial(_tokenize, tokenizer_broadcast, eos_id),
            """doc_id long, split string, task int,
            run long, ids binary, doc_tokens long, local_start long""",
        )
    )
    first_pos = F.col("shift") + F.col("local_start")
    last_pos = first_pos + F.col("doc_tokens") - 1
    window_starts = F.sequence(
        first_pos - first_pos % sequence_length, last_pos, F.lit(sequence_length)
    )
    window_start = F.col("window")
    chunk_start = F.greatest(first_pos, window_start)
    chunk_end = F.least(last_pos + 1, window_start + sequence_length)
    start_in_doc = chunk_start - first_pos
    length = chunk_end - chunk_start
    return (
        tokens_df.join(F.broadcast(_compute_split_offsets(tokens_df)), ["task", "run"])
        .withColumn("window", F.explode(window_starts))
        .select(
            "doc_id",
            start_in_doc.alias("start"),
            length.alias("length"),
            F.substring(
                "ids",
                BYTES_PER_TOKEN_ID * start_in_doc + 1,
                BYTES_PER_TOKEN_ID * length,
            ).alias("ids"),
            "doc_tokens",
            F.call_function("div", window_start, F.lit(sequence_length)).alias(
                "sequence_id"
            ),
            (chunk_start - window_start).alias("offset"),
        )
    )


def assemble_sequences(
    chunks_df: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with sequence_id, n_tokens, padded ids and chunk boundaries."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little"))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                concatenated_ids, BYTES_PER_TOKEN_ID * sequence_length, padding
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )
