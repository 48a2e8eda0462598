"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts in its training texts. A byte is encoded in the
longest context it was observed in, with an escape cost for each longer context (method C, with
exclusions: Moffat, "Implementing the PPM Data Compression Scheme", 1990). Counts are frozen after
training, so a text's code length is an exact sum over its bytes. The predicted language is the one
with the shortest code length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.arrays import offsets_to_row_indices, text_bytes
from tallycast.llm.frames import map_slices, make_text_udf, text_or_empty
from tallycast.operators.ordering import top_n_per_group
from tallycast.runtime import create_local_df, get_parallelism

UNDETERMINED = "und"
CODED_AT_ONCE = 2 << 20


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (row indices, n-grams), with one entry per byte of text.

    Each n-gram packs a byte and the preceding `order` bytes into one integer. Texts are left-padded
    with newlines so that they start in the same context as any other paragraph.
    """
    texts = pc.binary_join_element_wise("\n" * order, texts.cast(pa.string()), "")
    data, offsets = text_bytes(texts)
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(order)] = False
    for start in range(order, len(data), CODED_AT_ONCE):
        stop = min(start + CODED_AT_ONCE, len(data))
        ngrams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : stop - lag]
        text_mask = is_text[start:stop]
        yield offsets_to_row_indices(offsets.clip(start, stop))[text_mask], ngrams[
            text_mask
        ]


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


class ContextTreeLevel(NamedTuple):
    """The context tree nodes for a single context length."""

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of a context's bytes in the next shorter context, excluded after an escape.
    ruled_out: np.ndarray


class ContextTree:
    """Frozen PPM counts for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.depths: list[ContextTreeLevel] = []
        for length in range(order + 1):
            level_counts = (
                pd.Series(counts).groupby(_last_bytes(ngrams, length + 1)).sum()
            )
            level_ngrams = level_counts.index.to_numpy()
            context_idx, contexts = pd.factorize(level_ngrams >> 8)
            parent_counts = np.zeros(len(level_counts))
            if self.depths:
                parent = self.depths[-1]
                parent_counts = parent.counts[
                    parent.grams.get_indexer(_last_bytes(level_ngrams, length))
                ]
            context_stats = (
                np.bincount(context_idx, level_counts),
                np.bincount(context_idx),
                np.bincount(context_idx, parent_counts),
            )
            self.depths.append(
                ContextTreeLevel(
                    level_counts.index,
                    level_counts.to_numpy(),
                    pd.Index(contexts),
                    *context_stats,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self.depths))):
            positions = np.flatnonzero(is_pending)
            context_idx = level.contexts.get_indexer(
                _last_bytes(ngrams[positions] >> 8, length)
            )
            positions = positions[context_idx >= 0]
            context_idx = context_idx[context_idx >= 0]
            ngram_idx = level.grams.get_indexer(
                _last_bytes(ngrams[positions], length + 1)
            )
            symbol_counts = np.where(
                ngram_idx >= 0, level.counts[ngram_idx], level.escapes[context_idx]
            )
            bits[positions] += np.log2(
                (
                    level.totals[context_idx]
                    - excluded_counts[positions]
                    + level.escapes[context_idx]
                )
                / symbol_counts
            )
            excluded_counts[positions], is_pending[positions] = (
                level.ruled_out[context_idx],
                ngram_idx < 0,
            )
        return bits + is_pending * np.log2(256 - len(self.depths[0].grams))


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language label in code-point order."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for row_idx, ngrams in iter_byte_ngrams(texts, self.order):
            ngram_idx, unique_ngrams = pd.factorize(ngrams)
            for total_bits, tree in zip(lengths, self.trees.values()):
                total_bits += np.bincount(
                    row_idx, tree.bits(unique_ngrams)[ngram_idx], len(texts)
                )
        return lengths

    def predict(self, texts: pa.Array) -> pa.Array:
        lengths = self.code_lengths(texts)
        min_lengths = lengths.min(axis=0)
        language = pa.array(list(self.trees)).take(lengths.argmin(axis=0))
        posterior = 1 / np.exp2(min_lengths - lengths).sum(axis=0)
        fields = [language, pa.array(posterior), pa.array(min_lengths)]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits"])


def _sample_training_texts(
    labeled_docs: DataFrame, rows_per_language: int, max_languages: int
) -> DataFrame:
    """Sample distinct texts by smallest hash. Downsampling first keeps each ranked group small."""
    language_counts = (
        labeled_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages."
        )
    language_counts = create_local_df(
        labeled_docs.sparkSession, language_counts, "lang string, n_rows long"
    )
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    downsampled = labeled_docs.join(F.broadcast(language_counts), "lang").where(
        hash_fraction * F.col("n_rows") <= 2 * rows_per_language
    )
    return top_n_per_group(
        downsampled.select("lang", "text").distinct(),
        [hash_fraction],
        rows_per_language,
        ["lang"],
    )


def fit_languages(
    docs: DataFrame,
    order: int = 3,
    rows_per_language: int = 1_000,
    max_grams: int = 2_000_000,
    max_languages: int = 1_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a PPM model with contexts of up to `order` bytes.

    Up to `rows_per_language` full texts per language are sampled by text hash, and duplicate texts
    count once. Rows with no text or language are ignored. The model keeps at most `max_grams`
    highest-order n-grams, giving each language an equal quota for its most frequent ones. Raises
    ValueError if there are more than `max_languages` languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        partial_counts = []
        for row_idx, ngrams in iter_byte_ngrams(batch["text"], order):
            chunk = pa.table({"lang": languages.indices.take(row_idx), "gram": ngrams})
            partial_counts.append(
                chunk.group_by(["lang", "gram"], False).aggregate([([], "count_all")])
            )
        lang_idx, ngram, count = (
            column.combine_chunks() for column in pa.concat_tables(partial_counts)
        )
        return pa.record_batch(
            {"lang": languages.dictionary.take(lang_idx), "gram": ngram, "n": count}
        )

    labeled_docs = docs.select(
        named(lang_col).cast("string").alias("lang"), named(text_col).alias("text")
    ).where("lang IS NOT NULL AND text != ''")
    sample = _sample_training_texts(labeled_docs, rows_per_language, max_languages)
    counts = (
        sample.repartition(get_parallelism(docs.sparkSession), "lang", "rank")
        .transform(map_slices, count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_n_per_group(counts, [F.desc("n"), F.col("gram")], max_grams, ["lang"])
    top_ngrams = ranked.orderBy("rank", "lang").limit(max_grams).toArrow().to_pandas()
    trees = {
        language: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for language, group in top_ngrams.groupby("lang")
    }
    return LanguageModel(trees, order)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, lang_pred, score and bits_per_byte for each input row, using its full text.

    The score is the posterior probability under a uniform prior, and ties go to the first language.
    If the text has no letters or the model has no languages, the prediction is `und` with score 0.
    """
    text = text_or_empty(text_col)
    schema = "struct<lang string, score double, bits double>"
    prediction = F.lit(None).cast(schema)
    if model.trees:
        predict_udf = make_text_udf(model.predict, schema, CODED_AT_ONCE // 2)
        prediction = F.when(text.rlike(r"\p{L}"), predict_udf(text))
    return docs.select(
        named(id_col).alias("doc_id"),
        prediction.alias("best"),
        F.octet_length(text).alias("n_bytes"),
    ).select(
        "doc_id",
        F.coalesce("best.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        F.try_divide("best.bits", "n_bytes").alias("bits_per_byte"),
    )
