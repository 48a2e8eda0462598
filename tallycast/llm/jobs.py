"""Jobs that run each text operator on a directory's `documents` table with production settings."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import (
    exact_dedup,
    jaccard,
    language,
    licenses,
    mixing,
    packing,
    substrings,
    token_counts,
    toxicity,
)
from tallycast.llm.frames import normalize_whitespace
from tallycast.llm.shingles import SimilarityConfig
from tallycast.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by CRC-32 of the doc_id string modulo `n_folds`; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the `labels` table, holding out one third of it."""
    train_labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~_in_fold(1, 3)
    )
    return toxicity.fit_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    model = toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
    )


def source_schedule(sources: list[mixing.Source]) -> mixing.MixingSchedule:
    """Build a schedule whose overall source weights cycle 5, 2, 1, starting closer to uniform."""
    return mixing.build_sharpening_schedule(dict(zip(sources, cycle(SOURCE_WEIGHTS))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the curriculum samples from each document, ordered by first use."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), source_schedule)
    first_position = F.array_min("positions").alias("first_position")
    return plan.select(
        "row.doc_id", "size", "source_size", "target", "taken", first_position
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses (an SPDX expression or null) and their category."""
    scan_results = licenses.scan_licenses(read_documents(spark, data_dir))
    spdx_expression = F.nullif(F.array_join("licenses", " AND "), F.lit(""))
    return scan_results.select(
        "doc_id", spdx_expression.alias("license"), "category", "is_license_text"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    model = language.fit_languages(docs.filter(~_in_fold(2, 4)))
    return language.identify_languages(docs, model).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication after normalizing whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.85 on four-word shingles."""
    return jaccard.find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(4, 0.85)
    )


def build_piece_records(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences; return pieces with token ids and their CRC-32."""
    tokenizer_path = _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_piece_records(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return counts and the kept text's digest."""
    normalized_text = F.trim(normalize_whitespace(F.col("text")))
    return substrings.remove_repeated_passages(
        read_documents(spark, data_dir), width=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than one training sequence."""
    tokenizer_path = _get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)
