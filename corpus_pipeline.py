"""Pipeline that transforms raw documents into packed training sequences.

Filters out toxic documents, then removes exact and near duplicates. The remaining documents are
mixed to the target source weights, in curriculum order, and packed. Each stage is written as Parquet
and read back by the next one, so executor loss recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm import exact_dedup, jaccard, jobs, mixing, toxicity
from tallycast.llm.shingles import SimilarityConfig
from tallycast.runtime import new_output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times per the mix plan."""
    return mixing.build_training_order(
        mixing.plan_mix(docs, jobs.source_schedule)
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one record per document piece, with its token ids and position in a sequence."""
    return jobs.build_piece_records(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to a new directory in `output`, by default under `spark.checkpoint.dir`.
    """
    output = output or new_output_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
