"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.arrays import SLICE_BYTES, iter_text_slices
from tallycast.runtime import configured, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of whitespace that are not already a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

CHECKPOINT_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: tasks slice them anyway, and the JVM and Python worker each buffer a few.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space."""
    return F.regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def with_row_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `columns`.

    Use `select("row.*")` to restore the input columns.
    """
    computed = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("row"), *computed)


def id_sort_key(doc_id: Column, tie_breaker: Column) -> Column:
    """Build a sort key that orders ids ascending, with nulls last."""
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), tie_breaker.alias("tie")
    )


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up upstream shuffle files.

    A job with several such steps then only needs enough disk for its largest shuffle.
    """
    with configured(df.sparkSession, CHECKPOINT_SPARK_CONF):
        # Spark reads the cleanup setting at DataFrame creation, so create a new one.
        return materialize(df.select("*"))


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, letting skewed keys be split across tasks.

    The checkpoint is needed because AQE does not split a skewed join fed directly by an aggregate.
    """
    return df.join(checkpoint_and_release_shuffle(agg_df), join_key, how)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to bounded slices, returning one value per text."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(process_slices, return_type)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to slices bounded by `text` column size. It may return any number of rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(batch[rows]) for rows in iter_text_slices(batch["text"]))

    return df.mapInArrow(process_slices, schema)
