"""Deduplication and missing-value imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import get_columns_by_category, nan_to_null, named
from tallycast.operators.grouping import (
    SMALL_INPUT_BYTES,
    aggregate_in_bounded_partitions,
)
from tallycast.operators.profiling import text_summary
from tallycast.sources.files import input_size_exceeds

FillValues = Mapping[str, float | str | None]


def deduplicate(df: DataFrame, identity: str | None = None) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal.

    `identity` names a column whose value is shared only by duplicates. It lets the caller drop
    unneeded columns first and avoids comparing the rest. A task scanning large files sees millions
    of distinct rows, so with an `identity` they are compared only after the shuffle, in tasks of
    about `ROWS_PER_TASK` rows. Heavily duplicated rows are still combined before it to avoid skew.
    """
    if identity is None:
        return df.distinct()
    # Group by string columns: aggregating them would turn the hash aggregate into a sort aggregate.
    # Other columns use `max`, which shuffles less data than the `first` used by `dropDuplicates`.
    group_cols = [identity, *get_columns_by_category(df, "text", exclude=[identity])]
    agg_exprs = [
        F.max(named(name)).alias(name) for name in df.columns if name not in group_cols
    ]

    def drop_duplicates(input_df: DataFrame) -> DataFrame:
        if not agg_exprs:
            return input_df.distinct()
        return (
            input_df.groupBy(*map(named, group_cols))
            .agg(*agg_exprs)
            .select(*map(named, df.columns))
        )

    if df.isStreaming or not input_size_exceeds(df, SMALL_INPUT_BYTES):
        return drop_duplicates(df)
    return aggregate_in_bounded_partitions(df, [identity], drop_duplicates)


def row_digest(df: DataFrame) -> Column:
    """Return a SHA-256 hash of all values in a row, shared only by duplicate rows."""
    return F.sha2(F.to_json(F.struct(*map(named, df.columns))), 256)


def with_unique_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique id to every row, including duplicates. Ids do not depend on row order."""
    hashed_df = df.select(F.struct("*").alias("row"), row_digest(df).alias("digest"))
    counts = hashed_df.groupBy("row", "digest").count()
    numbered_df = counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    return numbered_df.select(F.concat_ws("-", "digest", "copy").alias(name), "row.*")


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute each column's mean in a single pass, ignoring null and NaN."""
    if not columns:
        return {}
    means = df.agg(
        *(F.avg(nan_to_null(df, name).cast("double")) for name in columns)
    ).first()
    return dict(zip(columns, means))


def compute_column_modes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Compute the mode of each string column, breaking ties by the smallest value."""
    if not columns:
        return {}
    return dict(text_summary(df, columns).select("column_name", "top_value").collect())


def compute_fill_values(df: DataFrame, exclude: Sequence[str] = ()) -> FillValues:
    """Compute imputation values: the mean for numeric columns and the mode for string columns."""
    return {
        **compute_column_means(df, get_columns_by_category(df, "numeric", exclude)),
        **compute_column_modes(df, get_columns_by_category(df, "text", exclude)),
    }


def impute_numeric(name: str, value: float | None) -> Column:
    """Cast a numeric column to double and replace null and NaN with `value`."""
    fill_value = F.lit(value).cast("double")
    return F.coalesce(F.nanvl(named(name).cast("double"), fill_value), fill_value)


def impute_text(name: str, value: str | None) -> Column:
    """Replace nulls in a string column with `value`. Empty strings are preserved."""
    return F.coalesce(named(name), F.lit(value))


def fill_missing(df: DataFrame, values: FillValues) -> DataFrame:
    """Apply imputation values, which may come from another dataset, such as a training set."""
    text_cols = get_columns_by_category(df, "text")
    return df.withColumns(
        {
            name: (
                impute_text(name, value)
                if name in text_cols
                else impute_numeric(name, value)
            )
            for name, value in values.items()
        }
    )
