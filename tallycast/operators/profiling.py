"""Data profiling: table shape, missing values, duplicates and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import (
    get_columns_by_category,
    get_type_category,
    nan_to_null,
    named,
    record,
)
from tallycast.functions.dates import parse_date_column
from tallycast.functions.numbers import percent, total
from tallycast.operators.distributions import (
    describe_columns,
    placeholder_rows,
    compute_value_counts,
)
from tallycast.operators.grouping import aggregate_high_cardinality
from tallycast.operators.ordering import arg_max
from tallycast.operators.reshaping import union_by_name


def shape(df: DataFrame, dedup_key: str | None = None) -> DataFrame:
    """Return one row with the row count, column counts by type category and duplicate row count.

    If only duplicate rows share a value of some column, pass it as `dedup_key` to avoid reading
    the other columns.
    """
    key_cols = [dedup_key] if dedup_key else df.columns
    counts_df = aggregate_high_cardinality(df, key_cols, F.count("*").alias("_copies"))
    return counts_df.agg(
        total("_copies").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(get_columns_by_category(df, "numeric"))).alias("n_numeric"),
        F.lit(len(get_columns_by_category(df, "text"))).alias("n_text"),
        total(F.col("_copies") - 1).alias("n_duplicates"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's position, type, type category and missing values in a single pass.

    Columns are ranked by missing value count, highest first.
    """
    non_null_counts = F.array(*(F.count(nan_to_null(df, name)) for name in df.columns))
    counts_df = df.agg(F.count("*").alias("n_rows"), non_null_counts.alias("present"))
    column_profiles = (
        record(
            n_present=F.col("present")[index],
            column_position=index + 1,
            column_name=field.name,
            column_type=field.dataType.simpleString(),
            column_kind=get_type_category(field.dataType),
        )
        for index, field in enumerate(df.schema)
    )
    ranked_df = counts_df.select(
        "n_rows", F.posexplode(F.sort_array(F.array(*column_profiles)))
    )
    n_missing = F.col("n_rows") - F.col("col.n_present")
    return ranked_df.select(
        "col.column_name",
        "col.column_position",
        "col.column_type",
        "col.column_kind",
        "col.n_present",
        n_missing.alias("n_missing"),
        percent(n_missing, F.col("n_rows")).alias("missing_pct"),
        (F.col("pos") + 1).alias("missing_rank"),
    )


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: its count of values, of distinct values, and its commonest value. Exact."""
    counts_df, _ = compute_value_counts(df, columns, "string")
    frequency = F.when(F.col("copies") > 0, F.col("copies"))
    return counts_df.groupBy("column_name").agg(
        F.sum("copies").alias("n_values"),
        F.count("value").alias("n_distinct"),
        arg_max(F.col("value"), frequency).alias("top_value"),
        F.max(frequency).alias("top_count"),
    )


def approximate_text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `text_summary`, shuffling only fixed-size sketches.

    Distinct counts are typically within 1%. The error in the top value's count is at most 0.05% of
    the column's value count; if no value leads by that margin, the reported top value may not be
    the true mode.
    """

    def build_sketch(name: str) -> Column:
        value = named(name)
        return record(
            column_name=name,
            n_values=F.count(value),
            # Hash values first because the HLL sketch ignores empty strings.
            distinct=F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14),
            frequent=F.call_function("approx_top_k_accumulate", value, F.lit(10_000)),
            smallest=F.min(value),
        )

    # Aggregate in two stages so that no single task has to merge every partition's sketches.
    buckets = df.groupBy(F.spark_partition_id() % 256)
    buckets = buckets.agg(F.array(*map(build_sketch, columns)).alias("all"))
    sketches = buckets.select(F.inline("all")).groupBy("column_name")
    sketches = sketches.agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
        F.expr("approx_top_k_estimate(approx_top_k_combine(frequent, 10000), 2)").alias(
            "frequent"
        ),
        F.min("smallest").alias("smallest"),
    )
    column_names_df = placeholder_rows(df, columns, "string").select("column_name")
    sketches = column_names_df.join(sketches, "column_name", "left").fillna(0)
    top_entry = F.get(F.filter("frequent", lambda entry: entry["item"].isNotNull()), 0)
    return sketches.select(
        "column_name",
        "n_values",
        "approx_distinct",
        F.coalesce(top_entry["item"], "smallest").alias("top_value"),
        F.coalesce(top_entry["count"], F.when(F.col("n_values") > 0, 1)).alias(
            "approx_top_count"
        ),
    )


def describe_all(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return one row of type-specific summary statistics per text or numeric column."""
    summarizers = {"text": text_summary, "numeric": describe_columns}
    return union_by_name(
        summarize(df, columns)
        for category, summarize in summarizers.items()
        if (columns := get_columns_by_category(df, category, exclude))
    )


def validate_dates(df: DataFrame, columns: Sequence[str], row_id_col: str) -> DataFrame:
    """Validate columns of dates or day-first date strings in a single pass.

    Returns one row per column with valid, missing and invalid counts, the date range, and the
    invalid value with the smallest row ID.
    """
    parsed_df = df.select(
        named(row_id_col).alias("row_id"),
        *(
            named(name).cast("string").alias(f"text_{index}")
            for index, name in enumerate(columns)
        ),
        *(
            parse_date_column(df, name).alias(f"date_{index}")
            for index, name in enumerate(columns)
        ),
    )
    reports = []
    for index, name in enumerate(columns):
        text = F.col(f"text_{index}")
        date = F.col(f"date_{index}")
        is_missing = text.isNull() | (text == "")
        is_invalid = date.isNull() & ~is_missing
        first_invalid = F.min(
            F.when(is_invalid, record(row_id=F.col("row_id"), text=text))
        )
        reports.append(
            record(
                column_name=name,
                n_valid=F.count(date),
                n_missing=F.count_if(is_missing),
                n_invalid=F.count_if(is_invalid),
                first_date=F.min(date),
                last_date=F.max(date),
                first_invalid_row_id=first_invalid["row_id"],
                first_invalid_text=first_invalid["text"],
                passes=F.count_if(is_invalid) == 0,
            )
        )
    return parsed_df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
