"""Build a model-ready table from house CSV files with arbitrary columns and no IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.operators import profiling
from tallycast.operators.features import Encoding, to_long_features, to_wide_features
from tallycast.operators.reshaping import MAX_COLUMNS
from tallycast.runtime import materialize
from tallycast.sources import uploads
from tallycast.sources.csv import read_records
from tallycast.sources.store import TableStore, open_store


def prepare_houses(
    records_df: DataFrame,
    file_key: str,
    store: TableStore,
    max_levels: int = MAX_COLUMNS,
) -> DataFrame:
    """Apply an inferred schema to CSV records, then deduplicate, impute and one-hot encode them.

    Deduplication keeps the first occurrence. Numeric columns are imputed with the mean and text
    with the mode. Writes `shape` (including the duplicate count), `missing_values`, the wide table
    `encoded` and its `first_rows` preview. Returns a `feature_value` per deduplicated record and
    feature. Raises an error if there are more than `max_levels` categorical levels.
    """
    key_cols = [file_key, "record_number"]
    typed_df = materialize(uploads.apply_inferred_schema(records_df, file_key))
    values_df = typed_df.drop(*key_cols)
    first_occurrences = typed_df.groupBy(
        F.struct(*map(named, values_df.columns)).alias("house")
    )
    first_occurrences = first_occurrences.agg(F.min(F.struct(*key_cols)).alias("place"))
    houses_df = materialize(first_occurrences.select("place.*", "house.*"))
    features = Encoding.fit(
        houses_df, key_cols, fill_text=True, max_levels=max_levels
    ).features()
    with store.update() as update:
        encoded_df = update.replace_all(
            shape=profiling.shape(values_df),
            missing_values=profiling.profile_columns(typed_df).filter(
                ~F.col("column_name").isin(key_cols)
            ),
            encoded=to_wide_features(houses_df, key_cols, features),
            first_rows=to_wide_features(
                houses_df.orderBy(*key_cols).limit(10), key_cols, features
            ),
        )["encoded"]
        feature_cols = dict(
            zip(features, map(named, encoded_df.columns[len(key_cols) :]))
        )
        long_df = to_long_features(encoded_df, key_cols, feature_value=feature_cols)
        if null_row := long_df.filter("feature_value IS NULL").first():
            raise ValueError(f"{null_row.feature} could not be filled")
    return long_df


def house_upload_preparation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_levels: int = MAX_COLUMNS,
) -> DataFrame:
    """Prepare the house files in the uploads table for modelling."""
    records_df = uploads.read_stored_records(spark, data_dir, "houses")
    return prepare_houses(
        records_df, "upload_id", open_store(spark, output, "houses"), max_levels
    )


def house_preparation_from_csv(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    max_levels: int = MAX_COLUMNS,
) -> DataFrame:
    """Prepare a directory of house CSV files for modelling. Headers may differ between files."""
    records_df = read_records(spark, input_dir)
    return prepare_houses(
        records_df, "file_path", open_store(spark, output, "houses"), max_levels
    )
