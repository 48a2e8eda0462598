"""End-to-end house-price study: profile, clean and encode listings, then compare two models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators import profiling
from tallycast.operators.cleaning import row_digest
from tallycast.operators.features import to_wide_features
from tallycast.operators.metrics import regression_metrics
from tallycast.operators.models import FOREST_DEPTH, FittedModel
from tallycast.plans.houses.listings import (
    ID_COL,
    PRICE_COL,
    EncodedListings,
    deduplicate_listings,
    price_bins,
)
from tallycast.plans.houses.pricing import PriceExperiment, get_top_features
from tallycast.runtime import run_concurrently
from tallycast.sources.csv import read_csv_as_table
from tallycast.sources.store import TableStore, Update, open_store
from tallycast.sources.tables import read_table


def _publish_exploration(
    update: Update, raw_df: DataFrame, listings: EncodedListings
) -> None:
    imputed_df = listings.filled()
    preview_df = listings.rows.orderBy(ID_COL).limit(10)
    written_tables = update.replace_all(
        first_rows=raw_df.orderBy(ID_COL).limit(10),
        encoded_rows=to_wide_features(
            preview_df, [ID_COL], listings.encoding.features()
        ),
        shape=profiling.shape(raw_df, ID_COL),
        missing_values=profiling.profile_columns(raw_df),
        nulls_after_filling=profiling.profile_columns(imputed_df),
        price_histogram=price_bins(imputed_df),
        correlations=listings.correlations(),
    )
    incomplete_column = (
        written_tables["nulls_after_filling"]
        .filter("n_missing > 0 and n_present > 0")
        .first()
    )
    if incomplete_column:
        raise ValueError(
            f"{incomplete_column.column_name} ({incomplete_column.column_type}) could not be filled"
        )


def _publish_models(update: Update, listings: EncodedListings, max_depth: int) -> None:
    experiment = PriceExperiment.prepare(listings)

    def evaluate(model_name: str, model: FittedModel) -> DataFrame:
        test_df = experiment.predictions(model).filter("is_test").drop("is_test")
        test_df = update.replace(f"{model_name}_predictions", test_df)
        return regression_metrics(test_df, PRICE_COL, "predicted_price").select(
            F.lit(model_name).alias("model"),
            *experiment.split.size_columns(),
            F.lit(len(experiment.features)).alias("n_features"),
            "mae",
            "rmse",
            "r2",
        )

    linear_metrics_df, forest = run_concurrently(
        update.spark,
        lambda: evaluate("linear", experiment.fit_linear()),
        lambda: experiment.fit_forest(max_depth),
    )
    update.replace_all(
        model_comparison=linear_metrics_df.union(evaluate("forest", forest)),
        forest_top_features=get_top_features(update.spark, forest),
    )


def with_listing_id(raw_df: DataFrame) -> DataFrame:
    """Derive `listing_id` from the existing ID, if any, and a row hash. Only duplicates share it."""
    id_prefix = [F.col(ID_COL).cast("string")] if ID_COL in raw_df.columns else []
    return raw_df.withColumn(ID_COL, F.concat_ws("-", *id_prefix, row_digest(raw_df)))


def run_study(
    raw_df: DataFrame, store: TableStore, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Publish the study's tables and return each model's test-set MAE, RMSE and R-squared.

    Only exact duplicates may share a `listing_id`; use `with_listing_id` to ensure this. All numeric
    and text columns except the ID and price are features. `max_depth` limits the random forest's
    tree depth and must not exceed 30.
    """
    listings = EncodedListings.fit(deduplicate_listings(raw_df))
    with store.update() as update:
        run_concurrently(
            raw_df.sparkSession,
            lambda: _publish_models(update, listings, max_depth),
            lambda: _publish_exploration(update, raw_df, listings),
        )
    return store.read("model_comparison")


def house_price_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Run the house-price study on stored listings, comparing linear and random forest models."""
    raw_df = read_table(spark, data_dir, "house_listings", as_stored=True)
    raw_df = raw_df if ID_COL in raw_df.columns else with_listing_id(raw_df)
    return run_study(raw_df, open_store(spark, output, "house-study"), max_depth)


def house_price_study_from_csv(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    max_depth: int = FOREST_DEPTH,
    **csv_options: object,
) -> DataFrame:
    """Run the house-price study on CSV files that share a header.

    Records are deduplicated on all fields, so IDs may be missing, blank or non-unique.
    """
    csv_result = read_csv_as_table(spark, path, "house_listings", **csv_options)
    store = open_store(spark, output, "house-study")
    store.publish(malformed_records=csv_result.malformed)
    return run_study(with_listing_id(csv_result.rows), store, max_depth)
