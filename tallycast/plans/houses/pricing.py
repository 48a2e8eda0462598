"""House price prediction and appraisal accuracy metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators import models
from tallycast.operators.aggregates import drop_null_keys
from tallycast.operators.cleaning import deduplicate
from tallycast.operators.features import Features
from tallycast.operators.metrics import regression_metrics
from tallycast.operators.models import FOREST_DEPTH, FittedModel
from tallycast.operators.splits import Split, train_test_split
from tallycast.plans.houses.listings import (
    ID_COL,
    PRICE_COL,
    EncodedListings,
    read_listings,
)
from tallycast.sources.tables import read_table


@dataclass(frozen=True)
class PriceExperiment:
    """Encoded listings with an 80/20 train/test split shared by all models."""

    rows: DataFrame
    features: Features
    split: Split

    @classmethod
    def prepare(cls, listings: EncodedListings) -> "PriceExperiment":
        split = train_test_split(listings.rows, ID_COL)
        df = listings.with_filled_price().withColumn("is_test", split.is_test)
        return cls(df, listings.features(), split)

    def training_rows(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    def fit_linear(self) -> FittedModel:
        return models.fit_linear(self.training_rows(), self.features, PRICE_COL)

    def fit_forest(self, max_depth: int = FOREST_DEPTH) -> FittedModel:
        train_df = self.training_rows()
        return models.fit_forest_regressor(
            train_df, self.features, PRICE_COL, ID_COL, maxDepth=max_depth
        )

    def predictions(self, model: FittedModel) -> DataFrame:
        scored_df = model.score(self.rows, self.features, "predicted_price")
        return scored_df.select(ID_COL, PRICE_COL, "is_test", "predicted_price")


def get_top_features(
    spark: SparkSession, forest: FittedModel, top_n: int = 10
) -> DataFrame:
    """Return a random forest's top features by importance (share of total impurity reduction)."""
    ranked_df = models.ranked_features(spark, forest).withColumnRenamed(
        "weight", "importance"
    )
    return ranked_df.filter(F.col("importance_rank") <= top_n)


def _prepare_experiment(spark: SparkSession, data_dir: str) -> PriceExperiment:
    return PriceExperiment.prepare(EncodedListings.fit(read_listings(spark, data_dir)))


def house_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression on the training set and predict every listing's price."""
    experiment = _prepare_experiment(spark, data_dir)
    return experiment.predictions(experiment.fit_linear())


def house_forest_predictions(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Fit a 100-tree random forest on the training set and predict every listing's price.

    `max_depth` limits tree depth and must not exceed 30.
    """
    experiment = _prepare_experiment(spark, data_dir)
    return experiment.predictions(experiment.fit_forest(max_depth))


def house_price_factors(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Return the top ten price features by squared error reduction in a random forest.

    `max_depth` limits tree depth.
    """
    return get_top_features(
        spark, _prepare_experiment(spark, data_dir).fit_forest(max_depth)
    )


def appraisal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared against the listed prices for each appraiser type."""
    prices_df = drop_null_keys(
        read_table(spark, data_dir, "house_listings").select(ID_COL, PRICE_COL),
        [PRICE_COL],
    )
    appraisals_df = drop_null_keys(
        read_table(spark, data_dir, "price_appraisals"), ["appraiser"]
    )
    joined_df = appraisals_df.join(deduplicate(prices_df), ID_COL)
    return regression_metrics(joined_df, PRICE_COL, "appraised_price", ["appraiser"])
