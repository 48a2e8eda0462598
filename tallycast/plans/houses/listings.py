"""Cleaning, encoding, exploring and splitting house listings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.columns import get_columns_by_category
from tallycast.operators import cleaning
from tallycast.operators.distributions import histogram
from tallycast.operators.features import (
    Encoding,
    Features,
    correlation_matrix,
    one_hot_encode_long,
)
from tallycast.operators.profiling import profile_columns
from tallycast.operators.splits import train_test_split
from tallycast.runtime import materialize
from tallycast.sources.store import open_store
from tallycast.sources.tables import read_table

ID_COL = "listing_id"
PRICE_COL = "price"


def deduplicate_listings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate listings to avoid biasing statistics, and checkpoint the result for reuse."""
    return materialize(cleaning.deduplicate(raw_df, ID_COL))


def read_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate listings, selecting `columns` (all by default)."""
    return deduplicate_listings(
        read_table(spark, data_dir, "house_listings").select(*columns or "*")
    )


@dataclass(frozen=True)
class EncodedListings:
    """Deduplicated listings with their fitted imputation values and categorical levels."""

    rows: DataFrame
    encoding: Encoding

    @classmethod
    def fit(cls, listings_df: DataFrame) -> "EncodedListings":
        return cls(
            listings_df, Encoding.fit(listings_df, exclude=[ID_COL], fill_text=True)
        )

    def with_filled_price(self) -> DataFrame:
        return cleaning.fill_missing(
            self.rows, {PRICE_COL: self.encoding.means[PRICE_COL]}
        )

    def filled(self) -> DataFrame:
        return cleaning.fill_missing(
            self.rows, self.encoding.means | self.encoding.text_fills
        )

    def features(self) -> Features:
        return self.encoding.features(exclude=[PRICE_COL])

    def correlations(self) -> DataFrame:
        variables = {**self.encoding.numbers(), **self.encoding.indicators()}
        return correlation_matrix(self.rows, variables)


def price_bins(imputed_df: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of prices that have already been imputed."""
    return histogram(imputed_df, PRICE_COL, bins).withColumnRenamed(
        "n_rows", "n_listings"
    )


def house_cleaning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate listings, then impute numeric columns with the mean and text with the mode.

    Only all-null columns remain null; the `nulls_after_filling` table reports them.
    """
    listings_df = read_listings(spark, data_dir)
    imputed_df = cleaning.fill_missing(
        listings_df, cleaning.compute_fill_values(listings_df, exclude=[ID_COL])
    )
    open_store(spark, output, "house-cleaning").publish(
        nulls_after_filling=profile_columns(imputed_df)
    )
    return imputed_df


def house_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the listings' text columns in long format, dropping each one's first level."""
    listings_df = read_table(spark, data_dir, "house_listings")
    text_cols = get_columns_by_category(listings_df, "text")
    return one_hot_encode_long(
        deduplicate_listings(listings_df.select(ID_COL, *text_cols)),
        text_cols,
        [ID_COL],
    ).drop("n_ones")


def house_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the price and the imputed, encoded features."""
    return EncodedListings.fit(read_listings(spark, data_dir)).correlations()


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count listings in equal-width price bins, imputing missing prices with the mean."""
    prices_df = read_listings(spark, data_dir, ID_COL, PRICE_COL)
    return price_bins(
        cleaning.fill_missing(
            prices_df, cleaning.compute_column_means(prices_df, [PRICE_COL])
        ),
        bins,
    )


def house_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return each listing's assignment in the 80/20 train/test split used by the price models."""
    ids_df = read_listings(spark, data_dir, ID_COL)
    split = train_test_split(ids_df, ID_COL, seed=seed)
    return ids_df.select(ID_COL, split.is_test.alias("is_test"), *split.size_columns())
