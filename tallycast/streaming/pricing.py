"""Streaming price prediction for house listings."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.models import Scorer, fit_linear
from tallycast.plans.houses.listings import (
    ID_COL,
    PRICE_COL,
    EncodedListings,
    read_listings,
)
from tallycast.sources.store import TableStore, Update, open_store
from tallycast.sources.tables import stream_table
from tallycast.streaming.batches import deduplicate_stream, run_to_completion


def fit_price_model(listings: EncodedListings) -> Scorer:
    """Fit least squares on all listings and bundle it with its imputation values and categories."""
    model = fit_linear(listings.with_filled_price(), listings.features(), PRICE_COL)
    return Scorer(listings.encoding, scaling=None, model=model)


def _score_listings(update: Update, listings: DataFrame) -> None:
    predictions = Scorer.from_json(update.notes["model"]).score(
        listings, "predicted_price"
    )
    update.append(
        "priced_listings", predictions.select(ID_COL, PRICE_COL, "predicted_price")
    )


def stream_house_pricing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and score incoming listings, appending the results to `priced_listings`.

    The first run trains and saves the model. Later runs reuse it, so a listing's predicted price
    does not depend on its arrival time or on the other rows in its micro-batch.
    """
    store = open_store(spark, output, "house-pricing")
    if "model" not in store.notes:
        model = fit_price_model(EncodedListings.fit(read_listings(spark, data_dir)))
        with store.update() as update:
            update.notes["model"] = model.to_json()
    listings = deduplicate_stream(
        stream_table(spark, data_dir, "house_listings"), [ID_COL]
    )
    reloaded_store = TableStore(spark, store.root)
    return run_to_completion(listings, reloaded_store, _score_listings, every).read(
        "priced_listings"
    )
