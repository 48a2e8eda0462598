import numpy as np
import pandas as pd
import pytest

from tallycast.plans.houses import listings, pricing, sql, study
from tallycast.sources.store import TableStore
from tallycast.streaming.pricing import stream_house_pricing
from tests import brute_force
from tests.helpers import assert_matches_sql, to_sorted_pandas, sql_to_pandas, to_tuples


def load_encoded_listings(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return encoded features and imputed prices, computed with pandas and sorted by listing ID."""
    listings_pdf = sql_to_pandas(
        "SELECT DISTINCT * FROM house_listings", data_dir, "listing_id"
    )
    listings_pdf = brute_force.impute_and_encode(
        listings_pdf.drop(columns="listing_id"), fill_text=True
    )
    return listings_pdf.drop(columns="price"), listings_pdf.price.to_numpy()


def test_split_holds_out_20_percent_of_distinct_listings(spark, any_dir):
    ids_pdf = sql_to_pandas(
        "SELECT DISTINCT listing_id FROM house_listings", any_dir, "listing_id"
    )
    split_pdf = to_sorted_pandas(
        listings.house_train_test_split(spark, any_dir), "listing_id"
    )
    assert split_pdf.listing_id.tolist() == ids_pdf.listing_id.tolist()
    assert split_pdf.is_test.sum() == -(-len(ids_pdf) // 5)
    assert (split_pdf.n_test == split_pdf.is_test.sum()).all()
    assert (split_pdf.n_train + split_pdf.n_test == len(ids_pdf)).all()


def test_cleaning_reports_columns_with_nulls_after_imputation(
    spark, awkward_dir, tmp_path
):
    listings.house_cleaning(spark, awkward_dir, tmp_path)
    remaining_nulls_pdf = to_sorted_pandas(
        TableStore(spark, tmp_path).read("nulls_after_filling").where("n_missing > 0")
    )
    assert set(remaining_nulls_pdf.column_name) == {"airconditioning", "parking"}


def test_linear_predictions_match_least_squares_with_collinear_features(
    spark, full_dir
):
    features, prices = load_encoded_listings(full_dir)
    predictions_pdf = to_sorted_pandas(
        pricing.house_linear_predictions(spark, full_dir), "listing_id"
    )
    split_pdf = to_sorted_pandas(
        listings.house_train_test_split(spark, full_dir), "listing_id"
    )
    assert predictions_pdf.is_test.equals(split_pdf.is_test)
    np.testing.assert_allclose(predictions_pdf.price, prices)
    expected = brute_force.predict_least_squares(
        features.to_numpy(), prices, ~predictions_pdf.is_test
    )
    np.testing.assert_allclose(predictions_pdf.predicted_price, expected, rtol=1e-9)


def test_streaming_predictions_match_least_squares_fit_on_all_listings(spark, full_dir):
    features, prices = load_encoded_listings(full_dir)
    predictions_df = stream_house_pricing(spark, full_dir)
    source_query = "SELECT DISTINCT listing_id, price FROM house_listings"
    assert_matches_sql(predictions_df.drop("predicted_price"), source_query, full_dir)
    expected = brute_force.predict_least_squares(
        features.to_numpy(), prices, slice(None)
    )
    np.testing.assert_allclose(
        to_sorted_pandas(predictions_df, "listing_id").predicted_price,
        expected,
        rtol=1e-9,
    )


def test_forest_r2_is_comparable_to_least_squares_on_test_set(spark, full_dir):
    features, prices = load_encoded_listings(full_dir)
    predictions_pdf = to_sorted_pandas(
        pricing.house_forest_predictions(spark, full_dir), "listing_id"
    )
    train_pdf = predictions_pdf[~predictions_pdf.is_test]
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    assert predictions_pdf.predicted_price.between(
        train_pdf.price.min(), train_pdf.price.max()
    ).all()
    assert (
        predictions_pdf.predicted_price.groupby(features.apply(tuple, axis=1))
        .nunique()
        .max()
        == 1
    )
    linear_predictions = brute_force.predict_least_squares(
        features.to_numpy(), prices, ~predictions_pdf.is_test
    )[predictions_pdf.is_test]
    forest_r2 = brute_force.r_squared(test_pdf.price, test_pdf.predicted_price)
    assert forest_r2 > brute_force.r_squared(test_pdf.price, linear_predictions) - 0.15


def test_feature_importance_ranking(spark, awkward_dir):
    ranking_pdf = to_sorted_pandas(
        pricing.house_price_factors(spark, awkward_dir), "importance_rank"
    )
    assert (
        ranking_pdf.importance_rank.tolist() == list(range(1, 11))
        and ranking_pdf.feature[0] == "area"
    )
    assert (
        ranking_pdf.importance.is_monotonic_decreasing
        and 0.95 < ranking_pdf.importance.sum() <= 1
    )
    assert "stories" not in set(ranking_pdf.feature)
    rerun_pdf = to_sorted_pandas(
        pricing.house_price_factors(spark, awkward_dir), "importance_rank"
    )
    pd.testing.assert_frame_equal(rerun_pdf, ranking_pdf)


def test_study_evaluates_both_models_on_same_test_set(spark, awkward_dir, tmp_path):
    scores_pdf = to_sorted_pandas(
        study.house_price_study(spark, awkward_dir, tmp_path), "model"
    )
    features, _ = load_encoded_listings(awkward_dir)
    sizes = scores_pdf[["model", "n_train", "n_test", "n_features"]].values.tolist()
    assert sizes == [
        [name, 241, 61, features.shape[1]] for name in ("forest", "linear")
    ]
    store = TableStore(spark, tmp_path)
    for row in scores_pdf.itertuples():
        test_pdf = to_sorted_pandas(store.read(f"{row.model}_predictions"))
        errors = test_pdf.price - test_pdf.predicted_price
        r2 = brute_force.r_squared(test_pdf.price, test_pdf.predicted_price)
        expected = (61, errors.abs().mean(), (errors**2).mean() ** 0.5, r2)
        assert (len(test_pdf), row.mae, row.rmse, row.r2) == pytest.approx(expected)
    assert_matches_sql(store.read("price_histogram"), sql.PRICE_HISTOGRAM, awkward_dir)
    assert_matches_sql(store.read("correlations"), sql.HOUSE_CORRELATIONS, awkward_dir)
    assert store.read("shape").first().n_duplicates == 100
    assert (
        store.read("first_rows").count()
        == store.read("forest_top_features").count()
        == 10
    )


def test_study_reads_csv_files_without_ids(spark, tmp_path):
    # Synthetic listings with an unknown column, a duplicate, an unparseable number and malformed records.
    records = [
        f"{1000 * n + 500 * (n % 2)},{n},{['no', 'yes'][n % 2]},{n % 3}"
        for n in range(40)
    ]
    records += [records[0], "7000,tbd,,1", "1,2", "1,2,no,3,4"]
    (tmp_path / "houses.csv").write_text(
        "\r\n".join(["price,area,mainroad,Roof Age", *records])
    )
    output_dir = tmp_path / "out"
    scores_pdf = to_sorted_pandas(
        study.house_price_study_from_csv(spark, tmp_path / "houses.csv", output_dir)
    )
    assert (
        scores_pdf[["n_train", "n_test", "n_features"]].values.tolist()
        == [[32, 9, 3]] * 2
    )
    assert scores_pdf.r2.min() > 0.7
    malformed_pdf = to_sorted_pandas(
        TableStore(spark, output_dir).read("malformed_records")
    )
    assert sorted(malformed_pdf.record.str.strip()) == records[-2:]
    assert set(malformed_pdf.file_name) == {"houses.csv"}


def test_csv_deduplication_keeps_distinct_listings_with_missing_or_shared_ids(
    spark, tmp_path
):
    # Synthetic listings: three without an ID, two that share an ID, and one exact duplicate.
    records = [",900,2", ",100,80", ",500,5", "7,300,9", "7,200,1", "7,200,1"]
    (tmp_path / "houses.csv").write_text("\n".join(["listing_id,price,area", *records]))
    study.house_price_study_from_csv(
        spark, tmp_path / "houses.csv", tmp_path / "out", max_depth=2
    )
    store = TableStore(spark, tmp_path / "out")
    houses = to_tuples(store.read("encoded_rows").select("price", "area"))
    assert sorted(houses) == [(100, 80), (200, 1), (300, 9), (500, 5), (900, 2)]
    assert store.read("shape").first().n_duplicates == 1


def test_forest_max_depth_is_configurable(spark, awkward_dir):
    predictions_pdf = to_sorted_pandas(
        pricing.house_forest_predictions(spark, awkward_dir, max_depth=0)
    )
    assert predictions_pdf.predicted_price.nunique() == 1


def test_listings_without_values_get_null_predictions(spark, scant_dir):
    batch_jobs = (pricing.house_linear_predictions, pricing.house_forest_predictions)
    for job in (*batch_jobs, stream_house_pricing):
        assert to_sorted_pandas(job(spark, scant_dir)).predicted_price.isna().all()
    assert pricing.house_price_factors(spark, scant_dir).collect() == []
    assert to_sorted_pandas(study.house_price_study(spark, scant_dir)).rmse.isna().all()
