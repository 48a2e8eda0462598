"""End-to-end tests for the jobs that publish tables from CSV files. All test data is synthetic."""

import numpy as np
import pandas as pd
import pytest

from tallycast.plans.houses import preparation
from tallycast.plans.retail import dashboard, loading
from tallycast.plans.staff import scoring
from tallycast.sources.store import TableStore
from tallycast.sources.uploads import RETAIL_COLUMNS
from tests import brute_force
from tests.datasets import assign_ids, make_upload, write_tables
from tests.helpers import assert_same_rows, to_sorted_pandas, to_tuples
from tests.test_uploads import parse_retail_records, load_stored_uploads

RECORD_KEY = ["upload_id", "record_number"]


def load_typed_table(data_dir: str, dataset: str) -> pd.DataFrame:
    """Load well-formed records indexed by `RECORD_KEY`, casting all-numeric columns to numbers."""
    rows = {}
    for file in load_stored_uploads(data_dir, dataset):
        valid_records = [
            record for record in file["records"] if len(record) == len(file["header"])
        ]
        for record_number, record in enumerate(valid_records, start=1):
            rows[file["upload_id"], record_number] = {
                h: v for h, v in zip(file["header"], record) if v
            }
    table = pd.DataFrame(
        rows.values(), pd.MultiIndex.from_tuples(rows, names=RECORD_KEY)
    ).sort_index()
    numeric = table.apply(pd.to_numeric, errors="coerce")
    return table.assign(**numeric.loc[:, numeric.count() == table.count()])


def write_upload_files(data_dir: str, dataset: str, csv_dir) -> str:
    csv_dir.mkdir()
    for file in load_stored_uploads(data_dir, dataset):
        (csv_dir / f"{file['upload_id']:020}.csv").write_bytes(file["file_bytes"])
    return str(csv_dir)


def test_dashboard_metrics_match_aggregated_order_lines(spark, sample_dir, tmp_path):
    metrics_df = loading.dashboard_from_uploads(spark, sample_dir)
    metrics = (
        to_sorted_pandas(metrics_df)
        .set_index(["table_name", "segment", "item"])
        .sort_index()
    )
    parsed = [
        line
        for file in load_stored_uploads(sample_dir, "retail")
        for line in parse_retail_records(file)
    ]
    lines = pd.DataFrame(
        list({*parsed} - {"malformed", "undated"}), columns=RETAIL_COLUMNS
    )
    sales = lines.sales_amount.astype(float)
    for table_name, freq in {"yearly": "YS", "monthly": "MS", "weeks": "W"}.items():
        totals = sales.set_axis(pd.DatetimeIndex(lines.order_date)).resample(freq).sum()
        expected = {f"{day:%Y-%m-%d}": total for day, total in totals.items()}
        assert metrics.total_sales[table_name]["all"].to_dict() == pytest.approx(
            expected
        )
    region_category_sales = sales.groupby([lines.sales_region, lines.category]).sum()
    assert metrics.total_sales["breakdown"].to_dict() == pytest.approx(
        region_category_sales.to_dict()
    )
    assert metrics.n_orders["kpis"].item() == lines.order_id.nunique()
    assert metrics.predicted["forecasts"]["category=Furniture"].count() == 3
    assert set(metrics.cluster["segments"]) == {0, 1, 2, 3}

    csv_dir = write_upload_files(sample_dir, "retail", tmp_path / "exports")
    assert_same_rows(
        to_tuples(loading.dashboard_from_csv(spark, csv_dir)), to_tuples(metrics_df)
    )
    store = TableStore(spark, tmp_path / "in two steps")
    dashboard.refresh_dashboard(loading.load_exports(spark, csv_dir), store)
    assert_same_rows(
        to_tuples(loading.read_dashboard_metrics(store)), to_tuples(metrics_df)
    )


def test_order_count_falls_back_to_line_count_without_order_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Order Date,Sales\n1/2/2021,3\n1/2/2021,4\n")
    kpis = (
        loading.dashboard_from_csv(spark, tmp_path).where("table_name = 'kpis'").first()
    )
    assert (kpis.total_sales, kpis.n_orders) == (7, 2)


@pytest.mark.parametrize("made_up", [False, True])
def test_houses_are_deduplicated_imputed_and_encoded(
    spark, sample_dir, tmp_path, made_up
):
    csv_texts = [
        "price,a.b,note\n1,yes,\nshort\n1.0,yes,\n,YES,\n4,,\n5,Yes,",
        "a.b,beds\nno,3\nYES,",
    ]
    files = assign_ids(
        [make_upload(text, "houses") for text in csv_texts * 2], "upload_id"
    )
    data_dir = (
        write_tables(tmp_path / "in", csv_uploads=files) if made_up else sample_dir
    )
    table = load_typed_table(data_dir, "houses")
    expected = brute_force.impute_and_encode(
        table.drop_duplicates(), fill_text=True
    ).astype(float)
    features = to_sorted_pandas(
        preparation.house_upload_preparation(spark, data_dir, tmp_path / "out")
    )
    actual = features.pivot(index=RECORD_KEY, columns="feature", values="feature_value")
    pd.testing.assert_frame_equal(actual, expected, check_like=True, check_names=False)
    store = TableStore(spark, tmp_path / "out")
    assert store.read("shape").first().n_duplicates == table.duplicated().sum()
    assert to_sorted_pandas(store.read("encoded")).shape == (
        len(expected),
        expected.shape[1] + 2,
    )
    csv_dir = write_upload_files(data_dir, "houses", tmp_path / "files")
    csv_features = to_sorted_pandas(
        preparation.house_preparation_from_csv(spark, csv_dir)
    )
    assert sorted(csv_features.feature_value) == pytest.approx(
        sorted(features.feature_value)
    )


def test_staff_scores_match_reference_logistic_regression(spark, sample_dir, tmp_path):
    scores = to_sorted_pandas(
        scoring.staff_upload_scoring(spark, sample_dir, tmp_path / "out"), *RECORD_KEY
    )
    table = load_typed_table(sample_dir, "employees")
    inputs = table.drop(
        columns=["Attrition", *scoring.IGNORED_HEADERS], errors="ignore"
    )
    features = brute_force.impute_and_encode(inputs, False)[
        table.Attrition.isin(["Yes", "No"])
    ].astype(float)
    assert list(zip(scores.upload_id, scores.record_number)) == features.index.tolist()
    assert scores.is_test.sum() == -(-len(scores) // 5)
    is_train = ~scores.is_test.to_numpy()
    scaled = (features - features[is_train].mean()) / features[is_train].std(
        ddof=0
    ).replace(0, np.inf)
    intercept, *weights = brute_force.fit_balanced_logistic(
        scaled[is_train].to_numpy(), scores.label[is_train].to_numpy()
    )
    expected = 1 / (1 + np.exp(-intercept - scaled @ weights))
    np.testing.assert_allclose(scores.probability, expected, atol=1e-4)
    store = TableStore(spark, tmp_path / "out")
    expected_counts = {
        "top_coefficients": 10,
        "confusion_matrix": 4,
        "scaled_rows": 5,
        "held_out_metrics": 1,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts


def test_duplicate_staff_records_without_ids_are_all_scored(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Label,Attrition\n" + "1,Yes\n5,No\n" * 10 + "3,maybe\n"
    )
    scores = to_sorted_pandas(
        scoring.staff_scoring_from_csv(spark, tmp_path), "record_number"
    )
    assert scores.predicted.tolist() == scores.label.tolist() == [1, 0] * 10


@pytest.mark.parametrize(
    "job",
    [
        loading.dashboard_from_uploads,
        preparation.house_upload_preparation,
        scoring.staff_upload_scoring,
    ],
)
def test_jobs_return_no_rows_without_uploads(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
