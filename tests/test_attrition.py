import numpy as np
import pandas as pd
import pytest

from tallycast.plans.staff import records, sql, study
from tallycast.sources.store import TableStore
from tests import brute_force, datasets
from tests.helpers import assert_matches_sql, to_sorted_pandas, sql_to_pandas


class ExactLogistic:
    """Reference class-balanced logistic regression in pandas and NumPy.

    Fitted to convergence on all labelled employees.
    """

    def __init__(self, data_dir: str):
        self.staff = sql_to_pandas(
            "SELECT * FROM employee_records", data_dir, "employee_number"
        )
        features = brute_force.impute_and_encode(
            self.staff.drop(columns=[*records.NON_FEATURE_COLUMNS]), False
        )
        self.is_labelled = self.staff.attrition.isin(["Yes", "No"])
        self.label = (self.staff.attrition[self.is_labelled] == "Yes").to_numpy(int)
        train = features[self.is_labelled]
        scaled = (features - train.mean()) / train.std(ddof=0).replace(0, np.inf)
        self.intercept, *weights = brute_force.fit_balanced_logistic(
            scaled[self.is_labelled].to_numpy(), self.label
        )
        self.coefficients = pd.Series(weights, features.columns)
        self.probability = 1 / (
            1 + np.exp(-self.intercept - scaled @ self.coefficients)
        )
        self.roc_area = brute_force.roc_area(
            self.label, self.probability[self.is_labelled]
        )


def test_stratified_split_preserves_class_proportions(spark, any_dir):
    split = to_sorted_pandas(records.attrition_stratified_split(spark, any_dir))
    assert len(split) == len(sql_to_pandas(sql.ATTRITION_CLASS_WEIGHTS, any_dir))
    assert split.is_test.sum() == -(-len(split) // 5)
    for _, rows in split.groupby("attrition"):
        assert set(rows.n_class) == {len(rows)} and set(rows.n_class_test) == {
            rows.is_test.sum()
        }
        assert abs(rows.is_test.sum() - len(rows) * split.is_test.mean()) <= 0.5


def test_scaler_is_fitted_on_training_rows_only(spark, any_dir):
    scaled = to_sorted_pandas(
        records.attrition_train_fitted_scaling(spark, any_dir), "employee_number"
    )
    staff = sql_to_pandas("SELECT * FROM employee_records", any_dir).set_index(
        "employee_number"
    )
    features = staff[list(sql.NUMERIC_FEATURES)].astype(float)
    features = features.fillna(features.mean()).loc[scaled.employee_number]
    train = features[~scaled.is_test.to_numpy()]
    expected = (features - train.mean()) / train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(scaled[expected.columns], expected, atol=1e-12)


def test_study_compares_three_models_and_writes_reports(spark, awkward_dir, tmp_path):
    comparison = to_sorted_pandas(
        study.attrition_study(spark, awkward_dir, tmp_path), "model"
    )
    assert comparison.model.tolist() == ["boosting", "forest", "logistic"]
    store = TableStore(spark, tmp_path)
    held_out = to_sorted_pandas(store.read("held_out_scores"))
    for row in comparison.itertuples():
        scores = held_out[held_out.model == row.model]
        confusion_counts = np.bincount(2 * scores.label + scores.predicted, minlength=4)
        assert [row.tn, row.fp, row.fn, row.tp] == confusion_counts.tolist() and len(
            scores
        ) == row.n_test
        assert row.f1 == pytest.approx(2 / (1 / row.precision + 1 / row.recall))
        assert row.roc_auc == pytest.approx(
            brute_force.roc_area(scores.label, scores.probability)
        )
        assert row.roc_auc > 0.6
    assert_matches_sql(
        store.read("attrition_rates"), sql.ATTRITION_EXPLORATION, awkward_dir
    )
    assert_matches_sql(
        store.read("numeric_summary"), sql.EMPLOYEE_NUMERIC_SUMMARY, awkward_dir
    )
    expected_counts = {
        "class_reports": 12,
        "confusion_matrices": 12,
        "top_coefficients": 10,
        "shape": 1,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    assert store.read("roc_curves").where("tpr = 1 and fpr = 1").count() == 3


def test_study_reads_csv_files_with_camel_case_headers(spark, tmp_path):
    staff = pd.DataFrame(datasets.edge_case_staff()[:200]).convert_dtypes()
    staff.columns = [name.title().replace("_", "") for name in staff.columns]
    rows_without_id = staff[:9].drop(columns="EmployeeNumber")
    pd.concat([staff, staff[:5], rows_without_id]).to_csv(
        tmp_path / "staff.csv", index=False
    )
    comparison = to_sorted_pandas(
        study.attrition_study_from_csv(spark, tmp_path / "staff.csv")
    )
    num_labelled = staff.Attrition.isin(["Yes", "No"]).sum()
    assert (comparison.n_train + comparison.n_test).tolist() == [num_labelled] * 3


def test_study_without_id_column_keeps_duplicate_rows(spark, tmp_path):
    staff = pd.DataFrame(datasets.edge_case_staff()[:60] * 2).convert_dtypes()
    staff.drop(columns="employee_number").to_csv(tmp_path / "staff.csv", index=False)
    comparison = study.attrition_study_from_csv(
        spark, tmp_path / "staff.csv", tmp_path / "out"
    )
    num_labelled = staff.attrition.isin(["Yes", "No"]).sum()
    assert (
        to_sorted_pandas(comparison).eval("n_train + n_test").tolist()
        == [num_labelled] * 3
    )
    assert (
        TableStore(spark, tmp_path / "out").read("encoded_shape").first().n_rows
        == num_labelled
    )
