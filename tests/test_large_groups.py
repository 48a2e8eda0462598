"""Test that operators that split a group across partitions match the result of a single sort."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallycast.operators import distributions, metrics, ordering
from tallycast.runtime import create_local_df
from tests import brute_force
from tests.helpers import to_sorted_pandas, to_tuples


@pytest.fixture(scope="module")
def scattering(spark):
    """Return a session without partition coalescing or auto-broadcast, to mimic large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data in which most rows share one key and a third share one value."""
    rng, size = np.random.default_rng(0), 3000
    values = np.where(rng.random(size) < 1 / 3, 1.0, rng.lognormal(size=size).round(2))
    return pd.DataFrame(
        {
            "id": np.arange(size),
            "key": rng.choice(["hot", "cold", None], size, p=[0.8, 0.15, 0.05]),
            "value": np.where(rng.random(size) < 0.02, np.nan, values),
            "label": (rng.random(size) < values / (3 + values)).astype(int),
        }
    )


def test_row_numbers_are_consecutive_across_partitions(scattering, skewed):
    ranked_df = ordering.with_row_number(
        scattering.createDataFrame(skewed), [F.desc("id")], ["key"]
    )
    expected = skewed.groupby("key", dropna=False)["id"].rank(ascending=False)
    assert to_sorted_pandas(ranked_df, "id")["rank"].tolist() == expected.tolist()


def test_quartiles_are_exact(scattering, skewed):
    summary_df = distributions.describe(
        scattering.createDataFrame(skewed), "value", ["key"]
    )
    actual = to_sorted_pandas(summary_df, "key")
    expected = skewed.groupby("key", dropna=False)["value"].describe()
    np.testing.assert_allclose(actual.drop(columns="key"), expected)


def test_box_plot_stats_are_exact(scattering, skewed):
    stats_df = distributions.box_plot_stats(
        scattering.createDataFrame(skewed), "value", ["key"]
    )
    for key, *actual in to_tuples(stats_df):
        values = skewed[skewed.key == key].value.dropna()
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        whisker_stats = [inliers.min(), inliers.max(), len(values) - len(inliers)]
        assert actual == pytest.approx([len(values), q1, median, q3, *whisker_stats])


def test_roc_auc_equals_fraction_of_concordant_pairs(scattering, skewed):
    summary = metrics.binary_metrics(
        scattering.createDataFrame(skewed), "label", "value"
    ).first()
    non_null_pdf = skewed.dropna(subset="value")
    assert summary.roc_auc == pytest.approx(
        brute_force.roc_area(non_null_pdf.label, non_null_pdf.value)
    )


def test_quartiles_are_interpolated(spark):
    df = create_local_df(spark, [(1,), (2,), (3,), (10,)], "x int")
    summary = distributions.describe(df, "x").first()
    assert (summary.q1, summary["median"], summary.q3) == (1.75, 2.5, 4.75)


def test_histogram_bin_edges(spark):
    on_edges_pdf = to_sorted_pandas(
        distributions.histogram(spark.range(0, 211, 7), "id"), "bin"
    )
    assert on_edges_pdf.n_rows.tolist() == [1] * 29 + [2]
    constant_pdf = to_sorted_pandas(
        distributions.histogram(spark.range(5, 6), "id", bins=2), "bin"
    )
    assert constant_pdf.values.tolist() == [[1, 4.5, 5.0, 0], [2, 5.0, 5.5, 1]]
