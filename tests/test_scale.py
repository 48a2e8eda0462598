"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
import time
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.features import Encoding
from tallycast.plans.houses import listings, pricing
from tallycast.plans.quality import profiles
from tallycast.plans.retail import (
    dashboard,
    forecasts,
    history,
    sales,
    segments,
    unusual_weeks,
)
from tallycast.plans.staff import exploration, ratings, records
from tallycast.runtime import create_local_df, get_parallelism
from tallycast.sources import uploads
from tallycast.sources.store import TableStore
from tallycast.sources.tables import stream_table
from tallycast.streaming import batches
from tallycast.streaming.sales import stream_weekly_sales
from tests import datasets
from tests.datasets import make_line, month, assign_ids, write_tables
from tests.helpers import to_sorted_pandas


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        profiles.retail_column_summary,
        profiles.csv_schema_inference,
        sales.category_revenue_ranking,
        sales.store_kpi_cards,
        history.product_lag_features,
        history.store_seasonal_decomposition,
        unusual_weeks.store_zscore_anomalies,
        segments.product_demand_features,
        dashboard.dashboard_overview,
        exploration.attrition_crosstab,
        records.attrition_feature_matrix,
        ratings.risk_roc_curve,
        pricing.house_linear_predictions,
    ],
)
def test_relational_jobs_avoid_python_udfs_and_cartesian_joins(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_series_jobs_prune_columns_push_down_filters_and_use_three_shuffles(
    spark, sample_dir
):
    plan = get_executed_plan(unusual_weeks.store_zscore_anomalies(spark, sample_dir))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\w+", "", columns) == "row_id,order_date,store_id,sales_amount"
    assert "PushedFilters: [IsNotNull(store_id)]" in plan
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys[::-1] == ["row_id", "store_id", "store_id"]


def test_briefing_aggregates_per_product_without_extra_shuffle(spark, awkward_dir):
    plan = get_executed_plan(segments.product_demand_briefing(spark, awkward_dir))
    assert not re.search(r"Exchange hashpartitioning\(product_id#\w+, [^\d]", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(sales.top_products(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_stratified_split_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        records.attrition_stratified_split(spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("job", "solvers"),
    [
        (forecasts.store_best_forecaster, ["arima", "boosting", "trend"]),
        (forecasts.store_seasonal_arima_forecast, ["arima"]),
        (forecasts.store_trend_season_forecast, ["trend"]),
        (history.store_stationarity_tests, ["unit_root"]),
        (segments.product_demand_briefing, ["boosting"]),
        (unusual_weeks.store_anomaly_agreement, ["isolation"]),
    ],
)
def test_series_are_fitted_once_at_full_parallelism(spark, awkward_dir, job, solvers):
    plan = get_executed_plan(job(spark, awkward_dir))
    (udf_node,) = re.findall(r"ArrowEvalPython .*", plan)
    assert sorted(re.findall(rf"({'|'.join(solvers)})\(", udf_node)) == solvers
    assert f", {get_parallelism(spark)}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize(
    "job", [ratings.risk_confusion_matrix, pricing.appraisal_accuracy]
)
def test_skewed_join_key_is_split_across_tasks(spark, tmp_path, job):
    """Thresholds are lowered so that small tables use the same join strategy as large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    data_dir = write_tables(tmp_path, **datasets.edge_case_tables())
    rng = np.random.default_rng(0)
    hot_keys = {
        "employee_number": 2**40,
        "listing_id": 2**40,
        "rater": "busy",
        "appraiser": "busy",
    }
    for start_id in range(0, 20_000, 5000):
        draws = rng.integers(10**9, size=5000).tolist()
        rows = [
            {**hot_keys, "risk_score": n / 10**9, "appraised_price": n} for n in draws
        ]
        datasets.add_parquet_file(
            data_dir, "risk_ratings", assign_ids(rows, "rating_id", start_id)
        )
        datasets.add_parquet_file(
            data_dir, "price_appraisals", assign_ids(rows, "appraisal_id", start_id)
        )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(job(session, data_dir))


def test_single_large_upload_is_parsed_in_parallel(spark):
    content = "\n".join(["n", *map(str, range(1, 20_000))]).encode()
    files = create_local_df(spark, [(content,)], "file_bytes binary")
    parsed = uploads.split_records(files, uploads.decode_upload(F.lit(False)), keep=[])
    actual = to_sorted_pandas(
        parsed.withColumn("task", F.spark_partition_id()), "record_number"
    )
    assert actual.record.tolist() == content.decode().split()
    assert actual.record_number.tolist() == list(range(20_000))
    assert actual.task.value_counts().max() <= 20_000 / 4


def test_stream_drops_most_duplicates_before_state_store(spark, tmp_path):
    ids = [2**62] * 30_000 + [2**62 + 1]
    lines = [{**make_line(month(0)), "row_id": row_id} for row_id in ids]
    stream = stream_table(
        spark, write_tables(tmp_path, retail_lines=lines), "retail_lines"
    )
    store = TableStore(spark, tmp_path / "out")
    deduplicated = batches.deduplicate_stream(stream, ["row_id"])
    query = batches.start(
        deduplicated, store, lambda update, batch: update.append("lines", batch)
    )
    query.awaitTermination()
    assert to_sorted_pandas(store.read("lines"), "row_id").row_id.tolist() == ids[-2:]
    (state,) = query.recentProgress[0]["stateOperators"]
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 10
    assert all(spark.conf.get(key, None) is None for key in batches.STATE_SETTINGS)


def test_stream_writes_one_file_per_small_month_partition(spark, awkward_dir):
    partition_dirs = [
        Path(file).parent
        for file in stream_weekly_sales(spark, awkward_dir).inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 40


def test_mistyped_year_extends_series_without_failing(spark, tmp_path):
    lines = [make_line(month(n), 100 + n % 7) for n in range(48)] + [
        make_line(date(2202, 1, 1))
    ]
    data_dir = write_tables(tmp_path, retail_lines=assign_ids(lines))
    comparison = to_sorted_pandas(forecasts.store_best_forecaster(spark, data_dir))
    assert comparison.n_months.tolist() == [182 * 12 + 1] * 3
    assert np.isfinite(comparison.filter(like="forecast")).all(None)
    assert (
        unusual_weeks.store_anomaly_agreement(spark, data_dir).first().n_weeks == 9497
    )


def test_series_ending_in_year_9999_is_fitted_on_full_history(spark, tmp_path):
    lines = [make_line(month(n), 100 + n * n % 17) for n in range(48)] + [
        make_line(date(9999, 12, 31))
    ]
    data_dir = write_tables(tmp_path, retail_lines=assign_ids(lines))
    start_time = time.monotonic()
    (fit,) = forecasts.store_seasonal_arima_summary(spark, data_dir).collect()
    assert (
        fit.n_months == 95_760 and fit.converged and time.monotonic() - start_time < 60
    )


def test_long_format_outputs_support_high_cardinality(spark, tmp_path):
    staff = [{"job_role": "ab"[n % 2], "attrition": str(n)} for n in range(3000)]
    staff = assign_ids(
        [{**row, "overtime": row["attrition"]} for row in staff], "employee_number"
    )
    houses = assign_ids([{"basement": str(n)} for n in range(3000)], "listing_id")
    data_dir = write_tables(tmp_path, employee_records=staff, house_listings=houses)
    crosstab = exploration.attrition_crosstab(spark, data_dir)
    assert crosstab.agg(F.count("*"), F.sum("n_employees")).first() == (6000, 3000)
    indicators = listings.house_one_hot(spark, data_dir)
    assert indicators.agg(F.count("*"), F.sum("indicator")).first() == (
        3000 * 2999,
        2999,
    )
    matrix = records.attrition_feature_matrix(spark, data_dir)
    moments = matrix.agg(
        F.count("*"), F.avg("scaled_value"), F.var_pop("scaled_value")
    ).first()
    assert tuple(moments) == pytest.approx((3000 * (2999 + 1), 0, 1), abs=1e-6)


def test_encoding_rejects_high_cardinality_unless_max_levels_is_raised(spark):
    levels = spark.range(3000).select(F.col("id").cast("string"))
    with pytest.raises(ValueError, match="distinct values"):
        Encoding.fit(levels)
    assert len(Encoding.fit(levels, max_levels=3000).levels["id"]) == 3000


def test_approximate_quartiles_scan_without_coalescing(spark, sample_dir):
    assert "Coalesce " not in get_executed_plan(
        profiles.approx_sales_quartiles(spark, sample_dir)
    )
