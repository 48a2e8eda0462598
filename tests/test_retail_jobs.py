"""Tests for the retail jobs that publish multiple tables, and for dashboard page options."""

import pandas as pd
import pytest

from tallycast import cli
from tallycast.plans.retail import dashboard, forecasts, sql, study
from tallycast.plans.retail.lines import prepare_lines_strict, read_order_lines
from tallycast.sources.store import TableStore
from tallycast.sources.tables import read_table
from tests.datasets import RETAIL_HEADER, YEARLY_PATTERN, month
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    query_sales_histories,
    sql_to_pandas,
    to_tuples,
)


def count_sales_periods(data_dir: str, period: str) -> int:
    return sum(map(len, query_sales_histories(data_dir, "everything", period).values()))


def test_strict_load_reports_first_invalid_date(spark, awkward_dir, bare_dir):
    assert (
        prepare_lines_strict(read_table(spark, bare_dir, "retail_lines")).count() == 1
    )
    with pytest.raises(
        ValueError, match=r"order_date has \d+ invalid values, first ' ' in row \d"
    ):
        prepare_lines_strict(read_table(spark, awkward_dir, "retail_lines"))


def test_overview_without_order_ids_or_profit(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "retail_lines").drop("order_id", "profit")
    lines.write.parquet(str(tmp_path / "retail_lines.parquet"))
    page = to_sorted_pandas(dashboard.dashboard_overview(spark, tmp_path))
    assert page.n_lines.any() and page.n_orders.equals(page.n_lines)
    assert page.total_profit.isna().all()


def test_overview_fills_empty_months_but_not_empty_years(spark, awkward_dir):
    lines = read_order_lines(
        spark, awkward_dir, "store_id", "order_id", "sales_amount", "profit"
    )
    page = to_sorted_pandas(
        dashboard.build_overview_page(lines.where("store_id = 103"))
    )
    assert page.grain.value_counts().to_dict() == {"month": 41, "year": 2, "all": 1}
    empty = page[page.n_lines == 0]
    assert (
        empty[["total_sales", "total_profit", "n_orders", "avg_order_value"]] == 0
    ).all(None)
    assert len(empty) == 39 and empty.first_date.isna().all()


def test_breakdown_filters(spark, awkward_dir):
    lines = read_order_lines(
        spark, awkward_dir, "sales_region", "category", "sales_amount"
    )
    assert dashboard.build_sales_breakdown(lines, regions=[]).count() == 0
    assert set(
        to_sorted_pandas(
            dashboard.build_sales_breakdown(lines, regions=["West"])
        ).sales_region
    ) == {"West"}
    no_categories_df = dashboard.dashboard_breakdown(spark, awkward_dir, categories=[])
    assert set(to_sorted_pandas(no_categories_df).selection) == {"all"}


def test_refresh_publishes_every_page(spark, any_dir):
    overview = sql_to_pandas(sql.DASHBOARD_OVERVIEW, any_dir)
    segments = sql_to_pandas(sql.SEGMENT_MONTHLY_SERIES, any_dir)
    segment_months = segments.value_counts(["dimension", "segment"])
    features_sql = sql.PRODUCT_DEMAND_FEATURES.replace("product_id", "sub_category")
    assert dict(to_tuples(dashboard.dashboard_refresh(spark, any_dir))) == {
        "lines": overview[overview.grain == "all"].n_lines.sum(),
        "kpis": 1,
        "yearly": (overview.grain == "year").sum(),
        "monthly": (overview.grain == "month").sum(),
        "breakdown": (
            sql_to_pandas(sql.DASHBOARD_BREAKDOWN, any_dir).selection == "all"
        ).sum(),
        "forecasts": 3 * (segment_months >= 15).sum(),
        "weeks": count_sales_periods(any_dir, sql.ORDER_WEEK_END),
        "segments": sql_to_pandas(features_sql, any_dir).growth_pct.count(),
    }


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    dashboard.dashboard_refresh(spark, awkward_dir, tmp_path)
    first = TableStore(spark, tmp_path)
    dashboard.dashboard_refresh(spark, awkward_dir, tmp_path)
    second = TableStore(spark, tmp_path)
    for name in first.table_names:
        assert_same_rows(to_tuples(second.read(name)), to_tuples(first.read(name)))


def test_study_findings_match_sql_and_standalone_jobs(spark, full_dir, tmp_path):
    (findings,) = study.demand_study(spark, full_dir, tmp_path).collect()
    store = TableStore(spark, tmp_path)
    overall = sql_to_pandas(sql.DASHBOARD_OVERVIEW, full_dir, "grain").iloc[0]
    regions = sql_to_pandas(sql.REGION_GROWTH_CONSISTENCY, full_dir, "consistency_rank")
    seasonality = sql_to_pandas(sql.SEASONALITY_MATRIX, full_dir)
    categories = sql_to_pandas(sql.CATEGORY_REVENUE_RANKING, full_dir, "revenue_rank")
    shipping = sql_to_pandas(sql.SHIPPING_DAYS_BY_REGION, full_dir, "scope")
    comparison = forecasts.forecaster_comparison(spark, full_dir)
    outlook = forecasts.segment_outlook(spark, full_dir)
    anomaly_report = dashboard.dashboard_anomaly_report(spark, full_dir)
    assert findings.asDict() == {
        "n_lines": overall.n_lines,
        "total_sales": pytest.approx(overall.total_sales),
        "n_weeks": count_sales_periods(full_dir, sql.ORDER_WEEK_END),
        "n_months": count_sales_periods(full_dir, sql.ORDER_MONTH_START),
        "top_category": categories.category[0],
        "steadiest_region": regions.sales_region[0],
        "mean_shipping_days": shipping.mean_days[0],
        "peak_month": seasonality.groupby("order_month").total_sales.sum().idxmax(),
        "is_stationary": to_sorted_pandas(
            store.read("stationarity"), "series_form"
        ).p_value[1]
        < 0.05,
        "best_model": comparison.where("is_best").first().model,
        "strongest_segment": outlook.where("is_strongest").first().segment,
        "n_anomalous_weeks": anomaly_report.first().n_anomalies,
    }
    wide = seasonality.pivot(
        index="order_month", columns="order_year", values="total_sales"
    )
    written = to_sorted_pandas(store.read("seasonality"), "order_month").set_index(
        "order_month"
    )
    pd.testing.assert_frame_equal(written, wide.rename(columns=str), check_names=False)
    validation = (
        store.read("date_validation").where("column_name = 'order_date'").first()
    )
    assert (
        store.read("undated_lines").count()
        == validation.n_missing + validation.n_invalid
    )


def test_findings_without_enough_data_are_null(spark, scant_dir):
    (findings,) = study.demand_study(spark, scant_dir).collect()
    assert (
        findings.n_lines == findings.n_weeks == findings.n_months <= 1
        and findings.total_sales == 0
    )
    null_columns = (
        "steadiest_region",
        "is_stationary",
        "best_model",
        "strongest_segment",
    )
    assert [findings[name] for name in null_columns] == [None] * 4


def test_cli_runs_study_on_csv_files(spark, tmp_path, capsys):
    # Synthetic Latin-1 export: four identical years, one duplicate record and one without a date.
    records = [
        f"{n},SO-{n},{month(n, 13):%d/%m/%Y},{month(n, 17):%d/%m/%Y},"
        f'Côte,Furniture,Desks,"A, B",{sales},1'
        for n, sales in enumerate(YEARLY_PATTERN * 4)
    ]
    records += [records[0], "99,SO-99,pending,,Côte,Furniture,Desks,A,tbd,"]
    (tmp_path / "full.csv").write_bytes(
        "\n".join([RETAIL_HEADER, *records]).encode("latin-1")
    )
    (tmp_path / "other.csv").write_text(
        "Sales,Order Date,Weight (kg)\n5,soon,1.5\nbroken\n"
    )
    output = str(tmp_path / "out")
    cli.main(["demand_study_from_csv", str(tmp_path), output])
    store = TableStore(spark, output)
    assert to_tuples(store.read("malformed_records")) == [("other.csv", "broken")]
    assert store.read("undated_lines").where("weight_kg = 1.5").count() == 1
    findings = study.summarize_findings(store).first()
    assert findings[:8] == (
        48,
        4 * sum(YEARLY_PATTERN),
        205,
        48,
        "Furniture",
        "Côte",
        4,
        12,
    )
    assert findings.best_model == "sarima" and "Côte" in capsys.readouterr().out
    cli.main(["show", output])
    assert "undated_lines" in capsys.readouterr().out.split()
    cli.main(["show", output, "undated_lines"])
    assert "pending" in capsys.readouterr().out


def test_long_decimals_are_rounded_and_invalid_amounts_reported(spark, tmp_path):
    # Synthetic export that mimics a program writing unrounded floating-point values.
    amounts = ["731.9399999999999", "1e2", "tbd", "99999999999", ""]
    records = [
        f"{n},A,1/2/2021,,West,Furniture,Desks,A,{text},0"
        for n, text in enumerate(amounts)
    ]
    (tmp_path / "a.csv").write_text("\n".join([RETAIL_HEADER, *records]))
    findings = study.demand_study_from_csv(
        spark, tmp_path / "a.csv", tmp_path / "out"
    ).first()
    assert (findings.n_lines, findings.total_sales) == (5, 831.94)
    invalid_amounts = TableStore(spark, tmp_path / "out").read("unreadable_amounts")
    expected = [("a.csv", n + 1, "sales_amount", amounts[n]) for n in (2, 3)]
    assert sorted(to_tuples(invalid_amounts)) == expected


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_strict_load_preserves_rows_with_already_typed_dates(spark, awkward_dir, kind):
    lines = read_order_lines(spark, awkward_dir, "ship_date")
    typed_lines = lines.withColumn("order_date", lines.order_date.cast(kind))
    assert_same_rows(to_tuples(prepare_lines_strict(typed_lines)), to_tuples(lines))
