"""Test that streams and incremental loads match batch results regardless of batching or interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallycast.plans.retail.targets import drop_withdrawn_plans
from tallycast.sources.files import HadoopFileSystem
from tallycast.sources.store import TableStore
from tallycast.sources.tables import read_table
from tallycast.streaming import ingest, loads, pricing, sales, sql
from tests import datasets
from tests.datasets import add_parquet_file, make_line, assign_ids, write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_pandas,
    to_tuples,
)

LINE_STREAMS = {
    sales.stream_weekly_sales: sql.STREAM_WEEKLY_SALES,
    sales.stream_weekly_alerts: sql.STREAM_WEEKLY_ALERTS,
    sales.stream_region_kpis: sql.STREAM_REGION_KPIS,
}


def run_interrupted_job(
    job, *args, after_commit: bool, commits_before: int = 0
) -> None:
    """Run a job and inject a failure just before or just after one of its commits."""
    original_commit = HadoopFileSystem.create_json
    remaining_commits = [None] * commits_before

    def commit_or_fail(fs, path, content):
        if remaining_commits or after_commit:
            original_commit(fs, path, content)
        if not remaining_commits:
            raise RuntimeError("stopped for the test")
        remaining_commits.pop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for"
    ):
        patch.setattr(HadoopFileSystem, "create_json", commit_or_fail)
        job(*args)


@pytest.mark.parametrize("job", LINE_STREAMS)
def test_line_streams_handle_restarts_and_late_duplicates(spark, tmp_path, job):
    lines = datasets.edge_case_lines()
    data_dir = write_tables(tmp_path / "in", retail_lines=lines[:700])
    output_dir = tmp_path / "out"
    run_interrupted_job(job, spark, data_dir, output_dir, after_commit=False)
    assert_matches_sql(job(spark, data_dir, output_dir), LINE_STREAMS[job], data_dir)
    add_parquet_file(data_dir, "retail_lines", lines[700:1400])
    run_interrupted_job(job, spark, data_dir, output_dir, after_commit=True)
    add_parquet_file(data_dir, "retail_lines", lines[500:])
    assert_matches_sql(job(spark, data_dir, output_dir), LINE_STREAMS[job], data_dir)


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path):
    lines = datasets.edge_case_lines()
    data_dir = write_tables(tmp_path / "in", retail_lines=lines[:600])
    output_dir = tmp_path / "out"

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while TableStore(spark, output_dir).notes.get("last_batch") != batch_id:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            sales.stream_region_kpis, spark, data_dir, output_dir, "1 second"
        )
        try:
            wait_for_batch(0)
            for batch_id, batch_lines in enumerate(
                (lines[400:1200], lines[1000:]), start=1
            ):
                add_parquet_file(data_dir, "retail_lines", batch_lines)
                wait_for_batch(batch_id)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert TableStore(spark, output_dir).notes["last_batch"] == 2
    assert_matches_sql(stream_future.result(), sql.STREAM_REGION_KPIS, data_dir)


def test_late_arriving_line_retracts_alert(spark, tmp_path):
    weeks = [date(2021, 1, 3) + timedelta(weeks=week) for week in range(8)]
    lines = assign_ids(
        [
            *(make_line(day, 10) for day in weeks),
            make_line(weeks[7], 90),
            make_line(weeks[3], 90),
        ]
    )
    data_dir = write_tables(tmp_path / "in", retail_lines=lines[:-1])
    output_dir = tmp_path / "out"
    assert (
        to_sorted_pandas(
            sales.stream_weekly_alerts(spark, data_dir, output_dir)
        ).week_end.tolist()
        == weeks[7:]
    )
    add_parquet_file(data_dir, "retail_lines", lines[-1:])
    assert sales.stream_weekly_alerts(spark, data_dir, output_dir).collect() == []


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "retail_lines.parquet").mkdir()
    assert sales.stream_weekly_sales(spark, tmp_path).collect() == []


def test_ingest_handles_restarts_and_redelivered_files(spark, awkward_dir, tmp_path):
    uploads = datasets.edge_case_uploads()
    job = ingest.stream_upload_ingest
    data_dir = write_tables(tmp_path / "in", csv_uploads=uploads[:1])
    output_dir = tmp_path / "out"
    run_interrupted_job(job, spark, data_dir, output_dir, after_commit=True)
    add_parquet_file(data_dir, "csv_uploads", uploads[1:])
    run_interrupted_job(job, spark, data_dir, output_dir, after_commit=False)
    job(spark, data_dir, output_dir)
    job(spark, awkward_dir, tmp_path / "at once")
    incremental_store = TableStore(spark, output_dir)
    single_run_store = TableStore(spark, tmp_path / "at once")
    for name in ("ledger", "lines", "quarantine"):
        assert_same_rows(
            to_tuples(incremental_store.read(name)),
            to_tuples(single_run_store.read(name)),
        )


def test_new_listings_are_scored_exactly_once_by_saved_model(spark, tmp_path):
    training_listings = [
        {"price": 100 * area, "area": area, "mainroad": "no"} for area in range(1, 10)
    ]
    new_listings = [
        {"price": 1, "area": 50, "mainroad": "unheard of"},
        {"price": None, "area": None},
    ]
    houses = assign_ids(training_listings + new_listings, "listing_id")
    job = pricing.stream_house_pricing
    data_dir = write_tables(tmp_path / "in", house_listings=houses[:9])
    output_dir = tmp_path / "out"
    job(spark, data_dir, output_dir)
    add_parquet_file(data_dir, "house_listings", houses[5:])
    run_interrupted_job(job, spark, data_dir, output_dir, after_commit=True)
    add_parquet_file(data_dir, "house_listings", houses)
    predictions_pdf = to_sorted_pandas(job(spark, data_dir, output_dir), "listing_id")
    assert predictions_pdf.predicted_price.tolist() == pytest.approx(
        [*range(100, 1000, 100), 5000, 500]
    )


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (loads.monthly_sales_incremental_merge, sql.MONTHLY_SALES_INCREMENTAL_MERGE),
        (loads.plan_revisions_upsert, sql.PLAN_REVISIONS_UPSERT),
    ],
    ids=["sales", "plans"],
)
def test_loads_resume_with_different_batch_boundaries(
    spark, awkward_dir, tmp_path, job, expected, after_commit
):
    run_interrupted_job(
        job, spark, awkward_dir, tmp_path, after_commit=after_commit, commits_before=1
    )
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path, loads=4), expected, awkward_dir
    )
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path, loads=4), expected, awkward_dir
    )


def test_load_rewrites_only_affected_month_partitions(spark, tmp_path):
    late_line = make_line(
        date(2020, 2, 9), 5, recorded_at=datasets.EPOCH + timedelta(100)
    )
    lines = assign_ids(
        [make_line(date(2020, 1, 9), 1), make_line(date(2020, 2, 9), 2), late_line]
    )
    data_dir = write_tables(tmp_path / "in", retail_lines=lines[:2])
    output_dir = tmp_path / "out"
    initial_files = loads.monthly_sales_incremental_merge(
        spark, data_dir, output_dir
    ).inputFiles()
    add_parquet_file(data_dir, "retail_lines", lines[2:])
    merged_df = loads.monthly_sales_incremental_merge(spark, data_dir, output_dir)
    assert to_sorted_pandas(merged_df, "month_start").total_sales.tolist() == [1, 7]
    unchanged_files = set(initial_files) & set(merged_df.inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == [
        "stored_month=2020-01"
    ]
    unused_folders = TableStore(spark, output_dir).unused_folders()
    assert {
        file for file in initial_files if any(f in file for f in unused_folders)
    } == set(initial_files) - unchanged_files
    assert not any(
        folder in file for folder in unused_folders for file in merged_df.inputFiles()
    )


def test_late_file_within_completed_load_window_restates_its_month(spark, tmp_path):
    def make_recorded_line(day: date, amount: int, days_since_epoch: int) -> dict:
        return make_line(
            day, amount, recorded_at=datasets.EPOCH + timedelta(days_since_epoch)
        )

    january = date(2020, 1, 9)
    february = date(2020, 2, 9)
    lines = assign_ids(
        [
            make_recorded_line(february, 2, 90),
            make_recorded_line(january, 1, 0),
            make_recorded_line(february, 50, 40),
        ]
    )
    data_dir = write_tables(tmp_path / "in", retail_lines=lines[:2])
    output_dir = tmp_path / "out"
    initial_files = loads.monthly_sales_incremental_merge(
        spark, data_dir, output_dir
    ).inputFiles()
    add_parquet_file(data_dir, "retail_lines", lines[1:])
    merged_df = loads.monthly_sales_incremental_merge(spark, data_dir, output_dir)
    assert_matches_sql(merged_df, sql.MONTHLY_SALES_INCREMENTAL_MERGE, data_dir)
    unchanged_files = set(initial_files) & set(merged_df.inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == [
        "stored_month=2020-01"
    ]
    rerun_df = loads.monthly_sales_incremental_merge(spark, data_dir, output_dir)
    assert sorted(rerun_df.inputFiles()) == sorted(merged_df.inputFiles())


def test_weekly_batches_write_only_deltas_until_compaction(spark, tmp_path):
    def count_rows_written() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in output_dir.glob("weekly*/**/*.parquet")
        )

    lines = assign_ids(
        [make_line(date(2020, 1, 9), product_id=n % 500) for n in range(520)]
    )
    data_dir = write_tables(tmp_path / "in", retail_lines=lines[:500])
    output_dir = tmp_path / "out"
    sales.stream_weekly_sales(spark, data_dir, output_dir)
    rows_written_per_batch = []
    for late_line in lines[500:]:
        add_parquet_file(data_dir, "retail_lines", [late_line])
        previous_count = count_rows_written()
        weekly_df = sales.stream_weekly_sales(spark, data_dir, output_dir)
        rows_written_per_batch.append(count_rows_written() - previous_count)
        assert len({Path(file).parent for file in weekly_df.inputFiles()}) <= 9
    assert rows_written_per_batch == [1] * 7 + [9] + [1] * 7 + [500] + [1] * 4
    assert_matches_sql(weekly_df, sql.STREAM_WEEKLY_SALES, data_dir)


def test_plan_upserts_are_order_independent(spark, awkward_dir, tmp_path):
    revisions_df = read_table(spark, awkward_dir, "demand_plans")
    store = TableStore(spark, tmp_path)
    for start, end in reversed(
        list(loads.split_into_spans(revisions_df, F.col("plan_id"), 3))
    ):
        batch_df = revisions_df.where(F.col("plan_id").between(start, end - 1))
        loads.upsert_plan_revisions(store, batch_df)
    active_plans_df = drop_withdrawn_plans(store.read("latest_revisions"))
    assert_matches_sql(active_plans_df, sql.PLAN_REVISIONS_UPSERT, awkward_dir)
