from pathlib import Path
from types import SimpleNamespace

import pytest

from tallycast import runtime
from tallycast.sources.store import TableStore


def test_update_is_invisible_until_commit_and_discarded_on_failure(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.update() as update:
        update.replace("numbers", spark.range(3))
        assert TableStore(spark, tmp_path).table_names == []
    with pytest.raises(ZeroDivisionError), store.update() as update:
        update.replace("numbers", spark.range(9))
        update.notes["ratio"] = 1 / 0
    assert (
        store.read("numbers").count()
        == TableStore(spark, tmp_path).read("numbers").count()
        == 3
    )


def test_replace_retains_files_and_reports_unreferenced_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    store = TableStore(spark, tmp_path)
    with store.update() as update:
        previous_df = update.replace("numbers", spark.range(3))
    with store.update() as update:
        update.replace("numbers", spark.range(4))
        update.append("numbers", spark.range(1))
    assert (previous_df.count(), store.read("numbers").count()) == (3, 5)
    (unused_dir,) = store.unused_folders()
    assert all(unused_dir in file for file in previous_df.inputFiles())
    assert (tmp_path / "notes.txt").exists()


def test_appends_are_compacted_per_month_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallycast.sources.store.FOLDERS_PER_FOLD", 2)
    store = TableStore(spark, tmp_path)
    for number, month in enumerate([1, 1, 2, 1, 1, 1]):
        df = spark.sql(f"SELECT {number} AS n, make_date(2020, {month}, 5) AS day")
        with store.update() as update:
            update.append("days", df, by_month_of="day")
    assert sorted(row.n for row in store.read("days").collect()) == list(range(6))
    assert [
        len(store.read("days", [m]).inputFiles()) for m in ("2020-01", "2020-02")
    ] == [2, 1]


def test_default_output_path_is_logged(spark, caplog):
    assert runtime.new_output_path(spark, "report") in caplog.text


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first = TableStore(spark, tmp_path)
    second = TableStore(spark, tmp_path)
    with first.update() as update:
        update.notes["writer"] = "first"
    with pytest.raises(FileExistsError), second.update() as update:
        update.notes["writer"] = "second"
    assert TableStore(spark, tmp_path).notes == {"writer": "first"}


def make_stub_session(master: str, checkpoint_dirs: list[str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = make_stub_session("yarn", checkpoint_dirs)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.new_output_path(session, "report").startswith(
        "hdfs:///shared/tallycast/report-"
    )
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_local_session_gets_default_shared_dir():
    assert Path(runtime.get_shared_dir(make_stub_session("local[2]", []))).is_dir()
