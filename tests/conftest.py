import os
from pathlib import Path

import pytest

from tallycast.runtime import get_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.log.level": "ERROR"}
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables, at a scale factor that gives every store years of sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.edge_case_tables()
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("bare"), **datasets.minimal_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "bare_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def full_dir(request) -> str:
    """Directory of tables with enough rows to fit models."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["bare_dir", "empty_dir"])
def scant_dir(request) -> str:
    """Directory of tables with too few rows to fit any model."""
    return request.getfixturevalue(request.param)
