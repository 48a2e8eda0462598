import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_corpus() -> corpora.Corpus:
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return corpora.Corpus(
        str(data_dir), pq.read_table(data_dir / "documents.parquet").to_pylist()
    )


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> corpora.Corpus:
    return corpora.write(
        tmp_path_factory.mktemp("awkward_corpus"), corpora.edge_case_rows()
    )


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory) -> corpora.Corpus:
    return corpora.write(
        tmp_path_factory.mktemp("blank_corpus"), [(None,) * 4, (1, "", "", "")]
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> corpora.Corpus:
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample", "awkward", "blank", "empty"])
def corpus(request) -> corpora.Corpus:
    return request.getfixturevalue(f"{request.param}_corpus")
