from functools import partial

import pytest

from starloom.session import run_concurrently
from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def on_every_corpus(spark, sample_dir, odd_corpus, empty_corpus):
    """Run a check concurrently against the sample, edge-case and empty corpus directories."""
    data_dirs = sample_dir, odd_corpus, empty_corpus
    return lambda check: run_concurrently(
        spark, *(partial(check, data_dir) for data_dir in data_dirs)
    )


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(2)
