"""Fixtures for corpus data directories and Spark config overrides."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_data_folder


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Partially labelled corpus of edge-case texts."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS, {0: 0, 3: 1, 4: None}
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Corpus with no documents or labels."""
    return write_data_folder(tmp_path_factory.mktemp("empty_corpus"), [], {})


@pytest.fixture(params=["city_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
