import pytest

from tests.llm.corpus import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
