import pytest

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from wardline.llm import queries
from wardline.operators.skew import MAX_BROADCAST_SETTING


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file():
    return queries.get_tokenizer_path()


@pytest.fixture
def large_scale(many_tasks, configure):
    """Force the code paths used for tables too large to broadcast."""
    configure(MAX_BROADCAST_SETTING, "0")
