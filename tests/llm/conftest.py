import pytest

from storecast.llm.tables import read_corpus_table
from tests.llm.support import LARGE_CORPUS_SETTINGS
from tests.support import session_settings


@pytest.fixture
def as_if_huge_corpus(spark):
    with session_settings(spark, LARGE_CORPUS_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_docs(spark, data_dir):
    return read_corpus_table(spark, data_dir, "documents")
