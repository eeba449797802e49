import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import get_sample_data_dir


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")
