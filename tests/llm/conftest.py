import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs."""
    def make(rows, schema="doc_id BIGINT, text STRING"):
        return spark.createDataFrame(rows, schema)
    return make
