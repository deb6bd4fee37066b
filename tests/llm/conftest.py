import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build a small table of documents, with one more column that operators don't know."""

    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame([(*r, "x") for r in rows], f"{schema}, id string").repartition(3)

    return build
