import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Build a documents table from ``(doc_id, text)`` rows, with an extra column whose name an
    operator might use itself."""
    def build(rows, partitions=3):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(partitions)
    return build
