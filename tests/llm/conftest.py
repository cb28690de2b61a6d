"""Small document tables with odd rows, and a vocabulary for tests that need tokens."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, word string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Make a table of texts; two extra columns have names that operators use themselves."""

    def make(texts: list[tuple[int | None, str | None]]) -> DataFrame:
        rows = [(i, t, None, "a", len(t or ""), "r", None) for i, t in texts]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return make


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
