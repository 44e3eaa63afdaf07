import os

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null, empty and repeated texts, a text without letters, one very long word, and clashing extra columns."""
    schema = "doc_id long, text string, score double, part int, ids string"
    texts = [None, "", " \n", "12 34", "one two three four five six", "one two three four five six", "x" * 30_000, "é ü 漢字 😀"]
    rows = [(k, t, 0.5, 1, "a") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], schema)


@pytest.fixture(scope="session")
def odd_dir():
    """Small tables with nulls and repeated rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
