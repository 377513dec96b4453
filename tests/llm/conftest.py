import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Makes a documents-like table of (id, text) rows with extra columns whose names may clash."""

    def make(rows):
        rows = [(i, t, None, 1, "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, `group` string")

    return make
