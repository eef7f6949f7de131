import os

import pytest


@pytest.fixture()
def documents(spark):
    """Small documents of (doc_id, text, source); a further column shares a name with results."""

    def make(rows):
        return spark.createDataFrame([(*row, "x") for row in rows],
                                     "doc_id long, text string, source string, slot string")

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
