import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import ODD_TEXTS  # found through the path above

# Two columns clash with names that operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, start string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts to a table of documents whose ids count from 0."""

    def make(texts, lang=(), source=()):
        lang, source = dict(enumerate(lang)), dict(enumerate(source))
        rows = [(i, text, lang.get(i, "en"), source.get(i, "a"), None, "x", "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
