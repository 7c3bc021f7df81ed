"""Small tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of the given texts; ids count from 0 unless rows are (id, text)."""

    def make(texts: list):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA
        )

    return make


#: Rows that an operator must take as they come.
ODD_TEXTS = [None, "", " \n\t", "one", "two words", "\x00 zero", "é漢😀  x", "!!! ???", "long " * 30_000,
             "same text twice here", "same text twice here"]
