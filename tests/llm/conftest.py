"""Fixtures for the corpus operators: documents made up for the tests, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts, or from (id, text, lang, source) rows."""

    def make(rows):
        rows = [row if isinstance(row, tuple) else (n, row, "en", "web") for n, row in enumerate(rows)]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], DOCUMENTS)

    return make
