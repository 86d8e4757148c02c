"""Rows that every text operator must take: nulls, blanks, a long text, repeats and columns with awkward names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, count INT, label STRING, size INT"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts (or text, source pairs); ids count from 0, the other columns are fillers."""

    def build(texts, ids=None):
        pairs = [t if isinstance(t, tuple) else (t, "site") for t in texts]
        rows = [
            (i, text, "en", source, len(text or ""), 1, None, 7)
            for i, (text, source) in zip(ids or range(len(pairs)), pairs, strict=True)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " \n\t ", "one", "one", "é\x85ü x", "long " * 30_000, "a b c d e f"]
