"""The session and data folder of the other tests, plus a documents builder."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]) rows."""

    def build(rows):
        full = [(r[0], r[1], *(list(r[2:]) + [None, None])[:2], len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return build
