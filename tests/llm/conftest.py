"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, copies string, bucket int"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source); the other columns are extra, some with clashing names."""
    return spark.createDataFrame([(*r, len(r[1] or ""), -1, "x", 7) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")
