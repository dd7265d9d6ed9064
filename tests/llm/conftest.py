"""Fixtures with made-up texts."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, kept string, slot string, size string"


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
