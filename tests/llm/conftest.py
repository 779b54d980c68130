"""Fixtures for the corpus tests."""

import pytest

from rulewright.sources.tables import create_local_df
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: create_local_df(spark, rows, DOCUMENT_SCHEMA)
