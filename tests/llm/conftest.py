"""Shared fixtures for the corpus tests."""

import pytest

from farelane.llm.queries import read_table


@pytest.fixture(scope="session")
def documents(spark, sample_source):
    """1,000 documents in four languages, including duplicates, low-quality text and PII."""
    return read_table(spark, sample_source, "documents")
