"""Fixtures of the corpus operators' tests."""

import pytest
from corpora import SCHEMA, odd_rows


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in odd_rows()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
