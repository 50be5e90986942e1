"""Document tables with odd rows and with none."""

from __future__ import annotations

import pytest
from samples import ODD_ROWS, SCHEMA


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
