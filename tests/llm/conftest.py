from __future__ import annotations

import pytest

from tests.llm.rows import SCHEMA, document_rows


@pytest.fixture(scope="session")
def rows():
    return document_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """Repeated rows and rows without an id beside ordinary ones."""
    return spark.createDataFrame([*rows[:8], rows[0], (None, "loose text", None, None, None), (None, None, None, None, None)], SCHEMA)
