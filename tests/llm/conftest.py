import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import physical_plan


@pytest.fixture
def sql_only(monkeypatch):
    """Fail the test if the physical plan of any Parquet write contains a Python operator or a cross join."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
