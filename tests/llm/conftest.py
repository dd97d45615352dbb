import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import get_executed_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Return a check that the plans of a result and its intermediate writes run no Python code."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    def assert_no_python_operators(result_df):
        assert plans
        for plan in (*plans, get_executed_plan(result_df)):
            assert not re.search("Python|Pandas|InArrow|ExistingRDD", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return assert_no_python_operators
