"""Test that operators that shuffle return the same rows after all executor data is lost."""

import pytest

from recordflow.llm import queries
from tests.llm.corpus import data_dir
from tests.support.compare import assert_same_rows
from tests.support.tables import collect_rows
from tests.test_lost_executors import lose_executor_data


@pytest.mark.parametrize(
    "query", [queries.duplicate_groups, queries.packed_pieces, queries.surrogate_texts]
)
def test_recomputes_same_result_after_executor_loss(spark, as_if_large, query):
    result = query(spark, data_dir())
    expected = collect_rows(result)
    lose_executor_data(spark)
    assert_same_rows(result, expected)
