"""Helpers for comparing results as multisets, ignoring row order."""

import functools
import math
from collections import Counter
from datetime import datetime, timezone

from recordflow.plans import catalog
from tests.support.tables import collect_rows


@functools.cache
def result_of(spark, plan_name, tables):
    """Run a plan and return its result as an Arrow table, cached across tests."""
    return catalog()[plan_name](spark, tables.folder).toArrow()


def comparable(value):
    if isinstance(value, float) and math.isnan(value):
        return "not a number"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (tuple, list)):
        return tuple(map(comparable, value))
    return value


def assert_same_rows(result, expected):
    """Assert that ``result`` (a DataFrame or rows) has exactly the expected rows, in any order.

    Duplicate counts must also match.
    """
    actual_counts = Counter(
        map(comparable, result if isinstance(result, list) else collect_rows(result))
    )
    expected_counts = Counter(map(comparable, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} lacking rows, such as {sorted(missing, key=repr)[:3]}"
    )
