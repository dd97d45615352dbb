"""Shared helpers for building column expressions."""

import functools
import json
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` as a top-level column that is evaluated once per row.

    Catalyst inlines a projected expression into the filters and lambdas that reference it. It does
    not inline through a generator, so exploding a one-element array prevents re-evaluation.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once even if ``body`` references it repeatedly."""
    return F.transform(F.array(expr), body)[0]


def shift_right(value: Column, num_bits: Column) -> Column:
    """Apply an arithmetic right shift by a per-row number of bits."""
    return F.call_function("shiftright", value, num_bits)


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only bit ``bit_index`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
