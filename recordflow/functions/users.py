"""Expressions that build and inspect the nine user columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.schemas import USER_COLUMNS

# Placeholder for a null name, address or postcode component in published records.
NULL_TEXT = "None"

_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
# The capture group excludes surrounding whitespace and the sign of a NaN.
_NUMBER = rf"(?i)\A\s*(?:[+-](?=n))?([+-]?(?:{_DECIMAL}|inf|infinity)|nan)\s*\z"


def format_nullable(value: Column) -> Column:
    """Replace null with the string ``"None"``."""
    return F.coalesce(value, F.lit(NULL_TEXT))


def display_name(title: Column, first: Column, last: Column) -> Column:
    """Format a name as ``<title>. <first> <last>``, preserving whitespace and case."""
    return F.concat(
        format_nullable(title),
        F.lit(". "),
        format_nullable(first),
        F.lit(" "),
        format_nullable(last),
    )


def street_address(number: Column, street: Column) -> Column:
    """Format an address as ``<number>, <street>``, preserving whitespace and case."""
    return F.concat(format_nullable(number), F.lit(", "), format_nullable(street))


def lenient_double(text: Column) -> Column:
    """Parse ASCII text with Python ``float`` semantics, returning null for invalid input.

    A plain cast differs: it accepts ``4.5d`` and ``0x1p4`` but rejects ``1_000`` and ``-nan``.
    """
    return F.replace(F.regexp_extract(text, _NUMBER, 1), F.lit("_")).try_cast("double")


def email_key(email: Column | str = "email") -> Column:
    """Return the key that identifies a person: the trimmed, lowercased email, or null if empty."""
    return F.lower(F.nullif(F.trim(email), F.lit("")))


def user_columns_when(condition: Column) -> dict[str, Column]:
    """Return the nine user columns keyed by name, set to null unless ``condition`` is true."""
    return {name: F.when(condition, F.col(name)) for name in USER_COLUMNS}


def is_empty_user() -> Column:
    """Return whether all nine user columns are null, as they are for an unparseable message."""
    return F.expr(" AND ".join(f"{name} IS NULL" for name in USER_COLUMNS))
