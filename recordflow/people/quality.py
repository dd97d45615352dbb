"""Data quality checks for invalid records that the permissive producer and decoder accept."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.common import true_condition_names
from recordflow.functions.geo import has_valid_coordinates
from recordflow.functions.users import NULL_TEXT, is_empty_user
from recordflow.schemas import DOUBLE, TEXT, USER_SCHEMA, struct_of
from recordflow.sinks.files import write_table
from recordflow.workspace import create_local_df

_NULL_LITERAL_PATTERN = rf"(?<![^ ,.]){NULL_TEXT}(?![^ ,.])"


def faults() -> Column:
    """Return a flattened user's failed checks as comma-separated names; empty if it is valid."""
    failure_conditions = {
        "printed_null": F.col("name").rlike(_NULL_LITERAL_PATTERN)
        | F.col("address").rlike(_NULL_LITERAL_PATTERN),
        "bad_zip": ~F.col("zip").rlike(r"\A\d{1,39}\z").eqNullSafe(True),
        "bad_coordinates": ~has_valid_coordinates(),
        "bad_email": ~F.col("email").rlike(r"\A[^@\s]++@[^@\s]++\z"),
    }
    return F.when(is_empty_user(), "empty_record").otherwise(
        true_condition_names(failure_conditions)
    )


def validate_and_quarantine(
    users: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to one new table, and invalid ones with their ``faults`` to another."""
    checked = users.withColumn("faults", faults())
    is_valid = F.col("faults") == ""
    return (
        write_table(checked.where(is_valid).drop("faults"), clean_path),
        write_table(checked.where(~is_valid), quarantine_path),
    )


def profile_columns(users: DataFrame) -> DataFrame:
    """Profile each user column: null, distinct and unusable counts, max length and value range.

    All nine columns are profiled in a single scan and a single large shuffle.
    """

    def build_unpivot_struct(name: str) -> Column:
        is_numeric = USER_SCHEMA[name].dataType == DOUBLE
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.lit(None).cast(TEXT) if is_numeric else F.col(name)).alias("text"),
            (F.col(name) if is_numeric else F.lit(None).cast(DOUBLE)).alias("number"),
        )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    text, number = F.col("text"), F.col("number")
    is_null = text.isNull() & number.isNull()
    is_finite = F.abs(number) < math.inf
    value_counts = (
        users.select(F.inline(F.array(*map(build_unpivot_struct, USER_SCHEMA.names))))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Placeholder rows keep every column in the profile even when the table is empty.
    names = [(name,) for name in USER_SCHEMA.names]
    placeholders = create_local_df(
        users.sparkSession, names, struct_of(column_name=TEXT)
    )
    return (
        value_counts.unionByName(
            placeholders.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("records"),
            count_records_where(is_null).alias("nulls"),
            F.count_if(~is_null).alias("distinct_values"),
            count_records_where((text == "") | ~is_finite).alias("unusable"),
            F.max(F.length(text)).alias("max_length"),
            F.min(F.when(is_finite, number)).alias("min_value"),
            F.max(F.when(is_finite, number)).alias("max_value"),
        )
    )
