"""Window calculations over groups that may be far too large for one task.

A plain window sends each group to a single task. ``scan`` splits hot groups into consecutive
blocks, runs the window within each block, and then adjusts every row by its block's carry value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from recordflow.functions.common import all_of, nested_literal
from recordflow.operators import skew
from recordflow.schemas import LONG, concat_schemas, select_fields, struct_of
from recordflow.workspace import materialize

_SAMPLED_ROWS_PER_BLOCK = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed in blocks.

    ``over`` runs on the rows of a block, and again on the summaries of a group's blocks.
    ``summarise`` aggregates a block, given the value and the sort key. ``combine`` merges the
    result within a block with the result across blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_measure(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's ``value``. Wrap nullable values in a struct."""
    return WindowMeasure(
        value, lambda col, window: F.lag(col).over(window), F.max_by, F.coalesce
    )


def following(value: Column) -> WindowMeasure:
    """Return a measure for the next row's ``value``. Wrap nullable values in a struct."""
    return WindowMeasure(
        value, lambda col, window: F.lead(col).over(window), F.min_by, F.coalesce
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null ``value`` over preceding rows."""
    return WindowMeasure(
        value,
        over=lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        summarise=lambda col, _: F.max(col),
        combine=F.greatest,
    )


def preceding_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        over=lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarise=lambda col, _: F.sum(col),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded_frame)),
        summarise=lambda col, _: F.sum(col),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` ascending.

    Keys may be null. The order columns must be non-null integers or strings; rows that tie on all
    of them stay in one block, so the last column should be nearly unique.
    """
    sample = (
        [] if skew.is_broadcastable(df) else skew.sample_hot_key_rows(df, keys, order)
    )
    if not sample:
        return _apply_window_measures(df, keys, order, measures)

    # Only the hot-key path reads the full input twice. Materialize it so both reads agree.
    df = materialize(df, "scan")
    bounds = sample[::_SAMPLED_ROWS_PER_BLOCK]
    is_hot = skew.key_hash_in(
        select_fields(df.schema, *keys), {bound[0] for bound in bounds}
    )
    blocks = df.withColumn(
        "_block", F.when(is_hot, _find_block_index(df, keys, order, bounds))
    )
    block_keys = [*keys, "_block"]
    local_df = _apply_window_measures(blocks, block_keys, order, measures)
    carry_window = Window.partitionBy(*keys).orderBy("_block")
    carry_df = (
        blocks.where(is_hot)
        .groupBy(*block_keys)
        .agg(
            *(
                m.summarise(m.value, F.struct(*order)).alias(name)
                for name, m in measures.items()
            )
        )
        .select(
            *(F.col(name).alias(f"_carried_{name}") for name in block_keys),
            *(
                m.over(F.col(n), carry_window).alias(f"_carried_{n}")
                for n, m in measures.items()
            ),
        )
    )
    same_block = all_of(
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in block_keys
    )
    combined = {
        name: m.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, m in measures.items()
    }
    # Safe to broadcast: there is one carry row per block, and blocks come from a bounded sample.
    adjusted_df = local_df.join(F.broadcast(carry_df), same_block, "left").withColumns(
        combined
    )
    return adjusted_df.drop("_block", *carry_df.columns)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Left-join each row to the latest ``right`` row at or before it that has the same keys.

    ``order_col`` is an integer column in both inputs. ``right`` must have at most one row per key
    and ``order_col`` value.
    """
    value_cols = [name for name in right.columns if name not in (*keys, order_col)]
    updates = right.select(
        *keys,
        order_col,
        F.struct(order_col, *value_cols).alias("_step"),
        F.lit(-1).alias("_tie"),
    )
    probes = left.withColumn("_tie", F.shiftrightunsigned(F.hash(*left.columns), 1))
    timeline = probes.unionByName(updates, allowMissingColumns=True)
    return (
        scan(timeline, keys, [order_col, "_tie"], _latest=preceding_max(F.col("_step")))
        .where(F.col("_step").isNull())
        .select(
            *left.columns, *(F.col("_latest")[name].alias(name) for name in value_cols)
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank: str
) -> DataFrame:
    """Return each group's first ``n`` rows by ascending ``order``, with a 1-based ``rank``."""
    # Up to this threshold, Spark applies the group limit map-side, before the shuffle.
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= limit_threshold:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n)
    return (
        scan(df, keys, order, **{rank: preceding_sum(F.lit(1))})
        .where(F.col(rank) < n)
        .withColumn(rank, (F.col(rank) + 1).cast("int"))
    )


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # Lead with a hash: Spark sorts fastest on an 8-byte prefix, which many topics and paths share.
    hashed = df.withColumn("_hash", skew.key_hash(keys))
    window = Window.partitionBy("_hash", *keys).orderBy(*order)
    results = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    return hashed.withColumns(results).drop("_hash")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _find_block_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bounds: list[Row]
) -> Column:
    """Count the sorted block boundaries at or before each row, using binary search."""
    schema = concat_schemas(struct_of(_key=LONG), select_fields(df.schema, *order))
    bounds_array = nested_literal(
        [dict(zip(schema.names, bound)) for bound in bounds], ArrayType(schema)
    )
    sort_key = F.struct(skew.key_hash(keys).alias("_key"), *order)
    strides = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        probe = index + stride
        return F.when(
            F.try_element_at(bounds_array, probe) <= sort_key, probe
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
