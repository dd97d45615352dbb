"""Interval operators that use sorting and counting to avoid pairwise joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.common import shift_right
from recordflow.operators.lookup import lookup
from recordflow.operators.ordered import group_sum, scan, preceding_sum


def flatten_ranges_by_min(
    ranges: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Flatten overlapping ranges ``[begin, end)`` into a step function ``(*keys, at, value)``.

    From each step to the next, ``value`` is the minimum over the covering ranges, or null if there
    are none. Ranges are decomposed into aligned power-of-two blocks (dyadic intervals), so the cost
    per range is logarithmic in its length, regardless of how many ranges it overlaps.
    """
    begin = F.col("begin")
    end = F.col("end")
    level = F.col("level")
    ranges = ranges.where(begin < end)
    max_length = ranges.agg(F.max(end.cast("decimal(20,0)") - begin)).first()[0] or 1
    levels = F.explode(F.lit(list(range(int(max_length).bit_length())))).alias("level")

    is_unaligned = (
        F.call_function("shiftleft", shift_right(begin, level), level) != begin
    )
    start_block = shift_right(begin, level) + is_unaligned.cast("int")
    end_block_exclusive = shift_right(end, level)
    blocks = (
        ranges.select("*", levels)
        .where(start_block < end_block_exclusive)
        .withColumn("block", F.explode(F.array(start_block, end_block_exclusive - 1)))
        .groupBy(*keys, "level", "block")
        .agg(F.min(value).alias(value))
    )
    probes = (
        ranges.select(*keys, F.explode(F.array(begin, end)).alias("at"))
        .distinct()
        .select("*", levels)
        .withColumn("block", shift_right(F.col("at"), level))
    )
    covering_blocks = lookup(probes, blocks, [*keys, "level", "block"])
    return covering_blocks.groupBy(*keys, "at").agg(F.min(value).alias(value))


def count_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``overlaps``, the number of intervals in the group that begin strictly before the row
    ends and end strictly after it begins. An interval of positive length counts itself.

    Rows must be distinct and have integer ``begin`` and ``end`` columns of magnitude below 2**62.
    The same rule applies to zero-length intervals and reversed intervals (``end < begin``).
    """
    is_reversed = F.col("end") < F.col("begin")
    terms = _forward_terms(intervals.where(~is_reversed), keys)
    reversed_intervals = intervals.where(is_reversed)
    if not reversed_intervals.isEmpty():
        terms = terms.unionByName(reversed_intervals.withColumn("term", F.lit(0)))
        terms = terms.unionByName(_reversed_terms(intervals, keys))
    return terms.groupBy(*intervals.columns).agg(F.sum("term").alias("overlaps"))


def _forward_terms(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sweep-line terms: intervals opened before ``end`` minus those closed by ``begin``."""

    def event_sql(
        endpoint: str,
        priority: int,
        opens=0,
        closes=0,
        adds_opened=0,
        subtracts_closed=0,
    ) -> str:
        return (
            f"named_struct('at', `{endpoint}`, 'turn', {priority}, 'opens', {opens}, 'closes', {closes}, "
            f"'adds_opened', {adds_opened}, 'takes_closed', {subtracts_closed})"
        )

    # Priority breaks ties between simultaneous events so that adjacent intervals do not overlap.
    span_events = [
        event_sql("end", 0, closes=1, adds_opened=1),
        event_sql("begin", 3, opens=1, subtracts_closed=1),
    ]
    point_events = [
        event_sql("end", 1, adds_opened=1, subtracts_closed=1),
        event_sql("end", 2, opens=1, closes=1),
    ]
    events = F.expr(
        f"if(`begin` < `end`, array({', '.join(span_events)}), array({', '.join(point_events)}))"
    )
    running_counts = scan(
        intervals.select(
            "*", F.hash(*intervals.columns).alias("tie"), F.inline(events)
        ),
        keys,
        ["at", "turn", "tie"],
        opened=preceding_sum(F.col("opens")),
        closed=preceding_sum(F.col("closes")),
    )
    term = F.col("adds_opened") * F.col("opened") - F.col("takes_closed") * F.col(
        "closed"
    )
    return running_counts.select(*intervals.columns, term.alias("term"))


def _reversed_terms(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count reversed intervals strictly contained in forward ones, for both members of each pair.

    One lower bound is less than another exactly when it has a 0 at their highest differing bit.
    Each such pair therefore falls in exactly one ``cell``, keyed by their common bit prefix, where
    only the upper bounds need to be compared.
    """
    is_inner = F.col("end") < F.col("begin")
    prefix_bits = shift_right(F.least("begin", "end") + (1 << 62), F.col("level"))
    with_cells = (
        intervals.where(F.col("begin") != F.col("end"))
        .withColumn("level", F.explode(F.lit(list(range(63)))))
        .withColumn("inner", is_inner.cast("int"))
        .where(prefix_bits.bitwiseAND(1) == F.col("inner"))
        .withColumn(
            "cell", F.struct(*keys, "level", F.shiftright(prefix_bits, 1).alias("bits"))
        )
        .withColumns(
            {"upper": F.greatest("begin", "end"), "tie": F.hash(*intervals.columns)}
        )
    )
    inner_cells = with_cells.where(is_inner).select("cell").distinct()
    outer_flag: Column = 1 - F.col("inner")
    running_counts = scan(
        lookup(with_cells, inner_cells, ["cell"], "left_semi"),
        ["cell"],
        ["upper", "inner", "tie"],
        inner_before=preceding_sum(F.col("inner")),
        outer_before=preceding_sum(outer_flag),
        outer_total=group_sum(outer_flag),
    )
    outer_after = F.col("outer_total") - F.col("outer_before")
    term = F.when(is_inner, outer_after).otherwise(F.col("inner_before"))
    return running_counts.select(*intervals.columns, term.alias("term"))
