"""Test that generic operators are exact above and below the size threshold and split hot keys."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators import ordered, spelling
from recordflow.operators.bloom import BloomFilter
from recordflow.operators.components import connected_components
from recordflow.operators.intervals import count_overlaps, flatten_ranges_by_min
from recordflow.operators.lookup import lookup
from recordflow.operators.spelling import find_fuzzy_matches
from tests.support.brute_force.people import components, edit_distance
from tests.support.compare import assert_same_rows
from tests.support.fixtures import settings
from tests.support.records import grouped
from tests.support.tables import create_df, collect_rows

AQE_DISABLED_CONFIG = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def mostly_one_key(spark):
    return spark.range(40_000).withColumn("key", F.expr("if(id % 10 < 8, 0, id)"))


def largest_task_share(df, column):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(sizes) / sum(sizes)


def test_scan_matches_sequential_scan_of_sorted_groups(spark, either_size, rng):
    keys = ["hot"] * 6 + [None] * 3 + list("abc")
    rows = [
        (
            rng.choice(keys),
            rng.choice(["", "é", "😀", "￮"]),
            i,
            rng.choice([None, *range(-5, 5)]),
        )
        for i in range(900)
    ]
    expected = []
    for group in grouped(
        sorted(rows, key=lambda row: row[1:3]), lambda row: row[0]
    ).values():
        ids = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group):
            preceding = [other[3] for other in group[:i] if other[3] is not None]
            total = sum(other[3] or 0 for other in group)
            measures = (
                ids[i],
                ids[i + 2],
                max(preceding, default=None),
                sum(preceding),
                total,
            )
            expected.append((*row, *measures))
    value = F.col("value")
    actual_df = ordered.scan(
        create_df(spark, rows, "key string, text string, id int, value int"),
        ["key"],
        ["text", "id"],
        before=ordered.lag_measure(F.col("id")),
        after=ordered.following(F.col("id")),
        highest=ordered.preceding_max(value),
        running=ordered.preceding_sum(value),
        total=ordered.group_sum(value),
    )
    assert_same_rows(actual_df, expected)


def test_scan_distributes_hot_key_across_partitions(spark, as_if_large, mostly_one_key):
    with settings(spark, AQE_DISABLED_CONFIG):
        ranked_df = ordered.scan(
            mostly_one_key, ["key"], ["id"], rank=ordered.preceding_sum(F.lit(1))
        )
        assert largest_task_share(ranked_df, F.nullif("rank", F.lit(-1))) < 0.3


def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, mostly_one_key
):
    lookup_df = spark.range(40_000).select(
        F.col("id").alias("key"), F.lit(1).alias("value")
    )
    with settings(spark, AQE_DISABLED_CONFIG):
        assert (
            largest_task_share(lookup(mostly_one_key, lookup_df, ["key"]), "value")
            < 0.3
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, rng, how):
    keys = [1] * 20 + [2] * 5 + [None] * 5 + list(range(3, 9))
    df = create_df(
        spark, [(rng.choice(keys), i // 2) for i in range(600)], "key int, id int"
    )
    lookup_df = create_df(
        spark, [(1, "a"), (1, "b"), (4, "c"), (None, "d")], "key long, value string"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_as_of_join_returns_latest_value_at_or_before_timestamp(spark, either_size):
    changes = [("k", 10, "a"), ("k", 20, None), ("k", 30, "c")]
    changes_df = create_df(spark, changes, "k string, at int, v string")
    probes = [("k", ts) for ts in range(40)] * 3 + [("other", 35)]
    expected = [
        (k, ts, [None, "a", None, "c"][ts // 10] if k == "k" else None)
        for k, ts in probes
    ]
    actual_df = ordered.as_of_join(
        create_df(spark, probes, "k string, at int"), changes_df, ["k"], "at"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_with_small_and_large_n(spark, as_if_large, count):
    df = spark.range(4000).withColumn("key", F.col("id") % 2)
    expected = [(i, i % 2, i // 2 + 1) for i in range(2 * count)]
    assert_same_rows(
        ordered.top_n_per_group(df, ["key"], ["id"], count, "rank"), expected
    )


def test_flatten_ranges_by_min_handles_nested_ranges_and_extreme_bounds(
    spark, either_size, rng
):
    starts = [rng.randrange(-200, 200) for _ in range(80)]
    ranges = [
        ("k", start, start + rng.choice([-1, 0, 1, 2, 9, 33]), rng.randrange(50))
        for start in starts
    ]
    ranges += [("k", 150, 2**63 - 1, 40), ("k", -(2**63), -190, 45)]
    expected = [
        (
            "k",
            point,
            min(
                (value for _, low, high, value in ranges if low <= point < high),
                default=None,
            ),
        )
        for point in {
            point
            for _, begin, end, _ in ranges
            if begin < end
            for point in (begin, end)
        }
    ]
    ranges_df = create_df(spark, ranges, "key string, begin long, end long, value int")
    assert_same_rows(flatten_ranges_by_min(ranges_df, ["key"], "value"), expected)


def test_count_overlaps_handles_adjacent_empty_and_reversed_intervals(
    spark, either_size, rng
):
    rows = [(i % 2, i, rng.randrange(-6, 7), rng.randrange(-6, 7)) for i in range(240)]
    expected = [
        (
            *row,
            sum(
                k == row[0] and begin < row[3] and row[2] < end
                for k, _, begin, end in rows
            ),
        )
        for row in rows
    ]
    intervals_df = create_df(spark, rows, "key int, id int, begin long, end long")
    assert_same_rows(count_overlaps(intervals_df, ["key"]), expected)


def test_connected_components_handles_chain_star_and_random_graphs(
    spark, either_size, rng
):
    edges = [(i, i + 1) for i in range(1500)] + [(-1, i) for i in range(2000, 3000)]
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(250)
    ]
    edges.append((-5, -5))
    edges_df = create_df(spark, edges, "a long, b long").repartition(16, "b")
    labels = collect_rows(connected_components(edges_df))
    adjacency = grouped(edges + [edge[::-1] for edge in edges], lambda edge: edge[0])
    expected = components(
        list(adjacency), lambda node: [edge[1] for edge in adjacency[node]]
    )
    actual_components = grouped(labels, lambda row: row.component).values()
    members = [[row.node for row in rows] for rows in actual_components]
    assert sorted(map(sorted, members)) == sorted(map(sorted, expected))


def test_fuzzy_matching_handles_dense_and_sparse_groups(spark, either_size, rng):
    def generate_words(count):
        return {"".join(rng.choices("a😀", k=rng.randrange(12))) for _ in range(count)}

    groups = {size: generate_words(size) for size in (1, 2, 5, 12, 30, 150)}
    groups[150] |= {"x" * 300 + suffix for suffix in ("", "a", "ab", "ba", "abc")}
    expected = [
        (group, left, right, distance)
        for group, texts in groups.items()
        for left, right in itertools.combinations(sorted(texts), 2)
        if abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    ]
    words_df = create_df(
        spark, [(g, text) for g in groups for text in groups[g]], "key int, word string"
    )
    matches_df = find_fuzzy_matches(words_df, ["key"], "word")
    assert_same_rows(
        matches_df.select("a.key", "a.word", "b.word", "distance"), expected
    )


def test_fuzzy_matching_finds_two_edits_at_any_position(spark):
    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            head + suffix
            for head, tail in splits
            for suffix in (tail[1:], "#" + tail[1:], "#" + tail)
        }

    pairs = [
        (word, edited_twice)
        for word in ("abc", "abcd", "abcde", "abcdefghi", "abcdefghijk")
        for edited_once in generate_single_edits(word)
        for edited_twice in generate_single_edits(edited_once) - {word}
    ]
    rows = [(i, text) for i, pair in enumerate(pairs) for text in pair]
    matches_df = find_fuzzy_matches(
        create_df(spark, rows, "key int, word string"), ["key"], "word"
    )
    expected = [(i, edit_distance(*pair)) for i, pair in enumerate(pairs)]
    assert_same_rows(matches_df.select("a.key", "distance"), expected)


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    keys_df = spark.range(100_000).withColumn("key", F.concat(F.lit("user"), "id"))
    BloomFilter.build(keys_df.where("id < 50000"), "key", str(tmp_path / "filter"))
    marked_df = BloomFilter.load(spark, str(tmp_path / "filter")).mark(
        keys_df, "key", "seen"
    )
    positive_counts = dict(
        marked_df.where("seen").groupBy(F.expr("id < 50000")).count().collect()
    )
    assert positive_counts[True] == 50_000 and positive_counts[False] < 250


def test_fuzzy_matching_salts_join_when_names_share_length_and_prefix(
    spark, as_if_large, monkeypatch
):
    names_df = spark.range(50_000).selectExpr(
        "1 AS home", "'Mx. A' || left(md5(string(id)), 10) name"
    )
    joins = []

    def lookup_spy(df, lookup_df, keys, how):
        joined_df = lookup(df, lookup_df, keys, how)
        if df.columns == ["signature", "b"]:
            max_key_count = (
                df.groupBy("signature").count().agg(F.max("count")).first()[0]
            )
            joins.append(
                (
                    max_key_count,
                    "_salt" in joined_df._jdf.queryExecution().analyzed().toString(),
                )
            )
        return joined_df

    monkeypatch.setattr(spelling, "lookup", lookup_spy)
    find_fuzzy_matches(names_df, ["home"], "name")
    assert joins == [(50_000, True)]


@pytest.mark.parametrize(
    "limit, join", [("64k", "SortMergeJoin"), ("10m", "BroadcastHashJoin")]
)
def test_fuzzy_matching_does_not_broadcast_probes_or_pairs(
    spark, written_joins, tmp_path, limit, join
):
    names_df = spark.range(3000).selectExpr(
        "id DIV 2 home", "md5(string(id DIV 2)) || id % 2 name"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        find_fuzzy_matches(names_df, ["home"], "name").write.parquet(
            str(tmp_path / "pairs")
        )
    assert not [line for line in written_joins if "BuildLeft" in line]
    assert [line.split()[0] for line in written_joins if "levenshtein(a" in line][
        0
    ] == join
    matches_df = spark.read.parquet(str(tmp_path / "pairs")).select(
        "a.home", "distance"
    )
    assert_same_rows(matches_df, [(home, 1) for home in range(1500)])
