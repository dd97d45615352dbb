"""Test the guarantees of plans that use sampling, approximation or machine learning."""

import bisect
import math
import uuid
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from recordflow.people.geography import find_nearest_areas
from recordflow.plans import following, health, learning, people, upkeep
from recordflow.sources.tables import read_table
from tests.support import records
from tests.support.brute_force.landing import distinct_messages
from tests.support.brute_force.people import filter_users_with_email_key
from tests.support.brute_force.people import people as people_in
from tests.support.brute_force.upkeep import parse_data_lines
from tests.support.compare import assert_same_rows
from tests.support.records import (
    decode,
    email_key,
    grouped,
    haversine_km,
    on_globe,
    user_from_row,
)
from tests.support.tables import collect_rows


def block_of(row):
    return math.floor(row.latitude / 10), math.floor(row.longitude / 10)


def assert_uniform(samples, choices):
    counts = Counter(samples)
    probability = 1 / len(choices)
    tolerance = 5 * math.sqrt(len(samples) * probability * (1 - probability)) + 5
    assert set(counts) <= set(choices)
    assert all(
        abs(counts[choice] - len(samples) * probability) <= tolerance
        for choice in choices
    )


def test_compact_landed_files(spark, tables):
    report = collect_rows(upkeep.compact_landed_files(spark, tables.folder))
    expected = [
        (
            *key,
            len({x.path for x in lines}),
            len(lines),
            sum(len(x.text.encode()) for x in lines),
        )
        for key, lines in grouped(
            parse_data_lines(tables), lambda x: (x.topic, x.time.date())
        ).items()
    ]
    assert_same_rows([row[:5] for row in report], expected)
    assert all(
        1 <= row.output_files <= math.ceil(row.line_count / 1000) for row in report
    )


def test_frequent_zips(spark, tables):
    counts = Counter(decode(message.msg_value).zip for message in tables.topic_messages)
    del counts[None]
    total = counts.total()
    rows = collect_rows(following.frequent_zips(spark, tables.folder))
    assert {z for z, count in counts.items() if count >= 0.005 * total} <= {
        r.zip for r in rows
    }
    for row in rows:
        assert row.total == total and counts[row.zip] >= 0.004 * total
        assert abs(row.estimate - counts[row.zip]) <= 0.001 * total


def test_forecast_topic_volume(spark, tables):
    rows = collect_rows(health.forecast_topic_volume(spark, tables.folder))
    actual = {row[:2]: row.expected_messages for row in rows}
    hour = timedelta(hours=1)
    counts = Counter(
        (m.topic, (m.msg_time - records.EPOCH) // hour)
        for m in distinct_messages(tables)
    )
    epoch_hours = [epoch_hour for _, epoch_hour in counts] or [0]
    first_hour = min(epoch_hours)
    span = max(epoch_hours) - min(epoch_hours) + 1
    h = np.arange(span + 24)
    features = np.column_stack(
        [h**0, h, np.sin(2 * np.pi * h / 24), np.cos(2 * np.pi * h / 24)]
    )
    expected = {}
    for topic in {topic for topic, _ in counts}:
        observed = [counts[topic, first_hour + i] for i in range(span)]
        forecast = features[span:] @ np.linalg.lstsq(features[:span], observed)[0]
        for offset, value in enumerate(
            forecast if span >= 24 else [np.mean(observed)] * 24
        ):
            expected[topic, records.EPOCH + (first_hour + span + offset) * hour] = max(
                value, 0
            )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_approx_fetch_latency(spark, tables):
    timed_attempts = {
        attempt for attempt in tables.fetch_attempts if attempt.elapsed_ms is not None
    }
    attempts_by_url = grouped(timed_attempts, lambda attempt: attempt.url)
    rows = collect_rows(health.approx_fetch_latency(spark, tables.folder))
    assert sorted(row.url for row in rows) == sorted(attempts_by_url)
    for row in rows:
        latencies = sorted(attempt.elapsed_ms for attempt in attempts_by_url[row.url])
        assert (row.attempts, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:5]):
            low = bisect.bisect_left(latencies, estimate) + 1
            high = bisect.bisect(latencies, estimate)
            tolerance = 0.005 * len(latencies) + 1
            assert (
                low <= high
                and low - tolerance <= quantile * len(latencies) <= high + tolerance
            )


def test_approx_distinct_people(spark, tables):
    timestamped_users = [
        row for row in filter_users_with_email_key(tables) if row.seen_at
    ]
    daily_users = dict(
        grouped(timestamped_users, lambda row: (row.nation, row.seen_at.date()))
    )
    rows = collect_rows(people.approx_distinct_people(spark, tables.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(users)) for key, users in daily_users.items()],
    )
    for row in rows:
        week = [
            daily_users.get((row.nation, row.seen_date - timedelta(lag)), [])
            for lag in range(7)
        ]
        assert row.people_day == pytest.approx(len(people_in(week[0])), rel=0.05, abs=2)
        assert row.people_week == pytest.approx(
            len(people_in(sum(week, []))), rel=0.05, abs=2
        )


def test_sample_users_by_nation(spark, tables):
    actual = collect_rows(people.sample_users_by_nation(spark, tables.folder))
    samples_by_nation = grouped(actual, lambda row: row.nation)
    for nation, rows in grouped(tables.flat_users, lambda row: row.nation).items():
        sampled_ids = {row.record_id for row in samples_by_nation[nation]}
        assert len(sampled_ids) == min(50, len(rows))
        expected = [
            (row.record_id, len(rows), *user_from_row(row))
            for row in rows
            if row[0] in sampled_ids
        ]
        assert_same_rows(samples_by_nation[nation], expected)
        lower_half = sorted(row.record_id for row in rows)[: len(rows) // 2]
        assert len(rows) < 200 or 8 <= len(sampled_ids.intersection(lower_half)) <= 42


def test_seen_before_filter(spark, tables):
    rows = collect_rows(people.seen_before_filter(spark, tables.folder))
    keyed_messages = [
        (*m[:3], email_key(decode(m.msg_value))) for m in distinct_messages(tables)
    ]
    assert_same_rows(
        [row[:4] for row in rows], [row for row in keyed_messages if row[3]]
    )
    known_people = people_in(tables.flat_users)
    assert all(row.maybe_known for row in rows if row.email_key in known_people)
    unknown_key_flags = {
        row.email_key: row.maybe_known
        for row in rows
        if row.email_key not in known_people
    }
    assert sum(unknown_key_flags.values()) <= 0.01 * len(unknown_key_flags) + 5


def test_nearest_postal_area(spark, tables):
    actual = sorted(collect_rows(people.nearest_postal_area(spark, tables.folder)))
    latitude_bands = grouped(
        filter(on_globe, tables.postal_areas), lambda area: int(area.latitude + 90)
    )
    for row, user in zip(
        actual, sorted(filter(on_globe, tables.flat_users)), strict=True
    ):
        candidates = [
            a
            for offset in (-1, 0, 1)
            for a in latitude_bands[int(user.latitude + 90) + offset]
        ]
        distances = {
            a: haversine_km(user.latitude, user.longitude, *a[4:]) for a in candidates
        }
        max_distance_km = min([25, *(km + 1e-6 for km in distances.values())])
        area = min(
            (area for area in distances if distances[area] <= max_distance_km),
            default=None,
        )
        expected = (
            (area.area_id, distances[area], area.country == user.nation)
            if area
            else (None,) * 3
        )
        assert row == pytest.approx((user.record_id, *expected), abs=1e-8)


def test_nearest_areas_are_unchanged_for_dense_grid_cells(spark, tables):
    inputs = [
        read_table(spark, tables.folder, name)
        for name in ("flat_users", "postal_areas")
    ]
    assert_same_rows(
        find_nearest_areas(*inputs, max_list_length=1),
        collect_rows(find_nearest_areas(*inputs)),
    )


def test_geo_segments(spark, tables):
    rows = sorted(collect_rows(learning.geo_segments(spark, tables.folder)))
    users = sorted(filter(on_globe, tables.flat_users))
    centroids = {row[1:4] for row in rows}
    assert len({centroid[0] for centroid in centroids} & set(range(12))) == len(
        centroids
    )
    block_counts = Counter(map(block_of, users))
    top_blocks = sorted(block_counts, key=lambda block: (-block_counts[block], block))[
        :12
    ]
    baseline_sse = 0
    for row, user in zip(rows, users, strict=True):
        coords = user.latitude, user.longitude
        min_distance_km = min(
            haversine_km(*coords, *centroid[1:]) for centroid in centroids
        )
        assert row.record_id == user.record_id
        assert row.distance_km == pytest.approx(
            haversine_km(*coords, *row[2:4]), abs=1e-6
        )
        assert row.distance_km == pytest.approx(min_distance_km, abs=1e-6)
        baseline_sse += (
            min(haversine_km(*coords, y * 10 + 5, x * 10 + 5) for y, x in top_blocks)
            ** 2
        )
    assert sum(row.distance_km**2 for row in rows) <= baseline_sse


def test_learn_synthetic_detector(spark, tables):
    rows = collect_rows(learning.learn_synthetic_detector(spark, tables.folder))
    labels = {
        row.raw_id: row.login["uuid"].startswith("offline-")
        for row in tables.raw_users
        if row.login
        and row.login["uuid"] is not None
        and not records.missing_paths(row._asdict())
    }
    assert_same_rows(
        [row[:2] for row in rows], [i for i in labels.items() if i[0] % 5 == 0]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    if sum(label for raw_id, label in labels.items() if raw_id % 5) >= 50:
        true_positives = sum(row.predicted and row.is_synthetic for row in rows)
        assert (
            2 * true_positives / sum(row.predicted + row.is_synthetic for row in rows)
            >= 0.9
        )


def test_learn_missing_nation(spark, tables):
    rows = sorted(collect_rows(learning.learn_missing_nation(spark, tables.folder)))
    splits = grouped(
        filter(on_globe, tables.flat_users),
        lambda r: r.nation is not None and r.record_id % 5 != 0,
    )
    train_rows = splits[True]
    test_rows = sorted(splits[False])
    assert [row[:2] for row in rows] == [
        (row.record_id, row.nation) for row in test_rows
    ]
    assert {row.predicted_nation for row in rows} <= {row.nation for row in train_rows}
    top_nation_by_block = {
        block: Counter(sorted(row.nation for row in block_rows)).most_common(1)[0][0]
        for block, block_rows in grouped(train_rows, block_of).items()
    }
    labeled_rows = [row for row in test_rows if row.nation is not None]
    baseline_correct = sum(
        top_nation_by_block.get(block_of(row)) == row.nation for row in labeled_rows
    )
    model_correct = sum(row.nation == row.predicted_nation for row in rows)
    assert len(labeled_rows) < 100 or model_correct >= baseline_correct - 0.05 * len(
        labeled_rows
    )


def test_learn_person_matches(spark, tables):
    rows = collect_rows(learning.learn_person_matches(spark, tables.folder))
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in tables.flat_users])
    for person_id, person_rows in grouped(rows, lambda row: row.person_id).items():
        assert person_id == min(row.record_id for row in person_rows)
        assert {row.person_records for row in person_rows} == {len(person_rows)}
    assert all(row.match_score is None or 0 <= row.match_score <= 1 for row in rows)
