"""Tests for held-out model accuracy on synthetic user data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from recordflow.learning import matching
from recordflow.learning.detector import SyntheticDetector
from recordflow.learning.matching import link_records
from recordflow.learning.nations import NationModel
from recordflow.learning.segments import fit_centres
from tests.support.compare import assert_same_rows
from tests.support.records import haversine_km
from tests.support.tables import create_df, collect_rows


@pytest.fixture
def rng():
    return random.Random(11)


def word(rng):
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
    ).title()


def generate_labelled_records(rng, num_people):
    """Generate records with address changes, email changes, typos and ground-truth person IDs."""
    given_names, family_names = (
        [word(rng) for _ in range(count)] for count in (60, 200)
    )
    rows = []
    household_address = None
    family_name = None
    for person_id in range(num_people):
        if person_id % 4 != 1:
            household_address = f"{rng.randrange(1, 99)}, {word(rng)} Road"
            family_name = rng.choice(family_names)
        given_name = rng.choice(given_names)
        address = household_address
        email = f"{word(rng)}@example.org"
        for _ in range(200 if person_id == 0 else rng.choice([1, 2, 3, 6])):
            random_draw = rng.random()
            if random_draw < 0.1:
                address = f"{rng.randrange(1, 99)}, {word(rng)} Lane"
            elif random_draw < 0.2:
                email = f"{word(rng)}@example.net"
            name = f"Mx. {given_name} {family_name}"
            name = rng.choice(
                [name] * 12 + [name[:-1], name.upper(), name.replace("e", "é")]
            )
            observed_email = rng.choice([email] * 18 + [None, "nobody@example.org"])
            record = {
                "name": name,
                "address": address,
                "city": "Alby",
                "email": observed_email,
            }
            rows.append({"record_id": len(rows), "person": person_id, **record})
    return rows


def count_matching_pairs(labels):
    return sum(math.comb(count, 2) for count in Counter(labels).values())


def test_linkage_meets_pairwise_precision_and_recall_thresholds(spark, rng):
    rows = generate_labelled_records(rng, 900)
    linkage = link_records(create_df(spark, rows, "flat_users"))
    predicted_ids = [row.person_id for row in sorted(collect_rows(linkage.persons))]
    true_ids = [row["person"] for row in rows]
    assert len(set(predicted_ids[:200])) == 1
    true_positives = count_matching_pairs(zip(predicted_ids[200:], true_ids[200:]))
    assert true_positives / count_matching_pairs(predicted_ids[200:]) > 0.98
    assert true_positives / count_matching_pairs(true_ids[200:]) > 0.95


def test_linkage_matches_exhaustive_scoring_within_blocks(spark, rng, monkeypatch):
    rows = generate_labelled_records(rng, 700)
    for row in rng.sample(rows, len(rows) // 3):
        row["email"] = "nobody@example.org"
    for row in rng.sample(rows, len(rows) // 3):
        field = rng.choice(["name", "address"])
        typo_index = rng.randrange(4, len(row[field]))
        row[field] = row[field][:typo_index] + "q" + row[field][typo_index + 1 :]
    users_df = create_df(spark, rows, "flat_users")
    linkage = link_records(users_df)

    def generate_all_block_pairs(profiles_df, *_):
        blocking_key = F.explode(
            F.array("email", "home", F.concat("given", F.lit("/"), "family"))
        )
        left_df, right_df = (
            profiles_df.select("node", blocking_key).toDF(side, "block")
            for side in "ab"
        )
        return (
            left_df.join(right_df, "block").where("a < b").select("a", "b").distinct()
        )

    monkeypatch.setattr(matching, "_promising_pairs", generate_all_block_pairs)
    exhaustive = link_records(users_df)
    accepted_df, expected_df = (
        result.pairs.where("score >= 0.9") for result in (linkage, exhaustive)
    )
    assert_same_rows(accepted_df.drop("score"), collect_rows(expected_df.drop("score")))
    persons_df, expected_df = (
        result.persons.drop("match_score") for result in (linkage, exhaustive)
    )
    assert_same_rows(persons_df, collect_rows(expected_df))
    assert linkage.pairs.count() < 3 * len(rows) < exhaustive.pairs.count() / 10


def test_reloaded_detector_handles_high_cardinality_surnames(spark, tmp_path):
    rows = [{"record_id": n, "name": f"Mx. A Name{n}"} for n in range(16_000)]
    users_df = create_df(spark, rows, "flat_users").withColumn(
        "is_synthetic", F.col("record_id") < 8000
    )
    SyntheticDetector.fit(users_df).save(spark, str(tmp_path / "model"))
    scored_df = SyntheticDetector.load(spark, str(tmp_path / "model")).score(users_df)
    # About four surnames per class have a hash collision with the other class and score 0.5.
    assert scored_df.where("is_synthetic AND score > 0.4").count() == 8000
    assert scored_df.where("NOT is_synthetic AND score > 0.1").count() < 12


def test_nation_model_separates_nations_within_one_coarse_cell(spark, rng, tmp_path):
    def generate_user(record_id):
        latitude = rng.uniform(40, 50)
        longitude = rng.uniform(0, 10)
        nation = "Upper" if latitude - 40 > longitude else "Lower"
        return {
            "record_id": record_id,
            "latitude": latitude,
            "longitude": longitude,
            "nation": nation,
        }

    train_df, test_df = (
        create_df(spark, map(generate_user, range(n)), "flat_users")
        for n in (9000, 500)
    )
    model = NationModel.fit(train_df, str(tmp_path / "model"))
    assert model.predict(test_df).where("nation = predicted_nation").count() > 465

    users = [(None, 49.0, 1.0), ("Own", 49.0, 1.0), (None, math.nan, 1.0)]
    imputed_df = model.fill(
        create_df(spark, users, "nation string, latitude double, longitude double")
    )
    expected = [("Upper", True), ("Own", False), (None, False)]
    assert_same_rows(imputed_df.select("nation", "nation_predicted"), expected)


def test_fit_centres_finds_clusters_at_antimeridian_and_pole(spark, rng):
    def sample_point_near(latitude, longitude):
        longitude = (longitude + rng.uniform(-1, 1) + 180) % 360 - 180
        return {"latitude": latitude + rng.uniform(-0.5, 0.5), "longitude": longitude}

    rows = [
        sample_point_near(*true_centre) for true_centre in [(12, 180), (-33, 21)] * 100
    ]
    rows += [sample_point_near(89, rng.uniform(-180, 180)) for _ in range(100)]
    centres = fit_centres(create_df(spark, rows, "flat_users"), count=3)
    for centre, true_centre in zip(
        centres, [(-33, 21), (12, 180), (90, 0)], strict=True
    ):
        assert haversine_km(*centre, *true_centre) < 30


def test_linkage_does_not_broadcast_group_members_or_pairs(spark, rng, written_joins):
    rows = generate_labelled_records(rng, 200)
    assert link_records(create_df(spark, rows, "flat_users")).persons.count() == len(
        rows
    )
    assert written_joins and not [line for line in written_joins if "BuildLeft" in line]
