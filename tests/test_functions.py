import hmac
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from recordflow.functions.geo import distance_km, unit_vector
from recordflow.functions.pseudonyms import (
    digest_as_decimal,
    hmac_sha256,
    postcode_pseudonym,
)
from recordflow.functions.times import utc_date
from recordflow.functions.users import (
    display_name,
    email_key,
    lenient_double,
    street_address,
)
from tests.support import records
from tests.support.compare import comparable
from tests.support.tables import create_df, collect_rows

batch_test_settings = settings(max_examples=8, deadline=None, database=None)


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row[0]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def test_names_and_addresses_render_null_parts_as_none(spark):
    names = apply_column_function(
        spark, lambda part: display_name(part, part, F.lit("Lee")), [" A", "", None]
    )
    assert names == [" A.  A Lee", ".  Lee", "None. None Lee"]
    assert apply_column_function(
        spark, lambda x: street_address(x, x), ["07", None]
    ) == ["07, 07", "None, None"]


def test_known_postcode_pseudonyms(spark):
    assert apply_column_function(
        spark, postcode_pseudonym, ["01234", "1234", "", None]
    ) == [
        "86403811898707065432486842684363007864",
        "172615877915217560892406575915100721237",
        "281949768489412648962353822266799178366",
        "142059132063289656026104991475001407316",
    ]


def test_digest_as_decimal_handles_boundary_values(spark):
    numbers = [0, 7, 10, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**127, 2**128 - 1]
    digests = [f"{number:032x}" for number in numbers]
    assert apply_column_function(spark, digest_as_decimal, digests) == list(
        map(str, numbers)
    )


@batch_test_settings
@given(st.lists(st.text(), min_size=40))
def test_pseudonyms_match_hashlib(spark, postcodes):
    assert apply_column_function(spark, postcode_pseudonym, postcodes) == list(
        map(records.pseudonym, postcodes)
    )


def test_lenient_double_handles_edge_case_formats(spark):
    cases = {
        **{
            "8.": 8.0,
            ".75": 0.75,
            "\v+1_0.5e-0_1\n": 1.05,
            "1e999": math.inf,
            "-nan": math.nan,
        },
        **{"-iNfInItY": -math.inf, "9" * 5000: math.inf, "0." + "0_" * 5000 + "1": 0.0},
        **dict.fromkeys(
            ["4.5d", "1f", "0x1p4", "12,75", "", ".", "1_", "_1", "1._5", "- 1", "١٢"]
        ),
    }
    actual = apply_column_function(spark, lenient_double, cases)
    assert comparable(actual) == comparable(list(cases.values()))


@batch_test_settings
@given(st.lists(st.text("0123456789_.eE+- nafi", max_size=6), min_size=200))
def test_lenient_double_matches_python_float(spark, texts):
    actual = apply_column_function(spark, lenient_double, texts)
    assert comparable(actual) == comparable(list(map(records.to_float, texts)))


def test_email_key_lowercases_and_trims_spaces_but_not_tabs(spark):
    assert apply_column_function(spark, email_key, [" A@B ", "\ta", " ", "", None]) == [
        "a@b",
        "\ta",
        *[None] * 3,
    ]


# These are dummy secrets used only for testing.
@pytest.mark.parametrize("secret", ["k", "clé" * 16, "long" * 40])
def test_hmac_sha256_matches_standard_library(spark, secret):
    texts = ["", "ann@example.org", "😀" * 100]
    expected = [
        hmac.digest(secret.encode(), text.encode(), "sha256").hex() for text in texts
    ]
    assert apply_column_function(spark, hmac_sha256(spark, secret), [*texts, None]) == [
        *expected,
        None,
    ]


def test_secret_is_not_exposed_in_query_plans(spark, capsys):
    secret = "made-up-for-this-test"
    spark.range(9).select(
        hmac_sha256(spark, secret)(F.col("id").cast("string"))
    ).explain(True)
    plan = capsys.readouterr().out.lower()
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in secret.encode()).hex() not in plan
    assert secret not in plan


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2025)
    ]
    assert apply_column_function(spark, utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 12, 31),
    ]


def test_distance_across_antimeridian_and_to_antipode(spark):
    def distance_from_antimeridian(longitude):
        return distance_km(
            unit_vector(F.lit(0), F.lit(180)), unit_vector(F.lit(0), longitude)
        )

    km_per_degree = math.pi * 6371 / 180
    actual = apply_column_function(
        spark, distance_from_antimeridian, [-180.0, -179.0, 0.0], "double"
    )
    assert actual == pytest.approx([0, km_per_degree, 180 * km_per_degree], abs=1e-6)
