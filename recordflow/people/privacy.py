"""Re-identification risk audits of your own user data, and a tokenized export that lowers risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.common import evaluate_once
from recordflow.functions.geo import has_valid_coordinates
from recordflow.functions.pseudonyms import hmac_sha256, postcode_pseudonym
from recordflow.functions.users import NULL_TEXT, email_key
from recordflow.operators.ordered import top_n_per_group
from recordflow.people.reports import with_email_key
from recordflow.sinks.files import write_table

_QUASI_IDENTIFIERS = ("nation", "city", "zip", "gender")


def find_reversible_pseudonyms(
    users: DataFrame, areas: DataFrame, max_digits: int = 5
) -> DataFrame:
    """Return each postcode pseudonym with its record count and, if recoverable, its postcode.

    Enumerates the directory's postcodes and all numeric strings of up to ``max_digits`` digits.
    """
    known_postcodes = areas.select("postcode", F.lit(True).alias("is_listed"))
    generated_postcodes = _generate_candidate_postcodes(
        users.sparkSession, max_digits
    ).withColumn("is_listed", F.lit(False))
    candidates = (
        known_postcodes.union(generated_postcodes)
        .withColumn("zip", evaluate_once(postcode_pseudonym(F.col("postcode"))))
        .groupBy("zip", "postcode")
        .agg(
            F.when(F.bool_or("is_listed"), "directory")
            .otherwise("guess")
            .alias("found_by")
        )
    )
    zip_counts = (
        users.where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count("*").alias("records"))
    )
    return zip_counts.join(candidates, "zip", "left")


def export_tokenized_users(users: DataFrame, secret: str, path: str) -> DataFrame:
    """Write a shareable table with HMAC tokens, whole-degree coordinates and no name or address.

    Tokens are deterministic, so the export still supports joins and counts.
    """
    tokenize = hmac_sha256(users.sparkSession, secret)
    tokenized = users.select(
        "record_id",
        tokenize(F.col("zip")).alias("zip_token"),
        tokenize(email_key()).alias("email_token"),
        "gender",
        "nation",
        F.when(has_valid_coordinates(), F.floor("latitude").cast("int")).alias(
            "lat_degree"
        ),
        F.when(has_valid_coordinates(), F.floor("longitude").cast("int")).alias(
            "lon_degree"
        ),
    )
    return write_table(tokenized, path)


def k_anonymity_by_nation(users: DataFrame, k: int = 5) -> DataFrame:
    """Report k-anonymity violations per nation, grouping by city, postcode pseudonym and gender.

    A group is small if it has fewer than ``k`` people. At most ``k`` members are collected per
    group, which is enough to detect small groups and list all of their members.
    """
    members = with_email_key(users).select(*_QUASI_IDENTIFIERS, "email_key").distinct()
    size = F.size("members")
    groups = (
        top_n_per_group(members, _QUASI_IDENTIFIERS, ["email_key"], k, rank="rank")
        .groupBy(*_QUASI_IDENTIFIERS)
        .agg(F.collect_list("email_key").alias("members"))
        .select(
            "nation",
            size.alias("size"),
            F.posexplode_outer(F.when(size < k, F.col("members"))).alias(
                "place", "exposed"
            ),
        )
    )
    is_first_in_group = F.col("place").isNull() | (F.col("place") == 0)
    risk_metrics = groups.groupBy("nation").agg(
        F.count_if(is_first_in_group).alias("group_count"),
        F.count_if(F.col("size") == 1).alias("single_groups"),
        F.count_if(F.col("place") == 0).alias("small_groups"),
        F.count_distinct("exposed").alias("people_at_risk"),
    )
    people_counts = members.groupBy("nation").agg(
        F.count_distinct("email_key").alias("people")
    )
    metric_cols = (
        "group_count",
        "single_groups",
        "small_groups",
        "people",
        "people_at_risk",
    )
    return (
        risk_metrics.unionByName(people_counts, allowMissingColumns=True)
        .groupBy("nation")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )


def _generate_candidate_postcodes(spark: SparkSession, max_digits: int) -> DataFrame:
    """Generate all digit strings up to ``max_digits`` long, the empty string and ``NULL_TEXT``."""
    digits = F.col("id").cast("string")
    widths = F.explode(F.sequence(F.length(digits), F.lit(max_digits)))
    numeric_postcodes = (
        spark.range(10**max_digits)
        .select("id", widths.alias("width"))
        .select(F.lpad(digits, F.col("width"), "0").alias("postcode"))
    )
    return numeric_postcodes.union(
        spark.range(1).select(F.explode(F.lit(["", NULL_TEXT])))
    )
