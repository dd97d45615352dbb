"""Plans for data quality, privacy and reporting on ingested users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.people import geography, identity, privacy, quality, reports
from recordflow.plans.inputs import fallback_lists
from recordflow.sinks.files import write_table
from recordflow.sources.tables import read_table
from recordflow.workspace import new_temp_path

# This example value is public. Use a dedicated secret for any export that is actually shared.
EXAMPLE_SECRET = "example-secret"


def profile_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user column for missing, empty, oversized and non-finite values."""
    return quality.profile_columns(_read_users(spark, data_dir))


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users into clean and quarantine tables, and return each record's validation result."""
    valid_users, invalid_users = quality.validate_and_quarantine(
        _read_users(spark, data_dir),
        new_temp_path(spark, "clean"),
        new_temp_path(spark, "quarantine"),
    )
    results = invalid_users.unionByName(valid_users.withColumn("faults", F.lit("")))
    return results.select("record_id", (F.col("faults") == "").alias("valid"), "faults")


def flag_synthetic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that could have been generated from the fallback lists."""
    flagged = fallback_lists(spark, data_dir).with_matches(
        _read_users(spark, data_dir), "is_synthetic"
    )
    return flagged.select("record_id", "is_synthetic")


def pseudonym_reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcode pseudonyms reversible by enumeration and count the records each exposes."""
    areas = read_table(spark, data_dir, "postal_areas")
    return privacy.find_reversible_pseudonyms(_read_users(spark, data_dir), areas)


def keyed_pseudonym_export(
    spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Export users for sharing, replacing the email and postcode hash with keyed tokens."""
    return privacy.export_tokenized_users(
        _read_users(spark, data_dir), secret, new_temp_path(spark, "export")
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report k-anonymity per nation to measure re-identification risk with names removed."""
    return privacy.k_anonymity_by_nation(_read_users(spark, data_dir))


def users_by_nation_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct people by nation and gender, with subtotals."""
    return reports.count_by_nation_and_gender(_read_users(spark, data_dir))


def top_cities_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities with the most people in each nation."""
    return reports.get_top_cities(_read_users(spark, data_dir))


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users per day to show whether polling still finds new people."""
    return reports.count_new_and_returning(_read_users(spark, data_dir))


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct people per nation from stored sketches."""
    sketches = reports.write_daily_sketches(
        _read_users(spark, data_dir), new_temp_path(spark, "sketches")
    )
    return reports.estimate_distinct_people(sketches)


def sample_users_by_nation(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, equal-sized random sample from each nation for manual review."""
    return reports.sample_by_nation(_read_users(spark, data_dir), size, seed)


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each person's address history with validity periods."""
    history = identity.build_address_history(_read_users(spark, data_dir))
    return write_table(history, new_temp_path(spark, "address-history"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign person ids by clustering records that share an email, or a name and address."""
    return identity.cluster_identities(_read_users(spark, data_dir))


def similar_names_at_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names at the same address within an edit distance of two."""
    return identity.find_similar_names(_read_users(spark, data_dir))


def seen_before_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages as probably known or definitely new using a Bloom filter of archived emails."""
    bloom_filter = identity.build_email_bloom_filter(
        _read_users(spark, data_dir), new_temp_path(spark, "known-emails")
    )
    return identity.flag_known_emails(
        read_table(spark, data_dir, "topic_messages"), bloom_filter
    )


def nearest_postal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest postal area within 25 km and check it against the stated nation."""
    areas = read_table(spark, data_dir, "postal_areas")
    return geography.find_nearest_areas(_read_users(spark, data_dir), areas)


def dense_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the high-density cells of a fine grid into regions."""
    return geography.find_dense_regions(_read_users(spark, data_dir))


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_users")
