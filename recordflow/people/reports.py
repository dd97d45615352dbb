"""Reports on record and distinct person counts. People are identified by email key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.draws import Draws
from recordflow.functions.times import utc_date
from recordflow.functions.users import email_key
from recordflow.operators.ordered import top_n_per_group
from recordflow.schemas import USER_COLUMNS
from recordflow.sinks.files import write_table


def with_email_key(users: DataFrame) -> DataFrame:
    """Keep records with a non-blank email and add their ``email_key``."""
    return users.where(F.trim("email") != "").withColumn("email_key", email_key())


def sightings(users: DataFrame) -> DataFrame:
    """Return records with an email key and a timestamp, adding the UTC date as ``seen_date``."""
    timestamped = with_email_key(users).where(F.col("seen_at").isNotNull())
    return timestamped.withColumn("seen_date", utc_date("seen_at"))


def count_by_nation_and_gender(users: DataFrame) -> DataFrame:
    """Count records and people by nation and gender, with subtotals labelled by ``level``."""
    levels = F.lit(["nation_gender", "nation", "gender", "all"])
    cube = (
        users.groupBy("nation", "gender", email_key().alias("email_key"))
        .count()
        .cube("nation", "gender")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("count").alias("records"),
            F.count_distinct("email_key").alias("people"),
        )
    )
    # The cube of an empty table has no grand total row, so supply a default.
    zero_total = users.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS records, 0L AS people"
    )
    return (
        cube.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "nation", "gender")
        .agg(F.max("records").alias("records"), F.max("people").alias("people"))
    )


def get_top_cities(users: DataFrame, n: int = 5) -> DataFrame:
    """Return each nation's top ``n`` cities by people, with their share of its all-city total."""
    cities = (
        with_email_key(users)
        .dropna(subset=["nation", "city"])
        .groupBy("nation", "city")
        .agg(F.count_distinct("email_key").alias("people"))
    )
    totals = cities.groupBy("nation").agg(F.sum("people").alias("total"))
    with_sort_key = cities.withColumn("falling", -F.col("people"))
    share = F.col("people") / F.col("total")
    return (
        top_n_per_group(
            with_sort_key, ["nation"], ["falling", "city"], n, rank="city_rank"
        )
        .join(totals, "nation")
        .select("nation", "city_rank", "city", "people", share.alias("share"))
    )


def count_new_and_returning(users: DataFrame) -> DataFrame:
    """Count new and returning people per day."""
    # Both windows run over distinct dates, so partition size is bounded by the number of days.
    first_seen_date = F.min("seen_date").over(Window.partitionBy("email_key"))
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("seen_date")
    return (
        sightings(users)
        .select("email_key", "seen_date")
        .distinct()
        .withColumn("is_new", F.col("seen_date") == first_seen_date)
        .groupBy("seen_date")
        .agg(
            F.count("*").alias("people"),
            F.count_if("is_new").alias("new_people"),
            F.count_if(~F.col("is_new")).alias("returning_people"),
        )
        .withColumn("total_people", F.sum("new_people").over(cumulative_window))
    )


def write_daily_sketches(users: DataFrame, path: str, precision: int = 14) -> DataFrame:
    """Write one HyperLogLog sketch of people per nation and day: 8 kB and 0.8% error by default."""
    sketches = (
        sightings(users)
        .groupBy("nation", "seen_date")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("email_key", precision).alias("sketch"),
        )
    )
    return write_table(sketches, path)


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct people per nation from stored sketches alone."""
    week_window = (
        Window.partitionBy("nation")
        .orderBy(F.unix_date("seen_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "nation",
        "seen_date",
        "records",
        F.hll_sketch_estimate("sketch").alias("people_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "people_week"
        ),
    )


def sample_by_nation(
    users: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` records per nation uniformly; deterministic for a given seed."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed = users.withColumn("group", F.struct("nation"))
    group_sizes = keyed.groupBy("group").agg(F.count("*").alias("group_records"))
    randomized = keyed.withColumn("lot", Draws(seed, ["record_id"]).bits("sample"))
    sampled = top_n_per_group(
        randomized, ["nation"], ["lot", "record_id"], sample_size, rank="rank"
    )
    return sampled.join(group_sizes, "group").select(
        "record_id", "group_records", *USER_COLUMNS
    )
