"""Identity resolution across records that have no person identifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.common import all_of
from recordflow.functions.users import email_key
from recordflow.operators.bloom import BloomFilter
from recordflow.operators.codec import decode
from recordflow.operators.components import with_component_totals
from recordflow.operators.lookup import lookup
from recordflow.operators.ordered import (
    following,
    group_sum,
    lag_measure,
    scan,
    preceding_sum,
)
from recordflow.operators.spelling import find_fuzzy_matches
from recordflow.people.reports import sightings, with_email_key
from recordflow.schemas import POSITION_COLUMNS, USER_SCHEMA, select_fields
from recordflow.workspace import materialize

_ADDRESS_COLUMNS = ("address", "city", "nation", "zip")
_RESIDENT_KEY_COLUMNS = ("name", "address", "zip")


def build_address_history(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of a person's records at one address."""
    one = F.lit(1)
    observations = sightings(users).select(
        "email_key",
        "record_id",
        F.unix_micros("seen_at").alias("at"),
        F.struct(*_ADDRESS_COLUMNS).alias("place"),
    )
    address_changes = (
        scan(
            observations,
            ["email_key"],
            ["at", "record_id"],
            came_from=lag_measure(F.col("place")),
            seen_before=preceding_sum(one),
            seen_in_all=group_sum(one),
        )
        .where(~F.col("came_from").eqNullSafe(F.col("place")))
        .drop("came_from", "record_id")
    )
    versions = scan(
        address_changes,
        ["email_key"],
        ["seen_before"],
        moved_before=preceding_sum(one),
        next_move=following(F.struct("at", "seen_before")),
    )
    cumulative_count = F.coalesce("next_move.seen_before", "seen_in_all")
    return versions.select(
        "email_key",
        (F.col("moved_before") + 1).alias("version_no"),
        "place.*",
        F.timestamp_micros("at").alias("valid_from"),
        F.timestamp_micros("next_move.at").alias("valid_to"),
        (cumulative_count - F.col("seen_before")).alias("sightings"),
    )


def cluster_identities(users: DataFrame) -> DataFrame:
    """Cluster records linked transitively by a shared email or a shared name, address and zip.

    Those match keys are the graph's nodes and each record is an edge between its two keys, so a key
    shared by millions of records is still one node. A cluster's id is its smallest record id.
    """
    has_resident_key = all_of(F.col(name).isNotNull() for name in _RESIDENT_KEY_COLUMNS)
    edges = users.select(
        "record_id",
        _hash_node_id(F.concat(F.lit("email "), email_key())).alias("a"),
        F.when(
            has_resident_key, _hash_node_id(F.to_json(F.array(*_RESIDENT_KEY_COLUMNS)))
        ).alias("b"),
    )
    edges = materialize(edges, "links")
    records = edges.withColumn("node", F.coalesce("a", "b"))
    nodes = (
        records.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("record_id").alias("first_record"),
            F.count("*").alias("records"),
            (F.count("a") > 0).alias("is_email"),
        )
    )
    node_clusters = with_component_totals(
        nodes,
        edges.select("a", "b").dropna().distinct(),
        cluster_id=F.min("first_record"),
        cluster_size=F.sum("records"),
        cluster_emails=F.count_if("is_email"),
    )
    return lookup(records.select("record_id", "node"), node_clusters, ["node"]).select(
        "record_id",
        F.coalesce("cluster_id", "record_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.coalesce("cluster_emails", F.lit(0)).alias("cluster_emails"),
    )


def find_similar_names(users: DataFrame) -> DataFrame:
    """Find name pairs one or two edits apart at the same zip and address, with record counts."""
    residents = (
        users.dropna(subset=list(_RESIDENT_KEY_COLUMNS))
        .groupBy(*_RESIDENT_KEY_COLUMNS)
        .count()
    )
    return find_fuzzy_matches(residents, ["zip", "address"], "name").select(
        "a.zip",
        "a.address",
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        "distance",
        F.col("a.count").alias("records_a"),
        F.col("b.count").alias("records_b"),
    )


def build_email_bloom_filter(users: DataFrame, path: str) -> BloomFilter:
    """Build and store a Bloom filter of email keys. It contains no plaintext addresses."""
    return BloomFilter.build(with_email_key(users), "email_key", path)


def flag_known_emails(messages: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Flag each distinct message that has an email key as ``maybe_known`` or definitely new."""
    decoded = with_email_key(
        decode(messages, select_fields(USER_SCHEMA, "email"), keep=POSITION_COLUMNS)
    )
    deduplicated = decoded.select(*POSITION_COLUMNS, "email_key").distinct()
    return bloom_filter.mark(deduplicated, "email_key", "maybe_known")


def _hash_node_id(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))
