"""Unsupervised record linkage based on Fellegi and Sunter (1969), fitted by EM.

1. Deduplicate records into profiles after normalizing case, accents and whitespace.
2. Weight agreement by term frequency, so a placeholder email or a common name is weak evidence.
   EM estimates how reliably shared fields agree (the m-probabilities), and how often a pair is the
   same person rather than housemates, relatives or unrelated. Training uses a linear number of
   pairs: each profile with the most frequent profile in each of its groups.
3. Block profiles by email, home address or full name. Find every pair in a block that the model
   could accept by joining on sufficiently rare combinations of exact or fuzzy matching values.
   The remaining pairs in a large block are never generated.
4. Cluster likely matches into persons using connected components.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from recordflow.functions.common import all_of
from recordflow.functions.users import NULL_TEXT, email_key
from recordflow.operators.components import with_component_totals
from recordflow.operators.lookup import lookup
from recordflow.operators.skew import materialize_if_large
from recordflow.operators.spelling import find_fuzzy_matches
from recordflow.workspace import materialize, materialize_step, drop_materialized

_FIELDS = ("given", "family", "email", "home")

_BLOCKING_KEYS = (("email",), ("home",), ("given", "family"))
_GROUPING_KEYS = (
    *_BLOCKING_KEYS,
    ("given", "email"),
    ("given", "home"),
    ("family", "email"),
    ("family", "home"),
    ("email", "home"),
    ("given", "family", "email"),
    ("given", "family", "home"),
)

# Fields shared by two profiles for each relation type. Unrelated profiles share none.
_RELATIONS = {
    "same person": _FIELDS,
    "relatives": ("family", "home"),
    "housemates": ("home",),
}
_SHARED_FIELD_MASK = np.array(
    [[name in shared for name in _FIELDS] for shared in _RELATIONS.values()]
)

# Field agreement levels. A missing field is no evidence for or against a match.
_DIFFERENT, _CLOSE, _SAME, _MISSING = range(4)

# Pseudocounts per agreement level of a shared field, used to initialize and smooth the EM fit.
_PRIOR_COMPARISONS = (1.0, 1.0, 18.0)
_EM_STEPS = 50

_SPELLING_SCHEMA = "struct<frequency: long, hash: long>"


class Linkage(NamedTuple):
    """Linkage result: ``persons`` has one row per record, ``pairs`` one per scored profile pair."""

    persons: DataFrame
    pairs: DataFrame


def link_records(users: DataFrame, threshold: float = 0.9) -> Linkage:
    """Cluster flat user records into persons, linking profiles that score at least ``threshold``.

    ``person_id`` is the cluster's smallest record ID. A record's ``match_score`` is its highest
    match probability against a different profile, or null if it has no candidate pairs.
    """
    records = materialize(_normalize_records(users), "cleaned")
    profiles = records.groupBy("node", *_FIELDS).agg(
        F.min("record_id").alias("first_record"), F.count("*").alias("records")
    )
    profiles = materialize(
        _with_frequencies(materialize_if_large(profiles, "profiles")), "profiles"
    )
    num_profiles = max(profiles.count(), 1)
    training_pairs = _compare_pairs(_training_pairs(profiles), profiles, num_profiles)
    priors, m_probs = _fit(_count_comparison_patterns(training_pairs), num_profiles)
    candidates = materialize_step(
        lambda: _promising_pairs(profiles, num_profiles, priors, m_probs, threshold),
        "promising",
    )
    candidates = _compare_pairs(
        candidates.join(training_pairs, ["a", "b"], "left_anti"), profiles, num_profiles
    )
    pairs = training_pairs.union(candidates).withColumn(
        "score", _match_score(priors, m_probs)
    )
    best_scores = (
        pairs.select(F.explode(F.array("a", "b")).alias("node"), "score")
        .groupBy("node")
        .agg(F.max("score").alias("match_score"))
    )
    persons_by_node = with_component_totals(
        profiles.select("node", "first_record", "records").join(
            best_scores, "node", "left"
        ),
        pairs.where(F.col("score") >= threshold).select("a", "b"),
        person_id=F.min("first_record"),
        person_records=F.sum("records"),
    ).select("node", "person_id", "person_records", "match_score")
    persons = lookup(records.select("record_id", "node"), persons_by_node, ["node"])
    return Linkage(persons.drop("node"), pairs.select("record_a", "record_b", "score"))


def _normalize_records(users: DataFrame) -> DataFrame:
    """Return each record's normalized comparison fields and its profile key, ``node``."""
    name = F.regexp_replace(_normalize_text("name"), r"^[^. ]* ?\. ?", "")

    def null_if_missing(value: Column) -> Column:
        return F.when(~value.isin("", NULL_TEXT.lower()), value)

    has_street = ~F.col("street").rlike(rf"(^|, ?)({NULL_TEXT.lower()})?$")
    normalized = users.withColumns(
        {"name": name, "street": _normalize_text("address")}
    ).select(
        "record_id",
        null_if_missing(F.substring_index("name", " ", 1)).alias("given"),
        null_if_missing(F.regexp_extract("name", " (.*)", 1)).alias("family"),
        email_key().alias("email"),
        F.when(
            has_street, F.concat_ws(" in ", "street", _normalize_text("city"))
        ).alias("home"),
    )
    # Records with too few fields to identify a person get separate profiles, even if identical.
    is_identifiable = sum(F.col(name).isNotNull().cast("int") for name in _FIELDS) >= 3
    profile = F.struct(
        *_FIELDS, F.when(~is_identifiable, F.col("record_id")).alias("own")
    )
    return normalized.withColumn(
        "node", F.unhex(F.sha2(F.to_json(profile), 256).substr(1, 32))
    )


def _normalize_text(column: str) -> Column:
    """Lowercase text, strip accents and collapse whitespace."""
    letters = filter(str.islower, map(chr, range(0xC0, 0x500)))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    unaccented = F.translate(
        F.lower(column), "".join(base_letters), "".join(base_letters.values())
    )
    return F.trim(
        F.regexp_replace(F.regexp_replace(unaccented, r"\p{M}", ""), r"\s+", " ")
    )


def _with_frequencies(profiles: DataFrame) -> DataFrame:
    """Add ``frequency``: for each field, the number of profiles with the same value."""
    hashes = F.array(*(_group_key([name]) for name in _FIELDS))
    values = profiles.select(
        "node", F.posexplode(hashes).alias("field", "value")
    ).dropna()
    repeated_values = values.groupBy("value").count().where(F.col("count") > 1)
    counts = [
        F.max(F.when(F.col("field") == i, F.col("count"))) for i in range(len(_FIELDS))
    ]
    frequencies = (
        lookup(values, repeated_values, ["value"], "probe")
        .groupBy("node")
        .agg(F.array(*counts).alias("frequency"))
    )
    return profiles.join(frequencies, "node", "left")


def _group_key(columns: Sequence[str]) -> Column:
    is_complete = all_of(F.col(name).isNotNull() for name in columns)
    return F.when(is_complete, F.xxhash64(F.lit(" ".join(columns)), *columns))


def _training_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each profile with the most frequent profile in each of its groups."""
    groups = F.explode(F.array_compact(F.array(*map(_group_key, _GROUPING_KEYS))))
    members = profiles.select("node", "records", groups.alias("group"))
    representatives = (
        members.groupBy("group")
        .agg(
            F.max_by("node", F.struct("records", "node")).alias("leader"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    return (
        lookup(members, representatives, ["group"], "probe")
        .where(F.col("node") != F.col("leader"))
        .select(
            F.least("node", "leader").alias("a"),
            F.greatest("node", "leader").alias("b"),
        )
        .distinct()
    )


def _promising_pairs(
    profiles: DataFrame,
    num_profiles: int,
    priors: np.ndarray,
    m_probs: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Generate candidate pairs covering every within-block pair scoring at least ``threshold``.

    Each profile emits a signature for every combination of at most one spelling per field, if
    agreement on those fields alone could reach the threshold. The score is monotonic in each
    field's match weight, so pruning uses an upper bound: the more probable agreement level for the
    selected fields, with the other fields treated as missing.
    """
    combinations = _spellings_in_blocks(profiles)
    match_weights = {}
    for i, name in enumerate(_FIELDS):
        combinations = combinations.withColumn(
            name, F.explode(F.array_append(name, F.lit(None)))
        )
        max_log_prob = float(np.log(m_probs[i][[_CLOSE, _SAME]].max()))
        surprisal = _surprisal(F.col(name)["frequency"], num_profiles)
        match_weights[name] = F.when(F.col(name).isNull(), 0.0).otherwise(
            max_log_prob + surprisal
        )
    signature = F.xxhash64(
        "block", *(F.zeroifnull(F.col(name)["hash"]) for name in _FIELDS)
    )
    signatures = combinations.where(
        _match_posterior(priors, match_weights) >= threshold * (1 - 1e-9)
    )
    signatures = materialize(
        signatures.select(signature.alias("signature"), "node"), "signatures"
    )
    pairs = lookup(
        *(signatures.toDF("signature", side) for side in "ab"), ["signature"], "probe"
    )
    return pairs.where(F.col("a") < F.col("b")).select("a", "b").distinct()


def _spellings_in_blocks(profiles: DataFrame) -> DataFrame:
    """Per block and profile, list each field's value and its more frequent in-block fuzzy matches.

    Two values that match exactly or fuzzily therefore share the spelling that determines their
    surprisal. Blocks of two are skipped because their only pair is already a training pair.
    """
    blocks = F.explode(
        F.array_compact(F.array(*map(_group_key, _BLOCKING_KEYS)))
    ).alias("block")
    members = profiles.select("node", "frequency", *_FIELDS, blocks)
    eligible_blocks = members.groupBy("block").count().where(F.col("count") > 2)
    values = (
        lookup(members, eligible_blocks, ["block"], "left_semi")
        .select("*", F.posexplode(F.array(*_FIELDS)).alias("field", "value"))
        .where(F.col("value").isNotNull())
        .withColumn("frequency", F.coalesce(F.get("frequency", "field"), F.lit(1)))
        .select("block", "field", "value", "frequency", "node")
    )
    values = materialize(values, "block-values")
    distinct_values = (
        values.drop("node")
        .distinct()
        .withColumn("digits", _extract_digits(F.col("value")))
    )
    left, right = (
        F.struct(F.col(side)["frequency"], F.xxhash64(F.col(side)["value"])).cast(
            _SPELLING_SCHEMA
        )
        for side in "ab"
    )
    fuzzy_matches = (
        find_fuzzy_matches(distinct_values, ["block", "field", "digits"], "value")
        .where(_agreement_level(F.col("a.value"), F.col("b.value")) == _CLOSE)
        .groupBy("a.block", "a.field", F.least(left, right).alias("own"))
        .agg(F.collect_list(F.greatest(left, right)).alias("commoner"))
    )
    keyed_values = values.withColumn(
        "own", F.struct("frequency", F.xxhash64("value")).cast(_SPELLING_SCHEMA)
    )
    spellings = F.coalesce(F.array_append("commoner", F.col("own")), F.array("own"))
    field_aggs = (
        F.flatten(F.collect_list(F.when(F.col("field") == i, spellings))).alias(name)
        for i, name in enumerate(_FIELDS)
    )
    return (
        lookup(keyed_values, fuzzy_matches, ["block", "field", "own"])
        .groupBy("block", "node")
        .agg(*field_aggs)
    )


def _surprisal(frequency: Column, num_profiles: int) -> Column:
    # A profile is never paired with itself, so exclude it from the value's frequency.
    return F.log(num_profiles / (F.greatest(frequency, F.lit(2)) - 1))


def _compare_pairs(
    candidates: DataFrame, profiles: DataFrame, num_profiles: int
) -> DataFrame:
    """Compute the agreement level and surprisal (negative log u-probability) per pair and field."""
    pairs = candidates = materialize(candidates, "candidates")
    for side in "ab":
        side_profiles = profiles.select(
            F.col("node").alias(side), F.struct("*").alias(f"profile_{side}")
        )
        pairs = lookup(pairs, side_profiles, [side], "probe")
    left = F.col("profile_a")
    right = F.col("profile_b")

    def field_surprisal(i: int) -> Column:
        max_frequency = F.greatest(left["frequency"][i], right["frequency"][i])
        is_match = F.col("levels")[i].isin(_CLOSE, _SAME)
        return F.when(is_match, _surprisal(max_frequency, num_profiles)).otherwise(0.0)

    levels = F.array(*(_agreement_level(left[name], right[name]) for name in _FIELDS))
    comparisons = pairs.withColumn("levels", levels).select(
        "a",
        "b",
        left["first_record"].alias("record_a"),
        right["first_record"].alias("record_b"),
        "levels",
        F.array(*map(field_surprisal, range(len(_FIELDS)))).alias("surprises"),
    )
    comparisons = materialize(comparisons, "comparisons")
    drop_materialized(candidates)
    return comparisons


def _agreement_level(value: Column, other: Column) -> Column:
    """Classify agreement: typos are close, but mismatched house or email digits are different."""
    max_edits = F.when(F.least(F.length(value), F.length(other)) >= 5, 2).otherwise(1)
    same_digits = _extract_digits(value) == _extract_digits(other)
    return (
        F.when(value.isNull() | other.isNull(), _MISSING)
        .when(value == other, _SAME)
        .when(
            F.levenshtein(value, other, 2).between(1, max_edits) & same_digits, _CLOSE
        )
        .otherwise(_DIFFERENT)
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D+", "")


def _count_comparison_patterns(comparisons: DataFrame) -> list[Row]:
    """Collect pair counts by agreement level and binned surprisal. Under ten trillion profiles,
    each field has at most 22 states; in practice the result is a few thousand rows."""
    surprisal_bins = F.transform("surprises", lambda surprisal: F.floor(surprisal / 3))
    mean_surprisals = F.array(
        *(F.avg(F.col("surprises")[i]) for i in range(len(_FIELDS)))
    )
    pattern_counts = comparisons.groupBy("levels", surprisal_bins.alias("coarse")).agg(
        mean_surprisals, F.count("*")
    )
    return pattern_counts.drop("coarse").collect()


def _fit(pattern_counts: list[Row], num_profiles: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each relation's prior odds (vs. unrelated) and each field's m-probabilities."""
    levels = np.reshape([row[0] for row in pattern_counts], (-1, len(_FIELDS)))
    surprisals = np.reshape([row[1] for row in pattern_counts], (-1, len(_FIELDS)))
    pair_counts = np.array([row[2] for row in pattern_counts])
    level_mask = levels[:, :, None] == np.array([_DIFFERENT, _CLOSE, _SAME])

    relation_counts = np.full(len(_RELATIONS), num_profiles / 2)
    level_counts = np.tile(_PRIOR_COMPARISONS, (len(_FIELDS), 1))
    for _ in range(_EM_STEPS):
        priors = relation_counts / (num_profiles**2 / 2)
        m_probs = level_counts / level_counts.sum(axis=1, keepdims=True)
        match_weights = (level_mask * np.log(m_probs)).sum(axis=2) + surprisals
        odds = priors * np.exp(match_weights @ _SHARED_FIELD_MASK.T)
        expected_counts = (
            pair_counts[:, None] * odds / (1 + odds.sum(axis=1, keepdims=True))
        )
        relation_counts = expected_counts.sum(axis=0) + 1
        level_counts = (
            np.einsum("tr,rf,tfl->fl", expected_counts, _SHARED_FIELD_MASK, level_mask)
            + _PRIOR_COMPARISONS
        )
    return priors, m_probs


def _match_score(priors: np.ndarray, m_probs: np.ndarray) -> Column:
    """Return the probability that a compared pair refers to the same person."""
    match_weights = {
        name: F.get(F.lit([*np.log(m_probs[i]).tolist(), 0.0]), F.col("levels")[i])
        + F.col("surprises")[i]
        for i, name in enumerate(_FIELDS)
    }
    return _match_posterior(priors, match_weights)


def _match_posterior(priors: np.ndarray, match_weights: dict[str, Column]) -> Column:
    odds = [
        F.exp(sum(match_weights[name] for name in shared_fields)) * prior
        for prior, shared_fields in zip(priors.tolist(), _RELATIONS.values())
    ]
    return odds[0] / (1 + sum(odds))
