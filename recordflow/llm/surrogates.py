"""PII pseudonymisation with realistic surrogates, using built-in Spark functions.

Each distinct entity in the corpus gets one surrogate derived from a secret key, preserving its
format, script and, for names, gender. A candidate that collides with a real entity or another
surrogate is regenerated, so distinct entities stay distinct and all mentions of an entity are
replaced consistently.
"""

import hmac
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.common import nested_literal, evaluate_once
from recordflow.functions.pseudonyms import hmac_sha256
from recordflow.llm.entities import (
    GIVEN_NAMES,
    MENTION_PATTERN,
    NAME,
    STREET_TYPE_PATTERN,
    extract_entities,
    build_mention_pattern,
)
from recordflow.llm.tasks import pack_row, unpack_row
from recordflow.operators.lookup import lookup
from recordflow.workspace import materialize

# Each character is replaced from the alphabet of the first character class it matches.
_ALPHABETS = (
    (r"\p{Nd}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文平安"),
    (r"\p{IsHiragana}", "あかさたなはまやらきしちにみり"),
    (r"\p{IsKatakana}", "アカサタナハマヤラキシチニミリ"),
    (r"\p{IsHangul}", "김이박최정강조윤민서지현수영"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלמנסרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलवस"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
# Name suffixes that indicate gender and are preserved.
_GENDERED_ENDING = (
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[ая]|[οηα]ς|ου|ov[aá]?|eva?|sk[ia]|[ao])$"
)
# Entity types identified by their letters and digits, ignoring separators.
_NUMERIC_ENTITY_TYPES = ("card", "iban", "phone", "ssn")
# After this many collisions, assume the format is exhausted and lengthen each further candidate.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def replace_entities(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    count: str | None = "n_entities",
) -> DataFrame:
    """Pseudonymise ``text_col``, and add or replace the column ``count`` with the mention count.

    Entities are names; email, street, IP and MAC addresses; phone, card, bank account and social
    security numbers; and credentials, such as tokens, private keys and logins in URLs. The full
    text is scanned. All other text and columns are unchanged, as are null and empty texts.
    Duplicate rows are preserved and get identical replacements. If two entities generate the same
    surrogate, the one that sorts first keeps it. Empty input produces empty output. Only documents
    containing an entity are shuffled.
    """
    source_text = F.col("row")[text_col]
    has_entity = F.col("has_entity")
    matches_pattern = evaluate_once(
        F.coalesce(source_text.rlike(MENTION_PATTERN), F.lit(False))
    )
    flagged_df = docs.select(pack_row(docs, None)).withColumn(
        "has_entity", matches_pattern
    )
    extracted_df = (
        flagged_df.where(has_entity)
        .select(
            "row", evaluate_once(build_mention_pattern(source_text)).alias("pattern")
        )
        .select(
            F.col("row").withField(f"`{text_col}`", F.lit("")).alias("row"),
            extract_entities(source_text, F.col("pattern")).alias("parts"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    extracted_df = materialize(extracted_df, "entities")
    mentions = (
        extracted_df.select(
            "row_no", F.posexplode(F.arrays_zip("parts.kind", "parts.value"))
        )
        .select("row_no", "pos", "col.*")
        .where(F.col("kind").isNotNull())
        .withColumn("identity", _canonicalize_entity(F.col("kind"), F.col("value")))
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "identity").distinct(), secret
    )
    formatted = _format_surrogate(
        F.col("kind"), F.col("value"), F.col("surrogate")
    ).alias("dressed")
    replacements = (
        lookup(mentions, surrogates, ["kind", "identity"], "inner")
        .groupBy("row_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", formatted)))["dressed"].alias(
                "dressed"
            )
        )
    )
    segments = F.zip_with(
        "parts.before",
        "dressed",
        lambda prefix, surrogate: F.concat_ws("", prefix, surrogate),
    )
    replaced_df = extracted_df.join(replacements, "row_no").select(
        F.col("row").withField(f"`{text_col}`", F.array_join(segments, "")),
        F.size("dressed"),
    )
    result_df = (
        flagged_df.where(~has_entity)
        .select("row", F.lit(0).alias("replaced"))
        .union(replaced_df)
    )
    return unpack_row(result_df, **({count: F.col("replaced")} if count else {}))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``(kind, identity)`` a ``surrogate`` that is unique within its kind.

    A name in ``GIVEN_NAMES`` maps to another of the same gender and script. All other surrogates
    also differ from every real identity of the same kind.
    """
    keyed_hash = hmac_sha256(entities.sparkSession, secret)
    given_names = nested_literal(_given_name_cycle(secret), "map<string, string>")

    def lookup_given_name(col_name: str) -> Column:
        return F.when(
            F.col("kind") == NAME, F.try_element_at(given_names, F.col(col_name))
        )

    entities = materialize(
        entities.withColumn("surrogate", lookup_given_name("identity")), "identities"
    )
    assigned = entities.where("surrogate IS NOT NULL")
    pending = entities.where("surrogate IS NULL")
    real_values = entities.select("kind", F.col("identity").alias("surrogate"))
    for attempt in itertools.count():
        seed = keyed_hash(F.concat_ws(":", F.lit(attempt), "kind", "identity"))
        extra_length = attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS
        candidate = _generate_surrogate(
            F.col("kind"), F.col("identity"), F.col("seed"), extra_length
        )
        candidates = pending.withColumn("seed", seed).select(
            "kind", "identity", candidate.alias("surrogate")
        )
        # Values already in use have a null identity, so they sort first and outrank new candidates.
        all_values = candidates.unionByName(
            real_values.union(assigned.drop("identity")), allowMissingColumns=True
        )
        rank = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("identity")
        )
        checked = all_values.withColumn(
            "is_free", (rank == 1) & lookup_given_name("surrogate").isNull()
        )
        checked = materialize(checked.where("identity IS NOT NULL"), "surrogates")
        assigned = assigned.unionByName(checked.where("is_free").drop("is_free"))
        pending = checked.where("NOT is_free")
        if not pending.count():
            return assigned


def _given_name_cycle(secret: str) -> dict[str, str]:
    """Map each given name to the next in its HMAC-sorted list, so no two share a surrogate."""
    successors = {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(
            map(str.lower, names),
            key=lambda n: hmac.digest(secret.encode(), n.encode(), "sha256"),
        )
        successors.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return successors


def _canonicalize_entity(kind: Column, value: Column) -> Column:
    """Return an entity's canonical form, normalising separators or case depending on its kind."""
    return (
        F.when(
            kind.isin(*_NUMERIC_ENTITY_TYPES), F.regexp_replace(value, r"[^A-Z\d]", "")
        )
        .when(kind == "secret", value)
        .otherwise(F.lower(value))
    )


def _format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators or capitalisation to a surrogate."""
    chars = F.split(surrogate, "")
    with_separators = F.zip_with(
        F.split(value, r"[A-Z\d]"), chars, lambda sep, char: F.concat_ws("", sep, char)
    )
    case_matched = F.zip_with(F.split(value, ""), chars, _match_case)
    return F.array_join(
        F.when(kind.isin(*_NUMERIC_ENTITY_TYPES), with_separators).otherwise(
            case_matched
        ),
        "",
    )


def _match_case(model: Column, char: Column) -> Column:
    return F.when(model.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)


def _generate_surrogate(
    kind: Column, identity: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a random value in the format of ``identity``, extended by any positive ``extra_length``."""

    def random_index(pos: Column, n_choices: Column) -> Column:
        return F.pmod(F.xxhash64(seed, pos), n_choices).cast("int")

    # Preserve the card issuer digit, IBAN country code, top-level domain and gendered name suffix.
    prefix = F.left(
        identity, F.when(kind == "card", 1).when(kind == "iban", 4).otherwise(0)
    )
    suffix = (
        F.when(kind == "email", F.regexp_extract(identity, r"\.[^.]+$", 0))
        .when(kind == NAME, F.regexp_extract(identity, _GENDERED_ENDING, 0))
        .otherwise("")
    )
    body = identity.substr(
        F.length(prefix) + 1, F.length(identity) - F.length(prefix) - F.length(suffix)
    )
    if extra_length > 0:
        pad_char = F.when(kind == NAME, F.left(body, F.lit(1))).otherwise("0")
        body = F.concat(body, F.repeat(pad_char, extra_length))
    is_hex = kind.isin("ipv6", "mac") | (kind == "secret") & identity.rlike(
        r"^\p{XDigit}+$"
    )
    randomized = F.when(
        is_hex,
        _randomize_characters(
            body, random_index, ((r"\p{L}", "abcdef"), *_ALPHABETS[:1])
        ),
    )
    randomized = F.array(
        F.concat(
            prefix,
            randomized.otherwise(_randomize_characters(body, random_index, _ALPHABETS)),
            suffix,
        )
    )

    def apply_format_rules(value: Column) -> Column:
        leading_digit = (random_index(F.lit(-1), F.lit(7)) + 2).cast("string")
        return (
            F.when(kind == "card", _with_luhn_digit(value))
            .when(kind == "iban", _with_iban_digits(value))
            .when(kind == "street", _restore_street_type(value, identity))
            .when(kind.isin("phone", "ssn"), F.overlay(value, leading_digit, 1))
            .when(
                (kind == "ip") & F.lit(extra_length <= 0),
                _randomize_ipv4(identity, random_index),
            )
            .otherwise(value)
        )

    return F.transform(randomized, apply_format_rules)[0]


def _randomize_characters(
    value: Column, random_index: Callable, alphabets: tuple[tuple[str, str], ...]
) -> Column:
    def randomize_char(char: Column, pos: Column) -> Column:
        candidates = (
            F.when(
                char.rlike(f"(?iu){char_class}"),
                F.substr(
                    F.lit(alphabet),
                    random_index(pos, F.lit(len(alphabet))) + 1,
                    F.lit(1),
                ),
            )
            for char_class, alphabet in alphabets
        )
        return _match_case(char, F.coalesce(*candidates, char))

    return F.array_join(F.transform(F.split(value, ""), randomize_char), "")


def _randomize_ipv4(address: Column, random_index: Callable) -> Column:
    """Generate a random IPv4 address, preserving the number of digits in each octet."""

    def randomize_octet(octet: Column, pos: Column) -> Column:
        min_value = F.element_at(F.lit([1, 10, 100]), F.length(octet))
        n_choices = F.element_at(F.lit([9, 90, 155]), F.length(octet))
        return (min_value + random_index(pos, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _restore_street_type(surrogate: Column, address: Column) -> Column:
    """Restore the original street type in a surrogate address and replace leading zeros with 1."""
    street_type = F.regexp_extract(address, STREET_TYPE_PATTERN, 0)
    restored = F.overlay(
        surrogate, street_type, F.regexp_instr(address, F.lit(STREET_TYPE_PATTERN))
    )
    return F.regexp_replace(restored, r"(?<!\S)0", "1")


def _with_luhn_digit(number: Column) -> Column:
    def compute_luhn_term(digit: Column, pos: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

    body = F.left(number, F.length(number) - 1)
    terms = F.transform(F.split(F.reverse(body), ""), compute_luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(
        F.substr(account, F.lit(5)), F.left(account, F.lit(2)), F.lit("00")
    )
    check_digits = 98 - F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97)
    return F.overlay(account, F.lpad(check_digits.cast("string"), 2, "0"), 3)
