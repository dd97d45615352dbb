"""PII and credential detection with Spark regular expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena "
        "Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda "
        "Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sophie "
        "Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David "
        "Edward François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis "
        "Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

NAME = "name"

# Street types, grouped by position: after the street name, compounded with it, or before it.
_STREET_SUFFIXES = "Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd|Blvd"
_STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|allee"
_STREET_PREFIXES = (
    "(?:[Rr]ue|avenue|boulevard|[Cc]alle|[Aa]venida)(?: de la| del| des?| du)?"
)
# Matches the street type in a lower-cased address. This part does not identify the address.
STREET_TYPE_PATTERN = rf"(?<= )(?:{_STREET_SUFFIXES.lower()})$|(?:{_STREET_COMPOUND_SUFFIXES})(?= \d)|(?<!\S){_STREET_PREFIXES}(?= )"

# Caseless scripts may be written without spaces, so their letters count as word boundaries.
_WORD_CHARS = r"\p{LC}\p{Nd}"
_STARTS = rf"(?<![{_WORD_CHARS}])"
_ENDS = rf"(?![{_WORD_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_COUNTRY_CODE = (
    r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_CAPITALISED = r"(?:O['’]|Ma?c(?=\p{Lu}))?\p{Lu}[\p{Ll}\p{M}]++"
_SURNAME = rf"{_CAPITALISED}(?:-{_CAPITALISED})?"
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_TITLE = r"(?:(?:Mrs?|Ms|Dra?|Prof|Sra?|Mme)\.?|Herr|Frau|Monsieur|Madame|Señora?) "
_STREET_NAME = rf"{_SURNAME}(?: {_SURNAME}){{0,2}}"
# Exclude years to avoid false positives such as "in 2008 Wall Street fell".
_HOUSE_NUMBER = r"(?!(?:1[89]|20)\d\d\b)[1-9]\d{0,4}+[A-Za-z]?"


@dataclass(frozen=True)
class EntityType:
    """A detection rule. ``lead`` matches leading context to keep; ``value``, the text to replace."""

    name: str
    lead: str
    value: str


ENTITY_TYPES = (
    EntityType(
        "secret",
        r"""(?i:pass(?:word|wd|wort)|pwd|secret|token|(?:api|access|secret)[_-]?key)"""
        r"""["']?(?: ?= ?|: ?(?=["']|[^\s\d]{0,64}+\d))["']?""",
        r"""[^\s"',;]{5,}[\p{L}\d]={0,2}""",
    ),
    EntityType(
        "secret", r"[a-z][a-z\d+]{1,20}+://[^\s:/@]{1,64}+:", r"[^\s/@]++@[\w.-]*\w"
    ),
    EntityType(
        "secret",
        r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----\s++",
        r"[A-Za-z\d+/=]{16,}+(?:\r?\n[A-Za-z\d+/=]++)*+",
    ),
    EntityType(
        "email",
        "",
        rf"(?<![._%+-])[{_WORD_CHARS}._%+-]++@(?:[{_WORD_CHARS}-]++\.){{1,8}}\p{{LC}}{{2,}}+",
    ),
    EntityType("secret", "A[KS]IA", r"[A-Z\d]{16}"),
    EntityType("secret", "(?:gh[pousr]_|hf_|sk-|[sr]k_live_)", r"[A-Za-z\d]{20,}+"),
    EntityType("secret", "(?:AIza|github_pat_|glpat-|xox[abprs]-)", r"[\w-]{20,}+"),
    EntityType("secret", r"(?:Bearer )?eyJ[\w-]++\.eyJ", r"[\w-]++\.[\w-]{16,}+"),
    EntityType("secret", "Bearer ", r"(?=[^\s\d]{0,64}+\d)[\w+/-]{20,}+"),
    EntityType("ip", "", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType(
        "ipv6",
        r"(?:[23]\p{XDigit}{3}|(?i:fe80|f[cd]\p{XDigit}{2})):",
        rf"(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}})",
    ),
    EntityType("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityType("iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    EntityType(
        "card",
        "",
        r"(?:\d{4}(?:[ -]?\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{5})",
    ),
    EntityType("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityType("phone", _COUNTRY_CODE, r"(?:[ .()-]{0,2}\d){7,12}"),
    EntityType("phone", "", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    EntityType("street", "", rf"{_HOUSE_NUMBER} {_STREET_NAME} (?:{_STREET_SUFFIXES})"),
    EntityType("street", "", rf"{_HOUSE_NUMBER},? {_STREET_PREFIXES} {_STREET_NAME}"),
    EntityType("street", "", rf"{_STREET_PREFIXES} {_STREET_NAME},? {_HOUSE_NUMBER}"),
    EntityType(
        "street",
        "",
        rf"\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER}",
    ),
    EntityType(
        NAME, rf"(?=\p{{Lu}})(?:{_TITLE}){{1,3}}", rf"{_SURNAME}(?: {_SURNAME})?"
    ),
    EntityType(
        NAME,
        "",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?:{_GIVEN_NAME} ){{1,2}}(?:\p{{Lu}}\. )?{_SURNAME}",
    ),
)

# Most text is plain lower-case words, which can only start a mention as a street prefix or an
# assignment target. Skip all others up front instead of trying every entity pattern on them.
ENTITY_PREFILTER = rf"(?>(?!\p{{Ll}}*+[,.]?+\s(?!=))|(?={_STREET_PREFIXES}))"
_ANY_ENTITY = "|".join(kind.lead + kind.value for kind in ENTITY_TYPES)
MENTION_PATTERN = f"{_STARTS}{ENTITY_PREFILTER}(?:{_ANY_ENTITY}){_ENDS}"


def build_mention_pattern(text: Column) -> Column:
    """Extend ``MENTION_PATTERN`` to match standalone parts of the person names in ``text``."""
    names = F.filter(
        F.transform(
            F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0), _classify_mention
        ),
        lambda mention: mention["kind"] == NAME,
    )
    name_parts = F.regexp_extract_all(
        F.array_join(names["value"], " "), F.lit(_CAPITALISED), 0
    )
    alternation = F.array_join(F.array_distinct(name_parts), "|")
    extension = F.regexp_replace(
        alternation, ".+", _escape_replacement(f"|{_STARTS}(?:$0){_ENDS}")
    )
    return F.concat(F.lit(MENTION_PATTERN), extension)


def extract_entities(text: Column, pattern: Column) -> Column:
    """Split the full text into ``(before, kind, value)`` structs.

    The last struct holds the trailing text and has a null ``kind``.
    """

    def split_mention(before: Column, mention: Column) -> Column:
        def build_entity(gap: Column, value: Column) -> Column:
            kind = mention["kind"].alias("kind")
            return F.struct(gap.alias("before"), kind, value.alias("value"))

        # Replace names part by part so "Anna Weber" and "Ms Weber" still refer to the same person.
        prefix = F.concat_ws("", before, mention["lead"])
        gaps = F.split(mention["value"], _CAPITALISED)
        name_parts = F.transform(
            F.regexp_extract_all(mention["value"], F.lit(_CAPITALISED), 0),
            lambda part, i: build_entity(
                F.when(i == 0, prefix).otherwise(F.get(gaps, i)), part
            ),
        )
        single_entity = F.array(build_entity(prefix, mention["value"]))
        return F.when(mention["kind"] == NAME, name_parts).otherwise(single_entity)

    mentions = F.transform(F.regexp_extract_all(text, pattern, 0), _classify_mention)
    return F.flatten(F.zip_with(F.split(text, pattern), mentions, split_mention))


def _classify_mention(mention: Column) -> Column:
    """Parse a mention into ``(kind, lead, value)``, defaulting to a standalone name part."""

    def build_struct(kind: str, lead: Column) -> Column:
        value = F.substr(mention, F.length(lead) + 1)
        return F.struct(
            F.lit(kind).alias("kind"), lead.alias("lead"), value.alias("value")
        )

    cases = (
        F.when(
            mention.rlike(rf"^{kind.lead}{kind.value}\z"),
            build_struct(kind.name, F.regexp_extract(mention, f"^{kind.lead}", 0)),
        )
        for kind in ENTITY_TYPES
    )
    return F.coalesce(*cases, build_struct(NAME, F.lit("")))


def _escape_replacement(replacement: str) -> str:
    return replacement.replace("\\", "\\\\")
