"""Recover user records from messages that fail to decode. Missing values are never inferred."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.common import let
from recordflow.functions.json_text import FAULT, parse_checked
from recordflow.functions.users import is_empty_user
from recordflow.operators.codec import decode
from recordflow.schemas import (
    INT,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    TEXT,
    USER_SCHEMA,
    concat_schemas,
    select_fields,
    struct_of,
)
from recordflow.sinks.commits import CommitFolder
from recordflow.sinks.files import append_json_lines

_COORDINATES = ("latitude", "longitude")
_OUTPUT_SCHEMA = concat_schemas(
    select_fields(MESSAGE_SCHEMA, *POSITION_COLUMNS, "msg_value"),
    struct_of(user_no=INT, repair=TEXT),
    USER_SCHEMA,
)


@dataclass(frozen=True)
class Recovery:
    """Commits each labelled run once, as JSON Lines in ``users`` and ``dead_letters`` folders."""

    root: str

    def run(self, messages: DataFrame, label: str = "all") -> None:
        """Repair messages or earlier dead letters, unless ``label`` is already committed."""
        output = F.when(F.col("user_no") > 0, "users").otherwise("dead_letters")
        results = repair(messages).withColumn("output", output)
        folder = CommitFolder(messages.sparkSession, self.root)
        folder.commit(
            label,
            lambda commit: append_json_lines(results, commit.path, folders=["output"]),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return CommitFolder(spark, self.root).read(_OUTPUT_SCHEMA, "json")


def repair(messages: DataFrame) -> DataFrame:
    """Extract the users from each distinct malformed message, numbered from 1 in ``user_no``.

    ``repair`` is ``case`` for an object with differently cased keys, ``unwrap`` for an array of
    objects, and ``close`` for a truncated object, whose complete fields are kept. An unrecoverable
    message keeps its ``msg_value`` in a single row with ``user_no`` 0 and repair ``none``.
    """
    malformed = decode(messages, keep=[*POSITION_COLUMNS, "msg_value"]).where(
        is_empty_user()
    )
    text = F.make_valid_utf8(F.col("msg_value").cast("string"))
    method = F.col("repair")
    is_array = text.rlike(r"\A\s*\[") & F.from_json(text, "array<string>").isNotNull()
    candidates = (
        F.when(method == "case", F.array(text))
        .when(method == "unwrap", _extract_json_objects(text))
        .otherwise(F.array(_repair_truncated_json(text)))
    )
    users = F.filter(
        F.transform(candidates, _parse_user), lambda user: F.to_json(user) != "{}"
    )
    is_unrecoverable = F.col("place").isNull()
    return (
        malformed.select(*POSITION_COLUMNS, "msg_value")
        .distinct()
        .withColumn(
            "repair", F.when(_is_json_object(text), "case").when(is_array, "unwrap")
        )
        .select("*", F.posexplode_outer(users).alias("place", "user"))
        .select(
            *POSITION_COLUMNS,
            F.when(is_unrecoverable, F.col("msg_value")).alias("msg_value"),
            F.zeroifnull(F.col("place") + 1).alias("user_no"),
            F.when(is_unrecoverable, "none")
            .otherwise(F.coalesce(method, F.lit("close")))
            .alias("repair"),
            "user.*",
        )
    )


def _is_json_object(text: Column) -> Column:
    return (
        text.rlike(r"\A\s*\{")
        & parse_checked(text, select_fields(USER_SCHEMA, "name"))[FAULT].isNull()
    )


def _extract_json_objects(json_array: Column) -> Column:
    # To tell objects from strings, add a space after each "{": parsing keeps it only in strings.
    padded = F.regexp_replace(json_array, r"\{|\\u007[bB]", "$0 ")
    elements, probes = (
        F.from_json(text, "array<string>") for text in (json_array, padded)
    )
    return F.zip_with(
        elements, probes, lambda text, probe: F.when(probe.rlike(r"\A\{[^ ]"), text)
    )


def _repair_truncated_json(text: Column) -> Column:
    """Append a closing brace to the longest prefix before a comma that yields a valid object."""

    def try_prefix(acc: Column, comma_count: Column) -> Column:
        prefix = F.call_function("substring_index", text, F.lit(","), comma_count)
        candidate = F.concat(prefix, F.lit("}"))
        return F.coalesce(acc, F.when(_is_json_object(candidate), candidate))

    comma_counts = F.sequence(F.regexp_count(text, F.lit(",")), F.lit(0))
    return F.aggregate(comma_counts, F.lit(None).cast("string"), try_prefix)


def _parse_user(text: Column) -> Column:
    """Parse a JSON object into a user struct, matching keys case-insensitively (ASCII)."""
    normalized = text
    for name in _COORDINATES:
        char_patterns = (
            rf"(?:{c}|\\u00(?:{ord(c):x}|{ord(c.upper()):x}))" for c in name
        )
        key_pattern = "(?i)([\"'])" + "".join(char_patterns) + r"\1"
        normalized = F.regexp_replace(normalized, key_pattern, f"$1{name}$1")
    coordinates = F.from_json(normalized, select_fields(USER_SCHEMA, *_COORDINATES))

    def build_user_struct(entries: Column) -> Column:
        def get_last_value(name: str) -> Column:
            matches = F.filter(entries, lambda entry: F.lower(entry["key"]) == name)
            return F.try_element_at(matches, F.lit(-1))["value"]

        values = {
            n: coordinates[n] if n in _COORDINATES else get_last_value(n)
            for n in USER_SCHEMA.names
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    return let(
        F.map_entries(F.from_json(text, "map<string, string>")), build_user_struct
    )
