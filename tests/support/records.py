"""Pure Python reference implementations of the record-level transformations."""

import functools
import hashlib
import json
import math
import re
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta, timezone

from recordflow.schemas import USER_COLUMNS

User = namedtuple("User", USER_COLUMNS, defaults=[None] * 9)
EMPTY_USER = User()
EPOCH = datetime.fromtimestamp(0, timezone.utc)

REQUIRED_PATHS = [
    "name.title",
    "name.first",
    "name.last",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.country",
    "location.postcode",
    "location.coordinates.latitude",
    "location.coordinates.longitude",
]
ABSENT = object()

_QUOTED_STRING_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*"|\'((?:[^\'\\]|\\.)*)\'')
_NON_FINITE = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


class RawJsonNumber(float):
    """A float that preserves its original JSON text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


class MultiValueJsonObject(dict):
    """A JSON object that retains all key-value pairs, including duplicate keys."""

    def __init__(self, pairs=()):
        super().__init__(pairs)
        self.pairs = pairs


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def to_microseconds(duration):
    return duration // timedelta(microseconds=1)


def floor_time(timestamp, seconds):
    return timestamp - (timestamp - EPOCH) % timedelta(seconds=seconds)


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, RawJsonNumber):
        return value.text
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_json_value(value):
    """Parse a message's first JSON value, allowing single quotes. Return None on failure."""

    def to_double_quoted(match):
        if match[1] is None:
            return match[0]
        escapes = {'"': '\\"', "\\'": "'"}
        return (
            '"'
            + re.sub(r'\\.|"', lambda token: escapes.get(token[0], token[0]), match[1])
            + '"'
        )

    text = value.decode(errors="replace") if isinstance(value, bytes) else value or ""
    try:
        normalized = _QUOTED_STRING_PATTERN.sub(to_double_quoted, text).lstrip(
            " \t\r\n"
        )
        return json.JSONDecoder(object_pairs_hook=MultiValueJsonObject).raw_decode(
            normalized
        )[0]
    except ValueError:
        return None


def parse_json_object(value):
    parsed = parse_json_value(value)
    return parsed if isinstance(parsed, dict) else None


def user_from_pairs(pairs):
    """Build a User from each key's last value, skipping non-null, non-numeric coordinates."""
    fields = {}
    for name, value in pairs:
        if name not in ("latitude", "longitude") or value is None:
            fields[name] = as_text(value)
        elif type(value) in (int, float) or value in _NON_FINITE:
            fields[name] = float(value)
    return User(*map(fields.get, USER_COLUMNS))


@functools.cache
def decode(value):
    return user_from_pairs((parse_json_object(value) or MultiValueJsonObject()).pairs)


def get_at_path(record, path):
    for key in path.split("."):
        if not isinstance(record, dict) or key not in record:
            return ABSENT
        record = record[key]
    return record


def get_text_at_path(record, path):
    value = get_at_path(record, path)
    return None if value is ABSENT else as_text(value)


def missing_paths(record):
    return ",".join(
        path for path in REQUIRED_PATHS if get_at_path(record, path) is ABSENT
    )


def pseudonym(postcode):
    return str(int.from_bytes(hashlib.md5(str(postcode).encode()).digest(), "big"))


def to_float(text):
    if text is None or not text.isascii() or re.search("[\x1c-\x1f]", text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def flatten(record):
    title, first, last, number, street, city, country, postcode, latitude, longitude = (
        get_text_at_path(record, path) for path in REQUIRED_PATHS
    )
    return User(
        f"{title}. {first} {last}",
        get_text_at_path(record, "gender"),
        f"{number}, {street}",
        city,
        country,
        pseudonym(postcode),
        to_float(latitude),
        to_float(longitude),
        get_text_at_path(record, "email"),
    )


def user_from_row(row):
    return User(*(getattr(row, name) for name in USER_COLUMNS))


def email_key(user):
    return (user.email or "").strip(" ").lower() or None


def on_globe(row):
    if row.latitude is None or row.longitude is None:
        return False
    return -90 <= row.latitude <= 90 and -180 <= row.longitude <= 180


def haversine_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    lat_term = math.sin((lat1 - lat2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(lat_term + lon_term)))


def is_synthetic(tables, user):
    identities, locations = _enumerate_synthetic_values(tables)
    return (user.name, user.gender, user.email) in identities and user[2:8] in locations


@functools.cache
def _enumerate_synthetic_values(tables):
    identities = {
        (
            f"{name.title}. {name.first_name} {surname}",
            name.gender,
            f"{name.first_name}.{surname}{number}@example.com".lower(),
        )
        for name in tables.fallback_names
        for (surname,) in tables.fallback_surnames
        for number in range(10, 100)
    }
    locations = {
        (
            f"{number}, {place.street}",
            place.city,
            place.country,
            pseudonym(place.postcode),
            to_float(place.latitude),
            to_float(place.longitude),
        )
        for place in tables.fallback_places
        for number in range(1, 1000)
    }
    return identities, locations
