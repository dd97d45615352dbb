"""Generate small edge-case tables with ties, nulls, duplicates and skewed keys.

All data is synthetic, including the people, the addresses and the deliberately malformed JSON.
"""

import hashlib
import json
import math
import random
from datetime import datetime, timedelta, timezone

from recordflow.schemas import USER_COLUMNS

START = datetime(2025, 3, 8, 22, 0, tzinfo=timezone.utc)

TOPICS = ["main"] * 5 + [
    "007",
    "Main",
    "a b/c=d%20*",
    "",
    "тема",
    "__HIVE_DEFAULT_PARTITION__",
]
URLS = ["https://one.example/?n=1"] * 3 + ["https://ONE.example/?n=1", ""]

NAMES = [
    {"first_name": "Ada", "title": "Ms", "gender": "female"},
    {"first_name": "Mary Jo", "title": "Dr", "gender": "female"},
    {"first_name": "Éva", "title": "Ms", "gender": "female"},
    {"first_name": "Bo", "title": "Mr", "gender": "male"},
]
SURNAMES = [{"last_name": "Quill"}, {"last_name": "van Ost"}]
_PLACE_COLUMNS = ("city", "country", "street", "postcode", "latitude", "longitude")
PLACES = [
    dict(zip(_PLACE_COLUMNS, ("Alby", "Norland", "Kiln Row", "0420", "60.5", "10.25"))),
    dict(
        zip(
            _PLACE_COLUMNS,
            ("Alby", "Norland", "Mill, Upper", "AB1 2C", "-1e1", " 7_0.5"),
        )
    ),
]

_FULL_NAMES = [
    "Ms. Ann Lee",
    "Ms. Anne Lee",
    "Ms. Ann Le",
    "ms. ann lee",
    "Ms. Nan Lee",
    "Mr. Tom Ray",
    "Ms. Zoë Lee",
    "Ms. Zoë Lee",
    "Ms. 😀 Lee",
    "Ms. 😁😁 Lee",
    "None. Ann Lee",
    "Ms. Nones",
    "",
    "a",
    "ab",
    "ba",
    "abcd",
    'Dr. "Q" \\ O\'Hara\r\n',
    "x" * 900,
    "x" * 899 + "y",
    None,
]
_EMAILS = [
    *["hot@example.org"] * 14,
    " Hot@Example.org ",
    "\thot@example.org",
    "a@b@c",
    "@x",
    "x@y\n",
    "É@x",
    "é@x",
    "",
    "  ",
    None,
    *(f"user{number}@example.net" for number in range(14)),
]
_COORDINATES = [
    *[
        (10.0, 20.0),
        (10.01, 20.01),
        (10.07, 20.07),
        (10.13, 20.0),
        (-0.0, 0.0),
        (0.0, -0.0),
    ]
    * 2,
    (-0.01, -0.01),
    (90.0, 0.0),
    (89.95, 170.0),
    (-90.0, 180.0),
    (5.0, 179.99),
    (5.0, -180.0),
    (91.0, 0.0),
    (math.nan, 1.0),
    (math.inf, -math.inf),
    (None, 3.0),
    (40.0, None),
    (45.0, 45.0),
]
_NATIONS = ["Norland"] * 6 + [
    "norland",
    "",
    None,
    "1",
    "a/b=c%",
    "Éire",
    "_x",
    "N" * 300,
]
_POSTCODES = ["0420", "420", "AB1 2C", "", "None", "123456", "ZZ9"]
_NUMERIC_STRINGS = [
    "1.5",
    " -.5e1\t",
    "8.",
    "1_0.5",
    "1__0",
    "4.5d",
    "0x1p4",
    "12,75",
    "-nan",
    "+INF",
    "",
]

_EDGE_CASE_VALUES = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b"ping",
    b'[{"name":"a"}]',
    b'{"name":"a","zip":',
    b"{'name':'a'}",
    b'{"name":"a"}{"name":"b"}',
    b'{"Name":"a","":1}',
    b'{"name":"\xff\xfeb"}',
    b'{"name":"a","name":null}',
    b'{"city":null,"city":"b"}',
    b'{"zip":123,"latitude":1}',
    b'{"latitude":"1.5"}',
    b'{"latitude":"NaN","longitude":"-Infinity"}',
    b'{"name":{"x": [1]}}',
    b'{"longitude":{"a":1},"gender":true}',
    b'{"extra":null}',
    b'{"latitude":-0.0}',
    b'{"latitude":"+INF","longitude":"-INF"}',
    b'{"latitude":"+Infinity"}',
    b'{"latitude":1.5,"latitude":"x"}',
    b'{"latitude":1.5,"latitude":null}',
    b'{"LATITUDE":2,"\\u004congitude":NaN,"City":{"Latitude":1},"ZIP":"a","Zip":"b"}',
    b'[{"Name":"a"},"{\\"name\\":\\"text\\"}",[{"name":"b"}],null,{},{"Name":"a"}] x',
    b"[]",
    b'{"name":"a, b","city":{"x":1,"y":2},"Zip":7,"email":{"p":1,"q":"r, s',
    b'{"name":"a, b',
    b'[{"name":"a","zip":1},{"na',
    b"{'name':'a','zip':",
    b'{"name":"\xff","zip"',
]
_EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    "{}",
    '{"results":null}',
    '{"results":[]}',
    "[1]",
    '{"results":{"a":1}}',
    '{"results":"[1]"}',
    '{"Results":[1]}',
    '{"results":[1',
    "{'results':[1]}",
    '{"results":[1]} x',
    '{"results":[1]}]',
    '{"results":[1]},{"results":[1]}',
    '[{"results":[1]}]',
    '{"results":[1],"results":"x"}',
    '{"results":[1],"results":null}',
    '{"results":[1],"results":[]}',
    '{"results":[1]},{"results":["end of body"]}',
    '{"results":[1]},{"seal":0}]}',
    '{"results":[1],1.50:2}',
    '{"results":[01.50]}',
]
_EDGE_CASE_RESULTS = [
    '{"results":[null]}',
    '{"results":7,"results":["x",{}]}',
    ' {"results":[[{}],2]}\n',
    json.dumps({"results": [json.dumps({"gender": "inside a string"})]}),
    '{"results":[{"gender":"first","gender":"\\"last\\""}]}',
    '{"results":[NaN,-Infinity]}',
]
_VALID_RESULT = (
    '"name":{"title":"Mx","first":"A","last":"B"},"location":{"street":{"number":1,"name":"S"},'
    '"city":"C","country":"N","postcode":1,"coordinates":{"latitude":2,"longitude":3}}'
)
_EDGE_CASE_FIELD_RESULTS = [
    _VALID_RESULT.replace('"latitude":2', '"latitude":0.0005'),
    *(
        _VALID_RESULT.replace('"postcode":1', f'"postcode": {literal} ')
        for literal in (
            "12345678.5",
            "1.50",
            "1e3",
            "0.12345678901234567890",
            '"a: 1.50,"',
            '"{}"',
        )
    ),
    *(
        f'{_VALID_RESULT},"name":{literal}'
        for literal in ('"x"', '""', "7", "[]", "null", '{"last":1}')
    ),
    f'"name":"x",{_VALID_RESULT}',
    f'{_VALID_RESULT},"name":{json.dumps(json.dumps({"title": 1, "first": 2, "last": 3}))}',
    _VALID_RESULT.replace('"city"', '"street":"plain","city"'),
]


def build(seed=7):
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    return {
        "fallback_names": NAMES,
        "fallback_surnames": SURNAMES,
        "fallback_places": PLACES,
        "postal_areas": _generate_areas(rng),
        "flat_users": _generate_flat_users(rng),
        "raw_users": _generate_raw_users(rng),
        "producer_runs": _generate_producer_runs(rng),
        "fetch_attempts": _generate_fetch_attempts(rng),
        "topic_messages": messages,
        "checkpoint_offsets": _generate_checkpoint_offsets(rng, messages),
        "batch_log": _generate_batch_log(rng),
        "landed_lines": _generate_landed_lines(rng, messages),
        "events": _generate_events(rng),
        "erasure_requests": _generate_erasure_requests(rng),
    }


def _hash_postcode(postcode):
    return str(int(hashlib.md5(postcode.encode()).hexdigest(), 16))


def _generate_timestamp(rng):
    seconds = rng.choice(
        [0, 0, 60, 120, 121, 300, 899, 900, 3600, 7199, 7200, 7230, 100_000]
    )
    return START + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 1, 999_999])
    )


def _add_duplicates(rng, rows):
    with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_user(rng):
    if rng.random() < 0.06:
        return dict.fromkeys(USER_COLUMNS)
    if rng.random() < 0.2:
        values = ("Dr. Mary Jo van Ost", "female", "12, Mill, Upper", "Alby", "Norland")
        email = "mary jo.van ost10@example.com"
        synthetic = dict(
            zip(USER_COLUMNS, (*values, _hash_postcode("AB1 2C"), -10.0, 70.5, email))
        )
        near_misses = [
            *({"address": f"{number}, Mill, Upper"} for number in ("012", "0", "1000")),
            *({"email": email.replace("10", number)} for number in ("09", "100", "")),
            {"gender": "male"},
            {"zip": None},
            {"latitude": 60.5},
            {"email": email + "\n"},
        ]
        return {**synthetic, **rng.choice([{}] * 10 + near_misses)}
    values = (
        rng.choice(_FULL_NAMES),
        rng.choice(["female", "female", "male", "", None]),
        rng.choice(
            ["1, Kiln Row"] * 4 + ["None, Kiln Row", "2, Long " + "way " * 900, None]
        ),
        rng.choice(["Alby"] * 4 + ["alby", "", None, "Bree", "Čas", "😀", "￮"]),
        rng.choice(_NATIONS),
        rng.choice(
            [_hash_postcode("0420")] * 6
            + [*map(_hash_postcode, _POSTCODES), "12\n", "٣", "", None]
        ),
        *rng.choice(_COORDINATES),
        rng.choice(_EMAILS),
    )
    return dict(zip(USER_COLUMNS, values))


def _generate_flat_users(rng):
    users = [_generate_user(rng) for _ in range(420)]
    for index in range(60):
        name_and_address = {
            "name": f"Mx. Link {index // 2}",
            "address": "9, Chain Way",
            "zip": "1",
        }
        users.append(
            {**name_and_address, "email": f"link{(index + 1) // 2}@example.org"}
        )
    ids = rng.sample(range(-50, 2000), len(users))
    return [
        {
            "record_id": record_id,
            "seen_at": rng.choice([_generate_timestamp(rng)] * 9 + [None]),
            **user,
        }
        for record_id, user in zip(ids, users)
    ]


def _generate_areas(rng):
    points = _COORDINATES + [
        (10.1, 20.0),
        (9.9, 20.0),
        (5.0, -179.9),
        (45.2249, 45.0),
        (89.9, -10.0),
    ]
    return [
        {
            "area_id": 100 - index,
            "country": rng.choice(["Norland", "norland", ""]),
            "city": rng.choice(["Alby", "Bree"]),
            "postcode": rng.choice(_POSTCODES[:4]),
            "latitude": latitude,
            "longitude": longitude,
        }
        for index, (latitude, longitude) in enumerate(points)
        if (latitude, longitude) not in ((10.0, 20.0), (45.0, 45.0), (5.0, 179.99))
    ]


def _generate_raw_user(rng):
    return {
        "gender": rng.choice(["female", "", None]),
        "name": {
            "title": rng.choice(["Ms", None]),
            "first": rng.choice([" Zoë", "😀"]),
            "last": "L\n",
        },
        "location": {
            "street": {
                "number": rng.choice(["007", None]),
                "name": rng.choice(['"A"', None]),
            },
            "city": rng.choice(["Bree", None]),
            "country": rng.choice(_NATIONS),
            "postcode": rng.choice([*_POSTCODES, None]),
            "coordinates": {
                "latitude": rng.choice(_NUMERIC_STRINGS),
                "longitude": rng.choice(["1e999", None]),
            },
        },
        "email": rng.choice(_EMAILS),
        "login": rng.choice(
            [{"uuid": "offline-1"}, {"uuid": "a"}, {"uuid": None}, None]
        ),
    }


def _corrupt_field(rng, user, replacements):
    location = user["location"]
    struct_fields = [
        (user, "name"),
        (user, "location"),
        (location, "street"),
        (location, "coordinates"),
    ]
    parent, key = rng.choice(struct_fields)
    parent[key] = rng.choice(replacements)


def _generate_raw_users(rng):
    users = [
        {
            "raw_id": index - 5,
            "fetched_at": _generate_timestamp(rng),
            **_generate_raw_user(rng),
        }
        for index in range(120)
    ]
    for user in users[3::8]:
        _corrupt_field(rng, user, [None])
    return _add_duplicates(rng, users)


def _generate_response_body(rng):
    users = [_generate_raw_user(rng) for _ in range(rng.choice([1, 1, 3]))]
    for user in users:
        location = user["location"]
        if rng.random() < 0.4:
            location["postcode"], location["street"]["number"] = 420, 17
            location["coordinates"]["latitude"] = rng.choice([-3.25, 10.0, 4])
        if rng.random() < 0.03:
            del location[rng.choice(["city", "postcode"])], user["name"]["last"]
        elif rng.random() < 0.04:
            _corrupt_field(rng, user, [None, "plain text", "", [], 5, {}])
    return json.dumps({"info": {"results": len(users)}, "results": users})


def _generate_fetch_attempts(rng):
    rows = []
    for request_id in range(-3, 260):
        run_id = rng.choice([1, 1, 1, *range(2, 8), request_id // 10])
        for attempt in rng.sample(range(0, 6), rng.choice([1, 2, 3, 4])):
            rows.append(
                {
                    "request_id": request_id,
                    "attempt": attempt,
                    "run_id": rng.choice([run_id] * 9 + [99]),
                    "url": rng.choice(URLS),
                    "started_at": _generate_timestamp(rng) + timedelta(days=run_id % 3),
                    "elapsed_ms": rng.choice([None, 0, 5, rng.randrange(10_000)]),
                    "http_status": rng.choice([200] * 8 + [None, 399, 400, 599, 600]),
                    "net_error": rng.choice([None, "reset"]),
                    "body": rng.choice(
                        [_generate_response_body(rng)] * 90
                        + _EDGE_CASE_BODIES * 2
                        + _EDGE_CASE_RESULTS
                    ),
                }
            )
    edge_case_field_bodies = [
        f'{{"results":[{{{result}}}]}}' for result in _EDGE_CASE_FIELD_RESULTS
    ]
    valid_prefix = f'{{"results":[{{{_VALID_RESULT}}}]'
    invalid_bodies = [
        valid_prefix + suffix for suffix in (',"results":"x"}', "} x", "}]}", "},{}")
    ]
    for request_id, body in enumerate(
        edge_case_field_bodies
        + invalid_bodies
        + _EDGE_CASE_BODIES
        + _EDGE_CASE_RESULTS,
        1000,
    ):
        single_attempt = {
            "request_id": request_id,
            "run_id": request_id,
            "attempt": 1,
            "http_status": 200,
        }
        rows.append({**rows[0], **single_attempt, "body": body})
    return _add_duplicates(rng, rows)


def _generate_producer_runs(rng):
    return [
        {
            "run_id": run_id,
            "topic": rng.choice(TOPICS[:7]),
            "url": rng.choice(URLS),
            "scheduled_at": _generate_timestamp(rng),
            "try_number": 1,
            "started_at": rng.choice([_generate_timestamp(rng)] * 4 + [None]),
            "duration_s": rng.choice([120, 125, 125, 5, 0, -120, None]),
            "interval_s": rng.choice([10, 10, 10, 1, 0, -10, None]),
        }
        for run_id in range(60)
    ]


def _generate_messages(rng):
    rows, next_offsets = [], {}
    for _ in range(600):
        partition = (rng.choice(TOPICS), rng.choice([0, 0, 0, 3]))
        offset = next_offsets.get(partition, rng.choice([0, 60, -70, 5_000_000_000]))
        next_offsets[partition] = offset + rng.choice([1] * 12 + [2, 64, 200])
        payload = json.dumps(
            _generate_user(rng), ensure_ascii=rng.random() < 0.5
        ).encode()
        rows.append(
            {
                "topic": partition[0],
                "msg_partition": partition[1],
                "msg_offset": offset,
                "msg_time": _generate_timestamp(rng),
                "msg_time_type": 0,
                "msg_value": (
                    payload if rng.random() < 0.65 else rng.choice(_EDGE_CASE_VALUES)
                ),
            }
        )
    for offset, value in enumerate(_EDGE_CASE_VALUES):
        rows.append(
            {**rows[0], "msg_partition": 5, "msg_offset": offset, "msg_value": value}
        )
    return _add_duplicates(rng, rows)


def _generate_checkpoint_offsets(rng, messages):
    rows = []
    for batch_id, message in enumerate(rng.sample(messages, 70)):
        start = message["msg_offset"] - rng.choice([0, 5, 5000])
        rows.append(
            {
                "topic": message["topic"],
                "batch_id": batch_id,
                "msg_partition": message["msg_partition"],
                "start_offset": start,
                "end_offset": start + rng.choice([-1, 0, 1, 3, 12, 90]),
                "planned_at": _generate_timestamp(rng),
                "committed_at": rng.choice([_generate_timestamp(rng)] * 3 + [None]),
            }
        )
    large_range = {
        "topic": "Main",
        "msg_partition": 0,
        "start_offset": -(2**40),
        "end_offset": 70,
    }
    rows.append({**rows[0], **large_range, "batch_id": 70, "committed_at": START})
    return rows + [
        {**row, "msg_partition": 9, "planned_at": _generate_timestamp(rng)}
        for row in rows[:12]
    ]


def _generate_batch_log(rng):
    rows = {}
    for _ in range(260):
        row = {
            "topic": rng.choice(TOPICS[:7]),
            "batch_id": rng.randrange(6),
            "batch_at": _generate_timestamp(rng),
            "writer": rng.choice(["service", "scheduled", "Service"]),
        }
        for phase in rng.sample(["start", "done", "done", "Done"], 2):
            seconds = rng.choice([0, 0, 1, 60, 900, 901, -30])
            logged_at = row["batch_at"] + timedelta(seconds=seconds)
            details = {
                "phase": phase,
                "record_count": rng.randrange(9),
                "logged_at": logged_at,
            }
            rows[(*row.values(), phase)] = {**row, **details}
    return _add_duplicates(rng, list(rows.values()))


def _generate_landed_lines(rng, messages):
    edge_case_lines = [
        "{}",
        "{}",
        "",
        " \t\x0b",
        " ",
        '{"name":"cut',
        '{"name":\r\n"a"}',
        "﻿{}",
    ]
    rows, texts = [], []
    for file_index in range(70):
        topic = rng.choice(TOPICS)
        payloads = [
            m["msg_value"] for m in messages if m["topic"] == topic and m["msg_value"]
        ]
        if not texts or rng.random() < 0.6:
            pool = [
                value.decode(errors="replace") for value in payloads[:25]
            ] + edge_case_lines
            texts = rng.choices(
                pool + ['{"latitude":0.0}'], k=rng.choice([1, 1, 2, 4, 4, 40])
            )
        elif rng.random() < 0.3:
            texts = texts[::-1]
        path_prefix = rng.choice(
            ["", "", "", "", "", "sub_dir/", "_temporary/0/", ".", "healthcheck/_"]
        )
        modified_at, step = _generate_timestamp(rng), rng.choice([1, 3])
        rows += [
            {
                "file_path": f"{topic}/{path_prefix}part-{file_index}.json",
                "line_no": index * step + 1,
                "modified_at": rng.choice(
                    [modified_at] * 9 + [_generate_timestamp(rng)]
                ),
                "line_text": text,
            }
            for index, text in enumerate(texts)
        ]
    rng.shuffle(rows)
    return rows


def _generate_events(rng):
    times = [
        datetime(2025, 9, 28, 2, 50, 0, 123_456),
        datetime(1500, 1, 1),
        datetime.max,
        None,
    ]
    rows = [
        {
            "event_id": index // 2,
            "ts": rng.choice(times),
            "user_id": rng.choice([2**63 - 1, None]),
            "event_type": rng.choice(["", "a\nb ", "\x00😀", None]),
            "value": rng.choice([0.1, 5e-324, math.nan, math.inf, -math.inf, None]),
            "props": rng.choice(['{"k": 1}', '{"k":', "null", None]),
        }
        for index in range(60)
    ]
    return _add_duplicates(rng, rows)


def _generate_erasure_requests(rng):
    emails = [
        "HOT@example.org ",
        "hot@example.org",
        "É@x",
        "%@x",
        "a@b@c",
        "",
        " ",
        None,
    ]
    rows = [
        {"erasure_id": n, "email": e, "requested_at": _generate_timestamp(rng)}
        for n, e in enumerate(emails)
    ]
    return _add_duplicates(rng, rows)
