"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.operators.codec import decode, encode
from recordflow.schemas import USER_SCHEMA, USER_COLUMNS
from tests.support.compare import assert_same_rows
from tests.support.records import EMPTY_USER, User
from tests.support.tables import create_df, collect_rows

texts = st.none() | st.text(max_size=8)
numbers = st.none() | st.floats()

DECODE_CASES = {
    b'{"name":"a","x":1}': User(name="a"),
    b'{"zip":123,"latitude":1}': User(zip="123", latitude=1.0),
    b'{"name":"a","latitude":"1.5","email":"e"}': User(name="a", email="e"),
    b'{"latitude":NaN,"longitude":"-Infinity"}': User(
        latitude=math.nan, longitude=-math.inf
    ),
    b'{"name":{"x": 1},"city":[true, null]}': User(name='{"x":1}', city="[true,null]"),
    b"{'name':'a'}": User(name="a"),
    b'{"name":"a","name":"b"}': User(name="b"),
    b'{"name":"a"}{"name":"b"}': User(name="a"),
    b'{"name":"a\xffb"}': User(name="a\ufffdb"),
    **dict.fromkeys(
        [b'{"Name":"a"}', b'{"name":"a","zip":', b'[{"name":"a"}]'], EMPTY_USER
    ),
    **dict.fromkeys([b"{}", b"null", b"nope", b"", None], EMPTY_USER),
}


def test_edge_case_messages_decode_to_one_row_each(spark):
    messages_df = create_df(
        spark, [(value,) for value in DECODE_CASES], "msg_value binary"
    )
    expected = [(value, *user) for value, user in DECODE_CASES.items()]
    assert_same_rows(decode(messages_df, keep=["msg_value"]), expected)


def test_encode_sets_null_key_and_preserves_null_fields(spark):
    (message,) = collect_rows(encode(create_df(spark, [User(zip="007")], USER_SCHEMA)))
    assert message.msg_key is None
    assert list(json.loads(message.msg_value).items()) == list(
        zip(USER_COLUMNS, User(zip="007"))
    )


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.tuples(*[texts] * 6, numbers, numbers, texts), min_size=15))
def test_encode_decode_round_trip(spark, users):
    assert_same_rows(decode(encode(create_df(spark, users, USER_SCHEMA))), users)


def test_round_trip_with_nested_schema_and_special_characters_in_field_names(spark):
    schema = "`a.b` array<int>, `x``y` struct<c: binary>"
    df = create_df(spark, [([1, None], {"c": b"\x00"})], schema)
    assert collect_rows(decode(encode(df, df.schema), df.schema)) == collect_rows(df)
