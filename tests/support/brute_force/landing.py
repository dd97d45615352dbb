from tests.support.records import EMPTY_USER, decode


def distinct_messages(tables):
    return list({message[:3]: message for message in tables.topic_messages}.values())


def saved_offsets(tables):
    committed = [row for row in tables.checkpoint_offsets if row.committed_at]
    committed.sort(key=lambda row: row.end_offset)
    return {(row.topic, row.msg_partition): row.end_offset for row in committed}


def decode_messages(tables):
    for message in tables.topic_messages:
        yield *message[:3], *decode(message.msg_value)


def land_users(tables):
    return [decode(message.msg_value) for message in tables.topic_messages]


def land_from_saved_offsets(tables):
    committed = saved_offsets(tables)
    return [
        row
        for row in decode_messages(tables)
        if row[2] >= committed.get(row[:2], row[2])
    ]


def land_any_schema(tables):
    return tables.events


def land_with_dead_letters(tables):
    for message in tables.topic_messages:
        payload = message.msg_value
        if decode(payload) != EMPTY_USER:
            yield *message[:3], None, None, *decode(payload)
        else:
            payload_hex = None if payload is None else payload.hex().upper()
            yield *message[:3], (
                "unreadable" if payload else "empty"
            ), payload_hex, *EMPTY_USER


def stream_drop_redeliveries(tables):
    for message in distinct_messages(tables):
        yield *message[:4], *decode(message.msg_value)
