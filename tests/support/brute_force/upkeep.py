import hashlib
import zlib
from collections import Counter, namedtuple

from tests.support import records
from tests.support.brute_force.landing import distinct_messages
from tests.support.compare import comparable
from tests.support.records import decode, grouped, is_synthetic

Line = namedtuple("Line", "path number time text topic user")


def _has_text(row):
    return bool(row.line_text.strip(" \t\n\r\v\f"))


def _is_hidden(row):
    return any(segment.startswith(("_", ".")) for segment in row.file_path.split("/"))


def parse_data_lines(tables):
    return sorted(
        Line(*row, row.file_path.split("/")[0], decode(row.line_text))
        for row in tables.landed_lines
        if _has_text(row) and not _is_hidden(row)
    )


def read_landed_users(tables):
    for line in parse_data_lines(tables):
        yield line.path, line.number, line.topic, *line.user


def drop_replayed_files(tables):
    files = grouped(parse_data_lines(tables), lambda line: line.path)
    originals = {}
    for path in sorted(
        files, key=lambda path: (min(line.time for line in files[path]), path)
    ):
        topic = files[path][0].topic
        original = originals.setdefault(
            (topic, *(line.text for line in files[path])), path
        )
        yield path, topic, len(files[path]), original, original != path


def triage_leftover_files(tables):
    landed = {(line.topic, line.text) for line in parse_data_lines(tables)}
    for path, rows in grouped(
        filter(_is_hidden, tables.landed_lines), lambda row: row[0]
    ).items():
        topic, texts = path.split("/")[0], [
            row.line_text for row in rows if _has_text(row)
        ]
        unmatched_count = sum((topic, text) not in landed for text in texts)
        status = "salvage" if unmatched_count else "redundant" if texts else "marker"
        yield path, topic, len(texts), unmatched_count, status


def purge_synthetic_lines(tables):
    for path, lines in grouped(
        parse_data_lines(tables), lambda line: line.path
    ).items():
        removed_count = sum(is_synthetic(tables, line.user) for line in lines)
        action = {0: "untouched", len(lines): "deleted"}.get(removed_count, "rewritten")
        yield path, len(lines), removed_count, len(lines) - removed_count, action


def backfill_daily_table(tables):
    for message in distinct_messages(tables):
        yield *message[:4], message.msg_time.date(), *decode(message.msg_value)


def backfill_missing_messages(tables):
    unmatched_counts = Counter(
        (line.topic, comparable(line.user)) for line in parse_data_lines(tables)
    )
    for message in sorted(
        distinct_messages(tables), key=lambda m: (m.msg_time, *m[1:3])
    ):
        user = decode(message.msg_value)
        unmatched_counts[message.topic, comparable(user)] -= 1
        if unmatched_counts[message.topic, comparable(user)] < 0:
            yield *message[:3], *user


def erase_requested_people(tables):
    requests_by_key = grouped(
        filter(records.email_key, tables.erasure_requests), records.email_key
    )
    users = [*tables.flat_users, *(decode(m.msg_value) for m in tables.topic_messages)]
    user_keys = set(map(records.email_key, users)) - {None}
    keyed_paths = [
        (records.email_key(decode(r.line_text)), r.file_path)
        for r in tables.landed_lines
    ]
    for key, requests in requests_by_key.items():
        paths = [path for line_key, path in keyed_paths if line_key == key]
        first_requested_at = min(request.requested_at for request in requests)
        yield key, first_requested_at, len(paths), len(set(paths)), int(
            key in user_keys
        ), 0, 0
    paths = [path for key, path in keyed_paths if key not in requests_by_key]
    retained_user_count = len(user_keys - set(requests_by_key))
    yield None, None, len(paths), len(set(paths)), retained_user_count, len(
        paths
    ), retained_user_count


def recover_dead_letters(tables):
    for message in distinct_messages(tables):
        if decode(message.msg_value) != records.EMPTY_USER:
            continue
        text = (message.msg_value or b"").decode(errors="replace")
        value = records.parse_json_value(text)
        if isinstance(value, dict):
            repair, objects = "case", [value]
        elif isinstance(value, list):
            repair, objects = "unwrap", [
                item for item in value if isinstance(item, dict)
            ]
        else:
            parsed_prefixes = (
                records.parse_json_object(text[:n] + "}")
                for n, c in enumerate(text)
                if c == ","
            )
            repair, objects = (
                "close",
                [obj for obj in parsed_prefixes if obj is not None][-1:],
            )
        users = [
            records.user_from_pairs((k.lower(), v) for k, v in obj.pairs)
            for obj in objects
        ]
        users = [user for user in users if user != records.EMPTY_USER]
        yield from ((*message[:3], n, repair, *user) for n, user in enumerate(users, 1))
        if not users:
            yield *message[:3], 0, "none", *records.EMPTY_USER


def rekey_topics(tables):
    next_offsets = Counter()
    for message in sorted(
        distinct_messages(tables), key=lambda m: (m.msg_time, *m[1:3])
    ):
        key = records.email_key(decode(message.msg_value))
        value = message.msg_value
        partition = (zlib.crc32(key.encode()) if key else message.msg_offset) % 8
        digest = None if value is None else hashlib.md5(value).hexdigest()
        yield *message[:4], key, partition, next_offsets[
            message.topic, partition
        ], digest
        next_offsets[message.topic, partition] += 1
