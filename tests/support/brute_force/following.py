from datetime import timedelta

from tests.support import records
from tests.support.brute_force.upkeep import parse_data_lines
from tests.support.records import EMPTY_USER, decode, floor_time, grouped


def upsert_user_directory(tables):
    entries = [
        (
            (row.seen_at is not None, row.seen_at, 0, row.record_id),
            "archive",
            records.user_from_row(row),
        )
        for row in tables.flat_users
    ] + [
        ((True, message.msg_time, 1, message[:3]), "topic", decode(message.msg_value))
        for message in tables.topic_messages
    ]
    entries.sort(key=lambda entry: entry[0])
    latest_by_email = {
        records.email_key(user): (sort_key[1], source, *user)
        for sort_key, source, user in entries
    }
    return [(key, *row) for key, row in latest_by_email.items() if key]


def stream_landed_to_table(tables):
    return [
        (*line[:3], *line.user)
        for line in parse_data_lines(tables)
        if line.user != EMPTY_USER
    ]


def stream_throughput_windows(tables):
    windows = grouped(
        tables.topic_messages, lambda m: (m.topic, floor_time(m.msg_time, 300))
    )
    for window, messages in windows.items():
        sizes = [len(message.msg_value or b"") for message in messages]
        yield *window, len(sizes), sum(sizes), max(sizes)


def stream_bad_message_alerts(tables):
    windowed_rows = [
        (
            m.topic,
            floor_time(m.msg_time, 300) - timedelta(minutes=offset),
            decode(m.msg_value),
        )
        for m in tables.topic_messages
        for offset in (0, 5, 10)
    ]
    for window, rows in grouped(windowed_rows, lambda row: row[:2]).items():
        n_malformed = sum(row[2] == EMPTY_USER for row in rows)
        if 10 <= len(rows) <= 5 * n_malformed:
            yield *window, len(rows), n_malformed, n_malformed / len(rows)


def stream_producer_sessions(tables):
    for topic, messages in grouped(tables.topic_messages, lambda m: m.topic).items():
        sessions = []
        for event_time in sorted(message.msg_time for message in messages):
            if not sessions or event_time - sessions[-1][-1] > timedelta(seconds=60):
                sessions.append([])
            sessions[-1].append(event_time)
        yield from ((topic, times[0], times[-1], len(times)) for times in sessions)


def stream_area_totals(tables):
    areas = sorted(tables.postal_areas, key=lambda area: -area.area_id)
    area_lookup = {
        (area.country, records.pseudonym(area.postcode)): area[:3] for area in areas
    }
    by_area = grouped(
        tables.topic_messages,
        lambda m: area_lookup.get(decode(m.msg_value)[4:6], (None,) * 3),
    )
    for area, messages in by_area.items():
        yield *area, len(messages), max(message.msg_time for message in messages)


def stream_unfinished_writes(tables):
    log_entries = [
        entry for entry in tables.batch_log if entry.phase in ("start", "done")
    ]
    writes = grouped(
        log_entries,
        lambda entry: (entry.topic, entry.batch_id, entry.writer, entry.batch_at),
    )
    for write_key, entries in writes.items():
        phase_times = {entry.phase: entry.logged_at for entry in entries}
        if len(phase_times) == 1:
            yield *write_key, None, (
                "unfinished" if "start" in phase_times else "start_missing"
            )
        else:
            duration_us = records.to_microseconds(
                phase_times["done"] - phase_times["start"]
            )
            yield *write_key, duration_us, (
                "overdue" if duration_us > 900_000_000 else "finished"
            )
