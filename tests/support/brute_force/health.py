import itertools
from collections import Counter
from datetime import timedelta

from recordflow.schemas import USER_COLUMNS
from tests.support.brute_force.landing import distinct_messages, saved_offsets
from tests.support.brute_force.producing import planned, requests, usable_results
from tests.support.brute_force.upkeep import parse_data_lines
from tests.support.records import (
    decode,
    floor_time,
    grouped,
    to_microseconds,
    parse_json_object,
)


def _group_by_partition(tables):
    return grouped(
        sorted(distinct_messages(tables), key=lambda m: m[:3]), lambda m: m[:2]
    )


def consumer_lag(tables):
    committed = saved_offsets(tables)
    partitions = _group_by_partition(tables)
    for key in {
        *partitions,
        *((r.topic, r.msg_partition) for r in tables.checkpoint_offsets),
    }:
        messages = partitions[key]
        pending = [
            m for m in messages if m.msg_offset >= committed.get(key, m.msg_offset)
        ]
        yield (
            *key,
            committed.get(key),
            messages[-1].msg_offset + 1 if messages else None,
            len(pending),
            sum(len(message.msg_value or b"") for message in pending),
            min((message.msg_time for message in pending), default=None),
        )


def expiring_backlog(tables):
    committed = saved_offsets(tables)
    pending = [
        m for m in distinct_messages(tables) if m[2] >= committed.get(m[:2], m[2])
    ]
    for topic, messages in grouped(pending, lambda message: message.topic).items():
        expiry_times = sorted(
            message.msg_time + timedelta(days=7) for message in messages
        )
        for day, times in grouped(expiry_times, lambda time: time.date()).items():
            yield topic, day, times[0], len(times), sum(
                time.date() <= day for time in expiry_times
            )


def offset_gaps(tables):
    committed = saved_offsets(tables)
    for key, messages in _group_by_partition(tables).items():
        offsets = [message.msg_offset for message in messages]
        if committed.get(key, offsets[0]) < offsets[0]:
            yield *key, committed[key], offsets[0] - 1, offsets[0] - committed[
                key
            ], "expired"
        for low, high in itertools.pairwise(offsets):
            if high - low > 1:
                yield *key, low + 1, high - 1, high - low - 1, "hole"


def landing_latency(tables):
    offset_ranges = grouped(
        tables.checkpoint_offsets, lambda row: (row.topic, row.msg_partition)
    )
    for topic, messages in grouped(
        distinct_messages(tables), lambda m: m.topic
    ).items():
        latencies = []
        for message in messages:
            commit_times = [
                row.committed_at
                for row in offset_ranges[message[:2]]
                if row.committed_at
                and row.start_offset <= message.msg_offset < row.end_offset
            ]
            if commit_times:
                latencies.append(to_microseconds(min(commit_times) - message.msg_time))
        latencies.sort()
        percentiles = [
            latencies[-(-len(latencies) * p // 100) - 1] if latencies else None
            for p in (50, 95, 100)
        ]
        yield topic, len(latencies), len(messages) - len(latencies), *percentiles


def late_messages(tables):
    lateness_by_topic = {}
    for (topic, _), messages in _group_by_partition(tables).items():
        times = [message.msg_time for message in messages]
        delays = [
            to_microseconds(max_time - time)
            for max_time, time in zip(itertools.accumulate(times, max), times)
        ]
        lateness_by_topic.setdefault(topic, []).extend(delays)
    for topic, delays in lateness_by_topic.items():
        late_counts = [
            sum(delay > threshold_s * 10**6 for delay in delays)
            for threshold_s in (0, 60, 3600, 86_400)
        ]
        yield topic, len(delays), *late_counts, max(delays)


def message_schema_drift(tables):
    fields = [
        (key, value, message)
        for message in distinct_messages(tables)
        for key, value in (parse_json_object(message.msg_value) or {}).items()
    ]
    for key, occurrences in grouped(fields, lambda field: field[0]).items():
        times = [message.msg_time for _, _, message in occurrences]
        non_null = [message for _, value, message in occurrences if value is not None]
        yield (
            key,
            key in USER_COLUMNS,
            len(occurrences),
            len({message.topic for _, _, message in occurrences}),
            len(occurrences) - len(non_null),
            sum(
                decode(message.msg_value)._asdict().get(key) is None
                for message in non_null
            ),
            min(times),
            max(times),
        )


def reconcile_batches(tables):
    batches = grouped(tables.checkpoint_offsets, lambda row: row[:2])
    batch_times = [
        (min(row.planned_at for row in rows), key) for key, rows in batches.items()
    ]
    by_topic = grouped(batch_times, lambda batch: batch[1][0])
    landed_counts = Counter()
    logged_counts = Counter()
    for line in parse_data_lines(tables):
        prior_batches = [
            batch for batch in by_topic[line.topic] if batch[0] <= line.time
        ]
        if prior_batches:
            landed_counts[max(prior_batches)[1]] += 1
    for line in set(tables.batch_log):
        if line.phase == "done":
            logged_counts[line[:2]] += line.record_count
    for key, rows in batches.items():
        expected = sum(row.end_offset - row.start_offset for row in rows)
        actual = landed_counts[key]
        is_committed = all(row.committed_at for row in rows)
        status = (
            "ok" if actual == expected else "short" if actual < expected else "surplus"
        )
        yield *key, expected, is_committed, logged_counts[key], actual, status


def concurrent_writers(tables):
    completed_writes = {line for line in tables.batch_log if line.phase == "done"}
    for writes in grouped(completed_writes, lambda line: line.topic).values():
        for write in writes:
            overlap_count = sum(
                write.writer != other.writer
                and write.batch_at < other.logged_at
                and other.batch_at < write.logged_at
                for other in writes
            )
            if overlap_count:
                yield write.topic, write.batch_id, write.writer, write.batch_at, write.logged_at, overlap_count


def fetch_health_by_hour(tables):
    for key, rows in grouped(
        requests(tables), lambda r: (r.url, floor_time(r.time, 3600))
    ).items():
        counts = Counter(
            min(request.attempts, 2) if request.results else 0 for request in rows
        )
        yield *key, len(rows), counts[1], counts[2], counts[0], counts[0] / len(rows)


def api_outages(tables):
    for url, rows in grouped(requests(tables), lambda request: request.url).items():
        failed = []
        for request in [*sorted(rows, key=lambda r: (r.time, r.id)), None]:
            if request and not request.results:
                failed.append(request)
                continue
            if len(failed) >= 3:
                recovered_at = request and request.time
                yield url, failed[0].id, failed[0].time, failed[-1].time, len(
                    failed
                ), recovered_at
            failed = []


def retry_yield(tables):
    attempts = {attempt for attempt in tables.fetch_attempts if attempt.attempt >= 1}
    successes = grouped(
        filter(usable_results, attempts), lambda attempt: attempt.request_id
    )
    for key, rows in grouped(
        attempts, lambda attempt: (attempt.url, attempt.attempt)
    ).items():
        required = [
            a
            for a in rows
            if all(s.attempt >= a.attempt for s in successes[a.request_id])
        ]
        success_count = sum(bool(usable_results(attempt)) for attempt in required)
        elapsed_ms = sum(attempt.elapsed_ms or 0 for attempt in rows)
        success_rate = success_count / len(required) if required else None
        yield *key, len(required), success_count, len(rows) - len(
            required
        ), elapsed_ms, success_rate


def run_completeness(tables):
    by_run = grouped(requests(tables), lambda request: request.run_id)
    for run in tables.producer_runs:
        outcomes = Counter(request.outcome for request in by_run[run.run_id])
        published = outcomes["fetched"] + outcomes["synthetic"]
        status_conditions = {
            "not_started": run.started_at is None,
            "aborted": outcomes["invalid"],
            "short": published < planned(run),
            "complete": True,
        }
        status = next(filter(status_conditions.get, status_conditions))
        yield run.run_id, run.topic, planned(run), outcomes.total(), published, status


def missed_schedule_slots(tables):
    interval = timedelta(minutes=5)
    for topic, runs in grouped(tables.producer_runs, lambda run: run.topic).items():
        started_slots = sorted(
            {floor_time(run.scheduled_at, 300) for run in runs if run.started_at}
        )
        for prev_slot, next_slot in itertools.pairwise(started_slots):
            if next_slot - prev_slot > interval:
                yield topic, prev_slot + interval, next_slot, (
                    next_slot - prev_slot
                ) // interval - 1
