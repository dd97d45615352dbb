import functools
import json
from collections import Counter, namedtuple
from datetime import timedelta

from recordflow.schemas import USER_COLUMNS
from tests.support import records
from tests.support.records import EMPTY_USER, flatten, grouped, missing_paths

Request = namedtuple(
    "Request", "id run_id url time attempts body results error alone outcome"
)


def usable_results(attempt):
    if attempt.http_status is None or 400 <= attempt.http_status <= 599:
        return []
    try:
        body = json.loads(attempt.body or "", parse_float=records.RawJsonNumber)
    except ValueError:
        return []
    results = records.get_at_path(body, "results")
    return results if isinstance(results, list) else []


@functools.cache
def requests(tables):
    """Resolve fetch attempts into one record per request, ordered by request ID.

    ``alone`` is the request's outcome in isolation. ``outcome`` is the same, or "skipped" if an
    earlier invalid response aborted the run.
    """
    resolved, aborted_runs = [], set()
    for request_id, rows in sorted(
        grouped(tables.fetch_attempts, lambda a: a.request_id).items()
    ):
        rows.sort(key=lambda attempt: attempt.attempt)
        eligible_attempts = [attempt for attempt in rows if 1 <= attempt.attempt <= 3]
        success = next(filter(usable_results, eligible_attempts), None)
        if success:
            response = (success.attempt, success.body, usable_results(success), None)
            standalone_outcome = (
                "invalid" if missing_paths(usable_results(success)[0]) else "fetched"
            )
        else:
            status = eligible_attempts[-1].http_status if eligible_attempts else None
            error = (
                "network"
                if status is None
                else "status" if 400 <= status <= 599 else "body"
            )
            response = (3, None, [], error)
            standalone_outcome = "synthetic"
        first_attempt = rows[0]
        outcome = (
            "skipped" if first_attempt.run_id in aborted_runs else standalone_outcome
        )
        if standalone_outcome == "invalid":
            aborted_runs.add(first_attempt.run_id)
        metadata = (
            request_id,
            first_attempt.run_id,
            first_attempt.url,
            first_attempt.started_at,
        )
        resolved.append(Request(*metadata, *response, standalone_outcome, outcome))
    return resolved


def planned(run):
    duration = run.duration_s or 0
    interval = run.interval_s or 0
    return duration // interval if duration > 0 and interval > 0 else 0


def plan_poll_requests(tables):
    for run in tables.producer_runs:
        for step in range(planned(run)):
            due_at = run.started_at and run.started_at + timedelta(
                seconds=step * run.interval_s
            )
            yield run.run_id, step + 1, run.url, due_at


def fetch_with_retry(tables):
    for request in requests(tables):
        yield request.id, bool(
            request.results
        ), request.attempts, request.body, request.error


def unwrap_responses(tables):
    paths = ["gender", *records.REQUIRED_PATHS, "email", "login.uuid"]
    for request in requests(tables):
        if request.results:
            yield request.id, *(
                records.get_text_at_path(request.results[0], path) for path in paths
            )


def check_required_fields(tables):
    for request in requests(tables):
        if request.results:
            yield request.id, request.alone == "fetched", missing_paths(
                request.results[0]
            )


def normalize_users(tables):
    for row in tables.raw_users:
        if not missing_paths(row._asdict()):
            yield row.raw_id, *flatten(row._asdict())


def publish_messages(tables):
    for row in tables.flat_users:
        yield False, ",".join(USER_COLUMNS), *records.user_from_row(row)


def produce_users(tables):
    for request in requests(tables):
        user = (
            flatten(request.results[0]) if request.outcome == "fetched" else EMPTY_USER
        )
        yield request.id, request.run_id, request.outcome, *user


def produce_bulk_responses(tables):
    for request in requests(tables):
        for index, result in enumerate(request.results):
            is_valid = not missing_paths(result)
            yield request.id, index, is_valid, *(
                flatten(result) if is_valid else EMPTY_USER
            )


def full_cycle(tables):
    for request in requests(tables):
        if request.outcome == "synthetic":
            yield True, *EMPTY_USER
        elif request.outcome == "fetched":
            user = flatten(request.results[0])
            yield (
                (True, *EMPTY_USER)
                if records.is_synthetic(tables, user)
                else (False, *user)
            )


def scheduled_cycles(tables):
    by_run = grouped(tables.fetch_attempts, lambda attempt: attempt.run_id)
    run_dates = {
        run_id: min(a.started_at for a in rows).date()
        for run_id, rows in by_run.items()
    }
    running_total = 0
    for day, rows in sorted(
        grouped(requests(tables), lambda r: run_dates[r.run_id]).items()
    ):
        counts = Counter(request.outcome for request in rows)
        landed = counts["fetched"] + counts["synthetic"]
        running_total += landed
        yield day, counts["fetched"], counts["synthetic"], len(
            rows
        ) - landed, landed, running_total
