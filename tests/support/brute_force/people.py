import hmac
import itertools
import math
import re
from collections import Counter

from recordflow.schemas import USER_COLUMNS
from tests.support import records
from tests.support.records import email_key, grouped, on_globe, user_from_row


def filter_users_with_email_key(tables):
    return [row for row in tables.flat_users if email_key(row)]


def people(rows):
    return {email_key(row) for row in rows} - {None}


def components(nodes, get_neighbours):
    """Yield the nodes of each connected component, using breadth-first search."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component.extend(new_neighbours)
        yield component


def edit_distance(left, right):
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def profile_user_columns(tables):
    for column in USER_COLUMNS:
        values = [getattr(row, column) for row in tables.flat_users]
        non_null = [value for value in values if value is not None]
        counts = (column, len(values), len(values) - len(non_null))
        if column in ("latitude", "longitude"):
            finite = list(filter(math.isfinite, non_null))
            distinct = {"nan" if math.isnan(value) else value for value in non_null}
            min_max = min(finite, default=None), max(finite, default=None)
            yield *counts, len(distinct), len(non_null) - len(finite), None, *min_max
        else:
            max_length = max(map(len, non_null), default=None)
            yield *counts, len(set(non_null)), non_null.count(
                ""
            ), max_length, None, None


def validate_users(tables):
    for row in tables.flat_users:
        email = row.email
        error_flags = {
            "printed_null": "None"
            in re.split("[ ,.]", f"{row.name or ''} {row.address or ''}"),
            "bad_zip": not re.fullmatch("[0-9]{1,39}", row.zip or ""),
            "bad_coordinates": not on_globe(row),
            "bad_email": email is not None
            and not re.fullmatch(r"(?a)[^@\s]+@[^@\s]+", email),
        }
        is_empty = user_from_row(row) == records.EMPTY_USER
        errors = (
            "empty_record"
            if is_empty
            else ",".join(filter(error_flags.get, error_flags))
        )
        yield row.record_id, not errors, errors


def flag_synthetic_users(tables):
    for row in tables.flat_users:
        yield row.record_id, records.is_synthetic(tables, user_from_row(row))


def pseudonym_reversal_audit(tables):
    numeric_codes = [
        str(number).zfill(width) for width in range(1, 6) for number in range(10**width)
    ]
    sources = dict.fromkeys(["", "None", *numeric_codes], "guess")
    sources.update({area.postcode: "directory" for area in tables.postal_areas})
    reverse_lookup = {
        records.pseudonym(code): (code, source) for code, source in sources.items()
    }
    for value, count in Counter(row.zip for row in tables.flat_users).items():
        if value is not None:
            yield value, count, *reverse_lookup.get(value, (None, None))


def keyed_pseudonym_export(tables):
    def pseudonymize(text):
        if text is None:
            return None
        return hmac.digest(b"example-secret", text.encode(), "sha256").hex()

    for row in tables.flat_users:
        degrees = (
            map(math.floor, (row.latitude, row.longitude))
            if on_globe(row)
            else (None, None)
        )
        yield row.record_id, pseudonymize(row.zip), pseudonymize(
            email_key(row)
        ), row.gender, row.nation, *degrees


def reidentification_risk(tables):
    for nation, rows in grouped(
        filter_users_with_email_key(tables), lambda row: row.nation
    ).items():
        by_quasi_identifier = grouped(rows, lambda row: (row.city, row.zip, row.gender))
        groups = [people(group_rows) for group_rows in by_quasi_identifier.values()]
        at_risk_groups = [group for group in groups if len(group) < 5]
        singleton_count = sum(len(group) == 1 for group in groups)
        yield nation, len(groups), singleton_count, len(at_risk_groups), len(
            people(rows)
        ), len(set().union(*at_risk_groups))


def users_by_nation_gender(tables):
    grouping_sets = {
        "nation_gender": lambda row: (row.nation, row.gender),
        "nation": lambda row: (row.nation, None),
        "gender": lambda row: (None, row.gender),
    }
    yield "all", None, None, len(tables.flat_users), len(people(tables.flat_users))
    for level, key in grouping_sets.items():
        for group, rows in grouped(tables.flat_users, key).items():
            yield level, *group, len(rows), len(people(rows))


def top_cities_per_nation(tables):
    located_users = [
        row
        for row in filter_users_with_email_key(tables)
        if None not in (row.nation, row.city)
    ]
    for nation, rows in grouped(located_users, lambda row: row.nation).items():
        counts = {
            city: len(people(group))
            for city, group in grouped(rows, lambda r: r.city).items()
        }
        for rank, city in enumerate(
            sorted(counts, key=lambda city: (-counts[city], city))[:5], 1
        ):
            yield nation, rank, city, counts[city], counts[city] / sum(counts.values())


def new_and_returning_users(tables):
    by_day = grouped(
        [row for row in filter_users_with_email_key(tables) if row.seen_at],
        lambda r: r.seen_at.date(),
    )
    seen = set()
    for day in sorted(by_day):
        active = people(by_day[day])
        yield day, len(active), len(active - seen), len(active & seen), len(
            active | seen
        )
        seen |= active


def address_history(tables):
    sorted_rows = sorted(
        (r for r in filter_users_with_email_key(tables) if r.seen_at),
        key=lambda r: (r.seen_at, r[0]),
    )
    for key, rows in grouped(sorted_rows, email_key).items():
        address_runs = itertools.groupby(
            rows, lambda row: (row.address, row.city, row.nation, row.zip)
        )
        versions = [
            (address, [row.seen_at for row in group]) for address, group in address_runs
        ]
        for version, (address, times) in enumerate(versions, 1):
            valid_to = versions[version][1][0] if version < len(versions) else None
            yield key, version, *address, times[0], valid_to, len(times)


def identity_clusters(tables):
    by_id = {row.record_id: row for row in tables.flat_users}
    edges = [
        (row.record_id, email_key(row)) for row in filter_users_with_email_key(tables)
    ]
    name_address_edges = [
        (row.record_id, (row.name, row.address, row.zip)) for row in tables.flat_users
    ]
    edges += [edge for edge in name_address_edges if None not in edge[1]]
    adjacency = grouped(edges + [edge[::-1] for edge in edges], lambda edge: edge[0])
    for nodes in components(
        {*by_id, *adjacency}, lambda node: [edge[1] for edge in adjacency[node]]
    ):
        ids = [node for node in nodes if node in by_id]
        cluster_stats = (
            min(ids),
            len(ids),
            len(people(by_id[record_id] for record_id in ids)),
        )
        yield from ((record_id, *cluster_stats) for record_id in ids)


def similar_names_at_address(tables):
    candidates = [
        row for row in tables.flat_users if None not in (row.zip, row.address, row.name)
    ]
    for blocking_key, rows in grouped(
        candidates, lambda row: (row.zip, row.address)
    ).items():
        name_counts = Counter(row.name for row in rows)
        for left, right in itertools.combinations(sorted(name_counts), 2):
            if (
                abs(len(left) - len(right)) <= 2
                and (distance := edit_distance(left, right)) <= 2
            ):
                yield *blocking_key, left, right, distance, name_counts[
                    left
                ], name_counts[right]


def dense_regions(tables):
    located_users = filter(on_globe, tables.flat_users)
    counts = Counter(
        (math.floor(r.latitude * 16), math.floor(r.longitude * 16))
        for r in located_users
    )

    def get_neighbours(cell):
        return [(cell[0] + dy, cell[1] + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]

    for region in components(
        [cell for cell in counts if counts[cell] >= 3], get_neighbours
    ):
        region_stats = *min(region), len(region), sum(counts[cell] for cell in region)
        yield from ((*cell, counts[cell], *region_stats) for cell in region)
