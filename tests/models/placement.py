"""Reference implementations of the log partitioning queries."""

from collections import Counter, defaultdict

from tests.models.feeding import group_by, get_opening_fill_rows, get_valid_upserts
from tests.models.wire import zoo_hash


def count_parcels_per_zoo(tables):
    return Counter(
        row.zoo_id for row in tables.log("food_parcels") if row.zoo_id is not None
    )


def parcel_partitions(tables):
    for row in tables.log("food_parcels"):
        hash_and_partition = (
            (None, None)
            if row.zoo_id is None
            else (zoo_hash(row.zoo_id), zoo_hash(row.zoo_id) % 8)
        )
        yield row.seq, row.zoo_id, *hash_and_partition


def copartition_by_zoo(tables):
    parcel_counts = count_parcels_per_zoo(tables)
    upsert_counts = Counter(
        r.zoo_id
        for r in tables.log("animal_log")
        if r.zoo_id is not None and not r.deleted
    )
    return [
        (zoo, zoo_hash(zoo) % 8, parcel_counts[zoo], upsert_counts[zoo])
        for zoo in parcel_counts + upsert_counts
    ]


def partition_balance(tables):
    counts = count_parcels_per_zoo(tables)
    for n_partitions in (1, 2, 8, 16, 32):
        for partition in range(n_partitions):
            loads = [
                n
                for zoo, n in counts.items()
                if zoo_hash(zoo) % n_partitions == partition
            ]
            percentages = 100 * len(loads) // (len(counts) or 1), 100 * sum(loads) // (
                counts.total() or 1
            )
            yield n_partitions, partition, len(loads), sum(loads), *percentages


def opening_fill_placement(tables):
    for key, row in get_opening_fill_rows(tables).items():
        if row.log_partition != zoo_hash(row.zoo_id) % 8:
            yield *key, row.fill, row.log_partition, zoo_hash(row.zoo_id) % 8


def partition_resize_plan(tables):
    n_parcels = count_parcels_per_zoo(tables)
    n_fills = Counter(zoo for zoo, _ in get_opening_fill_rows(tables))
    for (old, new), zoos in group_by(
        n_parcels + n_fills, lambda zoo: (zoo_hash(zoo) % 8, zoo_hash(zoo) % 32)
    ).items():
        yield old, new, len(zoos), sum(n_fills[zoo] for zoo in zoos), sum(
            n_parcels[zoo] for zoo in zoos
        ), old != new


def find_connected_components(edges):
    """Yield (node, minimum node in its component, component size) for each node."""
    neighbours, visited = defaultdict(set), set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        visited |= component
        yield from ((node, start, len(component)) for node in component)


def zoo_transfer_groups(tables):
    histories = group_by(get_valid_upserts(tables), lambda row: row.animal_id).values()
    return find_connected_components(
        (rows[0].zoo_id, row.zoo_id) for rows in histories for row in rows
    )
