"""Row-by-row reference implementations of the feeder queries."""

from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

from tests.models.wire import varint


class ZooState:
    """Track the calorie cap and running total of every animal in each zoo."""

    def __init__(self, fills=(), first_fit=False, rank=None):
        self.caps = defaultdict(dict)
        self.fills = dict(fills)
        self.first_fit, self.rank = first_fit, rank

    def log(self, row):
        self.caps[row.zoo_id][row.animal_id] = row.max_calories

    def offer(self, parcel):
        """Try to allocate the parcel and return the animal ID, its updated fill and the status."""
        caps = self.caps[parcel.zoo_id]
        for animal in sorted(caps, key=self.rank)[: None if self.first_fit else 1]:
            fill = self.fills.get((parcel.zoo_id, animal), 0) + parcel.calories
            if -(2**63) <= fill <= caps[animal]:
                self.fills[parcel.zoo_id, animal] = fill
                return animal, fill, "accepted"
        return -1, 0, "over_capacity" if caps else "no_member"

    def feed(self, rows):
        """Process the rows in order and yield each parcel with its outcome."""
        for row in rows:
            if is_parcel(row):
                animal, fill, status = self.offer(row)
                yield SimpleNamespace(
                    **vars(row), animal_id=animal, fill=fill, status=status
                )
            else:
                self.log(row)


def is_parcel(row):
    return hasattr(row, "calories")


def parcels(tables):
    return [
        row
        for row in tables.log("food_parcels")
        if None not in (row.zoo_id, row.calories)
    ]


def get_valid_upserts(tables):
    rows = tables.log("animal_log")
    return [
        r
        for r in rows
        if not r.deleted and None not in (r.animal_id, r.zoo_id, r.max_calories)
    ]


def animals(tables):
    return [row for row in get_valid_upserts(tables) if row.animal_id >= 0]


def merge_logs_by_seq(*logs):
    return sorted(
        (row for log in logs for row in log), key=lambda row: (row.seq, is_parcel(row))
    )


def get_arrivals(tables):
    return merge_logs_by_seq(animals(tables), parcels(tables))


def get_opening_fill_rows(tables):
    latest_by_key = {
        (row.zoo_id, row.animal_id): row for row in tables.log("opening_fills")
    }
    return {key: row for key, row in latest_by_key.items() if row.fill is not None}


def build_initial_state(tables):
    return ZooState(
        {key: row.fill for key, row in get_opening_fill_rows(tables).items()}
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def accepted(outcomes):
    return [outcome for outcome in outcomes if outcome.status == "accepted"]


def published(outcomes):
    return [
        (o.seq, o.food_id, o.zoo_id, o.calories, o.animal_id, o.fill, o.status)
        for o in outcomes
    ]


def feed_parcels(tables):
    return published(ZooState().feed(get_arrivals(tables)))


def feed_first_fit(tables):
    return published(ZooState(first_fit=True).feed(get_arrivals(tables)))


feed_parcels_stream = feed_out_of_order_stream = feed_parcels
feed_first_fit_stream = feed_first_fit


def feed_live_arrival_stream(tables):
    def get_event_time(row):
        return ((row.record_ts or row.arrived_at) - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )

    def get_time_bucket(ts):
        return sum(
            ts > min_ts + (max_ts - min_ts) * n // tables.n_deliveries
            for n in range(1, tables.n_deliveries)
        )

    timestamps = [
        get_event_time(row)
        for name in ("food_parcels", "animal_log")
        for row in tables.rows(name)
    ]
    min_ts = min(timestamps, default=0)
    max_ts = max(timestamps, default=0)
    state = ZooState()
    by_bucket = group_by(
        get_arrivals(tables), lambda row: get_time_bucket(get_event_time(row))
    )
    for batch_id, bucket in enumerate(sorted(set(map(get_time_bucket, timestamps)))):
        yield from (
            (*outcome, batch_id) for outcome in published(state.feed(by_bucket[bucket]))
        )


def feed_from_opening_fills(tables):
    return published(build_initial_state(tables).feed(get_arrivals(tables)))


def _label_outcomes_by_half(tables, first, second):
    seqs = [row.seq for row in tables.log("food_parcels")]
    return [
        (*row, first if row[0] <= (seqs[0] + seqs[-1]) // 2 else second)
        for row in feed_parcels(tables)
    ]


def feed_resume_after_stop(tables):
    return _label_outcomes_by_half(tables, 1, 2)


def feed_backfill_then_stream(tables):
    return _label_outcomes_by_half(tables, "backfill", "stream")


def fill_status_updates(tables):
    return [
        (o.seq, o.zoo_id, o.animal_id, o.fill)
        for o in accepted(ZooState().feed(get_arrivals(tables)))
    ]


def fill_state_snapshot(tables):
    snapshot = {
        key: (row.fill, None, row.record_ts)
        for key, row in get_opening_fill_rows(tables).items()
    }
    for outcome in accepted(build_initial_state(tables).feed(get_arrivals(tables))):
        snapshot[outcome.zoo_id, outcome.animal_id] = (
            outcome.fill,
            outcome.seq,
            outcome.record_ts,
        )
    return [(*key, *final_state) for key, final_state in snapshot.items()]


def feed_from_opening_fills_stream(tables):
    state = build_initial_state(tables)
    accepted_counts = Counter(
        (o.zoo_id, o.animal_id) for o in accepted(state.feed(get_arrivals(tables)))
    )
    return [(*key, fill, accepted_counts[key]) for key, fill in state.fills.items()]


def feed_byte_order(tables):
    in_scan_range = [
        row
        for row in get_valid_upserts(tables)
        if varint(row.animal_id) <= varint(2**31 - 1)
    ]
    return published(
        ZooState(rank=varint).feed(merge_logs_by_seq(in_scan_range, parcels(tables)))
    )


def feed_record_time_replay(tables):
    rows = sorted(
        get_arrivals(tables),
        key=lambda row: (row.record_ts or row.arrived_at, is_parcel(row), row.seq),
    )
    return published(ZooState().feed(rows))


def feed_once_per_food_id(tables):
    deduplicated, duplicates = [], []
    for food_id, (first, *others) in group_by(
        parcels(tables), lambda row: row.food_id
    ).items():
        deduplicated.append(first)
        (deduplicated if food_id is None else duplicates).extend(others)
    duplicate_outcomes = [
        (row.seq, row.food_id, row.zoo_id, row.calories, -1, 0, "resent")
        for row in duplicates
    ]
    return (
        published(ZooState().feed(merge_logs_by_seq(animals(tables), deduplicated)))
        + duplicate_outcomes
    )


class LiveZooState(ZooState):
    """Zoo state that removes an animal from its current zoo when it is deleted or moved to another zoo."""

    def __init__(self):
        super().__init__()
        self.homes = {}

    def log(self, row):
        self.caps[self.homes.pop(row.animal_id, None)].pop(row.animal_id, None)
        if not row.deleted:
            self.homes[row.animal_id] = row.zoo_id
            super().log(row)


def feed_current_residents(tables):
    deletes = [row for row in tables.log("animal_log") if row.deleted]
    return published(
        LiveZooState().feed(merge_logs_by_seq(get_arrivals(tables), deletes))
    )


def feed_hold_until_animal_stream(tables):
    state, buffered = ZooState(), defaultdict(list)
    for row in get_arrivals(tables):
        if is_parcel(row):
            buffered[row.zoo_id].append(row)
        else:
            state.log(row)
        if state.caps[row.zoo_id]:
            for parcel in buffered.pop(row.zoo_id, []):
                yield parcel.seq, parcel.zoo_id, parcel.calories, row.seq, *state.offer(
                    parcel
                )


def animal_full_alerts_stream(tables):
    state, alerted = ZooState(), set()
    for row in get_arrivals(tables):
        caps = state.caps[row.zoo_id]
        if not is_parcel(row):
            if caps.get(row.animal_id) != row.max_calories:
                alerted.discard((row.zoo_id, row.animal_id))
            state.log(row)
        elif (
            state.offer(row)[2] == "over_capacity"
            and (key := (row.zoo_id, min(caps))) not in alerted
        ):
            alerted.add(key)
            yield row.seq, row.zoo_id, row.calories, key[1], state.fills.get(
                key, 0
            ), caps[key[1]]


def daily_waste_report(tables):
    groups = group_by(
        ZooState().feed(get_arrivals(tables)), lambda o: (o.zoo_id, o.arrived_at.date())
    )
    for zoo_day, outcomes in groups.items():
        n_total = len(outcomes)
        n_accepted = len(accepted(outcomes))
        statuses = ("accepted", "over_capacity", "no_member")
        calorie_totals = [
            sum(o.calories for o in outcomes if o.status == status)
            for status in statuses
        ]
        yield *zoo_day, n_total, n_accepted, *calorie_totals, (
            n_total - n_accepted
        ) / n_total


def feeding_policy_comparison(tables):
    policy_outcomes = (
        accepted(ZooState(first_fit=fit).feed(get_arrivals(tables)))
        for fit in (False, True)
    )
    policy_groups = [
        group_by(outcomes, lambda o: o.zoo_id) for outcomes in policy_outcomes
    ]
    for zoo, zoo_parcels in group_by(parcels(tables), lambda row: row.zoo_id).items():
        accepted_calories = [
            sum(o.calories for o in by_zoo[zoo]) for by_zoo in policy_groups
        ]
        fed_animal_counts = [
            len({o.animal_id for o in by_zoo[zoo]}) for by_zoo in policy_groups
        ]
        yield zoo, sum(
            row.calories for row in zoo_parcels
        ), *accepted_calories, *fed_animal_counts


def hungriest_animals(tables):
    state = ZooState(first_fit=True)
    list(state.feed(get_arrivals(tables)))
    for zoo, caps in state.caps.items():
        ranked = sorted(
            (state.fills.get((zoo, animal), 0) - cap, animal, cap)
            for animal, cap in caps.items()
        )
        for rank, (surplus, animal, cap) in enumerate(ranked[:3], 1):
            if surplus < 0:
                yield zoo, rank, animal, cap, cap + surplus, -surplus


def _simulate_capped_feeding(amounts, cap):
    fill = n_skipped = 0
    for amount in amounts:
        if fill + amount <= cap:
            fill += amount
        else:
            n_skipped += 1
    return fill, n_skipped


def _find_min_cap(amounts):
    return bisect_left(
        range(sum(amounts) + 1),
        9 * sum(amounts),
        key=lambda cap: 10 * _simulate_capped_feeding(amounts, cap)[0],
    )


def cap_for_waste_target(tables):
    for zoo, rows in group_by(
        (row for row in parcels(tables) if row.calories > 0), lambda row: row.zoo_id
    ).items():
        amounts = [row.calories for row in rows]
        cap = _find_min_cap(amounts)
        yield zoo, sum(amounts), cap, _simulate_capped_feeding(amounts, cap)[1]


def fill_overflow_audit(tables):
    state, first_mismatches = ZooState(), {}
    for row in get_arrivals(tables):
        if not is_parcel(row):
            state.log(row)
        elif caps := state.caps[row.zoo_id]:
            key = (row.zoo_id, min(caps))
            cap = caps[min(caps)]
            prev_fill = state.fills.get(key, 0)
            wrapped = (prev_fill + row.calories + 2**31) % 2**32 - 2**31
            state.offer(row)
            if state.fills.get(key, 0) != (wrapped if wrapped <= cap else prev_fill):
                first_mismatches.setdefault(
                    key,
                    (
                        *key,
                        row.seq,
                        row.calories,
                        cap,
                        prev_fill + row.calories,
                        wrapped,
                    ),
                )
    return first_mismatches.values()


def zoo_first_animal(tables):
    for zoo, rows in group_by(animals(tables), lambda row: row.zoo_id).items():
        caps = {row.animal_id: row.max_calories for row in rows}
        first_by_id = min(caps)
        first_by_bytes = min(caps, key=varint)
        yield zoo, first_by_id, caps[
            first_by_id
        ], first_by_bytes, first_by_id != first_by_bytes


def keyed_rule_loads(tables):
    loads = defaultdict(list)
    for row in parcels(tables):
        if loads[row.zoo_id] and loads[row.zoo_id][-1] + row.calories <= 10_000:
            loads[row.zoo_id][-1] += row.calories
        else:
            loads[row.zoo_id].append(row.calories)
        yield row.seq, row.zoo_id, len(loads[row.zoo_id]), loads[row.zoo_id][-1]


keyed_rule_loads_stream = keyed_rule_loads
