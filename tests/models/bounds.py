"""Validators for queries with more than one valid result. Each takes the input tables and the query's output rows."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate
from statistics import fmean
from types import SimpleNamespace

from tests.models import frames
from tests.models.feeding import group_by
from tests.models.placement import count_parcels_per_zoo
from tests.support import assert_same_rows

# Skip accuracy checks when the holdout set has fewer rows than this.
MIN_ROWS_FOR_ACCURACY_CHECK = 500


def balanced_partition_plan(tables, rows):
    parcel_counts = count_parcels_per_zoo(tables)
    assert_same_rows((row[:2] for row in rows), parcel_counts.items())
    for partition, zoos in group_by(rows, lambda row: row[2]).items():
        loads = [zoo[1] for zoo in zoos]
        assert (
            partition in range(32)
            and sum(loads) - min(loads) <= 1.02 * parcel_counts.total() / 32
        )


def hot_zoos_stream(tables, rows):
    counts = Counter(
        row.zoo_id for row in tables.rows("food_parcels") if row.zoo_id is not None
    )
    reported_zoos = [row[0] for row in rows]
    total = counts.total()
    assert len(set(reported_zoos)) == len(reported_zoos)
    assert {zoo for zoo, n in counts.items() if n >= 0.002 * total} <= set(
        reported_zoos
    )
    for zoo, estimate, total_rows in rows:
        assert total_rows == total and counts[zoo] >= 0.001 * total >= abs(
            estimate - counts[zoo]
        )


def distinct_parcels_estimate(tables, rows):
    by_day = group_by(tables.rows("food_parcels"), lambda row: row.arrived_at.date())
    assert_same_rows(
        (row[:2] for row in rows),
        ((day, len(day_rows)) for day, day_rows in by_day.items()),
    )
    all_parcels, all_zoos = set(), set()
    for day, _, *estimates in sorted(rows):
        parcels = {row.food_id for row in by_day[day]} - {None}
        zoos = {row.zoo_id for row in by_day[day]} - {None}
        all_parcels |= parcels
        all_zoos |= zoos
        for estimate, exact in zip(
            estimates, map(len, (parcels, zoos, all_parcels, all_zoos)), strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def record_size_quantiles(tables, rows):
    groups = group_by(frames.wide_records(tables), lambda row: row.fk_id2)
    expected = (
        (fk_id, percentile, len(records))
        for fk_id, records in groups.items()
        for percentile in (50, 90, 99)
    )
    assert_same_rows((row[:3] for row in rows), expected)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[3], row[1]))
    for fk_id, percentile, n_records, size in rows:
        sizes = [record.size for record in groups[fk_id]]
        assert size in sizes
        assert (
            100 * sum(other <= size for other in sizes) >= (percentile - 1) * n_records
        )
        assert (
            100 * sum(other < size for other in sizes) <= (percentile + 1) * n_records
        )


def discard_risk_model(tables, rows):
    timestamped_rows = (row for row in tables.log("past_outcomes") if row.record_ts)
    by_holdout = group_by(
        timestamped_rows, lambda row: row.record_ts >= datetime(2025, 2, 24)
    )
    assert_same_rows(
        (row[:3] for row in rows),
        ((r.seq, r.zoo_id, r.animal_id == -1) for r in by_holdout[True]),
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if len(rows) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        base_rate = fmean(row.animal_id == -1 for row in by_holdout[False])
        brier_score = fmean((risk - discarded) ** 2 for *_, discarded, risk in rows)
        assert brier_score <= 0.9 * fmean(
            (base_rate - discarded) ** 2 for *_, discarded, _ in rows
        )


def zoo_supply_forecast(tables, rows):
    start = date(2025, 3, 24)
    arrivals = [
        (row.zoo_id, row.arrived_at.date())
        for row in tables.log("food_parcels")
        if row.zoo_id is not None
    ]
    actual = Counter(arrivals)
    train_counts = Counter(zoo for zoo, day in arrivals if day < start)
    n_train_days = len({day for _, day in arrivals if day < start})
    horizon = [start + timedelta(offset) for offset in range(7)]
    expected = (
        (zoo, day, actual[zoo, day], n / n_train_days)
        for zoo, n in train_counts.items()
        for day in horizon
    )
    assert_same_rows((row[:4] for row in rows), expected)
    assert all(0 <= row[4] < float("inf") for row in rows)
    if len(rows) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert sum(abs(row[4] - row[2]) for row in rows) <= 0.85 * sum(
            abs(row[3] - row[2]) for row in rows
        )


def broker_topic_jobs_stream(tables, rows):
    """Check the output frames against both jobs run on the merged records, allowing batches to end at any ``seq``."""
    records = [
        row for row in tables.log("topic_dump") if row.topic in ("animals", "food")
    ]
    actual = [
        (topic, seq, sign, key[10:], value[10:])
        for topic, seq, sign, key, value in rows
    ]
    parcel_seqs = {
        seq
        for topic, seq, *_ in frames.feeder_job_stream(tables)
        if topic == "outcomes"
    }
    outcome_seqs_by_batch = group_by(
        (row[1] for row in rows if row[0] == "zoo-outcomes"), lambda seq: seq >> 40
    )

    def iter_orderings(remaining, batch_id):
        """Yield each ``seq`` assignment for the remaining records whose parcel positions match the outcomes."""
        if not remaining:
            yield []
        for end, n_parcels in enumerate(
            accumulate(row.seq in parcel_seqs for row in remaining), 1
        ):
            if n_parcels == len(outcome_seqs_by_batch[batch_id]) > 0:
                numbered = list(
                    enumerate(
                        _merge_partitions_by_time(remaining[:end]), (batch_id << 40) + 1
                    )
                )
                if {seq for seq, row in numbered if row.seq in parcel_seqs} == set(
                    outcome_seqs_by_batch[batch_id]
                ):
                    yield from (
                        numbered + suffix
                        for suffix in iter_orderings(remaining[end:], batch_id + 1)
                    )

    def iter_expected_rows(ordering):
        log = [SimpleNamespace(**vars(row) | {"seq": seq}) for seq, row in ordering]
        renumbered_tables = SimpleNamespace(rows=tables.rows, log=lambda name: log)
        for topic, seq, key, value in frames.feeder_job_stream(renumbered_tables):
            yield f"zoo-{topic}", seq, None, key[10:], value[10:]
        for seq, sign, key, value in frames.roster_job_stream(renumbered_tables):
            yield "zoo-rosters", seq, sign, key[10:], value[10:]

    assert any(
        Counter(iter_expected_rows(ordering)) == Counter(actual)
        for ordering in iter_orderings(records, 0)
    )


def _merge_partitions_by_time(records):
    """Sort records by their partition's running maximum timestamp, preserving offset order within each partition."""
    max_timestamps, sort_keys = {}, {}
    for row in sorted(records, key=lambda row: (row.log_offset, row.seq)):
        partition = row.topic, row.log_partition
        max_timestamps[partition] = max(
            max_timestamps.get(partition, datetime.min), row.record_ts or datetime.min
        )
        sort_keys[row.seq] = (
            max_timestamps[partition],
            partition,
            row.log_offset,
            row.seq,
        )
    return sorted(records, key=lambda row: sort_keys[row.seq])
