"""Tests for the streaming feeders across micro-batches, restarts and crashes."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from paddock.plans.incremental import Feeder, run_scheduled_feeding
from paddock.streaming.alerts import run_full_alerts
from paddock.streaming.corrections import run_correcting_feeder
from paddock.streaming.feeding import (
    run_feeder_backfill,
    run_feeder_stream,
    run_live_feeder,
)
from paddock.streaming.holding import run_holding_feeder
from paddock.streaming.runner import BATCH_BYTES_SETTING, BATCH_ROWS_SETTING
from tests.support import (
    BASE_TIMESTAMP,
    Crash,
    write_stream_input,
    parcel,
    to_tuples,
    upsert,
)
from tests.test_feeding import NO_ANIMAL, REFUSED, accepted_outcome, collect_outcomes


@pytest.fixture
def arrive(spark, places):
    """Return a helper that appends rows to both inputs, then runs a job until it has caught up."""

    def append_and_run(job, parcels=(), animals=(), **options):
        write_stream_input(places.parcels, "food_parcels", parcels)
        write_stream_input(places.animals, "animal_log", animals)
        return job(spark, *places.feeder, **options)

    return append_and_run


@pytest.mark.parametrize("lost_write", ["outcomes", "status", "changes"])
def test_outputs_are_consistent_after_crash_between_writes(
    arrive, crash_before, lost_write
):
    with crash_before(lost_write), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        arrive(run_feeder_stream, [parcel(2, 3), parcel(3, 3)], [upsert(1, 1, 5)])
    feeder = arrive(run_feeder_stream, [parcel(4, 2)])
    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(1, 3),
        REFUSED,
        accepted_outcome(1, 5),
    ]
    assert sorted(to_tuples(feeder.status.read().select("seq", "value.fill"))) == [
        (2, 3),
        (4, 5),
    ]
    assert to_tuples(feeder.state.totals()) == [(10, 1, 5, 2)]


def test_redelivered_row_goes_to_late_output_and_opening_totals_load_once(
    spark, places, arrive
):
    write_stream_input(
        places.totals,
        "opening_fills",
        [(1, 10, 1, 3, BASE_TIMESTAMP, 0), (2, 99, 7, 8, BASE_TIMESTAMP, 0)],
    )
    arrive(
        run_feeder_stream,
        [parcel(2, 1), parcel(3, None)],
        [upsert(1, 1, 5)],
        totals=places.totals,
    )
    write_stream_input(
        places.totals, "opening_fills", [(3, 10, 1, 0, BASE_TIMESTAMP, 0)]
    )
    feeder = arrive(
        run_feeder_stream, [parcel(2, 1), parcel(4, 1)], totals=places.totals
    )

    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(1, 4),
        accepted_outcome(1, 5),
    ]
    assert sorted(to_tuples(feeder.state.totals())) == [(10, 1, 5, 2), (99, 7, 8, 0)]
    assert to_tuples(feeder.quarantine.read().select("seq", "reason")) == [
        (3, "no_calories")
    ]
    assert to_tuples(
        spark.read.parquet(f"{places.output}/behind").select("input", "seq")
    ) == [("parcels", 2)]


def test_new_checkpoint_rejects_output_of_another_checkpoint(spark, places, arrive):
    arrive(run_feeder_stream)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        run_feeder_stream(
            spark, places.parcels, places.animals, places.output, f"{places.state}-new"
        )


def test_next_run_processes_new_rows_below_previous_upper_bound(arrive):
    arrive(
        run_scheduled_feeding, [parcel(2, 1)], [upsert(1, 1, 9)], run_no=1, through=10
    )
    feeder = arrive(run_scheduled_feeding, [parcel(5, 1), parcel(11, 1)], run_no=2)
    assert sorted(to_tuples(feeder.outcomes.read().select("seq", "value.fill"))) == [
        (2, 1),
        (5, 2),
        (11, 3),
    ]


def test_stream_processes_new_rows_below_backfill_upper_bound(arrive):
    arrive(run_feeder_backfill, [parcel(2, 1)], [upsert(1, 1, 9)], through=10)
    feeder = arrive(run_feeder_stream, [parcel(5, 1), parcel(11, 1)])
    assert sorted(to_tuples(feeder.outcomes.read().select("seq", "value.fill"))) == [
        (2, 1),
        (5, 2),
        (11, 3),
    ]


def test_stream_applies_key_bytes_policy_across_batches(arrive):
    arrive(
        run_feeder_stream,
        [parcel(3, 1)],
        [upsert(1, 65, 9), upsert(2, 128, 9)],
        policy="first_by_key_bytes",
    )
    feeder = arrive(
        run_feeder_stream,
        [parcel(4, 1), parcel(6, 1)],
        [upsert(5, -2, 9)],
        policy="first_by_key_bytes",
    )
    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(128, 1),
        accepted_outcome(128, 2),
        accepted_outcome(-2, 1),
    ]


@pytest.mark.parametrize("job", [run_live_feeder, run_correcting_feeder])
def test_out_of_order_feeders_process_backlog_in_bounded_batches(
    spark, places, arrive, configure, job
):
    configure(BATCH_BYTES_SETTING, 1)
    write_stream_input(places.parcels, "food_parcels", [parcel(2, 1)])
    arrive(job, [parcel(3, 1)], [upsert(1, 1, 5)])
    assert sorted(os.listdir(f"{places.output}/quarantine"))[-2:] == [
        "batch=0",
        "batch=1",
    ]


def test_ordered_backlog_is_processed_in_batches_and_resumes_after_crash(
    places, arrive, configure, monkeypatch
):
    attempts = []

    def feed_or_crash(feeder, batch_id, original_feed=Feeder.feed, **kwargs):
        attempts.append(batch_id)
        if attempts == [0, 1]:
            raise Crash(batch_id)
        original_feed(feeder, batch_id, **kwargs)

    monkeypatch.setattr(Feeder, "feed", feed_or_crash)
    configure(BATCH_ROWS_SETTING, 2)
    write_stream_input(places.parcels, "food_parcels", [parcel(6, 1), parcel(3, 3)])
    with pytest.raises(StreamingQueryException, match="Crash"):
        arrive(
            run_feeder_stream,
            [parcel(5, 1), parcel(2, 3), parcel(4, 1)],
            [upsert(1, 1, 5)],
        )
    configure(BATCH_ROWS_SETTING, 100)
    feeder = arrive(run_feeder_stream, [parcel(7, 0)])

    assert attempts == [0, 1, 1, 2, 3]
    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(1, 3),
        REFUSED,
        accepted_outcome(1, 4),
        accepted_outcome(1, 5),
        REFUSED,
        accepted_outcome(1, 5),
    ]
    assert dict(to_tuples(feeder.outcomes.read().select("seq", "batch"))) == {
        2: 0,
        3: 1,
        4: 1,
        5: 2,
        6: 2,
        7: 3,
    }


def test_backfill_is_rejected_after_stream_has_run(arrive):
    arrive(run_feeder_stream, [parcel(2, 1)])
    with pytest.raises(ValueError, match="too late"):
        arrive(run_feeder_backfill)


@pytest.mark.parametrize("order", [1, -1])
def test_scheduled_runs_and_streams_cannot_share_directories(arrive, order):
    first_job, second_job = [
        partial(run_scheduled_feeding, run_no=1),
        run_feeder_stream,
    ][::order]
    arrive(first_job, [parcel(2, 1)])
    with pytest.raises(ValueError, match="belongs to"):
        arrive(second_job)


def test_live_feeder_processes_rows_on_arrival_without_revising_outcomes(arrive):
    arrive(run_live_feeder, [parcel(5, 3)])
    arrive(run_live_feeder, [parcel(5, 3), parcel(6, 3)], [upsert(4, 1, 5)])
    feeder = arrive(run_live_feeder, [parcel(2, 2), parcel(6, 3)])
    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(1, 5),
        NO_ANIMAL,
        accepted_outcome(1, 3),
    ]


@pytest.mark.parametrize("lookup_rows", [0, 100])
def test_live_feeder_deduplicates_without_state_store(
    arrive, places, crash_before, monkeypatch, lookup_rows
):
    monkeypatch.setattr("paddock.streaming.runner._LOOKUP_ROWS", lookup_rows)
    arrive(run_live_feeder, [parcel(2, 1), parcel(2, 1)], [upsert(1, 1, 5)])
    with crash_before("seen/changes"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        arrive(
            run_live_feeder, [parcel(1, 2), parcel(2, 1), parcel(3, 1), parcel(3, 1)]
        )
    feeder = arrive(run_live_feeder, [parcel(3, 1), parcel(2, 1)])
    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(1, 3),
        accepted_outcome(1, 1),
        accepted_outcome(1, 4),
    ]
    assert not os.path.exists(f"{places.state}/checkpoint/state")


def test_buffered_parcels_persist_across_restarts_and_are_emitted_once(arrive):
    assert (
        arrive(run_holding_feeder, [parcel(1, 3), parcel(2, 3), parcel(3, 1, zoo=20)])
        .read()
        .isEmpty()
    )
    arrive(
        run_holding_feeder,
        [parcel(4, 1), parcel(5, 1)],
        [upsert(5, 2, 5), upsert(6, 1, 5)],
    )
    outcomes_df = arrive(run_holding_feeder, [parcel(8, 2)], [upsert(7, 1, 6)]).read()
    assert sorted(to_tuples(outcomes_df.select("seq", "handled_seq"))) == [
        (1, 5),
        (2, 5),
        (4, 5),
        (5, 5),
        (8, 8),
    ]
    assert collect_outcomes(outcomes_df) == [
        accepted_outcome(2, 3),
        REFUSED,
        accepted_outcome(2, 4),
        accepted_outcome(2, 5),
        accepted_outcome(1, 2),
    ]


def test_alert_repeats_only_after_cap_changes(arrive):
    arrive(
        run_full_alerts,
        [parcel(0, 9), parcel(2, 4), parcel(3, 4), parcel(4, 4)],
        [upsert(1, 1, 5)],
    )
    arrive(
        run_full_alerts,
        [parcel(6, 4)],
        [upsert(5, 1, 5), upsert(7, 1, 6), upsert(8, 1, 5)],
    )
    alerts = arrive(run_full_alerts, [parcel(9, 2), parcel(10, 2)])
    assert sorted(to_tuples(alerts.read())) == [
        (3, 10, 4, 1, 4, 5, 0),
        (9, 10, 2, 1, 4, 5, 2),
    ]


def test_late_rows_correct_only_affected_outcomes(arrive):
    def read_outcomes(table):
        return [row[-3:] for row in sorted(to_tuples(table.read()))]

    initial_parcels = [parcel(2, 1), parcel(4, 3), parcel(5, 9), parcel(7, 1, zoo=20)]
    table = arrive(run_correcting_feeder, initial_parcels, [upsert(1, 1, 5)])
    assert read_outcomes(table) == [
        accepted_outcome(1, 1),
        accepted_outcome(1, 4),
        REFUSED,
        NO_ANIMAL,
    ]

    table = arrive(
        run_correcting_feeder, [parcel(3, 2), parcel(5, 9)], [upsert(6, 2, 5, zoo=20)]
    )
    assert read_outcomes(table) == [
        accepted_outcome(1, 1),
        accepted_outcome(1, 3),
        REFUSED,
        REFUSED,
        accepted_outcome(2, 1),
    ]
    assert sorted(to_tuples(table.changes.read([1]).select("seq"))) == [
        (3,),
        (4,),
        (7,),
    ]
