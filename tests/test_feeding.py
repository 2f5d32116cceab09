"""Tests for the feeding policies on hand-written cases and for the batch jobs that apply them."""

import pytest
from pyspark import TaskContext

from paddock.functions.sizes import varint_sort_key
from paddock.operators import folds, groups, relay
from paddock.operators.allocation import totals_to_initial_state, first_only
from paddock.operators.first_fit import first_fit
from paddock.plans import feeding
from paddock.plans.feeding import (
    NoAnimalToFeed,
    flatten_outcomes,
    run_closing_totals,
    run_feeding,
)
from paddock.plans.incremental import run_scheduled_feeding
from paddock.sources.outputs import VersionedOutput
from tests.expectations import assert_query_result
from tests.support import (
    BASE_TIMESTAMP,
    Crash,
    delete,
    write_stream_input,
    parcel,
    to_tuples,
    upsert,
)

INT_MAX = 2**31 - 1
REFUSED = (-1, 0, "over_capacity")
NO_ANIMAL = (-1, 0, "no_member")


def accepted_outcome(animal_id, fill):
    return animal_id, fill, "accepted"


# Each case holds one zoo's events and expected outcomes, in order. An event is (animal_id, cap) or a parcel's calories.
SHARED_POLICY_CASES = {
    "no parcels": ([(1, 5)], []),
    "the cap is inclusive": (
        [(1, 5), *[1] * 6],
        [*(accepted_outcome(1, fill) for fill in range(1, 6)), REFUSED],
    ),
    "a refusal uses no room": (
        [(1, 5), 3, 3, 2],
        [accepted_outcome(1, 3), REFUSED, accepted_outcome(1, 5)],
    ),
    "before the first animal": ([1, (1, 5), 1], [NO_ANIMAL, accepted_outcome(1, 1)]),
    "fill survives a new cap": (
        [(1, 5), 5, 1, (1, 6), 1],
        [accepted_outcome(1, 5), REFUSED, accepted_outcome(1, 6)],
    ),
    "a lower id takes over": (
        [(2, 5), 2, (1, 5), 2],
        [accepted_outcome(2, 2), accepted_outcome(1, 2)],
    ),
    "ids compare as numbers": ([(65, 5), (128, 5), 1], [accepted_outcome(65, 1)]),
    "sums do not wrap": (
        [(1, INT_MAX), INT_MAX, 1],
        [accepted_outcome(1, INT_MAX), REFUSED],
    ),
    "zero and negative": (
        [(1, 5), 5, (1, 2), 0, -1, -3, 0],
        [
            accepted_outcome(1, 5),
            REFUSED,
            REFUSED,
            accepted_outcome(1, 2),
            accepted_outcome(1, 2),
        ],
    ),
}
TWO_ANIMAL_ARRIVALS = [(1, 5), (2, 5), 4, 4, 4, 1]


def run_feeding_cases(spark, policy, cases, **options):
    """Apply the policy to all cases in one run, using the case index as ``zoo_id``; return the outcomes per case."""
    rows = [
        (seq, zoo_id, event)
        for zoo_id, events in enumerate(cases)
        for seq, event in enumerate(events)
    ]
    parcels = [row for row in rows if isinstance(row[2], int)]
    animals = [
        (seq, zoo_id, *event) for seq, zoo_id, event in rows if isinstance(event, tuple)
    ]
    outcomes_df = policy(
        spark.createDataFrame(parcels, "seq bigint, zoo_id int, calories int"),
        spark.createDataFrame(
            animals, "seq bigint, zoo_id int, animal_id int, max_calories int"
        ),
        **options,
    )
    sorted_rows = sorted(
        to_tuples(outcomes_df.select("zoo_id", "seq", "animal_id", "fill", "status"))
    )
    return [
        [row[2:] for row in sorted_rows if row[0] == zoo_id]
        for zoo_id in range(len(cases))
    ]


def collect_outcomes(records_df):
    return [row[-3:] for row in sorted(to_tuples(flatten_outcomes(records_df)))]


@pytest.mark.parametrize("policy", [first_only, first_fit])
def test_policies_agree_on_shared_cases(spark, policy):
    events, expected = zip(*SHARED_POLICY_CASES.values())
    assert dict(
        zip(SHARED_POLICY_CASES, run_feeding_cases(spark, policy, events))
    ) == dict(zip(SHARED_POLICY_CASES, expected))


def test_only_first_fit_falls_back_to_next_animal(spark):
    assert run_feeding_cases(spark, first_only, [TWO_ANIMAL_ARRIVALS]) == [
        [accepted_outcome(1, 4), REFUSED, REFUSED, accepted_outcome(1, 5)]
    ]
    assert run_feeding_cases(spark, first_fit, [TWO_ANIMAL_ARRIVALS]) == [
        [
            accepted_outcome(1, 4),
            accepted_outcome(2, 4),
            REFUSED,
            accepted_outcome(1, 5),
        ]
    ]


def test_varint_sort_key_ranks_128_before_65(spark):
    case = [(65, 5), (128, 5), 1]
    assert run_feeding_cases(
        spark, first_only, [case], rank=varint_sort_key("animal_id")
    ) == [[accepted_outcome(128, 1)]]


@pytest.mark.parametrize("policy", [first_only, first_fit])
def test_saved_totals_apply_only_to_matching_existing_animal(spark, policy):
    saved_totals = [(0, 1, 3), (1, 4, 3), (2, 1, 3), (3, 1, 3), (4, 1, 9), (5, 4, 3)]
    state_df = totals_to_initial_state(
        spark.createDataFrame(saved_totals, "zoo_id int, animal_id int, fill int")
    )
    cases = [
        [(1, 5), 1],
        [(4, 5), 1],
        [(4, 5), 1],
        [1],
        [(1, 5), 1],
        [(4, 5), 1, (1, 5), 1],
    ]
    expected = [
        [accepted_outcome(1, 4)],
        [accepted_outcome(4, 4)],
        [accepted_outcome(4, 1)],
        [NO_ANIMAL],
        [REFUSED],
        [accepted_outcome(4, 4), accepted_outcome(1, 1)],
    ]
    assert run_feeding_cases(spark, policy, cases, known=state_df) == expected


def test_first_fit_carries_animal_state_across_relay_stages(
    spark, odd_dir, slice_rows, monkeypatch
):
    slice_rows(40)
    monkeypatch.setattr(relay, "SLICES_PER_LEG", 2)
    assert_query_result(
        "feed_first_fit", feeding.feed_first_fit(spark, odd_dir).toArrow(), odd_dir
    )


def test_first_fit_outcomes_are_unchanged_when_hot_keys_are_sliced(spark, slice_rows):
    amounts = [seq * 7 % 11 - 1 for seq in range(40)]
    few_animals = [3, (5, 60), *amounts, (2, 30), (9, 500), *amounts, (5, 90), *amounts]
    many_animals = [*((animal_id, 9) for animal_id in range(8)), *amounts * 3]
    cases = [few_animals, many_animals, amounts * 3, TWO_ANIMAL_ARRIVALS]
    schema = "zoo_id int, animal_id int, max_calories int, cap_seq int, fill int"
    state_df = spark.createDataFrame(
        [(0, 2, None, None, 11), (0, 7, 20, -1, 4), (0, 8, None, None, 1)], schema
    )
    unsliced_outcomes = run_feeding_cases(spark, first_fit, cases, known=state_df)
    slice_rows(25)
    assert (
        run_feeding_cases(spark, first_fit, cases, known=state_df) == unsliced_outcomes
    )


def test_outcomes_are_unchanged_without_broadcast_join(
    spark, odd_dir, slice_rows, configure, monkeypatch
):
    slice_rows(40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(folds, "_BROADCAST_BYTES", 0)
    assert_query_result(
        "feed_parcels", feeding.feed_parcels(spark, odd_dir).toArrow(), odd_dir
    )


def test_outcomes_are_unchanged_when_failed_tasks_are_retried(
    spark, odd_dir, slice_rows, monkeypatch
):
    def fail_first_attempt(batches, original_fn=groups._whole_groups):
        for group_batch in original_fn(batches):
            yield group_batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the task is lost")

    slice_rows(40)
    monkeypatch.setattr(groups, "_whole_groups", fail_first_attempt)
    assert_query_result(
        "feed_parcels", feeding.feed_parcels(spark, odd_dir).toArrow(), odd_dir
    )


def test_job_publishes_keyed_outcomes_status_and_quarantine(spark, places):
    write_stream_input(
        places.animals,
        "animal_log",
        [upsert(1, 1, 5), upsert(2, None, 5), upsert(3, -4, 5), delete(4, 1)],
    )
    write_stream_input(
        places.parcels,
        "food_parcels",
        [parcel(1, 4), parcel(5, 4), parcel(6, None), *[parcel(7, 1, None)] * 2],
    )
    published = run_feeding(spark, places.parcels, places.animals, places.output)

    assert collect_outcomes(published.read("outcomes")) == [
        accepted_outcome(1, 4),
        REFUSED,
    ]
    assert (
        to_tuples(published.read("outcomes").select("key")) == [({"food_id": 100},)] * 2
    )
    assert to_tuples(published.read("status")) == [
        (1, {"zoo_id": 10, "animal_id": 1}, {"fill": 4})
    ]
    assert sorted(
        to_tuples(published.read("quarantine").select("seq", "source", "reason"))
    ) == [
        (2, "animals", "no_animal_id"),
        (3, "animals", "negative_animal_id"),
        (6, "parcels", "no_calories"),
        (7, "parcels", "no_zoo"),
    ]


def test_strict_job_fails_on_zoo_without_animals_and_publishes_nothing(spark, places):
    write_stream_input(places.animals, "animal_log", [upsert(1, 1, 5)])
    write_stream_input(
        places.parcels, "food_parcels", [parcel(2, 9), parcel(3, 1, zoo=20)]
    )
    with pytest.raises(NoAnimalToFeed, match="seq 3 found no animal in zoo 20"):
        run_feeding(spark, places.parcels, places.animals, places.output, strict=True)
    assert not VersionedOutput(spark, places.output).exists()


def test_next_run_starts_from_closing_totals(spark, places):
    write_stream_input(
        places.totals,
        "opening_fills",
        [(1, 10, 1, 1, BASE_TIMESTAMP, 0), (2, 20, 2, 4, BASE_TIMESTAMP, 0)],
    )
    write_stream_input(
        places.animals, "animal_log", [upsert(1, 1, 5), upsert(2, 2, 5, zoo=20)]
    )
    write_stream_input(places.parcels, "food_parcels", [parcel(3, 2)])
    closing_totals = run_closing_totals(
        spark, places.parcels, places.animals, places.state, totals=places.totals
    )

    write_stream_input(places.parcels, "food_parcels", [parcel(4, 1, zoo=20)])
    published = run_feeding(
        spark,
        places.parcels,
        places.animals,
        places.output,
        totals=closing_totals.path("totals"),
    )
    assert collect_outcomes(published.read("outcomes")) == [
        accepted_outcome(1, 5),
        accepted_outcome(2, 5),
    ]


def test_scheduled_runs_process_each_parcel_exactly_once(spark, places, crash_before):
    def run(run_no):
        return run_scheduled_feeding(spark, *places.feeder, run_no=run_no)

    write_stream_input(places.animals, "animal_log", [upsert(1, 1, 5)])
    write_stream_input(places.parcels, "food_parcels", [parcel(2, 2)])
    run(1)
    write_stream_input(places.parcels, "food_parcels", [parcel(3, 2)])
    assert collect_outcomes(run(1).outcomes.read()) == [accepted_outcome(1, 2)]

    with crash_before("status"), pytest.raises(Crash):
        run(2)
    write_stream_input(places.parcels, "food_parcels", [parcel(4, 2), parcel(5, 1)])
    with pytest.raises(ValueError, match="each must finish before the next"):
        run(3)
    run(2)
    feeder = run(3)
    assert collect_outcomes(feeder.outcomes.read()) == [
        accepted_outcome(1, 2),
        accepted_outcome(1, 4),
        REFUSED,
        accepted_outcome(1, 5),
    ]
    assert sorted(to_tuples(feeder.status.read().select("seq", "batch"))) == [
        (2, 1),
        (3, 2),
        (5, 3),
    ]
