"""Tests for batch and streaming roster jobs, using hand-written changelogs."""

import pytest
from pyspark.errors import StreamingQueryException

from paddock.plans.rosters import format_rosters, run_roster_history, run_roster_merge
from paddock.sources.outputs import TableSet, VersionedOutput
from paddock.streaming.rosters import (
    run_parcel_enrichment,
    run_roster_stream,
    run_zoo_totals,
)
from tests.support import (
    BASE_TIMESTAMP,
    Crash,
    delete,
    write_stream_input,
    parcel,
    to_tuples,
    upsert,
)

# One zoo per case: its changes as (animal, max_calories), where None marks a delete, and its expected rosters in order.
CASES = {
    "insert": ([(1, 10)], [{1: 10}]),
    "update": ([(1, 10), (1, 20)], [{1: 10}, {}, {1: 20}]),
    "delete": ([(1, 10), (1, None)], [{1: 10}, {}]),
    "update and delete": ([(1, 10), (1, 20), (1, None)], [{1: 10}, {}, {1: 20}, {}]),
    "unchanged": ([(1, 10)] * 3, [{1: 10}]),
    "two animals": ([(2, 10), (1, 10)], [{2: 10}, {1: 10, 2: 10}]),
    "delete one of two": (
        [(1, 10), (2, 10), (2, None)],
        [{1: 10}, {1: 10, 2: 10}, {1: 10}],
    ),
    "update one, delete the other": (
        [(1, 10), (2, 10), (2, 20), (1, None)],
        [{1: 10}, {1: 10, 2: 10}, {1: 10}, {1: 10, 2: 20}, {2: 20}],
    ),
    "there and back": (
        [(1, 10), (1, 20), (1, 10)],
        [{1: 10}, {}, {1: 20}, {}, {1: 10}],
    ),
    "deletes of the absent": (
        [(1, None), (1, 10), (1, None), (1, None), (1, 10)],
        [{1: 10}, {}, {1: 10}],
    ),
}


def collect_roster_history(rosters_df):
    return [
        (zoo, text)
        for _, _, zoo, _, text in sorted(
            to_tuples(format_rosters(rosters_df, "seq", "sign", "zoo_id"))
        )
    ]


def test_roster_history_emits_full_roster_on_each_addition_and_removal(spark, places):
    changelog = [upsert(-1, 7, None)]
    for zoo, (changes, _) in enumerate(CASES.values()):
        for animal, max_calories in changes:
            seq, animal_id = len(changelog), 10 * zoo + animal
            changelog.append(
                upsert(seq, animal_id, max_calories, zoo)
                if max_calories
                else delete(seq, animal_id)
            )
    output_tables = run_roster_history(
        spark,
        write_stream_input(places.animals, "animal_log", changelog),
        places.output,
    )

    rosters = sorted(to_tuples(output_tables.read("rosters")))
    for zoo, (name, (_, expected_rosters)) in enumerate(CASES.items()):
        expected_records = [
            [
                {
                    "animal_id": 10 * zoo + animal,
                    "zoo_id": zoo,
                    "max_calories": max_calories,
                }
                for animal, max_calories in roster.items()
            ]
            for roster in expected_rosters
        ]
        assert [row[-1] for row in rosters if row[0] == zoo] == expected_records, name
    assert to_tuples(output_tables.read("quarantine").select("seq", "reason")) == [
        (-1, "no_max_calories")
    ]


@pytest.mark.parametrize("lost_write", ["rosters", "changes"])
def test_roster_stream_tracks_zoo_transfer_after_crash_recovery(
    spark, places, crash_before, lost_write
):
    def run(*rows):
        return run_roster_stream(
            spark,
            write_stream_input(places.animals, "animal_log", rows),
            places.output,
            places.state,
        )

    with crash_before(lost_write), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run(upsert(1, 1, 5), upsert(2, 2, 6))
    rosters = run(
        upsert(2, 2, 6), upsert(3, 2, 6), upsert(4, 1, 5, zoo=20), delete(5, 2)
    )
    assert collect_roster_history(rosters.read()) == [
        (10, "1:5"),
        (10, "1:5,2:6"),
        (10, "2:6"),
        (20, "1:5"),
        (10, ""),
    ]


def test_zoo_totals_are_published_only_for_changed_zoos(spark, places):
    def run(*rows):
        return run_zoo_totals(
            spark,
            write_stream_input(places.animals, "animal_log", rows),
            places.output,
            places.state,
        )

    run(
        upsert(1, 1, 5),
        upsert(2, 2, 9),
        upsert(3, 3, 1, zoo=20),
        upsert(4, 4, 2, zoo=30),
    )
    totals = run(delete(5, 2), upsert(6, 3, 1, zoo=20), upsert(7, 4, 2))
    assert sorted(to_tuples(totals.read())) == [
        (10, 2, 7, 5),
        (20, 1, 1, 1),
        (30, 0, 0, None),
    ]
    assert sorted(to_tuples(totals.changes.read([1]).select("zoo_id"))) == [
        (10,),
        (30,),
    ]


def test_parcel_enrichment_reflects_deletes_and_transfers_across_batches(spark, places):
    write_stream_input(
        places.animals,
        "animal_log",
        [upsert(1, 1, 5), upsert(2, 2, 7), upsert(3, 3, 1), delete(5, 3)],
    )
    write_stream_input(places.parcels, "food_parcels", [parcel(4, None)])
    run_parcel_enrichment(spark, *places.feeder)
    write_stream_input(places.animals, "animal_log", [upsert(7, 2, 7, zoo=20)])
    write_stream_input(
        places.parcels,
        "food_parcels",
        [parcel(6, 1), parcel(7, 1), parcel(8, 1, zoo=30)],
    )
    enriched_df = run_parcel_enrichment(spark, *places.feeder).read()
    actual = sorted(
        to_tuples(enriched_df.select("seq", "n_animals", "total_max_calories"))
    )
    assert actual == [(4, 3, 13), (6, 2, 12), (7, 1, 5), (8, 0, 0)]


def test_roster_merge_is_idempotent_and_atomic(spark, places, monkeypatch):
    def collect_rosters(tables):
        return sorted(
            to_tuples(format_rosters(tables.read("rosters"), "zoo_id", "action"))
        )

    stored_rosters = [
        (10, [(1, 10, 4), (9, 10, 4)], BASE_TIMESTAMP),
        (20, [(2, 20, 4)], BASE_TIMESTAMP),
        (40, [], BASE_TIMESTAMP),
    ]
    write_stream_input(places.state, "stored_rosters", stored_rosters)
    write_stream_input(
        places.animals, "animal_log", [upsert(1, 1, 5), upsert(2, 2, 4, zoo=30)]
    )
    merged_rows = collect_rosters(
        run_roster_merge(spark, places.animals, places.state, places.output)
    )
    assert merged_rows == [
        (10, "updated", 2, "1:5,9:4"),
        (20, "updated", 0, ""),
        (30, "inserted", 1, "2:4"),
        (40, "unchanged", 0, ""),
    ]
    rerun_rows = collect_rosters(
        run_roster_merge(spark, places.animals, places.state, places.output)
    )
    assert rerun_rows == [
        (zoo, "unchanged", *roster) for zoo, _, *roster in merged_rows
    ]
    timestamps_df = (
        VersionedOutput(spark, places.output)
        .current()
        .read("rosters")
        .select("zoo_id", "record_ts")
    )
    assert dict(to_tuples(timestamps_df)) == {
        10: BASE_TIMESTAMP,
        20: BASE_TIMESTAMP,
        30: None,
        40: BASE_TIMESTAMP,
    }

    def write_and_crash(*args, original_write=TableSet.write):
        original_write(*args)
        raise Crash

    monkeypatch.setattr(TableSet, "write", write_and_crash)
    with pytest.raises(Crash):
        run_roster_merge(
            spark,
            write_stream_input(places.animals, "animal_log", [delete(3, 1)]),
            places.state,
            places.output,
        )
    assert (
        collect_rosters(VersionedOutput(spark, places.output).current()) == rerun_rows
    )
