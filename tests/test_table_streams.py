"""Tests for streaming jobs that accept out-of-order input."""

import os
import threading
import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paddock.sources.outputs import BatchLog
from paddock.sources.registry import UnknownSubject
from paddock.sources.tables import SchemaMismatch
from paddock.streaming.hot_zoos import MAX_COUNTERS, COUNTS_SCHEMA, run_hot_zoos
from paddock.streaming.landing import (
    run_food_ingest,
    run_parcel_export,
    run_parcel_landing,
)
from paddock.streaming.runner import BATCH_BYTES_SETTING
from paddock.streaming.tables import (
    run_animal_table,
    run_hourly_supply,
    run_zoo_animal_table,
)
from tests.models import bounds
from tests.models.wire import encode_frame
from tests.support import (
    BASE_TIMESTAMP,
    Tables,
    delete,
    write_stream_input,
    parcel,
    to_tuples,
    upsert,
)


def test_late_rows_do_not_overwrite_newer_upserts_or_tombstones(spark, places):
    def run(*rows):
        return run_animal_table(
            spark,
            write_stream_input(places.animals, "animal_log", rows),
            places.output,
            places.state,
        )

    run(upsert(5, 1, 50), delete(6, 2), delete(7, 3))
    table = run(upsert(1, 1, 10), upsert(2, 2, 20), upsert(8, 3, 80))
    assert sorted(
        to_tuples(
            table.read().filter("NOT deleted").select("animal_id", "max_calories")
        )
    ) == [(1, 50), (3, 80)]


def test_only_changed_zoo_animal_pairs_are_published(spark, places):
    def run(*rows):
        return run_zoo_animal_table(
            spark,
            write_stream_input(places.animals, "animal_log", rows),
            places.output,
            places.state,
        )

    run(upsert(5, 1, 50), upsert(6, 2, 60))
    table = run(
        upsert(1, 1, 10), upsert(6, 2, 60), upsert(7, 2, 70, zoo=20), delete(8, 1)
    )
    assert to_tuples(table.changes.read([1])) == [(20, 2, 70, 7, 1)]
    assert sorted(to_tuples(table.read())) == [
        (10, 1, 50, 5),
        (10, 2, 60, 6),
        (20, 2, 70, 7),
    ]


def test_hourly_supply_includes_late_parcels_without_double_counting_after_crash(
    spark, places, crash_before
):
    def run(*rows):
        return run_hourly_supply(
            spark,
            write_stream_input(places.parcels, "food_parcels", rows),
            places.output,
            places.state,
        )

    next_year = BASE_TIMESTAMP + timedelta(days=365)
    with crash_before("changes"), pytest.raises(StreamingQueryException, match="Crash"):
        run(parcel(1, 10), (2, 100, 10, 7, next_year, next_year))
    hourly_supply = run(
        parcel(1, 10),
        (3, 100, 10, -4, BASE_TIMESTAMP + timedelta(minutes=59), next_year),
    )
    assert sorted(to_tuples(hourly_supply.read())) == [
        (10, BASE_TIMESTAMP, 2, 6),
        (10, next_year, 1, 7),
    ]
    assert hourly_supply.changes.read([1]).count() == 1
    assert (
        "RocksDBStateStoreProvider"
        in Path(places.state, "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_landing_writes_parcels_exactly_once_partitioned_by_day(
    spark, places, crash_before
):
    def run(*rows):
        return run_parcel_landing(
            spark,
            write_stream_input(places.parcels, "food_parcels", rows),
            places.output,
            places.state,
        )

    with crash_before("quarantine"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run(parcel(1, 10), parcel(2, None))
    landed, quarantine = run(
        parcel(1, 10),
        parcel(2, None),
        parcel(3, 0),
        (4, None, 10, 1, None, BASE_TIMESTAMP + timedelta(1)),
    )
    assert sorted(to_tuples(landed.read().select("seq"))) == [(1,), (3,), (4,)]
    assert to_tuples(quarantine.read().select("seq", "verdict")) == [(2, "no_calories")]
    partition_dirs = sorted(
        name
        for name in os.listdir(f"{places.output}/parcels")
        if not name.startswith("_")
    )
    assert partition_dirs == ["arrival_day=2025-03-03", "arrival_day=2025-03-04"]


def test_landing_raises_on_type_mismatch_and_on_missing_column_in_later_file(
    spark, places
):
    valid_table = pq.read_table(
        write_stream_input(places.parcels, "food_parcels", [parcel(1, 10)])
    )
    pq.write_table(
        valid_table.set_column(3, "calories", pa.array(["ten"])), places.dump
    )
    with pytest.raises(SchemaMismatch, match="column calories is string, not int"):
        run_parcel_landing(spark, places.dump, places.output, places.state)

    missing_column_table = valid_table.set_column(0, "seq", pa.array([2])).drop_columns(
        "record_ts"
    )
    pq.write_table(missing_column_table, f"{places.parcels}/zz later.parquet")
    with pytest.raises(StreamingQueryException, match="column record_ts is missing"):
        run_parcel_landing(spark, places.parcels, places.output, places.state)


def test_food_ingest_deduplicates_frames_and_quarantines_invalid_ones_with_raw_bytes(
    spark, places, registry_path
):
    def run(*messages):
        write_stream_input(
            places.dump,
            "topic_dump",
            [
                (seq, "food", 0, seq, BASE_TIMESTAMP, None, value)
                for seq, value in messages
            ],
        )
        return run_food_ingest(
            spark, places.dump, places.output, places.state, registry=registry_path
        )

    # The corrupt payload is synthetic test data.
    first_batch = [(1, encode_frame(6, 100, 250, 10, 3)), (2, b"not a frame")]
    run(*first_batch)
    parcels = run(*first_batch, (3, None), (4, encode_frame(7, 10, 4)))
    assert sorted(to_tuples(parcels.read())) == [
        (1, BASE_TIMESTAMP, 6, 100, 10, 3, 0),
        (4, BASE_TIMESTAMP, 7, None, 10, 4, 1),
    ]
    quarantine_df = spark.read.parquet(f"{places.output}/quarantine").select(
        "seq", "value_bytes", "reason"
    )
    assert sorted(to_tuples(quarantine_df)) == [
        (2, b"not a frame", "value_bad_header"),
        (3, None, "null_value"),
    ]


def test_parcel_export_requires_registry_subjects_and_appends_each_parcel_once(
    spark, places, registry_path
):
    def run(registry, *rows):
        write_stream_input(places.parcels, "food_parcels", rows)
        return run_parcel_export(
            spark, places.parcels, places.output, places.state, registry=registry
        )

    with pytest.raises(UnknownSubject, match="food-key"):
        run(
            write_stream_input(places.totals, "schema_registry", []),
            parcel(1, 3),
            parcel(2, 3, food=None),
        )
    assert not os.path.exists(places.output)
    run(registry_path)
    records_df = run(registry_path, parcel(1, 3), parcel(3, 3)).read()
    assert sorted(to_tuples(records_df.select("seq", "key_bytes"))) == [
        (1, encode_frame(5, 100)),
        (3, encode_frame(5, 100)),
    ]
    assert to_tuples(
        spark.read.parquet(f"{places.output}/quarantine").select("reason")
    ) == [("no_food_id",)]


def test_hot_zoos_error_bounds_hold_with_more_zoos_than_counters(
    spark, places, tmp_path, configure
):
    configure(BATCH_BYTES_SETTING, 1)
    for batch in range(3):
        rare_zoos = range(1000 + 3000 * batch, 4000 + 3000 * batch)
        hot_zoos = [zoo for zoo in range(20) for _ in range(zoo)]
        input_dir = write_stream_input(
            tmp_path / "food_parcels.parquet",
            "food_parcels",
            [parcel(0, 1, z) for z in [*rare_zoos, *hot_zoos]],
        )
    output_log = run_hot_zoos(spark, input_dir, places.output, places.state)
    assert output_log.batches() == [0, 1, 2]
    assert (
        BatchLog(spark, f"{places.state}/summaries", COUNTS_SCHEMA).read([2]).count()
        == MAX_COUNTERS
    )
    bounds.hot_zoos_stream(
        Tables(tmp_path), to_tuples(output_log.read([2]).drop("batch"))
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, places):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not os.path.exists(f"{places.state}/checkpoint/commits/{batch_id}"):
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    write_stream_input(places.parcels, "food_parcels", [parcel(1, 1)])
    job_args = (spark, places.parcels, places.output, places.state)
    job_thread = threading.Thread(
        target=run_hot_zoos,
        args=job_args,
        kwargs={"every": "200 milliseconds"},
        daemon=True,
    )
    job_thread.start()
    try:
        wait_for_commit(0)
        write_stream_input(places.parcels, "food_parcels", [parcel(2, 1)])
        wait_for_commit(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)
    assert to_tuples(spark.read.parquet(f"{places.output}/hot_zoos/batch=1")) == [
        (10, 2, 2)
    ]
