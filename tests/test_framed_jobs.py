"""Tests for jobs that read and write framed records: published output, quarantine and validation errors."""

import os
from datetime import UTC

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from paddock.operators.records import frame, unframe_topic
from paddock.plans import export, ingest, messages
from paddock.plans.feeding import run_feeding
from paddock.plans.narrowing import run_frame_narrowing
from paddock.sources.broker import Broker, from_broker, to_broker
from paddock.sources.outputs import VersionedOutput
from paddock.sources.registry import Registry, UnknownSubject
from paddock.sources.tables import SchemaMismatch
from paddock.streaming import runner
from paddock.streaming.framed import run_feeder_job, run_roster_job
from paddock.streaming.live_topics import assign_arrival_seq, run_mirrored_jobs
from paddock.streaming.upgrades import run_deferred_ingest
from tests.models import frames as model
from tests.models.wire import encode_frame, zoo_hash
from tests.odd_tables import INT_MAX, SUBJECTS, build_registry_rows
from tests.support import (
    BASE_TIMESTAMP,
    Tables,
    assert_same_rows,
    write_stream_input,
    parcel,
    to_tuples,
    upsert,
)


def make_dump_record(seq, topic, key, value):
    return seq, topic, 0, seq, BASE_TIMESTAMP.replace(minute=seq), key, value


def make_animal_record(seq, animal_id, max_calories):
    return make_dump_record(
        seq,
        "animals",
        encode_frame(2, animal_id),
        max_calories and encode_frame(300, animal_id, 10, max_calories),
    )


def make_food_record(seq, calories):
    return make_dump_record(
        seq, "food", encode_frame(5, 100), encode_frame(INT_MAX, 100, 10, calories)
    )


def wide_record(seq, owner=2):
    text = "fifteen letters"
    numbers = list(range(1, 11))
    return seq, text, 1, owner, 3, 4, *[text] * 6, numbers, numbers


def collect_reasons(quarantine_df):
    return sorted(to_tuples(quarantine_df.select("seq", "reason")))


def test_feeder_job_restores_saved_frames_and_recovers_from_crash(
    spark, places, registry_path, crash_before
):
    def run(*records):
        write_stream_input(places.dump, "topic_dump", records)
        paths = {"registry": registry_path, "totals": places.totals}
        return run_feeder_job(spark, places.dump, places.output, places.state, **paths)

    # The empty and truncated frames are synthetic test data.
    saved_totals = [
        make_dump_record(1, "fills", encode_frame(9, 10, 4), encode_frame(10, 3)),
        make_dump_record(2, "fills", encode_frame(9, 10, 4), b""),
    ]
    write_stream_input(places.totals, "topic_dump", saved_totals)
    run(make_animal_record(3, 4, 5), make_animal_record(4, 4, None))
    with crash_before("changes"), pytest.raises(StreamingQueryException, match="Crash"):
        run(
            make_food_record(5, 1),
            make_food_record(6, 2),
            make_dump_record(7, "food", None, encode_frame(INT_MAX, 100)),
        )
    assert sorted(
        to_tuples(run().read().select("topic", "seq", "key_bytes", "value_bytes"))
    ) == [
        ("outcomes", 5, encode_frame(5, 100), encode_frame(13, 100, 10, 1, 4, 4)),
        ("outcomes", 6, encode_frame(5, 100), encode_frame(13, 100, 10, 2, -1, 0)),
        ("status", 5, encode_frame(9, 10, 4), encode_frame(10, 4)),
    ]
    quarantine_df = spark.read.parquet(f"{places.output}/quarantine")
    assert collect_reasons(quarantine_df) == [
        (2, "value_bad_header"),
        (7, "value_bad_body"),
    ]


def test_roster_job_reroutes_oversize_rosters_and_quarantines_null_keys(
    spark, places, registry_path
):
    null_key_record = make_dump_record(4, "animals", None, encode_frame(300, 3, 10, 5))
    records = [
        make_animal_record(1, 1, 5),
        make_animal_record(2, 2, 5),
        make_animal_record(3, 1, None),
        null_key_record,
    ]
    write_stream_input(places.dump, "topic_dump", records)
    single_animal_size = len(encode_frame(14, 10) + encode_frame(15, [(1, 10, 5)]))
    output = run_roster_job(
        spark,
        places.dump,
        places.output,
        places.state,
        registry=registry_path,
        limit=single_animal_size,
    )
    assert sorted(to_tuples(output.read().select("seq", "topic"))) == [
        (1, "rosters"),
        (2, "oversize"),
        (3, "rosters"),
    ]
    assert collect_reasons(spark.read.parquet(f"{places.output}/quarantine")) == [
        (4, "null_key")
    ]


def test_topic_jobs_restore_saved_totals_and_register_output_schemas_once(
    spark, places, tmp_path
):
    def run(*records):
        write_stream_input(places.dump, "topic_dump", records)
        paths = {"registry": registry_dir, "totals": places.totals}
        return run_mirrored_jobs(
            spark, places.dump, places.output, places.state, **paths
        )

    registry_dir = write_stream_input(
        tmp_path / "registry", "schema_registry", build_registry_rows()
    )
    write_stream_input(
        places.totals, "opening_fills", [(1, 10, 1, 1, BASE_TIMESTAMP, 0)]
    )
    run(make_animal_record(1, 1, 5), make_food_record(2, 2))
    output_df = run(make_food_record(3, 2), make_animal_record(4, 1, None)).read()
    registry = Registry(spark, registry_dir)

    def collect_values(topic, field):
        assert (
            len(registry.versions(f"{topic}-key"))
            == len(registry.versions(f"{topic}-value"))
            == 1
        )
        decoded_df = unframe_topic(
            output_df.filter(output_df["topic"] == topic), registry, topic
        )
        return [
            value
            for _, value in sorted(
                to_tuples(decoded_df.select("seq", f"value.{field}"))
            )
        ]

    assert (
        collect_values("zoo-outcomes", "fill")
        == collect_values("zoo-status", "fill")
        == [3, 5]
    )
    assert collect_values("zoo-rosters", "animals") == [
        [{"animal_id": 1, "zoo_id": 10, "max_calories": 5}],
        [],
    ]


def test_mirrored_jobs_deduplicate_redelivered_records(spark, places, tmp_path):
    registry_dir = write_stream_input(
        tmp_path / "registry", "schema_registry", build_registry_rows()
    )
    for records in (
        [make_animal_record(1, 1, 99), make_food_record(2, 30)],
        [make_food_record(2, 30), make_food_record(3, 1)],
    ):
        write_stream_input(places.dump, "topic_dump", records)
        output_df = run_mirrored_jobs(
            spark, places.dump, places.output, places.state, registry=registry_dir
        ).read()
    status_df = unframe_topic(
        output_df.filter("topic = 'zoo-status'"),
        Registry(spark, registry_dir),
        "zoo-status",
    )
    assert sorted(to_tuples(status_df.select("value.fill"))) == [(30,), (31,)]


def test_feeder_job_decodes_with_schema_registered_after_startup(
    spark, places, tmp_path, monkeypatch
):
    def register_and_start(*args, run=runner.run_stream, **kwargs):
        fields = dict.fromkeys(["calories", "zoo_id", "food_id"], "long")
        write_stream_input(
            registry_dir,
            "schema_registry",
            build_registry_rows({"food-value": {77: fields}}),
        )
        run(*args, **kwargs)

    monkeypatch.setattr(runner, "run_stream", register_and_start)
    registry_dir = write_stream_input(
        tmp_path / "registry", "schema_registry", build_registry_rows()
    )
    write_stream_input(
        places.dump,
        "topic_dump",
        [
            make_animal_record(1, 4, 5),
            make_dump_record(2, "food", None, encode_frame(77, 3, 10, 100)),
        ],
    )
    output_df = run_feeder_job(
        spark, places.dump, places.output, places.state, registry=registry_dir
    ).read()
    assert to_tuples(output_df.filter("topic = 'status'").select("value_bytes")) == [
        (encode_frame(10, 3),)
    ]


def test_schema_registration_alone_releases_deferred_records_exactly_once(
    spark, places, tmp_path, crash_before
):
    def run(*records):
        write_stream_input(places.dump, "topic_dump", records)
        return run_deferred_ingest(
            spark, places.dump, places.output, places.state, registry=registry_dir
        )

    registry_dir = write_stream_input(
        tmp_path / "registry", "schema_registry", build_registry_rows()
    )
    unknown_schema_records = [
        make_dump_record(seq, "food", None, value)
        for seq, value in enumerate(
            [encode_frame(77, 3), encode_frame(77), encode_frame(78, 1)]
        )
    ]
    assert (
        run(*unknown_schema_records, make_food_record(5, 9)).waiting.read().count() == 3
    )
    write_stream_input(
        registry_dir,
        "schema_registry",
        build_registry_rows({"food-value": {77: {"calories": "long"}}}),
    )
    with crash_before("changes"), pytest.raises(StreamingQueryException, match="Crash"):
        run_deferred_ingest(
            spark, places.dump, places.output, places.state, registry=registry_dir
        )
    decoded_df, quarantine_df, deferred_df = (table.read() for table in run())
    assert sorted(to_tuples(decoded_df.select("seq", "state", "calories"))) == [
        (0, "released", 3),
        (5, "decoded", 9),
    ]
    assert collect_reasons(quarantine_df) == [(1, "value_bad_body")] and to_tuples(
        deferred_df.select("seq")
    ) == [(2,)]


def test_int64_overflow_is_quarantined_and_changelog_stays_ordered(
    spark, places, registry_path
):
    records = [
        make_animal_record(1, 4, 5),
        make_food_record(2, -(2**63)),
        make_food_record(3, -1),
        make_food_record(4, 7),
    ]
    write_stream_input(places.dump, "topic_dump", records)
    run_feeder_job(
        spark,
        places.dump,
        places.output,
        places.state,
        registry=registry_path,
        n_partitions=8,
    )
    assert collect_reasons(spark.read.parquet(f"{places.output}/quarantine")) == [
        (3, "overflow")
    ]
    changelog = pq.read_table(
        f"{places.output}/changelog", columns=["value_bytes", "log_partition"]
    )
    assert to_tuples(changelog) == [
        (encode_frame(10, fill), zoo_hash(10) % 8) for fill in (-(2**63), 7 - 2**63)
    ]


def test_totals_load_sends_records_to_broker_with_partition(
    spark, places, registry_path, monkeypatch
):
    sent = []
    monkeypatch.setattr(
        Broker,
        "append",
        lambda self, records, batch: sent.extend(to_broker(records).collect()),
    )
    export.run_totals_load(
        spark,
        write_stream_input(
            places.totals, "opening_fills", [(1, 2, 4, 9, BASE_TIMESTAMP, 7)]
        ),
        registry_path,
        "",
    )
    (row,) = sent
    assert (row.topic, row.partition, row.key, row.value) == (
        "fills",
        5,
        encode_frame(9, 2, 4),
        encode_frame(10, 9),
    )


def test_frame_rejects_int_field_overflow(spark, places):
    fields = {"fills": {"type": "array", "items": "int"}}
    registry = Registry(
        spark,
        write_stream_input(
            places.state,
            "schema_registry",
            build_registry_rows({"old-value": {1: fields}}),
        ),
    )

    def encode(number):
        df = spark.sql(
            f"SELECT struct(array(bigint({number})) AS fills) AS value UNION ALL SELECT NULL"
        )
        return set(to_tuples(frame(df, registry, "old", ["value"])))

    assert encode(INT_MAX) == {(encode_frame(1, [INT_MAX]),), (None,)}
    with pytest.raises(Exception, match="does not fit an int field of old-value"):
        encode(INT_MAX + 1)


def test_narrowed_frames_decode_with_copied_registry(
    spark, odd_dir, registry_path, places
):
    dump_paths = (
        f"{odd_dir}/{name}.parquet" for name in ("topic_dump", "published_dump")
    )
    output = run_frame_narrowing(spark, *dump_paths, registry_path, places.output)
    registry = Registry(spark, output.path("registry"))
    rosters_df = unframe_topic(
        output.read("records").filter("topic = 'rosters'"), registry, "rosters"
    )
    narrowed_schema = registry.latest("rosters-value")
    assert "bigint" not in narrowed_schema.declared.simpleString()
    assert set(to_tuples(rosters_df.select("value_schema_id", "value_fault"))) == {
        (narrowed_schema.schema_id, None),
        (None, None),
    }


def test_large_registry_supports_lookup_by_subject(spark, places):
    columns = (
        "concat('t', id, '-key') AS subject",
        "int(id) AS schema_id",
        "array('a') AS field_names",
    )
    spark.range(150_000).selectExpr(*columns, "'' AS schema_json").write.parquet(
        places.state
    )
    registry = Registry(spark, places.state)
    assert registry.latest("t149999-key").schema_id == 149_999 and registry.unused_ids(
        2
    ) == range(150_000, 150_002)


def test_arrival_seq_orders_by_timestamp_but_preserves_offset_order(spark):
    minutes = {("food", 0): 5, ("food", 1): 1, ("animals", 0): 3, ("animals", 1): 7}
    rows = [
        (None, b"", topic, 0, offset, BASE_TIMESTAMP.replace(minute=m, tzinfo=UTC))
        for (topic, offset), m in minutes.items()
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    sequenced_rows = (
        assign_arrival_seq(from_broker(spark.createDataFrame(rows, schema)), batch=1)
        .orderBy("seq")
        .collect()
    )
    assert [row.record_ts for row in sequenced_rows] == [
        BASE_TIMESTAMP.replace(minute=minute) for minute in (3, 5, 1, 7)
    ]
    assert [row.seq - 2**40 for row in sequenced_rows] == [1, 2, 3, 4]


def test_to_broker_preserves_per_key_order(spark):
    rows = [
        ("t", 8, 1, b"k", b"third"),
        ("t", 8, -1, b"k", b"second"),
        ("t", 7, 1, b"k", b"first"),
    ]
    schema = "topic string, seq bigint, sign int, key_bytes binary, value_bytes binary"
    sent = to_tuples(to_broker(spark.createDataFrame(rows, schema)))
    assert [row[2] for row in sent] == [b"first", b"second", b"third"]
    assert sent[1] == ("t", b"k", b"second", [{"key": "step", "value": b"8:-1"}])


@pytest.mark.parametrize(
    ("job", "table", "topic"),
    [
        (ingest.run_animal_ingest, "changelog", "animals"),
        (ingest.run_outcome_ingest, "outcomes", "outcomes"),
    ],
)
def test_every_ingested_record_is_decoded_or_quarantined(
    spark, odd_dir, registry_path, places, job, table, topic
):
    output = job(spark, f"{odd_dir}/topic_dump.parquet", registry_path, places.output)
    records_by_seq = {
        row.seq: tuple(vars(row).values())
        for row in model.topic(Tables(odd_dir), topic)
    }
    quarantined = to_tuples(output.read("quarantine"))
    assert sorted(
        row[0] for row in quarantined + to_tuples(output.read(table))
    ) == sorted(records_by_seq)
    assert quarantined and all(
        row[:-1] == records_by_seq[row[0]] and row[-1] for row in quarantined
    )


def test_feeding_resumes_from_exported_and_restored_totals(
    spark, places, registry_path, tmp_path
):
    write_stream_input(
        places.totals,
        "opening_fills",
        [(1, 1, 4, 9, BASE_TIMESTAMP, 7), (2, 2, 4, 9, BASE_TIMESTAMP, 7)],
    )
    export.run_totals_export(spark, places.totals, registry_path, places.output)
    write_stream_input(
        places.totals,
        "opening_fills",
        [(3, 1, 4, None, BASE_TIMESTAMP, 7), (4, 2, 4, 3, BASE_TIMESTAMP, 7)],
    )
    export_output = export.run_totals_export(
        spark, places.totals, registry_path, places.output
    )
    assert [
        name for name in os.listdir(export_output.path("records")) if "=" in name
    ] == ["log_partition=5"]

    records = to_tuples(
        export_output.read("records").select("key_bytes", "value_bytes")
    )
    write_stream_input(
        places.dump,
        "topic_dump",
        [make_dump_record(1, "fills", *record) for record in records],
    )
    restore_output = ingest.run_totals_restore(
        spark, places.dump, registry_path, places.state
    )
    write_stream_input(places.animals, "animal_log", [upsert(1, 4, 5, zoo=2)])
    write_stream_input(places.parcels, "food_parcels", [parcel(2, 1, zoo=2)])
    feeding_output = run_feeding(
        spark,
        places.parcels,
        places.animals,
        f"{tmp_path}/fed",
        totals=restore_output.path("totals"),
    )
    assert to_tuples(feeding_output.read("status").select("key.*", "value.*")) == [
        (2, 4, 4)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (export.run_animal_export, "animal_log"),
        (export.run_totals_export, "opening_fills"),
        (export.run_roster_export, "stored_rosters"),
        (export.run_wide_export, "wide_records"),
        (messages.run_list_export, "wide_records"),
    ],
)
def test_exports_write_nothing_on_unknown_subject(spark, odd_dir, places, job, table):
    with pytest.raises(UnknownSubject):
        job(
            spark,
            f"{odd_dir}/{table}.parquet",
            write_stream_input(places.state, "schema_registry", []),
            places.output,
        )
    assert not os.path.exists(places.output)


def test_wide_export_writes_nothing_on_schema_mismatch(spark, odd_dir, places):
    updated_subjects = SUBJECTS | {
        "wide-value": {18: SUBJECTS["wide-value"][17] | {"str1": "long"}}
    }
    registry_dir = write_stream_input(
        places.state, "schema_registry", build_registry_rows(updated_subjects)
    )
    with pytest.raises(SchemaMismatch, match="wide-value"):
        export.run_wide_export(
            spark, f"{odd_dir}/wide_records.parquet", registry_dir, places.output
        )
    assert not os.path.exists(places.output)


def test_wide_export_publishes_nothing_on_round_trip_mismatch(
    spark, places, registry_path, monkeypatch
):
    def lossy_frame(df, *args):
        return frame(
            df.withColumn("value", col("value").withField("str5", lit(""))), *args
        )

    monkeypatch.setattr(export, "frame", lossy_frame)
    write_stream_input(places.dump, "wide_records", [wide_record(7)])
    with pytest.raises(export.RoundTripMismatch, match="seq 7"):
        export.run_wide_export(spark, places.dump, registry_path, places.output)
    assert not VersionedOutput(spark, places.output).exists()


def test_default_wide_record_encodes_to_150_bytes(spark, tmp_path):
    write_stream_input(
        tmp_path / "wide_records.parquet", "wide_records", [wide_record(1)]
    )
    assert to_tuples(messages.wide_size_profile(spark, str(tmp_path))) == [
        (2, 1, 150, 150, 150, 6990)
    ]


def test_list_export_publishes_5000_record_list_and_quarantines_10000_record_list(
    spark, places, registry_path
):
    write_stream_input(
        places.dump,
        "wide_records",
        [wide_record(seq, owner=1 + (seq >= 5000)) for seq in range(15_000)],
    )
    output = messages.run_list_export(spark, places.dump, registry_path, places.output)
    assert to_tuples(output.read("quarantine")) == [(2, 10_000, 1_240_015, "too_large")]
    (message,) = unframe_topic(
        output.read("messages"), Registry(spark, registry_path), "lists"
    ).collect()
    assert (message.key.fk_id1, message.total_bytes) == (1, 620_014)
    assert message.value.records == [wide_record(0, owner=1)[2:]] * 5000


def test_split_list_export_with_small_limit_loses_no_records(
    spark, odd_dir, registry_path, places, slice_rows
):
    slice_rows(10)
    tables = Tables(odd_dir)
    source_path = f"{odd_dir}/wide_records.parquet"
    output = messages.run_split_list_export(
        spark, source_path, registry_path, places.output, limit=20_000
    )
    published = to_tuples(output.read("messages").drop("key_bytes", "value_bytes"))
    assert_same_rows(published, model.list_split_to_fit(tables, limit=20_000))
    rejected_counts = (
        output.read("quarantine").count(),
        output.read("incomplete").count(),
    )
    assert all(rejected_counts) and sum(row[4] for row in published) + sum(
        rejected_counts
    ) == len(tables.log("wide_records"))
