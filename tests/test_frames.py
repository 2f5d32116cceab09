"""Tests for frame encoding, decoding, encoded sizes and partition hashing."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.functions import decoding
from paddock.functions.decoding import decode_frames
from paddock.functions.encoding import encode_values
from paddock.functions.hashing import with_key_hash, with_log_partition
from paddock.functions.sizes import varint_sort_key, record_size
from paddock.operators.records import frame, unframe_topic
from paddock.plans.placement import build_balance_report
from paddock.sources.registry import Registry
from tests.models import wire
from tests.support import write_stream_input, to_tuples

LONGS = st.one_of(st.integers(-(2**63), 2**63 - 1), st.integers(-200, 200))
ITEMS = st.tuples(st.text(max_size=3), st.lists(LONGS, max_size=3))
RECORDS = st.tuples(
    LONGS,
    st.text(),
    st.lists(LONGS),
    st.lists(ITEMS, max_size=3),
    st.lists(st.tuples(LONGS, LONGS)),
)
ITEM_TYPE = pa.struct({"name": pa.string(), "numbers": pa.list_(pa.int64())})
PAIR_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64()})
LIST_FIELDS = {
    "numbers": pa.list_(pa.int64()),
    "items": pa.list_(ITEM_TYPE),
    "pairs": pa.list_(PAIR_TYPE),
}
RECORD_TYPE = pa.struct({"id": pa.int64(), "text": pa.string(), **LIST_FIELDS})

# Values on both sides of every boundary where a varint or two's-complement encoding grows by a byte.
BOUNDARY_VALUES = sorted(
    {
        sign * 2**bits + offset
        for bits in range(63)
        for sign in (1, -1)
        for offset in (-1, 0)
    }
    | {-(2**63)}
)
# Synthetic frame bodies, biased towards small values and continuation bytes so that some are valid.
FRAME_BODIES = st.lists(
    st.sampled_from([0, 1, 2, 3, 4, 0x7F, 0x80, 0x80, 0x81, 0xFF, 0xFF]), max_size=24
).map(bytes)


def decoded(frames, schema):
    return decode_frames(pa.array(frames, pa.binary()), {7: schema}, schema).field(
        "record"
    )


@settings(deadline=None)
@given(st.lists(RECORDS, min_size=1, max_size=6))
def test_encoding_matches_avro_format_and_round_trips(records):
    batch = pa.array(records, RECORD_TYPE)[1:]
    assert encode_values(batch).to_pylist() == [
        wire.avro(record) for record in records[1:]
    ]
    assert decoded(
        [wire.encode_frame(7, *record) for record in records[1:]], RECORD_TYPE
    ).equals(batch)


@settings(deadline=None, max_examples=300)
@given(st.lists(FRAME_BODIES, max_size=8))
def test_body_is_valid_iff_it_has_one_varint_per_field(bodies):
    varints_per_body = [wire.decode_varints(body) or [] for body in bodies]
    expected = [
        dict(zip("ab", varints)) if len(varints) == 2 else None
        for varints in varints_per_body
    ]
    assert (
        decoded([wire.encode_frame(7) + body for body in bodies], PAIR_TYPE).to_pylist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(st.one_of(FRAME_BODIES, st.binary()), RECORDS)
def test_malformed_frame_does_not_affect_adjacent_frames(body, record):
    fuzzed_frame = wire.encode_frame(7) + body
    valid_frame = wire.encode_frame(7, *record)
    records = decoded(
        [fuzzed_frame, valid_frame, None, valid_frame[:-1], valid_frame, fuzzed_frame],
        RECORD_TYPE,
    ).to_pylist()
    (expected,) = pa.array([record], RECORD_TYPE).to_pylist()
    assert records == [records[0], expected, None, None, expected, records[0]]


def test_decoder_accepts_multi_block_arrays_and_rejects_invalid_utf8():
    multi_block_frame = wire.encode_frame(7, "x", 2, 10, 20, -1, 1, 30, 0)
    assert decoded(
        [multi_block_frame, wire.encode_frame(7, 1) + b"\xff\0"], ITEM_TYPE
    ).to_pylist() == [
        {"name": "x", "numbers": [10, 20, 30]},
        None,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(ITEMS, max_size=4), FRAME_BODIES, st.integers(0, 60))
def test_list_decoding_is_independent_of_batch_size(items, random_bytes, offset):
    schema = pa.struct({"items": pa.list_(ITEM_TYPE), "id": pa.int64()})
    valid_frame = wire.encode_frame(7, items, 1)
    for frame_bytes in (
        valid_frame,
        valid_frame[:offset] + random_bytes,
        valid_frame[:offset] + random_bytes[:1] + valid_frame[offset + 1 :],
    ):
        assert (
            decoded([frame_bytes], schema).to_pylist() * 100
            == decoded([frame_bytes] * 100, schema).to_pylist()
        )


def test_long_list_with_strings_decodes_in_few_read_calls(monkeypatch):
    calls = []
    original_read = decoding._BatchFrameReader.read
    monkeypatch.setattr(
        decoding._BatchFrameReader,
        "read",
        lambda *args: calls.append(1) or original_read(*args),
    )
    schema = pa.struct({"items": pa.list_(ITEM_TYPE)})
    items = [(f"n{n}", [n, -n]) for n in range(2000)]
    assert decoded([wire.encode_frame(7, items)], schema).equals(
        pa.array([(items,)], schema)
    )
    assert len(calls) < 10


@pytest.mark.parametrize(
    ("kind", "item"),
    [(ITEM_TYPE, ("name", list(range(100)))), (PAIR_TYPE, (70_000, 900))],
)
def test_peak_decoding_memory_does_not_grow_with_batch_size(kind, item):
    schema = pa.struct({"items": pa.list_(kind)})

    def measure_peak_bytes(batch_bytes):
        frame_bytes = wire.encode_frame(7, [item] * 20)
        expected = pa.scalar(([item] * 20,), schema)
        frames = pa.array([frame_bytes] * (batch_bytes // len(frame_bytes)))
        n_decoded = 0
        tracemalloc.start()
        try:
            for chunk in decoding.decode_in_chunks(frames, {7: schema}, schema):
                assert chunk.field("record").equals(pa.repeat(expected, len(chunk)))
                n_decoded += len(chunk)
            assert n_decoded == len(frames)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(8 << 20) < 1.2 * measure_peak_bytes(2 << 20)


def test_nested_null_is_rejected_instead_of_encoded_as_tombstone():
    with pytest.raises(ValueError, match="null field or list element"):
        encode_values(pa.array([("x", [1, None])], ITEM_TYPE))


def test_frame_preserves_null_keys_and_values_and_auto_registers_subjects(
    spark, tmp_path
):
    registry_dir = write_stream_input(tmp_path, "schema_registry", [])
    rows = [(1, {"a": 1}, {"a": 1}), (2, None, {"a": -1}), (3, {"a": 2}, None)]
    df = spark.createDataFrame(
        rows, "seq int, key struct<a: int>, value struct<a: int>"
    )
    framed_df = frame(df, Registry(spark, registry_dir, auto_register=True), "simple")

    registry = Registry(spark, registry_dir)
    assert [
        registry.latest(f"simple-{side}").schema_id for side in ("key", "value")
    ] == [1, 1]
    assert min(to_tuples(framed_df)) == (1, b"\0\0\0\0\1\2", b"\0\0\0\0\1\2")
    assert (
        sorted(
            to_tuples(unframe_topic(framed_df, registry, "simple").select(*df.columns))
        )
        == rows
    )


def test_fields_are_encoded_in_schema_order(spark, registry_path):
    df = spark.sql(
        "SELECT struct(2 AS animal_id, 1 AS zoo_id) AS key, struct(3 AS fill) AS value"
    )
    framed_df = frame(df, Registry(spark, registry_path), "fills")
    assert to_tuples(framed_df) == [
        (wire.encode_frame(9, 1, 2), wire.encode_frame(10, 3))
    ]


def test_sizes_sort_order_and_hashes_at_encoding_boundaries(spark):
    numbers_df = spark.createDataFrame(pa.table({"n": BOUNDARY_VALUES}))
    actual_df = with_key_hash(numbers_df, "n", "hash").withColumn(
        "size", record_size(numbers_df, "n")
    )
    expected = [
        (n, wire.zoo_hash(n), len(wire.varint(n)))
        for n in sorted(BOUNDARY_VALUES, key=wire.varint)
    ]
    assert to_tuples(actual_df.orderBy(varint_sort_key("n"))) == expected


def test_known_hashes_and_partitions(spark):
    known_hashes = {
        0: 375494588,
        1: 2107329057,
        2: 1013532917,
        128: 327244933,
        -129: 582432184,
        32768: 1977223812,
    }
    known_hashes |= {2**31 - 1: 1137727323, -(2**31): 2082068382}
    zoos_df = spark.createDataFrame(
        [(zoo_id,) for zoo_id in [*known_hashes, None]], "zoo_id int"
    )
    assert dict(to_tuples(with_key_hash(zoos_df, "zoo_id", "hash"))) == known_hashes | {
        None: None
    }
    assert sorted(
        to_tuples(with_log_partition(zoos_df.filter("zoo_id IN (1, 2)"), "zoo_id", 8))
    ) == [(1, 1), (2, 5)]


def test_million_zoos_are_evenly_distributed_across_partitions(spark):
    zoos_df = spark.range(1, 1_000_001).selectExpr("id AS zoo_id", "1L AS n_parcels")
    report_df = build_balance_report(zoos_df, [1, 8, 16, 32]).select(
        "n_partitions", "log_partition", "zoo_percent"
    )
    assert sorted(to_tuples(report_df)) == [
        (n, partition, 100 // n) for n in (1, 8, 16, 32) for partition in range(n)
    ]


def test_balance_report_fails_on_zoo_without_partition(spark):
    with pytest.raises(Exception, match="falls outside the partitions"):
        build_balance_report(
            spark.sql("SELECT bigint(NULL) AS zoo_id, 1L AS n_parcels"), [2]
        ).collect()
