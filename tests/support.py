"""Helpers for building inputs and for comparing results."""

import os
import uuid
from collections import Counter
from datetime import datetime
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_PARCEL_FIELDS = {"seq": _LONG, "food_id": _LONG, "zoo_id": _LONG, "calories": _INT}
_ANIMAL_VALUE_FIELDS = {"zoo_id": _LONG, "max_calories": _INT}
_TIMESTAMP_FIELDS = {"record_ts": _TIME, "arrived_at": _TIME}
_FRAME_FIELDS = {"key_bytes": pa.binary(), "value_bytes": pa.binary()}

SCHEMAS = {
    "food_parcels": dict(**_PARCEL_FIELDS, **_TIMESTAMP_FIELDS),
    "animal_log": dict(
        seq=_LONG,
        animal_id=_LONG,
        deleted=pa.bool_(),
        **_ANIMAL_VALUE_FIELDS,
        **_TIMESTAMP_FIELDS,
    ),
    "opening_fills": dict(
        seq=_LONG,
        zoo_id=_LONG,
        animal_id=_LONG,
        fill=_INT,
        record_ts=_TIME,
        log_partition=_INT,
    ),
    "stored_rosters": dict(
        zoo_id=_LONG,
        animals=pa.list_(pa.struct(dict(animal_id=_LONG, **_ANIMAL_VALUE_FIELDS))),
        record_ts=_TIME,
    ),
    "past_outcomes": dict(
        **_PARCEL_FIELDS, animal_id=_LONG, fill=_INT, record_ts=_TIME
    ),
    "topic_dump": dict(
        seq=_LONG,
        topic=_TEXT,
        log_partition=_INT,
        log_offset=_LONG,
        record_ts=_TIME,
        **_FRAME_FIELDS,
    ),
    "schema_registry": dict(
        subject=_TEXT, schema_id=_INT, field_names=pa.list_(_TEXT), schema_json=_TEXT
    ),
    "wide_records": dict(
        seq=_LONG,
        record_key=_TEXT,
        **dict.fromkeys(["record_id", "fk_id1", "fk_id2", "fk_id3"], _LONG),
        **{f"str{n}": _TEXT for n in range(1, 7)},
        **dict.fromkeys(["frs", "fts"], pa.list_(_LONG)),
    ),
}
SCHEMAS["published_dump"] = SCHEMAS["topic_dump"]

BASE_TIMESTAMP = datetime(2025, 3, 3, 12)


class Crash(Exception):
    """Raised to simulate a job being killed."""


def write_table(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the input table ``table_name``."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)
    return str(path)


def write_stream_input(source_dir, table_name, rows):
    """Atomically add a Parquet file of rows to a streaming source directory."""
    os.rename(
        write_table(f"{source_dir}/_writing", table_name, rows),
        f"{source_dir}/{uuid.uuid4().hex}.parquet",
    )
    return str(source_dir)


def parcel(seq, calories, zoo=10, food=100):
    return seq, food, zoo, calories, BASE_TIMESTAMP, BASE_TIMESTAMP


def upsert(seq, animal_id, max_calories, zoo=10):
    return seq, animal_id, False, zoo, max_calories, BASE_TIMESTAMP, BASE_TIMESTAMP


def delete(seq, animal_id):
    return seq, animal_id, True, None, None, BASE_TIMESTAMP, BASE_TIMESTAMP


class Tables:
    """Reads a directory of input tables as Python rows; ``n_deliveries`` is the number of streaming input batches."""

    def __init__(self, data_dir, n_deliveries=2):
        self.data_dir = data_dir
        self.n_deliveries = n_deliveries

    def rows(self, table_name):
        return _read(f"{self.data_dir}/{table_name}.parquet")

    def log(self, table_name):
        """Return the table's rows, deduplicated and sorted by ``seq``."""
        return sorted(
            {row.seq: row for row in self.rows(table_name)}.values(),
            key=lambda row: row.seq,
        )

    def sql(self, statement):
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.register(
                    table_name, pq.read_table(f"{self.data_dir}/{table_name}.parquet")
                )
            return connection.sql(statement).to_arrow_table()


@cache
def _read(path):
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]


def to_tuples(table):
    """Collect the rows of a DataFrame or an Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = Counter(actual)
    expected = Counter(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} extra: {extra[:3]}"
