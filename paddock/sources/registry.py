"""Schema registry table that maps the schema IDs in framed records to Avro schemas."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from paddock.sources.tables import SCHEMA_REGISTRY, SchemaMismatch

SIDES = ("key", "value")

_MAX_SCHEMA_ID = 2**31 - 1


class UnknownSubject(LookupError):
    """Raised when a job needs to write to a subject that has no registered schema."""


@dataclass(frozen=True)
class Schema:
    """A single schema version of a subject, such as ``food-value``."""

    subject: str
    schema_id: int
    field_names: list[str]
    schema_json: str

    @property
    def record(self) -> StructType:
        """The Spark schema of decoded frames, with all integers widened to 64 bits."""
        return _to_spark_type(json.loads(self.schema_json), LongType())

    @property
    def declared(self) -> StructType:
        """The Spark schema that output records must fit, with Avro ``int`` kept at 32 bits."""
        return _to_spark_type(json.loads(self.schema_json), IntegerType())


class Registry:
    """A schema registry that loads subjects lazily, so the backing table can be of any size.

    The subjects of ``topics`` are fetched in a single read. With ``auto_register``, ``path`` must be a
    directory so that new subjects can be appended.
    """

    def __init__(
        self, spark: SparkSession, path: str, *topics: str, auto_register: bool = False
    ):
        SCHEMA_REGISTRY.check(spark, path)
        self._spark = spark
        self._path = path
        self._auto_register = auto_register
        self._wanted = {f"{topic}-{side}" for topic in topics for side in SIDES}
        self._versions: dict[str, list[Schema]] = {}

    def table(self) -> DataFrame:
        return self._spark.read.schema(SCHEMA_REGISTRY.columns).parquet(self._path)

    def refresh(self) -> Registry:
        """Clear the cache so that newly registered schemas become visible."""
        self._versions = {}
        return self

    def limited_to(self, allowed_versions: Collection[tuple[str, int]]) -> Registry:
        """Restrict the subjects requested so far to the given (subject, ID) pairs until the next ``refresh``."""
        self._versions = {
            subject: [
                schema
                for schema in self.versions(subject)
                if (subject, schema.schema_id) in allowed_versions
            ]
            for subject in list(self._wanted)
        }
        return self

    def versions(self, subject: str) -> list[Schema]:
        if subject not in self._versions:
            self._wanted |= {
                subject,
                *(f"{subject.rpartition('-')[0]}-{side}" for side in SIDES),
            }
            loaded_versions = {
                name: [] for name in self._wanted - self._versions.keys()
            }
            for row in sorted(
                self.table().filter(col("subject").isin(*loaded_versions)).collect()
            ):
                loaded_versions[row.subject].append(Schema(*row))
            self._versions |= loaded_versions
        return self._versions[subject]

    def unused_ids(self, count: int) -> range:
        """Return the highest range of ``count`` unused positive IDs that starts right after a used ID or at 1."""
        used_ids = (
            self.table()
            .selectExpr("bigint(schema_id) AS id")
            .filter("id > 0")
            .union(self._spark.range(1))
        )
        blocked_ids = used_ids.selectExpr(
            f"explode(sequence(id - {max(count, 1)}, id - 1)) AS id"
        )
        base_id = (
            used_ids.subtract(blocked_ids)
            .filter(f"id + {count} <= {_MAX_SCHEMA_ID}")
            .agg(F.max("id"))
            .first()[0]
        )
        return range(base_id + 1, base_id + 1 + count)

    def latest(self, subject: str) -> Schema:
        """Return the subject's schema with the highest ID, which is the one writers use."""
        versions = self.versions(subject)
        if not versions:
            raise UnknownSubject(f"subject {subject} is not registered in {self._path}")
        return versions[-1]

    def require(self, *topics: str) -> None:
        """Raise ``UnknownSubject`` unless every topic has both a key schema and a value schema."""
        for topic in topics:
            self.latest(f"{topic}-key")
            self.latest(f"{topic}-value")

    def for_writing(self, subject: str, record_type: StructType) -> Schema:
        """Return the subject's writer schema, validating that its fields match ``record_type`` in any order."""
        if self._auto_register and not self.versions(subject):
            self._register(subject, record_type)
        schema = self.latest(subject)
        actual = _to_spark_type(_to_avro_type(record_type, "Record"), LongType())
        expected = schema.record
        if {f.name: f.dataType for f in actual} != {
            f.name: f.dataType for f in expected
        }:
            raise SchemaMismatch(
                f"{subject} is {expected.simpleString()}, not {actual.simpleString()}"
            )
        return schema

    def _register(self, subject: str, record_type: StructType) -> None:
        """Register a schema under ``subject``, reusing the ID of an identical schema if one exists."""
        schema_json = json.dumps(_to_avro_type(record_type, "Record"))
        existing_id = (
            self.table()
            .filter(col("schema_json") == schema_json)
            .agg(F.min("schema_id"))
            .first()[0]
        )
        schema = Schema(
            subject,
            self.unused_ids(1)[0] if existing_id is None else existing_id,
            record_type.names,
            schema_json,
        )
        schema_df = self._spark.range(1, numPartitions=1).select(
            *(lit(v).alias(k) for k, v in vars(schema).items())
        )
        schema_df.write.mode("append").parquet(self._path)
        self._versions[subject].append(schema)


def _to_spark_type(avro_type: str | dict, int_type: DataType) -> DataType:
    match avro_type:
        case "int":
            return int_type
        case "long":
            return LongType()
        case "string":
            return StringType()
        case {"type": "array", "items": items}:
            return ArrayType(_to_spark_type(items, int_type))
        case {"type": "record", "fields": fields}:
            return StructType(
                [
                    StructField(field["name"], _to_spark_type(field["type"], int_type))
                    for field in fields
                ]
            )
    raise SchemaMismatch(f"unsupported Avro type {avro_type!r}")


def _to_avro_type(data_type: DataType, name: str) -> str | dict:
    match data_type:
        case IntegralType():
            return "long"
        case StringType():
            return "string"
        case ArrayType():
            return {
                "type": "array",
                "items": _to_avro_type(data_type.elementType, name),
            }
        case StructType():
            fields = [
                {"name": f.name, "type": _to_avro_type(f.dataType, f"{name}_{f.name}")}
                for f in data_type
            ]
            return {"type": "record", "name": name, "fields": fields}
    raise SchemaMismatch(f"{data_type.simpleString()} cannot be written in a frame")
