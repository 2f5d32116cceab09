"""Build records with ``key`` and ``value`` structs, and convert them to and from binary frames."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr, lit, raise_error, struct, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from paddock.functions.decoding import decode_frame
from paddock.functions.encoding import encode_frame
from paddock.sources.registry import SIDES, Registry

FRAMED_COLUMNS = "key_bytes binary, value_bytes binary"


def to_keyed_records(
    rows: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """Nest the given columns into ``key`` and ``value`` structs, preserving the columns in ``keep``."""
    return rows.select(
        *keep, struct(*key_columns).alias("key"), struct(*value_columns).alias("value")
    )


def frame(
    records: DataFrame, registry: Registry, topic: str, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Replace ``key`` and ``value`` with ``key_bytes`` and ``value_bytes``, encoded with the topic's latest schemas.

    A null key or value stays null. An unregistered subject or a schema mismatch fails immediately, before any
    job runs. A value that overflows an ``int`` field fails the job that writes it.
    """
    frames = {}
    for side in sides:
        record, input_type = col(side), records.schema[side].dataType
        schema = registry.for_writing(f"{topic}-{side}", input_type)
        if input_type.names != schema.field_names:
            record = when(
                record.isNotNull(),
                struct(*(record[name].alias(name) for name in schema.field_names)),
            )
        if schema.declared != schema.record:
            overflow_error = raise_error(
                lit(f"a number does not fit an int field of {schema.subject}")
            )
            record = when(
                out_of_range(record, schema.declared), overflow_error
            ).otherwise(record)
        frames[f"{side}_bytes"] = encode_frame(record, schema.schema_id)
    return records.withColumns(frames).drop(*sides)


def out_of_range(value: Column, declared_type: DataType) -> Column:
    """Recursively check whether any value declared as a 32-bit integer is outside that range."""
    match declared_type:
        case IntegerType():
            return ~value.between(-(2**31), 2**31 - 1)
        case ArrayType():
            return exists(
                value, lambda item: out_of_range(item, declared_type.elementType)
            )
        case StructType():
            return reduce(
                or_,
                (
                    out_of_range(value[field.name], field.dataType)
                    for field in declared_type
                ),
            )
    return lit(False)


def unframe(
    records: DataFrame,
    side: str,
    writer_schemas: Mapping[int, StructType],
    wanted: StructType,
) -> DataFrame:
    """Decode ``<side>_bytes`` into the struct ``<side>``, adding ``<side>_schema_id`` and ``<side>_fault``.

    ``writer_schemas`` maps each of the subject's schema ids to its record type; fields are resolved by name. The
    struct is null for null input, which is not an error, and for a frame with one of these errors:

    * ``bad_header``: the frame is shorter than a header or does not start with magic byte 0;
    * ``unknown_schema``: the schema id is not registered under the subject;
    * ``bad_body``: the payload is not exactly one record of that schema.
    """
    is_registered = (
        f"_decoded.schema_id IN ({', '.join(map(str, writer_schemas))})"
        if writer_schemas
        else "false"
    )
    error_expr = f"""CASE
        WHEN {side}_bytes IS NULL OR _decoded.record IS NOT NULL THEN NULL
        WHEN _decoded.schema_id IS NULL THEN 'bad_header'
        WHEN {is_registered} THEN 'bad_body'
        ELSE 'unknown_schema' END"""
    decoded = records.withColumn(
        "_decoded", decode_frame(f"{side}_bytes", writer_schemas, wanted)
    )
    output_exprs = [
        f"_decoded.record AS {side}",
        f"_decoded.schema_id AS {side}_schema_id",
        f"{error_expr} AS {side}_fault",
    ]
    return decoded.selectExpr("*", *output_exprs).drop("_decoded")


def integer_record_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, LongType()) for name in names])


def unframe_integers(
    records: DataFrame, registry: Registry, topic: str, **fields: Sequence[str]
) -> DataFrame:
    """Apply ``unframe`` to a topic with only integer fields. Pass the fields to read as ``key=`` and ``value=``."""
    for side, names in fields.items():
        writer_schemas = {
            s.schema_id: integer_record_schema(s.field_names)
            for s in registry.versions(f"{topic}-{side}")
        }
        records = unframe(records, side, writer_schemas, integer_record_schema(names))
    return records


def unframe_topic(records: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Decode keys and values from any registered schema version into the latest one. The inverse of ``frame``."""
    for side in SIDES:
        subject = f"{topic}-{side}"
        writer_schemas = {
            schema.schema_id: schema.record for schema in registry.versions(subject)
        }
        records = unframe(
            records, side, writer_schemas, registry.latest(subject).record
        )
    return records


def message_size() -> Column:
    """Return the combined size in bytes of a framed record's key and value, counting null as 0."""
    return expr(
        "bigint(coalesce(length(key_bytes), 0)) + coalesce(length(value_bytes), 0)"
    )
