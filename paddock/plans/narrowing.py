"""Republish topic dumps for consumers whose schemas use 32-bit integers."""

import json
from dataclasses import astuple, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from paddock.functions.encoding import HEADER_BYTES, encode_frame
from paddock.operators.changelog import deduplicate_log
from paddock.operators.records import integer_record_schema, out_of_range, unframe
from paddock.sources.outputs import TableSet, publish
from paddock.sources.registry import SIDES, Registry, Schema
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import PUBLISHED_DUMP, SCHEMA_REGISTRY, TOPIC_DUMP

# Array fields whose elements stay 64-bit for all consumers.
LONG_FIELDS = ("frs", "fts")


def run_frame_narrowing(
    spark: SparkSession, dump: str, published: str, registry: str, output: str
) -> TableSet:
    """Re-encode both dumps with 32-bit versions of their subjects' latest schemas, as ``records`` partitioned by topic.

    The new schemas are added to a copy of the registry, published as ``registry``. A record that is malformed, lacks a
    field or has an out-of-range value goes to ``quarantine`` unchanged, so values never silently overflow.
    """
    paths = {TOPIC_DUMP: dump, PUBLISHED_DUMP: published}
    logs = (
        deduplicate_log(table.read(spark, path)).withColumn("source", lit(table.name))
        for table, path in paths.items()
    )
    records, schemas = materialize(reduce(DataFrame.union, logs)), Registry(
        spark, registry
    )
    registered = schemas.table().select(
        regexp_extract("subject", "^(.*)-(key|value)$", 1).alias("topic")
    )
    topics = sorted(
        row.topic
        for row in records.select("topic").distinct().intersect(registered).collect()
    )

    schemas = Registry(spark, registry, *topics)
    latest = [
        versions[-1]
        for topic in topics
        for side in SIDES
        if (versions := schemas.versions(f"{topic}-{side}"))
    ]
    targets = {
        schema.subject: schema
        for schema in map(_build_target_schema, latest, schemas.unused_ids(len(latest)))
    }
    topic_dfs = [
        _rewrite_frames(records.filter(col("topic") == topic), schemas, targets, topic)
        for topic in topics
    ]
    topic_dfs.append(
        _rewrite_frames(records.filter(~col("topic").isin(topics)), schemas, {}, "")
    )
    validated = materialize(reduce(DataFrame.union, topic_dfs))
    new_schemas = spark.createDataFrame(
        list(map(astuple, targets.values())), SCHEMA_REGISTRY.columns
    )
    tables = {
        "records": validated.filter("verdict = 'ok'"),
        "quarantine": validated.filter("verdict != 'ok'"),
    }
    return publish(
        spark, output, "topic", registry=schemas.table().union(new_schemas), **tables
    )


def _build_target_schema(latest: Schema, new_id: int) -> Schema:
    return replace(
        latest,
        schema_id=new_id,
        schema_json=json.dumps(_narrow_avro_type(json.loads(latest.schema_json))),
    )


def _narrow_avro_type(avro_type: str | dict) -> str | dict:
    match avro_type:
        case "long":
            return "int"
        case {"type": "array", "items": items}:
            return avro_type | {"items": _narrow_avro_type(items)}
        case {"type": "record", "fields": fields}:
            narrowed = [
                (
                    f
                    if f["name"] in LONG_FIELDS
                    else f | {"type": _narrow_avro_type(f["type"])}
                )
                for f in fields
            ]
            return avro_type | {"fields": narrowed}
    return avro_type


def _resolve_read_schema(writer_schema: Schema, target: Schema) -> StructType:
    """Return the read schema. Outcome values resolve by position because a legacy schema swaps two field names."""
    if target.subject != "outcomes-value":
        return writer_schema.record
    names = dict(enumerate(target.field_names))
    return integer_record_schema(
        [names.get(i, f"_extra_{i}") for i in range(len(writer_schema.field_names))]
    )


def _rewrite_frames(
    records: DataFrame, schemas: Registry, targets: dict[str, Schema], topic: str
) -> DataFrame:
    """Add a ``verdict`` column to one topic's records and re-encode the frames of those marked ``ok``."""
    columns = records.columns
    is_malformed = lit(False)
    is_out_of_range = lit(False)
    frames = {}
    is_ok = col("verdict") == "ok"
    for side in SIDES:
        raw, record, target = (
            col(f"{side}_bytes"),
            col(side),
            targets.get(f"{topic}-{side}"),
        )
        if target is None:
            is_malformed |= raw.isNotNull()
            continue
        read_schemas = {
            schema.schema_id: _resolve_read_schema(schema, target)
            for schema in schemas.versions(target.subject)
        }
        records = unframe(records, side, read_schemas, target.record)
        for name in target.field_names:
            is_malformed |= raw.isNotNull() & record[name].isNull()
        is_out_of_range |= out_of_range(record, target.declared)
        frames[f"{side}_bytes"] = when(
            is_ok, encode_frame(when(is_ok, record), target.schema_id)
        ).otherwise(raw)
    verdict = (
        when(is_malformed, "unsound")
        .when(is_out_of_range, "out_of_range")
        .otherwise("ok")
    )
    return (
        records.withColumn("verdict", verdict)
        .withColumns(frames)
        .select(*columns, "verdict")
    )


def narrow_frames_to_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation result under 32-bit schemas, with digests of its re-encoded payloads."""
    paths = (
        table.path(data_dir) for table in (TOPIC_DUMP, PUBLISHED_DUMP, SCHEMA_REGISTRY)
    )
    published = run_frame_narrowing(spark, *paths, scratch_path(spark))
    digests = (
        f"IF(verdict = 'ok', sha2(substring({side}_bytes, {HEADER_BYTES + 1}), 256), NULL) AS {side}_sha256"
        for side in SIDES
    )
    # An empty string cannot name a partition directory, so an empty topic is read back as null.
    combined = (
        published.read("records")
        .unionByName(published.read("quarantine"))
        .fillna("", "topic")
    )
    return combined.selectExpr("source", "seq", "topic", "verdict", *digests)
