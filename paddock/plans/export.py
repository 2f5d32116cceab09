"""Batch jobs that serialize typed tables as framed key/value records.

Each job validates its subjects and columns against the schema registry before writing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sha2, struct

from paddock.functions.formats import frames_as_hex, distinct_sorted_array
from paddock.functions.hashing import LOG_PARTITIONS, with_log_partition
from paddock.functions.sizes import MAX_MESSAGE_BYTES
from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import deduplicate_log
from paddock.operators.records import (
    frame,
    to_keyed_records,
    message_size,
    unframe_topic,
)
from paddock.plans import inputs
from paddock.plans.inputs import CHANGELOG_VALIDATOR, WIDE_FIELDS, WIDE_RECORD_VALIDATOR
from paddock.session import run_concurrently
from paddock.sources.broker import Broker
from paddock.sources.outputs import TableSet, VersionedOutput, publish
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import (
    ANIMAL_LOG,
    OPENING_FILLS,
    SAVED_TOTALS,
    SCHEMA_REGISTRY,
    STORED_ROSTERS,
    WIDE_RECORDS,
    Table,
)


class RoundTripMismatch(RuntimeError):
    """Raised when written frames do not decode to their source records."""


def run_animal_export(
    spark: SparkSession, animals: str, registry: str, output: str
) -> TableSet:
    """Publish the animal changelog as framed ``records``, with deletes as tombstones, plus a ``quarantine`` table."""
    animal_log = ANIMAL_LOG.read(spark, animals)
    deduplicated_df = deduplicate_log(inputs.changelog(animal_log, "record_ts"))
    records = to_keyed_records(
        deduplicated_df,
        inputs.ANIMAL_KEY,
        inputs.ANIMAL_FIELDS,
        keep=["seq", "record_ts", "deleted"],
    )
    records = records.withColumn("value", expr("IF(deleted, NULL, value)")).drop(
        "deleted"
    )
    framed_df = frame(records, Registry(spark, registry), "animals")
    return publish(
        spark,
        output,
        records=framed_df,
        quarantine=deduplicate_log(CHANGELOG_VALIDATOR.rejected(animal_log)),
    )


def run_totals_export(
    spark: SparkSession,
    totals: str,
    registry: str,
    output: str,
    *,
    n_partitions: int = LOG_PARTITIONS,
) -> TableSet:
    """Publish saved totals as ``records``, a state changelog hash-partitioned by zoo."""
    current_totals = inputs.get_current_totals(SAVED_TOTALS.read(spark, totals))
    records = encode_total_frames(
        current_totals, Registry(spark, registry), n_partitions, *ANIMAL_KEY_COLUMNS
    )
    return publish(spark, output, "log_partition", records=records)


def run_totals_load(
    spark: SparkSession,
    totals: str,
    registry: str,
    servers: str,
    *,
    n_partitions: int = LOG_PARTITIONS,
) -> None:
    """Write saved totals to the Kafka topic ``fills``, partitioned by zoo."""
    current_totals = inputs.get_current_totals(SAVED_TOTALS.read(spark, totals))
    records = encode_total_frames(
        current_totals, Registry(spark, registry), n_partitions, "seq"
    )
    Broker(spark, servers).append(records.withColumn("topic", lit("fills")), batch=0)


def encode_total_frames(
    totals: DataFrame, registry: Registry, n_partitions: int, *keep: str
) -> DataFrame:
    """Encode totals for the ``fills`` topic, with ``record_ts``, ``log_partition`` and the ``keep`` columns."""
    with_partition_df = with_log_partition(totals, "zoo_id", n_partitions)
    return frame(
        to_keyed_records(
            with_partition_df,
            ANIMAL_KEY_COLUMNS,
            ["fill"],
            keep=[*keep, "record_ts", "log_partition"],
        ),
        registry,
        "fills",
    )


def run_roster_export(
    spark: SparkSession,
    stored: str,
    registry: str,
    output: str,
    *,
    limit: int = MAX_MESSAGE_BYTES,
) -> TableSet:
    """Publish stored rosters as framed ``records``. Those over ``limit`` bytes go to ``quarantine`` without a value.

    Each roster is sorted and deduplicated, and elements with null fields are dropped.
    """
    not_null_condition = " AND ".join(
        f"animal.{name} IS NOT NULL" for name in inputs.ANIMAL_FIELDS
    )
    rosters = (
        STORED_ROSTERS.read(spark, stored)
        .withColumn(
            "sorted",
            expr(f"sort_array(filter(animals, animal -> {not_null_condition}))"),
        )
        .withColumn("animals", distinct_sorted_array("sorted"))
        .withColumn("n_animals", expr("bigint(size(animals))"))
    )
    records = to_keyed_records(
        rosters, ["zoo_id"], ["animals"], keep=["zoo_id", "n_animals"]
    )
    framed_df = frame(records, Registry(spark, registry), "rosters").withColumn(
        "total_bytes", message_size()
    )
    framed_df = materialize(
        framed_df.withColumn("value_sha256", sha2("value_bytes", 256))
    )
    oversized_df = (
        framed_df.filter(f"total_bytes > {limit}")
        .drop("value_bytes")
        .withColumn("reason", lit("too_large"))
    )
    return publish(
        spark,
        output,
        records=framed_df.filter(f"total_bytes <= {limit}"),
        quarantine=oversized_df,
    )


def run_wide_export(
    spark: SparkSession, records: str, registry: str, output: str
) -> TableSet:
    """Publish wide records as framed ``records``, and those with null value fields as ``quarantine``.

    As a round-trip check, the written frames are decoded, and nothing is published unless they match the input.
    """
    schema_registry = Registry(spark, registry)
    source_df = WIDE_RECORDS.read(spark, records)
    key = expr("IF(record_key IS NULL, NULL, struct(record_key)) AS key")
    keyed_df = WIDE_RECORD_VALIDATOR.passed(source_df).select(
        "seq", key, struct(*WIDE_FIELDS).alias("value")
    )
    framed_df = frame(deduplicate_log(keyed_df), schema_registry, "wide")

    versioned_output = VersionedOutput(spark, output)
    with versioned_output.publish() as staging:
        run_concurrently(
            spark,
            lambda: staging.write("records", framed_df),
            lambda: staging.write(
                "quarantine", deduplicate_log(WIDE_RECORD_VALIDATOR.rejected(source_df))
            ),
        )
        require_same_records(
            keyed_df, unframe_topic(staging.read("records"), schema_registry, "wide")
        )
    return versioned_output.current()


def require_same_records(expected: DataFrame, actual: DataFrame) -> None:
    """Raise unless both DataFrames have the same ``key`` and ``value`` at every ``seq``. Only digests are shuffled."""
    digest_expr = "unhex(sha2(to_json(struct(key, value)), 256)) AS digest"
    digests = expected.selectExpr("seq", digest_expr, "1 AS side").unionByName(
        actual.selectExpr("seq", digest_expr, "2 AS side")
    )
    side_masks = digests.groupBy("seq", "digest").agg(expr("bit_or(side) AS sides"))
    first_mismatch_seq = side_masks.filter("sides != 3").agg(F.min("seq")).first()[0]
    if first_mismatch_seq is not None:
        raise RoundTripMismatch(
            f"the record at seq {first_mismatch_seq} does not decode to its input"
        )


def _run_export_job(job, spark: SparkSession, data_dir: str, source: Table) -> TableSet:
    return job(
        spark,
        source.path(data_dir),
        SCHEMA_REGISTRY.path(data_dir),
        scratch_path(spark),
    )


def export_animal_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animal changelog as framed records, with a tombstone (null value) for each delete."""
    records = _run_export_job(run_animal_export, spark, data_dir, ANIMAL_LOG).read(
        "records"
    )
    return records.select("seq", "record_ts", *frames_as_hex())


def fill_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved totals as framed records, each with its target partition."""
    records = _run_export_job(run_totals_export, spark, data_dir, OPENING_FILLS).read(
        "records"
    )
    return records.select(
        *ANIMAL_KEY_COLUMNS, *frames_as_hex(), "log_partition", "record_ts"
    )


def roster_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored roster's serialized size and digest, and whether it is within the message size limit."""
    output_tables = _run_export_job(run_roster_export, spark, data_dir, STORED_ROSTERS)
    columns = [
        "zoo_id",
        "n_animals",
        "hex(key_bytes) AS key_hex",
        "value_sha256",
        "total_bytes",
    ]
    exported_df = output_tables.read("records").selectExpr(*columns, "true AS fits")
    return exported_df.unionByName(
        output_tables.read("quarantine").selectExpr(*columns, "false AS fits")
    )


def wide_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wide record's encoded key, value size and value digest, with selected decoded fields."""
    records = _run_export_job(run_wide_export, spark, data_dir, WIDE_RECORDS).read(
        "records"
    )
    return unframe_topic(
        records, Registry(spark, SCHEMA_REGISTRY.path(data_dir)), "wide"
    ).selectExpr(
        "seq",
        "hex(key_bytes) AS key_hex",
        "bigint(length(value_bytes)) AS value_size",
        "sha2(value_bytes, 256) AS value_sha256",
        "key.record_key",
        "value.str1",
        "array_join(CAST(value.frs AS array<string>), ',') AS frs_text",
    )
