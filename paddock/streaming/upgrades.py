"""Streaming decode with schema evolution: records are buffered in state until their schema is registered."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from paddock.operators.changelog import deduplicate_log
from paddock.plans import topics
from paddock.plans.incremental import get_midpoint_seq
from paddock.session import run_concurrently
from paddock.sources.outputs import BatchLog, KeyedTable, PartitionedLog
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import SCHEMA_REGISTRY, TOPIC_DUMP
from paddock.streaming.framed import INPUT_TOPICS
from paddock.streaming.runner import run_in_order

FIELDS = ("animal_id", "food_id", "zoo_id", "max_calories", "calories")

_DECODED_SCHEMA = f"seq bigint, topic string, schema_id int, state string, {', '.join(f'{name} bigint' for name in FIELDS)}"
_HAS_UNKNOWN_SCHEMA = "reason <=> 'value_unknown_schema'"


class DeferredIngest(NamedTuple):
    decoded: PartitionedLog
    quarantine: BatchLog
    waiting: KeyedTable


def run_deferred_ingest(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    state_path: str,
    *,
    registry: str,
    trigger_interval: str | None = None,
) -> DeferredIngest:
    """Decode ``animals`` and ``food`` values, which arrive in ``seq`` order, into ``records`` partitioned by topic.

    A value whose schema id is not registered under its subject is buffered in state indefinitely, without blocking
    other records. The ``registry`` directory is also read as a stream, so a new schema releases its pending records
    even if no new records arrive. Invalid values are written to ``quarantine``.
    """
    schema_registry = Registry(spark, registry, *INPUT_TOPICS)
    pending_schema = f"{TOPIC_DUMP.columns}, schema_id int, waits boolean"
    decoded, quarantine, pending = outputs = DeferredIngest(
        PartitionedLog(spark, f"{output_path}/records", _DECODED_SCHEMA, "topic"),
        BatchLog(
            spark,
            f"{output_path}/quarantine",
            f"{topics.INVALID_RECORDS_SCHEMA}, schema_id int",
        ),
        KeyedTable(
            spark,
            f"{state_path}/waiting",
            pending_schema,
            ["schema_id", "topic", "seq"],
            live="waits",
        ),
    )
    schema_log = BatchLog(spark, f"{state_path}/schemas", "schema_id int, topic string")

    def process_batch(batch_id: int, records: DataFrame, registered: DataFrame) -> None:
        # Use only the schemas the stream has delivered up to this batch, so that replaying a batch is deterministic.
        schema_log.append(registered, batch_id)
        schema_keys = (
            schema_log.read(schema_log.batches(before=batch_id + 1))
            .select("topic", "schema_id")
            .distinct()
            .collect()
        )
        registry_snapshot = schema_registry.refresh().limited_to(
            {(f"{topic}-value", schema_id) for topic, schema_id in schema_keys}
        )
        released_df = pending.read(batch_id, matching=registered.drop("seq")).select(
            *records.columns
        )
        input_df = (
            deduplicate_log(records)
            .selectExpr("*", "'decoded' AS state")
            .union(released_df.selectExpr("*", "'released'"))
        )
        topic_dfs = (
            topics.read_values(input_df, registry_snapshot, topic, *FIELDS)
            for topic in INPUT_TOPICS
        )
        parsed_df = materialize(
            reduce(DataFrame.union, topic_dfs).withColumn(
                "waits", expr(_HAS_UNKNOWN_SCHEMA)
            )
        )
        run_concurrently(
            spark,
            lambda: decoded.append(topics.get_valid_records(parsed_df), batch_id),
            lambda: quarantine.append(
                parsed_df.filter("reason IS NOT NULL AND NOT waits"), batch_id
            ),
            lambda: pending.upsert(
                parsed_df.filter("waits OR state = 'released'"), batch_id
            ),
        )

    is_input_subject = col("subject").isin([f"{topic}-value" for topic in INPUT_TOPICS])
    subjects_df = SCHEMA_REGISTRY.stream(spark, registry).filter(is_input_subject)
    streams = {
        "records": _non_null_input_records(TOPIC_DUMP.stream(spark, dump_path)),
        "registered": subjects_df.selectExpr(
            "schema_id", "split_part(subject, '-', 1) AS topic", "bigint(NULL) AS seq"
        ),
    }
    run_in_order(streams, process_batch, output_path, state_path, trigger_interval)
    return outputs


def _non_null_input_records(dump_df: DataFrame) -> DataFrame:
    return dump_df.filter(col("topic").isin(*INPUT_TOPICS)).filter(
        "value_bytes IS NOT NULL"
    )


def schema_upgrade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate registering all but each subject's oldest schema midstream, and return the outcome for each value."""
    work_dir = scratch_path(spark)
    dump_path = f"{work_dir}/dump"
    registry_path = f"{work_dir}/registry"
    records_df = _non_null_input_records(TOPIC_DUMP.load(spark, data_dir))
    records_df = records_df.withColumn(
        "is_early", col("seq") <= get_midpoint_seq(records_df)
    )
    is_oldest = expr("schema_id = min(schema_id) OVER (PARTITION BY subject)")
    schemas_df = SCHEMA_REGISTRY.load(spark, data_dir).withColumn("is_early", is_oldest)
    for phase_filter in ("is_early", "NOT is_early"):
        for df, input_path in ((schemas_df, registry_path), (records_df, dump_path)):
            df.filter(phase_filter).drop("is_early").write.mode("append").parquet(
                input_path
            )
        ingest = run_deferred_ingest(
            spark,
            dump_path,
            f"{work_dir}/output",
            f"{work_dir}/state",
            registry=registry_path,
        )

    invalid_df = ingest.quarantine.read().selectExpr(
        "seq", "topic", "schema_id", "'unsound' AS state"
    )
    undecoded_df = invalid_df.union(
        ingest.waiting.read().selectExpr("seq", "topic", "schema_id", "'waiting'")
    )
    return (
        ingest.decoded.read()
        .unionByName(undecoded_df, allowMissingColumns=True)
        .select(*ingest.decoded.columns)
    )
