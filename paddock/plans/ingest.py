"""Batch jobs that decode, validate, compact and re-key a dump of framed topic records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from paddock.functions.formats import frames_as_hex
from paddock.functions.hashing import LOG_PARTITIONS, with_log_partition
from paddock.operators.allocation import NO_ANIMAL_ID, ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import deduplicate_log
from paddock.operators.records import frame, message_size, unframe_integers
from paddock.operators.scans import BEFORE_CURRENT_ROW, max_scan, add_running_aggregates
from paddock.plans import inputs, topics
from paddock.sources.outputs import TableSet, publish
from paddock.sources.registry import SIDES, Registry
from paddock.sources.scratch import scratch_path
from paddock.sources.tables import SCHEMA_REGISTRY, TOPIC_DUMP

DUMPED_TOPICS = ("animals", "food", "fills", "outcomes")
CHANGELOG_TOPICS = ("animals", "fills")


def run_animal_ingest(
    spark: SparkSession, dump: str, registry: str, output: str
) -> TableSet:
    """Publish the ``animals`` topic as a typed ``changelog`` table, sending invalid records to ``quarantine``."""
    records = topics.read_animal_changelog(
        TOPIC_DUMP.read(spark, dump), Registry(spark, registry)
    )
    changelog = topics.get_valid_records(records).select(
        "seq", "record_ts", "animal_id", "deleted", *inputs.ANIMAL_VALUES
    )
    return publish(
        spark,
        output,
        changelog=deduplicate_log(changelog),
        quarantine=topics.get_invalid_records(records),
    )


def run_outcome_ingest(
    spark: SparkSession, dump: str, registry: str, output: str
) -> TableSet:
    """Publish the ``outcomes`` topic as a typed ``outcomes`` table, sending invalid records to ``quarantine``."""
    records = topics.read_outcomes(
        TOPIC_DUMP.read(spark, dump), Registry(spark, registry)
    )
    outcomes = topics.get_valid_records(records).selectExpr(
        "seq",
        *inputs.OUTCOME_FIELDS,
        "repaired",
        f"animal_id = {NO_ANIMAL_ID} AS discarded",
    )
    return publish(
        spark,
        output,
        outcomes=deduplicate_log(outcomes),
        quarantine=topics.get_invalid_records(records),
    )


def run_totals_restore(
    spark: SparkSession, dump: str, registry: str, output: str
) -> TableSet:
    """Restore a ``totals`` table from the ``fills`` topic, for use as the feeder's initial state.

    Invalid records go to ``quarantine`` and neither update nor delete a total.
    """
    records = topics.read_saved_totals(
        TOPIC_DUMP.read(spark, dump), Registry(spark, registry)
    )
    totals = inputs.get_current_totals(
        topics.get_valid_records(records).select(
            *ANIMAL_KEY_COLUMNS, "fill", "seq", "record_ts"
        )
    )
    return publish(
        spark, output, totals=totals, quarantine=topics.get_invalid_records(records)
    )


def run_animal_rekey(
    spark: SparkSession,
    dump: str,
    registry: str,
    output: str,
    *,
    n_partitions: int = LOG_PARTITIONS,
) -> TableSet:
    """Publish ``residents``: unchanged animal values, re-keyed by zoo and animal and hash-partitioned by zoo."""
    schema_registry = Registry(spark, registry)
    records = topics.validate_required_fields(
        topics.read_values(
            TOPIC_DUMP.read(spark, dump),
            schema_registry,
            "animals",
            *ANIMAL_KEY_COLUMNS,
        ),
        *ANIMAL_KEY_COLUMNS,
    )
    valid_df = (
        topics.get_valid_records(records)
        .select("seq", *ANIMAL_KEY_COLUMNS, "value_bytes")
        .distinct()
    )
    rekeyed_df = with_log_partition(valid_df, "zoo_id", n_partitions).withColumn(
        "key", struct(*ANIMAL_KEY_COLUMNS)
    )
    residents = frame(rekeyed_df, schema_registry, "residents", sides=["key"]).drop(
        *ANIMAL_KEY_COLUMNS
    )
    invalid_df = topics.get_invalid_records(records.filter("value_bytes IS NOT NULL"))
    return publish(
        spark, output, "log_partition", residents=residents, quarantine=invalid_df
    )


def run_dump_compaction(spark: SparkSession, dump: str, output: str) -> TableSet:
    """Compact the changelog topics into ``records``, keeping the latest record per key unless it is a tombstone.

    Keys are compared as raw bytes and nothing is decoded, so malformed records pass through unchanged.
    """
    changelog = (
        TOPIC_DUMP.read(spark, dump)
        .filter(col("topic").isin(*CHANGELOG_TOPICS))
        .filter("key_bytes IS NOT NULL")
    )
    latest_df = (
        changelog.distinct()
        .groupBy("topic", "key_bytes")
        .agg(
            expr(
                "max_by(struct(seq, log_partition, log_offset, record_ts, value_bytes), seq) AS last"
            ),
            expr("count(*) - 1 AS n_replaced"),
        )
    )
    compacted_df = latest_df.select(
        "topic", "key_bytes", "last.*", "n_replaced"
    ).filter("value_bytes IS NOT NULL")
    return publish(spark, output, "topic", records=compacted_df)


def _run_dump_job(job, spark: SparkSession, data_dir: str) -> TableSet:
    return job(
        spark,
        TOPIC_DUMP.path(data_dir),
        SCHEMA_REGISTRY.path(data_dir),
        scratch_path(spark),
    )


def ingest_animal_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the dumped animal records into a typed changelog, treating tombstones as deletes."""
    return _run_dump_job(run_animal_ingest, spark, data_dir).read("changelog")


def ingest_outcome_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the dumped outcome records, correcting the two misnamed fields in the legacy schema."""
    return _run_dump_job(run_outcome_ingest, spark, data_dir).read("outcomes")


def fill_state_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest calorie totals from the dumped state changelog."""
    return _run_dump_job(run_totals_restore, spark, data_dir).read("totals")


def rekey_animal_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dumped animal records re-keyed by zoo and animal, with their zoo's partition."""
    residents = _run_dump_job(run_animal_rekey, spark, data_dir).read("residents")
    return residents.select("seq", *frames_as_hex(), "log_partition")


def dump_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted changelog records, each with the number of records it superseded."""
    records = run_dump_compaction(
        spark, TOPIC_DUMP.path(data_dir), scratch_path(spark)
    ).read("records")
    return records.select("topic", *frames_as_hex(), "seq", "n_replaced")


def frame_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dumped key or value that a consumer would fail to decode, with the reason.

    A schema id registered only under other subjects is reported as ``wrong_subject``, not ``unknown_schema``.
    """
    dump = TOPIC_DUMP.load(spark, data_dir)
    registry = Registry(spark, SCHEMA_REGISTRY.path(data_dir), *DUMPED_TOPICS)
    decoded_dfs = (
        unframe_integers(
            dump.filter(dump["topic"] == topic), registry, topic, key=(), value=()
        )
        for topic in DUMPED_TOPICS
    )
    side_exprs = (
        f"""struct('{side}' AS side, topic, {side}_fault AS fault, {side}_schema_id AS schema_id,
            bigint(length({side}_bytes)) AS n_bytes)"""
        for side in SIDES
    )
    frames = reduce(DataFrame.unionByName, decoded_dfs).selectExpr(
        "seq", f"inline(array({', '.join(side_exprs)}))"
    )
    registered_ids = (
        registry.table().selectExpr("schema_id", "true AS is_registered").distinct()
    )
    invalid_df = (
        frames.filter("fault IS NOT NULL")
        .distinct()
        .join(registered_ids, "schema_id", "left")
    )
    error_reason = expr(
        "IF(fault = 'unknown_schema' AND is_registered, 'wrong_subject', fault)"
    )
    return invalid_df.withColumn("fault", error_reason).select(*frames.columns)


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frame count and last use per subject and schema, to find old schemas with no remaining producers.

    Only headers are read. ``is_latest`` is null for an id that is not registered under the subject.
    """
    header_exprs = (
        f"struct(concat(topic, '-{side}') AS subject, left({side}_bytes, 5) AS header)"
        for side in SIDES
    )
    frames = TOPIC_DUMP.load(spark, data_dir).selectExpr(
        "seq", "record_ts", f"inline(array({', '.join(header_exprs)}))"
    )
    usage_df = (
        frames.filter("length(header) = 5 AND left(header, 1) = X'00'")
        .distinct()
        .groupBy("subject", "header")
        .agg(
            expr("count(*) AS n_frames"),
            expr("max(seq) AS last_seq"),
            expr("max(record_ts) AS last_sent"),
        )
        .withColumn(
            "schema_id",
            expr(
                "int(shiftright(shiftleft(bigint(conv(hex(header), 16, 10)), 32), 32))"
            ),
        )
    )
    is_latest_expr = (
        "schema_id = max(schema_id) OVER (PARTITION BY subject) AS is_latest"
    )
    registered_schemas = SCHEMA_REGISTRY.load(spark, data_dir).selectExpr(
        "subject", "schema_id", is_latest_expr
    )
    return usage_df.join(registered_schemas, ["subject", "schema_id"], "left").drop(
        "header"
    )


def dump_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges between the first and last offset of each topic partition."""
    offsets = TOPIC_DUMP.load(spark, data_dir).select(
        "topic", "log_partition", "log_offset"
    )
    with_previous_df = add_running_aggregates(
        offsets,
        ["topic", "log_partition"],
        ["log_offset"],
        previous=max_scan("log_offset", BEFORE_CURRENT_ROW),
    )
    return with_previous_df.filter("previous + 1 < log_offset").selectExpr(
        "topic",
        "log_partition",
        "previous + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - 1 - previous AS n_missing",
    )


def dump_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and size statistics per topic partition."""
    record_sizes = TOPIC_DUMP.load(spark, data_dir).select(
        "topic",
        "log_partition",
        "seq",
        message_size().alias("size"),
        expr("value_bytes IS NULL AS no_value"),
    )
    size_histogram = (
        record_sizes.distinct()
        .groupBy("topic", "log_partition", "size")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(no_value) AS n_null"),
            expr("min(seq) AS first_seq"),
        )
    )
    return size_histogram.groupBy("topic", "log_partition").agg(
        expr("sum(n) AS n_records"),
        expr("sum(n_null) AS n_null_values"),
        expr("min(size) AS min_bytes"),
        expr("max(size) AS max_bytes"),
        expr("sum(n * size) AS total_bytes"),
        expr("max_by(first_seq, size) AS largest_seq"),
    )
