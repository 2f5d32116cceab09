"""Batch jobs over the rosters, wide records and status records published by other producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, sort_array

from paddock.functions.formats import distinct_sorted_array
from paddock.operators.allocation import NO_ANIMAL_ID, ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import latest_per_key, deduplicate_log
from paddock.plans import topics
from paddock.plans.inputs import WIDE_FIELDS
from paddock.sources.outputs import TableSet, publish
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import PUBLISHED_DUMP, SCHEMA_REGISTRY, TOPIC_DUMP


def run_roster_ingest(
    spark: SparkSession, dump: str, registry: str, output: str
) -> TableSet:
    """Publish each zoo's latest list of animals, sorted and deduplicated, as ``rosters``.

    A null value is a tombstone that deletes the roster. Malformed or keyless records are not applied and go to
    ``quarantine``.
    """
    records = topics.read_rosters(
        PUBLISHED_DUMP.read(spark, dump), Registry(spark, registry)
    )
    latest = latest_per_key(
        topics.get_valid_records(records).select(
            "zoo_id", "seq", "record_ts", "animals"
        ),
        ["zoo_id"],
    )
    rosters = latest.filter("animals IS NOT NULL").withColumn(
        "animals", sort_array("animals")
    )
    rosters = rosters.withColumn("animals", distinct_sorted_array("animals"))
    return publish(
        spark, output, rosters=rosters, quarantine=topics.get_invalid_records(records)
    )


def run_wide_ingest(
    spark: SparkSession, dump: str, registry: str, output: str
) -> TableSet:
    """Flatten wide records from single-record and list messages and publish them as ``records``.

    If any part of a message is invalid, the entire message goes to ``quarantine``.
    """
    source = PUBLISHED_DUMP.read(spark, dump)
    schemas = Registry(spark, registry, "wide", "lists")

    def decode_topic(topic: str, key_expr: str, records_expr: str) -> DataFrame:
        decoded = topics.read_messages(
            deduplicate_log(source.filter(col("topic") == topic)),
            schemas,
            topic,
            needs_key=False,
        )
        rejected_bytes = expr("IF(reason IS NULL, NULL, value_bytes)")
        content_exprs = (
            f"{key_expr} AS message_key",
            f"IF(value IS NULL, NULL, {records_expr}) AS records",
        )
        return decoded.withColumn("value_bytes", rejected_bytes).selectExpr(
            *source.columns, "reason", *content_exprs
        )

    single_messages = decode_topic("wide", "key.record_key", "array(value)")
    messages = materialize(
        single_messages.unionByName(
            decode_topic("lists", "string(key.fk_id1)", "value.records")
        )
    )
    records = topics.get_valid_records(messages).selectExpr(
        "seq", "topic", "message_key", "posexplode(records) AS (place, record)"
    )
    records = records.selectExpr(
        "seq", "place + 1 AS record_no", "topic", "message_key", "record.*"
    )
    return publish(
        spark, output, records=records, quarantine=topics.get_invalid_records(messages)
    )


def _run_dump_job(job, spark: SparkSession, data_dir: str) -> TableSet:
    return job(
        spark,
        PUBLISHED_DUMP.path(data_dir),
        SCHEMA_REGISTRY.path(data_dir),
        scratch_path(spark),
    )


def ingest_roster_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's latest published roster, with animals formatted as ``animal_id:zoo_id:max_calories``."""
    text = "array_join(transform(animals, a -> concat_ws(':', a.animal_id, a.zoo_id, a.max_calories)), ',')"
    rosters = _run_dump_job(run_roster_ingest, spark, data_dir).read("rosters")
    return rosters.selectExpr(
        "zoo_id",
        "seq",
        "record_ts",
        "bigint(size(animals)) AS n_animals",
        f"{text} AS animals",
    )


def ingest_wide_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published wide record with its position in the message and its two numeric arrays as strings."""
    array_cols = WIDE_FIELDS[-2:]
    text_exprs = (
        f"array_join(CAST({name} AS array<string>), ',') AS {name}_text"
        for name in array_cols
    )
    return (
        _run_dump_job(run_wide_ingest, spark, data_dir)
        .read("records")
        .selectExpr("*", *text_exprs)
        .drop(*array_cols)
    )


def status_outcome_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each animal's eaten-parcel outcomes with its status records, matching on the running total.

    Return the matched and unmatched counts and each side's latest total. An unmatched record is either missing from
    the other output or duplicated in its own.
    """
    registry = Registry(spark, SCHEMA_REGISTRY.path(data_dir), "outcomes", "status")
    outcomes = topics.read_outcomes(TOPIC_DUMP.load(spark, data_dir), registry).filter(
        f"animal_id != {NO_ANIMAL_ID}"
    )
    status = topics.read_changelog(
        PUBLISHED_DUMP.load(spark, data_dir),
        registry,
        "status",
        ANIMAL_KEY_COLUMNS,
        ("fill",),
    )

    def tag_source(records: DataFrame, is_outcome: bool) -> DataFrame:
        return topics.get_valid_records(records).select(
            "seq", *ANIMAL_KEY_COLUMNS, "fill", lit(is_outcome).alias("is_outcome")
        )

    combined = (
        tag_source(outcomes, True)
        .union(
            tag_source(
                topics.validate_required_fields(status, *ANIMAL_KEY_COLUMNS, "fill"),
                False,
            )
        )
        .distinct()
    )
    by_total = combined.groupBy(*ANIMAL_KEY_COLUMNS, "fill").agg(
        expr("count_if(is_outcome) AS n_outcomes"),
        expr("count_if(NOT is_outcome) AS n_status"),
        expr("max(IF(is_outcome, seq, NULL)) AS outcome_seq"),
        expr("max(IF(is_outcome, NULL, seq)) AS status_seq"),
    )
    return by_total.groupBy(*ANIMAL_KEY_COLUMNS).agg(
        expr("sum(least(n_outcomes, n_status)) AS n_matched"),
        expr("sum(greatest(n_outcomes - n_status, 0)) AS n_outcome_only"),
        expr("sum(greatest(n_status - n_outcomes, 0)) AS n_status_only"),
        expr("max_by(fill, outcome_seq) AS outcome_fill"),
        expr("max_by(fill, status_seq) AS status_fill"),
    )
