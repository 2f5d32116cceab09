"""Ingest, decode and encode parcels as they arrive, in any order.

Each job tracks every ``seq`` in its state, so a row is appended exactly once, however late its duplicates arrive.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from paddock.functions.formats import frames_as_hex
from paddock.operators.records import FRAMED_COLUMNS, frame, to_keyed_records
from paddock.operators.screening import RowValidator
from paddock.plans import topics
from paddock.plans.inputs import PARCEL_FIELDS, PARCEL_VALIDATOR
from paddock.session import run_concurrently
from paddock.sources.outputs import BATCH, BatchLog, PartitionedLog
from paddock.sources.registry import Registry
from paddock.sources.tables import FOOD_PARCELS, SCHEMA_REGISTRY, TOPIC_DUMP, Table
from paddock.streaming.replay import run_unordered_job
from paddock.streaming.runner import read_unordered_stream, run_stream

LANDED_SCHEMA = f"{FOOD_PARCELS.columns}, arrival_day date"
DECODED_SCHEMA = "seq bigint, record_ts timestamp_ntz, schema_id int, food_id bigint, zoo_id bigint, calories bigint"

EXPORT_VALIDATOR = RowValidator(no_food_id="food_id IS NULL", **PARCEL_VALIDATOR.faults)


def run_parcel_landing(
    spark: SparkSession,
    parcels: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> tuple[PartitionedLog, BatchLog]:
    """Append valid parcels to ``parcels``, partitioned by arrival day, and invalid ones to ``quarantine``."""
    landed = PartitionedLog(spark, f"{output}/parcels", LANDED_SCHEMA, "arrival_day")
    quarantine = BatchLog(
        spark, f"{output}/quarantine", f"{LANDED_SCHEMA}, verdict string"
    )

    def process_batch(batch: int, batch_df: DataFrame) -> None:
        _validate_file_columns(batch_df, FOOD_PARCELS)
        run_concurrently(
            spark,
            lambda: landed.append(PARCEL_VALIDATOR.passed(batch_df), batch),
            lambda: quarantine.append(
                PARCEL_VALIDATOR.rejected(batch_df).withColumnRenamed(
                    "reason", "verdict"
                ),
                batch,
            ),
        )

    stream = read_unordered_stream(spark, FOOD_PARCELS, parcels, mark_absent=True)
    dated_stream = stream.selectExpr(
        "*", "date(arrived_at) AS arrival_day", "_metadata.file_path"
    )
    run_stream(dated_stream, process_batch, output, state, every, once_by=["seq"])
    return landed, quarantine


def _validate_file_columns(df: DataFrame, table: Table) -> None:
    """Raise if a file in the batch is missing a column, which ``Table.stream`` fills with a sentinel value."""
    sentinel_checks = (
        F.every(col(name).eqNullSafe(expr(sentinel)))
        for name, sentinel in table.absence_marks().items()
    )
    files = df.groupBy("file_path").agg(greatest(*sentinel_checks).alias("suspect"))
    for file in files.filter("suspect").toLocalIterator():
        # Real values could equal the sentinel, so confirm against the file's own schema.
        table.check(df.sparkSession, unquote(file.file_path))


def run_food_ingest(
    spark: SparkSession,
    dump: str,
    output: str,
    state: str,
    *,
    registry: str,
    every: str | None = None,
) -> BatchLog:
    """Decode the ``food`` topic into ``parcels`` using any registered schema. Invalid records go to ``quarantine``."""
    schema_registry = Registry(spark, registry)
    parcels = BatchLog(spark, f"{output}/parcels", DECODED_SCHEMA)
    quarantine = BatchLog(spark, f"{output}/quarantine", topics.INVALID_RECORDS_SCHEMA)

    def process_batch(batch: int, records: DataFrame) -> None:
        parcels.append(topics.get_valid_records(records), batch)
        quarantine.append(records.filter("reason IS NOT NULL"), batch)

    def decode(records: DataFrame) -> DataFrame:
        return topics.read_values(
            records, schema_registry.refresh(), "food", *PARCEL_FIELDS
        )

    food_stream = read_unordered_stream(spark, TOPIC_DUMP, dump).filter(
        "topic = 'food'"
    )
    run_stream(
        food_stream,
        process_batch,
        output,
        state,
        every,
        prepare=decode,
        once_by=["seq"],
    )
    return parcels


def run_parcel_export(
    spark: SparkSession,
    parcels: str,
    output: str,
    state: str,
    *,
    registry: str,
    every: str | None = None,
) -> BatchLog:
    """Append parcels to ``records`` as framed keys and values. Incomplete parcels go to ``quarantine``."""
    schema_registry = Registry(spark, registry)
    schema_registry.require("food")
    records = BatchLog(spark, f"{output}/records", f"seq bigint, {FRAMED_COLUMNS}")
    quarantine = BatchLog(
        spark, f"{output}/quarantine", f"{FOOD_PARCELS.columns}, reason string"
    )

    def process_batch(batch: int, batch_df: DataFrame) -> None:
        schema_registry.refresh()
        records.append(
            frame(
                to_keyed_records(
                    EXPORT_VALIDATOR.passed(batch_df), ["food_id"], PARCEL_FIELDS
                ),
                schema_registry,
                "food",
            ),
            batch,
        )
        quarantine.append(EXPORT_VALIDATOR.rejected(batch_df), batch)

    run_stream(
        read_unordered_stream(spark, FOOD_PARCELS, parcels),
        process_batch,
        output,
        state,
        every,
        once_by=["seq"],
    )
    return records


def parcel_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed and quarantined parcels with their arrival day and validation result."""
    landed, quarantine = run_unordered_job(
        run_parcel_landing, spark, data_dir, FOOD_PARCELS
    )
    all_parcels = quarantine.read().unionByName(
        landed.read().withColumn("verdict", lit("ok"))
    )
    return all_parcels.drop("arrived_at", BATCH)


def ingest_food_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's food records as typed parcels, each with its writer schema ID."""
    parcels = run_unordered_job(
        run_food_ingest,
        spark,
        data_dir,
        TOPIC_DUMP,
        registry=SCHEMA_REGISTRY.path(data_dir),
    )
    return parcels.read().drop(BATCH)


def export_parcel_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete parcels as framed records."""
    records = run_unordered_job(
        run_parcel_export,
        spark,
        data_dir,
        FOOD_PARCELS,
        registry=SCHEMA_REGISTRY.path(data_dir),
    )
    return records.read().select("seq", *frames_as_hex())
