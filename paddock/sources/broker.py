"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession


class Broker:
    """Reads and writes framed Kafka records using the topic dump column names."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, **options: str):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def subscribe(self, *topics: str) -> DataFrame:
        """Read the topics as one stream from the earliest offsets. ``seq`` is ordered only within a partition."""
        options = {
            "startingOffsets": "earliest",
            **self._options,
            "subscribe": ",".join(topics),
        }
        return from_broker(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, records: DataFrame, batch: int) -> None:
        """Write each record to its ``topic``. A retried batch is resent with the same headers."""
        to_broker(records).write.mode("append").format("kafka").options(
            **self._options
        ).save()


def from_broker(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "offset AS seq",
        "topic",
        "partition AS log_partition",
        "offset AS log_offset",
        "convert_timezone('UTC', timestamp) AS record_ts",
        "key AS key_bytes",
        "value AS value_bytes",
    )


def to_broker(records: DataFrame) -> DataFrame:
    """Convert framed records to the Kafka sink schema.

    Per-key ordering is preserved only if a single producer sends all records for a key. The ``step`` header holds
    ``seq`` and, if present, ``sign`` so that consumers can detect duplicates. Records are written to their
    ``log_partition`` if set and are otherwise partitioned by key.
    """
    sort_cols = [name for name in ("seq", "sign") if name in records.columns]
    headers_expr = f"array(struct('step' AS key, binary(concat_ws(':', {', '.join(sort_cols)})) AS value)) AS headers"
    partition_exprs = (
        ["int(log_partition) AS partition"]
        if "log_partition" in records.columns
        else []
    )
    sorted_df = records.repartition("topic", "key_bytes").sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.selectExpr(
        "topic",
        "key_bytes AS key",
        "value_bytes AS value",
        headers_expr,
        *partition_exprs,
    )
