"""Replay stored logs through a streaming job, to backfill its outputs or to test it."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, percentile_approx

from paddock.session import run_concurrently
from paddock.sources.files import Location
from paddock.sources.scratch import scratch_path
from paddock.sources.tables import Table

# Session config key for the number of chunks in which a log is replayed.
DELIVERIES_SETTING = "spark.paddock.replayDeliveries"

Result = TypeVar("Result")


def deliver_in_chunks(
    logs: Mapping[str, DataFrame], count: int, order: str = "seq", periods: bool = False
) -> Iterator[int]:
    """Deliver each log to its input directory in ``count`` chunks, yielding the chunk index after each one.

    Stored logs are unordered. They are split into consecutive ranges of the SQL expression ``order``, using
    the same boundaries for all logs, and each range is published atomically. The ranges have roughly equal
    row counts, or equal widths if ``periods`` is set.
    """
    order_values = reduce(
        DataFrame.unionByName,
        (log.selectExpr(f"{order} AS value") for log in logs.values()),
    )
    spark = order_values.sparkSession
    probabilities = [(index + 1) / count for index in range(count)]
    if periods:
        min_value, max_value = order_values.selectExpr(
            "coalesce(min(value), 0)", "coalesce(max(value), 0)"
        ).first()
        upper_bounds = [
            min_value + (max_value - min_value) * (index + 1) // count
            for index in range(count)
        ]
    else:
        upper_bounds = (
            order_values.agg(
                percentile_approx("value", probabilities, 100 * count)
            ).first()[0]
            or []
        )
    chunk_index = expr(
        " + ".join(["0", *(f"int({order} > {bound})" for bound in upper_bounds[:-1])])
    )

    def write_chunks(log: DataFrame, staging_dir: Location) -> None:
        log.withColumn("delivery", chunk_index).write.partitionBy("delivery").parquet(
            staging_dir.path
        )

    staging_dirs = {
        input_dir: Location(spark, input_dir) / "_pending" / "rows"
        for input_dir in logs
    }
    run_concurrently(
        spark,
        *(
            partial(write_chunks, log, staging_dirs[input_dir])
            for input_dir, log in logs.items()
        ),
    )
    for index in range(count):
        partition = f"delivery={index}"
        for input_dir, staging_dir in staging_dirs.items():
            if (staging_dir / partition).exists():
                (staging_dir / partition).publish_as(
                    Location(spark, input_dir) / partition
                )
        yield index


def replay(
    job: Callable[..., Result],
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    topics: Sequence[str] = (),
    order: str = "seq",
    periods: bool = False,
    **options,
) -> Result:
    """Replay tables in order, running the job once per chunk, and return the result of the last run.

    For a topic dump, pass ``topics`` to replay only the topics that the job reads.
    """
    work_dir = scratch_path(spark)
    topic_filter = col("topic").isin(*topics) if topics else lit(True)
    logs = {
        f"{work_dir}/{table.name}": table.load(spark, data_dir).filter(topic_filter)
        for table in tables
    }
    for _ in deliver_in_chunks(
        logs, int(spark.conf.get(DELIVERIES_SETTING, "2")), order, periods
    ):
        result = job(
            spark,
            *logs,
            output=f"{work_dir}/output",
            state=f"{work_dir}/state",
            **options,
        )
    return result


def run_unordered_job(
    job: Callable[..., Result],
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    **options,
) -> Result:
    """Stream tables directly from their source paths through a job that accepts unordered input."""
    work_dir = scratch_path(spark)
    paths = (table.path(data_dir) for table in tables)
    return job(
        spark, *paths, output=f"{work_dir}/output", state=f"{work_dir}/state", **options
    )
