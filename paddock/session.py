"""SparkSession setup and configuration helpers."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Config key for the target number of rows sorted per task. Larger inputs use more tasks.
TASK_ROWS_SETTING = "spark.paddock.taskRows"

_DEFAULT_TASK_ROWS = 250_000
_MAX_TASKS = 100_000


def get_session(app_name: str = "paddock") -> SparkSession:
    """Get or create the SparkSession. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Capturing the call site of each column expression costs several JVM calls in every micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def get_concurrency(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(get_parallelism(spark), spark.sparkContext.defaultParallelism)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows sorted per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for about ``n_rows``: ``get_parallelism``, or more to meet the rows-per-task target."""
    return max(get_parallelism(spark), _count_required_tasks(spark, n_rows))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows`` to limit partition size.

    AQE may coalesce partitions only for small inputs, because it sizes them by compressed bytes, not sort memory.
    """
    spark = df.sparkSession
    if _count_required_tasks(spark, n_rows) <= get_concurrency(spark):
        return df.repartition(*keys)
    return df.repartition(get_shuffle_partitions(spark, n_rows), *keys)


def _count_required_tasks(spark: SparkSession, n_rows: int) -> int:
    return min(math.ceil(n_rows / get_rows_per_task(spark)), _MAX_TASKS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
