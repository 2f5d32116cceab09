"""Intermediate tables written to shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paddock.session import get_parallelism
from paddock.sources.files import Location

_SCOPE_PROPERTY = "paddock.scratchScope"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application or the current scope."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    if scope_dir:
        return f"{scope_dir}/{uuid.uuid4().hex}"
    return Location(spark, _get_checkpoint_dir(spark)).transient_folder("paddock").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in a streaming job."""
    parent_scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    with Location(spark, _get_checkpoint_dir(spark)).staging() as staging_dir:
        spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, staging_dir.path)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, parent_scope_dir)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The result is stored as Parquet, so later reads benefit from column and partition pruning and the
    planner has accurate size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{scratch_path(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, bucket_key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``bucket_key``, so that grouping or joining on it avoids a shuffle.

    Each task writes one file per bucket in its data, so each input partition should hold only a few keys.
    """
    spark = rows.sparkSession
    table_name = f"paddock_{uuid.uuid4().hex}"
    n_buckets = min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    try:
        rows.write.bucketBy(n_buckets, bucket_key).saveAsTable(
            table_name, "parquet", path=f"{scratch_path(spark)}/rows"
        )
        return spark.table(table_name)
    finally:
        # The catalog entry is only needed to read the bucketing metadata. The table is external, so its files remain.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
