"""Assign zoos to log partitions, validate the assignments and plan repartitioning.

A feeder reads only its own partition, so a zoo's parcels, animals and saved totals must be co-partitioned by the
hash of ``zoo_id`` alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from paddock.functions.hashing import LOG_PARTITIONS, with_key_hash, with_log_partition
from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.balancing import assign_balanced_partitions
from paddock.operators.changelog import deduplicate_log
from paddock.operators.components import connected_components
from paddock.operators.scans import lowest, add_running_aggregates
from paddock.operators.slicing import SLICING_COLUMNS, Slicing
from paddock.plans import inputs
from paddock.sources.outputs import TableSet, publish
from paddock.sources.scratch import scratch_path
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS, OPENING_FILLS


def run_copartition(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    *,
    n_partitions: int = LOG_PARTITIONS,
) -> TableSet:
    """Publish ``parcels`` and ``animals`` co-partitioned by the hash of ``zoo_id``, one directory per partition.

    Within a file, a zoo's rows are sorted by ``seq``. Heavily skewed zoos are written by multiple tasks.
    """

    def partition_by_zoo(log: DataFrame) -> DataFrame:
        keyed = log.filter("zoo_id IS NOT NULL")
        sliced = Slicing.plan(keyed, ["zoo_id"]).arrange(keyed).drop(*SLICING_COLUMNS)
        assigned = with_log_partition(sliced, "zoo_id", n_partitions)
        return assigned.sortWithinPartitions("log_partition", "zoo_id", "seq")

    parcel_rows = partition_by_zoo(FOOD_PARCELS.read(spark, parcels))
    animal_rows = partition_by_zoo(
        ANIMAL_LOG.read(spark, animals).filter("NOT deleted")
    )
    return publish(
        spark, output, "log_partition", parcels=parcel_rows, animals=animal_rows
    )


def copartition_by_zoo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's partition and the number of its parcel and animal rows written there."""
    published = run_copartition(
        spark,
        FOOD_PARCELS.path(data_dir),
        ANIMAL_LOG.path(data_dir),
        scratch_path(spark),
    )
    parcels = published.read("parcels").selectExpr(
        "zoo_id", "log_partition", "true AS is_parcel"
    )
    animals = published.read("animals").selectExpr(
        "zoo_id", "log_partition", "false AS is_parcel"
    )
    return (
        parcels.unionByName(animals)
        .groupBy("zoo_id", "log_partition")
        .agg(
            expr("count_if(is_parcel) AS n_parcels"),
            expr("count_if(NOT is_parcel) AS n_animal_rows"),
        )
    )


def parcel_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with the hash of its ``zoo_id`` and the resulting log partition."""
    hashed = with_key_hash(
        deduplicate_log(FOOD_PARCELS.load(spark, data_dir).select("seq", "zoo_id")),
        "zoo_id",
        "zoo_hash",
    )
    return hashed.selectExpr("*", f"zoo_hash % {LOG_PARTITIONS} AS log_partition")


def _count_parcels_per_zoo(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = deduplicate_log(
        FOOD_PARCELS.load(spark, data_dir).filter("zoo_id IS NOT NULL")
    )
    return parcels.groupBy("zoo_id").agg(expr("count(*) AS n_parcels"))


def build_balance_report(zoos: DataFrame, partition_counts: Sequence[int]) -> DataFrame:
    """Report the distribution of ``(zoo_id, n_parcels)`` rows for each partition count, including empty partitions."""
    n_partitions_col = explode(lit(list(partition_counts))).alias("n_partitions")
    partition_expr = """IF(zoo_hash % n_partitions BETWEEN 0 AND n_partitions - 1, zoo_hash % n_partitions,
        raise_error(concat('zoo ', coalesce(string(zoo_id), 'null'), ' falls outside the partitions')))"""
    assigned = (
        with_key_hash(zoos, "zoo_id", "zoo_hash")
        .select("*", n_partitions_col)
        .selectExpr(
            "n_partitions",
            f"{partition_expr} AS log_partition",
            "1L AS n_zoos",
            "n_parcels",
        )
    )
    zero_counts = zoos.sparkSession.range(1, numPartitions=1).select(n_partitions_col)
    zero_counts = zero_counts.selectExpr(
        "n_partitions",
        "explode(sequence(0, n_partitions - 1)) AS log_partition",
        "0L AS n_zoos",
        "0L AS n_parcels",
    )
    counts = (
        assigned.unionByName(zero_counts)
        .groupBy("n_partitions", "log_partition")
        .agg(expr("sum(n_zoos) AS n_zoos"), expr("sum(n_parcels) AS n_parcels"))
    )

    def pct_expr(count_col: str) -> str:
        return f"int(100 * {count_col} div greatest(sum({count_col}) OVER (PARTITION BY n_partitions), 1))"

    return counts.selectExpr(
        "*",
        f"{pct_expr('n_zoos')} AS zoo_percent",
        f"{pct_expr('n_parcels')} AS parcel_percent",
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly zoos and parcels would be distributed across 1, 2, 8, 16 and 32 partitions."""
    return build_balance_report(
        _count_parcels_per_zoo(spark, data_dir), (1, 2, 8, 16, 32)
    )


def opening_fill_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved totals stored in the wrong partition, where their zoo's feeder would never read them."""
    totals = inputs.get_current_totals(OPENING_FILLS.load(spark, data_dir)).selectExpr(
        *ANIMAL_KEY_COLUMNS, "bigint(fill) AS fill", "log_partition"
    )
    return with_log_partition(totals, "zoo_id", name="right_partition").filter(
        "log_partition != right_partition"
    )


def partition_resize_plan(
    spark: SparkSession,
    data_dir: str,
    old_count: int = LOG_PARTITIONS,
    new_count: int = 32,
) -> DataFrame:
    """Count zoos, saved totals and parcels per (old, new) partition pair when a log's partition count changes."""
    saved_totals = inputs.get_current_totals(OPENING_FILLS.load(spark, data_dir))
    totals = saved_totals.selectExpr("zoo_id", "1L AS n_totals", "0L AS n_parcels")
    parcels = _count_parcels_per_zoo(spark, data_dir).selectExpr(
        "zoo_id", "0L AS n_totals", "n_parcels"
    )
    sum_exprs = [expr("sum(n_totals) AS n_totals"), expr("sum(n_parcels) AS n_parcels")]
    zoos = parcels.unionByName(totals).groupBy("zoo_id").agg(*sum_exprs)
    return (
        with_key_hash(zoos, "zoo_id", "zoo_hash")
        .groupBy(
            expr(f"zoo_hash % {old_count} AS old_partition"),
            expr(f"zoo_hash % {new_count} AS new_partition"),
        )
        .agg(expr("count(*) AS n_zoos"), *sum_exprs)
        .selectExpr("*", "old_partition != new_partition AS moves")
    )


def balanced_partition_plan(
    spark: SparkSession, data_dir: str, n_partitions: int = 32
) -> DataFrame:
    """Assign each zoo to a single partition so that parcel counts are roughly balanced despite skew."""
    return assign_balanced_partitions(
        _count_parcels_per_zoo(spark, data_dir), "zoo_id", "n_parcels", n_partitions
    )


def zoo_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of zoos connected by animal transfers, whose state must be migrated or replayed together."""
    memberships = (
        inputs.load_changelog(spark, data_dir)
        .filter("NOT deleted")
        .select(*ANIMAL_KEY_COLUMNS)
    )
    # Linking each of an animal's zoos to its lowest zoo_id connects them all with only one edge per zoo.
    edges = add_running_aggregates(
        memberships, ["animal_id"], ["zoo_id"], a=lowest("zoo_id")
    ).withColumnRenamed("zoo_id", "b")
    return connected_components(edges).toDF("zoo_id", "group_id", "n_zoos")
