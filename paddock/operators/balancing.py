"""Assign keys to partitions so that load is approximately balanced, without splitting any key."""

import heapq
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.operators.scans import BEFORE_CURRENT_ROW, add_running_aggregates, total
from paddock.sources.scratch import materialize

# A key is heavy if its load exceeds 1/N of the mean partition load, so there are fewer than N heavy keys per partition.
_HEAVY_KEYS_PER_PARTITION = 100


def assign_balanced_partitions(
    loads: DataFrame, key_column: str, load_column: str, n_partitions: int
) -> DataFrame:
    """Add ``log_partition`` to a table with one row per value of the bigint ``key_column``.

    Heavy keys (fewer than 100 per partition) are assigned greedily to the least loaded partition, largest
    first. Light keys then fill the remaining capacity using a running sum. Excluding its lightest key, no
    partition holds more than 1.01 times the mean load.
    """
    loads = materialize(loads)
    total_load = loads.agg(F.sum(load_column)).first()[0] or 0
    is_heavy = col(load_column) > total_load // (
        _HEAVY_KEYS_PER_PARTITION * n_partitions
    )
    heavy_keys = loads.where(is_heavy).select(key_column, load_column).collect()

    partition_loads = [(0, partition_id) for partition_id in range(n_partitions)]
    heavy_assignments = []
    for key, key_load in sorted(heavy_keys, key=lambda row: (-row[1], row[0])):
        current_load, partition_id = partition_loads[0]
        heapq.heapreplace(partition_loads, (current_load + key_load, partition_id))
        heavy_assignments.append(
            {key_column: key, load_column: key_load, "log_partition": partition_id}
        )

    light_keys = loads.where(~is_heavy).withColumn("_all", lit(0))
    light_assignments = add_running_aggregates(
        light_keys,
        ["_all"],
        [key_column],
        _before=total(col(load_column), BEFORE_CURRENT_ROW),
    )
    capacities = _rooms(partition_loads, total_load)
    cases = " ".join(
        f"WHEN _before < {end} THEN {partition_id}"
        for partition_id, end in zip(capacities, accumulate(capacities.values()))
    )
    light_assignments = light_assignments.select(
        key_column, load_column, expr(f"CASE {cases} END").alias("log_partition")
    )
    heavy_table = pa.Table.from_pylist(
        heavy_assignments, to_arrow_schema(light_assignments.schema)
    )
    return light_assignments.unionByName(
        loads.sparkSession.createDataFrame(heavy_table)
    )


def _rooms(partition_loads: list[tuple[int, int]], total_load: int) -> dict[int, int]:
    """Return each underloaded partition's share of the remaining load, computed by water-filling."""
    underloaded = sorted(partition_loads)
    load_to_balance = total_load
    while underloaded[-1][0] * len(underloaded) > load_to_balance:
        load_to_balance -= underloaded.pop()[0]
    target_load, remainder = divmod(load_to_balance, len(underloaded))
    return {
        partition_id: target_load + (index < remainder) - current_load
        for index, (current_load, partition_id) in enumerate(underloaded)
    }
