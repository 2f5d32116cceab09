"""Split hot keys into slices, so that ordered processing of a single key can run across many tasks.

Salting does not help when the order of a key's rows matters. Instead, a hot key is range-partitioned on its
order columns into slices, each small enough for one task. The scans and folds built on this run within each
slice and pass only a small summary from one slice to the next. If there are no hot keys, they cost one
shuffle, plus the sampling pass that checks for skew.

Slice boundaries only affect load balancing. They never affect results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from paddock.session import (
    get_concurrency,
    repartition_by_keys,
    get_rows_per_task,
    get_shuffle_partitions,
)

# A row's slice number: 0 if its key is not split, otherwise 1-based in the key's sort order.
SLICE = "_slice"
# The task that a row's slice is assigned to.
TASK = "_task"
# The helper columns added by ``Slicing.arrange``.
SLICING_COLUMNS = (SLICE, TASK)
# The highest slice number of a row's key.
LAST_SLICE = "_last_slice"

# Session config key for the number of rows per slice. If unset, it is derived from the input size.
SLICE_ROWS_SETTING = "spark.paddock.sliceRows"
MIN_SLICE_ROWS = 12_500
MAX_SLICE_ROWS = 500_000
# Approximate cap on the slice count; beyond it, slices grow instead. This bounds the size of per-slice tables.
MAX_SLICES = 1_000_000
# A key is split only if it has more than this many slices' worth of rows.
SPLIT_THRESHOLD_SLICES = 4
# Size limit for broadcasting slice boundaries and per-slice tables.
MAX_BROADCAST_BYTES = 128 << 20

# With this many slices per core, a key that has a third of all rows keeps every core busy.
_SLICES_PER_CORE = 3
# A task gets a slice or an unsplit key on top of its share of small keys, so this many slices must fit in that share.
_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """A plan for splitting a dataset's hot keys into slices."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Estimated row counts for the whole dataset and for its largest key.
    n_rows: int = 0
    largest_key: int = 0
    # Slice boundaries: one row per hot key, with the sorted start positions of every slice after the first.
    cuts: DataFrame | None = None
    # SQL expression for a row's position in the sort order.
    position: str = ""
    # Rows per slice, and the maximum number of slices for any key.
    size: int = 0
    depth: int = 0
    has_heavy_copies: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("seq",),
        at_least: int = 0,
    ) -> Slicing:
        """Compute slice boundaries for keys that exceed one core's share of ``df`` or are too large for one task.

        Sampling scans the key and order columns once, so ``df`` should be cheap to recompute.
        ``at_least`` requests a minimum number of rows per slice, capped to fit in a task's memory.
        """
        spark = df.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        sample_rate = _sampling_rate(get_rows_per_slice(spark, 0, at_least))
        sample = (
            df.select(*keys, struct(*order).alias("_at"))
            .sample(sample_rate, seed=0)
            .persist()
        )
        try:
            n_rows, max_key_rows = _estimate_sizes(sample, sample_rate, keys)
            slice_size = get_rows_per_slice(spark, n_rows, at_least)
            if max_key_rows <= SPLIT_THRESHOLD_SLICES * slice_size:
                return cls(keys, order, n_rows, max_key_rows)
            boundaries = _estimate_slice_boundaries(
                sample, sample_rate, keys, order, slice_size
            )
            while (
                boundaries_arrow := boundaries.toArrow()
            ).num_rows and boundaries_arrow.nbytes > MAX_BROADCAST_BYTES:
                slice_size *= 2
                boundaries = _estimate_slice_boundaries(
                    sample, sample_rate, keys, order, slice_size
                )
        finally:
            sample.unpersist()
        if not boundaries_arrow.num_rows:
            return cls(keys, order, n_rows, max_key_rows)

        boundaries_col = "_cuts"
        position = f"struct({_quote_columns(order)})"
        if not pc.any(boundaries_arrow["_has_ties"]).as_py():
            # Comparing one column is much cheaper than comparing structs.
            boundaries_col = f"_cuts.`{order[0]}`"
            position = f"`{order[0]}`"
        return cls(
            keys,
            order,
            n_rows,
            max_key_rows,
            cuts=spark.createDataFrame(boundaries_arrow, boundaries.schema).select(
                *keys, col(boundaries_col).alias("_cuts")
            ),
            position=position,
            size=slice_size,
            depth=pc.max(pc.list_value_length(boundaries_arrow["_cuts"])).as_py() + 1,
            has_heavy_copies=pc.any(boundaries_arrow["_has_copies"]).as_py(),
        )

    @property
    def splits(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The partition key: rows that match on these columns must be processed by the same task."""
        return [*self.keys, SLICE] if self.splits else list(self.keys)

    @property
    def groups(self) -> list[str]:
        """The equivalent of ``partition`` after ``gather``, which lets Spark avoid another shuffle."""
        return [*self.keys, *SLICING_COLUMNS] if self.splits else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def slices(self) -> DataFrame:
        """Return the key columns and ``SLICE`` for every slice of every hot key."""
        return self.cuts.select(
            *self.keys, expr(f"explode(sequence(1, size(_cuts) + 1)) AS {SLICE}")
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Assign slices, repartition by slice and deduplicate, all in one shuffle."""
        return self.gather_once(self.assign(df))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``SLICE`` by binary search over its key's slice boundaries."""
        df = df.withColumn(SLICE, lit(0))
        if not self.splits:
            return df
        df = self._with_cuts(df)
        for power in reversed(range((self.depth - 1).bit_length())):
            step = 1 << power
            reached_boundary = f"get(_cuts, {SLICE} + {step - 1}) <= {self.position}"
            df = df.withColumn(
                SLICE, expr(f"{SLICE} + IF({reached_boundary}, {step}, 0)")
            )
        # The explode blocks predicate pushdown. A filter pushed through the search would double in size at each step.
        slice_number = expr(f"explode(array(IF(_cuts IS NULL, 0, {SLICE} + 1)))")
        return df.withColumn(SLICE, slice_number).drop("_cuts")

    def gather(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Repartition by slice, assigning each key's slices to tasks round-robin to avoid collisions.

        The partition count is sized for ``n_rows``, which defaults to the plan's estimated row count.
        """
        n_rows = self.n_rows if n_rows is None else n_rows
        if not self.splits:
            return repartition_by_keys(df, self.keys, n_rows).withColumn(TASK, lit(0))
        n_partitions = get_shuffle_partitions(df.sparkSession, n_rows)
        with_task = df.withColumn(
            TASK,
            expr(f"pmod(hash({_quote_columns(self.keys)}), {n_partitions}) + {SLICE}"),
        )
        return with_task.repartitionById(n_partitions, TASK)

    def gather_once(self, df: DataFrame) -> DataFrame:
        """Repartition with ``gather`` and deduplicate on the key and order columns."""
        if self.has_heavy_copies:
            # Duplicates of a row always fall in the same slice, so deduplicate map-side first.
            df = df.dropDuplicates([*self.partition, *self.order])
        over_clause = f"OVER (PARTITION BY {_quote_columns(self.groups)} ORDER BY {_quote_columns(self.order)})"
        is_duplicate = " AND ".join(
            f"`{name}` <=> lag(`{name}`) {over_clause}" for name in self.order
        )
        flagged = self.gather(df).withColumn(
            "_is_copy", expr(f"{is_duplicate} AND lag(true, 1, false) {over_clause}")
        )
        return flagged.filter("NOT _is_copy").drop("_is_copy")

    def with_last_slice(self, df: DataFrame) -> DataFrame:
        """Add ``LAST_SLICE`` to any DataFrame that has the key columns."""
        if not self.splits:
            return df.withColumn(LAST_SLICE, lit(0))
        last_slice = expr("coalesce(array_size(_cuts) + 1, 0)")
        return self._with_cuts(df).withColumn(LAST_SLICE, last_slice).drop("_cuts")

    def lookup(self, df: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Join the output of ``assign`` or ``arrange`` to a table with one row per key, salting hot keys by slice."""
        if not self.splits:
            return df.join(table, self.groups, how)
        # Equal join keys hash to the same partition only if they have the same type.
        table = table.withColumns(
            {key: table[key].try_cast(df.schema[key].dataType) for key in self.keys}
        )
        slice_numbers = expr(f"explode(sequence(least({LAST_SLICE}, 1), {LAST_SLICE}))")
        replicated = (
            self.with_last_slice(table)
            .withColumn(SLICE, slice_numbers)
            .drop(LAST_SLICE)
        )
        if TASK in df.columns:
            return df.join(self.gather(replicated), self.groups, how)
        return df.join(replicated, self.partition, how)

    def attach(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Left-join the output of ``arrange`` to ``per_slice``, a materialized table with at most one row per slice.

        The table is broadcast if its measured size is small enough. Otherwise this uses a shuffle hash join and
        repartitions the result by slice.
        """
        row_bytes = f"octet_length(string(struct(*))) + {8 * len(per_slice.columns)}"
        if (
            per_slice.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
            <= MAX_BROADCAST_BYTES
        ):
            return null_safe_join(df, broadcast(per_slice), self.partition)
        return self.gather(
            null_safe_join(df, per_slice.hint("shuffle_hash"), self.partition)
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, broadcast(self.cuts), self.keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, matching how ``groupBy`` treats null keys."""
    right_aliases = {name: f"_their_{index}" for index, name in enumerate(on)}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def get_rows_per_slice(spark: SparkSession, n_rows: int, at_least: int = 0) -> int:
    """Return the target number of rows per slice for a dataset of ``n_rows`` rows."""
    balanced_size = n_rows // (_SLICES_PER_CORE * get_concurrency(spark))
    clamped_size = min(
        max(balanced_size, MIN_SLICE_ROWS), get_rows_per_task(spark) // _SLICES_PER_TASK
    )
    target_size = spark.conf.get(SLICE_ROWS_SETTING, None) or min(
        max(clamped_size, at_least), MAX_SLICE_ROWS
    )
    return max(int(target_size), n_rows // MAX_SLICES + 1)


def _sampling_rate(slice_size: int) -> float:
    """Return the sampling fraction needed to estimate boundaries for slices of ``slice_size`` rows."""
    return min(_SAMPLES_PER_SLICE / slice_size, 1.0)


def _estimate_sizes(
    sample: DataFrame, sample_rate: float, keys: Sequence[str]
) -> tuple[int, int]:
    """Estimate the total row count and the largest key's row count from a sample."""
    key_counts = sample.groupBy(*keys).agg(expr("count(*) AS _n"))
    n_sampled, max_key_count = key_counts.selectExpr(
        "coalesce(sum(_n), 0)", "coalesce(max(_n), 0)"
    ).first()
    return round(n_sampled / sample_rate), round(max_key_count / sample_rate)


def _estimate_slice_boundaries(
    sample: DataFrame,
    sample_rate: float,
    keys: Sequence[str],
    order: Sequence[str],
    slice_size: int,
) -> DataFrame:
    """Estimate the positions at which new slices start, for each key above the split threshold."""
    samples_per_slice = min(slice_size, _SAMPLES_PER_SLICE)
    sample = sample.sample(_sampling_rate(slice_size) / sample_rate, seed=1)
    ranked = sample.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {_quote_columns(keys)} ORDER BY _at) - 1 AS _before",
        f"count(*) OVER (PARTITION BY {_quote_columns(keys)}) AS _sampled",
    )
    return (
        ranked.filter(
            f"_sampled > {SPLIT_THRESHOLD_SLICES * samples_per_slice} AND _before > 0 AND _before % {samples_per_slice} = 0"
        )
        .groupBy(*keys)
        .agg(
            expr("sort_array(collect_set(_at)) AS _cuts"),
            expr(
                f"size(collect_set(_at)) > size(collect_set(_at.`{order[0]}`)) AS _has_ties"
            ),
            expr("count(*) > size(collect_set(_at)) AS _has_copies"),
        )
    )


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
