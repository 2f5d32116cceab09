"""Compute per-group sets from signed deltas: the final set, point-in-time snapshots, or the running minimum.

Deltas are in the format returned by ``changelog.to_signed_deltas``. ``collect_sets_as_of`` and
``add_running_min`` require ``paired`` deltas.
"""

import heapq
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from paddock.operators.groups import map_groups
from paddock.operators.scans import (
    BEFORE_CURRENT_ROW,
    IS_PROBE,
    UNBOUNDED_FRAME,
    union_events_and_probes,
    add_running_aggregates,
    total,
)
from paddock.operators.slicing import LAST_SLICE, SLICING_COLUMNS, SLICE, Slicing
from paddock.session import get_parallelism
from paddock.sources.scratch import materialize

DELTA_ORDER = ("seq", "sign")

# Number of consecutive snapshots of a group that are filtered from one shared candidate array.
_SETS_PER_BLOCK = 32


def collect_sets(df: DataFrame, group_col: str, element_col: str) -> DataFrame:
    """Collect each group's elements into a sorted array.

    Elements must already be unique. Null elements are omitted, but their group still appears in the result.
    """
    return df.groupBy(group_col).agg(
        sort_array(collect_list(element_col)).alias(element_col)
    )


def apply_deltas(
    stored_sets: DataFrame, deltas: DataFrame, group_col: str, element_col: str
) -> DataFrame:
    """Apply additions and removals to the stored arrays in ``element_col``, matching on the full element value.

    Every stored group is retained, even if it is or becomes empty.
    """
    stored_elements = stored_sets.select(
        group_col, explode_outer(element_col).alias(element_col)
    )
    events = stored_elements.unionByName(
        deltas.select(group_col, element_col, *DELTA_ORDER), allowMissingColumns=True
    )
    latest_changes = events.groupBy(group_col, element_col).agg(
        expr("max(IF(sign > 0, seq, NULL)) AS _added"),
        expr("max(IF(sign < 0, seq, NULL)) AS _removed"),
    )
    active_element = when(
        expr("_removed IS NULL OR _added >= _removed"), col(element_col)
    )
    return collect_sets(
        latest_changes.withColumn(element_col, active_element), group_col, element_col
    )


def collect_sets_as_of(
    deltas: DataFrame, probes: DataFrame, group_col: str, element_col: str
) -> DataFrame:
    """For each probe, add a sorted array of its group's elements as of its ``(seq, sign)``, inclusive.

    Each group's probes are numbered, so every element is active over a range of probe indices. Each block of
    consecutive probes then receives the elements whose range overlaps it. This keeps the work proportional to
    the output size and spreads a single group's snapshots across many tasks.
    """
    timeline = union_events_and_probes(
        deltas.select(
            group_col, *DELTA_ORDER, "since", col(element_col).alias("_element")
        ),
        probes.select(group_col, *DELTA_ORDER, struct(*probes.columns).alias("_point")),
    )
    indexed = add_running_aggregates(
        timeline,
        [group_col],
        [*DELTA_ORDER, IS_PROBE],
        _index=total(f"int({IS_PROBE})", BEFORE_CURRENT_ROW),
        _n_points=total(f"int({IS_PROBE})", UNBOUNDED_FRAME),
    )
    # Rows fan out from here, so set the partition count explicitly instead of deriving it from the shuffle size.
    n_partitions = get_parallelism(deltas.sparkSession)
    range_keys = [group_col, "since", "_element", "_point"]
    end_expr = f"min(CASE WHEN {IS_PROBE} THEN _index + 1 WHEN sign < 0 THEN _index ELSE _n_points END) AS _end"
    ranges = indexed.repartition(n_partitions, *range_keys).groupBy(*range_keys)
    ranges = ranges.agg(expr("min(_index) AS _first"), expr(end_expr)).filter(
        "_first < _end"
    )

    overlapping_blocks = f"explode(sequence(_first div {_SETS_PER_BLOCK}, (_end - 1) div {_SETS_PER_BLOCK}))"
    blocks = (
        ranges.withColumn("_block", expr(overlapping_blocks))
        .repartition(n_partitions, group_col, "_block")
        .groupBy(group_col, "_block")
        .agg(
            expr(
                "sort_array(collect_list(IF(_point IS NULL, struct(_element, _first, _end), NULL))) AS _all"
            ),
            expr(
                "collect_list(IF(_point IS NULL, NULL, struct(_point, _first AS _index))) AS _points"
            ),
        )
    )
    active_elements = expr(
        "filter(_all, held -> held._first <= _index AND _index < held._end)._element"
    )
    return blocks.select("_all", inline("_points")).select(
        "_point.*", active_elements.alias(element_col)
    )


def add_running_min(
    deltas: DataFrame, slicing: Slicing, values: Sequence[str]
) -> DataFrame:
    """Add the group's minimum element after each delta, as a ``least_<name>`` column for each of ``values``.

    Elements are compared lexicographically by ``values``; an empty group yields nulls. The deltas must already be
    partitioned by group with ``slicing.arrange``. Each slice's heap tracks only the elements added or removed in it.
    """
    if slicing.splits:
        df = slicing.attach(deltas, _min_spanning_each_slice(deltas, slicing, values))
    else:
        df = deltas.withColumn("_throughout", when(lit(False), struct(*values)))
    spanning_min_cols = {
        f"_throughout_{name}": df["_throughout"][name] for name in values
    }
    return map_groups(
        df.withColumns(spanning_min_cols),
        slicing.groups,
        slicing.order,
        _sweep_running_min,
        constants=list(spanning_min_cols),
        inputs=["sign", "since", *values],
        outputs=", ".join(
            f"least_{name} {deltas.schema[name].dataType.simpleString()}"
            for name in values
        ),
        drop=[*SLICING_COLUMNS, "since", "_throughout", *spanning_min_cols],
    )


def _sweep_running_min(
    throughout: tuple, signs: list, since: list, *values: list
) -> Iterator[tuple]:
    entries = list(zip(zip(*values), since))
    added = {entry for sign, entry in zip(signs, entries) if sign > 0}
    heap = sorted(entry for entry in entries if entry not in added)
    removed = set()
    null_element = (None,) * len(values)
    if throughout != null_element:
        heapq.heappush(heap, (throughout,))
    for sign, entry in zip(signs, entries):
        if sign > 0:
            heapq.heappush(heap, entry)
        else:
            removed.add(entry)
            while heap and heap[0] in removed:
                removed.remove(heapq.heappop(heap))
        yield heap[0][0] if heap else null_element


def _min_spanning_each_slice(
    deltas: DataFrame, slicing: Slicing, values: Sequence[str]
) -> DataFrame:
    """For each slice of a split group, find the minimum element added before it and not removed until after it.

    Such an element spans a range of slices. For each width 1, 2, 4, ..., it is assigned to only the first and
    last aligned block of slices inside that range; together these blocks cover the range. Each slice then takes
    the minimum over the blocks that contain it.
    """
    spans = (
        slicing.with_last_slice(deltas.filter(f"{SLICE} > 0"))
        .groupBy(*slicing.keys, "since", struct(*values).alias("_throughout"))
        .agg(
            expr(f"min({SLICE}) + 1 AS _first"),
            expr(f"min(IF(sign < 0, {SLICE}, {LAST_SLICE} + 1)) AS _end"),
        )
    )
    widths = [1 << power for power in range(slicing.depth.bit_length())]
    boundary_blocks = (
        "explode(array((_first + _width - 1) div _width, _end div _width - 1))"
    )
    min_element = F.min("_throughout").alias("_throughout")
    block_mins = (
        spans.withColumn("_width", explode(lit(widths)))
        .withColumn("_run", expr(boundary_blocks))
        .filter("_run * _width >= _first AND (_run + 1) * _width <= _end")
        .groupBy(*slicing.keys, "_width", "_run")
        .agg(min_element)
    )
    covered_slices = expr(
        "explode(sequence(int(_run * _width), int((_run + 1) * _width - 1)))"
    )
    return materialize(
        block_mins.withColumn(SLICE, covered_slices)
        .groupBy(*slicing.partition)
        .agg(min_element)
    )
