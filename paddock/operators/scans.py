"""Running aggregates and as-of lookups that stay parallel under key skew.

A plain window puts all rows of a key in one task. Here the window runs within each slice of a key, and the
result is then combined with a carry: the aggregate over the key's preceding slices, or over all of them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from paddock.operators.slicing import SLICING_COLUMNS, SLICE, Slicing
from paddock.sources.scratch import materialize

# Window frames: the rows of a key that an aggregate covers.
UP_TO_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Flags the probe (lookup) rows in a union of events and probes. Probes sort after events with the same seq.
IS_PROBE = "_is_probe"
# Sentinel seq for rows that represent all history before a batch.
MIN_LONG = -(2**63)


@dataclass(frozen=True)
class Scan:
    """An associative aggregate. Create one with ``total``, ``lowest``, ``max_scan`` or ``latest``."""

    value: Column
    frame: tuple[int, int]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False
    counts_copies: bool = False

    def over(self, window: WindowSpec, values: Column) -> Column:
        return self.aggregate(values).over(window.rowsBetween(*self.frame))

    def of_slice(self, order: Column) -> Column:
        if self.needs_order:
            return max_by(self.value, when(self.value.isNotNull(), order))
        return self.aggregate(self.value)

    def with_carry(self, carry: Column, local: Column) -> Column:
        return (
            coalesce(carry, local)
            if self.frame == UNBOUNDED_FRAME
            else self.combine(carry, local)
        )


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def total(value: Column | str, frame: tuple[int, int] = UP_TO_CURRENT_ROW) -> Scan:
    """Build a scan for the sum, which is 0 if there are no non-null values."""
    return Scan(
        _to_column(value),
        frame,
        F.sum,
        lambda carry, local: zeroifnull(carry) + zeroifnull(local),
        counts_copies=True,
    )


def lowest(value: Column | str, frame: tuple[int, int] = UP_TO_CURRENT_ROW) -> Scan:
    return Scan(_to_column(value), frame, F.min, least)


def max_scan(value: Column | str, frame: tuple[int, int] = UP_TO_CURRENT_ROW) -> Scan:
    return Scan(_to_column(value), frame, F.max, greatest)


def latest(value: Column | str, frame: tuple[int, int] = UP_TO_CURRENT_ROW) -> Scan:
    """Build a scan for the last non-null value."""
    return Scan(
        _to_column(value),
        frame,
        lambda values: last(values, ignorenulls=True),
        lambda carry, local: coalesce(local, carry),
        needs_order=True,
    )


def add_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """Deduplicate on key and order, then add a column for each scan, computed over each key's rows in order."""
    return scan_with_slicing(rows, Slicing.plan(rows, keys, order), **scans).drop(
        *SLICING_COLUMNS
    )


def scan_with_slicing(rows: DataFrame, slicing: Slicing, /, **scans: Scan) -> DataFrame:
    """Like ``add_running_aggregates``, but with an existing slicing.

    The result stays partitioned by slice, ready for further scans or a fold.
    """
    # Aggregate slices map-side, before any shuffle, unless a scan is sensitive to duplicates.
    prepare = (
        slicing.arrange
        if any(s.counts_copies for s in scans.values())
        else slicing.assign
    )
    carries = (
        _compute_carries(
            prepare(_filter_contributing_rows(rows, scans)), slicing, scans
        )
        if slicing.splits
        else None
    )
    return _apply_scans(slicing.arrange(rows), slicing, scans, carries)


def scan_partitioned(rows: DataFrame, slicing: Slicing, /, **scans: Scan) -> DataFrame:
    """Like ``scan_with_slicing``, but skips the shuffle for rows already partitioned by ``Slicing.arrange``."""
    carries = (
        _compute_carries(_filter_contributing_rows(rows, scans), slicing, scans)
        if slicing.splits
        else None
    )
    return _apply_scans(rows, slicing, scans, carries)


def _apply_scans(
    rows: DataFrame, slicing: Slicing, scans: dict[str, Scan], carries: DataFrame | None
) -> DataFrame:
    window = slicing.window
    windowed = rows.withColumns(
        {name: s.over(window, s.value) for name, s in scans.items()}
    )
    if carries is None:
        return windowed.withColumns(
            {name: s.with_carry(lit(None), col(name)) for name, s in scans.items()}
        )
    combined_cols = {
        name: s.with_carry(col(f"_carry_{name}"), col(name))
        for name, s in scans.items()
    }
    return (
        slicing.attach(windowed, carries)
        .withColumns(combined_cols)
        .select(*windowed.columns)
    )


def _filter_contributing_rows(rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
    return rows.filter(reduce(or_, (s.value.isNotNull() for s in scans.values())))


def _compute_carries(
    rows: DataFrame, slicing: Slicing, scans: dict[str, Scan]
) -> DataFrame:
    """For each slice of a hot key, compute every scan over the preceding slices (all slices if unbounded)."""
    order = struct(*slicing.order)
    by_slice = rows.filter(f"{SLICE} > 0").groupBy(*slicing.partition)
    summaries = by_slice.agg(
        *(s.of_slice(order).alias(f"_own_{name}") for name, s in scans.items())
    )
    # A slice with no contributing rows still needs a carry, so evaluate the window at one probe row per slice.
    window = Window.partitionBy(*slicing.keys).orderBy(SLICE, desc(IS_PROBE))
    carry_cols = {
        f"_carry_{name}": s.over(window, col(f"_own_{name}"))
        for name, s in scans.items()
    }
    timeline = union_events_and_probes(summaries, slicing.slices()).withColumns(
        carry_cols
    )
    return materialize(
        timeline.filter(IS_PROBE).select(*slicing.partition, *carry_cols)
    )


def union_events_and_probes(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Union events and probes by name, adding the ``IS_PROBE`` flag and filling missing columns with null."""
    events = events.withColumn(IS_PROBE, lit(False))
    probes = probes.withColumn(IS_PROBE, lit(True))
    return events.unionByName(probes, allowMissingColumns=True)


def aggregate_as_of(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """For each probe, add aggregates over its key's events up to and including the probe's ``seq``.

    Both sides share a single sort, which avoids joining each probe to all of its matching events. Each side
    is deduplicated on key and ``seq``.
    """
    scanned = add_running_aggregates(
        union_events_and_probes(events, probes), keys, ["seq", IS_PROBE], **scans
    )
    return scanned.filter(IS_PROBE).select(*probes.columns, *scans)
