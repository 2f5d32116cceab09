"""Per-zoo animal counts by calorie cap: an example of a user-defined aggregate built with ``retracting_rule``."""

from bisect import bisect_left
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.rules import Rule, apply_rule, retracting_rule
from paddock.operators.sets import DELTA_ORDER
from paddock.plans import inputs
from paddock.sources.scratch import materialize


def build_cap_tally_rule() -> Rule:
    """Build a rule that tracks sorted caps and their counts. The state is mergeable, so a hot key needs one pass."""
    return retracting_rule(
        partial(_changed, by=1),
        partial(_changed, by=-1),
        inputs=["max_calories"],
        state="caps array<int>, counts array<bigint>",
        initial=([], []),
        merge=_merge_tallies,
        report=(
            _summarize_tally,
            "n_caps bigint, commonest_cap int, n_commonest bigint",
        ),
    )


def _changed(tally: tuple, cap: int, by: int) -> tuple:
    caps, counts = map(list, tally)
    index = bisect_left(caps, cap)
    if caps[index : index + 1] != [cap]:
        caps.insert(index, cap)
        counts.insert(index, 0)
    counts[index] += by
    if not counts[index]:
        del caps[index], counts[index]
    return caps, counts


def _merge_tallies(tally: tuple, part: tuple) -> tuple:
    for cap, count in zip(*part):
        tally = _changed(tally, cap, count)
    return tally


def _summarize_tally(tally: tuple) -> tuple:
    caps, counts = tally
    max_count = max(counts, default=0)
    return len(caps), caps[counts.index(max_count)] if caps else None, max_count


def retracting_rule_cap_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoo's distinct cap count and most frequent cap (lowest on ties) after each delta."""
    deltas = inputs.to_roster_deltas(inputs.load_changelog(spark, data_dir)).select(
        *DELTA_ORDER, *inputs.ANIMAL_VALUES
    )
    return apply_rule(
        materialize(deltas), ["zoo_id"], DELTA_ORDER, build_cap_tally_rule()
    ).drop("max_calories")
