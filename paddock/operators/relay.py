"""First-fit allocation by a sequential scan of each zoo's rows. Zoos too large for one task are split in two ways:

* Rows are split into slices, which are sorted and summarized in parallel. A sequence of short tasks then propagates
  only the animals' caps and fills from slice to slice. Given that state, all slices are allocated in parallel.
* Animals are sharded by id range. Each shard receives the parcels rejected by all lower shards.

State propagation handles a run of parcels in one step if one animal accepts all of them or none are accepted. Only
animal events and changes of recipient remain sequential, and no task holds more than a few slices and one shard.
Unlike other folds, this does not use speculation, because no estimate would match every animal's remaining capacity.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.groups import PACKED_COLUMN, map_groups, pack_groups, to_list
from paddock.operators.herds import INPUT_COLUMNS, Herd, skim, summarised
from paddock.operators.scans import IS_PROBE, union_events_and_probes
from paddock.operators.slicing import (
    LAST_SLICE,
    SLICING_COLUMNS,
    MAX_SLICE_ROWS,
    SLICE,
    Slicing,
)
from paddock.sources.outputs import BatchLog
from paddock.sources.scratch import materialize, scratch_path

# Whether a parcel has been offered to at least one animal.
WAS_OFFERED = "_was_offered"
# Number of a zoo's slices that one task processes before checkpointing the animal state for the next task.
SLICES_PER_LEG = 16

_SORT_COLUMNS = ("seq", IS_PROBE, "animal_id")
_ANIMAL_COLUMNS = INPUT_COLUMNS[:3]
_INITIAL_STATE_SCHEMA = pa.schema(
    {
        "zoo_id": pa.int64(),
        SLICE: pa.int32(),
        **dict.fromkeys(_ANIMAL_COLUMNS, pa.int64()),
    }
)


def feed_by_relay(
    parcels: DataFrame, animals: DataFrame, known: DataFrame | None
) -> DataFrame:
    """Add the recipient's ``animal_id`` and ``fill`` to each parcel (null if unassigned) and update ``WAS_OFFERED``."""
    animals = animals.selectExpr(
        "seq", *ANIMAL_KEY_COLUMNS, "max_calories", "bigint(NULL) AS fill"
    )
    if known is not None:
        # Here and below, initial state rows have a null seq, so they sort first.
        animals = animals.unionByName(
            known.select("zoo_id", *_ANIMAL_COLUMNS), allowMissingColumns=True
        )
    sharding = Slicing.plan(
        animals.select(*ANIMAL_KEY_COLUMNS).distinct(),
        ["zoo_id"],
        ["animal_id"],
        at_least=MAX_SLICE_ROWS,
    )
    sharded_animals = sharding.assign(animals)

    results, pending_parcels = [], parcels
    for shard in range(1, max(sharding.depth, 1) + 1):
        animals_in_shard = sharded_animals.where(
            f"greatest({SLICE}, 1) = {shard}"
        ).drop(SLICE)
        allocations = _feed_zoo_group(
            pending_parcels, animals_in_shard, sharding.largest_key
        )
        if shard < sharding.depth:
            allocations = sharding.with_last_slice(materialize(allocations))
            needs_next_shard = f"animal_id IS NULL AND {LAST_SLICE} > {shard}"
            pending_parcels = allocations.where(needs_next_shard).select(
                *parcels.columns
            )
            allocations = allocations.where(f"NOT ({needs_next_shard})").drop(
                LAST_SLICE
            )
        results.append(allocations)
    return reduce(DataFrame.unionByName, results)


def _feed_zoo_group(
    parcels: DataFrame, animals: DataFrame, max_animals_per_zoo: int
) -> DataFrame:
    rows = union_events_and_probes(animals, parcels)
    # A zoo's animals are replicated to every slice, so a slice should have at least that many rows of its own.
    slicing = Slicing.plan(
        rows, ["zoo_id"], _SORT_COLUMNS, at_least=max_animals_per_zoo
    )
    rows = slicing.assign(rows)
    if slicing.splits:
        rows = rows.unionByName(
            _compute_initial_states(rows.where(f"{SLICE} > 0"), slicing),
            allowMissingColumns=True,
        )
    allocations = map_groups(
        slicing.gather_once(rows),
        slicing.groups,
        _SORT_COLUMNS,
        lambda *columns: Herd({}, {}, columns[0]).feed(*columns),
        inputs=INPUT_COLUMNS,
        outputs="animal_id bigint, fill bigint, _any_present boolean",
        drop=[*SLICING_COLUMNS, "max_calories"],
    )
    allocations = allocations.where(IS_PROBE).withColumn(
        WAS_OFFERED, expr(f"{WAS_OFFERED} OR _any_present")
    )
    return allocations.select(*parcels.columns, "animal_id", "fill")


def _compute_initial_states(rows: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute the animals' caps and fills at the start of every slice except each zoo's first."""
    pack_options = {
        "constants": slicing.partition,
        "inputs": INPUT_COLUMNS,
        "to_bytes": summarised,
    }
    packed = pack_groups(
        slicing.gather_once(rows), slicing.groups, _SORT_COLUMNS, **pack_options
    )
    batch_id_expr = f"({SLICE} - 1) div {SLICES_PER_LEG} AS leg"
    packed = materialize(
        packed.selectExpr(
            "bigint(zoo_id) AS zoo_id", SLICE, PACKED_COLUMN, batch_id_expr
        ),
        "leg",
    )

    schema = from_arrow_schema(_INITIAL_STATE_SCHEMA)
    state_log = BatchLog(
        rows.sparkSession, scratch_path(rows.sparkSession), schema.toDDL()
    )
    for batch_id, first_slice in enumerate(range(1, slicing.depth, SLICES_PER_LEG)):
        previous_states = slicing.with_last_slice(
            state_log.read([batch_id - 1] if batch_id else [])
        )
        initial_states = previous_states.where(
            f"{SLICE} = {first_slice} AND {SLICE} < {LAST_SLICE}"
        )
        by_zoo = (
            packed.where(f"leg = {batch_id}")
            .groupBy("zoo_id")
            .cogroup(initial_states.groupBy("zoo_id"))
        )
        state_log.append(
            by_zoo.applyInArrow(
                _build_slice_task(
                    range(first_slice, min(first_slice + SLICES_PER_LEG, slicing.depth))
                ),
                schema,
            ),
            batch_id,
        )
    return (
        slicing.with_last_slice(state_log.read())
        .where(f"{SLICE} <= {LAST_SLICE}")
        .select(*schema.names)
    )


def _build_slice_task(numbers: range) -> Callable[..., pa.Table]:
    """Build the cogroup function that propagates one zoo's animal state through the given slice ``numbers``."""

    def propagate_states(key: tuple, slices: pa.Table, animals: pa.Table) -> pa.Table:
        animal_ids, initial_caps, initial_fills = (
            to_list(animals[name]) for name in _ANIMAL_COLUMNS
        )
        caps = {
            animal_id: cap
            for animal_id, cap in zip(animal_ids, initial_caps)
            if cap is not None
        }
        fills = dict(zip(animal_ids, initial_fills))
        summaries = dict(
            zip(slices[SLICE].to_pylist(), slices[PACKED_COLUMN].to_pylist())
        )
        initial_states = []
        for slice_no in numbers:
            if slice_no in summaries:
                skim(caps, fills, summaries[slice_no])
            key_columns = [key[0].as_py()] * len(fills), [slice_no + 1] * len(fills)
            columns = [
                *key_columns,
                list(fills),
                list(map(caps.get, fills)),
                list(fills.values()),
            ]
            initial_states.append(pa.table(columns, schema=_INITIAL_STATE_SCHEMA))
        return pa.concat_tables(initial_states)

    return propagate_states
