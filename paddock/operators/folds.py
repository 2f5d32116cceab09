"""Exact sequential folds over each key's rows, including keys that are far too large for one task.

A fold is not associative: a slice can be folded only once its initial state is known. Those states are
resolved by speculative execution.

1. All slices of the split keys are folded in parallel, each from a guessed state, producing a small summary.
2. Each key's true initial state is propagated through its summaries in order. Given an incoming state, a
   summary returns either the slice's exact final state or an estimate.
3. Slices that returned an estimate are rerun from their incoming state, until all states are exact. Then
   every slice is folded in parallel to produce the output.

The first unresolved slice always has its true initial state, so each pass resolves at least that one. A fold
that quickly becomes independent of its initial state converges in a few passes regardless of the slice count.
"""

import logging
import pickle
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from paddock.operators.groups import PACKED_COLUMN, map_groups, pack_groups, unpack
from paddock.operators.slicing import (
    SLICING_COLUMNS,
    SLICE,
    TASK,
    Slicing,
    null_safe_join,
)
from paddock.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The slice state table is broadcast up to this size; a larger one uses a shuffle join.
_BROADCAST_BYTES = 128 * 2**20
_LEDGER_ROW_BYTES = 64


class Fold(ABC):
    """A stateful rule that processes rows in order, storing its state in a tuple."""

    # The input column names, and the DDL schema of the added output columns.
    inputs: Sequence[str]
    outputs: str

    @abstractmethod
    def run(self, state: tuple, *columns: list) -> Iterable[tuple]:
        """Return the outputs for each row, starting from ``state``."""

    @abstractmethod
    def rehearse(self, guessed_state: tuple, *columns: list) -> tuple:
        """Return a small slice summary for which ``carry`` is exact, at least from ``guessed_state``."""

    @abstractmethod
    def carry(self, summary: tuple, state: tuple) -> tuple[tuple, bool]:
        """Return the slice's final state given the initial ``state``, and whether that result is exact."""

    def run_slice(
        self, state: tuple, final_state: tuple | None, *columns: list
    ) -> Iterable[tuple]:
        """Call ``run``. Overrides can validate ``final_state``, the initial state of the next slice, if any."""
        return self.run(state, *columns)


def fold(
    rows: DataFrame,
    slicing: Slicing,
    rule: Fold,
    start: Sequence[Column],
    *,
    within: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the rule's output columns to rows partitioned by ``slicing``, and remove the ``drop`` columns.

    ``start`` gives the fields of each key's initial state. The ``within`` columns divide a key into
    subgroups with independent state.
    """
    # Separate columns transfer to Python much faster than a struct does.
    start_columns = {f"_start_{index}": field for index, field in enumerate(start)}
    rows = rows.withColumns(start_columns)
    if slicing.splits:
        states_df = _resolve_slice_states(
            rows.filter(f"{SLICE} > 0"), slicing, rule, list(start_columns), within
        )
        rows = null_safe_join(
            rows, states_df.drop("_summary", "_doubt"), [*slicing.partition, *within]
        )
    else:
        rows = rows.withColumns(
            dict.fromkeys(["_opening", "_closing"], expr("binary(NULL)"))
        )

    def fold_slice(constants: tuple, *columns: list) -> Iterable[tuple]:
        final_state, *initial_args = constants
        return rule.run_slice(
            _load_initial_state(*initial_args),
            final_state and pickle.loads(final_state),
            *columns,
        )

    return map_groups(
        rows,
        [*slicing.groups, *within],
        slicing.order,
        fold_slice,
        constants=["_closing", "_opening", *start_columns],
        inputs=rule.inputs,
        outputs=rule.outputs,
        drop=[*SLICING_COLUMNS, "_opening", "_closing", *start_columns, *drop],
    )


def _load_initial_state(pickled_state: bytes | None, *start: object) -> tuple:
    """Deserialize a slice's initial state if it has one, otherwise return its key's initial state."""
    return start if pickled_state is None else pickle.loads(pickled_state)


def _resolve_slice_states(
    rows: DataFrame,
    slicing: Slicing,
    rule: Fold,
    start_columns: list[str],
    within: Sequence[str],
) -> DataFrame:
    """Return the slice state table: one row per slice, with its exact initial state."""
    join_keys = [*slicing.partition, *within]
    group_keys = [*slicing.groups, *within]

    def summarize_slice(
        constants: tuple, packed: list[bytes]
    ) -> list[tuple[bytes, bytes]]:
        guessed_state = _load_initial_state(*constants)
        summary = rule.rehearse(guessed_state, *unpack(*packed))
        return [(pickle.dumps(guessed_state), zlib.compress(pickle.dumps(summary)))]

    def add_summaries(slices_df: DataFrame) -> DataFrame:
        return map_groups(
            slicing.gather(slices_df, n_rows=slicing.depth),
            group_keys,
            [SLICE],
            summarize_slice,
            constants=["_opening", *start_columns],
            inputs=[PACKED_COLUMN],
            outputs="_opening binary, _summary binary",
            drop=[TASK],
        )

    packed_df = pack_groups(
        rows,
        group_keys,
        slicing.order,
        constants=[*join_keys, *start_columns],
        inputs=rule.inputs,
    )
    packed_df = materialize(
        add_summaries(packed_df.withColumn("_opening", expr("binary(NULL)")))
    )
    summaries = packed_df.drop(*start_columns, PACKED_COLUMN)
    rerun_limit = slicing.depth
    prev_n_unresolved = None
    while True:
        states_df = materialize(_chain(summaries, [*slicing.keys, *within], rule))
        rerun_filter = f"_doubt BETWEEN 1 AND {rerun_limit}"
        n_unresolved, min_slice, max_slice, n_bytes = states_df.selectExpr(
            "count_if(_doubt > 0)",
            f"min({SLICE}) FILTER (WHERE {rerun_filter})",
            f"max({SLICE}) FILTER (WHERE {rerun_filter})",
            f"coalesce(sum(2 * length(_opening) + {_LEDGER_ROW_BYTES}), 0)",
        ).first()
        if not n_unresolved:
            return broadcast(states_df) if n_bytes <= _BROADCAST_BYTES else states_df
        logger.info(
            "%s: %d slices are still in doubt", type(rule).__name__, n_unresolved
        )
        candidates_df = packed_df.filter(
            f"{SLICE} BETWEEN {min_slice} AND {max_slice}"
        ).drop("_opening", "_summary")
        guesses_df = states_df.filter(rerun_filter).drop(
            "_summary", "_closing", "_doubt"
        )
        rerun_df = add_summaries(
            null_safe_join(candidates_df, guesses_df, join_keys, "inner")
        ).drop(*start_columns, PACKED_COLUMN)
        summaries = rerun_df.unionByName(
            states_df.filter(f"NOT ({rerun_filter})").drop("_closing", "_doubt")
        )
        # Scale back speculation while it resolves few slices, keeping total work linear in the slice count.
        if prev_n_unresolved is not None:
            rerun_limit = max(
                2 * (prev_n_unresolved - n_unresolved), rerun_limit // 2, 1
            )
        prev_n_unresolved = n_unresolved


def _chain(summaries: DataFrame, keys: Sequence[str], rule: Fold) -> DataFrame:
    """Compute each slice's initial and final states, and number a key's unresolved slices from 1 in ``_doubt``."""

    def propagate_states(
        initial_states: list[bytes], compressed_summaries: list[bytes]
    ) -> Iterator[tuple[bytes, bytes | None, int]]:
        state = pickle.loads(initial_states[0])
        n_unresolved = 0
        for summary in compressed_summaries[:-1]:
            initial_state = pickle.dumps(state)
            state, is_exact = rule.carry(pickle.loads(zlib.decompress(summary)), state)
            n_unresolved += not is_exact
            yield initial_state, pickle.dumps(state), 0 if is_exact else n_unresolved
        # Nothing depends on the last slice's final state.
        yield pickle.dumps(state), None, 0

    schema_kwargs = {
        "inputs": ["_opening", "_summary"],
        "outputs": "_opening binary, _closing binary, _doubt int",
    }
    return map_groups(summaries, keys, [SLICE], propagate_states, **schema_kwargs)
