"""Apply a user-defined stateful rule to each key's records in order."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import StructType

from paddock.operators.folds import Fold, fold
from paddock.operators.slicing import Slicing


class Rule(Fold):
    """A per-record rule: ``step(state, *values)`` returns the next state, which is also the record's output.

    ``inputs`` names the columns passed to ``step``. ``state`` is the DDL schema of the state tuple, and
    ``initial`` is the state before a key's first record. ``step`` must be a pure function, since it is also
    run speculatively on guessed states when a key is too large for one task.

    Such hot keys are split into slices. Each slice costs one pass, unless the state quickly becomes independent
    of its starting value or the rule provides one of these hints:

    * ``counters`` names the integer fields that ``step`` only adds to and never branches on, so a slice can be
      resolved even if the guess for those fields was wrong;
    * ``merge(state, part)`` combines the state before a range of records with the partial state computed over
      that range from ``initial``, which resolves all slices at once;
    * a subclass may override ``rehearse`` and ``carry`` to provide any exact summary of a slice.

    Hints are validated: the job fails if a slice's end state differs from the next slice's start state.

    ``report`` is a pair of a projection function and its DDL result schema, used to avoid emitting a large state.
    """

    def __init__(
        self,
        step: Callable[..., tuple],
        *,
        inputs: Sequence[str],
        state: str,
        initial: tuple,
        counters: Sequence[str] = (),
        merge: Callable[[tuple, tuple], tuple] | None = None,
        report: tuple[Callable[[tuple], tuple], str] | None = None,
    ):
        self.step = step
        self.inputs = list(inputs)
        self.state = state
        self.initial = tuple(initial)
        self.fields = StructType.fromDDL(state).names
        if len(self.initial) != len(self.fields) or not set(counters) <= set(
            self.fields
        ):
            raise ValueError(
                f"the initial state and the counters must match the fields {self.fields}"
            )
        self._is_counter = [name in counters for name in self.fields]
        self._merge = merge
        self._report, self.outputs = report or (tuple, state)

    def run(self, state: tuple, *columns: list) -> Iterator[tuple]:
        return self.run_slice(state, None, *columns)

    def run_slice(
        self, state: tuple, expected_end_state: tuple | None, *columns: list
    ) -> Iterator[tuple]:
        for values in zip(*columns):
            state = self.step(state, *values)
            yield self._report(state)
        if expected_end_state is not None and not all(
            map(_values_equal, state, expected_end_state)
        ):
            raise ValueError(
                f"the rule's counters, merge or summary promised the state {expected_end_state}, not {state}"
            )

    def rehearse(self, guessed_state: tuple, *columns: list) -> tuple:
        end_state = guessed_state = self.initial if self._merge else guessed_state
        try:
            for values in zip(*columns):
                end_state = self.step(end_state, *values)
        except Exception:
            # The rule may raise on a guessed state that never occurs. If it does occur, the real run raises the error.
            return guessed_state, guessed_state
        return guessed_state, tuple(end_state)

    def carry(self, summary: tuple, state: tuple) -> tuple[tuple, bool]:
        if self._merge:
            return tuple(self._merge(state, summary[1])), True
        fields = list(zip(self._is_counter, state, *summary))
        end_state = tuple(
            end + actual - guessed if is_counter else end
            for is_counter, actual, guessed, end in fields
        )
        return end_state, all(
            is_counter or _values_equal(actual, guessed)
            for is_counter, actual, guessed, _ in fields
        )


def _values_equal(left: object, right: object) -> bool:
    # Fall back to comparing reprs so that NaN equals NaN.
    return left == right or repr(left) == repr(right)


def retracting_rule(
    add: Callable[..., tuple],
    subtract: Callable[..., tuple],
    *,
    inputs: Sequence[str],
    **rule_kwargs,
) -> Rule:
    """Build a rule that maintains an aggregate from signed deltas (inserts, updates, moves and deletes).

    ``add`` and ``subtract`` take the aggregate and a record's values. Other arguments are passed to ``Rule``.
    """

    def step(state: tuple, sign: int, *values: object) -> tuple:
        return add(state, *values) if sign > 0 else subtract(state, *values)

    return Rule(step, inputs=["sign", *inputs], **rule_kwargs)


def apply_rule(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: Rule,
    saved_states: DataFrame | None = None,
) -> DataFrame:
    """Apply the rule per key and add the resulting state to each row.

    Rows are deduplicated on the key and order columns, and rows with a null key are dropped. ``saved_states``
    has the key and state columns, and overrides the rule's initial state for the keys it contains.
    """
    df = df.dropna(subset=list(keys))
    slicing = Slicing.plan(df, keys, order)
    partitioned = slicing.arrange(df)
    start_state = struct(*map(lit, rule.initial)).cast(StructType.fromDDL(rule.state))
    if saved_states is not None:
        partitioned = slicing.lookup(
            partitioned,
            saved_states.select(*keys, struct(*rule.fields).alias("_saved")),
        )
        start_state = coalesce("_saved", start_state)
    return fold(
        partitioned,
        slicing,
        rule,
        [start_state[name] for name in rule.fields],
        drop=["_saved"],
    )
