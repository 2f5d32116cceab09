"""Tests for slicing, scans, folds and the other operators that handle key skew."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from paddock.operators import folds, herds
from paddock.operators.allocation import first_only
from paddock.operators.balancing import assign_balanced_partitions
from paddock.operators.capped_fill import CappedFill
from paddock.operators.changelog import to_signed_deltas
from paddock.operators.components import connected_components
from paddock.operators.first_fit import first_fit
from paddock.operators.packing import MessagePacker
from paddock.operators.rules import Rule, apply_rule, retracting_rule
from paddock.operators.scans import (
    BEFORE_CURRENT_ROW,
    UNBOUNDED_FRAME,
    max_scan,
    latest,
    lowest,
    add_running_aggregates,
    total,
)
from paddock.operators.sets import DELTA_ORDER, add_running_min
from paddock.operators.slicing import Slicing
from paddock.plans.loads import LoadRule
from paddock.sources.tables import FOOD_PARCELS
from paddock.streaming.rules import stream_rule
from tests.models.placement import find_connected_components
from tests.support import assert_same_rows, write_stream_input, parcel, to_tuples


def get_largest_task_share(df):
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")


@pytest.mark.parametrize("busy_key", ["7", "NULL"])
def test_slicing_distributes_hot_key_across_tasks(spark, busy_key):
    # With equal-width seq ranges, this outlier would force all other rows into a single slice.
    seq_expr = "IF(id = 0, 1L << 62, id) AS seq"
    df = spark.range(300_000).selectExpr(
        f"IF(id % 3 = 0, {busy_key}, id % 5000) AS k", seq_expr
    )
    assert get_largest_task_share(df.repartition(8, "k")) > 0.33
    assert get_largest_task_share(Slicing.plan(df, ["k"]).arrange(df)) < 0.2


def test_heavily_duplicated_row_is_deduplicated_before_repartitioning(spark):
    df = (
        spark.range(300_000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS seq")
        .selectExpr("seq % 5000 AS k", "seq")
    )
    slicing = Slicing.plan(df, ["k"])
    assert slicing.has_heavy_copies and slicing.arrange(df).count() == 200_001


def test_lookup_keeps_hot_key_distributed_when_join_key_types_differ(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(300_000).selectExpr(
        "int(IF(id % 3 = 0, 7, id % 5000)) AS k", "id AS seq"
    )
    slicing = Slicing.plan(df, ["k"])
    joined_df = slicing.lookup(
        slicing.arrange(df), spark.range(5000).selectExpr("id AS k", "id AS v")
    )
    assert (
        joined_df.filter("k = v").count() == 300_000
        and get_largest_task_share(joined_df) < 0.2
    )
    assert count_shuffles(joined_df) == 2


def test_feeding_without_skew_uses_one_shuffle(spark):
    parcels_df = spark.range(300_000).selectExpr(
        "id AS seq", "id % 5000 AS zoo_id", "1 AS calories"
    )
    animals_df = spark.range(5000).selectExpr(
        "id AS seq", "id AS zoo_id", "id AS animal_id", "9 AS max_calories"
    )
    assert count_shuffles(first_only(parcels_df, animals_df)) == 1


def test_sliced_scans_match_window_functions(spark, slice_rows):
    slice_rows(25)
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN NULL ELSE string(id % 200) END AS k",
        "id AS seq",
        "IF(id % 400 < 250, NULL, hash(id) % 1000) AS v",
    )
    scans = {
        "a": total("v"),
        "b": lowest("v", BEFORE_CURRENT_ROW),
        "c": max_scan("v", UNBOUNDED_FRAME),
        "d": latest("v", BEFORE_CURRENT_ROW),
    }
    preceding_window = "OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "*",
        "coalesce(sum(v) OVER (PARTITION BY k ORDER BY seq), 0)",
        f"min(v) {preceding_window}",
        "max(v) OVER (PARTITION BY k)",
        f"last(v, true) {preceding_window}",
    )
    assert_same_rows(
        to_tuples(add_running_aggregates(df.union(df), ["k"], ["seq"], **scans)),
        to_tuples(expected_df),
    )


def test_scan_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, slice_rows, monkeypatch
):
    slice_rows(25)
    monkeypatch.setattr("paddock.operators.slicing.MAX_BROADCAST_BYTES", 500)
    value_expr = "IF(id % 300 < 2, repeat(string(id), 200), NULL) AS v"
    df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 'busy', NULL) AS k", "id AS seq", value_expr
    )
    slicing = Slicing.plan(df, ["k"])
    assert slicing.size > 25 and slicing.cuts.toArrow().nbytes <= 500

    actual_df = add_running_aggregates(df, ["k"], ["seq"], seen=latest("v"))
    assert (
        "ShuffledHashJoin" in actual_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        to_tuples(actual_df),
        to_tuples(
            df.selectExpr("*", "last(v, true) OVER (PARTITION BY k ORDER BY seq)")
        ),
    )


def test_slice_planning_reads_input_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 5000) AS k", "id AS seq"
    )
    assert (
        Slicing.plan(df.mapInArrow(count_rows, df.schema), ["k"]).splits
        and n_read.value == 300_000
    )


def test_running_min_handles_elements_spanning_many_slices(spark, slice_rows):
    slice_rows(8)
    rng = random.Random(1)
    active = {}
    deltas = []
    expected = []
    for seq in range(900):
        if active and rng.random() < (0.35 if seq < 400 else 0.7):
            insert_seq = rng.choice(list(active))
            deltas.append((0, seq, -1, insert_seq, active.pop(insert_seq)))
        else:
            active[seq] = rng.randrange(500)
            deltas.append((0, seq, 1, seq, active[seq]))
        expected.append((seq, min(active.values(), default=None)))
    df = spark.createDataFrame(
        deltas, "k int, seq bigint, sign int, since bigint, v int"
    )
    slicing = Slicing.plan(df, ["k"], DELTA_ORDER)
    assert (
        sorted(
            to_tuples(
                add_running_min(slicing.arrange(df), slicing, ["v"]).select(
                    "seq", "least_v"
                )
            )
        )
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    offers=st.lists(
        st.tuples(st.integers(-9, 20), st.none() | st.integers(0, 40)), min_size=1
    ),
    fills=st.tuples(st.floats(-9, 50), st.floats(-9, 50)),
    scale=st.sampled_from([1, 10, 100_003, 2**57]),
    repeats=st.sampled_from([1, 100]),
)
def test_capped_fill_carry_reports_exact_only_when_correct(
    offers, fills, scale, repeats
):
    rule, (estimated_fill, actual_fill) = CappedFill(), (
        int(fill * scale) for fill in fills
    )
    columns = list(
        zip(
            *[
                (amount * scale + amount % 2, cap and cap * scale)
                for amount, cap in offers * repeats
            ]
        )
    )
    end_state, is_exact = rule.carry(
        rule.rehearse((estimated_fill, 0), *columns), (actual_fill, 3)
    )
    assert is_exact or estimated_fill != actual_fill
    assert (
        not is_exact or end_state == list(rule.run((actual_fill, 3), *columns))[-1][1:]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=200), min_size=1, max_size=5
    ),
    st.integers(5, 140),
)
def test_message_packer_carries_exact_state_across_slices(slices, budget):
    rule = MessagePacker()
    state = (1, 0, 0)
    results = []
    for sizes in slices:
        results += rule.run(state, sizes, [budget] * len(sizes))
        state, is_exact = rule.carry(
            rule.rehearse((1, 0, 0), sizes, [budget] * len(sizes)), state
        )
        assert is_exact
    assert results == list(
        rule.run((1, 0, 0), sum(slices, []), [budget] * len(results))
    )


def test_feeding_one_zoo_over_100_slices_converges_in_few_passes(
    spark, slice_rows, monkeypatch
):
    passes = []
    monkeypatch.setattr(
        folds,
        "_chain",
        lambda *args, chain=folds._chain: passes.append(1) or chain(*args),
    )
    slice_rows(3000)
    rng = random.Random(2)
    calories = [
        10 * int(rng.lognormvariate(3.7, 0.9)) * (-1 if rng.random() < 0.004 else 1)
        for _ in range(300_000)
    ]
    caps_by_seq = {0: 20_000_003, 100_000: 15_000_000, 200_000: 45_000_000}
    parcels_df = spark.createDataFrame(
        pa.table({"seq": range(len(calories)), "calories": calories})
    )
    animals_df = spark.createDataFrame(
        [(*row, 1) for row in caps_by_seq.items()],
        "seq bigint, max_calories int, animal_id int",
    )
    outcomes_df = first_only(
        parcels_df.selectExpr("*", "1 AS zoo_id"),
        animals_df.selectExpr("*", "1 AS zoo_id"),
    )

    fill, cap, expected = 0, None, []
    for seq, amount in enumerate(calories):
        cap = caps_by_seq.get(seq, cap)
        fits = fill + amount <= cap
        fill += fits * amount
        expected.append((seq, fits * fill))
    assert sorted(to_tuples(outcomes_df.select("seq", "fill"))) == expected
    assert len(passes) <= 6


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(-25, 14), min_size=1), *[st.none() | st.integers(-60, 15)] * 2
)
def test_load_rule_carry_reports_exact_only_when_correct(
    calories, estimated_load, actual_load
):
    rule = LoadRule(limit=10)
    end_state, is_exact = rule.carry(
        rule.rehearse((0, estimated_load), calories), (7, actual_load)
    )
    assert is_exact or (estimated_load != actual_load and actual_load < -10)
    assert not is_exact or end_state == list(rule.run((7, actual_load), calories))[-1]


def test_load_rule_over_100_slices_of_equal_parcels_converges_in_one_pass(
    spark, slice_rows, monkeypatch
):
    passes = []
    monkeypatch.setattr(
        folds,
        "_chain",
        lambda *args, chain=folds._chain: passes.append(1) or chain(*args),
    )
    slice_rows(1000)
    parcels_df = spark.range(100_000).selectExpr(
        "id AS seq", "1 AS zoo_id", "300 AS calories"
    )
    loads_df = apply_rule(parcels_df, ["zoo_id"], ["seq"], LoadRule())
    assert (
        loads_df.filter(
            "load_no = seq div 33 + 1 AND load_calories = 300 * (seq % 33 + 1)"
        ).count()
        == 100_000
    )
    assert len(passes) == 1


def test_invalid_counter_declaration_fails_job(spark, slice_rows):
    slice_rows(10)
    rule_kwargs = {
        "inputs": ["id"],
        "state": "streak bigint",
        "initial": (0,),
        "counters": ["streak"],
    }
    resetting_rule = Rule(
        lambda state, value: (state[0] + 1 if value % 7 else 0,), **rule_kwargs
    )
    with pytest.raises(PythonException, match="promised the state"):
        apply_rule(
            spark.range(200).selectExpr("id", "0 AS k"), ["k"], ["id"], resetting_rule
        ).collect()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.tuples(st.integers(0, 4), st.integers(-5, 400)) | st.integers(-4, 9),
            st.integers(1, 90),
        )
    )
)
def test_applying_slice_summary_matches_row_by_row_state(event_runs):
    rows = [(9, 5, None, None)]
    for event, repeats in event_runs:
        rows += (
            [(None, None, None, event)] * repeats
            if isinstance(event, int)
            else [(*event, None, None)]
        )
    columns = list(map(list, zip(*rows)))
    expected_state = ({}, {})
    actual_state = ({}, {})
    list(herds.Herd(*expected_state, columns[0]).feed(*columns))
    herds.skim(
        *actual_state,
        herds.summarised(
            pa.table(columns, pa.schema(dict.fromkeys(herds.INPUT_COLUMNS, pa.int64())))
        ),
    )
    assert actual_state == expected_state


def test_first_fit_handles_hot_key_with_1000_animals(spark, slice_rows):
    slice_rows(10_000)
    rng = random.Random(3)
    remaining_capacity = np.full(1000, 150_000)
    expected = []
    calories = [
        rng.choice([100, 200, 300, 400]) * (-1 if rng.random() < 0.001 else 1)
        for _ in range(100_000)
    ]
    for seq, amount in enumerate(calories):
        animal_id = int(np.argmax(remaining_capacity >= amount))
        remaining_capacity[animal_id] -= amount
        expected.append((seq, animal_id, 150_000 - remaining_capacity[animal_id]))
    hot_key_df = spark.createDataFrame(
        pa.table({"seq": range(100_000), "calories": calories, "zoo_id": [0] * 100_000})
    )
    parcels_df = hot_key_df.union(
        spark.range(100_000, 300_000).selectExpr("id", "5", "1 + id % 999")
    )
    animals_df = spark.range(1000).selectExpr(
        "id - 1000 AS seq", "0L AS zoo_id", "id AS animal_id"
    )
    accepted_df = first_fit(
        parcels_df, animals_df.withColumn("max_calories", lit(150_000))
    ).filter("status = 'accepted'")
    assert sorted(to_tuples(accepted_df.select("seq", "animal_id", "fill"))) == expected

    events = pa.table(
        {
            **dict.fromkeys(herds.INPUT_COLUMNS, pa.nulls(100_000, pa.int64())),
            "calories": calories,
        }
    )
    caps = dict.fromkeys(range(1000), 150_000)
    fills = dict.fromkeys(range(1000), 0)
    assert herds.skim(caps, fills, herds.summarised(events)) < len(calories) / 10


def test_history_dependent_rule_is_exact_across_slices_and_arrow_batches(
    spark, slice_rows, configure
):
    def update_state(state, word):
        return ((state[0] * 31 + len(word or "")) % 1_000_003, word)

    slice_rows(12)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = [
        ("busy" if seq % 3 else f"quiet {seq % 4}", seq, "x" * (seq % 7) or None)
        for seq in range(90)
    ]
    states, expected = {}, []
    for key, seq, word in rows:
        states[key] = update_state(states.get(key, (1, "")), word)
        expected.append((key, seq, word, *states[key]))
    rule = Rule(
        update_state,
        inputs=["word"],
        state="digest bigint, last string",
        initial=(1, ""),
    )
    df = spark.createDataFrame(
        [*rows, rows[5], (None, 99, "x")], "key string, seq int, word string"
    )
    assert_same_rows(to_tuples(apply_rule(df, ["key"], ["seq"], rule)), expected)


def test_retracting_rule_tolerates_errors_only_on_speculative_states(spark, slice_rows):
    def add(state, value):
        return ([*state[0], value],)

    def subtract(state, value):
        remaining = list(state[0])
        remaining.remove(value)
        return (remaining,)

    slice_rows(5)
    changelog_df = spark.range(16).selectExpr(
        "id AS seq", "id % 3 AS key", "false AS deleted", "0 AS grp", "id AS v"
    )
    deltas_df = to_signed_deltas(changelog_df, ["key"], ["grp", "v"])
    rule = retracting_rule(
        add, subtract, inputs=["v"], state="held array<bigint>", initial=([],)
    )
    assert apply_rule(deltas_df, ["grp"], DELTA_ORDER, rule).filter(
        "seq = 15 AND sign = 1"
    ).first().held == [13, 14, 15]
    with pytest.raises(PythonException, match="not in list"):
        apply_rule(deltas_df.filter("seq > 0"), ["grp"], DELTA_ORDER, rule).collect()


def test_streaming_rule_recovers_state_after_crash(spark, places, crash_before):
    def run(*rows):
        stream_df = FOOD_PARCELS.stream(
            spark, write_stream_input(places.parcels, "food_parcels", rows)
        )
        return stream_rule(
            stream_df, ["zoo_id"], LoadRule(limit=10), places.output, places.state
        )

    with crash_before("changes"), pytest.raises(StreamingQueryException, match="Crash"):
        run(parcel(1, 11), parcel(2, 6))
    output_df = run(parcel(3, 4), parcel(4, 1), parcel(5, 1, zoo=20)).read()
    loads = sorted(to_tuples(output_df.select("seq", "load_no", "load_calories")))
    assert loads == [(1, 1, 11), (2, 2, 6), (3, 2, 10), (4, 3, 1), (5, 1, 1)]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, slice_rows):
    slice_rows(20)
    edges = [
        *pairwise(range(600)),
        *((5000, leaf) for leaf in range(4800, 5200)),
        (-7, -7),
        (9000, 8000),
        (8000, 9000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(to_tuples(components_df), find_connected_components(edges))


def test_partition_loads_are_balanced_except_for_hot_key_partition(spark):
    loads_df = spark.range(20_000).selectExpr(
        "id", "IF(id = 0, 100000, 1 + 5000 div (id + 1)) AS load"
    )
    assignments = to_tuples(assign_balanced_partitions(loads_df, "id", "load", 8))
    assert sorted(row[0] for row in assignments) == list(range(20_000))
    partition_loads = Counter()
    for _, load, partition in assignments:
        partition_loads[partition] += load
    *other_loads, max_load = sorted(
        partition_loads[partition_id] for partition_id in range(8)
    )
    assert max_load == 100_000 and other_loads[-1] <= 1.05 * other_loads[0]
