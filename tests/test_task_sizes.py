"""Check that larger inputs increase task count rather than task size, based on Spark's shuffle read metrics."""

from collections import Counter

import pytest

from paddock import catalog
from paddock.operators.slicing import Slicing
from paddock.session import TASK_ROWS_SETTING
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS, OPENING_FILLS
from tests.support import BASE_TIMESTAMP, parcel, upsert, write_table

TASK_ROWS = 1000
N_ZOOS = 100
FEEDING_QUERIES = [
    "fill_status_updates",
    "feed_out_of_order_stream",
    "feed_byte_order",
    "feed_record_time_replay",
    "feed_current_residents",
    "daily_waste_report",
    "fill_overflow_audit",
    "fill_state_snapshot",
    "feed_from_opening_fills",
    "feed_once_per_food_id",
    "feed_parcels",
]
HOT_ZOO_ID = 1
HOT_ZOO_FEEDING_QUERIES = [
    "feed_byte_order",
    "feed_record_time_replay",
    "fill_overflow_audit",
    "feed_from_opening_fills",
    "feed_once_per_food_id",
    "feed_parcels",
    "daily_waste_report",
    "fill_state_snapshot",
    "feed_current_residents",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("tasks"))
    tables = {
        FOOD_PARCELS: [
            parcel(seq, 1, zoo=seq % N_ZOOS, food=seq) for seq in range(12 * TASK_ROWS)
        ],
        ANIMAL_LOG: [upsert(zoo, zoo, 90, zoo=zoo) for zoo in range(N_ZOOS)],
        OPENING_FILLS: [(zoo, zoo, zoo, 5, BASE_TIMESTAMP, 0) for zoo in range(N_ZOOS)],
    }
    for table, rows in tables.items():
        write_table(table.path(input_dir), table.name, rows)
    return input_dir


@pytest.fixture(scope="module")
def busy_zoo_dir(tmp_path_factory):
    """Write skewed tables: one zoo gets every other parcel, and its animal hits its calorie cap before the last one."""
    input_dir = str(tmp_path_factory.mktemp("busy"))
    tables = {
        FOOD_PARCELS: [
            parcel(
                seq,
                seq % 5 if seq % 997 else 2**31 - 1,
                zoo=HOT_ZOO_ID if seq % 2 else seq % N_ZOOS,
                food=seq,
            )
            for seq in range(12 * TASK_ROWS)
        ],
        ANIMAL_LOG: [upsert(zoo, zoo, 9000, zoo=zoo) for zoo in range(N_ZOOS)],
        OPENING_FILLS: [(zoo, zoo, zoo, 5, BASE_TIMESTAMP, 0) for zoo in range(N_ZOOS)],
    }
    for table, rows in tables.items():
        write_table(table.path(input_dir), table.name, rows)
    return input_dir


def get_max_task_shuffle_rows(spark, stage_id):
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    summary = (
        spark.sparkContext._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
    )
    return (
        summary.get().shuffleReadMetrics().readRecords().apply(0)
        if summary.isDefined()
        else 0
    )


def get_rows_per_task_by_stage(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        context.statusStore()
        .stageList(None, False, False, quantiles, None)
        .take(400)
        .iterator()
    )
    rows_per_task = {}
    while recent_stages.hasNext():
        stage = recent_stages.next()
        rows_per_task[stage.stageId()] = stage.shuffleReadRecords() / max(
            stage.numTasks(), 1
        )
    return rows_per_task


@pytest.mark.parametrize("name", FEEDING_QUERIES)
def test_feeding_task_count_scales_with_row_count(spark, data_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    baseline_stage_id = max(get_rows_per_task_by_stage(spark), default=-1)
    catalog.discover_queries()[name](session, data_dir).toArrow()
    max_avg_task_rows = max(
        n_rows
        for stage_id, n_rows in get_rows_per_task_by_stage(spark).items()
        if stage_id > baseline_stage_id
    )
    assert 0 < max_avg_task_rows < 2 * TASK_ROWS


@pytest.mark.parametrize("name", HOT_ZOO_FEEDING_QUERIES)
def test_skewed_zoo_is_split_across_tasks_without_changing_results(
    spark, busy_zoo_dir, name
):
    session = spark.newSession()
    query = catalog.discover_queries()[name]
    session.conf.set("spark.sql.shuffle.partitions", "1")
    unsplit_result = Counter(query(session, busy_zoo_dir).collect())
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    baseline_stage_id = max(get_rows_per_task_by_stage(spark))
    split_result = Counter(query(session, busy_zoo_dir).collect())
    max_task_rows = max(
        get_max_task_shuffle_rows(spark, stage_id)
        for stage_id in get_rows_per_task_by_stage(spark)
        if stage_id > baseline_stage_id
    )
    assert unsplit_result and split_result == unsplit_result
    assert 0 < max_task_rows < 3 * TASK_ROWS


def test_non_skewed_keys_get_enough_partitions_when_skewed_key_is_split(
    spark, configure
):
    configure(TASK_ROWS_SETTING, 10_000)
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 5000) AS k", "id AS seq"
    )
    slicing = Slicing.plan(skewed_df, ["k"])
    partition_counts_df = (
        slicing.arrange(skewed_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [n_rows for _, n_rows in partition_counts_df.collect()]
    assert (
        slicing.splits
        and sum(partition_sizes) == 300_000
        and max(partition_sizes) < 30_000
    )
