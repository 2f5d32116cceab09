"""Check that a small micro-batch reads only a fraction of a large state, based on Spark's input record metrics."""

import pytest

from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS
from paddock.streaming.corrections import run_correcting_feeder
from paddock.streaming.feeding import run_feeder_stream
from paddock.streaming.rosters import run_zoo_totals
from tests.support import write_stream_input, parcel, upsert

N_ROWS = 200_000


def get_rows_read_by_stage(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        context.statusStore()
        .stageList(None, False, False, quantiles, None)
        .take(200)
        .iterator()
    )
    rows_by_stage = {}
    while recent_stages.hasNext():
        stage = recent_stages.next()
        rows_by_stage[stage.stageId()] = stage.inputRecords()
    return rows_by_stage


def follow_rosters(spark, parcels, *places):
    return run_zoo_totals(spark, *places)


@pytest.mark.parametrize(
    "job", [run_feeder_stream, run_correcting_feeder, follow_rosters]
)
def test_single_zoo_batch_reads_small_fraction_of_state(spark, places, job):
    timestamp_exprs = ["TIMESTAMP_NTZ '2025-03-03'"] * 2
    ids_df = spark.range(N_ROWS, numPartitions=4)
    animals_df = ids_df.selectExpr(
        "id", "id", "false", "id div 4", "900", *timestamp_exprs
    )
    animals_df.toDF(*ANIMAL_LOG.names).write.parquet(places.animals)
    ids_df.selectExpr("id", "id", "id div 4", "5", *timestamp_exprs).toDF(
        *FOOD_PARCELS.names
    ).write.parquet(places.parcels)
    job(spark, *places.feeder)

    write_stream_input(places.animals, "animal_log", [upsert(N_ROWS, 77, 5)])
    write_stream_input(places.parcels, "food_parcels", [parcel(N_ROWS + 1, 1)])
    baseline_stage_id = max(get_rows_read_by_stage(spark))
    job(spark, *places.feeder)
    rows_read = sum(
        n_rows
        for stage_id, n_rows in get_rows_read_by_stage(spark).items()
        if stage_id > baseline_stage_id
    )
    assert 0 < rows_read < N_ROWS / 10
