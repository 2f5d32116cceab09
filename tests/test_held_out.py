"""Tests that holdout data does not leak into the ML jobs' predictions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, when

from paddock.plans.discard_risk import SCORING_START_DATE, discard_risk_model
from paddock.plans.supply_forecast import FORECAST_START_DATE, zoo_supply_forecast
from paddock.sources.tables import FOOD_PARCELS, PAST_OUTCOMES
from tests.support import assert_same_rows, to_tuples


def test_changing_holdout_outcomes_does_not_affect_risk_scores(
    spark, sample_dir, tmp_path
):
    is_holdout = to_date("record_ts") >= SCORING_START_DATE
    perturbed_columns = {
        "animal_id": when(is_holdout, expr("IF(animal_id = -1, 7, -1)")).otherwise(
            col("animal_id")
        ),
        "fill": when(is_holdout, 1).otherwise(col("fill")),
    }
    PAST_OUTCOMES.load(spark, sample_dir).withColumns(perturbed_columns).write.parquet(
        PAST_OUTCOMES.path(tmp_path)
    )
    results = (
        discard_risk_model(spark, str(data_dir)) for data_dir in (sample_dir, tmp_path)
    )
    assert_same_rows(
        *(to_tuples(df.select("seq", F.round("risk", 7))) for df in results)
    )


def test_dropping_holdout_week_does_not_affect_forecast(spark, sample_dir, tmp_path):
    training_df = FOOD_PARCELS.load(spark, sample_dir).filter(
        to_date("arrived_at") < FORECAST_START_DATE
    )
    training_df.write.parquet(FOOD_PARCELS.path(tmp_path))
    results = (
        zoo_supply_forecast(spark, str(data_dir)) for data_dir in (sample_dir, tmp_path)
    )
    assert_same_rows(
        *(
            to_tuples(df.select(*df.columns[:2], F.round("forecast_parcels", 7)))
            for df in results
        )
    )
