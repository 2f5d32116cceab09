"""Forecast each zoo's daily parcel count for the coming week.

Daily counts are modeled as Poisson, with a rate equal to the zoo's daily mean times a weekday factor shared by
all zoos. The forecast is the median of that distribution, which minimizes the expected absolute error.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paddock.operators.changelog import deduplicate_log
from paddock.sources.scratch import materialize
from paddock.sources.tables import FOOD_PARCELS

FORECAST_START_DATE = date(2025, 3, 24)
FORECAST_DAY_OFFSETS = range(7)


def zoo_supply_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Return actual, baseline and forecast parcel counts for seven days from ``start_date``, per zoo seen before it."""
    parcels = FOOD_PARCELS.load(spark, data_dir).filter(
        f"zoo_id IS NOT NULL AND arrived_at < TIMESTAMP_NTZ '{start_date + timedelta(len(FORECAST_DAY_OFFSETS))}'"
    )
    by_zoo_day = deduplicate_log(parcels).groupBy(
        "zoo_id", expr(f"datediff(date(arrived_at), DATE '{start_date}') AS ahead")
    )
    daily_counts = materialize(by_zoo_day.agg(expr("count(*) AS n")))
    n_dates, factors = _compute_weekday_factors(daily_counts.filter("ahead < 0"))

    day_exprs = (
        f"struct({day} AS ahead, sum(IF(ahead = {day}, n, 0)) AS n, {factors[day]}D AS factor)"
        for day in FORECAST_DAY_OFFSETS
    )
    zoo_stats = daily_counts.groupBy("zoo_id").agg(
        expr(f"try_divide(sum(IF(ahead < 0, n, 0)), {n_dates}) AS mean"),
        expr(f"array({', '.join(day_exprs)}) AS week"),
    )
    return (
        zoo_stats.filter("mean > 0")
        .selectExpr("zoo_id", "mean", "inline(week)")
        .selectExpr(
            "zoo_id",
            f"date_add(DATE '{start_date}', ahead) AS forecast_day",
            "n AS actual_parcels",
            "mean AS baseline_parcels",
            "double(greatest(floor(mean * factor + 1 / 3 - 0.02 / (mean * factor)), 0)) AS forecast_parcels",
        )
    )


def _compute_weekday_factors(training_df: DataFrame) -> tuple[int, list[float]]:
    """Return the number of training dates and, per forecast day, the ratio of its weekday mean to the overall mean."""
    by_weekday = training_df.groupBy(
        expr(f"pmod(ahead, {len(FORECAST_DAY_OFFSETS)}) AS weekday")
    )
    weekday_stats = by_weekday.agg(
        expr("sum(n) AS n"), expr("count(DISTINCT ahead) AS n_dates")
    ).collect()
    n_parcels = sum(row.n for row in weekday_stats)
    n_dates = sum(row.n_dates for row in weekday_stats)
    factors = {
        row.weekday: (row.n / row.n_dates) / (n_parcels / n_dates)
        for row in weekday_stats
    }
    return n_dates, [factors.get(day, 1.0) for day in FORECAST_DAY_OFFSETS]
