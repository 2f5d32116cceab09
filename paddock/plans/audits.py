"""Data quality checks to run on the logs before using, replaying or migrating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paddock.functions.formats import epoch_micros
from paddock.operators.allocation import NO_ANIMAL_ID, ANIMAL_KEY_COLUMNS
from paddock.operators.scans import (
    BEFORE_CURRENT_ROW,
    max_scan,
    latest,
    lowest,
    add_running_aggregates,
)
from paddock.plans.inputs import OUTCOME_FIELDS
from paddock.sources.scratch import materialize
from paddock.sources.tables import FOOD_PARCELS, OPENING_FILLS, PAST_OUTCOMES

_HOUR_MICROS = 3_600_000_000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and take a few kilobytes.
_SKETCH_BITS = 14


def outcome_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outcomes that were ``republished``, or whose running total shows a ``jump`` or a ``reset`` to zero."""
    ledger = PAST_OUTCOMES.load(spark, data_dir).select("seq", *OUTCOME_FIELDS)
    flagged = add_running_aggregates(
        ledger, OUTCOME_FIELDS, ["seq"], first_seq=lowest("seq")
    )
    is_republished = "seq > first_seq AS again"
    flagged = materialize(
        flagged.selectExpr(
            "seq",
            *ANIMAL_KEY_COLUMNS,
            "calories",
            "bigint(fill) AS fill",
            is_republished,
        )
    )

    is_meal = f"NOT again AND animal_id != {NO_ANIMAL_ID}"
    meals = add_running_aggregates(
        flagged.filter(is_meal),
        ANIMAL_KEY_COLUMNS,
        ["seq"],
        previous=latest("fill", BEFORE_CURRENT_ROW),
    ).selectExpr(
        "seq",
        *ANIMAL_KEY_COLUMNS,
        "fill",
        "coalesce(previous, 0) + calories AS expected_fill",
        "IF(fill = calories, 'reset', 'jump') AS finding",
    )
    non_meals = flagged.filter(f"NOT ({is_meal})").selectExpr(
        "seq",
        *ANIMAL_KEY_COLUMNS,
        "fill",
        "IF(again, NULL, 0) AS expected_fill",
        "IF(again, 'republished', 'jump') AS finding",
    )
    return meals.unionByName(non_meals).filter("NOT fill <=> expected_fill")


def opening_fill_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (zoo, animal) pairs whose saved total differs from their latest published total."""
    saved = OPENING_FILLS.load(spark, data_dir).selectExpr(
        *ANIMAL_KEY_COLUMNS, "fill", "seq AS saved_seq"
    )
    meals = PAST_OUTCOMES.load(spark, data_dir).filter(f"animal_id != {NO_ANIMAL_ID}")
    all_fills = saved.unionByName(
        meals.selectExpr(*ANIMAL_KEY_COLUMNS, "fill", "seq AS published_seq"),
        allowMissingColumns=True,
    )
    latest_fills = all_fills.groupBy(*ANIMAL_KEY_COLUMNS).agg(
        expr("bigint(max_by(fill, saved_seq)) AS saved_fill"),
        expr("bigint(max_by(fill, published_seq)) AS published_fill"),
    )
    return latest_fills.filter("NOT saved_fill <=> published_fill").selectExpr(
        "*",
        """CASE WHEN saved_fill IS NULL THEN 'not_saved'
                WHEN published_fill IS NULL THEN 'not_published'
                WHEN saved_fill < published_fill THEN 'behind'
                ELSE 'ahead' END AS verdict""",
    )


def parcel_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per zoo, how many parcels arrived out of order and how late they were in event time."""
    parcels = FOOD_PARCELS.load(spark, data_dir).filter(
        "zoo_id IS NOT NULL AND record_ts IS NOT NULL"
    )
    with_max_ts = add_running_aggregates(
        parcels.select("seq", "zoo_id", "record_ts"),
        ["zoo_id"],
        ["seq"],
        front=max_scan("record_ts"),
    )
    return (
        with_max_ts.withColumn(
            "behind", expr(epoch_micros("front")) - expr(epoch_micros("record_ts"))
        )
        .groupBy("zoo_id")
        .agg(
            expr("count(*) AS n_parcels"),
            expr("count_if(behind > 0) AS n_overtaken"),
            expr(f"count_if(behind > {_HOUR_MICROS}) AS n_over_hour"),
            expr("max(behind) AS max_behind_us"),
        )
    )


def distinct_parcels_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of parcel IDs and zoos, by arrival date."""
    id_columns = {"parcels": "food_id", "zoos": "zoo_id"}
    sketches = (
        expr(f"hll_sketch_agg({column}, {_SKETCH_BITS}) AS {name}")
        for name, column in id_columns.items()
    )
    by_day = FOOD_PARCELS.load(spark, data_dir).groupBy(
        expr("date(arrived_at) AS arrival_day")
    )
    # The unpartitioned window processes only one row of sketches per date, regardless of the parcel count.
    return by_day.agg(expr("count(*) AS n_rows"), *sketches).selectExpr(
        "arrival_day",
        "n_rows",
        *(f"hll_sketch_estimate({name}) AS est_{name}" for name in id_columns),
        *(
            f"hll_sketch_estimate(hll_union_agg({name}) OVER (ORDER BY arrival_day)) AS est_{name}_to_date"
            for name in id_columns
        ),
    )
