"""Per-zoo roster metrics computed incrementally from deltas, without materializing the rosters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from paddock.functions.sizes import list_message_size, record_size
from paddock.operators.changelog import to_signed_deltas
from paddock.operators.scans import add_running_aggregates, scan_with_slicing, total
from paddock.operators.sets import DELTA_ORDER, add_running_min
from paddock.operators.slicing import Slicing
from paddock.plans import inputs
from paddock.sources.scratch import materialize


def zoo_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's headcount and its total and maximum calorie cap after every removal and addition."""
    deltas = materialize(
        inputs.to_roster_deltas(
            inputs.load_changelog(spark, data_dir), paired=True
        ).drop("animal_id")
    )
    slicing = Slicing.plan(deltas, ["zoo_id"], DELTA_ORDER)
    totals = scan_with_slicing(
        deltas,
        slicing,
        n_animals=total("sign"),
        total_max_calories=total("sign * bigint(max_calories)"),
    )
    # Bitwise NOT reverses the order, so the running min finds the largest cap. Unlike negation, it cannot overflow.
    with_min = add_running_min(
        totals.withColumn("inverse", expr("~max_calories")), slicing, ["inverse"]
    )
    return with_min.selectExpr(
        "seq",
        "sign",
        "zoo_id",
        "n_animals",
        "total_max_calories",
        "~least_inverse AS largest_max_calories",
    )


def roster_traffic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's total, peak and last message size if every roster update were published as a framed record."""
    deltas = inputs.to_roster_deltas(inputs.load_changelog(spark, data_dir))
    sizes = deltas.select(
        "zoo_id", *DELTA_ORDER, record_size(deltas, *inputs.ANIMAL_FIELDS).alias("size")
    )
    roster_sizes = add_running_aggregates(
        materialize(sizes),
        ["zoo_id"],
        DELTA_ORDER,
        n=total("sign"),
        held=total("sign * size"),
    )
    return (
        roster_sizes.withColumn("n_bytes", list_message_size("zoo_id", "n", "held"))
        .groupBy("zoo_id")
        .agg(
            expr("count(*) AS n_messages"),
            expr("sum(n_bytes) AS total_bytes"),
            expr("max(n_bytes) AS peak_bytes"),
            list_message_size("zoo_id", "sum(sign)", "sum(sign * size)").alias(
                "last_bytes"
            ),
        )
    )


def zoo_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrivals, departures and headcount per zoo, from its first movement to the latest in any zoo."""
    log = inputs.load_changelog(spark, data_dir, "date(arrived_at) AS day").drop(
        "max_calories"
    )
    movements = to_signed_deltas(log, inputs.ANIMAL_KEY, ["zoo_id"]).groupBy(
        "zoo_id", "day"
    )
    daily_counts = materialize(
        movements.agg(
            expr("count_if(sign > 0) AS n_arrivals"),
            expr("count_if(sign < 0) AS n_departures"),
        )
    )
    # Each zoo has at most one row per date here, so its partition is small enough for a regular window.
    window_clause = "OVER (PARTITION BY zoo_id ORDER BY day)"
    last_day = daily_counts.select(F.max("day")).scalar()
    date_ranges = daily_counts.withColumns(
        {
            "n_animals": expr(f"sum(n_arrivals - n_departures) {window_clause}"),
            "until": coalesce(
                expr(f"date_sub(lead(day) {window_clause}, 1)"), last_day
            ),
        }
    )
    return date_ranges.withColumn(
        "quiet", expr("explode(sequence(0, datediff(until, day)))")
    ).selectExpr(
        "zoo_id",
        "date_add(day, quiet) AS report_day",
        "IF(quiet = 0, n_arrivals, 0) AS n_arrivals",
        "IF(quiet = 0, n_departures, 0) AS n_departures",
        "n_animals",
    )
