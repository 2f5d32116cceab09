"""Reports on consumed and discarded calories, and on how calorie caps affect them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, min_by

from paddock.operators.allocation import (
    ACCEPTED,
    NO_MEMBER,
    OVER_CAPACITY,
    ANIMAL_KEY_COLUMNS,
    compute_final_state,
    first_only,
    offer_to_first_animal,
)
from paddock.operators.capped_fill import fill_to_cap
from paddock.operators.first_fit import first_fit
from paddock.operators.scans import UNBOUNDED_FRAME, scan_with_slicing, total
from paddock.operators.slicing import Slicing
from paddock.plans import inputs


def daily_waste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the calories accepted, over capacity or unmatched to an animal, per zoo and arrival day."""
    parcels = inputs.load_parcels(spark, data_dir, "date(arrived_at) AS arrival_day")
    outcomes = first_only(parcels, inputs.load_feeder_animals(spark, data_dir))
    calorie_aggs = (
        expr(f"sum(IF(status = '{status}', calories, 0)) AS {status}_calories")
        for status in (ACCEPTED, OVER_CAPACITY, NO_MEMBER)
    )
    daily_totals = outcomes.groupBy("zoo_id", "arrival_day").agg(
        expr("count(*) AS n_parcels"),
        expr(f"count_if(status = '{ACCEPTED}') AS n_accepted"),
        *calorie_aggs,
    )
    return daily_totals.selectExpr(
        "*", "(n_parcels - n_accepted) / n_parcels AS discard_share"
    )


def feeding_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calories consumed and animals fed per zoo under the ``first_only`` and ``first_fit`` policies."""
    parcels = inputs.load_parcels(spark, data_dir)
    animals = inputs.load_feeder_animals(spark, data_dir)
    policies = {"first_only": first_only, "first_fit": first_fit}
    first_only_df, first_fit_df = (
        allocate(parcels, animals).withColumn("policy", lit(name))
        for name, allocate in policies.items()
    )
    animal_totals = (
        first_only_df.unionByName(first_fit_df)
        .groupBy(*ANIMAL_KEY_COLUMNS, "policy", expr(f"status = '{ACCEPTED}' AS eaten"))
        .agg(expr("sum(calories) AS calories"))
    )
    return animal_totals.groupBy("zoo_id").agg(
        expr("sum(IF(policy = 'first_only', calories, 0)) AS offered_calories"),
        *(
            expr(
                f"sum(IF(eaten AND policy = '{name}', calories, 0)) AS {name}_calories"
            )
            for name in policies
        ),
        *(
            expr(f"count_if(eaten AND policy = '{name}') AS {name}_animals")
            for name in policies
        ),
    )


def hungriest_animals(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` animals per zoo that are furthest below their cap after first-fit allocation."""
    animals = inputs.load_feeder_animals(spark, data_dir)
    final_state = compute_final_state(
        animals, first_fit(inputs.load_parcels(spark, data_dir), animals)
    ).fillna({"fill": 0})
    below_cap_df = final_state.withColumn(
        "shortfall", expr("max_calories - fill")
    ).filter("shortfall > 0")
    # Spark also applies the rank limit map-side, so a large zoo is not shuffled in full to one task.
    rank_expr = "row_number() OVER (PARTITION BY zoo_id ORDER BY shortfall DESC, animal_id) AS hunger_rank"
    ranked_df = below_cap_df.selectExpr(
        "zoo_id", rank_expr, "animal_id", "max_calories", "fill", "shortfall"
    )
    return ranked_df.filter(f"hunger_rank <= {top_n}")


def cap_for_waste_target(
    spark: SparkSession, data_dir: str, waste_percent: int = 10
) -> DataFrame:
    """Find the smallest constant cap per zoo at which one animal wastes at most ``waste_percent`` of the calories.

    One allocation pass is enough, using the required calorie intake as the cap. If the total reaches that cap,
    it is the minimum. Otherwise, raising the cap has no effect until it admits the rejected parcel with the
    smallest excess, which then brings the total exactly to the cap.
    """
    parcels = inputs.load_parcels(spark, data_dir).filter("calories > 0")
    slicing = Slicing.plan(parcels, ["zoo_id"])
    with_total_df = scan_with_slicing(
        parcels, slicing, offered_calories=total("calories", UNBOUNDED_FRAME)
    )
    target_calories = expr(
        f"offered_calories - CAST(offered_calories AS decimal(19)) * {waste_percent} div 100"
    )
    offers = fill_to_cap(
        with_total_df.withColumn("max_calories", target_calories), slicing
    )
    candidate_cap_expr = """CASE WHEN NOT accepted THEN struct(fill + calories AS cap, n_accepted + 1 AS n_eaten)
        WHEN fill = max_calories THEN struct(fill AS cap, n_accepted AS n_eaten) END"""
    min_caps = offers.groupBy("zoo_id", "offered_calories").agg(
        expr(f"min({candidate_cap_expr}) AS best"), expr("count(*) AS n")
    )
    return min_caps.selectExpr(
        "zoo_id",
        "offered_calories",
        "best.cap AS min_cap",
        "n - best.n_eaten AS n_discarded",
    )


def fill_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each animal's first parcel at which a feeder with 32-bit totals would diverge from this one.

    In such a feeder a very large parcel overflows the sum to ``wrapped_fill``, and is accepted if that is within
    the cap. From that ``seq`` on, its outcomes and saved total for the animal cannot be trusted in a migration.
    """
    offers = offer_to_first_animal(
        inputs.load_parcels(spark, data_dir),
        inputs.load_feeder_animals(spark, data_dir),
    )
    with_sum_df = offers.selectExpr(
        "*", "IF(accepted, fill, fill + calories) AS true_sum"
    )
    wrapped_df = with_sum_df.selectExpr(
        "*", "shiftright(shiftleft(true_sum, 32), 32) AS wrapped_fill"
    )
    divergent_df = wrapped_df.filter(
        "wrapped_fill != true_sum AND (accepted OR wrapped_fill <= max_calories)"
    )
    detail_columns = ("seq", "calories", "max_calories", "true_sum", "wrapped_fill")
    return divergent_df.groupBy(*ANIMAL_KEY_COLUMNS).agg(
        *(min_by(name, "seq").alias(name) for name in detail_columns)
    )
