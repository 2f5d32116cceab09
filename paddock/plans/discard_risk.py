"""Train a model on published outcomes to predict the probability that a parcel is discarded.

The model is logistic, with two additive effects on the log-odds. The size effect is the smoothed discard rate
of the parcel's calorie band. The zoo effect is one ridge-penalised Newton step from that baseline, so it stays
near zero for zoos with few observations. Both are sums over outcomes, so fitting takes a single pass.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from paddock.operators.allocation import NO_ANIMAL_ID
from paddock.operators.changelog import deduplicate_log
from paddock.operators.slicing import Slicing
from paddock.sources.outputs import TableSet, VersionedOutput
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import PAST_OUTCOMES

SCORING_START_DATE = date(2025, 2, 24)

# Discard rates drift as zoos fill up and caps are raised, so older outcomes are down-weighted.
HALF_LIFE_DAYS = 7
# Outcomes for the same zoo and day are correlated, so their total weight is capped at this many parcels.
PARCELS_PER_DAY = 3
# The pseudo-count added to each band at the overall discard rate, and the ridge penalty on the zoo effect.
BAND_SMOOTHING = 2
ZOO_PENALTY = 0.5

# Log-scale calorie bands, two per doubling. _N_BANDS covers the 32-bit integer range.
_BAND = "int(2 * log2(greatest(calories, 1))) AS band"
_N_BANDS = 63


def run_risk_training(
    spark: SparkSession, outcomes_path: str, output_path: str, *, before: date
) -> TableSet:
    """Fit the model to the outcomes recorded before a date, and publish it as the tables ``bands`` and ``zoos``."""
    outcomes = PAST_OUTCOMES.read(spark, outcomes_path).filter(
        f"record_ts < TIMESTAMP_NTZ '{before}'"
    )
    daily_counts = (
        deduplicate_log(outcomes)
        .groupBy(
            "zoo_id",
            expr(f"datediff(DATE '{before}', date(record_ts)) - 1 AS age"),
            expr(_BAND),
        )
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if(animal_id = {NO_ANIMAL_ID}) AS n_discarded"),
        )
    )
    weight_divisor = f"1 + sum(n) OVER (PARTITION BY zoo_id, age) / {PARCELS_PER_DAY}"
    weighted = daily_counts.withColumn(
        "weight", expr(f"pow(0.5, age / {HALF_LIFE_DAYS}) / ({weight_divisor})")
    )
    weighted_counts = materialize(
        weighted.selectExpr(
            "zoo_id", "band", "weight * n AS seen", "weight * n_discarded AS lost"
        )
    )

    model_output = VersionedOutput(spark, output_path)
    with model_output.publish() as staging:
        staging.write("bands", _estimate_band_rates(weighted_counts))
        newton_step = f"sum(lost - seen * rate) / (sum(seen * rate * (1 - rate)) + {ZOO_PENALTY}) AS effect"
        with_band_rate = weighted_counts.join(broadcast(staging.read("bands")), "band")
        staging.write("zoos", with_band_rate.groupBy("zoo_id").agg(expr(newton_step)))
    return model_output.current()


def _estimate_band_rates(weighted_counts: DataFrame) -> DataFrame:
    """Estimate a smoothed discard rate, strictly between 0 and 1, for every band including unobserved ones."""
    all_bands = weighted_counts.sparkSession.range(0, _N_BANDS, numPartitions=1)
    zero_counts = all_bands.selectExpr("int(id) AS band", "0D AS seen", "0D AS lost")
    by_band = (
        weighted_counts.select("band", "seen", "lost")
        .unionByName(zero_counts)
        .groupBy("band")
    )
    overall_rate = "(sum(lost) OVER () + 1) / (sum(seen) OVER () + 2)"
    smoothed_rate = f"(lost + {BAND_SMOOTHING} * {overall_rate}) / (seen + {BAND_SMOOTHING}) AS rate"
    return by_band.agg(expr("sum(seen) AS seen"), expr("sum(lost) AS lost")).selectExpr(
        "band", smoothed_rate
    )


def score_risk(parcels: DataFrame, model: TableSet) -> DataFrame:
    """Deduplicate the parcels and add a ``risk`` column. Requires ``seq``, ``zoo_id`` and ``calories``."""
    slicing = Slicing.plan(parcels, ["zoo_id"])
    with_zoo_effect = slicing.lookup(slicing.arrange(parcels), model.read("zoos"))
    with_band_rate = with_zoo_effect.selectExpr("*", _BAND).join(
        broadcast(model.read("bands")), "band"
    )
    return with_band_rate.selectExpr(
        *parcels.columns,
        "1 / (1 + (1 - rate) / rate * exp(-coalesce(effect, 0))) AS risk",
    )


def discard_risk_model(
    spark: SparkSession, data_dir: str, start_date: date = SCORING_START_DATE
) -> DataFrame:
    """Train on the outcomes before ``start_date`` and score the discard risk of those on or after it."""
    model = run_risk_training(
        spark, PAST_OUTCOMES.path(data_dir), scratch_path(spark), before=start_date
    )
    holdout = PAST_OUTCOMES.load(spark, data_dir).filter(
        f"record_ts >= TIMESTAMP_NTZ '{start_date}'"
    )
    parcels = holdout.selectExpr(
        "seq", "zoo_id", "calories", f"animal_id = {NO_ANIMAL_ID} AS discarded"
    )
    return score_risk(parcels, model).drop("calories")
