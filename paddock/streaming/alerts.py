"""Alert when a zoo starts discarding parcels, suppressing repeats until its animal's calorie cap changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from paddock.operators.allocation import (
    ANIMAL_KEY_COLUMNS,
    offer_to_first_animal,
    offers_to_outcomes,
)
from paddock.operators.changelog import changes
from paddock.plans import inputs
from paddock.plans.incremental import FeederState
from paddock.session import run_concurrently
from paddock.sources.outputs import BATCH, BatchLog, KeyedTable
from paddock.sources.scratch import materialize
from paddock.streaming.feeding import FEEDER_TABLES, read_feeder_streams
from paddock.streaming.replay import replay
from paddock.streaming.runner import run_in_order

ALERTS_SCHEMA = "seq bigint, zoo_id bigint, calories int, animal_id bigint, fill bigint, max_calories int"


def run_full_alerts(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> BatchLog:
    """Append each animal's first refused parcel per cap period to ``alerts``. Logs must arrive in ``seq`` order."""
    feeder_state = FeederState(spark, state)
    alert_state = KeyedTable(
        spark,
        f"{state}/alerted",
        "zoo_id bigint, animal_id bigint, cap_seq bigint",
        ANIMAL_KEY_COLUMNS,
    )
    alert_log = BatchLog(spark, f"{output}/alerts", ALERTS_SCHEMA)

    def process_batch(batch_id: int, parcels: DataFrame, animals: DataFrame) -> None:
        valid_parcels = inputs.PARCEL_VALIDATOR.passed(parcels).select(
            "seq", "zoo_id", "calories"
        )
        animal_updates = inputs.get_feeder_animals(animals)
        prior_state = feeder_state.recall(batch_id, valid_parcels, animal_updates)
        # Drop no-op updates so that an offer's cap_seq identifies an entire period with the same cap.
        cap_changes = _get_cap_changes(animal_updates, prior_state)
        offers = materialize(
            offer_to_first_animal(valid_parcels, cap_changes, prior_state)
        )

        refusals = offers.filter("NOT accepted AND animal_id IS NOT NULL")
        agg_exprs = (
            min_by(name, "seq").alias(name)
            for name in ("seq", "calories", "fill", "max_calories")
        )
        first_refusals = refusals.groupBy(*ANIMAL_KEY_COLUMNS, "cap_seq").agg(
            *agg_exprs
        )
        new_alerts = first_refusals.join(
            alert_state.read(batch_id, matching=refusals.select("zoo_id")),
            [*ANIMAL_KEY_COLUMNS, "cap_seq"],
            "left_anti",
        )
        run_concurrently(
            spark,
            lambda: alert_log.append(new_alerts, batch_id),
            lambda: alert_state.upsert(
                refusals.groupBy(*ANIMAL_KEY_COLUMNS).agg(
                    F.max("cap_seq").alias("cap_seq")
                ),
                batch_id,
            ),
            lambda: feeder_state.save(
                batch_id, prior_state, cap_changes, offers_to_outcomes(offers)
            ),
        )

    run_in_order(
        read_feeder_streams(spark, parcels, animals),
        process_batch,
        output,
        state,
        every,
    )
    return alert_log


def _get_cap_changes(
    animal_updates: DataFrame, prior_state: DataFrame | None
) -> DataFrame:
    """Return the updates that initialize or change the calorie cap of a (zoo, animal) pair."""
    changelog = animal_updates.selectExpr(
        "seq", *ANIMAL_KEY_COLUMNS, "max_calories", "true AS is_new"
    )
    if prior_state is not None:
        changelog = changelog.unionByName(
            prior_state.selectExpr(
                "cap_seq AS seq", *ANIMAL_KEY_COLUMNS, "max_calories", "false AS is_new"
            )
        )
    cap_changes = changes(
        changelog.withColumn("deleted", lit(False)),
        ANIMAL_KEY_COLUMNS,
        ["max_calories"],
    )
    return materialize(
        cap_changes.filter("is_new").select(
            "seq", *ANIMAL_KEY_COLUMNS, "new.max_calories"
        )
    )


def animal_full_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels that triggered an alert, with the animal's fill and cap at the time of refusal."""
    return replay(run_full_alerts, spark, data_dir, *FEEDER_TABLES).read().drop(BATCH)
