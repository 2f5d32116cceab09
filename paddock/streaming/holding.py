"""Feeder that avoids the race between its inputs by buffering parcels until their zoo has an animal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paddock.operators.allocation import first_only
from paddock.operators.scans import MIN_LONG
from paddock.operators.slicing import SLICING_COLUMNS, Slicing
from paddock.plans import inputs
from paddock.plans.feeding import to_outcome_records, to_status_records
from paddock.plans.incremental import (
    FEEDER_REJECTS_SCHEMA,
    OUTCOME_RECORDS_SCHEMA,
    STATUS_RECORDS_SCHEMA,
    FeederState,
)
from paddock.session import run_concurrently
from paddock.sources.outputs import BatchLog, KeyedTable
from paddock.sources.scratch import materialize
from paddock.streaming.feeding import FEEDER_TABLES, read_feeder_streams
from paddock.streaming.replay import replay
from paddock.streaming.runner import run_in_order


def run_holding_feeder(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> BatchLog:
    """Process logs that arrive in ``seq`` order, buffering the parcels that precede their zoo's first animal.

    Buffered parcels are offered in order right after that animal's row, whose ``seq`` becomes their ``handled_seq``.
    The buffer is a state table, so it has no size limit or expiry.
    """
    feeder_state = FeederState(spark, state)
    buffer_schema = (
        "seq bigint, food_id bigint, zoo_id bigint, calories int, waits boolean"
    )
    buffer_table = KeyedTable(
        spark, f"{state}/waiting", buffer_schema, ["zoo_id", "seq"], live="waits"
    )
    outcome_log = BatchLog(
        spark, f"{output}/outcomes", f"{OUTCOME_RECORDS_SCHEMA}, handled_seq bigint"
    )
    status_log = BatchLog(spark, f"{output}/status", STATUS_RECORDS_SCHEMA)
    quarantine = BatchLog(spark, f"{output}/quarantine", FEEDER_REJECTS_SCHEMA)

    def process_batch(batch_id: int, parcels: DataFrame, animals: DataFrame) -> None:
        new_parcels = inputs.PARCEL_VALIDATOR.passed(parcels).selectExpr(
            "seq", *inputs.PARCEL_FIELDS, "false AS waits"
        )
        animal_updates = inputs.get_feeder_animals(animals, "seq AS handled_seq")
        prior_state = feeder_state.recall(batch_id, new_parcels, animal_updates)
        released_parcels = buffer_table.read(
            before=batch_id, matching=animal_updates.select("zoo_id")
        )
        candidates = _add_opened_seq(
            new_parcels.unionByName(released_parcels), animal_updates, prior_state
        )

        ready_parcels = candidates.filter("opened_seq IS NOT NULL")
        ready_parcels = ready_parcels.selectExpr(
            "seq", *inputs.PARCEL_FIELDS, "greatest(seq, opened_seq) AS handled_seq"
        )
        outcomes = materialize(
            first_only(ready_parcels, animal_updates, prior_state, time="handled_seq")
        )
        buffer_updates = candidates.filter("waits != (opened_seq IS NULL)").withColumn(
            "waits", ~col("waits")
        )
        run_concurrently(
            spark,
            lambda: outcome_log.append(
                to_outcome_records(outcomes, "handled_seq"), batch_id
            ),
            lambda: status_log.append(to_status_records(outcomes), batch_id),
            lambda: quarantine.append(
                inputs.get_feeder_rejects(parcels, animals), batch_id
            ),
            lambda: buffer_table.upsert(buffer_updates, batch_id),
            lambda: feeder_state.save(batch_id, prior_state, animal_updates, outcomes),
        )

    run_in_order(
        read_feeder_streams(spark, parcels, animals),
        process_batch,
        output,
        state,
        every,
    )
    return outcome_log


def _add_opened_seq(
    parcels: DataFrame, animal_updates: DataFrame, prior_state: DataFrame | None
) -> DataFrame:
    """Deduplicate parcels and add ``opened_seq``, the ``seq`` of their zoo's first animal row.

    The value is ``MIN_LONG`` for zoos already in ``prior_state`` and null for zoos that have no animal yet.
    """
    animal_seqs = animal_updates.select("zoo_id", "seq")
    if prior_state is not None:
        animal_seqs = animal_seqs.unionByName(
            prior_state.select("zoo_id", lit(MIN_LONG).alias("seq"))
        )
    first_animal_seqs = animal_seqs.groupBy("zoo_id").agg(
        F.min("seq").alias("opened_seq")
    )
    zoo_slicing = Slicing.plan(parcels, ["zoo_id"])
    return materialize(
        zoo_slicing.lookup(zoo_slicing.arrange(parcels), first_animal_seqs).drop(
            *SLICING_COLUMNS
        )
    )


def feed_hold_until_animal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes when parcels are buffered until their zoo has an animal, omitting those still buffered."""
    outcomes = replay(run_holding_feeder, spark, data_dir, *FEEDER_TABLES).read()
    return outcomes.select(
        "seq",
        "value.zoo_id",
        "value.calories",
        "handled_seq",
        "value.animal_id",
        "value.fill",
        "status",
    )
