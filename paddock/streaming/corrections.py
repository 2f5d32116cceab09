"""Feeder for out-of-order input that corrects the outcomes affected by late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paddock.operators.allocation import (
    ACCEPTED,
    ANIMAL_KEY_COLUMNS,
    totals_to_initial_state,
    first_only,
)
from paddock.operators.changelog import deduplicate_log
from paddock.operators.slicing import Slicing
from paddock.plans import inputs
from paddock.plans.incremental import FEEDER_REJECTS_SCHEMA
from paddock.session import repartition_by_keys, run_concurrently
from paddock.sources.outputs import BatchLog, KeyedTable
from paddock.sources.scratch import materialize
from paddock.streaming.feeding import FEEDER_TABLES, read_unordered_feeder_streams
from paddock.streaming.replay import replay
from paddock.streaming.runner import run_inputs

OUTCOMES_SCHEMA = "seq bigint, food_id bigint, zoo_id bigint, calories int, animal_id bigint, fill bigint, status string"
ANIMAL_ROWS_SCHEMA = "seq bigint, animal_id bigint, zoo_id bigint, max_calories int"
# seq alone identifies a row. The key includes zoo_id so that a batch can read only the zoos it affects.
_ROW_KEY = ("zoo_id", "seq")
_DECISION_COLUMNS = ["seq", "animal_id", "fill", "status"]


def run_correcting_feeder(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> KeyedTable:
    """Keep the ``outcomes`` table equal to the batch feeder's result for all rows received so far.

    Each batch reprocesses every affected zoo from its earliest new row and upserts the outcomes that changed.
    """
    outcomes_table = KeyedTable(spark, f"{output}/outcomes", OUTCOMES_SCHEMA, _ROW_KEY)
    quarantine = BatchLog(spark, f"{output}/quarantine", FEEDER_REJECTS_SCHEMA)
    history_table = KeyedTable(
        spark, f"{state}/animal_rows", ANIMAL_ROWS_SCHEMA, _ROW_KEY
    )
    totals_table = KeyedTable(
        spark,
        f"{state}/totals",
        "zoo_id bigint, animal_id bigint, fill bigint",
        ANIMAL_KEY_COLUMNS,
    )

    def compute_corrections(
        batch_id: int, valid_parcels: DataFrame, animal_updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new or changed outcomes and the updated totals for the zoos in this batch."""
        if outcomes_table.is_empty(before=batch_id):
            outcomes = materialize(first_only(valid_parcels, animal_updates))
            return outcomes, _sum_fills(_get_accepted_calories(outcomes))
        new_keys = valid_parcels.select(*_ROW_KEY).unionByName(
            animal_updates.select(*_ROW_KEY)
        )
        start_seqs = materialize(
            new_keys.groupBy("zoo_id").agg(F.min("seq").alias("redo_from"))
        )
        affected_zoos = start_seqs.select("zoo_id")
        prior_outcomes = _read_outcomes_from(outcomes_table, batch_id, start_seqs)
        retractions = _get_accepted_calories(prior_outcomes).withColumn(
            "fill", -col("fill")
        )
        rolled_back_totals = materialize(
            _sum_fills(
                totals_table.read(batch_id, matching=affected_zoos).unionByName(
                    retractions
                )
            )
        )
        parcels_to_process = prior_outcomes.select(*valid_parcels.columns).unionByName(
            valid_parcels
        )
        animal_history = materialize(
            history_table.read(batch_id, matching=affected_zoos).unionByName(
                animal_updates
            )
        )
        outcomes = materialize(
            first_only(
                parcels_to_process,
                animal_history,
                totals_to_initial_state(rolled_back_totals),
            )
        )
        n_outcomes = outcomes.count()
        changed_outcomes = repartition_by_keys(
            outcomes, _DECISION_COLUMNS, n_outcomes
        ).join(
            repartition_by_keys(prior_outcomes, _DECISION_COLUMNS, n_outcomes),
            _DECISION_COLUMNS,
            "left_anti",
        )
        return changed_outcomes, _sum_fills(
            rolled_back_totals.unionByName(_get_accepted_calories(outcomes))
        )

    def process_batch(batch_id: int, parcels: DataFrame, animals: DataFrame) -> None:
        valid_parcels = inputs.PARCEL_VALIDATOR.passed(parcels).select(
            "seq", *inputs.PARCEL_FIELDS
        )
        animal_updates = inputs.get_feeder_animals(animals)
        changed_outcomes, new_totals = compute_corrections(
            batch_id, valid_parcels, animal_updates
        )
        run_concurrently(
            spark,
            lambda: outcomes_table.upsert(changed_outcomes, batch_id),
            lambda: totals_table.upsert(new_totals, batch_id),
            lambda: history_table.upsert(deduplicate_log(animal_updates), batch_id),
            lambda: quarantine.append(
                inputs.get_feeder_rejects(parcels, animals), batch_id
            ),
        )

    run_inputs(
        read_unordered_feeder_streams(spark, parcels, animals),
        process_batch,
        output,
        state,
        every,
    )
    return outcomes_table


def _read_outcomes_from(
    outcomes_table: KeyedTable, batch_id: int, start_seqs: DataFrame
) -> DataFrame:
    """Read each zoo's stored outcomes at or after its ``redo_from`` value in ``start_seqs``.

    The scan skips other zoos and all rows before the smallest ``redo_from``.
    """
    min_seq = start_seqs.agg(F.min("redo_from")).first()[0] or 0
    stored_outcomes = outcomes_table.read(
        batch_id, matching=start_seqs.select("zoo_id"), where=f"seq >= {min_seq}"
    )
    zoo_slicing = Slicing.plan(stored_outcomes, ["zoo_id"])
    joined = zoo_slicing.lookup(
        zoo_slicing.gather(zoo_slicing.assign(stored_outcomes)), start_seqs, "inner"
    )
    return materialize(
        joined.filter("seq >= redo_from").select(*stored_outcomes.columns)
    )


def _get_accepted_calories(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(f"status = '{ACCEPTED}'").selectExpr(
        *ANIMAL_KEY_COLUMNS, "bigint(calories) AS fill"
    )


def _sum_fills(fills: DataFrame) -> DataFrame:
    return fills.groupBy(*ANIMAL_KEY_COLUMNS).agg(F.sum("fill").alias("fill"))


def feed_out_of_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes table after replaying both logs out of order."""
    return replay(
        run_correcting_feeder, spark, data_dir, *FEEDER_TABLES, order="hash(seq)"
    ).read()
