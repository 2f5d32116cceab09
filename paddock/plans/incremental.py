"""Incremental feeding in numbered batches, each resuming from the state saved by earlier batches.

Scheduled runs, backfills and streaming micro-batches all use this model. State is stored in a table rather
than in per-key streaming state, so a batch can split a skewed zoo across many tasks and a stream can resume
from a backfill.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from paddock.operators.allocation import (
    ANIMAL_KEY_COLUMNS,
    totals_to_initial_state,
    compute_final_state,
)
from paddock.plans import inputs
from paddock.plans.feeding import (
    POLICIES,
    Policy,
    flatten_outcomes,
    to_outcome_records,
    require_animals,
    to_status_records,
)
from paddock.session import run_concurrently
from paddock.sources.outputs import BatchLog, KeyedTable, HighWaterMarks
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS, SAVED_TOTALS

# Streaming batch ids start at 0, so the initial state and the backfill use negative ids.
OPENING_BATCH = -2
BACKFILL_BATCH = -1
FIRST_STREAM_BATCH = 0

OUTCOME_RECORDS_SCHEMA = """seq bigint, status string, key struct<food_id: bigint>,
    value struct<food_id: bigint, zoo_id: bigint, calories: int, animal_id: bigint, fill: bigint>"""
STATUS_RECORDS_SCHEMA = "seq bigint, key struct<zoo_id: bigint, animal_id: bigint>, value struct<fill: bigint>"
FEEDER_REJECTS_SCHEMA = f"""source string, reason string, {FOOD_PARCELS.columns},
    animal_id bigint, deleted boolean, max_calories int"""


class FeederState:
    """State table holding the cap, total and accepted parcel count per zoo and animal. Entries never expire."""

    def __init__(self, spark: SparkSession, state: str):
        schema = """zoo_id bigint, animal_id bigint, max_calories bigint, cap_seq bigint,
            fill bigint, n_accepted bigint"""
        self._spark = spark
        self.table = KeyedTable(spark, f"{state}/animals", schema, ANIMAL_KEY_COLUMNS)

    def open_with(self, totals: DataFrame) -> None:
        """Initialize the state from saved totals. No-op if the state is not empty."""
        if self.table.is_empty():
            self.table.upsert(
                totals_to_initial_state(totals).withColumn("n_accepted", lit(0)),
                OPENING_BATCH,
            )

    def open_from(self, totals: str | None) -> None:
        """Initialize the state from the ``totals`` path, if given. The path is not read again on restart."""
        if totals and self.table.is_empty():
            self.open_with(
                inputs.get_current_totals(SAVED_TOTALS.read(self._spark, totals))
            )

    def recall(
        self, batch: int, parcels: DataFrame, animals: DataFrame
    ) -> DataFrame | None:
        """Load the prior state of the zoos in this batch, or return None if no earlier state exists."""
        if self.table.is_empty(before=batch):
            return None
        zoo_ids = parcels.select("zoo_id").unionByName(animals.select("zoo_id"))
        return materialize(self.table.read(before=batch, matching=zoo_ids))

    def save(
        self,
        batch: int,
        known: DataFrame | None,
        animals: DataFrame,
        outcomes: DataFrame,
    ) -> None:
        """Upsert the animals updated or fed in this batch, merging with the prior state in ``known``."""
        updates = compute_final_state(animals, outcomes)
        if known is not None:
            previous_state = known.select(
                *ANIMAL_KEY_COLUMNS, struct("*").alias("before")
            )
            updates = updates.join(
                previous_state, list(ANIMAL_KEY_COLUMNS), "left"
            ).selectExpr(
                *ANIMAL_KEY_COLUMNS,
                *(
                    f"coalesce({name}, before.{name}) AS {name}"
                    for name in ("max_calories", "cap_seq", "fill")
                ),
                "n_accepted + coalesce(before.n_accepted, 0) AS n_accepted",
            )
        self.table.upsert(updates, batch)

    def totals(self) -> DataFrame:
        """Return the (zoo, animal) pairs that have a total, from either the initial state or an accepted parcel."""
        return (
            self.table.read()
            .filter("fill IS NOT NULL")
            .select(*ANIMAL_KEY_COLUMNS, "fill", "n_accepted")
        )


class Feeder:
    """Processes one batch at a time, appending to the ``outcomes``, ``status`` and ``quarantine`` logs.

    A batch depends only on its own rows and on earlier batches. Retries are idempotent: rerunning a batch that
    was interrupted between writes produces the same outcomes and performs only the missing writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        policy: Policy = "first_only",
        strict: bool = False,
    ):
        self._spark, self._strict = spark, strict
        self._policy, self._screen = POLICIES[policy]
        self.state = FeederState(spark, state)
        self.positions = HighWaterMarks(spark, state)
        self.outcomes = BatchLog(spark, f"{output}/outcomes", OUTCOME_RECORDS_SCHEMA)
        self.status = BatchLog(spark, f"{output}/status", STATUS_RECORDS_SCHEMA)
        self.quarantine = BatchLog(spark, f"{output}/quarantine", FEEDER_REJECTS_SCHEMA)

    def feed(self, batch: int, parcels: DataFrame, animals: DataFrame) -> None:
        """Process one batch of parcel and animal log rows."""
        valid_parcels = inputs.PARCEL_VALIDATOR.passed(parcels).select(
            "seq", *inputs.PARCEL_FIELDS
        )
        animal_upserts = inputs.get_feeder_animals(animals, screen=self._screen)
        previous_state = self.state.recall(batch, valid_parcels, animal_upserts)
        outcomes = self._policy(valid_parcels, animal_upserts, previous_state)
        if self._strict:
            outcomes = materialize(outcomes)
            require_animals(outcomes)
        run_concurrently(
            self._spark,
            lambda: self.outcomes.append(to_outcome_records(outcomes), batch),
            lambda: self.quarantine.append(
                inputs.get_feeder_rejects(parcels, animals, self._screen), batch
            ),
        )
        committed_outcomes = flatten_outcomes(self.outcomes.read([batch]))
        run_concurrently(
            self._spark,
            lambda: self.status.append(to_status_records(committed_outcomes), batch),
            lambda: self.state.save(
                batch, previous_state, animal_upserts, committed_outcomes
            ),
        )

    def has_finished(self, batch: int) -> bool:
        logs = (self.outcomes, self.status, self.quarantine, self.state.table.changes)
        return all(log.has(batch) for log in logs)

    def feed_stored(
        self, batch: int, parcels: str, animals: str, through: int | None
    ) -> None:
        """Process the stored rows after the previous high-water mark as one batch, up to ``through`` if given.

        Each log's new high-water mark is its highest ``seq`` in that range, so rows below ``through`` that have
        yet to arrive go to the next batch. The marks are saved first, so a retry covers the same rows even
        if the logs have grown since.
        """
        if self.has_finished(batch):
            return
        logs = {
            "parcels": FOOD_PARCELS.read(self._spark, parcels),
            "animals": ANIMAL_LOG.read(self._spark, animals),
        }
        start_seqs = self.positions.of(batch - 1)
        end_seqs = self.positions.advance(
            batch, {name: _get_max_seq(log, through) for name, log in logs.items()}
        )
        self.feed(
            batch,
            **{
                name: _filter_seq_range(log, start_seqs.get(name), end_seqs.get(name))
                for name, log in logs.items()
            },
        )


def _get_max_seq(log: DataFrame, through: int | None) -> int | None:
    return (
        (log if through is None else _filter_seq_range(log, None, through))
        .agg(F.max("seq"))
        .first()[0]
    )


def _filter_seq_range(
    log: DataFrame, after: int | None, through: int | None
) -> DataFrame:
    log = log.filter(col("seq") <= through)
    return log if after is None else log.filter(col("seq") > after)


def run_scheduled_feeding(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    run_no: int,
    through: int | None = None,
    totals: str | None = None,
    policy: Policy = "first_only",
) -> Feeder:
    """Process the rows added since the previous run, limited to ``seq <= through`` if given.

    Runs are numbered consecutively from 1. Both completed and interrupted runs are safe to rerun.
    """
    feeder = Feeder(spark, output, state, policy)
    if feeder.outcomes.has(BACKFILL_BATCH) or feeder.outcomes.has(FIRST_STREAM_BATCH):
        raise ValueError(f"{output} belongs to the streaming feeder")
    if run_no < 1 or (run_no > 1 and not feeder.has_finished(run_no - 1)):
        raise ValueError(
            f"run {run_no} cannot start: runs count from 1, and each must finish before the next"
        )
    feeder.state.open_from(totals)
    feeder.feed_stored(run_no, parcels, animals, through)
    return feeder


def get_midpoint_seq(log: DataFrame) -> int:
    """Return the midpoint of a log's minimum and maximum ``seq``, rounded down."""
    min_seq, max_seq = log.agg(F.min("seq"), F.max("seq")).first()
    return 0 if min_seq is None else (min_seq + max_seq) // 2


def feed_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of two scheduled runs, split at the midpoint of the parcel log."""
    work_dir = scratch_path(spark)
    paths = (
        FOOD_PARCELS.path(data_dir),
        ANIMAL_LOG.path(data_dir),
        f"{work_dir}/output",
        f"{work_dir}/state",
    )
    run_scheduled_feeding(
        spark,
        *paths,
        run_no=1,
        through=get_midpoint_seq(FOOD_PARCELS.load(spark, data_dir)),
    )
    feeder = run_scheduled_feeding(spark, *paths, run_no=2)
    return flatten_outcomes(feeder.outcomes.read(), "int(batch) AS run_no")
