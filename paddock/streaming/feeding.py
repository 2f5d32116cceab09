"""Streaming feeder that allocates parcels as they arrive and appends every outcome and updated total."""

from pyspark.sql import DataFrame, SparkSession

from paddock.plans.feeding import SENT_AT_MICROS, Policy, flatten_outcomes
from paddock.plans.incremental import (
    BACKFILL_BATCH,
    FIRST_STREAM_BATCH,
    Feeder,
    get_midpoint_seq,
)
from paddock.sources.scratch import scratch_path
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS, OPENING_FILLS
from paddock.streaming.replay import deliver_in_chunks, replay
from paddock.streaming.runner import read_unordered_stream, run_in_order, run_inputs

FEEDER_TABLES = (FOOD_PARCELS, ANIMAL_LOG)


def read_feeder_streams(
    spark: SparkSession, parcels: str, animals: str
) -> dict[str, DataFrame]:
    return {
        "parcels": FOOD_PARCELS.stream(spark, parcels),
        "animals": ANIMAL_LOG.stream(spark, animals),
    }


def read_unordered_feeder_streams(
    spark: SparkSession, parcels: str, animals: str
) -> dict[str, DataFrame]:
    return {
        "parcels": read_unordered_stream(spark, FOOD_PARCELS, parcels),
        "animals": read_unordered_stream(spark, ANIMAL_LOG, animals),
    }


def _open_feeder(
    spark: SparkSession, output: str, state: str, totals: str | None, *feeder_args
) -> Feeder:
    feeder = Feeder(spark, output, state, *feeder_args)
    if feeder.outcomes.has(1) and not feeder.outcomes.has(FIRST_STREAM_BATCH):
        raise ValueError(
            f"{output} belongs to scheduled runs, which number their batches differently"
        )
    feeder.state.open_from(totals)
    return feeder


def run_feeder_stream(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    totals: str | None = None,
    policy: Policy = "first_only",
    strict: bool = False,
    every: str | None = None,
) -> Feeder:
    """Process two logs that arrive in ``seq`` order, appending to ``outcomes``, ``status`` and ``quarantine``.

    The outcomes match those of the batch job. ``totals`` is loaded only once, before the first parcel.
    """
    feeder = _open_feeder(spark, output, state, totals, policy, strict)
    run_in_order(
        read_feeder_streams(spark, parcels, animals), feeder.feed, output, state, every
    )
    return feeder


def run_feeder_backfill(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    through: int | None = None,
    totals: str | None = None,
    policy: Policy = "first_only",
) -> Feeder:
    """Backfill history up to sequence number ``through`` in one batch, from which the streaming feeder resumes."""
    feeder = _open_feeder(spark, output, state, totals, policy)
    if feeder.outcomes.has(FIRST_STREAM_BATCH) and not feeder.has_finished(
        BACKFILL_BATCH
    ):
        raise ValueError(
            f"the stream at {state} has already started, so it is too late for a backfill"
        )
    feeder.feed_stored(BACKFILL_BATCH, parcels, animals, through)
    return feeder


def run_live_feeder(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    totals: str | None = None,
    policy: Policy = "first_only",
    every: str | None = None,
) -> Feeder:
    """Process two unordered inputs, applying each row in the batch in which it arrives.

    A parcel is matched against the animals received so far, and its outcome is never revised. Rows within a
    batch are processed in ``seq`` order. Duplicates are dropped no matter how late they arrive.
    """
    feeder = _open_feeder(spark, output, state, totals, policy)
    run_inputs(
        read_unordered_feeder_streams(spark, parcels, animals),
        feeder.feed,
        output,
        state,
        every,
        once=True,
    )
    return feeder


def feed_parcels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming feeder's outcomes when parcels are offered only to each zoo's first animal."""
    return flatten_outcomes(
        replay(run_feeder_stream, spark, data_dir, *FEEDER_TABLES).outcomes.read()
    )


def feed_first_fit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming feeder's outcomes when each parcel goes to the first animal with enough capacity."""
    feeder = replay(
        run_feeder_stream, spark, data_dir, *FEEDER_TABLES, policy="first_fit"
    )
    return flatten_outcomes(feeder.outcomes.read())


def feed_from_opening_fills_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final totals in the state of a feeder initialized from saved totals."""
    feeder = replay(
        run_feeder_stream,
        spark,
        data_dir,
        *FEEDER_TABLES,
        totals=OPENING_FILLS.path(data_dir),
    )
    return feeder.state.totals()


def feed_live_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feeder's outcomes, with the ``batch`` in which each parcel arrived.

    Rows are replayed in equal intervals of producer time, so a parcel may arrive before its animal.
    """
    feeder = replay(
        run_live_feeder,
        spark,
        data_dir,
        *FEEDER_TABLES,
        order=SENT_AT_MICROS,
        periods=True,
    )
    return flatten_outcomes(feeder.outcomes.read(), "batch")


def feed_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of backfilling the first half of the parcel log and streaming the rest."""
    work_dir = scratch_path(spark)
    job_dirs = (f"{work_dir}/output", f"{work_dir}/state")
    cutoff_seq = get_midpoint_seq(FOOD_PARCELS.load(spark, data_dir))
    run_feeder_backfill(
        spark,
        *(table.path(data_dir) for table in FEEDER_TABLES),
        *job_dirs,
        through=cutoff_seq,
    )
    stream_inputs = {
        f"{work_dir}/{table.name}": table.load(spark, data_dir).filter(
            f"seq > {cutoff_seq}"
        )
        for table in FEEDER_TABLES
    }
    for _ in deliver_in_chunks(stream_inputs, count=1):
        feeder = run_feeder_stream(spark, *stream_inputs, *job_dirs)
    return flatten_outcomes(
        feeder.outcomes.read(),
        f"IF(batch = {BACKFILL_BATCH}, 'backfill', 'stream') AS phase",
    )
