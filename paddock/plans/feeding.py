"""The batch feeding job, and replays of it under alternative allocation rules.

Parcels are processed in arrival order. Each is either allocated in full to one animal in its zoo, within that
animal's calorie cap, or discarded. Every parcel produces an outcome record; accepted parcels also produce a
status record with the animal's new total.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paddock.functions.formats import epoch_micros
from paddock.functions.sizes import varint_sort_key
from paddock.operators.allocation import (
    ACCEPTED,
    NO_MEMBER,
    NO_ANIMAL_ID,
    ANIMAL_KEY_COLUMNS,
    totals_to_initial_state,
    first_only,
    offer_to_lead_animals,
    offers_to_outcomes,
)
from paddock.operators.first_fit import first_fit
from paddock.operators.records import to_keyed_records
from paddock.operators.scans import lowest, add_running_aggregates
from paddock.operators.sets import DELTA_ORDER, add_running_min
from paddock.operators.slicing import Slicing
from paddock.plans import inputs
from paddock.plans.inputs import OUTCOME_FIELDS, PARCEL_FIELDS
from paddock.session import run_concurrently
from paddock.sources.outputs import TableSet, VersionedOutput, publish
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS, OPENING_FILLS, SAVED_TOTALS

Policy = Literal["first_only", "first_by_key_bytes", "first_fit"]
OUTCOME_COLUMNS = ("seq", *OUTCOME_FIELDS, "status")
# Event time: the producer timestamp, falling back to the arrival time.
SENT_AT_MICROS = epoch_micros("coalesce(record_ts, arrived_at)")


def first_by_key_bytes(
    parcels: DataFrame, animals: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    return first_only(parcels, animals, known, rank=varint_sort_key("animal_id"))


# Maps each policy to its allocation function and animal row validator.
POLICIES = {
    "first_only": (first_only, inputs.FEEDER_VALIDATOR),
    "first_by_key_bytes": (first_by_key_bytes, inputs.KEY_BYTES_VALIDATOR),
    "first_fit": (first_fit, inputs.FEEDER_VALIDATOR),
}


class NoAnimalToFeed(RuntimeError):
    """Raised in strict mode when a parcel arrives for a zoo with no animals."""


def to_outcome_records(outcomes: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one record per parcel, keyed by ``food_id``, retaining ``extra_columns``."""
    return to_keyed_records(
        outcomes, ["food_id"], OUTCOME_FIELDS, keep=["seq", "status", *extra_columns]
    )


def to_status_records(outcomes: DataFrame) -> DataFrame:
    """Build one record per accepted parcel, keyed by zoo and animal, with the animal's new total."""
    return to_keyed_records(
        outcomes.filter(f"status = '{ACCEPTED}'"), ANIMAL_KEY_COLUMNS, ["fill"]
    )


def flatten_outcomes(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten outcome records into top-level columns, adding the SQL expressions in ``extra_exprs``."""
    return records.selectExpr("seq", "value.*", "status", *extra_exprs)


def require_animals(outcomes: DataFrame) -> None:
    """Raise ``NoAnimalToFeed`` if any parcel arrived for a zoo with no animals."""
    for parcel in outcomes.filter(f"status = '{NO_MEMBER}'").orderBy("seq").take(1):
        raise NoAnimalToFeed(
            f"the parcel at seq {parcel.seq} found no animal in zoo {parcel.zoo_id}"
        )


def run_feeding(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    *,
    totals: str | None = None,
    policy: Policy = "first_only",
    strict: bool = False,
) -> TableSet:
    """Allocate all parcels and publish the ``outcomes``, ``status`` and ``quarantine`` tables.

    ``totals`` is the path of the saved totals to use as initial state. The ``first_only`` policy feeds only the
    lowest animal id in each zoo, ``first_by_key_bytes`` only the first in encoded key order, and ``first_fit``
    the lowest id with enough remaining capacity. With ``strict``, a parcel for a zoo with no animals fails the
    job, and nothing is published.
    """
    parcel_log = FOOD_PARCELS.read(spark, parcels)
    animal_log = ANIMAL_LOG.read(spark, animals)
    initial_state = (
        totals_to_initial_state(
            inputs.get_current_totals(SAVED_TOTALS.read(spark, totals))
        )
        if totals
        else None
    )
    valid_parcels = inputs.PARCEL_VALIDATOR.passed(parcel_log).select(
        "seq", *PARCEL_FIELDS
    )
    allocate, validator = POLICIES[policy]
    outcomes = allocate(
        valid_parcels,
        inputs.get_feeder_animals(animal_log, screen=validator),
        initial_state,
    )

    versioned_output = VersionedOutput(spark, output)
    with versioned_output.publish() as staging:
        run_concurrently(
            spark,
            lambda: staging.write("outcomes", to_outcome_records(outcomes)),
            lambda: staging.write(
                "quarantine",
                inputs.get_feeder_rejects(parcel_log, animal_log, validator),
            ),
        )
        staged_outcomes = flatten_outcomes(staging.read("outcomes"))
        if strict:
            require_animals(staged_outcomes)
        staging.write("status", to_status_records(staged_outcomes))
    return versioned_output.current()


def run_closing_totals(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    *,
    totals: str,
    policy: Policy = "first_only",
) -> TableSet:
    """Allocate all parcels starting from the saved ``totals``, and publish a ``totals`` table to seed a later run.

    Each row's ``seq`` and ``record_ts`` come from the animal's last accepted parcel. If it accepted none,
    ``seq`` is null and ``record_ts`` is carried over from the saved total.
    """
    initial_totals = inputs.get_current_totals(SAVED_TOTALS.read(spark, totals))
    valid_parcels = inputs.PARCEL_VALIDATOR.passed(FOOD_PARCELS.read(spark, parcels))
    allocate, validator = POLICIES[policy]
    outcomes = allocate(
        valid_parcels.select("seq", "zoo_id", "calories", "record_ts"),
        inputs.get_feeder_animals(ANIMAL_LOG.read(spark, animals), screen=validator),
        totals_to_initial_state(initial_totals),
    )
    accepted_df = outcomes.filter(f"status = '{ACCEPTED}'").select(
        *ANIMAL_KEY_COLUMNS, "seq", "fill", "record_ts"
    )
    updates = accepted_df.unionByName(
        initial_totals.drop("seq"), allowMissingColumns=True
    )
    final_totals = updates.groupBy(*ANIMAL_KEY_COLUMNS).agg(
        expr("max(struct(seq, fill, record_ts)) AS last")
    )
    return publish(
        spark, output, totals=final_totals.select(*ANIMAL_KEY_COLUMNS, "last.*")
    )


def _run_feeding_job(
    spark: SparkSession, data_dir: str, job=run_feeding, **options
) -> TableSet:
    return job(
        spark,
        FOOD_PARCELS.path(data_dir),
        ANIMAL_LOG.path(data_dir),
        scratch_path(spark),
        **options,
    )


def feed_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parcel's outcome when only the first animal in each zoo is fed."""
    return flatten_outcomes(_run_feeding_job(spark, data_dir).read("outcomes"))


def feed_first_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-fit outcomes, where a parcel is discarded only if no animal in its zoo has capacity for it."""
    return flatten_outcomes(
        _run_feeding_job(spark, data_dir, policy="first_fit").read("outcomes")
    )


def feed_from_opening_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes when state is initialized from totals saved by a previous system."""
    return flatten_outcomes(
        _run_feeding_job(spark, data_dir, totals=OPENING_FILLS.path(data_dir)).read(
            "outcomes"
        )
    )


def fill_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animal's running total after each accepted parcel."""
    return (
        _run_feeding_job(spark, data_dir)
        .read("status")
        .select("seq", "key.*", "value.*")
    )


def fill_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's final total, with the ``seq`` and timestamp of its last accepted parcel."""
    totals = _run_feeding_job(
        spark, data_dir, run_closing_totals, totals=OPENING_FILLS.path(data_dir)
    ).read("totals")
    return totals.selectExpr(
        *ANIMAL_KEY_COLUMNS, "fill", "seq AS last_seq", "record_ts AS updated_at"
    )


def feed_byte_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes when animals are ordered by encoded key bytes, as in a key-value store range scan.

    In this order 128 precedes 65. Most negative ids are included; ids beyond the scan's upper bound are not.
    """
    animals = inputs.get_feeder_animals(
        ANIMAL_LOG.load(spark, data_dir), screen=inputs.KEY_BYTES_VALIDATOR
    )
    return first_by_key_bytes(
        inputs.load_parcels(spark, data_dir, "food_id"), animals
    ).select(*OUTCOME_COLUMNS)


def feed_record_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of replaying all rows in event-time order."""
    event_time = expr(SENT_AT_MICROS)
    parcels = inputs.load_parcels(
        spark, data_dir, "food_id", "record_ts", "arrived_at"
    ).withColumn("sent", event_time)
    animals = inputs.load_feeder_animals(
        spark, data_dir, "record_ts", "arrived_at"
    ).withColumn("sent", event_time)
    return first_only(
        parcels.drop("record_ts", "arrived_at"), animals, time="sent"
    ).select(*OUTCOME_COLUMNS)


def feed_once_per_food_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes with parcels deduplicated by ``food_id``; later duplicates get the status ``resent``."""
    with_first_seq_df = add_running_aggregates(
        inputs.load_parcels(spark, data_dir, "food_id"),
        ["food_id"],
        ["seq"],
        first=lowest("seq"),
    )
    parcels = materialize(
        with_first_seq_df.selectExpr(
            "seq", *PARCEL_FIELDS, "food_id IS NOT NULL AND seq > first AS resent"
        )
    )
    outcomes = first_only(
        parcels.filter("NOT resent").drop("resent"),
        inputs.load_feeder_animals(spark, data_dir),
    )
    duplicate_outcomes = parcels.filter("resent").selectExpr(
        "seq",
        *PARCEL_FIELDS,
        f"{NO_ANIMAL_ID}L AS animal_id",
        "0L AS fill",
        "'resent' AS status",
    )
    return duplicate_outcomes.unionByName(outcomes)


def feed_current_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes using the roster as of each parcel, so animals are not fed in zoos they have left."""
    changelog = inputs.load_changelog(spark, data_dir).filter("animal_id >= 0")
    deltas = materialize(inputs.to_roster_deltas(changelog, paired=True))
    slicing = Slicing.plan(deltas, ["zoo_id"], DELTA_ORDER)
    running_min_df = add_running_min(
        slicing.arrange(deltas), slicing, ["animal_id", "max_calories"]
    )
    # An update is a removal and an addition at the same seq, so no parcel can arrive between them.
    lead_animals = running_min_df.groupBy("zoo_id", "seq").agg(
        expr("max_by(least_animal_id, sign) AS animal_id"),
        expr("max_by(least_max_calories, sign) AS max_calories"),
    )
    offers = offer_to_lead_animals(
        inputs.load_parcels(spark, data_dir, "food_id"), materialize(lead_animals)
    )
    return offers_to_outcomes(offers).select(*OUTCOME_COLUMNS)
