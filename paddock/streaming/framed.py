"""End-to-end feeder and roster jobs that consume and produce framed records.

The jobs stream an append-only topic dump and append to ``records``, which is partitioned by output topic.
Each batch is decoded with the schemas registered at the time it is processed.
"""

from collections.abc import Callable
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from paddock.functions.formats import frames_as_hex
from paddock.functions.hashing import LOG_PARTITIONS
from paddock.functions.sizes import MAX_MESSAGE_BYTES, varint_sort_key
from paddock.operators.allocation import (
    ACCEPTED,
    ANIMAL_KEY_COLUMNS,
    offer_to_first_animal,
    offers_to_outcomes,
)
from paddock.operators.changelog import deduplicate_log
from paddock.operators.records import (
    FRAMED_COLUMNS,
    frame,
    to_keyed_records,
    message_size,
)
from paddock.plans import inputs, topics
from paddock.plans.export import encode_total_frames
from paddock.plans.feeding import to_outcome_records, to_status_records
from paddock.plans.incremental import OPENING_BATCH, FeederState
from paddock.plans.inputs import ANIMAL_FIELDS, ANIMAL_KEY, ANIMAL_VALUES, PARCEL_FIELDS
from paddock.session import run_concurrently
from paddock.sources.outputs import BatchLog, PartitionedLog
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize
from paddock.sources.tables import SCHEMA_REGISTRY, TOPIC_DUMP
from paddock.streaming.replay import replay
from paddock.streaming.rosters import RosterState
from paddock.streaming.runner import run_decoded_in_order

FRAMES_SCHEMA = f"topic string, seq bigint, {FRAMED_COLUMNS}"
SIGNED_FRAMES_SCHEMA = f"{FRAMES_SCHEMA}, sign int"
OVERSIZE_TOPIC = "oversize"
INPUT_TOPICS = ("animals", "food")

AnimalOrder = Literal["numeric", "key_bytes"]
# For each sort order, a SQL expression giving the rejection reason for an unsupported animal ID.
_INVALID_ID_REASON_BY_ORDER = {
    "numeric": "IF(animal_id < 0, 'negative_animal_id', NULL)",
    "key_bytes": f"IF({inputs.OUTSIDE_SCAN_RANGE}, 'past_the_scan', NULL)",
}


class BatchResult(NamedTuple):
    """A batch's output records and a callback that saves the updated state."""

    frames: DataFrame
    save: Callable[[], None]


class FeederBatchResult(NamedTuple):
    """Like ``BatchResult``, but with the feeder's typed outcomes and the records to quarantine."""

    frames: DataFrame
    outcomes: DataFrame
    rejects: DataFrame
    save: Callable[[], None]


def feeder_inputs(
    records: DataFrame, registry: Registry, order: AnimalOrder = "numeric"
) -> dict[str, DataFrame]:
    """Decode and validate the ``food`` and ``animals`` topics. Only values are read, so deletes are not applied."""
    parcels = topics.read_values(records, registry, "food", *PARCEL_FIELDS)
    animals = topics.read_values(
        records.filter("value_bytes IS NOT NULL"), registry, "animals", *ANIMAL_FIELDS
    )
    reason = expr(f"coalesce(reason, {_INVALID_ID_REASON_BY_ORDER[order]})")
    return {
        "parcels": topics.validate_required_fields(parcels, *PARCEL_FIELDS),
        "animals": topics.validate_required_fields(animals, *ANIMAL_FIELDS).withColumn(
            "reason", reason
        ),
    }


def decode_roster_input(records: DataFrame, registry: Registry) -> DataFrame:
    """Decode and validate the ``animals`` topic as a changelog whose record key identifies the animal."""
    changelog = topics.validate_required_fields(
        topics.read_animal_changelog(records, registry), *ANIMAL_KEY
    )
    return topics.validate_required_fields(changelog, *ANIMAL_VALUES, unless="deleted")


def process_feeder_batch(
    feeder_state: FeederState,
    registry: Registry,
    batch_id: int,
    parcels: DataFrame,
    animals: DataFrame,
    topic_prefix: str = "",
    order: AnimalOrder = "numeric",
) -> FeederBatchResult:
    """Process a batch from ``feeder_inputs`` into frames for ``<topic_prefix>outcomes`` and ``<topic_prefix>status``.

    A parcel that would overflow its animal's 64-bit fill is discarded and also included in the rejects.
    """
    valid_parcels = topics.get_valid_records(parcels).select("seq", *PARCEL_FIELDS)
    animal_updates = topics.get_valid_records(animals).select("seq", *ANIMAL_FIELDS)
    prior_state = feeder_state.recall(batch_id, valid_parcels, animal_updates)
    offers = offer_to_first_animal(
        valid_parcels,
        animal_updates,
        prior_state,
        rank=varint_sort_key("animal_id") if order == "key_bytes" else None,
    )
    is_overflow = expr("NOT accepted AND try_add(fill, calories) IS NULL")
    outcomes = materialize(
        offers_to_outcomes(offers.withColumn("overflows", is_overflow))
    )
    frames = _encode_for_topic(
        to_outcome_records(outcomes).drop("status"), registry, f"{topic_prefix}outcomes"
    )
    frames = frames.unionByName(
        _encode_for_topic(
            to_status_records(outcomes), registry, f"{topic_prefix}status"
        )
    )
    overflow_parcels = parcels.join(
        outcomes.filter("overflows"), "seq", "left_semi"
    ).withColumn("reason", lit("overflow"))
    rejects = topics.get_invalid_records(
        parcels.unionByName(overflow_parcels).unionByName(
            animals, allowMissingColumns=True
        )
    )
    return FeederBatchResult(
        frames,
        outcomes,
        rejects,
        lambda: feeder_state.save(batch_id, prior_state, animal_updates, outcomes),
    )


def process_roster_batch(
    roster_state: RosterState,
    registry: Registry,
    batch_id: int,
    animals: DataFrame,
    limit: int,
    topic_prefix: str = "",
) -> BatchResult:
    """Process a batch from ``decode_roster_input`` into frames for ``<topic_prefix>rosters``.

    Messages larger than ``limit`` bytes are routed to the ``oversize`` topic instead.
    """
    roster_changes = roster_state.steps(
        batch_id,
        topics.get_valid_records(animals).select("seq", "deleted", *ANIMAL_FIELDS),
        paired=True,
    )
    records = to_keyed_records(
        roster_state.rosters(batch_id, roster_changes),
        ["zoo_id"],
        ["animals"],
        keep=["seq", "sign"],
    )
    frames = _encode_for_topic(records, registry, f"{topic_prefix}rosters")
    routed_frames = frames.withColumn(
        "topic", when(message_size() > limit, OVERSIZE_TOPIC).otherwise(col("topic"))
    )
    return BatchResult(
        routed_frames, lambda: roster_state.save(batch_id, roster_changes)
    )


def _encode_for_topic(records: DataFrame, registry: Registry, topic: str) -> DataFrame:
    return frame(records, registry, topic).withColumn("topic", lit(topic))


def run_feeder_job(
    spark: SparkSession,
    dump: str,
    output: str,
    state: str,
    *,
    registry: str,
    totals: str | None = None,
    animal_order: AnimalOrder = "numeric",
    n_partitions: int | None = None,
    every: str | None = None,
) -> PartitionedLog:
    """Process framed ``food`` and ``animals`` records, arriving in ``seq`` order, into ``outcomes`` and ``status``.

    ``totals`` is a dump whose ``fills`` topic is loaded before the first parcel. Invalid records go to
    ``quarantine``. If ``n_partitions`` is set, every initial and updated total is also appended to its zoo's
    partition of ``changelog``, so that a feeder backed by a key-value store can restore its state from it. Such a
    feeder selects the first animal in ``key_bytes`` order.
    """
    schema_registry = Registry(
        spark, registry, *INPUT_TOPICS, "fills", "outcomes", "status"
    )
    schema_registry.require("outcomes", "status")
    feeder_state = FeederState(spark, state)
    changelog = open_totals_changelog(spark, output)
    output_log = PartitionedLog(spark, f"{output}/records", FRAMES_SCHEMA, "topic")
    quarantine = BatchLog(spark, f"{output}/quarantine", topics.INVALID_RECORDS_SCHEMA)

    def append_to_changelog(fills: DataFrame, batch_id: int) -> None:
        if n_partitions is not None:
            changelog.append(
                encode_total_frames(
                    fills, schema_registry, n_partitions, "seq"
                ).orderBy("log_partition", "seq"),
                batch_id,
            )

    if totals and feeder_state.table.is_empty():
        saved_totals = topics.read_saved_totals(
            TOPIC_DUMP.read(spark, totals), schema_registry
        )
        initial_totals = inputs.get_current_totals(
            topics.get_valid_records(saved_totals).select(
                *ANIMAL_KEY_COLUMNS, "fill", "seq", "record_ts"
            )
        )
        quarantine.append(topics.get_invalid_records(saved_totals), OPENING_BATCH)
        append_to_changelog(initial_totals, OPENING_BATCH)
        feeder_state.open_with(initial_totals)

    def process_batch(batch_id: int, parcels: DataFrame, animals: DataFrame) -> None:
        result = process_feeder_batch(
            feeder_state,
            schema_registry,
            batch_id,
            parcels,
            animals,
            order=animal_order,
        )
        writes = [
            partial(output_log.append, result.frames, batch_id),
            partial(quarantine.append, result.rejects, batch_id),
            result.save,
        ]
        if n_partitions is not None:
            accepted_outcomes = result.outcomes.filter(f"status = '{ACCEPTED}'").join(
                deduplicate_log(parcels.select("seq", "record_ts")), "seq"
            )
            writes.append(partial(append_to_changelog, accepted_outcomes, batch_id))
        run_concurrently(spark, *writes)

    input_stream = TOPIC_DUMP.stream(spark, dump).filter(
        col("topic").isin(*INPUT_TOPICS)
    )
    run_decoded_in_order(
        input_stream,
        partial(feeder_inputs, order=animal_order),
        schema_registry,
        process_batch,
        output,
        state,
        every,
    )
    return output_log


def open_totals_changelog(spark: SparkSession, output: str) -> PartitionedLog:
    """Open a feeder job's totals changelog. Each partition is ordered by batch, file name and row position."""
    schema = f"seq bigint, record_ts timestamp_ntz, {FRAMED_COLUMNS}, log_partition int"
    return PartitionedLog(spark, f"{output}/changelog", schema, "log_partition")


def run_roster_job(
    spark: SparkSession,
    dump: str,
    output: str,
    state: str,
    *,
    registry: str,
    limit: int = MAX_MESSAGE_BYTES,
    every: str | None = None,
) -> PartitionedLog:
    """Consume the framed ``animals`` changelog, arriving in ``seq`` order, and emit a framed roster after each change.

    Rosters over ``limit`` bytes go to ``oversize`` instead of ``rosters``. Invalid records go to ``quarantine``.
    """
    schema_registry = Registry(spark, registry, "animals", "rosters")
    schema_registry.require("rosters")
    roster_state = RosterState(spark, state)
    output_log = PartitionedLog(
        spark, f"{output}/records", SIGNED_FRAMES_SCHEMA, "topic"
    )
    quarantine = BatchLog(spark, f"{output}/quarantine", topics.INVALID_RECORDS_SCHEMA)

    def process_batch(batch_id: int, animals: DataFrame) -> None:
        frames, save_state = process_roster_batch(
            roster_state, schema_registry, batch_id, animals, limit
        )
        rejects = topics.get_invalid_records(animals)
        run_concurrently(
            spark,
            lambda: output_log.append(frames, batch_id),
            lambda: quarantine.append(rejects, batch_id),
            save_state,
        )

    def decode(
        raw_records: DataFrame, batch_registry: Registry
    ) -> dict[str, DataFrame]:
        return {"animals": decode_roster_input(raw_records, batch_registry)}

    input_stream = TOPIC_DUMP.stream(spark, dump).filter("topic = 'animals'")
    run_decoded_in_order(
        input_stream, decode, schema_registry, process_batch, output, state, every
    )
    return output_log


def feeder_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic dump through the feeder job and return its outcome and status frames."""
    input_paths = {
        "registry": SCHEMA_REGISTRY.path(data_dir),
        "totals": TOPIC_DUMP.path(data_dir),
    }
    output_log = replay(
        run_feeder_job, spark, data_dir, TOPIC_DUMP, topics=INPUT_TOPICS, **input_paths
    )
    return output_log.read().select("topic", "seq", *frames_as_hex())


def feeder_state_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioned totals changelog that the feeder job writes when emulating a key-value feeder."""

    def run_with_changelog(
        spark: SparkSession, dump: str, output: str, state: str
    ) -> PartitionedLog:
        input_paths = {
            "registry": SCHEMA_REGISTRY.path(data_dir),
            "totals": TOPIC_DUMP.path(data_dir),
        }
        run_feeder_job(
            spark,
            dump,
            output,
            state,
            animal_order="key_bytes",
            n_partitions=LOG_PARTITIONS,
            **input_paths,
        )
        return open_totals_changelog(spark, output)

    changelog = replay(
        run_with_changelog, spark, data_dir, TOPIC_DUMP, topics=INPUT_TOPICS
    ).read()
    origin = expr(f"IF(batch = {OPENING_BATCH}, 'loaded', 'fed') AS origin")
    return changelog.select(
        "seq", origin, "record_ts", *frames_as_hex(), "log_partition"
    )


def roster_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dumped animal changelog through the roster job and return all frames, including oversized ones."""
    registry_path = SCHEMA_REGISTRY.path(data_dir)
    output_log = replay(
        run_roster_job,
        spark,
        data_dir,
        TOPIC_DUMP,
        topics=["animals"],
        registry=registry_path,
    )
    return output_log.read().select("seq", "sign", *frames_as_hex())
