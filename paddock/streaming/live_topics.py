"""Run the framed feeder and roster jobs on live topics, whose records have offsets but no global ``seq``."""

from pyspark.sql import DataFrame, SparkSession

from paddock.functions.formats import frames_as_hex
from paddock.functions.sizes import MAX_MESSAGE_BYTES
from paddock.operators.scans import max_scan, add_running_aggregates, total
from paddock.plans import topics
from paddock.plans.incremental import FeederState
from paddock.session import run_concurrently
from paddock.sources.broker import Broker
from paddock.sources.outputs import BatchLog, PartitionedLog
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import SCHEMA_REGISTRY, TOPIC_DUMP
from paddock.streaming import framed
from paddock.streaming.framed import INPUT_TOPICS, AnimalOrder
from paddock.streaming.replay import replay
from paddock.streaming.rosters import RosterState
from paddock.streaming.runner import run_stream

OUTPUT_PREFIX = "zoo-"

# The low bits of a seq hold the row number within the batch; the high bits hold the batch ID.
_COUNT_BITS = 40
# Leave room for record headers and framing, which the producer also counts toward the size limit.
_MAX_PAYLOAD_BYTES = MAX_MESSAGE_BYTES - 256


def assign_arrival_seq(records: DataFrame, batch: int) -> DataFrame:
    """Assign a global ``seq`` that increases across batches, ordering by timestamp while preserving offset order."""
    partition_cols = ["topic", "log_partition"]
    offset_cols = ["log_offset", "seq"]
    timestamped = materialize(
        add_running_aggregates(
            records, partition_cols, offset_cols, _time=max_scan("record_ts")
        ).selectExpr("*", "0 AS _all")
    )
    numbered = add_running_aggregates(
        timestamped,
        ["_all"],
        ["_time", *partition_cols, *offset_cols],
        _count=total("1"),
    )
    return numbered.selectExpr(
        f"{batch << _COUNT_BITS}L + _count AS seq", *records.drop("seq").columns
    )


def stream_topics(
    records: DataFrame,
    sink: Broker | PartitionedLog,
    registry: str,
    output: str,
    state: str,
    prefix: str,
    animal_order: AnimalOrder,
    every: str | None,
    once: bool = False,
) -> None:
    """Run the feeder and roster jobs on a single read of ``records`` and append their output to ``sink``.

    An output topic's key and value schemas are registered in the ``registry`` directory on first write.
    Rosters over the message size limit go to ``oversize``, and invalid records go to ``quarantine``.
    If ``once`` is set, records are deduplicated by ``seq`` across batches.
    """
    spark = records.sparkSession
    output_topics = (prefix + name for name in ("outcomes", "status", "rosters"))
    schema_registry = Registry(
        spark, registry, *INPUT_TOPICS, *output_topics, auto_register=True
    )
    feeder_state = FeederState(spark, state)
    roster_state = RosterState(spark, state)
    oversize = BatchLog(spark, f"{output}/oversize", framed.SIGNED_FRAMES_SCHEMA)
    quarantine = BatchLog(spark, f"{output}/quarantine", topics.INVALID_RECORDS_SCHEMA)

    def process_batch(batch: int, batch_df: DataFrame) -> None:
        schema_registry.refresh()
        sequenced = materialize(assign_arrival_seq(batch_df, batch))
        parcels, animals = map(
            materialize,
            framed.feeder_inputs(sequenced, schema_registry, animal_order).values(),
        )
        changelog = materialize(framed.decode_roster_input(sequenced, schema_registry))
        feeder_result = framed.process_feeder_batch(
            feeder_state, schema_registry, batch, parcels, animals, prefix, animal_order
        )
        roster_result = framed.process_roster_batch(
            roster_state, schema_registry, batch, changelog, _MAX_PAYLOAD_BYTES, prefix
        )
        rosters = materialize(roster_result.frames)
        is_oversize = f"topic = '{framed.OVERSIZE_TOPIC}'"
        output_records = rosters.filter(f"NOT {is_oversize}").unionByName(
            feeder_result.frames, allowMissingColumns=True
        )
        invalid_records = feeder_result.rejects.unionByName(
            topics.get_invalid_records(changelog)
        )
        run_concurrently(
            spark,
            lambda: sink.append(output_records, batch),
            lambda: oversize.append(rosters.filter(is_oversize), batch),
            lambda: quarantine.append(invalid_records.distinct(), batch),
            feeder_result.save,
            roster_result.save,
        )

    run_stream(
        records, process_batch, output, state, every, once_by=["seq"] if once else ()
    )


def run_broker_jobs(
    spark: SparkSession,
    servers: str,
    output: str,
    state: str,
    *,
    registry: str,
    totals: str | None = None,
    prefix: str = OUTPUT_PREFIX,
    animal_order: AnimalOrder = "numeric",
    every: str | None = None,
) -> None:
    """Run both jobs on Kafka, consuming ``animals`` and ``food`` and producing rosters, outcomes and status.

    ``totals`` is a table of saved totals used to initialize the feeder state.
    """
    FeederState(spark, state).open_from(totals)
    broker = Broker(spark, servers)
    stream_topics(
        broker.subscribe(*INPUT_TOPICS),
        broker,
        registry,
        output,
        state,
        prefix,
        animal_order,
        every,
    )


def run_mirrored_jobs(
    spark: SparkSession,
    dump: str,
    output: str,
    state: str,
    *,
    registry: str,
    totals: str | None = None,
    prefix: str = OUTPUT_PREFIX,
    animal_order: AnimalOrder = "numeric",
    every: str | None = None,
) -> PartitionedLog:
    """Run both jobs on topics that are continuously mirrored to a dump, partitioning the output by topic.

    Records mirrored more than once are deduplicated, however late the duplicates arrive.
    """
    FeederState(spark, state).open_from(totals)
    sink = PartitionedLog(
        spark, f"{output}/records", framed.SIGNED_FRAMES_SCHEMA, "topic"
    )
    dump_stream = TOPIC_DUMP.stream(spark, dump)
    records = dump_stream.filter(dump_stream["topic"].isin(*INPUT_TOPICS))
    stream_topics(
        records, sink, registry, output, state, prefix, animal_order, every, once=True
    )
    return sink


def broker_topic_jobs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that both jobs write to newly registered topics, using the dump in place of a broker."""
    registry = f"{scratch_path(spark)}/registry"
    SCHEMA_REGISTRY.load(spark, data_dir).write.parquet(registry)
    records = replay(
        run_mirrored_jobs,
        spark,
        data_dir,
        TOPIC_DUMP,
        topics=INPUT_TOPICS,
        registry=registry,
    )
    return records.read().select("topic", "seq", "sign", *frames_as_hex())
