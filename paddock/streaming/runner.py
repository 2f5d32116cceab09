"""Run streams through ``foreachBatch`` with checkpointing and idempotent batch outputs."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    percentile_approx,
    row_number,
    size,
)
from pyspark.sql.types import BooleanType

from paddock.session import default_settings, get_parallelism, repartition_by_keys
from paddock.sources.files import Location
from paddock.sources.outputs import BatchLog, BatchMetadata, KeyedTable, HighWaterMarks
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize, scratch_scope
from paddock.sources.tables import Table

logger = logging.getLogger(__name__)

# Session config key for the maximum bytes per batch in jobs that accept unordered input.
BATCH_BYTES_SETTING = "spark.paddock.maxBytesPerBatch"
# Session config key for the approximate maximum rows per batch in jobs that require ordered input.
BATCH_ROWS_SETTING = "spark.paddock.maxRowsPerBatch"

_DEFAULT_BATCH_ROWS = 10**10
# Batches up to this size deduplicate by key lookup; larger ones scan all seen keys in their seq range.
_LOOKUP_ROWS = 1_000_000
_FIRST_BATCH = "first_batch"
_INPUT_COLUMN = "input"
_CHUNK = "_instalment"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_unordered_stream(
    spark: SparkSession, table: Table, path: str, **options
) -> DataFrame:
    """Read a stream whose backlog can be split into batches at any file boundary."""
    return table.stream(
        spark,
        path,
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(2**40)),
        **options,
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``seq`` with no watermark, for use before an aggregation in the streaming plan.

    Every ``seq`` costs a state store read and write, so other streams use ``run_stream`` with ``once_by`` instead.
    """
    return _deduplicate_arrow_batches(stream, ["seq"]).dropDuplicates(["seq"])


def _deduplicate_arrow_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, so that a heavily duplicated record does not skew the shuffle."""

    @arrow_udf(BooleanType())
    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        by_key = pa.table([*columns, row_indices], [*keys, "place"]).group_by(
            list(keys), use_threads=False
        )
        return pa.array(
            np.isin(
                row_indices,
                by_key.aggregate([("place", "min")])["place_min"].to_numpy(),
            )
        )

    return rows.filter(is_first_occurrence.asNondeterministic()(*keys))


@contextmanager
def _deduplicate_across_batches(
    rows: DataFrame, keys: Sequence[str], state: str, batch: int
) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame with one row per unseen key. Mark the keys as seen if the block succeeds."""
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in rows.select(*keys).dtypes
    )
    seen_table = KeyedTable(
        rows.sparkSession, f"{state}/seen", f"{key_schema}, {_FIRST_BATCH} bigint", keys
    )
    stats_exprs = (
        "count(*)",
        "count_if(seq IS NULL)",
        "zeroifnull(min(seq))",
        "zeroifnull(max(seq))",
    )
    n_rows, n_nulls, min_seq, max_seq = rows.selectExpr(*stats_exprs).first()
    candidates = _deduplicate_arrow_batches(rows, keys).withColumn(
        _FIRST_BATCH, lit(batch)
    )
    if not seen_table.is_empty(before=batch):
        # Lookups don't match null keys, so fall back to a range scan if there are any.
        lookup_keys = (
            rows.select(*keys) if n_rows <= _LOOKUP_ROWS and not n_nulls else None
        )
        seen_keys = seen_table.read(
            batch,
            lookup_keys,
            where=f"seq IS NULL OR seq >= {min_seq} AND seq <= {max_seq}",
        )
        n_rows += seen_keys.count() if lookup_keys is None else 0
        candidates = candidates.unionByName(seen_keys, allowMissingColumns=True)
    is_earliest = (
        row_number().over(Window.partitionBy(*keys).orderBy(_FIRST_BATCH)) == 1
    )
    flagged = repartition_by_keys(candidates, keys, n_rows).withColumn(
        "_is_new", is_earliest & (col(_FIRST_BATCH) == batch)
    )
    new_rows = materialize(flagged.filter("_is_new").select(*rows.columns))
    yield new_rows
    seen_table.upsert(new_rows.withColumn(_FIRST_BATCH, lit(batch)), batch)


def run_stream(
    stream: DataFrame,
    step: Callable[[int, DataFrame], None],
    output: str,
    state: str,
    every: str | None,
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    once_by: Sequence[str] = (),
) -> None:
    """Call ``step(batch, rows)`` for each micro-batch, persisting the rows so that reuse does not reread the source.

    ``prepare`` transforms each batch first. Unlike a transformation in the streaming plan, it can change between batches.
    Before that, rows are deduplicated across all batches on the ``once_by`` columns, the first of which must be
    ``seq``. Their keys are retained in the ``seen`` state table.
    """
    spark = stream.sparkSession

    def process_batch(rows: DataFrame, batch: int) -> None:
        with scratch_scope(spark), ExitStack() as stack:
            if once_by:
                rows = stack.enter_context(
                    _deduplicate_across_batches(rows, once_by, state, batch)
                )
            if prepare or not once_by:
                rows = (prepare(rows) if prepare else rows).persist()
                stack.callback(rows.unpersist)
            step(batch, rows)
        logger.info("wrote batch %d to %s", batch, output)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option(
            "checkpointLocation",
            _claim_checkpoint(Location(spark, output), Location(spark, state)),
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # State never expires, so use RocksDB to keep it on disk rather than on the heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    with default_settings(spark, defaults):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _claim_checkpoint(output: Location, state: Location) -> str:
    """Mark the output and state directories as owned by this stream and return the checkpoint path.

    A new checkpoint restarts batch IDs at 0, so it must not reuse an older job's directories.
    """
    checkpoint = state / "checkpoint"
    markers = [output / "_stream", state / "_stream"]
    if not checkpoint.exists() and any(marker.exists() for marker in markers):
        raise FileExistsError(
            f"{output.path} or {state.path} belongs to a stream with another checkpoint"
        )
    for directory in (checkpoint, *markers):
        directory.make_folder()
    return checkpoint.path


def run_inputs(
    streams: Mapping[str, DataFrame],
    step: Callable[..., None],
    output: str,
    state: str,
    every: str | None,
    once: bool = False,
) -> None:
    """Call ``step(batch, **rows)`` for each micro-batch, with one DataFrame per named input stream.

    If ``once`` is set, each input is deduplicated by ``seq`` across batches.
    """

    def process_batch(batch: int, rows: DataFrame) -> None:
        step(batch, **_split_by_input(rows, streams))

    run_stream(
        _merge(streams),
        process_batch,
        output,
        state,
        every,
        once_by=["seq", _INPUT_COLUMN] if once else (),
    )


def run_in_order(
    streams: Mapping[str, DataFrame],
    step: Callable[..., None],
    output: str,
    state: str,
    every: str | None,
) -> None:
    """Like ``run_inputs``, but for inputs whose batches arrive in ``seq`` order. Rows within a batch may be unordered.

    One high-water mark per input is then enough to detect redelivered rows. These are indistinguishable from
    out-of-order rows, so both are written to the ``behind`` output. A row above its own input's high-water mark
    but below another input's is processed on arrival, with a warning.

    Files may be unordered, so a large backlog cannot be split at file boundaries. It is split into ``seq`` ranges
    shared by all inputs instead. Each range is a separate batch, and a restart resumes from the interrupted one.
    """
    run_stream(
        _merge(streams),
        _build_ordered_batch_handler(streams, step, output, state),
        output,
        state,
        every,
    )


def run_decoded_in_order(
    dump: DataFrame,
    decode: Callable[[DataFrame, Registry], Mapping[str, DataFrame]],
    registry: Registry,
    step: Callable[..., None],
    output: str,
    state: str,
    every: str | None,
) -> None:
    """Like ``run_in_order``, but for inputs that ``decode`` extracts from a dump, refreshing the registry every batch."""
    decoded_inputs = {}

    def decode_batch(rows: DataFrame) -> DataFrame:
        decoded_inputs.update(decode(rows, registry.refresh()))
        return _merge(decoded_inputs)

    run_stream(
        dump,
        _build_ordered_batch_handler(decoded_inputs, step, output, state),
        output,
        state,
        every,
        prepare=decode_batch,
    )


def _build_ordered_batch_handler(
    streams: Mapping[str, DataFrame], step: Callable[..., None], output: str, state: str
) -> Callable[[int, DataFrame], None]:
    def process_chunk(
        batch: int,
        rows: DataFrame,
        seq_ranges: list[Row],
        high_water_marks: HighWaterMarks,
    ) -> None:
        previous_marks = high_water_marks.of(batch - 1)
        high_water_marks.advance(
            batch, {seq_range.name: seq_range.high for seq_range in seq_ranges}
        )
        late_inputs = [
            seq_range.name
            for seq_range in seq_ranges
            if seq_range.name in previous_marks
            and seq_range.low <= previous_marks[seq_range.name]
        ]
        if late_inputs:
            is_late = " OR ".join(
                f"{_INPUT_COLUMN} = '{name}' AND seq <= {previous_marks[name]}"
                for name in late_inputs
            )
            BatchLog(rows.sparkSession, f"{output}/behind", rows.schema.toDDL()).append(
                rows.filter(is_late), batch
            )
            rows = rows.filter(f"NOT ({is_late})")
        if any(
            seq_range.low < mark
            for seq_range in seq_ranges
            for mark in previous_marks.values()
        ):
            logger.warning(
                "batch %d for %s has rows from before the positions %s",
                batch,
                output,
                previous_marks,
            )
        step(batch, **_split_by_input(rows, streams))

    def process_micro_batch(micro_batch: int, rows: DataFrame) -> None:
        spark = rows.sparkSession
        high_water_marks = HighWaterMarks(spark, state)
        chunk_plans = BatchMetadata(spark, f"{state}/instalments")
        seq_ranges = _collect_seq_ranges(rows)
        previous_plan = chunk_plans.of(micro_batch - 1)
        first_batch = (
            previous_plan["first"] + len(previous_plan["cuts"]) + 1
            if previous_plan
            else micro_batch
        )
        plan = chunk_plans.of(micro_batch) or chunk_plans.decide(
            micro_batch, {"first": first_batch, "cuts": _cuts(rows, seq_ranges)}
        )
        if not plan["cuts"]:
            process_chunk(first_batch, rows, seq_ranges, high_water_marks)
            return
        # Rows with a null seq, such as those from a schema log, go in the first chunk.
        chunk_index = size(
            F.filter(lit(plan["cuts"]), lambda split_point: split_point < col("seq"))
        )
        backlog = materialize(
            rows.withColumn(_CHUNK, first_batch + chunk_index), _CHUNK
        )
        rows.unpersist()
        for batch in range(first_batch, first_batch + len(plan["cuts"]) + 1):
            # A batch is complete if the next one has saved its high-water marks.
            if not high_water_marks.of(batch + 1):
                chunk = backlog.filter(col(_CHUNK) == batch).drop(_CHUNK)
                with scratch_scope(spark):
                    process_chunk(
                        batch, chunk, _collect_seq_ranges(chunk), high_water_marks
                    )

    return process_micro_batch


def _collect_seq_ranges(rows: DataFrame) -> list[Row]:
    """Return each input's ``name``, ``n_rows``, and minimum (``low``) and maximum (``high``) ``seq``."""
    by_input = rows.filter("seq IS NOT NULL").groupBy(col(_INPUT_COLUMN).alias("name"))
    return by_input.agg(
        expr("count(*) AS n_rows"), expr("min(seq) AS low"), expr("max(seq) AS high")
    ).collect()


def _cuts(rows: DataFrame, seq_ranges: list[Row]) -> list[int]:
    """Return the sorted ``seq`` split points after which a new batch starts, or an empty list if one batch is enough."""
    max_rows = int(
        rows.sparkSession.conf.get(BATCH_ROWS_SETTING, str(_DEFAULT_BATCH_ROWS))
    )
    n_batches = math.ceil(sum(seq_range.n_rows for seq_range in seq_ranges) / max_rows)
    if n_batches <= 1:
        return []
    probabilities = [index / n_batches for index in range(1, n_batches)]
    quantiles = rows.agg(
        percentile_approx("seq", probabilities, 100 * n_batches)
    ).first()[0]
    return sorted(set(quantiles) - {max(seq_range.high for seq_range in seq_ranges)})


def _merge(streams: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (
        stream.withColumn(_INPUT_COLUMN, lit(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def _split_by_input(
    rows: DataFrame, streams: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: rows.filter(f"{_INPUT_COLUMN} = '{name}'").select(*stream.columns)
        for name, stream in streams.items()
    }
