"""DataFrame helpers shared by the corpus operators."""

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from paddock.session import default_settings, get_parallelism
from paddock.sources.scratch import scratch_path, scratch_scope

BROADCAST_ROWS_SETTING = "spark.paddock.broadcastRows"

_DEFAULT_BROADCAST_ROWS = 100_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_VALUES = 1 << 15
# Every step writes its output to a table, so its shuffle files are not needed afterwards, even for recovery.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless the user has configured a size.

    Each batch is copied several times off-heap, so Spark's 64 MB default costs hundreds of MB per executor core.
    Results are evaluated lazily, so the setting must remain in effect after the call that builds them returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4000000")


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def deduplicate_by_id(
    rows: DataFrame, id_column: str, rank: Column | None = None, /, **values: Column
) -> DataFrame:
    """Select the id and the named values, dropping null ids and keeping the highest-ranked row for each id.

    Rows are ordered by their values, or by a ``rank`` derived from them. The duplicate check reads only the id column,
    so the values are never shuffled if the ids are already unique.
    """
    limit_arrow_batch_size(rows.sparkSession)
    rows = rows.select(
        col(id_column).cast("bigint"),
        *(value.alias(name) for name, value in values.items()),
    )
    rows = rows.filter(col(id_column).isNotNull())
    if rows.groupBy(id_column).count().filter("count > 1").count() == 0:
        return rows
    max_row = F.max(struct(*values)) if rank is None else max_by(struct(*values), rank)
    return rows.groupBy(id_column).agg(max_row.alias("row")).select(id_column, "row.*")


def documents(docs: DataFrame, **values: Column) -> DataFrame:
    """Return one row per ``doc_id``, with a non-null ``text`` and any additional named values."""
    return deduplicate_by_id(docs, "doc_id", text=text_or_empty("text"), **values)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    n_rows, n_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_or_empty("text")))
    ).first()
    return n_rows, n_bytes or 0


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to write its result to the shared scratch directory and clean up its intermediate data."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{scratch_path(spark)}/result"
        with scratch_scope(spark), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table of narrow, fixed-width rows is small enough to broadcast."""
    return table.count() <= int(
        table.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
        )
    )


def lookup(
    rows: DataFrame, table: DataFrame, join_key: str, *, spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a materialized lookup table on a join key that may be heavily skewed.

    The table must have one narrow, fixed-width row per key, and is broadcast if its row count is small. Otherwise
    ``rows`` is salted by the ``spread_by`` column, and each lookup row is replicated only to the salts that need it.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), join_key, "left")
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_parallelism(rows.sparkSession)))
    )
    replicated = (
        salted.select(join_key, "_salt")
        .distinct()
        .join(table, join_key)
        .repartition(join_key, "_salt")
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table that grows with the corpus.

    This avoids sorting the texts and stops Spark from broadcasting the table based on its compressed size.
    """
    return df.hint("shuffle_hash")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, count_column: str
) -> DataFrame:
    """Repeat each document, with all its columns, according to the numeric or boolean ``count_column`` of ``decisions``.

    Duplicate ids resolve to the row that the operators evaluate: the maximum by text, then by source. Other columns may
    have any name and type.
    """
    aliases = [
        name if name == "doc_id" else f"column_{idx}"
        for idx, name in enumerate(docs.columns)
    ]
    value_columns = {alias: col(alias) for alias in aliases if alias != "doc_id"}
    alias_by_name = dict(zip(docs.columns, aliases))
    source = col(alias_by_name.get("source", "doc_id")).cast("string")
    rank = struct(
        text_or_empty(alias_by_name.get("text", "doc_id")),
        source,
        struct(*value_columns).cast("string"),
    )
    rows = deduplicate_by_id(docs.toDF(*aliases), "doc_id", rank, **value_columns)
    repeated_ids = decisions.select(
        explode(array_repeat("doc_id", col(count_column).cast("int"))).alias("doc_id")
    )
    return (
        rows.join(hint_shuffle_hash(repeated_ids), "doc_id")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def sum_partition_vectors(
    rows: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of ``size`` doubles that ``partition_fn`` computes for each partition.

    The vectors are summed slice by slice on the executors, so only one vector is collected to the driver.
    """

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(partition_fn(batches), "<f8").ravel()
        starts = range(0, size, _SLICE_VALUES)
        yield pa.record_batch(
            {
                "start": starts,
                "values": [vector[i : i + _SLICE_VALUES].tobytes() for i in starts],
            }
        )

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(cell.as_buffer(), "<f8")
            for batch in batches
            for cell in batch["values"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "start bigint, values binary"
    result = np.zeros(size)
    for start, values in (
        rows.mapInArrow(emit_slices, schema)
        .groupBy("start")
        .applyInArrow(sum_slices, schema)
        .collect()
    ):
        result[start : start + _SLICE_VALUES] = np.frombuffer(values, "<f8")
    return result
