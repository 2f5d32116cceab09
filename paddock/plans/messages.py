"""Record size statistics and exports of record lists that must fit a broker's message size limit.

Sizes are computed from column values. A list is collected only once it is known to fit, so a skewed owner with a
third of all records needs only a sum rather than a huge array.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, zeroifnull

from paddock.functions.encoding import HEADER_BYTES
from paddock.functions.sizes import (
    MAX_MESSAGE_BYTES,
    frame_size,
    list_message_size,
    record_size,
)
from paddock.operators.changelog import deduplicate_log
from paddock.operators.packing import pack_messages
from paddock.operators.records import frame, to_keyed_records, message_size
from paddock.operators.slicing import Slicing
from paddock.plans import inputs
from paddock.plans.inputs import WIDE_FIELDS, WIDE_RECORD_VALIDATOR
from paddock.sources.outputs import TableSet, publish
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import SCHEMA_REGISTRY, WIDE_RECORDS

OWNER_COLUMN = "fk_id1"


def run_list_export(
    spark: SparkSession,
    records: str,
    registry: str,
    output: str,
    *,
    limit: int = MAX_MESSAGE_BYTES,
) -> TableSet:
    """Publish each owner's records to ``messages`` as a single framed list.

    Owners whose list exceeds ``limit`` bytes get only a summary row in ``quarantine``. Records with null fields go to
    ``incomplete``.
    """
    schemas = Registry(spark, registry)
    source = WIDE_RECORDS.read(spark, records)
    schemas.require("lists")
    valid = WIDE_RECORD_VALIDATOR.passed(source).drop("record_key")
    sizes = deduplicate_log(
        valid.select(
            "seq", OWNER_COLUMN, record_size(valid, *WIDE_FIELDS).alias("size")
        )
    )
    total_bytes = list_message_size(OWNER_COLUMN, "count(*)", "sum(size)").alias(
        "total_bytes"
    )
    owner_sizes = materialize(
        sizes.groupBy(OWNER_COLUMN).agg(expr("count(*) AS n_records"), total_bytes)
    )

    slicing = Slicing.plan(source, [OWNER_COLUMN])
    within_limit = slicing.lookup(
        slicing.assign(valid),
        owner_sizes.filter(f"total_bytes <= {limit}"),
        "left_semi",
    )
    return publish(
        spark,
        output,
        messages=_encode_list_messages(
            deduplicate_log(within_limit), schemas, OWNER_COLUMN
        ),
        quarantine=owner_sizes.filter(f"total_bytes > {limit}").withColumn(
            "reason", lit("too_large")
        ),
        incomplete=deduplicate_log(WIDE_RECORD_VALIDATOR.rejected(source)),
    )


def run_split_list_export(
    spark: SparkSession,
    records: str,
    registry: str,
    output: str,
    *,
    limit: int = MAX_MESSAGE_BYTES,
) -> TableSet:
    """Publish each owner's records, in order, as the fewest ``messages`` that each stay within ``limit`` bytes.

    Records that are too large on their own go to ``quarantine``, and those with null fields to ``incomplete``.
    """
    schemas = Registry(spark, registry)
    source = WIDE_RECORDS.read(spark, records)
    schemas.require("lists")
    valid = WIDE_RECORD_VALIDATOR.passed(source)
    with_size = valid.withColumn("size", record_size(valid, *WIDE_FIELDS))
    record_fits = list_message_size(OWNER_COLUMN, "1", "size") <= limit

    # Pack using only the sizes, then join the full records back in.
    sizes = materialize(with_size.select("seq", OWNER_COLUMN, "size")).filter(
        record_fits
    )
    max_array_bytes = limit - HEADER_BYTES - frame_size(sizes, OWNER_COLUMN)
    packed = deduplicate_log(source).join(
        pack_messages(sizes, [OWNER_COLUMN], col("size"), max_array_bytes), "seq"
    )
    return publish(
        spark,
        output,
        messages=_encode_list_messages(packed, schemas, OWNER_COLUMN, "message_no"),
        quarantine=deduplicate_log(with_size.filter(~record_fits)).withColumn(
            "reason", lit("too_large")
        ),
        incomplete=deduplicate_log(WIDE_RECORD_VALIDATOR.rejected(source)),
    )


def _encode_list_messages(
    df: DataFrame, registry: Registry, *group_cols: str
) -> DataFrame:
    """Group records by ``group_cols`` and encode each group as one framed list message."""
    lists = df.groupBy(*group_cols).agg(
        expr("min(seq) AS first_seq"),
        expr("max(seq) AS last_seq"),
        expr("count(*) AS n_records"),
        expr(
            f"sort_array(collect_list(struct(seq, struct({', '.join(WIDE_FIELDS)}) AS item))).item AS records"
        ),
    )
    records = to_keyed_records(
        lists,
        [OWNER_COLUMN],
        ["records"],
        keep=[*group_cols, "first_seq", "last_seq", "n_records"],
    )
    return frame(records, registry, "lists").withColumn("total_bytes", message_size())


def list_oversize_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each owner's full list as a single message, and whether it is within the limit."""
    paths = (
        WIDE_RECORDS.path(data_dir),
        SCHEMA_REGISTRY.path(data_dir),
        scratch_path(spark),
    )
    published = run_list_export(spark, *paths)
    exported = published.read("messages").selectExpr(
        OWNER_COLUMN, "n_records", "total_bytes", "true AS fits"
    )
    quarantined = published.read("quarantine").selectExpr(
        OWNER_COLUMN, "n_records", "total_bytes", "false AS fits"
    )
    return exported.unionByName(quarantined)


def list_split_to_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each owner's list into consecutive messages within the size limit and return their metadata."""
    paths = (
        WIDE_RECORDS.path(data_dir),
        SCHEMA_REGISTRY.path(data_dir),
        scratch_path(spark),
    )
    return (
        run_split_list_export(spark, *paths)
        .read("messages")
        .drop("key_bytes", "value_bytes")
    )


def _compute_record_sizes(
    spark: SparkSession, data_dir: str, owner_col: str
) -> DataFrame:
    """Compute the size of each wide record as a standalone message. A null key counts as zero bytes."""
    records = inputs.load_wide_records(spark, data_dir)
    size = zeroifnull(frame_size(records, "record_key")) + frame_size(
        records, *WIDE_FIELDS
    )
    return deduplicate_log(records.select("seq", owner_col, size.alias("size")))


def wide_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record size statistics per owner, including how many average-sized records fit the message limit."""
    return (
        _compute_record_sizes(spark, data_dir, OWNER_COLUMN)
        .groupBy(OWNER_COLUMN)
        .agg(
            expr("count(*) AS n_records"),
            expr("min(size) AS min_bytes"),
            expr("max(size) AS max_bytes"),
            expr("sum(size) AS total_bytes"),
            expr(
                f"{MAX_MESSAGE_BYTES} * CAST(count(*) AS decimal(19)) div sum(size) AS records_per_message"
            ),
        )
    )


def record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 record size per ``fk_id2``, with a rank error of at most 0.1%."""
    percentiles = (50, 90, 99)
    approx_sizes = percentile_approx(
        "size", [pct / 100 for pct in percentiles], accuracy=1000
    )
    by_owner = _compute_record_sizes(spark, data_dir, "fk_id2").groupBy("fk_id2")
    by_owner = by_owner.agg(
        count("*").alias("n_records"), approx_sizes.alias("size_bytes")
    )
    quantiles = by_owner.withColumn("pct", lit(list(percentiles)))
    quantiles = quantiles.selectExpr(
        "fk_id2", "n_records", "inline(arrays_zip(pct, size_bytes))"
    )
    return quantiles.select("fk_id2", "pct", "n_records", "size_bytes")
