"""Convert a changelog of upserts and deletes to a snapshot, changes, signed deltas or version history.

A changelog has key columns, value columns, a ``deleted`` flag and ``seq``, the arrival sequence number. Rows
with the same ``seq`` are duplicates and count once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from paddock.operators.scans import (
    BEFORE_CURRENT_ROW,
    UNBOUNDED_FRAME,
    max_scan,
    latest,
    scan_with_slicing,
    scan_partitioned,
    total,
)
from paddock.operators.slicing import SLICING_COLUMNS, Slicing


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate log records by ``seq``."""
    return log.dropDuplicates(["seq"])


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``seq`` for each key. Deletes are included, so filter them afterwards."""
    non_key_columns = [name for name in log.columns if name not in keys]
    latest_rows = log.groupBy(*keys).agg(
        *(expr(f"max_by(`{name}`, seq) AS `{name}`") for name in non_key_columns)
    )
    return latest_rows.select(*log.columns)


def changes(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Return the rows that change a key's values, with ``old`` and ``new`` structs that are null when absent.

    Each row is compared only with the key's previous row, so A, B, A is three changes. Other columns are preserved.
    """
    return _detect_changes(log, Slicing.plan(log, keys), values).drop(*SLICING_COLUMNS)


def _detect_changes(
    log: DataFrame, slicing: Slicing, values: Sequence[str]
) -> DataFrame:
    rows = log.withColumn("new", when(~col("deleted"), struct(*values)))
    with_previous = scan_with_slicing(
        rows.drop("deleted", *values),
        slicing,
        old=latest("struct(new)", BEFORE_CURRENT_ROW),
    )
    return with_previous.withColumn("old", col("old.new")).filter("NOT old <=> new")


def to_signed_deltas(
    log: DataFrame, keys: Sequence[str], values: Sequence[str], paired: bool = False
) -> DataFrame:
    """Expand each change into a retraction of the old record (``sign`` -1) and an insertion of the new one (1).

    Apply deltas in ``(seq, sign)`` order. Other columns come from the row that caused the delta. With ``paired``,
    ``since`` is the ``seq`` at which the record was inserted, which links a retraction to its insertion.
    """
    slicing = Slicing.plan(log, keys)
    changed = _detect_changes(log, slicing, values)
    since_columns = []
    if paired:
        changed = scan_partitioned(
            changed, slicing, _previous=max_scan("seq", BEFORE_CURRENT_ROW)
        )
        since_columns = [expr("IF(sign > 0, seq, _previous) AS since")]
    deltas_expr = "inline(array(struct(-1 AS sign, old AS _record), struct(1 AS sign, new AS _record)))"
    passthrough_columns = [
        name for name in log.columns if name not in ("deleted", *values)
    ]
    return (
        changed.selectExpr("*", deltas_expr)
        .filter("_record IS NOT NULL")
        .select(*passthrough_columns, "sign", *since_columns, "_record.*")
    )


def versions(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Return each key's SCD Type 2 history, with one row per version valid over ``[valid_from, valid_to)``."""
    slicing = Slicing.plan(log, keys)
    changed = scan_partitioned(
        _detect_changes(log.select(*keys, *values, "seq", "deleted"), slicing, values),
        slicing,
        _previous=max_scan("seq", BEFORE_CURRENT_ROW),
        _n_before=total("int(new IS NOT NULL)", BEFORE_CURRENT_ROW),
        _last=max_scan("seq", UNBOUNDED_FRAME),
    )
    # Each change closes the previous version. A key's last change also emits the current, open-ended version.
    versions_expr = """inline(array(
        named_struct('valid_from', _previous, 'valid_to', seq, '_record', old, 'version_no', _n_before),
        named_struct('valid_from', seq, 'valid_to', NULL, '_record', IF(seq = _last, new, NULL),
                     'version_no', _n_before + 1)))"""
    history = changed.select(*keys, expr(versions_expr)).filter("_record IS NOT NULL")
    return history.select(*keys, "valid_from", "valid_to", "_record.*", "version_no")
