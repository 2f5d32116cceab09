"""Incrementally maintain tables from logs that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import latest_per_key
from paddock.plans import inputs
from paddock.sources.outputs import KeyedTable
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS
from paddock.streaming.replay import run_unordered_job
from paddock.streaming.runner import (
    read_unordered_stream,
    run_stream,
    deduplicate_stream,
)

ANIMALS_SCHEMA = "animal_id bigint, zoo_id bigint, max_calories int, seq bigint, record_ts timestamp_ntz, deleted boolean"
PAIRS_SCHEMA = "zoo_id bigint, animal_id bigint, max_calories int, seq bigint"
HOURLY_SUPPLY_SCHEMA = (
    "zoo_id bigint, hour_start timestamp_ntz, n_parcels bigint, total_calories bigint"
)


def upsert_newer(table: KeyedTable, batch: int, rows: DataFrame) -> None:
    """Upsert the latest row for each key, unless the stored row has an equal or higher ``seq``."""
    latest_rows = latest_per_key(rows, table.keys)
    stored_seqs = table.read(
        before=batch, matching=rows.select(*table.keys)
    ).selectExpr(*table.keys, "seq AS stored")
    table.upsert(
        latest_rows.join(stored_seqs, table.keys, "left").filter(
            "stored IS NULL OR seq > stored"
        ),
        batch,
    )


def run_animal_table(
    spark: SparkSession,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> KeyedTable:
    """Apply the changelog's upserts and deletes to the ``animals`` table.

    A delete leaves a tombstone row marked ``deleted``, so that a late-arriving older upsert cannot restore the animal.
    """
    table = KeyedTable(spark, f"{output}/animals", ANIMALS_SCHEMA, inputs.ANIMAL_KEY)
    changelog = inputs.changelog(
        read_unordered_stream(spark, ANIMAL_LOG, animals), "record_ts"
    )
    run_stream(changelog, partial(upsert_newer, table), output, state, every)
    return table


def run_zoo_animal_table(
    spark: SparkSession,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> KeyedTable:
    """Upsert the latest record for each (zoo, animal) pair into the ``pairs`` table. Rows are never deleted."""
    table = KeyedTable(spark, f"{output}/pairs", PAIRS_SCHEMA, ANIMAL_KEY_COLUMNS)
    upserts = inputs.changelog(
        read_unordered_stream(spark, ANIMAL_LOG, animals)
    ).filter("NOT deleted")
    run_stream(upserts, partial(upsert_newer, table), output, state, every)
    return table


def run_hourly_supply(
    spark: SparkSession,
    parcels: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> KeyedTable:
    """Upsert the parcel count and total calories per zoo and event-time hour into ``hours``.

    There is no watermark, so a parcel updates its hourly totals however late it arrives.
    """
    table = KeyedTable(
        spark, f"{output}/hours", HOURLY_SUPPLY_SCHEMA, ["zoo_id", "hour_start"]
    )
    valid_parcels = inputs.PARCEL_VALIDATOR.passed(
        read_unordered_stream(spark, FOOD_PARCELS, parcels)
    ).filter("record_ts IS NOT NULL")
    hour_expr = "make_timestamp_ntz(year(record_ts), month(record_ts), day(record_ts), hour(record_ts), 0, 0)"
    by_zoo_hour = deduplicate_stream(valid_parcels).groupBy(
        "zoo_id", expr(f"{hour_expr} AS hour_start")
    )
    hourly_totals = by_zoo_hour.agg(
        expr("count(*) AS n_parcels"), expr("sum(calories) AS total_calories")
    )
    run_stream(
        hourly_totals,
        lambda batch, updates: table.upsert(updates, batch),
        output,
        state,
        every,
        mode="update",
    )
    return table


def animal_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current animals from the table maintained by the changelog stream."""
    return (
        run_unordered_job(run_animal_table, spark, data_dir, ANIMAL_LOG)
        .read()
        .filter("NOT deleted")
        .drop("deleted")
    )


def zoo_animal_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each (zoo, animal) pair, as used by the feeder."""
    return run_unordered_job(run_zoo_animal_table, spark, data_dir, ANIMAL_LOG).read()


def zoo_hourly_supply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel count and total calories per zoo and hour."""
    return run_unordered_job(run_hourly_supply, spark, data_dir, FOOD_PARCELS).read()
