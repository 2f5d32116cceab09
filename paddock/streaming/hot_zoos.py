"""Detect heavy-hitter zoos in the parcel stream, with bounded state regardless of the number of zoos.

The state is a Misra-Gries summary. Each batch's exact counts are merged into it and only the top
``MAX_COUNTERS`` counters are kept. If the summary is full, the smallest counter is subtracted from all of them.
A counter never exceeds the zoo's true count, and underestimates it by at most ``total_rows / MAX_COUNTERS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from paddock.sources.outputs import BATCH, BatchLog
from paddock.sources.tables import FOOD_PARCELS
from paddock.streaming.replay import run_unordered_job
from paddock.streaming.runner import read_unordered_stream, run_stream

MAX_COUNTERS = 2000
# A zoo is reported once it is guaranteed to account for at least 1 / HOT_ZOO_SHARE_DIVISOR of all rows.
HOT_ZOO_SHARE_DIVISOR = 1000

COUNTS_SCHEMA = "zoo_id bigint, est_rows bigint, total_rows bigint"


def run_hot_zoos(
    spark: SparkSession,
    parcels: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> BatchLog:
    """Append a full snapshot of the heavy-hitter zoos to ``hot_zoos`` after each batch.

    Duplicate rows are counted because they contribute to load.
    """
    summary_log = BatchLog(spark, f"{state}/summaries", COUNTS_SCHEMA)
    hot_zoos_log = BatchLog(spark, f"{output}/hot_zoos", COUNTS_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        prior_summary = summary_log.read([batch_id - 1] if batch_id else [])
        total_rows = batch_df.count() + (
            prior_summary.agg(F.max("total_rows")).first()[0] or 0
        )
        counts = batch_df.selectExpr("zoo_id", "1L AS n").unionByName(
            prior_summary.selectExpr("zoo_id", "est_rows AS n")
        )
        top_counts = (
            counts.groupBy("zoo_id")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "zoo_id")
            .limit(MAX_COUNTERS)
        )
        estimate_expr = (
            f"n - IF(count(*) OVER () = {MAX_COUNTERS}, min(n) OVER (), 0) AS est_rows"
        )
        summary_log.append(
            top_counts.selectExpr(
                "zoo_id", estimate_expr, f"{total_rows}L AS total_rows"
            ),
            batch_id,
        )
        hot_zoos_log.append(
            summary_log.read([batch_id]).filter(
                f"est_rows * {HOT_ZOO_SHARE_DIVISOR} >= total_rows"
            ),
            batch_id,
        )

    zoo_id_stream = (
        read_unordered_stream(spark, FOOD_PARCELS, parcels)
        .select("zoo_id")
        .filter("zoo_id IS NOT NULL")
    )
    run_stream(zoo_id_stream, process_batch, output, state, every)
    return hot_zoos_log


def hot_zoos_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of heavy-hitter zoos, with their estimated row counts and the exact total."""
    hot_zoos_log = run_unordered_job(run_hot_zoos, spark, data_dir, FOOD_PARCELS)
    return hot_zoos_log.read(hot_zoos_log.batches()[-1:]).drop(BATCH)
