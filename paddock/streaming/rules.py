"""Apply a user-defined stateful rule to a stream, persisting its state across batches and restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.changelog import latest_per_key
from paddock.operators.rules import Rule, apply_rule
from paddock.plans.inputs import PARCEL_VALIDATOR
from paddock.plans.loads import LOAD_CALORIES, LoadRule
from paddock.sources.outputs import BATCH, BatchLog, KeyedTable
from paddock.sources.tables import FOOD_PARCELS
from paddock.streaming.replay import replay
from paddock.streaming.runner import run_in_order


def stream_rule(
    stream: DataFrame,
    keys: Sequence[str],
    rule: Rule,
    output: str,
    state: str,
    every: str | None = None,
) -> BatchLog:
    """Run ``apply_rule`` on a stream that arrives in ``seq`` order and append the output to ``results``."""
    if rule.outputs != rule.state:
        raise ValueError(
            "a streamed rule continues from its last output, so that cannot be a report"
        )
    spark = stream.sparkSession
    results = BatchLog(
        spark,
        f"{output}/results",
        f"{stream.drop(*rule.fields).schema.toDDL()}, {rule.outputs}",
    )
    state_table = KeyedTable(
        spark,
        f"{state}/keys",
        f"{stream.select(*keys).schema.toDDL()}, {rule.outputs}",
        keys,
    )

    def process_batch(batch: int, rows: DataFrame) -> None:
        previous_state = (
            None
            if state_table.is_empty(before=batch)
            else state_table.read(batch, matching=rows.select(*keys))
        )
        results.append(apply_rule(rows, keys, ["seq"], rule, previous_state), batch)
        state_table.upsert(latest_per_key(results.read([batch]), keys), batch)

    run_in_order({"rows": stream}, process_batch, output, state, every)
    return results


def run_load_stream(
    spark: SparkSession,
    parcels: str,
    output: str,
    state: str,
    *,
    limit: int = LOAD_CALORIES,
    every: str | None = None,
) -> BatchLog:
    """Pack each zoo's incoming parcels into loads of at most ``limit`` calories."""
    valid_parcels = PARCEL_VALIDATOR.passed(FOOD_PARCELS.stream(spark, parcels)).select(
        "seq", "zoo_id", "calories"
    )
    return stream_rule(valid_parcels, ["zoo_id"], LoadRule(limit), output, state, every)


def keyed_rule_loads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed parcel with its load number and the load's running calorie total."""
    return (
        replay(run_load_stream, spark, data_dir, FOOD_PARCELS)
        .read()
        .drop("calories", BATCH)
    )
