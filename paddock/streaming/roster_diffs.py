"""Derive additions and removals from a stream of published rosters, without the animal changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from paddock.operators.changelog import latest_per_key, deduplicate_log
from paddock.operators.scans import BEFORE_CURRENT_ROW, max_scan, add_running_aggregates
from paddock.plans import topics
from paddock.session import run_concurrently
from paddock.sources.outputs import BATCH, BatchLog, KeyedTable
from paddock.sources.registry import Registry
from paddock.sources.scratch import materialize
from paddock.sources.tables import PUBLISHED_DUMP, SCHEMA_REGISTRY
from paddock.streaming.replay import replay
from paddock.streaming.runner import run_decoded_in_order

DIFFS_SCHEMA = "seq bigint, zoo_id bigint, animal_id bigint, listed_zoo_id bigint, max_calories bigint, sign int"

_LAST_ROSTERS_SCHEMA = """zoo_id bigint, seq bigint,
    animals array<struct<animal_id: bigint, zoo_id: bigint, max_calories: bigint>>"""
_ELEMENT_FIELDS = ("animal_id", "listed_zoo_id", "max_calories")


def run_roster_diffs(
    spark: SparkSession,
    dump: str,
    output: str,
    state: str,
    *,
    registry: str,
    every: str | None = None,
) -> BatchLog:
    """Compare each published roster with its zoo's previous one and append the changed animal records to ``diffs``.

    Rosters must arrive in ``seq`` order. A null value is an empty roster. Invalid and keyless records go to ``quarantine``.
    """
    latest_rosters = KeyedTable(
        spark, f"{state}/rosters", _LAST_ROSTERS_SCHEMA, ["zoo_id"]
    )
    diffs = BatchLog(spark, f"{output}/diffs", DIFFS_SCHEMA)
    quarantine = BatchLog(spark, f"{output}/quarantine", topics.INVALID_RECORDS_SCHEMA)

    def decode(records: DataFrame, schema_registry: Registry) -> dict[str, DataFrame]:
        return {"records": topics.read_rosters(records, schema_registry)}

    def process_batch(batch: int, records: DataFrame) -> None:
        new_rosters = topics.get_valid_records(records).selectExpr(
            "zoo_id", "seq", "animals", "true AS is_new"
        )
        stored_rosters = latest_rosters.read(
            batch, matching=new_rosters.select("zoo_id")
        )
        rosters = materialize(
            deduplicate_log(new_rosters).unionByName(
                stored_rosters, allowMissingColumns=True
            )
        )
        run_concurrently(
            spark,
            lambda: diffs.append(_diff_rosters(rosters), batch),
            lambda: quarantine.append(topics.get_invalid_records(records), batch),
            lambda: latest_rosters.upsert(latest_per_key(rosters, ["zoo_id"]), batch),
        )

    roster_stream = PUBLISHED_DUMP.stream(spark, dump).filter("topic = 'rosters'")
    run_decoded_in_order(
        roster_stream,
        decode,
        Registry(spark, registry),
        process_batch,
        output,
        state,
        every,
    )
    return diffs


def _diff_rosters(rosters: DataFrame) -> DataFrame:
    """Diff consecutive rosters, joining on ``seq`` and comparing per element to avoid skew from hot zoos or long lists."""
    with_previous_seq = add_running_aggregates(
        rosters.drop("animals"),
        ["zoo_id"],
        ["seq"],
        previous=max_scan("seq", BEFORE_CURRENT_ROW),
    ).filter("is_new")
    previous_rosters = with_previous_seq.join(
        rosters.selectExpr("seq AS previous", "animals"), "previous"
    )

    def explode_animals(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "seq",
            "zoo_id",
            inline("animals").alias(*_ELEMENT_FIELDS),
            lit(sign).alias("side"),
        )

    signed_animals = explode_animals(rosters.filter("is_new"), 1).union(
        explode_animals(previous_rosters, -1)
    )
    sign_bounds = signed_animals.groupBy("seq", "zoo_id", *_ELEMENT_FIELDS).agg(
        F.min("side").alias("sign"), F.max("side").alias("other")
    )
    return sign_bounds.filter("sign = other")


def roster_frame_diffs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and removals derived from the published rosters."""
    registry = SCHEMA_REGISTRY.path(data_dir)
    diffs = replay(
        run_roster_diffs,
        spark,
        data_dir,
        PUBLISHED_DUMP,
        topics=["rosters"],
        registry=registry,
    )
    return diffs.read().drop(BATCH)
