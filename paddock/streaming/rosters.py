"""Stream the animal changelog, retracting an animal's previous record when it is updated, moved or deleted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import deduplicate_log
from paddock.operators.scans import MIN_LONG, aggregate_as_of, total
from paddock.plans import inputs
from paddock.plans.inputs import ANIMAL_FIELDS, ANIMAL_KEY, CHANGELOG_VALIDATOR
from paddock.plans.rosters import format_rosters, get_rosters_as_of
from paddock.session import run_concurrently
from paddock.sources.outputs import BATCH, BatchLog, KeyedTable
from paddock.sources.scratch import materialize
from paddock.sources.tables import ANIMAL_LIST_TYPE, ANIMAL_LOG
from paddock.streaming.feeding import FEEDER_TABLES, read_feeder_streams
from paddock.streaming.replay import replay
from paddock.streaming.runner import run_in_order

ROSTERS_SCHEMA = f"zoo_id bigint, seq bigint, sign int, animals {ANIMAL_LIST_TYPE}"
ZOO_TOTALS_SCHEMA = "zoo_id bigint, n_animals bigint, total_max_calories bigint, largest_max_calories int"
ENRICHED_PARCELS_SCHEMA = "seq bigint, zoo_id bigint, calories int, n_animals bigint, total_max_calories bigint"


class RosterState:
    """Store each animal's current record as its own row, so a zoo's state never has to fit in a single value.

    The records are stored in two tables, for lookups by animal and by zoo.
    """

    def __init__(self, spark: SparkSession, state: str):
        schema = "seq bigint, deleted boolean, animal_id bigint, zoo_id bigint, max_calories bigint"
        self._table = KeyedTable(
            spark, f"{state}/residents", schema, ANIMAL_KEY, live="NOT deleted"
        )
        self._by_zoo = KeyedTable(
            spark,
            f"{state}/residents_by_zoo",
            schema,
            ANIMAL_KEY_COLUMNS,
            live="NOT deleted",
        )

    def steps(
        self, batch: int, changelog: DataFrame, paired: bool = False
    ) -> DataFrame:
        """Return the roster deltas (removals and additions) for a batch of the changelog."""
        changelog = changelog.withColumn("is_new", lit(True))
        if not self._table.is_empty(before=batch):
            stored_animals = self._table.read(
                before=batch, matching=changelog.select(*ANIMAL_KEY)
            )
            changelog = materialize(
                changelog.unionByName(stored_animals, allowMissingColumns=True)
            )
        return materialize(
            inputs.to_roster_deltas(changelog, paired).filter("is_new").drop("is_new")
        )

    def after_residents(
        self, batch: int, deltas: DataFrame, zoos: DataFrame
    ) -> DataFrame:
        """Return ``deltas`` plus an earlier addition for every animal that was in one of ``zoos`` before the batch."""
        if self._table.is_empty(before=batch):
            return deltas
        stored_animals = self._by_zoo.read(before=batch, matching=zoos.select("zoo_id"))
        additions = stored_animals.selectExpr("*", "1 AS sign", "seq AS since")
        return materialize(deltas.unionByName(additions.select(*deltas.columns)))

    def rosters(self, batch: int, deltas: DataFrame) -> DataFrame:
        """Return the zoo's full roster after each of the batch's deltas, which must be built with ``paired=True``."""
        return get_rosters_as_of(
            self.after_residents(batch, deltas, deltas),
            deltas.select("zoo_id", "seq", "sign"),
        )

    def head_counts(self, batch: int, zoos: DataFrame) -> DataFrame:
        """Return the animal count and total calorie cap for each of ``zoos`` before the batch."""
        animals_by_zoo = self._by_zoo.read(
            before=batch, matching=zoos.select("zoo_id")
        ).groupBy("zoo_id")
        return animals_by_zoo.agg(
            expr("count(*) AS n_animals"),
            expr("sum(max_calories) AS total_max_calories"),
        )

    def save(self, batch: int, deltas: DataFrame) -> None:
        def upsert_latest_deltas(table: KeyedTable) -> None:
            latest = deltas.groupBy(*table.keys).agg(
                F.max(struct("seq", "sign", *ANIMAL_FIELDS)).alias("last")
            )
            table.upsert(latest.selectExpr("last.*", "last.sign < 0 AS deleted"), batch)

        run_concurrently(
            deltas.sparkSession,
            *(
                partial(upsert_latest_deltas, table)
                for table in (self._table, self._by_zoo)
            ),
        )


def run_roster_stream(
    spark: SparkSession,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> BatchLog:
    """Append a zoo's full roster to ``rosters`` after every removal and addition.

    The changelog must arrive in ``seq`` order. Incomplete rows go to ``quarantine``.
    """
    roster_state = RosterState(spark, state)
    rosters = BatchLog(spark, f"{output}/rosters", ROSTERS_SCHEMA)
    quarantine = BatchLog(
        spark, f"{output}/quarantine", f"{ANIMAL_LOG.columns}, reason string"
    )

    def process_batch(batch: int, animals: DataFrame) -> None:
        deltas = roster_state.steps(batch, inputs.changelog(animals), paired=True)
        run_concurrently(
            spark,
            lambda: rosters.append(roster_state.rosters(batch, deltas), batch),
            lambda: quarantine.append(
                deduplicate_log(CHANGELOG_VALIDATOR.rejected(animals)), batch
            ),
            lambda: roster_state.save(batch, deltas),
        )

    run_in_order(
        {"animals": ANIMAL_LOG.stream(spark, animals)},
        process_batch,
        output,
        state,
        every,
    )
    return rosters


def run_zoo_totals(
    spark: SparkSession,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> KeyedTable:
    """Upsert the animal count and the total and largest calorie caps of each changed zoo into ``zoo_totals``."""
    roster_state = RosterState(spark, state)
    totals = KeyedTable(spark, f"{output}/zoo_totals", ZOO_TOTALS_SCHEMA, ["zoo_id"])

    def compute_totals(batch: int, deltas: DataFrame) -> DataFrame:
        by_calorie_cap = roster_state.after_residents(batch, deltas, deltas).groupBy(
            "zoo_id", "max_calories"
        )
        return (
            by_calorie_cap.agg(expr("sum(sign) AS n"))
            .groupBy("zoo_id")
            .agg(
                expr("sum(n) AS n_animals"),
                expr("sum(n * max_calories) AS total_max_calories"),
                expr("max(IF(n > 0, max_calories, NULL)) AS largest_max_calories"),
            )
        )

    def process_batch(batch: int, animals: DataFrame) -> None:
        deltas = roster_state.steps(batch, inputs.changelog(animals))
        run_concurrently(
            spark,
            lambda: totals.upsert(compute_totals(batch, deltas), batch),
            lambda: roster_state.save(batch, deltas),
        )

    run_in_order(
        {"animals": ANIMAL_LOG.stream(spark, animals)},
        process_batch,
        output,
        state,
        every,
    )
    return totals


def run_parcel_enrichment(
    spark: SparkSession,
    parcels: str,
    animals: str,
    output: str,
    state: str,
    *,
    every: str | None = None,
) -> BatchLog:
    """Append each parcel to ``parcels``, enriched with its zoo's animal count and total calorie cap as of its ``seq``."""
    roster_state = RosterState(spark, state)
    enriched = BatchLog(spark, f"{output}/parcels", ENRICHED_PARCELS_SCHEMA)

    def enrich(batch: int, parcels: DataFrame, deltas: DataFrame) -> DataFrame:
        net_changes = deltas.groupBy("zoo_id", "seq").agg(
            expr("sum(sign) AS n_animals"),
            expr("sum(sign * bigint(max_calories)) AS total_max_calories"),
        )
        initial_totals = roster_state.head_counts(batch, parcels).withColumn(
            "seq", lit(MIN_LONG)
        )
        aggregates = {name: total(name) for name in ("n_animals", "total_max_calories")}
        return aggregate_as_of(
            parcels,
            materialize(net_changes.unionByName(initial_totals)),
            ["zoo_id"],
            **aggregates,
        )

    def process_batch(batch: int, parcels: DataFrame, animals: DataFrame) -> None:
        deltas = roster_state.steps(batch, inputs.changelog(animals))
        parcels_with_zoo = parcels.filter("zoo_id IS NOT NULL").select(
            "seq", "zoo_id", "calories"
        )
        run_concurrently(
            spark,
            lambda: enriched.append(enrich(batch, parcels_with_zoo, deltas), batch),
            lambda: roster_state.save(batch, deltas),
        )

    run_in_order(
        read_feeder_streams(spark, parcels, animals),
        process_batch,
        output,
        state,
        every,
    )
    return enriched


def roster_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rosters appended by the streaming job, one per removal or addition."""
    return format_rosters(
        replay(run_roster_stream, spark, data_dir, ANIMAL_LOG).read(),
        "seq",
        "sign",
        "zoo_id",
    )


def zoo_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's latest animal count, total calorie cap and largest calorie cap."""
    return replay(run_zoo_totals, spark, data_dir, ANIMAL_LOG).read()


def parcel_roster_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with its zoo's roster totals as of its arrival."""
    return (
        replay(run_parcel_enrichment, spark, data_dir, *FEEDER_TABLES)
        .read()
        .drop(BATCH)
    )
