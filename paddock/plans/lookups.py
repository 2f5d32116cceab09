"""Lookup queries over the feeder's animal state, which is keyed by zoo and animal and ignores deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from paddock.functions.formats import format_roster
from paddock.functions.sizes import varint_sort_key
from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import changes, latest_per_key
from paddock.operators.scans import (
    IS_PROBE,
    UNBOUNDED_FRAME,
    aggregate_as_of,
    union_events_and_probes,
    lowest,
    add_running_aggregates,
    total,
)
from paddock.operators.sets import collect_sets
from paddock.plans import inputs
from paddock.plans.inputs import LAST_SCANNED_ID
from paddock.sources.scratch import materialize
from paddock.sources.tables import FOOD_PARCELS, OPENING_FILLS


def zoo_animal_range_lookup(
    spark: SparkSession, data_dir: str, min_id: int = 0, max_id: int = LAST_SCANNED_ID
) -> DataFrame:
    """Return the animals with ids from ``min_id`` to ``max_id`` inclusive for each zoo that receives parcels."""
    upserts = (
        inputs.load_changelog(spark, data_dir).filter("NOT deleted").drop("deleted")
    )
    latest = latest_per_key(
        upserts.filter(col("animal_id").between(min_id, max_id)), ANIMAL_KEY_COLUMNS
    )
    rosters = collect_sets(
        latest.withColumn("animals", struct("animal_id", "max_calories")),
        "zoo_id",
        "animals",
    )
    zoos = (
        FOOD_PARCELS.load(spark, data_dir)
        .select("zoo_id")
        .filter("zoo_id IS NOT NULL")
        .distinct()
    )
    joined = zoos.join(rosters, "zoo_id", "left").withColumn(
        "animals", expr("coalesce(animals, array())")
    )
    return joined.select(
        "zoo_id", expr("bigint(size(animals)) AS n_animals"), format_roster()
    )


def parcel_animals_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with its zoo's animal count, total calorie cap and lowest-id animal as of its arrival."""
    upserts = inputs.load_feeder_animals(spark, data_dir, "deleted")
    cap_changes = changes(upserts, ANIMAL_KEY_COLUMNS, ["max_calories"]).selectExpr(
        "seq",
        "zoo_id",
        "int(old IS NULL) AS joins",
        "bigint(new.max_calories) - coalesce(old.max_calories, 0) AS rise",
        "struct(animal_id, ~seq AS age, new.max_calories) AS animal",
    )
    enriched = aggregate_as_of(
        FOOD_PARCELS.load(spark, data_dir).select("seq", "zoo_id"),
        materialize(cap_changes),
        ["zoo_id"],
        n_animals=total("joins"),
        total_max_calories=total("rise"),
        lead=lowest("animal"),
    )
    first_animal_exprs = [
        "lead.animal_id AS first_animal_id",
        "lead.max_calories AS first_max_calories",
    ]
    return enriched.selectExpr("* EXCEPT (lead)", *first_animal_exprs)


def animal_opening_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's saved total (0 if missing) and remaining calorie capacity."""
    animals = latest_per_key(
        inputs.load_feeder_animals(spark, data_dir), ANIMAL_KEY_COLUMNS
    )
    totals = inputs.get_current_totals(OPENING_FILLS.load(spark, data_dir)).selectExpr(
        *ANIMAL_KEY_COLUMNS, "bigint(fill) AS saved"
    )
    return animals.join(totals, list(ANIMAL_KEY_COLUMNS), "left").selectExpr(
        *ANIMAL_KEY_COLUMNS,
        "max_calories",
        "coalesce(saved, 0) AS fill",
        "saved IS NOT NULL AS has_total",
        "max_calories - coalesce(saved, 0) AS room",
    )


def zoo_first_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's first animal in numeric order and in encoded-key byte order, and whether they differ."""
    animals = latest_per_key(
        inputs.load_feeder_animals(spark, data_dir), ANIMAL_KEY_COLUMNS
    )
    first_animals = animals.groupBy("zoo_id").agg(
        F.min("animal_id").alias("animal_id"),
        min_by("max_calories", "animal_id").alias("max_calories"),
        min_by("animal_id", varint_sort_key("animal_id")).alias("byte_first_animal_id"),
    )
    return first_animals.selectExpr("*", "animal_id != byte_first_animal_id AS differs")


def stale_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale feeder entries for animals that left a zoo, with the number of parcels it has received since.

    A stale animal flagged ``is_first`` is still allocated all of that zoo's food.
    """
    log = inputs.load_changelog(spark, data_dir).filter("animal_id >= 0")
    memberships = (
        inputs.to_roster_deltas(log)
        .groupBy(*ANIMAL_KEY_COLUMNS)
        .agg(expr("max(seq) AS seq"), expr("sum(sign) = 0 AS gone"))
    )
    current_zoo = lowest("IF(gone, NULL, zoo_id)", UNBOUNDED_FRAME)
    feeder_state = materialize(
        add_running_aggregates(
            materialize(memberships),
            ["animal_id"],
            ["zoo_id"],
            current_zoo_id=current_zoo,
        )
    )

    with_counts = add_running_aggregates(
        union_events_and_probes(
            feeder_state, inputs.load_parcels(spark, data_dir).drop("calories")
        ),
        ["zoo_id"],
        ["seq", IS_PROBE],
        n_earlier=total(f"int({IS_PROBE})"),
        n_parcels=total(f"int({IS_PROBE})", UNBOUNDED_FRAME),
        first_id=lowest("animal_id", UNBOUNDED_FRAME),
    )
    return with_counts.filter("gone").selectExpr(
        *ANIMAL_KEY_COLUMNS,
        "current_zoo_id",
        "seq AS left_seq",
        "animal_id = first_id AS is_first",
        "n_parcels - n_earlier AS parcels_since",
    )
