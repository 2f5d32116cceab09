"""Batch jobs that build animal tables and per-zoo rosters from the animal changelog.

An update is modeled as a retraction of the old record followed by an addition of the new one. An update within
a zoo therefore emits two rosters, the first without the animal. A zoo with no animals left keeps an empty roster.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, inline, struct

from paddock.functions.formats import format_roster
from paddock.operators.changelog import (
    changes,
    latest_per_key,
    deduplicate_log,
    versions,
)
from paddock.operators.sets import apply_deltas, collect_sets, collect_sets_as_of
from paddock.plans import inputs
from paddock.plans.inputs import (
    ANIMAL_FIELDS,
    ANIMAL_KEY,
    ANIMAL_VALUES,
    CHANGELOG_VALIDATOR,
)
from paddock.sources.outputs import TableSet, VersionedOutput, publish
from paddock.sources.scratch import materialize, scratch_path
from paddock.sources.tables import ANIMAL_LOG, STORED_ROSTERS


def get_rosters_as_of(deltas: DataFrame, points: DataFrame) -> DataFrame:
    """Add the zoo's ``animals`` as of each (``zoo_id``, ``seq``, ``sign``) point, inclusive."""
    return collect_sets_as_of(
        deltas.withColumn("animals", struct(*ANIMAL_FIELDS)),
        points,
        "zoo_id",
        "animals",
    )


def format_rosters(
    rosters: DataFrame, *keys: str, count: str = "n_animals"
) -> DataFrame:
    """Select the ``keys`` columns, the animal count and the roster formatted as a string."""
    return rosters.select(
        *keys, expr(f"bigint(size(animals)) AS {count}"), format_roster()
    )


def run_roster_history(
    spark: SparkSession, changelog_path: str, output_path: str
) -> TableSet:
    """Publish ``rosters`` (a zoo's full roster after each delta) and ``quarantine`` (rejected records)."""
    raw_changelog = ANIMAL_LOG.read(spark, changelog_path)
    deltas = materialize(
        inputs.to_roster_deltas(inputs.changelog(raw_changelog), paired=True)
    )
    rosters = get_rosters_as_of(deltas, deltas.select("zoo_id", "seq", "sign"))
    return publish(
        spark,
        output_path,
        rosters=rosters,
        quarantine=deduplicate_log(CHANGELOG_VALIDATOR.rejected(raw_changelog)),
    )


def run_roster_snapshot(
    spark: SparkSession, changelog_path: str, output_path: str
) -> TableSet:
    """Publish ``rosters``, the current roster of every zoo that has ever had an animal."""
    changelog = inputs.changelog(ANIMAL_LOG.read(spark, changelog_path))
    elements = _get_current_residents(changelog).unionByName(
        _get_distinct_zoos(changelog), allowMissingColumns=True
    )
    return publish(
        spark, output_path, rosters=collect_sets(elements, "zoo_id", "animals")
    )


def run_animal_versions(
    spark: SparkSession, changelog_path: str, output_path: str
) -> TableSet:
    """Publish ``versions``, the SCD Type 2 history of each animal with ``seq`` validity ranges."""
    changelog = inputs.changelog(ANIMAL_LOG.read(spark, changelog_path))
    return publish(
        spark, output_path, versions=versions(changelog, ANIMAL_KEY, ANIMAL_VALUES)
    )


def run_roster_merge(
    spark: SparkSession, changelog_path: str, stored_path: str, output_path: str
) -> TableSet:
    """Merge a changelog into the ``rosters`` table at ``output_path``, bootstrapped from ``stored_path``.

    Each animal in the changelog is removed from all rosters and, unless deleted, added to its current zoo's roster.
    Other animals are unchanged. ``action`` records the merge result for each zoo, and ``record_ts`` keeps its stored
    value (null for a new zoo). The previous version remains current until the merge completes.
    """
    target = VersionedOutput(spark, output_path)
    previous = STORED_ROSTERS.read(
        spark, target.current().path("rosters") if target.exists() else stored_path
    )
    changelog = inputs.changelog(ANIMAL_LOG.read(spark, changelog_path))

    changelog_ids = changelog.selectExpr("animal_id AS logged_id").distinct()
    stored_animals = _clean_stored_rosters(previous).select(
        "zoo_id", explode("animals").alias("animals")
    )
    stored_animals = stored_animals.join(
        changelog_ids, expr("animals.animal_id = logged_id"), "left"
    )
    # Each row flags whether an element exists before and after the merge. A null element represents the zoo itself.
    membership_dfs = [
        stored_animals.selectExpr(
            "zoo_id", "animals", "true AS before", "logged_id IS NULL AS after"
        ),
        _get_current_residents(changelog).selectExpr(
            "*", "false AS before", "true AS after"
        ),
        previous.selectExpr(
            "zoo_id", "NULL AS animals", "true AS before", "true AS after"
        ),
        _get_distinct_zoos(changelog).selectExpr(
            "*", "NULL AS animals", "false AS before", "true AS after"
        ),
    ]
    elements = (
        reduce(DataFrame.unionByName, membership_dfs)
        .groupBy("zoo_id", "animals")
        .agg(expr("any(before) AS before"), expr("any(after) AS after"))
    )
    action = "CASE WHEN NOT any(before) THEN 'inserted' WHEN every(before = after) THEN 'unchanged' ELSE 'updated' END"
    merged = elements.groupBy("zoo_id").agg(
        expr("sort_array(collect_list(IF(after, animals, NULL))) AS animals"),
        expr(f"{action} AS action"),
    )
    return publish(
        spark,
        output_path,
        rosters=merged.join(previous.select("zoo_id", "record_ts"), "zoo_id", "left"),
    )


def _get_current_residents(changelog: DataFrame) -> DataFrame:
    current = latest_per_key(changelog, ANIMAL_KEY).filter("NOT deleted")
    return current.select("zoo_id", struct(*ANIMAL_FIELDS).alias("animals"))


def _get_distinct_zoos(changelog: DataFrame) -> DataFrame:
    return changelog.filter("NOT deleted").select("zoo_id").distinct()


def _clean_stored_rosters(stored: DataFrame) -> DataFrame:
    """Drop incomplete roster elements and overwrite each element's ``zoo_id`` with that of its parent row."""
    filter_expr = (
        "filter(animals, a -> a.animal_id IS NOT NULL AND a.max_calories IS NOT NULL)"
    )
    animals_expr = f"transform({filter_expr}, a -> struct(a.animal_id AS animal_id, zoo_id, a.max_calories AS max_calories))"
    return stored.selectExpr("zoo_id", f"{animals_expr} AS animals")


def animal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest changelog record for each animal, excluding deleted animals."""
    latest = latest_per_key(
        inputs.load_changelog(spark, data_dir, "record_ts"), ANIMAL_KEY
    )
    return latest.filter("NOT deleted").select(*ANIMAL_FIELDS, "seq", "record_ts")


def animal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each changelog record as an insert, update, move or delete, dropping no-ops."""
    return changes(
        inputs.load_changelog(spark, data_dir), ANIMAL_KEY, ANIMAL_VALUES
    ).selectExpr(
        "seq",
        "animal_id",
        """CASE WHEN new IS NULL THEN 'delete'
                WHEN old IS NULL THEN 'insert'
                WHEN old.zoo_id != new.zoo_id THEN 'move'
                ELSE 'update' END AS kind""",
        "old.zoo_id AS old_zoo_id",
        "old.max_calories AS old_max_calories",
        "new.*",
    )


def animal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each animal with ``seq`` validity ranges."""
    return run_animal_versions(
        spark, ANIMAL_LOG.path(data_dir), scratch_path(spark)
    ).read("versions")


def roster_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each change into a retraction from the animal's old zoo and an addition to its new one."""
    deltas = inputs.to_roster_deltas(inputs.load_changelog(spark, data_dir))
    return deltas.select("seq", "sign", "zoo_id", "animal_id", "max_calories")


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoo's full roster after each delta."""
    published = run_roster_history(
        spark, ANIMAL_LOG.path(data_dir), scratch_path(spark)
    )
    return format_rosters(published.read("rosters"), "seq", "sign", "zoo_id")


def roster_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's current roster."""
    published = run_roster_snapshot(
        spark, ANIMAL_LOG.path(data_dir), scratch_path(spark)
    )
    return format_rosters(published.read("rosters"), "zoo_id")


def roster_commit_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zoo's final roster for every day it changed, as seen by a consumer that commits daily."""
    changelog = inputs.load_changelog(spark, data_dir, "date(arrived_at) AS commit_day")
    deltas = materialize(inputs.to_roster_deltas(changelog, paired=True))
    daily_commits = deltas.groupBy("zoo_id", "commit_day").agg(
        expr("count(*) AS n_steps"), expr("max(seq) AS seq"), expr("1 AS sign")
    )
    rosters = get_rosters_as_of(deltas, materialize(daily_commits)).withColumnRenamed(
        "seq", "last_seq"
    )
    return format_rosters(rosters, "zoo_id", "commit_day", "n_steps", "last_seq")


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored roster entries made stale by the changelog, labelled ``deleted``, ``moved`` or ``cap_changed``."""
    stored = (
        _clean_stored_rosters(STORED_ROSTERS.load(spark, data_dir))
        .select(inline("animals"))
        .distinct()
    )
    latest = latest_per_key(
        inputs.load_changelog(spark, data_dir), ANIMAL_KEY
    ).selectExpr(
        "animal_id",
        "seq",
        *(f"IF(deleted, NULL, {name}) AS current_{name}" for name in ANIMAL_VALUES),
    )
    drift_expr = """CASE WHEN current_zoo_id IS NULL THEN 'deleted'
        WHEN current_zoo_id != zoo_id THEN 'moved'
        WHEN current_max_calories != max_calories THEN 'cap_changed' END"""
    return (
        stored.join(latest, "animal_id")
        .withColumn("drift", expr(drift_expr))
        .filter("drift IS NOT NULL")
    )


def roster_apply_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog's deltas to the stored rosters, matching on the full record.

    A stored record with a stale cap is therefore never removed; ``roster_table_merge`` matches on ``animal_id``.
    """
    deltas = inputs.to_roster_deltas(inputs.load_changelog(spark, data_dir))
    stored = _clean_stored_rosters(STORED_ROSTERS.load(spark, data_dir))
    updated = apply_deltas(
        stored,
        deltas.withColumn("animals", struct(*ANIMAL_FIELDS)),
        "zoo_id",
        "animals",
    )
    return format_rosters(updated, "zoo_id", count="n_elements")


def roster_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into the stored rosters on ``animal_id`` and return each roster with its merge action."""
    paths = (
        ANIMAL_LOG.path(data_dir),
        STORED_ROSTERS.path(data_dir),
        scratch_path(spark),
    )
    merged = format_rosters(
        run_roster_merge(spark, *paths).read("rosters"), "zoo_id", "action"
    )
    return merged.select("zoo_id", "n_animals", "animals", "action")
