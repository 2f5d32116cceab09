"""Offer each parcel to the first animal in its zoo, which accepts it unless that would exceed its calorie cap.

``parcels`` have ``seq``, ``zoo_id`` and ``calories``; their other columns are passed through. ``animals`` are
upserts with ``seq``, ``zoo_id``, ``animal_id`` and ``max_calories``. None of these may be null, duplicate
rows count once, and an animal row sorts before a parcel with the same ``seq``.

``known`` is the state from previous runs, with one row per zoo and animal: ``fill``, the calories consumed so far;
and, if the animal is already present, its ``max_calories`` and ``cap_seq``, the ``seq`` that set that cap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, min_by, struct

from paddock.operators.capped_fill import fill_to_cap
from paddock.operators.scans import (
    MIN_LONG,
    IS_PROBE,
    Scan,
    union_events_and_probes,
    latest,
    lowest,
    scan_with_slicing,
)
from paddock.operators.slicing import SLICING_COLUMNS, Slicing
from paddock.sources.scratch import materialize

ANIMAL_KEY_COLUMNS = ("zoo_id", "animal_id")

ACCEPTED = "accepted"
OVER_CAPACITY = "over_capacity"
NO_MEMBER = "no_member"
# Sentinel animal_id for the outcome of a discarded parcel.
NO_ANIMAL_ID = -1


def offer_to_first_animal(
    parcels: DataFrame,
    animals: DataFrame,
    known: DataFrame | None = None,
    *,
    rank: Column | None = None,
    time: str | None = None,
) -> DataFrame:
    """Offer each parcel to the first animal among those recorded in its zoo so far.

    Adds ``animal_id``, ``max_calories`` and ``cap_seq`` (all null if the zoo had no animal), ``accepted``, and
    the animal's resulting ``fill``. Animals never leave a zoo. The first animal has the lowest ``animal_id``, or the
    lowest ``rank``, an optional expression over ``animal_id``. ``time`` names a bigint column in both inputs to sort
    by before ``seq``.
    """
    time_columns = [time, "seq"] if time else ["seq"]
    order_columns = [time_columns[0], IS_PROBE, *time_columns[1:]]
    animals = animals.select(*ANIMAL_KEY_COLUMNS, "max_calories", *time_columns)
    slicing = Slicing.plan(
        union_events_and_probes(animals, parcels), ["zoo_id"], order_columns
    )

    # Order the struct fields so that the minimum is the latest row of the first animal.
    rank_fields = [] if rank is None else [rank.alias("rank")]
    recency_fields = [expr(f"~`{name}`") for name in time_columns]
    candidate = struct(
        *rank_fields, "animal_id", *recency_fields, "max_calories", "cap_seq", "fill"
    )
    candidates = _build_candidates(
        animals, known, time_columns, struct(*rank_fields, "animal_id")
    )
    leads = candidates.select("zoo_id", *time_columns, candidate.alias("_lead"))
    if slicing.splits and known is not None:
        leads = materialize(leads)
    return _evaluate_offers(parcels, leads, slicing, lowest("_lead"))


def _build_candidates(
    animals: DataFrame, known: DataFrame | None, time_columns: list[str], rank: Column
) -> DataFrame:
    """Return the animal upserts with their initial fill, preceded in time by each zoo's first animal in ``known``."""
    upserts = animals.withColumn("cap_seq", col("seq"))
    if known is None:
        return upserts.withColumn("fill", expr("0L"))
    animal_slicing = Slicing.plan(upserts, ANIMAL_KEY_COLUMNS)
    upserts = animal_slicing.lookup(
        animal_slicing.arrange(upserts), known.select(*ANIMAL_KEY_COLUMNS, "fill")
    ).drop(*SLICING_COLUMNS)
    previous_leads = (
        known.filter("max_calories IS NOT NULL")
        .groupBy("zoo_id")
        .agg(
            min_by(struct("animal_id", "max_calories", "cap_seq", "fill"), rank).alias(
                "_first"
            )
        )
        .select(
            "zoo_id", "_first.*", *(lit(MIN_LONG).alias(name) for name in time_columns)
        )
    )
    return upserts.unionByName(previous_leads)


def offer_to_lead_animals(parcels: DataFrame, leads: DataFrame) -> DataFrame:
    """Like ``offer_to_first_animal``, but each row of ``leads`` sets the animal to feed from its ``seq`` onward.

    A null ``animal_id`` leaves the zoo without a lead animal. An animal that becomes the lead again retains its fill.
    """
    lead_expr = "struct(animal_id, max_calories, seq AS cap_seq, 0L AS fill) AS _lead"
    leads = leads.selectExpr("zoo_id", "seq", lead_expr)
    slicing = Slicing.plan(
        union_events_and_probes(leads, parcels), ["zoo_id"], ["seq", IS_PROBE]
    )
    return _evaluate_offers(parcels, leads, slicing, latest("_lead"))


def _evaluate_offers(
    parcels: DataFrame, leads: DataFrame, slicing: Slicing, lead_scan: Scan
) -> DataFrame:
    parcels_with_lead = scan_with_slicing(
        union_events_and_probes(leads, parcels), slicing, _lead=lead_scan
    ).filter(IS_PROBE)
    lead_columns = [
        f"_lead.{name}" for name in ("animal_id", "max_calories", "cap_seq", "fill")
    ]
    offers = parcels_with_lead.select(
        *parcels.columns, *SLICING_COLUMNS, IS_PROBE, *lead_columns
    )
    evaluated_offers = fill_to_cap(
        offers, slicing, "coalesce(fill, 0)", within=["animal_id"], drop=[IS_PROBE]
    )
    return evaluated_offers.drop("n_accepted")


def offers_to_outcomes(offers: DataFrame) -> DataFrame:
    """Convert offers to the output schema: add ``status``, and use animal id -1 and fill 0 for discarded parcels."""
    return label_outcomes(offers, "accepted", "animal_id IS NOT NULL").drop(
        "accepted", "max_calories", "cap_seq"
    )


def label_outcomes(df: DataFrame, accepted_sql: str, has_animal_sql: str) -> DataFrame:
    """Derive ``status`` from the given SQL predicates, and reset ``animal_id`` and ``fill`` for discarded parcels."""
    rejected_status_sql = f"IF({has_animal_sql}, '{OVER_CAPACITY}', '{NO_MEMBER}')"
    return df.withColumns(
        {
            "animal_id": expr(f"IF({accepted_sql}, animal_id, {NO_ANIMAL_ID})"),
            "fill": expr(f"IF({accepted_sql}, fill, 0)"),
            "status": expr(f"IF({accepted_sql}, '{ACCEPTED}', {rejected_status_sql})"),
        }
    )


def first_only(
    parcels: DataFrame, animals: DataFrame, known: DataFrame | None = None, **ordering
) -> DataFrame:
    """Allocate parcels only to each zoo's first animal, adding ``animal_id``, ``fill`` and ``status``."""
    return offers_to_outcomes(
        offer_to_first_animal(parcels, animals, known, **ordering)
    )


def totals_to_initial_state(totals: DataFrame) -> DataFrame:
    """Convert saved totals to initial state. A saved total does not mark its animal as present."""
    return totals.selectExpr(
        *ANIMAL_KEY_COLUMNS,
        "bigint(NULL) AS max_calories",
        "bigint(NULL) AS cap_seq",
        "bigint(fill) AS fill",
    )


def compute_final_state(animals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the latest cap and fill (null if absent) and ``n_accepted`` for each upserted or fed (zoo, animal) key."""
    upserts = animals.selectExpr(*ANIMAL_KEY_COLUMNS, "max_calories", "seq AS cap_seq")
    accepted_outcomes = outcomes.filter(f"status = '{ACCEPTED}'").select(
        *ANIMAL_KEY_COLUMNS, "fill", "seq"
    )
    return (
        upserts.unionByName(accepted_outcomes, allowMissingColumns=True)
        .groupBy(*ANIMAL_KEY_COLUMNS)
        .agg(
            expr("max_by(max_calories, cap_seq) AS max_calories"),
            expr("max(cap_seq) AS cap_seq"),
            expr("max_by(fill, seq) AS fill"),
            expr("count(seq) AS n_accepted"),
        )
    )
