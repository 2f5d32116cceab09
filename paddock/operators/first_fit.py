"""Assign each parcel to the lowest-id animal in its zoo with enough capacity. See ``allocation`` for the inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paddock.operators.allocation import label_outcomes
from paddock.operators.relay import WAS_OFFERED, feed_by_relay


def first_fit(
    parcels: DataFrame, animals: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Add ``animal_id``, ``fill`` and ``status`` to each parcel. It is discarded only if no animal has capacity."""
    allocations = feed_by_relay(
        parcels.withColumn(WAS_OFFERED, lit(False)), animals, known
    )
    return label_outcomes(allocations, "animal_id IS NOT NULL", WAS_OFFERED).drop(
        WAS_OFFERED
    )
