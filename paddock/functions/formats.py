"""Formatting and conversion helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def format_roster(animals_col: str = "animals") -> Column:
    """Format an array of animals as comma-separated ``animal_id:max_calories`` pairs."""
    pairs = f"transform({animals_col}, animal -> concat(animal.animal_id, ':', animal.max_calories))"
    return expr(f"array_join({pairs}, ',')").alias(animals_col)


def distinct_sorted_array(array_col: str) -> Column:
    """Deduplicate a sorted array column. Avoids ``array_distinct``, which is quadratic for structs."""
    return expr(
        f"filter({array_col}, (item, i) -> i = 0 OR item != {array_col}[i - 1])"
    )


def frames_as_hex() -> list[Column]:
    """Hex-encode ``key_bytes`` and ``value_bytes`` as ``key_hex`` and ``value_hex``."""
    return [
        F.hex("key_bytes").alias("key_hex"),
        F.hex("value_bytes").alias("value_hex"),
    ]


def epoch_micros(timestamp: str) -> str:
    """Return SQL converting a ``TIMESTAMP_NTZ`` to epoch microseconds, regardless of the session time zone."""
    return f"bigint(CAST(({timestamp}) - TIMESTAMP_NTZ '1970-01-01' AS decimal(19, 6)) * 1000000)"
