"""Input validation rules and loaders shared by all jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from paddock.functions.sizes import varint_sort_key_sql
from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import to_signed_deltas, latest_per_key
from paddock.operators.scans import MIN_LONG
from paddock.operators.screening import RowValidator
from paddock.sources.tables import ANIMAL_LOG, FOOD_PARCELS, WIDE_RECORDS

PARCEL_FIELDS = ("food_id", "zoo_id", "calories")
ANIMAL_KEY = ("animal_id",)
ANIMAL_VALUES = ("zoo_id", "max_calories")
ANIMAL_FIELDS = (*ANIMAL_KEY, *ANIMAL_VALUES)
OUTCOME_FIELDS = (*PARCEL_FIELDS, "animal_id", "fill")
WIDE_FIELDS = (
    "record_id",
    "fk_id1",
    "fk_id2",
    "fk_id3",
    *(f"str{n}" for n in range(1, 7)),
    "frs",
    "fts",
)

PARCEL_VALIDATOR = RowValidator(no_zoo="zoo_id IS NULL", no_calories="calories IS NULL")
CHANGELOG_VALIDATOR = RowValidator(
    no_animal_id="animal_id IS NULL",
    no_zoo="NOT deleted AND zoo_id IS NULL",
    no_max_calories="NOT deleted AND max_calories IS NULL",
)
# Outcomes use animal id -1 as the sentinel for a discarded parcel, so the feeder rejects negative ids.
FEEDER_VALIDATOR = RowValidator(
    **CHANGELOG_VALIDATOR.faults, negative_animal_id="animal_id < 0"
)
# Upper bound of a key-value store's range scan over a zoo's animals. In byte order, most negative ids are in range.
LAST_SCANNED_ID = 2**31 - 1
OUTSIDE_SCAN_RANGE = (
    f"{varint_sort_key_sql('animal_id')} > {varint_sort_key_sql(str(LAST_SCANNED_ID))}"
)
KEY_BYTES_VALIDATOR = RowValidator(
    **CHANGELOG_VALIDATOR.faults, past_the_scan=OUTSIDE_SCAN_RANGE
)
WIDE_RECORD_VALIDATOR = RowValidator(
    null_field=" OR ".join(f"{name} IS NULL" for name in WIDE_FIELDS),
    null_list_element="exists(concat(frs, fts), element -> element IS NULL)",
)


def load_parcels(spark: SparkSession, data_dir: str, *extra_exprs: str) -> DataFrame:
    """Load valid parcels with ``seq``, ``zoo_id``, ``calories`` and the SQL expressions in ``extra_exprs``."""
    parcels = PARCEL_VALIDATOR.passed(FOOD_PARCELS.load(spark, data_dir))
    return parcels.selectExpr("seq", "zoo_id", "calories", *extra_exprs)


def load_changelog(spark: SparkSession, data_dir: str, *extra_exprs: str) -> DataFrame:
    """Load valid upserts and deletes from the animal log, adding the SQL expressions in ``extra_exprs``."""
    return changelog(ANIMAL_LOG.load(spark, data_dir), *extra_exprs)


def load_feeder_animals(
    spark: SparkSession, data_dir: str, *extra_exprs: str
) -> DataFrame:
    return get_feeder_animals(ANIMAL_LOG.load(spark, data_dir), *extra_exprs)


def load_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide records that are valid for encoding."""
    return WIDE_RECORD_VALIDATOR.passed(WIDE_RECORDS.load(spark, data_dir))


def changelog(animal_log: DataFrame, *extra_exprs: str) -> DataFrame:
    return CHANGELOG_VALIDATOR.passed(animal_log).selectExpr(
        "seq", "deleted", *ANIMAL_FIELDS, *extra_exprs
    )


def get_feeder_animals(
    animal_log: DataFrame, *extra_exprs: str, screen: RowValidator = FEEDER_VALIDATOR
) -> DataFrame:
    """Return the valid upserts in the animal log. Deletes are ignored: the feeder never removes an animal from a zoo."""
    return (
        screen.passed(animal_log)
        .filter("NOT deleted")
        .selectExpr("seq", *ANIMAL_FIELDS, *extra_exprs)
    )


def get_feeder_rejects(
    parcels: DataFrame, animal_log: DataFrame, screen: RowValidator = FEEDER_VALIDATOR
) -> DataFrame:
    """Return the invalid rows from both feeder inputs, with their ``source`` and rejection ``reason``."""
    invalid_parcels = PARCEL_VALIDATOR.rejected(parcels).withColumn(
        "source", lit("parcels")
    )
    invalid_animals = screen.rejected(animal_log).withColumn("source", lit("animals"))
    return invalid_parcels.unionByName(
        invalid_animals, allowMissingColumns=True
    ).distinct()


def to_roster_deltas(animal_log: DataFrame, paired: bool = False) -> DataFrame:
    """Convert an animal changelog to signed deltas: removals from and additions to zoo rosters."""
    return to_signed_deltas(animal_log, ANIMAL_KEY, ANIMAL_VALUES, paired)


def get_current_totals(saved_totals: DataFrame) -> DataFrame:
    """Return the latest saved total per zoo and animal, treating a null ``fill`` as a tombstone."""
    # Totals carried over unchanged by a previous run have a null seq, so order them first.
    sequenced_df = saved_totals.withColumn("seq", coalesce("seq", lit(MIN_LONG)))
    return latest_per_key(sequenced_df, ANIMAL_KEY_COLUMNS).filter("fill IS NOT NULL")
