"""Input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.sources.files import Location

# One sentinel SQL literal per type, chosen to be unlikely to occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-7305803459862347711L",
    "int": "-1893457203",
    "timestamp_ntz": "TIMESTAMP_NTZ '1907-11-23 04:17:29'",
}


class SchemaMismatch(ValueError):
    """Raised when data does not match its declared columns or types."""


@dataclass(frozen=True)
class Table:
    """A Parquet input definition, readable from an explicit path or its default location in a data directory."""

    name: str
    columns: str

    @property
    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        self.check(spark, path)
        return spark.read.schema(self.columns).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, mark_absent: bool = False, **options: str
    ) -> DataFrame:
        """Read a directory (recursively) or a single file as an append-only stream.

        A column missing from a later file is read as null, or as its sentinel from ``absence_marks`` if
        ``mark_absent`` is set.
        """
        schema = StructType.fromDDL(self.columns)
        for name, sentinel in self.absence_marks().items() if mark_absent else ():
            schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
        self.check(spark, path, recursiveFileLookup="true")
        if Location(spark, path).is_file():
            # The streaming file source only accepts a single file as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(path)

    def absence_marks(self) -> dict[str, str]:
        return {
            field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            for field in StructType.fromDDL(self.columns)
        }

    def check(self, spark: SparkSession, path: str, **options: str) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or has an incompatible type at ``path``.

        Spark would otherwise silently read a missing column as nulls.
        """
        try:
            actual_types = dict(spark.read.options(**options).parquet(path).dtypes)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        mismatches = []
        for field in StructType.fromDDL(self.columns):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name)
            if actual is None:
                mismatches.append(f"column {field.name} is missing")
            elif actual != expected and (actual, expected) != ("int", "bigint"):
                mismatches.append(f"column {field.name} is {actual}, not {expected}")
        if mismatches:
            raise SchemaMismatch(
                f"{path} does not hold {self.name}: {'; '.join(mismatches)}"
            )


ANIMAL_LIST_TYPE = "array<struct<animal_id: bigint, zoo_id: bigint, max_calories: int>>"

FOOD_PARCELS = Table(
    "food_parcels",
    """seq bigint, food_id bigint, zoo_id bigint, calories int,
    record_ts timestamp_ntz, arrived_at timestamp_ntz""",
)
ANIMAL_LOG = Table(
    "animal_log",
    """seq bigint, animal_id bigint, deleted boolean, zoo_id bigint, max_calories int,
    record_ts timestamp_ntz, arrived_at timestamp_ntz""",
)
OPENING_FILLS = Table(
    "opening_fills",
    "seq bigint, zoo_id bigint, animal_id bigint, fill int, record_ts timestamp_ntz, log_partition int",
)
# Initial state for a feeder: either the opening_fills log or the totals published by another job.
SAVED_TOTALS = Table(
    "saved_totals",
    "seq bigint, zoo_id bigint, animal_id bigint, fill bigint, record_ts timestamp_ntz",
)
STORED_ROSTERS = Table(
    "stored_rosters",
    f"zoo_id bigint, animals {ANIMAL_LIST_TYPE}, record_ts timestamp_ntz",
)
PAST_OUTCOMES = Table(
    "past_outcomes",
    """seq bigint, food_id bigint, zoo_id bigint, calories int, animal_id bigint, fill int,
    record_ts timestamp_ntz""",
)
TOPIC_DUMP = Table(
    "topic_dump",
    """seq bigint, topic string, log_partition int, log_offset bigint, record_ts timestamp_ntz,
    key_bytes binary, value_bytes binary""",
)
PUBLISHED_DUMP = Table("published_dump", TOPIC_DUMP.columns)
SCHEMA_REGISTRY = Table(
    "schema_registry",
    "subject string, schema_id int, field_names array<string>, schema_json string",
)
WIDE_RECORDS = Table(
    "wide_records",
    """seq bigint, record_key string, record_id bigint, fk_id1 bigint, fk_id2 bigint, fk_id3 bigint,
    str1 string, str2 string, str3 string, str4 string, str5 string, str6 string,
    frs array<bigint>, fts array<bigint>""",
)
