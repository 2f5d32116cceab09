"""Readers that deserialize and validate each topic's framed records.

Each reader takes rows with ``topic``, ``key_bytes`` and ``value_bytes``, filters to its topic and adds the
typed fields and a ``reason`` column, which is null for valid records and holds the rejection reason otherwise.
"""

from pyspark.sql import DataFrame

from paddock.operators.allocation import ANIMAL_KEY_COLUMNS
from paddock.operators.changelog import deduplicate_log
from paddock.operators.records import (
    integer_record_schema,
    unframe,
    unframe_integers,
    unframe_topic,
)
from paddock.plans.inputs import ANIMAL_KEY, ANIMAL_VALUES, OUTCOME_FIELDS
from paddock.sources.registry import Registry
from paddock.sources.tables import TOPIC_DUMP

INVALID_RECORDS_SCHEMA = f"{TOPIC_DUMP.columns}, reason string"

_KEY_ERROR_REASON = "concat('key_', key_fault)"
_VALUE_ERROR_REASON = "concat('value_', value_fault)"
_NULL_KEY_REASON = "IF(key_bytes IS NULL, 'null_key', NULL)"
_NULL_VALUE_REASON = "IF(value_bytes IS NULL, 'null_value', NULL)"


def get_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NULL")


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records in raw form, with their rejection reason."""
    return deduplicate_log(
        records.filter("reason IS NOT NULL").select(*TOPIC_DUMP.names, "reason")
    )


def validate_required_fields(
    records: DataFrame, *fields: str, unless: str = "false"
) -> DataFrame:
    """Mark records missing any of ``fields`` as invalid, except those matching the SQL predicate ``unless``."""
    null_checks = (
        f"IF({name} IS NULL AND NOT {unless}, 'no_{name}', NULL)" for name in fields
    )
    return records.selectExpr(
        "* EXCEPT (reason)", _coalesce_reasons("reason", *null_checks)
    )


def read_values(
    dump: DataFrame, registry: Registry, topic: str, *fields: str
) -> DataFrame:
    """Read a topic as independent events. Keys are ignored and null values are marked invalid."""
    decoded = unframe_integers(
        dump.filter(dump["topic"] == topic), registry, topic, value=fields
    )
    reason = _coalesce_reasons(_NULL_VALUE_REASON, _VALUE_ERROR_REASON)
    return decoded.selectExpr(
        *dump.columns, "value_schema_id AS schema_id", "value.*", reason
    )


def read_changelog(
    dump: DataFrame,
    registry: Registry,
    topic: str,
    key_fields: tuple,
    value_fields: tuple,
) -> DataFrame:
    """Read a topic as keyed upserts and deletes. A null value is a tombstone and is marked ``deleted``."""
    decoded = unframe_integers(
        dump.filter(dump["topic"] == topic),
        registry,
        topic,
        key=key_fields,
        value=value_fields,
    )
    reason = _coalesce_reasons(_NULL_KEY_REASON, _KEY_ERROR_REASON, _VALUE_ERROR_REASON)
    return decoded.selectExpr(
        *dump.columns, "key.*", "value_bytes IS NULL AS deleted", "value.*", reason
    )


def read_animal_changelog(dump: DataFrame, registry: Registry) -> DataFrame:
    return read_changelog(dump, registry, "animals", ANIMAL_KEY, ANIMAL_VALUES)


def read_saved_totals(dump: DataFrame, registry: Registry) -> DataFrame:
    """Read the ``fills`` topic. A valid record with a null ``fill`` is a tombstone for its key."""
    records = read_changelog(dump, registry, "fills", ANIMAL_KEY_COLUMNS, ("fill",))
    return validate_required_fields(
        validate_required_fields(records, *ANIMAL_KEY_COLUMNS), "fill", unless="deleted"
    )


def read_outcomes(dump: DataFrame, registry: Registry) -> DataFrame:
    """Read the ``outcomes`` topic, resolving fields by position.

    A legacy schema swaps the names of the second and third fields, although its producer wrote the zoo first
    like every other producer. Records with that schema are marked ``repaired``.
    """
    target_schema = integer_record_schema(OUTCOME_FIELDS)
    schemas = registry.versions("outcomes-value")
    compatible = [
        schema for schema in schemas if len(schema.field_names) == len(target_schema)
    ]
    schemas_by_id = {
        s.schema_id: (
            target_schema if s in compatible else integer_record_schema(s.field_names)
        )
        for s in schemas
    }
    decoded = unframe(
        dump.filter("topic = 'outcomes'"), "value", schemas_by_id, target_schema
    )
    schema_id = decoded["value_schema_id"]
    flags = {
        "repaired": schema_id.isin(
            [s.schema_id for s in compatible if s.field_names[1] == "calories"]
        ),
        "_readable": schema_id.isin([s.schema_id for s in compatible]),
    }
    reason = _coalesce_reasons(
        _NULL_VALUE_REASON,
        _VALUE_ERROR_REASON,
        "IF(_readable, NULL, 'wrong_field_count')",
    )
    return decoded.withColumns(flags).selectExpr(
        *dump.columns, "value.*", "repaired", reason
    )


def read_messages(
    dump: DataFrame, registry: Registry, topic: str, *, needs_key: bool
) -> DataFrame:
    """Read a topic into ``key`` and ``value`` structs that may contain strings and arrays. Null values are valid."""
    decoded = unframe_topic(dump.filter(dump["topic"] == topic), registry, topic)
    reason = _coalesce_reasons(
        _NULL_KEY_REASON if needs_key else "NULL",
        _KEY_ERROR_REASON,
        _VALUE_ERROR_REASON,
    )
    return decoded.selectExpr(*dump.columns, "key", "value", reason)


def read_rosters(dump: DataFrame, registry: Registry) -> DataFrame:
    """Read the ``rosters`` topic as a ``zoo_id`` and its full ``animals`` array, which is null for a tombstone."""
    messages = read_messages(dump, registry, "rosters", needs_key=True)
    return validate_required_fields(
        messages.select(*dump.columns, "key.zoo_id", "value.animals", "reason"),
        "zoo_id",
    )


def _coalesce_reasons(*reasons: str) -> str:
    return f"coalesce({', '.join(reasons)}) AS reason"
