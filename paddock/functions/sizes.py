"""Compute encoded sizes and bytewise sort keys without encoding the values.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from paddock.functions.encoding import HEADER_BYTES

# Default broker limit on the combined size of a record's key and value.
MAX_MESSAGE_BYTES = 1024 * 1024


def record_size(df: DataFrame, *fields: str) -> Column:
    """Return the encoded size in bytes of a record of the given ``df`` columns, excluding the frame header."""
    return expr(
        " + ".join(_size(f"`{name}`", df.schema[name].dataType) for name in fields)
    )


def frame_size(df: DataFrame, *fields: str) -> Column:
    return record_size(df, *fields) + HEADER_BYTES


def list_message_size(key: str, count: str, item_bytes: str) -> Column:
    """Return the combined size in bytes of a single-integer key frame and a single-array value frame."""
    return expr(
        f"{2 * HEADER_BYTES} + {_varint_size(key)} + {_array_overhead(count)} + {item_bytes}"
    )


def varint_sort_key(number: str) -> Column:
    """Return a sort key matching the unsigned bytewise order of the number's zigzag varint encoding."""
    return expr(varint_sort_key_sql(number))


def varint_sort_key_sql(number: str) -> str:
    zigzag = f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"

    def byte_sql(index: int) -> str:
        shifted = f"shiftrightunsigned({zigzag}, {7 * index})"
        return f"IF({shifted} BETWEEN 0 AND 127, {shifted}, ({shifted} & 127) | 128)"

    def pack_five_bytes_sql(start: int) -> str:
        return " | ".join(
            f"shiftleft({byte_sql(start + index)}, {32 - 8 * index})"
            for index in range(5)
        )

    return f"named_struct('head', {pack_five_bytes_sql(0)}, 'tail', {pack_five_bytes_sql(5)})"


def _varint_size(number: str) -> str:
    limits = ((size, 1 << (7 * size - 1)) for size in range(1, 10))
    cases = (
        f"WHEN {number} < {limit} AND {number} >= -{limit} THEN {size}L"
        for size, limit in limits
    )
    return f"CASE {' '.join(cases)} WHEN {number} IS NOT NULL THEN 10L END"


def _array_overhead(count: str) -> str:
    return f"IF({count} = 0, 1L, {_varint_size(count)} + 1)"


def _size(value: str, dtype: DataType) -> str:
    match dtype:
        case IntegralType():
            return _varint_size(value)
        case StringType():
            return f"({_varint_size(f'octet_length({value})')} + octet_length({value}))"
        case StructType():
            return " + ".join(
                _size(f"{value}.`{field.name}`", field.dataType) for field in dtype
            )
        case ArrayType():
            overhead = _array_overhead(f"size({value})")
            return f"aggregate({value}, {overhead}, (total, item) -> total + {_size('item', dtype.elementType)})"
    raise TypeError(f"{dtype.simpleString()} cannot be written in a frame")
