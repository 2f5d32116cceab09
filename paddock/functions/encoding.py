"""Vectorized encoding of a struct column as Avro frames, one Arrow batch at a time.

A frame is magic byte 0, a big-endian four-byte schema id and one Avro binary record. Records may contain
integers, strings, arrays and nested records. Spark's ``to_avro`` is in a separate package that a cluster may
not have, and encoding varints with column expressions is several times slower than array arithmetic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

HEADER_BYTES = 5

_VARINT_SIZE_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def encode_frame(record: Column, schema_id: int) -> Column:
    """Encode each record as a frame, with fields in struct order. A null record yields a null frame."""
    header = b"\0" + schema_id.to_bytes(4, "big", signed=True)

    @arrow_udf(BinaryType())
    def encode(records: pa.Array) -> pa.Array:
        frames = _concat(header, encode_values(records.drop_null()))
        return pc.replace_with_mask(
            pa.nulls(len(records), pa.binary()), records.is_valid(), frames
        )

    return encode(record)


def encode_values(values: pa.Array) -> pa.BinaryArray:
    """Serialize each value to Avro binary."""
    if values.null_count:
        raise ValueError("a record with a null field or list element cannot be encoded")
    if pa.types.is_integer(values.type):
        return _encode_varints(values)
    if pa.types.is_struct(values.type):
        return _concat(*(encode_values(field) for field in values.flatten()))
    if pa.types.is_list(values.type):
        return _arrays(values)
    string_bytes = values.cast(pa.binary())
    return _concat(_encode_varints(pc.binary_length(string_bytes)), string_bytes)


def _concat(*parts: pa.Array | bytes) -> pa.BinaryArray:
    return pc.binary_join_element_wise(*parts, b"")


def _arrays(lists: pa.ListArray) -> pa.BinaryArray:
    counts = lists.value_lengths()
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    items = pc.binary_join(
        pa.ListArray.from_arrays(offsets, encode_values(lists.flatten())), b""
    )
    # An empty array's zero count also serves as its terminator.
    return _concat(
        _encode_varints(counts), items, pc.if_else(pc.equal(counts, 0), b"", b"\0")
    )


def _encode_varints(values: pa.Array) -> pa.BinaryArray:
    numbers = values.to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    sizes = np.searchsorted(_VARINT_SIZE_THRESHOLDS, zigzag, side="right") + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    shifts = 7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes))
    data = (np.repeat(zigzag, sizes) >> shifts.astype(np.uint64)).astype(
        np.uint8
    ) | 0x80
    data[offsets[1:] - 1] &= 0x7F
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(numbers), buffers).cast(
        pa.binary()
    )
