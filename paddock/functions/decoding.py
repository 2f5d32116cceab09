"""Vectorized decoding of a column of Avro frames. Malformed input never raises an error."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from copy import copy
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from paddock.functions.encoding import HEADER_BYTES

# Intermediate arrays can be 100x the size of the frames, so limit the bytes decoded per chunk.
_DECODE_CHUNK_BYTES = 1 << 20
# Below this many lists, a vectorized step costs more than looping over each list.
_MIN_VECTORIZED_LISTS = 64


def decode_frame(
    frame: Column | str, writer_schemas: Mapping[int, StructType], wanted: StructType
) -> Column:
    """Decode each frame into a struct of ``schema_id`` and ``record``.

    ``writer_schemas`` maps each accepted schema id to its writer schema. ``wanted`` is the reader schema: its
    fields are resolved by name and are null if the writer schema lacks them. ``record`` is null unless the payload
    is exactly one record of its writer schema; ``schema_id`` is null if the header is missing or invalid.
    """
    arrow_writer_schemas = {
        schema_id: to_arrow_type(schema) for schema_id, schema in writer_schemas.items()
    }
    arrow_reader_schema = to_arrow_type(wanted)

    @arrow_udf(StructType().add("schema_id", IntegerType()).add("record", wanted))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for frames in batches:
            yield from decode_in_chunks(
                frames, arrow_writer_schemas, arrow_reader_schema
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on the result.
    return decode.asNondeterministic()(frame)


def decode_in_chunks(
    frames: pa.Array, writer_schemas: Mapping[int, pa.StructType], wanted: pa.StructType
) -> Iterator[pa.Array]:
    """Run ``decode_frames`` on consecutive chunks of whole frames so memory use does not grow with batch size."""
    sizes = pc.binary_length(frames).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // _DECODE_CHUNK_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(frames)]
    ):
        yield decode_frames(frames[start:end], writer_schemas, wanted)


def decode_frames(
    frames: pa.Array, writer_schemas: Mapping[int, pa.StructType], wanted: pa.StructType
) -> pa.Array:
    """Decode a whole Arrow array of frames. See ``decode_frame`` for the result format."""
    reader = _BatchFrameReader(frames)
    has_header, schema_ids = reader.headers()
    records = [pa.array([], wanted)]
    record_indices = np.full(len(frames), -1)
    for schema_id, schema in writer_schemas.items():
        rows = np.flatnonzero(has_header & (schema_ids == schema_id))
        decoded_fields = {field.name: reader.read(field.type, rows) for field in schema}
        fields = [
            decoded_fields.get(field.name, pa.nulls(len(rows), field.type))
            for field in wanted
        ]
        record_indices[rows] = sum(map(len, records)) + np.arange(len(rows))
        records.append(
            pa.Array.from_buffers(wanted, len(rows), [None], children=fields)
        )
    is_invalid = (record_indices < 0) | reader.broken | (reader.at != reader.end)
    reordered = pa.concat_arrays(records).take(
        pa.array(record_indices, mask=is_invalid)
    )
    return pa.StructArray.from_arrays(
        [pa.array(schema_ids, mask=~has_header), reordered], ["schema_id", "record"]
    )


class _BatchFrameReader:
    """Vectorized reader with one cursor per frame in a batch. Each method reads from all the given rows at once.

    A malformed frame is flagged in ``broken`` and yields placeholder values from then on.
    """

    def __init__(self, frames: pa.Array):
        frames = frames.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = frames.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(frames) + 1, 8 * frames.offset)
        frame_bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        # Pad the buffer so a read just past the last frame stays in bounds; its result is discarded.
        self.data = np.concatenate([frame_bytes, np.zeros(HEADER_BYTES, np.uint8)])
        self.at = bounds[:-1] - bounds[0]
        self.end = bounds[1:] - bounds[0]
        self.broken = np.zeros(len(frames), bool)
        self._last_bytes = np.flatnonzero(self.data < 0x80)

    def headers(self) -> tuple[np.ndarray, np.ndarray]:
        """Consume the headers and return a mask of the frames that have one, along with the schema ids."""
        has_header = (self.end - self.at >= HEADER_BYTES) & (self.data[self.at] == 0)
        schema_ids = (
            self.data[self.at[:, None] + np.arange(1, HEADER_BYTES)].view(">i4").ravel()
        )
        self.at[has_header] += HEADER_BYTES
        return has_header, schema_ids.astype(np.int32)

    def read(self, dtype: pa.DataType, rows: np.ndarray) -> pa.Array:
        if pa.types.is_integer(dtype):
            return pa.array(self._numbers(rows))
        if pa.types.is_struct(dtype):
            return pa.StructArray.from_arrays(
                [self.read(f.type, rows) for f in dtype], fields=list(dtype)
            )
        if pa.types.is_list(dtype):
            return self._arrays(dtype, rows)
        return self._strings(rows)

    def _numbers(self, rows: np.ndarray) -> np.ndarray:
        values, self.at[rows] = self._varints_at(self.at[rows], rows)
        return values

    def _number_runs(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Read the next ``counts`` varints (at least one) from each row, concatenated in row order."""
        parent_rows = np.repeat(rows, counts)
        run_starts = np.cumsum(counts) - counts
        # Each varint starts right after the previous one's final byte, its only byte with no continuation bit.
        idx = np.repeat(
            np.searchsorted(self._last_bytes, self.at[rows]) - run_starts, counts
        ) + np.arange(len(parent_rows))
        starts = np.minimum(
            self._last_bytes.take(idx - 1, mode="clip") + 1, self.end[parent_rows]
        )
        starts[run_starts] = self.at[rows]
        values, ends = self._varints_at(starts, parent_rows)
        self.at[rows] = ends[run_starts + counts - 1]
        return values

    def _varints_at(
        self, starts: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the varints at offsets ``starts`` in frames ``rows`` and return their values and end offsets."""
        zigzag = np.zeros(len(starts), np.uint64)
        pos = starts.copy()
        pending = np.arange(len(starts))
        for shift in range(0, 64, 7):
            byte = self.data[pos[pending]]
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << shift
            pos[pending] += 1
            # The tenth byte of a 64-bit varint can hold only one bit.
            pending = pending[byte > (1 if shift == 63 else 0x7F)]
            if not len(pending):
                break
        limits = self.end[rows]
        self.broken[rows[pending]] = self.broken[rows[pos > limits]] = True
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), np.minimum(
            pos, limits
        )

    def _within_frame(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        self.broken[
            rows[(lengths < 0) | (lengths > self.end[rows] - self.at[rows])]
        ] = True
        return np.where(self.broken[rows], 0, lengths)

    def _strings(self, rows: np.ndarray) -> pa.Array:
        sizes = self._within_frame(rows, self._numbers(rows))
        # View the batch as one binary array whose elements alternate between gaps and the strings to extract.
        offsets = np.concatenate(
            [[0], np.column_stack([self.at[rows], self.at[rows] + sizes]).ravel()]
        )
        self.at[rows] += sizes
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), 2 * len(rows), buffers)
        strings = segments.take(np.arange(1, len(segments), 2))
        try:
            return strings.cast(pa.string())
        except pa.ArrowInvalid:
            raw = strings.to_pylist()
            cleaned = [text.decode(errors="ignore") for text in raw]
            self.broken[
                rows[
                    [text.encode() != original for text, original in zip(cleaned, raw)]
                ]
            ] = True
            return pa.array(cleaned, pa.string())

    def _arrays(self, dtype: pa.ListType, rows: np.ndarray) -> pa.Array:
        row_chunks = [rows[:0]]
        item_chunks = [pa.array([], dtype.value_type)]
        pending = rows
        while len(pending):
            counts = self._numbers(pending)
            # A negative count is followed by the block size in bytes, which is not needed here.
            self._numbers(pending[counts < 0])
            counts = self._within_frame(pending, np.abs(counts))
            pending = pending[counts > 0]
            counts = counts[counts > 0]
            for item_rows, values in self._block(dtype.value_type, pending, counts):
                row_chunks.append(item_rows)
                item_chunks.append(values)
        parent_rows = np.concatenate(row_chunks)
        order = np.argsort(parent_rows, kind="stable")
        offsets = np.append(
            np.searchsorted(parent_rows[order], rows), len(parent_rows)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(item_chunks).take(order), type=dtype
        )

    def _block(
        self, dtype: pa.DataType, rows: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Read the next ``counts`` array items from each row, yielding their row indices and values.

        Integers and all-integer structs are read in bulk. Other item types must be located sequentially.
        """
        if pa.types.is_integer(dtype):
            yield np.repeat(rows, counts), pa.array(self._number_runs(rows, counts))
        elif pa.types.is_struct(dtype) and all(
            pa.types.is_integer(field.type) for field in dtype
        ):
            values = self._number_runs(rows, counts * len(dtype)).reshape(
                -1, len(dtype)
            )
            yield np.repeat(rows, counts), pa.StructArray.from_arrays(
                list(values.T), fields=list(dtype)
            )
        else:
            while len(rows) >= _MIN_VECTORIZED_LISTS:
                yield rows, self.read(dtype, rows)
                has_more = (counts > 1) & ~self.broken[rows]
                rows = rows[has_more]
                counts = counts[has_more] - 1
            if len(rows):
                yield self._located_items(dtype, rows, counts)

    def _located_items(
        self, dtype: pa.DataType, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Scan a few lists for item offsets, then decode and validate the items in bulk, treating each as a frame."""
        skip, bounds = _build_skipper(dtype), []
        for row, count in zip(rows, counts):
            remaining, offsets = self.data[self.at[row] : self.end[row]].tobytes(), [0]
            with suppress(IndexError):
                while len(offsets) <= count and (
                    end := skip(remaining, offsets[-1])
                ) <= len(remaining):
                    offsets.append(end)
            bounds.append(self.at[row] + np.array(offsets))
            self.broken[row] |= len(offsets) <= count
            self.at[row] += offsets[-1]
        parent_rows = np.repeat(rows, [len(offsets) - 1 for offsets in bounds])
        item_reader = copy(self)
        item_reader.at = np.concatenate([offsets[:-1] for offsets in bounds])
        item_reader.end = np.concatenate([offsets[1:] for offsets in bounds])
        item_reader.broken = np.zeros(len(parent_rows), bool)
        values = item_reader.read(dtype, np.arange(len(parent_rows)))
        self.broken[
            parent_rows[item_reader.broken | (item_reader.at != item_reader.end)]
        ] = True
        return parent_rows, values


def _build_skipper(dtype: pa.DataType) -> Callable[[bytes, int], int]:
    """Build a function mapping a well-formed value's start offset to its end offset. It may raise ``IndexError``."""
    child_skippers = [
        _build_skipper(dtype.field(index).type) for index in range(dtype.num_fields)
    ]

    def skip_varint(data: bytes, pos: int) -> int:
        while data[pos] > 0x7F:
            pos += 1
        return pos + 1

    def skip_string(data: bytes, pos: int) -> int:
        size, pos = _read_varint(data, pos)
        return pos + max(size, 0)

    def skip_record(data: bytes, pos: int) -> int:
        for skip_field in child_skippers:
            pos = skip_field(data, pos)
        return pos

    def skip_array(data: bytes, pos: int) -> int:
        count, pos = _read_varint(data, pos)
        while count:
            pos = skip_varint(data, pos) if count < 0 else pos
            for _ in range(abs(count)):
                pos = child_skippers[0](data, pos)
            count, pos = _read_varint(data, pos)
        return pos

    if pa.types.is_nested(dtype):
        return skip_record if pa.types.is_struct(dtype) else skip_array
    return skip_varint if pa.types.is_integer(dtype) else skip_string


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    zigzag = 0
    for shift in range(0, 64, 7):
        byte, pos = data[pos], pos + 1
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    return (zigzag >> 1) ^ -(zigzag & 1), pos
