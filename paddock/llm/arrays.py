"""Executor-side NumPy helpers: hashing, ragged arrays and compact binary encoding."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of rows. Empty runs sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each consecutive run into one row of an Arrow binary column."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_binary_column`` into its values and run lengths."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


def to_narrow_binary_column(
    values: np.ndarray, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Pack 64-bit integers like ``to_binary_column``, using the smallest byte width that fits every value."""
    values = values.astype("<u8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return to_binary_column(
        values.view(np.uint8).reshape(-1, 8)[:, :width], np.multiply(lengths, width)
    )


def widened(column: pa.Array | pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    """Unpack ``to_narrow_binary_column`` output to int64. Rows from separate calls may have different byte widths."""
    data, sizes = from_binary_column(column, "u1")
    widths = sizes // np.maximum(lengths, 1)
    values = np.zeros((lengths.sum(), 8), np.uint8)
    for width in np.unique(widths[lengths > 0]):
        width_mask = widths == width
        if width_mask.all():
            values[:, :width] = data.reshape(-1, width)
        else:
            values[np.repeat(width_mask, lengths), :width] = data[
                np.repeat(width_mask, sizes)
            ].reshape(-1, width)
    return values.view("<i8").ravel()


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
