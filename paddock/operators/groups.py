"""Apply a Python function to each group of sorted rows, for logic that window functions cannot express.

Each group is held in memory, so callers pass slices rather than whole keys. Thousands of small groups
share one Arrow batch, whereas ``applyInArrow`` would send each group separately.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PACKED_COLUMN = "_packed"

_GROUP_START_COLUMN = "_opens_group"


def map_groups(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    *,
    constants: Sequence[str] = (),
    inputs: Sequence[str],
    outputs: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group, adding or replacing the columns in the DDL schema ``outputs``.

    ``func`` is called once per group with one list per column in ``inputs``, preceded by a tuple of the
    first row's ``constants`` if there are any. It returns one tuple per row. Spark cannot prune columns that
    pass through Python, so list those that are no longer needed in ``drop``.
    """
    output_schema = StructType.fromDDL(outputs)
    output_types = {
        field.name: to_arrow_type(field.dataType) for field in output_schema
    }
    passthrough_schema = StructType(
        [
            field
            for field in rows.schema
            if field.name not in {*output_schema.names, *drop}
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _whole_groups(batches):
            group_constants = (
                [zip(*map(to_list, table.select(constants).take(offsets).columns))]
                if constants
                else []
            )
            columns = [to_list(table[name]) for name in inputs]
            results = []
            for (start, end), *constant_args in zip(
                pairwise([*offsets, len(table)]), *group_constants
            ):
                results.extend(
                    func(*constant_args, *(column[start:end] for column in columns))
                )
            for index, (name, arrow_type) in enumerate(output_types.items()):
                column = pa.array([result[index] for result in results], arrow_type)
                table = table.drop_columns(
                    {name} & set(table.column_names)
                ).append_column(name, column)
            yield from table.select(
                [*passthrough_schema.names, *output_schema.names]
            ).to_batches()

    sorted_rows = _sort_within_groups(
        rows, group_columns, order, [*passthrough_schema.names, *constants, *inputs]
    )
    return sorted_rows.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + output_schema.fields)
    )


def pack_groups(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    *,
    constants: Sequence[str],
    inputs: Sequence[str],
    to_bytes: Callable[[pa.Table], bytes] | None = None,
) -> DataFrame:
    """Return one row per group, with its first row's ``constants`` and its sorted ``inputs`` in ``PACKED_COLUMN``.

    This avoids repeating the sort and row conversion on later passes over the groups. Use ``unpack`` to
    deserialize the inputs, unless ``to_bytes`` supplies a custom serializer.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _whole_groups(batches):
            values = table.select(inputs)
            packed = [
                (to_bytes or _to_bytes)(values[start:end])
                for start, end in pairwise([*offsets, len(table)])
            ]
            yield from table.select(constants).take(offsets).append_column(
                PACKED_COLUMN, [packed]
            ).to_batches()

    schema = StructType([rows.schema[name] for name in constants]).add(
        PACKED_COLUMN, "binary"
    )
    return _sort_within_groups(
        rows, group_columns, order, [*constants, *inputs]
    ).mapInArrow(pack_batches, schema)


def unpack(packed: bytes) -> list[list]:
    """Deserialize a ``PACKED_COLUMN`` value into one list per column."""
    return [to_list(column) for column in pa.ipc.open_stream(packed).read_all().columns]


def to_list(column: pa.ChunkedArray) -> list:
    """Convert an Arrow column to a Python list. Integers are converted via NumPy, which is much faster."""
    if not pa.types.is_integer(column.type):
        return column.to_pylist()
    if not column.null_count:
        return column.to_numpy().tolist()
    return np.ma.array(
        column.fill_null(0).to_numpy(), mask=column.is_null().to_numpy()
    ).tolist()


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _sort_within_groups(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Sort each group and flag its first row. The window shuffles only if rows are not yet partitioned by group."""
    is_group_start = (
        row_number().over(Window.partitionBy(*group_columns).orderBy(*order)) == 1
    )
    sorted_rows = rows.withColumn(
        _GROUP_START_COLUMN, is_group_start
    ).sortWithinPartitions(*group_columns, *order)
    return sorted_rows.select(_GROUP_START_COLUMN, *dict.fromkeys(columns))


def _whole_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Realign batches to group boundaries, yielding each table with the start offsets of its groups."""

    def flush(parts: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
        if any(map(len, parts)):
            table = pa.Table.from_batches(parts)
            yield table, pc.indices_nonzero(table[_GROUP_START_COLUMN]).to_pylist()

    buffer = []
    for batch in batches:
        offsets = pc.indices_nonzero(batch[_GROUP_START_COLUMN])
        if len(offsets):
            last_offset = offsets[-1].as_py()
            yield from flush([*buffer, batch[:last_offset]])
            buffer, batch = [], batch[last_offset:]
        buffer.append(batch)
    yield from flush(buffer)
