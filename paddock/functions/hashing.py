"""Hash partitioning of integer keys for a partitioned log.

The hash is 32-bit MurmurHash2 of the key's shortest big-endian two's-complement bytes, with the sign bit cleared.
Spark's built-in ``hash`` is MurmurHash3 and would route records to partitions where consumers do not expect them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

LOG_PARTITIONS = 8

# The seed that log producers use, and MurmurHash2's multiplier.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995

_UINT32_MASK = 0xFFFFFFFF


def _multiply_sql(value: str) -> str:
    # The 32-bit words are stored as bigints, so this product cannot overflow.
    return f"((({value}) * {MULTIPLIER}) & {_UINT32_MASK})"


def _xor_shift_sql(value: str, bits: int) -> str:
    return f"({value} ^ shiftright({value}, {bits}))"


def _mix_block(index: int) -> str:
    word = f"shiftrightunsigned(_bytes, {32 * index}) & {_UINT32_MASK}"
    mixed = f"{_multiply_sql('_hash')} ^ {_multiply_sql(_xor_shift_sql(_multiply_sql(word), 24))}"
    return f"IF(_length >= {4 * index + 4}, {mixed}, _hash)"


def with_key_hash(df: DataFrame, key_col: str, name: str) -> DataFrame:
    """Add the hash of ``key_col`` as the int column ``name``. A null key yields a null hash."""
    key_sql = f"bigint(`{key_col}`)"
    length_cases = " ".join(
        f"WHEN shiftright({key_sql}, {8 * n - 1}) IN (0, -1) THEN {n}"
        for n in range(1, 9)
    )
    byte_swapped = " | ".join(
        f"shiftleft(shiftright({key_sql}, {8 * n}) & 255, {56 - 8 * n})"
        for n in range(8)
    )
    tail = "shiftrightunsigned(_bytes, IF(_length > 4, 32, 0))"
    steps = [
        ("_length", f"CASE {length_cases} END"),
        ("_bytes", f"shiftrightunsigned({byte_swapped}, 64 - 8 * _length)"),
        ("_hash", f"{SEED} ^ _length"),
        ("_hash", _mix_block(0)),
        ("_hash", _mix_block(1)),
        ("_hash", f"IF(_length % 4 = 0, _hash, {_multiply_sql(f'_hash ^ {tail}')})"),
        ("_hash", _multiply_sql(_xor_shift_sql("_hash", 13))),
        # The generator blocks predicate pushdown, which would double the filter expression's size at each step.
        (
            name,
            f"explode(array(int({_xor_shift_sql('_hash', 15)} & {_UINT32_MASK >> 1})))",
        ),
    ]
    for column, expression in steps:
        df = df.withColumn(column, expr(expression))
    return df.drop("_length", "_bytes", "_hash")


def with_log_partition(
    df: DataFrame,
    key_col: str,
    n_partitions: int = LOG_PARTITIONS,
    name: str = "log_partition",
) -> DataFrame:
    """Add the partition that ``key_col`` hashes to in a log with ``n_partitions`` partitions."""
    if n_partitions < 1:
        raise ValueError(f"a log has at least one partition, not {n_partitions}")
    return with_key_hash(df, key_col, name).withColumn(name, col(name) % n_partitions)
