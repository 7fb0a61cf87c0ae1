"""Exact distinct counts of integers, using one 64-bit bitmap per block of 64 consecutive values.

Group by :func:`block_index`, aggregate with :func:`count_distinct_in_block`, then sum the counts.
There are never more blocks than distinct values. Spark's built-in bitmap aggregates use 4 KB per
block, which is too much for sparse values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftright,
)


def block_index(value: Column) -> Column:
    """Return the index of the block that contains an integer."""
    return shiftright(value, 6)


def count_distinct_in_block(value: Column) -> Column:
    """Count the distinct non-null integers in a group. All must belong to the same block."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    return coalesce(bit_count(bit_or(mask)), lit(0))
