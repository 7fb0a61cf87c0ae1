"""Comparisons that tolerate rounding error in floating-point means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, try_divide, when

RELATIVE_TOLERANCE = 1e-9


def is_close(
    left: Column, right: Column, tolerance: float = RELATIVE_TOLERANCE
) -> Column:
    """Return whether the values are both null or equal within a relative tolerance. Never null."""
    within_tolerance = (
        F.abs(left - right) <= greatest(F.abs(left), F.abs(right)) * tolerance
    )
    return coalesce(within_tolerance, left.eqNullSafe(right))


def relative_difference(left: Column, right: Column) -> Column:
    """Return the absolute difference over the larger magnitude; 0 if equal, even for two zeros."""
    magnitude = greatest(F.abs(left), F.abs(right))
    return when(left == right, 0.0).otherwise(
        try_divide(F.abs(left - right), magnitude)
    )
