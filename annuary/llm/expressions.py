"""Building blocks for computing over the arrays of one row with built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``body`` mentions it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array, as a double."""
    return aggregate(numbers, lit(0.0), lambda so_far, number: so_far + number)


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of a non-empty array.

    Each pass doubles the stretch that an element covers. Appending to an array instead would take
    quadratic time.
    """

    def widen(totals: Column, step: Column) -> Column:
        reach = F.pow(2.0, step).cast("int")
        return transform(
            totals,
            lambda own, place: own + coalesce(get(totals, place - reach), lit(0)),
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(steps, values, widen)

    return let(numbers, scan)
