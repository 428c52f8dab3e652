"""Array expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element in a higher-order function."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum.

    The stride doubles on each pass, so the cost is O(n log n), versus O(n^2) for appending to an accumulator.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)


def cumulative_sums(values: Column) -> Column:
    return prefix_scan(values, lambda acc, x: acc + x)
