"""Array expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    explode,
    lit,
    nullif,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import DataType


def priority(value: Column, priority_order: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``priority_order``, or null if absent."""
    return nullif(array_position(lit(list(priority_order)), value), lit(0)).cast("int")


def int_range(first: Column, last: Column) -> Column:
    """Return an inclusive integer range, or null where ``sequence`` would count down."""
    return when(first <= last, sequence(first, last))


def array_sum(values: Column, result_type: DataType | str) -> Column:
    """Sum an array, returning 0 if it is empty and null if it contains a null."""
    return aggregate(values, lit(0).cast(result_type), lambda acc, x: acc + x)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer cannot inline it.

    Downstream filters reuse the result instead of recomputing it, and codegen puts the expression
    in a separate method. This matters because the JVM does not JIT-compile oversized methods.
    """
    return explode(array(value))
