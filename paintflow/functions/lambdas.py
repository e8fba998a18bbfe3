"""Helpers for expressions that run inside Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark re-evaluates an expression for each element in any lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with explicit field names, since Spark may drop aliases inside a lambda."""
    return F.named_struct(
        *(arg for name in fields for arg in (F.lit(name), fields[name]))
    )
