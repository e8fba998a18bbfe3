"""Expressions for vehicle ids, flags and fixed-width payloads."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from paintflow import rules


def trimmed_id(column: str) -> Column:
    """Trim spaces from an id, returning null if the result is empty."""
    return F.nullif(F.trim(column), F.lit(""))


def is_body(column: str, prefix: str = rules.BODY_PREFIX) -> Column:
    """Return whether the untrimmed id identifies a real vehicle body rather than a placeholder."""
    return F.col(column).startswith(prefix)


def order_pin(column: str) -> Column:
    """Extract the PIN, the vehicle id prefix used as the join key to project orders."""
    return F.substring(column, 1, rules.PIN_LENGTH)


def is_flag_set(column: str) -> Column:
    """Return whether a one-character flag is set, treating null as false."""
    return F.coalesce(F.col(column).isin(*rules.TRUE_FLAGS), F.lit(False))


def indicates_black_roof(column: str) -> Column:
    """Return whether a model's roof text marks a black-roof inspection, treating null as false."""
    return F.coalesce(F.col(column).contains(rules.BLACK_ROOF_MARKER), F.lit(False))


def parse_fixed_width(
    column: str, layout: Mapping[str, tuple[int, int]]
) -> dict[str, Column]:
    """Split a fixed-width payload into untrimmed fields, keyed by name."""
    return {
        name: F.substring(column, start, width)
        for name, (start, width) in layout.items()
    }


def code_to_label(column: str, labels: Mapping[str | int, str]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    return F.coalesce(
        *(F.when(F.col(column) == code, label) for code, label in labels.items())
    )
