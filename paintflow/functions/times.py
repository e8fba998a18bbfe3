"""Conversions between instants (``timestamp_ltz``) and plant wall-clock time (``timestamp_ntz``).

Unlike a plain cast between the two types, these do not depend on the session time zone.
``convert_timezone`` is avoided because it repeats the time zone lookup for every row.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.rules import PLANT_ZONE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"\.\d{1,6}"


def to_instant(wall_time: Column | str, zone: str = PLANT_ZONE) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant."""
    wall_time = F.col(wall_time) if isinstance(wall_time, str) else wall_time
    return F.to_utc_timestamp(
        F.timestamp_seconds(wall_seconds_between(wall_clock_epoch(), wall_time)), zone
    )


def to_wall_clock(instant: Column | str, zone: str = PLANT_ZONE) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return wall_clock_epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def wall_clock_epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def localize(df: DataFrame, zone: str = PLANT_ZONE) -> DataFrame:
    """Convert every ``timestamp_ntz`` column to an instant, leaving other columns unchanged."""
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns({name: to_instant(name, zone) for name in ntz_columns})


def instant_literal(instant: datetime) -> Column:
    """Return a ``timestamp_ltz`` literal. Rejects naive datetimes to avoid guessing their zone."""
    if instant.tzinfo is None:
        raise ValueError(f"{instant} has no time zone")
    return F.lit(instant.isoformat()).cast("timestamp_ltz")


def wall_clock_literal(instant: datetime) -> Column:
    """Return the plant's wall-clock time at ``instant`` as a constant column."""
    return to_wall_clock(instant_literal(instant))


def wall_seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two wall-clock times, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds between two instants."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a string like ``2026-05-06T04:00:27.085Z`` as an instant. Other formats yield null."""
    well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}Z\z"
    )
    return F.when(well_formed, text.try_cast("timestamp_ltz"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse a controller's local timestamp as wall-clock time. Other formats yield null.

    Controllers send ``2026-05-06 12:00:27``, or the ``T``-separated form with optional fractional
    seconds and an eight-hour offset. The offset is dropped because its sign is unreliable.
    """
    stripped = F.when(
        text.contains("T"), F.regexp_replace(text, r"[+-]08:00", "")
    ).otherwise(text)
    pattern = rf"\A{_DATE_PATTERN}(?:T{_TIME_PATTERN}(?:{_FRACTION_PATTERN})?| {_TIME_PATTERN})\z"
    return F.regexp_extract(stripped, pattern, 0).try_cast("timestamp_ntz")
