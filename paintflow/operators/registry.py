"""The body registry: one row per body, condensed from the log of station passes.

Passes are first reduced to a *digest* per body. Every part of a digest is a minimum, a maximum or
a sum, so tasks reduce their own passes before the shuffle, and digests of different batches
combine to the same result in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import localize
from paintflow.functions.vehicles import parse_fixed_width, is_body, order_pin
from paintflow.operators.digests import find_changed_keys
from paintflow.schemas import REGISTRY_COLUMNS

# The parts of a digest, each with the function that combines it.
DIGEST_AGGREGATES = {
    "first_seen_at": F.min,
    "last_seen_at": F.max,
    "first_pass": F.min,
    "last_pass": F.max,
    "last_telegram": F.max,
    "last_checkpoint": F.max,
    "station_pass_count": F.sum,
}
# All that matching a body to its order reads of that order.
PIN_COLUMNS = ("project_vehicle_no", "composite_pin_no")
_TELEGRAM_START = min(start for start, _ in rules.TELEGRAM_FIELDS.values())


def body_passes(passes: DataFrame, prefix: str = rules.BODY_PREFIX) -> DataFrame:
    """The passes of real bodies, with ``body_id`` as ``vehicle_id``."""
    return passes.filter(is_body("body_id", prefix)).withColumnRenamed(
        "body_id", "vehicle_id"
    )


def sortable_pass_struct(*columns: str) -> Column:
    """A pass as a struct that sorts by its time and then its id."""
    return F.struct("date_evt", "id", *columns)


def has_telegram() -> Column:
    """Whether a pass's telegram is long enough to carry the body's attributes."""
    return F.length("mds_data") >= rules.TELEGRAM_LENGTH


def build_pass_digests(
    passes: DataFrame,
    prefix: str = rules.BODY_PREFIX,
    checkpoints: Sequence[str] = rules.CHECKPOINT_STATIONS,
) -> DataFrame:
    """Each body's first and last pass, last full telegram, last checkpoint and pass count."""
    width = rules.TELEGRAM_LENGTH - _TELEGRAM_START + 1
    attributes = F.when(has_telegram(), F.substring("mds_data", _TELEGRAM_START, width))
    sighting = sortable_pass_struct("rw_station_id", "body_type")
    telegram = F.when(
        F.col("attributes").isNotNull(), sortable_pass_struct("attributes")
    )
    checkpoint = F.when(
        F.col("rw_station_id").isin(*checkpoints), sortable_pass_struct("rw_station_id")
    )
    return localize(
        body_passes(passes, prefix)
        .withColumn("attributes", attributes)
        .groupBy("vehicle_id")
        .agg(
            # The plain times let a query that needs no more than those aggregate without sorting.
            F.min("date_evt").alias("first_seen_at"),
            F.max("date_evt").alias("last_seen_at"),
            F.min(sighting).alias("first_pass"),
            F.max(sighting).alias("last_pass"),
            F.max(telegram).alias("last_telegram"),
            F.max(checkpoint).alias("last_checkpoint"),
            F.count("*").alias("station_pass_count"),
        )
    )


def combine_digests(first: DataFrame, second: DataFrame) -> DataFrame:
    """The digest of two separate sets of passes, whichever of them is the older."""
    columns = ["vehicle_id", *DIGEST_AGGREGATES]
    both = first.select(*columns).unionByName(second.select(*columns))
    return both.groupBy("vehicle_id").agg(
        *(combine(part).alias(part) for part, combine in DIGEST_AGGREGATES.items())
    )


def add_registry_columns(digests: DataFrame) -> DataFrame:
    """Add the registry's columns to digests. Project numbers are left null."""
    layout = {
        name: (start - _TELEGRAM_START + 1, width)
        for name, (start, width) in rules.TELEGRAM_FIELDS.items()
    }
    columns = {
        "first_rw_station": F.col("first_pass.rw_station_id"),
        "last_rw_station": F.col("last_pass.rw_station_id"),
        "first_body_type": F.col("first_pass.body_type"),
        "last_body_type": F.col("last_pass.body_type"),
        **parse_fixed_width("last_telegram.attributes", layout),
        "retention_checkpoint_station": F.col("last_checkpoint.rw_station_id"),
        "retention_checkpoint_pass_at": F.col("last_checkpoint.date_evt"),
        "project_vehicle_no": F.lit(None).cast("string"),
    }
    return localize(digests.withColumns(columns))


def registry_rows(digests: DataFrame) -> DataFrame:
    """Digests as registry rows, without project numbers."""
    return add_registry_columns(digests).select(*REGISTRY_COLUMNS)


def summarize_passes(passes: DataFrame) -> DataFrame:
    """Registry rows for these passes alone, without project numbers."""
    return registry_rows(build_pass_digests(passes))


def deduplicate_orders_by_pin(
    orders: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Per non-empty ``pin``, the lowest project number and that order's ``details``."""
    return (
        orders.filter(F.col("composite_pin_no") != "")
        .groupBy(F.col("composite_pin_no").alias("pin"))
        .agg(F.min(F.struct("project_vehicle_no", *details)).alias("first_order"))
        .select("pin", "first_order.*")
    )


def changed_pins(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """The PINs that gained or lost an order, as ``vehicle_id``, of which a PIN is the start."""
    sides = (orders.select(*PIN_COLUMNS) for orders in (old_orders, new_orders))
    pins = find_changed_keys(*sides, ["composite_pin_no"]).toDF("vehicle_id")
    return pins.filter(F.col("vehicle_id") != "")


def match_projects(registry: DataFrame, orders: DataFrame) -> DataFrame:
    """Give bodies the number of their project order. A body without an order keeps what it had."""
    numbers = deduplicate_orders_by_pin(orders).withColumnRenamed(
        "project_vehicle_no", "ordered_no"
    )
    return (
        registry.join(numbers, order_pin("vehicle_id") == F.col("pin"), "left")
        .withColumn(
            "project_vehicle_no", F.coalesce("ordered_no", "project_vehicle_no")
        )
        .drop("pin", "ordered_no")
    )


def merge_batch(
    registry: DataFrame, batch: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Merge the summary of newly arrived passes into the registry, trusting arrival order.

    A known body keeps its first sighting, its project number and the ``keep`` columns; its count
    adds up; its checkpoint moves if the batch has one. All else is the batch's, even if that is
    older or null. ``combine_digests`` is the merge that is right under late arrivals.
    """
    from_old = (
        "first_seen_at",
        "first_rw_station",
        "first_body_type",
        "project_vehicle_no",
        *keep,
    )
    known = F.col("old.vehicle_id")
    seen = F.col("new.vehicle_id")

    def merged(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        if name == "station_pass_count":
            return F.coalesce(old + new, old, new)
        if name.startswith("retention_checkpoint"):
            return F.coalesce(new, old)
        return F.when(
            known.isNotNull() if name in from_old else seen.isNull(), old
        ).otherwise(new)

    pairs = registry.alias("old").join(batch.alias("new"), known == seen, "full")
    return pairs.select(*(merged(name).alias(name) for name in batch.columns))
