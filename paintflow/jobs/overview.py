"""Incrementally update the live shop-floor overview.

An overview row depends on its position, its process area, its code names and its vehicle's order.
A change to any of these propagates the affected position ids. Only those rows are recomputed, and
only their position id range partitions are rewritten.
"""

from pyspark.sql import DataFrame

from paintflow.functions.vehicles import order_pin
from paintflow.jobs.copies import sync_from_source
from paintflow.jobs.handover import take
from paintflow.jobs.tables import (
    CODE_DICTIONARY,
    LIVE_OVERVIEW,
    ORDER_PINS,
    POSITIONS,
    PROCESS_AREAS,
)
from paintflow.operators.dictionaries import find_renamed_codes, find_keys_using_codes
from paintflow.operators.digests import find_changed_keys
from paintflow.operators.facts import carrier_positions
from paintflow.operators.joins import lookup_join
from paintflow.operators.marts import position_overview
from paintflow.operators.registry import PIN_COLUMNS, changed_pins
from paintflow.sources.store import Run


def update_overview(run: Run, orders: DataFrame) -> None:
    """Update the stored overview to match a full rebuild from stored positions and ``orders``."""

    def find_affected_positions(old: DataFrame, new: DataFrame) -> DataFrame:
        overview = run.read(LIVE_OVERVIEW).select(
            "position_id", order_pin("vehicle_id").alias("pin")
        )
        pins = changed_pins(old, new).toDF("pin").distinct()
        return lookup_join(overview, pins, "pin", "position_id", "left_semi").select(
            "position_id"
        )

    sync_from_source(
        run, ORDER_PINS, orders.select(*PIN_COLUMNS), concerned=find_affected_positions
    )
    if not (changes := take(run, LIVE_OVERVIEW)):
        return
    positions = run.read(POSITIONS, changes.partitions)
    pins = run.read(ORDER_PINS)
    lookups = run.read(PROCESS_AREAS), run.read(CODE_DICTIONARY)
    if changes.partitions is None:
        run.replace(
            LIVE_OVERVIEW,
            position_overview(carrier_positions(positions, pins), *lookups),
        )
        return
    changed_ids = changes.keys(run).select("position_id")
    changed_positions = positions.join(changed_ids.toDF("id"), "id", "left_semi")
    updated_rows = position_overview(
        carrier_positions(changed_positions, pins), *lookups
    )
    unchanged_rows = run.read(LIVE_OVERVIEW, changes.partitions).join(
        changed_ids, "position_id", "left_anti"
    )
    run.replace(
        LIVE_OVERVIEW, unchanged_rows.unionByName(updated_rows), changes.partitions
    )


def positions_with_renamed_codes(
    run: Run, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Return the ids of overview positions that use a code renamed between two dictionaries."""
    renamed_codes = find_renamed_codes(old_codes, new_codes)
    return find_keys_using_codes(run.read(LIVE_OVERVIEW), renamed_codes, "position_id")


def positions_with_changed_areas(
    run: Run, old_areas: DataFrame, new_areas: DataFrame
) -> DataFrame:
    """Return the ids of overview positions whose area's description or sort order changed."""
    versions = (
        areas.drop("created_at", "updated_at") for areas in (old_areas, new_areas)
    )
    changed_areas = (
        find_changed_keys(*versions, ["area_name"]).toDF("process_area").distinct()
    )
    overview = run.read(LIVE_OVERVIEW).select("position_id", "process_area")
    return lookup_join(
        overview, changed_areas, "process_area", "position_id", "left_semi"
    ).select("position_id")
