"""Standard vehicle and paint quality reports over the warehouse tables.

``enriched`` is ``fct_vehicle_defect_enriched``; most reports also accept the quality mart.
``vehicles`` has one row per vehicle with the ``current_`` columns, like ``dim_vehicle_profile``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import instant_literal, to_wall_clock
from paintflow.functions.vehicles import indicates_black_roof, order_pin
from paintflow.operators.defects import (
    STATION_COUNT_COLUMNS,
    filter_identified_inspections,
)
from paintflow.operators.dictionaries import with_code_names
from paintflow.operators.dimensions import with_current_position
from paintflow.operators.facts import latest_position_order
from paintflow.operators.joins import anti_join
from paintflow.operators.ordered import top_n, top_n_per_key
from paintflow.operators.registry import deduplicate_orders_by_pin


def status_distribution(carriers: DataFrame) -> DataFrame:
    """Count the positions that have a carrier, by entity type and status."""
    status = F.coalesce("abnormal_type", "entity_type").alias("vehicle_status_code")
    return carriers.groupBy("entity_type", status).agg(
        F.count("*").alias("position_count")
    )


def recent_abnormal_positions(
    abnormal_positions: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most recently updated abnormal positions."""
    return top_n(abnormal_positions, latest_position_order(), limit).select(
        "rank_no",
        "position_id",
        "vehicle_id",
        "carrier_id",
        "abnormal_type",
        "process_area",
        "vehicle_updated_at",
    )


def newest_bodies(registry: DataFrame, limit: int = 10) -> DataFrame:
    """Return the bodies with the most recent ``first_seen_at``."""
    return top_n(registry, [F.desc("first_seen_at"), "vehicle_id"], limit)


def uninspected_vehicles(registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Return registered bodies with no exact match on an inspection serial number, newest first."""
    inspected_ids = summary.select(F.col("serial_number").alias("vehicle_id"))
    return (
        anti_join(registry, inspected_ids, "vehicle_id")
        .select("vehicle_id", "body_type", "first_seen_at", "last_seen_at")
        .orderBy(F.desc("first_seen_at"), "vehicle_id")
    )


def missed_inspections(
    registry: DataFrame, summary: DataFrame, positions: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return bodies that were never inspected and are no longer on the conveyor."""
    excluded_ids = (
        filter_identified_inspections(summary)
        .select("vehicle_id")
        .union(positions.select("vehicle_id"))
    )
    missed = anti_join(registry, excluded_ids, "vehicle_id")
    name_lookups = {"tracking_type_name": ("body", "body_type")}
    history_columns = ("first_rw_station", "last_rw_station", "station_pass_count")
    return with_code_names(missed, dictionary, name_lookups, "vehicle_id").select(
        "vehicle_id",
        *name_lookups,
        *(F.col(name).alias(f"carbody_{name}") for name in history_columns),
    )


def project_vehicle_details(
    registry: DataFrame, orders: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return bodies built for a project order, with order details and current process area."""
    detail_columns = ("project_stage", "block_no", "code_6bit")
    matched = registry.join(
        deduplicate_orders_by_pin(orders, detail_columns),
        order_pin("vehicle_id") == F.col("pin"),
    )
    matched = matched.drop(registry["project_vehicle_no"])
    return with_current_position(matched, positions).select(
        "vehicle_id",
        "project_vehicle_no",
        *detail_columns,
        "current_process_area",
        F.col("last_seen_at").alias("carbody_last_seen_at"),
    )


def area_vehicles_and_defects(vehicles: DataFrame, enriched: DataFrame) -> DataFrame:
    """Count vehicles and defects per current area. Vehicles off the line have a null area.

    Inspections are pre-aggregated per vehicle so that join fan-out cannot inflate the vehicle count.
    """
    measures = {
        "mart_row_count": F.count("*"),
        "inspection_count": F.count("history_id"),
        "total_defects": F.sum("total_defect_count"),
    }
    per_vehicle = enriched.groupBy("vehicle_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return (
        vehicles.join(per_vehicle, "vehicle_id", "left")
        .fillna(0, list(measures))
        .groupBy("current_process_area")
        .agg(
            F.count("*").alias("vehicle_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def vehicle_quality_summary(vehicles: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each vehicle's position, defect count and quality status (passed if zero defects)."""
    totals = (
        filter_identified_inspections(summary)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("inspection_count"),
            F.sum("total_defect_count").alias("total_defect_count"),
        )
    )
    is_defect_free = F.col("total_defect_count") == 0
    quality_status = F.when(is_defect_free, rules.PASSED_LABEL).otherwise(
        rules.FAILED_LABEL
    )
    return (
        vehicles.select(
            "vehicle_id",
            "current_position_id",
            "current_process_area",
            "current_full_rb_code",
            "current_position_updated_at",
        )
        .join(totals, "vehicle_id", "left")
        .fillna(0, ["inspection_count", "total_defect_count"])
        .withColumn("quality_status", quality_status)
    )


def vehicle_defect_totals(enriched: DataFrame) -> DataFrame:
    """Count inspections and defects per inspected body, and flag bodies inspected more than once."""
    return (
        _filter_inspected(enriched)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("detection_count"),
            F.sum("total_defect_count").alias("total_defects"),
            (F.count("*") > 1).alias("is_repeat"),
        )
    )


def inspection_coverage(enriched: DataFrame) -> DataFrame:
    """Count rows and distinct bodies with and without an inspection."""
    return enriched.groupBy("has_defect_record").agg(
        F.count("*").alias("row_count"),
        F.countDistinct("vehicle_id").alias("vehicle_count"),
    )


def monthly_defect_trend(enriched: DataFrame) -> DataFrame:
    """Compute mean defects per inspection, to two decimals, by plant-local month and body type."""
    avg_defects = F.sum("total_defect_count").cast("decimal(20,0)") / F.count("*")
    return (
        _filter_inspected(enriched)
        .groupBy(F.trunc(_plant_day(), "month").alias("plant_month"), "body_type")
        .agg(
            avg_defects.cast("decimal(10,2)").alias("avg_defects"),
            F.count("*").alias("detection_count"),
        )
    )


def defects_by_model(enriched: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Aggregate defects in ``[start, end)`` by model name and day. Model totals have a null day."""
    detect_time = F.col("detect_time")
    group_columns = ["defect_type_name", "plant_day"]
    return (
        enriched.filter(
            (detect_time >= instant_literal(start))
            & (detect_time < instant_literal(end))
        )
        .withColumn("plant_day", _plant_day())
        .groupingSets([group_columns, ["defect_type_name"]], *group_columns)
        .agg(*_defect_measures())
    )


def compare_defects(
    enriched: DataFrame, group_by: Sequence[Column | str], *extra_measures: Column
) -> DataFrame:
    """Compute the inspection count, total and mean defects, and ``extra_measures`` per group."""
    return (
        _filter_inspected(enriched)
        .groupBy(*group_by)
        .agg(*_defect_measures(), *extra_measures)
    )


def black_roof_comparison(enriched: DataFrame) -> DataFrame:
    """Compare black-roof inspections with all other inspections, per model name.

    A black-roof inspection covers only the roof, so only the roof measures are directly comparable.
    """
    roof_column = STATION_COUNT_COLUMNS[rules.ROOF_STATION]
    return compare_defects(
        enriched,
        [
            "defect_type_name",
            indicates_black_roof("defect_black_roof").alias("is_black_roof"),
        ],
        F.sum(roof_column).alias("roof_defects"),
        F.avg(roof_column).alias("mean_roof_defects"),
    )


def defects_by_body_zone(enriched: DataFrame) -> DataFrame:
    """Compute the defect count and share for each of the five body zones, per model name."""
    zone_structs = [
        F.struct(
            F.lit(station).alias("station"),
            F.lit(zone).alias("body_zone"),
            F.sum(STATION_COUNT_COLUMNS[station]).alias("defect_count"),
        )
        for station, zone in rules.BODY_ZONES.items()
    ]
    return (
        _filter_inspected(enriched)
        .groupBy("defect_type_name")
        .agg(
            F.array(*zone_structs).alias("zones"),
            F.sum("total_defect_count").alias("total"),
        )
        .select("defect_type_name", F.inline("zones"), "total")
        .withColumn("defect_share", F.try_divide("defect_count", "total"))
        .drop("total")
    )


def high_defect_inspections(
    enriched: DataFrame, threshold: int = 20, limit: int = 100
) -> DataFrame:
    """Return the top inspections by defect count, among those exceeding ``threshold``."""
    output_columns = (
        "history_id",
        "vehicle_id",
        "defect_type_name",
        "tunnel",
        "detect_time",
    )
    above_threshold = enriched.filter(F.col("total_defect_count") > threshold).select(
        *output_columns, "total_defect_count"
    )
    return top_n(above_threshold, [F.desc("total_defect_count"), "history_id"], limit)


def recent_inspections(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest inspections per body type, excluding rows with a null body type."""
    inspections = _filter_inspected(enriched).filter(F.col("body_type").isNotNull())
    newest_first = [F.desc("detect_time"), F.desc("history_id")]
    return top_n_per_key(inspections, ["body_type"], newest_first, limit).select(
        "body_type",
        "rank_no",
        "history_id",
        "vehicle_id",
        "detect_time",
        "total_defect_count",
        STATION_COUNT_COLUMNS[1],
        STATION_COUNT_COLUMNS[2],
    )


def _filter_inspected(enriched: DataFrame) -> DataFrame:
    return enriched.filter("has_defect_record")


def _plant_day() -> Column:
    return to_wall_clock("detect_time").cast("date")


def _defect_measures() -> list[Column]:
    return [
        F.count("*").alias("inspection_count"),
        F.sum("total_defect_count").alias("total_defects"),
        F.avg("total_defect_count").alias("mean_defects"),
    ]
