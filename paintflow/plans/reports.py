"""Vehicle and paint quality reports, computed directly from the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import reports
from paintflow.operators.defects import filter_by_inspection_time, summarize_inspections
from paintflow.operators.facts import with_inspections
from paintflow.operators.registry import match_projects, summarize_passes
from paintflow.plans.plant import AS_OF, PlantTables, plant_time


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions that have a carrier, by entity type and status."""
    return reports.status_distribution(PlantTables(spark, data_dir).carriers)


def recent_abnormal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently updated abnormal positions."""
    return reports.recent_abnormal_positions(PlantTables(spark, data_dir).abnormal)


def newest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bodies with the latest first-seen timestamps."""
    plant = PlantTables(spark, data_dir)
    # Finding the ids reads only two pass log columns. Fully aggregate just the matching passes.
    recent_ids = reports.newest_bodies(plant.bodies).select(
        F.col("vehicle_id").alias("body_id")
    )
    matched_passes = plant.passes.join(F.broadcast(recent_ids), "body_id", "left_semi")
    return reports.newest_bodies(
        match_projects(summarize_passes(matched_passes), plant.orders)
    )


def uninspected_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered bodies that have no inspection, newest first."""
    plant = PlantTables(spark, data_dir)
    return reports.uninspected_vehicles(plant.bodies, plant.headers)


def missed_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that left the line without an inspection."""
    plant = PlantTables(spark, data_dir)
    return reports.missed_inspections(
        plant.bodies, plant.headers, plant.vehicle_positions, plant.codes
    )


def project_vehicle_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return project vehicles with their order details, current area and latest station pass."""
    plant = PlantTables(spark, data_dir)
    return reports.project_vehicle_details(
        plant.bodies, plant.orders, plant.vehicle_positions
    )


def area_vehicles_and_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles, inspections and defects per current area."""
    plant = PlantTables(spark, data_dir)
    return reports.area_vehicles_and_defects(
        plant.located_vehicles, _enriched_with_counts(plant)
    )


def vehicle_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle with its current position, defects and pass/fail status."""
    plant = PlantTables(spark, data_dir)
    return reports.vehicle_quality_summary(
        plant.located_vehicles, plant.counted_headers
    )


def vehicle_defect_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections and defects per inspected body, flagging reinspected bodies."""
    return reports.vehicle_defect_totals(
        _enriched_with_counts(PlantTables(spark, data_dir))
    )


def inspection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and bodies with and without an inspection in the enriched fact table."""
    plant = PlantTables(spark, data_dir)
    return reports.inspection_coverage(with_inspections(plant.bodies, plant.headers))


def monthly_defect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean defects per inspection by month and body type."""
    return reports.monthly_defect_trend(
        _enriched_with_counts(PlantTables(spark, data_dir))
    )


def recent_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest inspections for each body type."""
    return reports.recent_inspections(
        _enriched_with_counts(PlantTables(spark, data_dir))
    )


def defects_by_model(
    spark: SparkSession,
    data_dir: str,
    start: datetime = plant_time(AS_OF.year, 1, 1),
    end: datetime = plant_time(AS_OF.year + 1, 1, 1),
) -> DataFrame:
    """Count inspections and defects per model name in a time range, by day and overall."""
    plant = PlantTables(spark, data_dir)
    inspections, details = filter_by_inspection_time(
        plant.inspections, plant.details, start, end
    )
    summary = summarize_inspections(inspections, details, plant.source("model_map"))
    return reports.defects_by_model(with_inspections(plant.bodies, summary), start, end)


def defects_by_tunnel_and_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's defects across light tunnels and inspection cycles."""
    group_columns = ["defect_type_name", "tunnel", "cycle_no"]
    return reports.compare_defects(
        _enriched_with_model_names(PlantTables(spark, data_dir)), group_columns
    )


def black_roof_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and roof-only defects between black-roof and other inspections, per model."""
    return reports.black_roof_comparison(
        _enriched_with_model_names(PlantTables(spark, data_dir))
    )


def defect_station_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's defect distribution by body zone."""
    return reports.defects_by_body_zone(
        _enriched_with_model_names(PlantTables(spark, data_dir))
    )


def high_defect_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 inspections by defect count, among those with more than 20 defects."""
    return reports.high_defect_inspections(
        _enriched_with_model_names(PlantTables(spark, data_dir))
    )


def _enriched_with_counts(plant: PlantTables) -> DataFrame:
    """Build the enriched fact table without project numbers or model names."""
    return with_inspections(plant.bodies, plant.counted_headers)


def _enriched_with_model_names(plant: PlantTables) -> DataFrame:
    """Build the enriched fact table without project numbers."""
    return with_inspections(plant.bodies, plant.summary)
