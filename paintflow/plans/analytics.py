"""Production flow and quality analytics over the full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paintflow.analytics import clusters, defect_patterns, flow, inspection_context
from paintflow.analytics.defect_classes import classify_defects
from paintflow.analytics.defect_factors import fit_factor_multipliers
from paintflow.analytics.defect_tracking import defect_changes
from paintflow.analytics.exit_forecast import forecast_time_to_exit
from paintflow.analytics.last_day import last_day_features
from paintflow.analytics.occupancy import hourly_occupancy
from paintflow.analytics.production import daily_production
from paintflow.analytics.repair_risk import score_repairs
from paintflow.analytics.root_causes import trace_root_causes
from paintflow.analytics.trends import filter_known_bodies, trend_alerts
from paintflow.analytics.unlinked import recover_inspections
from paintflow.jobs.tables import AREA_OCCUPANCY, DAILY_PRODUCTION, POSITION_HISTORY
from paintflow.operators.defects import summarize_inspections
from paintflow.operators.frames import body_events, decode_frames, prefilter_body_frames
from paintflow.plans.plant import AS_OF, FEED_START, MONTH_START, PlantTables


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of vehicle ids at each position, with validity intervals."""
    plant = PlantTables(spark, data_dir)
    with plant.trial_store().run("position_history") as run:
        return run.replace(POSITION_HISTORY, flow.position_stays(plant.body_events))


def area_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and maximum dwell time per process area."""
    return flow.area_dwell_times(vehicle_area_paths(spark, data_dir))


def vehicle_area_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's path through the process areas, one row per visit."""
    plant = PlantTables(spark, data_dir)
    events = decode_frames(
        prefilter_body_frames(plant.source("tag_frames")), plant.routes
    )
    return flow.area_visits(body_events(events), plant.positions)


def position_at_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last station and conveyor position as of each inspection."""
    plant = PlantTables(spark, data_dir)
    return inspection_context.position_at_inspection(
        plant.inspections, plant.passes, plant.body_events, plant.positions
    )


def pre_inspection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vehicle features from the 24 hours before each inspection, with its defect count."""
    plant = PlantTables(spark, data_dir)
    return last_day_features(plant.counted_inspections, plant.passes)


def dwell_defect_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations where longer dwell times correlate with more defects at first inspection."""
    plant = PlantTables(spark, data_dir)
    return inspection_context.dwell_defect_correlation(
        plant.counted_inspections, plant.passes
    )


def route_defect_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare defects by the last five stations a body visited before its first inspection."""
    plant = PlantTables(spark, data_dir)
    return inspection_context.route_defect_comparison(
        plant.counted_inspections, plant.passes
    )


def held_bodies(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Find stalled bodies that have not exited a day after their last checkpoint."""
    plant = PlantTables(spark, data_dir)
    return flow.held_bodies(plant.passes, plant.vehicle_positions, now)


def rework_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bodies that returned to a previously visited station."""
    return flow.rework_loops(PlantTables(spark, data_dir).passes)


def remaining_time_to_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a body's remaining time in the shop and its exit probability, per station."""
    return forecast_time_to_exit(PlantTables(spark, data_dir).passes)


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 transit times between consecutive stations."""
    return flow.transit_percentiles(PlantTables(spark, data_dir).passes)


def approx_distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct body count per station by day, by month and overall."""
    return flow.estimate_distinct_bodies(PlantTables(spark, data_dir).passes)


def defect_type_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defect classes by frequency per model, with cumulative shares."""
    plant = PlantTables(spark, data_dir)
    return defect_patterns.class_pareto(plant.details, plant.named_headers)


def defect_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of defect locations per station and tunnel to reveal recurring hotspots."""
    plant = PlantTables(spark, data_dir)
    return defect_patterns.heatmap(plant.details, plant.inspections)


def defect_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby defects within each inspection."""
    return clusters.cluster_defects(PlantTables(spark, data_dir).details)


def predict_repair(
    spark: SparkSession, data_dir: str, train_before: datetime = MONTH_START
) -> DataFrame:
    """Train on inspections before ``train_before`` and predict repair probability for later ones."""
    plant = PlantTables(spark, data_dir)
    return score_repairs(plant.inspections, plant.details, train_before)


def classify_defect_type(
    spark: SparkSession, data_dir: str, train_before: datetime = MONTH_START
) -> DataFrame:
    """Train on manually labelled defects before ``train_before`` and classify later defects."""
    plant = PlantTables(spark, data_dir)
    return classify_defects(plant.details, plant.inspections, train_before)


def defect_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how model, colour, tunnel and cycle each affect defects, controlling for the rest."""
    return fit_factor_multipliers(PlantTables(spark, data_dir).counted_inspections)


def trace_defect_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the stations, carriers and periods most likely to have caused excess defects."""
    plant = PlantTables(spark, data_dir)
    return trace_root_causes(plant.details, plant.inspections, plant.passes)


def hourly_area_occupancy(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FEED_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Write and return hourly occupancy snapshots per process area, with the vehicle mix."""
    plant = PlantTables(spark, data_dir)
    snapshots = hourly_occupancy(
        plant.events, plant.positions, plant.orders, start, end
    )
    with plant.trial_store().run("area_occupancy") as run:
        return run.replace(AREA_OCCUPANCY, snapshots)


def track_defects_across_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed, persisting and new defects between consecutive inspections of a body."""
    plant = PlantTables(spark, data_dir)
    return defect_changes(plant.inspections, plant.details, plant.source("model_map"))


def daily_production_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily starts, completions, work in progress, lead time and yield by body type."""
    plant = PlantTables(spark, data_dir)
    with plant.trial_store().run("daily_production") as run:
        return run.replace(
            DAILY_PRODUCTION, daily_production(plant.passes, plant.inspections)
        )


def defect_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per model and day, whether the past week's defects deviate from the prior four weeks."""
    plant = PlantTables(spark, data_dir)
    matched_inspections = filter_known_bodies(plant.inspections, plant.passes)
    return trend_alerts(
        summarize_inspections(
            matched_inspections, plant.details, plant.source("model_map")
        )
    )


def recover_unlinked_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bodies to inspections that the quality mart drops due to a padded or unread serial."""
    plant = PlantTables(spark, data_dir)
    return recover_inspections(plant.inspections, plant.passes)
