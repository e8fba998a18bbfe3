"""Plans that build the registry, facts, dimensions and marts from source, singly or in one run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs import tables, warehouse
from paintflow.jobs.passes import refresh_registry
from paintflow.jobs.publishing import publish
from paintflow.operators import dimensions, facts
from paintflow.operators.merge import union_all
from paintflow.operators.monitoring import compute_freshness_watermarks
from paintflow.plans.plant import AS_OF, PlantTables
from paintflow.schemas import REGISTRY_COLUMNS
from paintflow.sources.catalog import describe_table

# Plans publish scratch tables, so they use databases separate from the production jobs.
TRIAL_DATABASE = "paintflow_trial"
MARTS_DATABASE = "paintflow_trial_marts"


def rebuild_body_registry(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild the stored registry from the full pass log and return one row per body."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store()
    refresh_registry(store, plant.passes, plant.orders, now, "rebuild")
    return store.read(tables.REGISTRY).select(*REGISTRY_COLUMNS)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    database: str = TRIAL_DATABASE,
) -> DataFrame:
    """Build and publish all twelve warehouse tables and return per-table totals."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store()
    warehouse.refresh_warehouse(
        store, plant.source, now, plant.passes, plant.summary, database
    )
    return warehouse.table_totals(store.latest())


def publish_documented_marts(
    spark: SparkSession, data_dir: str, database: str = MARTS_DATABASE
) -> DataFrame:
    """Publish the three marts and return the catalog metadata for each of their columns."""
    plant = PlantTables(spark, data_dir)
    store = plant.trial_store()
    with store.run("marts") as run:
        mart_dfs = plant.quality_mart, plant.abnormal_mart, plant.overview_mart
        run.replace_all(dict(zip(tables.MARTS, mart_dfs)))
    publish(store, database, tables.MARTS)
    return union_all(
        describe_table(spark, database, mart.name) for mart in tables.MARTS
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Store and return the watermarks for position updates, inspection time and inspection id."""
    plant = PlantTables(spark, data_dir)
    with plant.trial_store().run("source_freshness") as run:
        warehouse.record_freshness(
            run, compute_freshness_watermarks(plant.positions, plant.headers), now
        )
    return run.read(tables.FRESHNESS).drop("updated_at")


def fct_position_current_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with a carrier, classifying each vehicle as project, product or abnormal."""
    return PlantTables(spark, data_dir).carriers


def fct_vehicle_position_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product or project vehicle with its current position."""
    return PlantTables(spark, data_dir).vehicle_positions


def fct_abnormal_vehicle_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions whose carrier holds no product or project vehicle, with the reason."""
    return PlantTables(spark, data_dir).abnormal


def fct_vehicle_defect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspections in the defect summary that have a vehicle id."""
    return facts.build_detection_fact(PlantTables(spark, data_dir).summary)


def fct_vehicle_defect_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join registered bodies to their inspections, keeping uninspected bodies."""
    plant = PlantTables(spark, data_dir)
    return facts.with_inspections(plant.registry, plant.summary)


def dim_process_area(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the process area dimension."""
    return dimensions.process_areas(PlantTables(spark, data_dir).areas, now)


def dim_vehicle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per vehicle from its position, latest inspection and registry record."""
    plant = PlantTables(spark, data_dir)
    return dimensions.build_vehicle_profiles(
        plant.vehicle_positions, plant.named_headers, plant.registry, plant.codes
    )


def mart_vehicle_quality_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered body's inspections with its history, labels and current position."""
    return PlantTables(spark, data_dir).quality_mart


def mart_abnormal_vehicle_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abnormal positions enriched with area, carrier, body, colour and platform names."""
    return PlantTables(spark, data_dir).abnormal_mart


def mart_position_current_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop-floor overview: status, flags and labels for each position with a carrier."""
    return PlantTables(spark, data_dir).overview_mart
