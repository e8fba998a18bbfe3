"""Data quality and health checks for the sources, the registry and the jobs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.rejects import audit_sources
from paintflow.operators import checks, registry
from paintflow.operators.defects import filter_identified_inspections
from paintflow.operators.devices import declared_total
from paintflow.operators.facts import with_inspections
from paintflow.operators.id_ranges import split_by_arrival
from paintflow.operators.merge import union_all
from paintflow.operators.monitoring import compute_job_health
from paintflow.plans.plant import MONTH_START, PlantTables


def check_registry_invariants(
    spark: SparkSession, data_dir: str, first_run_at: datetime = MONTH_START
) -> DataFrame:
    """Validate timestamps, ids and keys in the full-refresh and incremental registries."""
    return _check_both_registries(
        PlantTables(spark, data_dir), first_run_at, checks.registry_invariants
    )


def check_fill_rates(
    spark: SparkSession, data_dir: str, first_run_at: datetime = MONTH_START
) -> DataFrame:
    """Check that attribute fill rates exceed 90% in the full-refresh and incremental registries."""
    return _check_both_registries(
        PlantTables(spark, data_dir), first_run_at, checks.fill_rates
    )


def check_registry_drift(
    spark: SparkSession, data_dir: str, first_run_at: datetime = MONTH_START
) -> DataFrame:
    """Find incremental registry values that drift due to late passes or truncated telegrams."""
    registries = _build_registries(PlantTables(spark, data_dir), first_run_at)
    return checks.find_registry_drift(registries["incremental"], registries["full"])


def check_attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inspected bodies whose records conflict on body type or colour."""
    plant = PlantTables(spark, data_dir)
    return checks.find_attribute_conflicts(plant.passes, plant.inspections)


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and count source rows that violate a key, not-null or length constraint."""
    plant = PlantTables(spark, data_dir)
    return audit_sources(plant.trial_store(), plant.source)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the sources, registry and fact tables, and report differences."""
    plant = PlantTables(spark, data_dir)

    def count_rows(*dfs: DataFrame) -> DataFrame:
        return union_all(df.agg(F.count("*").alias("rows")) for df in dfs)

    detection_count = count_rows(filter_identified_inspections(plant.headers))
    enriched = with_inspections(plant.bodies, plant.headers).filter("has_defect_record")
    return checks.reconcile(
        {
            "passes_vs_registry": (
                count_rows(registry.body_passes(plant.passes)),
                plant.bodies.select("station_pass_count"),
            ),
            "summary_vs_detection": (count_rows(plant.headers), detection_count),
            "detection_vs_enriched": (detection_count, count_rows(enriched)),
            "carriers_vs_classified": (
                count_rows(plant.carriers),
                count_rows(plant.vehicle_positions, plant.abnormal),
            ),
            "config_vs_positions": (
                declared_total(plant.files("active")),
                count_rows(plant.positions),
            ),
        }
    )


def refresh_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's last success, failure streaks, durations and recent skip rate."""
    return compute_job_health(PlantTables(spark, data_dir).source("refresh_log"))


def _build_registries(
    plant: PlantTables, first_run_at: datetime
) -> dict[str, DataFrame]:
    """Build the registry both as a full refresh and incrementally.

    The incremental version simulates one run at ``first_run_at`` and a second run now. Both
    versions share the same two digests, so the pass log is aggregated only once.
    """
    batches = split_by_arrival(plant.passes, "id", "etl_modify_date", first_run_at)
    digests = [registry.build_pass_digests(passes) for passes in batches]
    return {
        "full": registry.registry_rows(registry.combine_digests(*digests)),
        "incremental": registry.merge_batch(*map(registry.registry_rows, digests)),
    }


def _check_both_registries(
    plant: PlantTables, first_run_at: datetime, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        check(registry_df).select(F.lit(kind).alias("registry_kind"), "*")
        for kind, registry_df in _build_registries(plant, first_run_at).items()
    )
