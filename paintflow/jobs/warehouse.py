"""Refresh the warehouse's landing tables, registry, facts, dimensions and marts in one run."""

from collections.abc import Callable
from concurrent.futures import Future
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import instant_literal
from paintflow.jobs import census, tables
from paintflow.jobs.copies import sync_from_source
from paintflow.jobs.enriched import (
    inspections_in_partitions,
    update_detections,
    update_enriched,
    vehicle_ids,
)
from paintflow.jobs.handover import propagate_changes, propagate_changed_keys, take
from paintflow.jobs.passes import merge_into_registry, summarize_new_passes
from paintflow.jobs.publishing import publish
from paintflow.jobs.tables import TABLE_DEPENDENCIES, MARTS, WAREHOUSE_TABLES
from paintflow.operators import dimensions, facts, marts
from paintflow.operators.dictionaries import find_renamed_codes, find_keys_using_codes
from paintflow.operators.digests import find_changed_keys
from paintflow.operators.merge import union_all, upsert
from paintflow.operators.monitoring import build_freshness_rows
from paintflow.operators.registry import changed_pins
from paintflow.operators.sizes import is_small
from paintflow.schemas import SUMMARY_SCHEMA
from paintflow.session import background
from paintflow.sources.store import Run, Snapshot, Store, Table
from paintflow.sources.tables import Source

JOB = "warehouse"
# Maps each optional total to the column a table must have for it to apply.
_OPTIONAL_TOTALS = {"vehicle_count": "vehicle_id", "defect_total": "total_defect_count"}


class DuplicateKeyError(ValueError):
    """Raised when an output table contains duplicate keys."""


def refresh_warehouse(
    store: Store,
    source: Source,
    now: datetime,
    passes: DataFrame | None = None,
    summary: DataFrame | None = None,
    database: str | None = None,
) -> None:
    """Ingest the sources into landing tables and build all warehouse tables from them.

    ``passes`` and ``summary`` default to the stored passes and defect summary. All tables are
    committed atomically. If ``database`` is given, they are then published to that database.

    Tables with unchanged inputs are skipped, and tables that grow with the plant's history have
    only their changed partitions rewritten, so ``etl_loaded_at`` can be older than ``now``.
    """
    with store.run(JOB) as run:
        with background(store.spark) as submit:
            _schedule_table_updates(submit, run, source, passes, summary, now)
        _verify_unique_keys(run)
        row_count = sum(
            census.get_table_stats(run, table)["row_count"]
            for table in WAREHOUSE_TABLES
        )
        run.report(message=f"{len(WAREHOUSE_TABLES)} tables hold {row_count} rows")
    if database:
        publish(store, database, WAREHOUSE_TABLES)


def record_freshness(run: Run, watermarks: DataFrame, now: datetime) -> None:
    """Upsert the source watermarks into the freshness table."""
    watermarks = watermarks.withColumn("updated_at", instant_literal(now))
    if run.has(tables.FRESHNESS):
        watermarks = upsert(
            run.read(tables.FRESHNESS), watermarks, tables.FRESHNESS.key
        )
    run.replace(tables.FRESHNESS, watermarks)


def table_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row, distinct vehicle and defect counts for each warehouse table.

    The counts come from statistics collected at write time. A count is null if the table lacks
    the required column.
    """

    def get_totals(table: Table) -> dict:
        stats = census.get_table_stats(snapshot, table)
        columns = snapshot.schema(table).names
        applicable_totals = [
            name for name, column in _OPTIONAL_TOTALS.items() if column in columns
        ]
        return {"table_name": table.name} | {
            n: stats.get(n, 0) for n in ("row_count", *applicable_totals)
        }

    count_fields = dict.fromkeys(["row_count", *_OPTIONAL_TOTALS], pa.int64())
    schema = pa.schema({"table_name": pa.string(), **count_fields})
    arrow_table = pa.Table.from_pylist(
        [get_totals(table) for table in WAREHOUSE_TABLES], schema
    )
    return snapshot.spark.createDataFrame(arrow_table)


def _schedule_table_updates(
    submit: Callable[..., Future],
    run: Run,
    source: Source,
    passes: DataFrame | None,
    summary: DataFrame | None,
    now: datetime,
) -> None:
    """Schedule each table's update to run as soon as its dependencies have been updated."""
    futures: dict[Table, Future] = {}

    def schedule(table: Table, task: Callable[[], object]) -> None:
        def run_after_dependencies() -> None:
            for dependency in TABLE_DEPENDENCIES.get(table, ()):
                futures[dependency].result()
            task()

        futures[table] = submit(run_after_dependencies)

    def schedule_sync(
        table: Table, name: str, find_affected: Callable[..., DataFrame] | None = None
    ) -> None:
        schedule(
            table,
            lambda: sync_from_source(run, table, source(name), concerned=find_affected),
        )

    def sync_summary() -> None:
        if summary is not None:
            sync_from_source(run, tables.SUMMARY, summary)
        run.declare(tables.SUMMARY, SUMMARY_SCHEMA)

    def schedule_rebuild(table: Table, operator: Callable[..., DataFrame]) -> None:
        schedule(table, partial(_rebuild_if_stale, run, table, operator))

    batch_future = submit(summarize_new_passes, run, passes, now)
    schedule_sync(tables.ORDERS, "project_orders", changed_pins)
    schedule_sync(tables.LANDED_POSITIONS, "rb_positions")
    schedule_sync(tables.LANDED_AREAS, "process_areas")
    schedule_sync(
        tables.LANDED_CODES,
        "code_dictionary",
        partial(_vehicles_with_renamed_codes, run),
    )
    schedule(tables.SUMMARY, sync_summary)
    schedule(tables.REGISTRY, lambda: merge_into_registry(run, batch_future.result()))

    schedule_rebuild(tables.CARRIER_POSITIONS, facts.carrier_positions)
    schedule_rebuild(tables.VEHICLE_POSITIONS, facts.vehicle_positions)
    schedule_rebuild(tables.ABNORMAL_POSITIONS, facts.abnormal_positions)
    schedule(tables.DETECTIONS, partial(update_detections, run))
    schedule(tables.ENRICHED, partial(update_enriched, run))

    schedule_rebuild(tables.AREA_DIMENSION, partial(dimensions.process_areas, now=now))
    schedule(tables.VEHICLE_PROFILES, partial(_update_profiles, run, now))
    schedule(tables.QUALITY_MART, partial(_update_quality_mart, run))
    schedule_rebuild(tables.ABNORMAL_MART, marts.abnormal_vehicles)
    schedule_rebuild(tables.OVERVIEW_MART, marts.position_overview)
    schedule(tables.FRESHNESS, partial(_update_freshness, run, now))


def _rebuild_if_stale(
    run: Run, table: Table, operator: Callable[..., DataFrame]
) -> None:
    """Fully rebuild a stale table. Meant for tables that scale with the shop floor, not history."""
    if not take(run, table):
        return
    rows = operator(*map(run.read, TABLE_DEPENDENCIES[table]))
    # These tables have at most one row per row of their first dependency.
    max_rows = census.recorded_row_counts(run, TABLE_DEPENDENCIES[table][0]).total()
    if table in MARTS:
        census.write_mart_with_fact_stats(
            run, table, rows, TABLE_DEPENDENCIES[table][0]
        )
    elif table == tables.VEHICLE_POSITIONS and run.has(table):
        versions = run.read(table), census.write_with_stats(
            run, table, rows, largest=max_rows
        )
        propagate_changed_keys(
            run, table, lambda: find_changed_keys(*versions, table.key)
        )
    else:
        census.write_with_stats(run, table, rows, largest=max_rows)
        propagate_changes(run, table)


def _update_profiles(run: Run, now: datetime) -> None:
    if not (changes := take(run, tables.VEHICLE_PROFILES)):
        return
    partitions = changes.partitions
    codes = run.read(tables.LANDED_CODES)
    bodies = run.read(tables.REGISTRY, partitions)
    inspections = inspections_in_partitions(run, partitions)
    positions = _positions_in_partitions(run, partitions)
    rows = dimensions.build_vehicle_profiles(positions, inspections, bodies, codes)
    rows = rows.withColumn("etl_loaded_at", instant_literal(now))
    vehicle_keys = vehicle_ids(bodies, inspections)
    max_rows = census.max_partition_rows(
        run, [tables.REGISTRY, tables.DETECTIONS], partitions
    )
    census.write_with_stats(
        run, tables.VEHICLE_PROFILES, rows, partitions, vehicle_keys, max_rows
    )


def _update_quality_mart(run: Run) -> None:
    mart, fact = tables.QUALITY_MART, tables.ENRICHED
    if not (changes := take(run, mart)):
        return
    lookups = _positions_in_partitions(run, changes.partitions), run.read(
        tables.LANDED_CODES
    )
    rows = marts.build_vehicle_quality_from_fact(
        run.read(fact, changes.partitions), *lookups
    )
    if all(map(is_small, lookups)):
        # Broadcast joins preserve the fact table's file partitioning, so no shuffle is needed.
        rows = rows.select("*", mart.partition())
    census.write_mart_with_fact_stats(run, mart, rows, fact, changes.partitions)


def _positions_in_partitions(run: Run, partitions: list[int] | None) -> DataFrame:
    positions = run.read(tables.VEHICLE_POSITIONS)
    partition_col = tables.REGISTRY.partition()
    return (
        positions
        if partitions is None
        else positions.filter(partition_col.isin(partitions))
    )


def _vehicles_with_renamed_codes(run: Run, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids of vehicles whose profile or quality mart rows use a renamed code.

    Any renamed code also yields a null id, since the code may be in use on the shop floor without
    appearing in those rows.
    """
    renamed_codes = find_renamed_codes(old, new)
    id_dfs = [renamed_codes.select(F.lit(None).cast("string").alias("vehicle_id"))]
    for table in filter(run.has, (tables.VEHICLE_PROFILES, tables.QUALITY_MART)):
        rows = run.read(table).withColumnRenamed("tracking_color_code", "color_code")
        id_dfs.append(find_keys_using_codes(rows, renamed_codes, "vehicle_id"))
    return union_all(id_dfs).distinct()


def _update_freshness(run: Run, now: datetime) -> None:
    """Record source watermarks on every refresh, using table statistics to avoid a scan."""
    take(run, tables.FRESHNESS)
    position_stats, summary_stats = (
        census.get_table_stats(run, table)
        for table in TABLE_DEPENDENCIES[tables.FRESHNESS]
    )
    watermarks = (
        census.stat_literal(position_stats, "max_vehicle_updated_at"),
        census.stat_literal(summary_stats, "max_date_time"),
        census.stat_literal(summary_stats, "max_history_id"),
    )
    record_freshness(run, build_freshness_rows(run.spark, *watermarks), now)


def _verify_unique_keys(run: Run) -> None:
    table_stats = {
        table.name: census.get_table_stats(run, table)
        for table in census.TABLES_WITH_STATS
    }
    duplicate_counts = {
        name: stats["row_count"] - stats["key_count"]
        for name, stats in table_stats.items()
    }
    if errors := [
        f"{count} repeated keys in {name}"
        for name, count in duplicate_counts.items()
        if count
    ]:
        raise DuplicateKeyError(", ".join(errors))
