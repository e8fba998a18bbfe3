"""Incrementally update the two inspection fact tables.

Both are clustered by vehicle, like the registry, so a body's rows have the same partition number
in all three tables. The detection fact therefore doubles as an index of inspections by body.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.vehicles import is_body
from paintflow.jobs.census import (
    max_partition_rows,
    recorded_row_counts,
    write_with_stats,
)
from paintflow.jobs.handover import Changes, propagate_changes, take
from paintflow.jobs.tables import (
    DETECTIONS,
    ENRICHED,
    RAW_SERIAL,
    RECOMPUTED_BODIES,
    REGISTRY,
    SUMMARY,
)
from paintflow.operators.facts import build_detection_fact, with_inspections
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import diff_rows
from paintflow.schemas import REGISTRY_COLUMNS, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from paintflow.session import observe_metrics
from paintflow.sources.store import Run, Store


def update_detections(run: Run) -> None:
    """Apply the summary's inserts, updates and deletes to the detection fact."""
    run.declare(SUMMARY, SUMMARY_SCHEMA)
    if not (changes := take(run, DETECTIONS)):
        return
    raw_serial = F.col("serial_number").alias(RAW_SERIAL)
    if changes.partitions is None:
        fact_df = build_detection_fact(run.read(SUMMARY), raw_serial)
        max_rows = recorded_row_counts(run, SUMMARY).total()
    else:
        changed_ids = changes.keys(run).select("history_id")
        source_partitions = SUMMARY.partitions_of(changed_ids)
        changed_df = run.read(SUMMARY, source_partitions).join(
            changed_ids, "history_id", "left_semi"
        )
        unchanged_df = run.read(DETECTIONS, changes.partitions).join(
            changed_ids, "history_id", "left_anti"
        )
        fact_df = unchanged_df.unionByName(build_detection_fact(changed_df, raw_serial))
        max_new_rows = recorded_row_counts(run, SUMMARY, source_partitions).total()
        max_rows = (
            max_partition_rows(run, [DETECTIONS], changes.partitions) + max_new_rows
        )
    write_with_stats(run, DETECTIONS, fact_df, changes.partitions, largest=max_rows)
    propagate_changes(run, DETECTIONS, changes)


def inspections_in_partitions(
    run: Run, partitions: Collection[int] | None
) -> DataFrame:
    """Return the summary rows for vehicles in ``partitions``, or the whole summary if None."""
    if partitions is None:
        return run.read(SUMMARY)
    column_mapping = {RAW_SERIAL: "serial_number", "detect_time": "date_time"}
    return (
        run.read(DETECTIONS, partitions)
        .withColumnsRenamed(column_mapping)
        .select(*SUMMARY_COLUMNS)
    )


def vehicle_ids(bodies: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one ``vehicle_id`` row per body and per inspection, for sampling key skew."""
    return bodies.select("vehicle_id").union(inspections.select("serial_number"))


def update_enriched(run: Run) -> list[int] | None:
    """Update the enriched fact and return the rewritten partitions, or None after a full rebuild.

    Only bodies with pending changes are recomputed, but the result matches a full rebuild. Their
    ids are stored in ``RECOMPUTED_BODIES``.
    """
    update_detections(run)
    if not (changes := take(run, ENRICHED)):
        return []
    partitions = affected_ids = None
    if changes.partitions is not None:
        changed_ids = (
            changes.keys(run)
            .filter(is_body("vehicle_id"))
            .select("vehicle_id")
            .distinct()
        )
        changed_ids, get_metrics = observe_metrics(
            changed_ids, partitions=F.collect_set(ENRICHED.partition())
        )
        affected_ids = run.replace(RECOMPUTED_BODIES, changed_ids)
        if not (partitions := get_metrics()["partitions"]):
            return []
    bodies = run.read(REGISTRY, partitions).select(*REGISTRY_COLUMNS)
    inspections = inspections_in_partitions(run, partitions)
    if affected_ids is None:
        fact_df = with_inspections(bodies, inspections)
    else:
        recomputed_df = with_inspections(
            bodies.join(affected_ids, "vehicle_id", "left_semi"), inspections
        )
        existing_df = run.read(ENRICHED, partitions)
        unchanged_df = lookup_join(
            existing_df, affected_ids, "vehicle_id", "history_id", "left_anti"
        )
        fact_df = unchanged_df.unionByName(recomputed_df)
    max_rows = max_partition_rows(run, [REGISTRY, DETECTIONS], partitions)
    write_with_stats(
        run, ENRICHED, fact_df, partitions, vehicle_ids(bodies, inspections), max_rows
    )
    propagate_changes(run, ENRICHED, Changes(partitions, []))
    return partitions


def refresh_enriched(store: Store) -> DataFrame:
    """Update the enriched fact in a separate run and return the changed rows.

    ``change_kind`` is insert, update or delete. Deleted rows contain their old values.
    """
    with store.run("enriched_fact") as run:
        previous_snapshot = store.latest()
        partitions = update_enriched(run)
    new_df = run.read(ENRICHED, partitions)
    old_df = previous_snapshot.scan(
        new_df.schema, previous_snapshot.folders(ENRICHED, partitions)
    )
    changed_df = diff_rows(old_df, new_df, ENRICHED.key).filter(
        F.col("change_kind").isNotNull()
    )
    return changed_df.withColumn("row", F.coalesce("new", "old")).select(
        "change_kind", "row.*"
    )
