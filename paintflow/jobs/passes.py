"""The pass job: ingest station passes and incrementally update the body registry."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import instant_literal
from paintflow.functions.vehicles import is_body
from paintflow.jobs.census import get_table_stats, max_partition_rows, write_with_stats
from paintflow.jobs.copies import mark_replaced
from paintflow.jobs.enriched import update_enriched
from paintflow.jobs.handover import (
    Changes,
    propagate_changes,
    propagate_changed_keys,
    take,
)
from paintflow.jobs.landing import land_by_id, read_landed_after, merge_orders
from paintflow.jobs.tables import (
    ORDERS,
    PASSES,
    REGISTRY,
    STORED_REGISTRY_SCHEMA,
    set_watermark,
    get_watermark,
)
from paintflow.operators.digests import find_changed_keys
from paintflow.operators.id_ranges import id_range
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import upsert
from paintflow.operators.registry import match_projects, merge_batch, summarize_passes
from paintflow.operators.sizes import is_small
from paintflow.session import background, observe_metrics
from paintflow.sources.scratch import materialize
from paintflow.sources.store import Run, Snapshot, Store, Table, partition_of

SYNC_JOB = "pass_sync"
REGISTRY_JOB = "body_registry"
REGISTRY_METHODS = ("merge", "recompute", "rebuild")
_BATCHES = Table(f"{REGISTRY.name}.batches")


@dataclass(frozen=True)
class PassJobOutcome:
    new_passes: int
    merged_bodies: int = 0
    downstream_refreshed: bool = False


def sync_passes(store: Store, source: DataFrame, full_reload: bool = False) -> int:
    """Ingest the passes above the watermark, or reload them all. Does not update the registry."""
    return land_by_id(
        store, SYNC_JOB, PASSES, partial(id_range, source, "id"), full_reload
    )


def unmerged_passes(snapshot: Snapshot) -> DataFrame:
    """Return the landed passes that have not been merged into the registry yet."""
    return read_landed_after(snapshot, PASSES, get_watermark(snapshot, REGISTRY))


def partitions_to_rematch(run: Run, registry: Table) -> set[int]:
    """Return the registry partitions with a PIN whose orders changed since the last match."""
    changes = take(run, registry)
    return {
        *map(partition_of, run.folders(registry, changes.partitions if changes else []))
    }


def orders_for_partitions(
    run: Run, registry: Table, orders_table: Table, partitions: set[int]
) -> DataFrame:
    """Return the orders that can match bodies in the given registry partitions."""
    keyed_orders = run.read(orders_table).withColumn(
        "vehicle_id", F.col("composite_pin_no")
    )
    return keyed_orders.filter(registry.partition().isin(partitions)).drop("vehicle_id")


def summarize_new_passes(
    run: Run, passes: DataFrame | None, now: datetime, method: str = "merge"
) -> DataFrame | None:
    """Aggregate passes above the registry watermark into registry rows; None if already up to date.

    ``merge`` reads only the new passes and assumes they are the latest. ``recompute`` reads all
    passes of the affected bodies, so it also handles late-arriving data, provided that the log
    has not been purged. ``rebuild`` does a full refresh. The watermark advances to the maximum
    pass id, regardless of that pass's contents.

    If ``passes`` is None, the landed passes are used. Their maximum id was recorded at ingestion,
    so no scan is needed to find it, and no file is opened if there are no new passes.
    """
    if method not in REGISTRY_METHODS:
        raise ValueError(f"method must be one of {REGISTRY_METHODS}, not {method!r}")
    full_refresh = method == "rebuild" or not run.has(REGISTRY)
    watermark = None if full_refresh else get_watermark(run, REGISTRY)
    max_id = (
        _highest_landed_id(run, watermark)
        if passes is None
        else _highest_id(passes, watermark)
    )
    if max_id is None and not full_refresh:
        return None
    if passes is None:
        passes = unmerged_passes(run) if method == "merge" else run.read(PASSES)
    set_watermark(run, REGISTRY, max_id)
    bounded_passes = (
        passes.limit(0) if max_id is None else id_range(passes, "id", up_to=max_id)
    )
    batch_passes = id_range(bounded_passes, "id", watermark)
    if method == "recompute" and not full_refresh:
        affected_bodies = materialize(
            batch_passes.filter(is_body("body_id")).select("body_id").distinct()
        )
        batch_passes = lookup_join(
            bounded_passes, affected_bodies, "body_id", "id", "left_semi"
        )
    return summarize_passes(batch_passes).withColumn(
        "etl_loaded_at", instant_literal(now)
    )


def merge_into_registry(
    run: Run, batch: DataFrame | None, method: str = "merge"
) -> int:
    """Merge a batch from ``summarize_new_passes`` into the registry and return its row count.

    Project numbers come from the stored orders. Partitions with changed orders are also rematched,
    since an order can arrive after its body. No other registry partitions are read.
    """
    rematch_partitions = partitions_to_rematch(run, REGISTRY)
    if method == "rebuild" or not run.has(REGISTRY):
        # The write samples the bodies first, so materialize them to avoid scanning all passes twice.
        bodies = batch if is_small(batch) else materialize(batch)
        write_with_stats(
            run, REGISTRY, match_projects(bodies, run.read(ORDERS)), like=bodies
        )
        propagate_changes(run, REGISTRY)
        return get_table_stats(run, REGISTRY)["row_count"]
    batch_count, partitions = 0, rematch_partitions
    if batch is not None:
        batch, get_metrics = observe_metrics(
            batch, count=F.count("*"), at=F.collect_set(REGISTRY.partition())
        )
        folders = run.save(_BATCHES, batch)
        batch = run.scan(batch.schema, folders)
        batch_count = get_metrics()["count"]
        partitions = rematch_partitions.union(get_metrics()["at"])
    if not partitions:
        return 0

    before = rows = run.read(REGISTRY, partitions)
    if batch_count and method == "merge":
        rows = merge_batch(rows, batch, keep=["etl_loaded_at"])
    elif batch_count:
        rows = upsert(
            rows, batch, REGISTRY.key, keep=["etl_loaded_at", "project_vehicle_no"]
        )
    matched = match_projects(
        rows, orders_for_partitions(run, REGISTRY, ORDERS, partitions)
    )
    max_rows = max_partition_rows(run, [REGISTRY], partitions) + batch_count
    after = write_with_stats(
        run, REGISTRY, matched, partitions, like=rows, largest=max_rows
    )
    if rematch_partitions:
        propagate_changed_keys(
            run, REGISTRY, lambda: find_changed_keys(before, after, REGISTRY.key)
        )
    else:
        propagate_changes(run, REGISTRY, Changes(sorted(partitions), folders))
    return batch_count


def refresh_registry(
    store: Store,
    passes: DataFrame | None,
    orders: DataFrame,
    now: datetime,
    method: str = "merge",
    with_fact: bool = False,
) -> int:
    """Upsert the orders and merge the new passes into the registry in a single run.

    If ``passes`` is None, the landed passes are used. ``with_fact`` also updates the enriched fact
    table in the same run.
    """
    with store.run(REGISTRY_JOB) as run:
        run.report(watermark_before=get_watermark(run, REGISTRY))
        with background(store.spark) as submit:
            submit(merge_orders, run, orders)
            batch = summarize_new_passes(run, passes, now, method)
        body_count = merge_into_registry(run, batch, method)
        if with_fact:
            update_enriched(run)
        run.report(
            candidate_count=body_count,
            upserted_count=body_count,
            watermark_after=get_watermark(run, REGISTRY),
            message=f"{method}: {body_count} bodies",
        )
    return body_count


def migrate_registry_schema(store: Store) -> None:
    """Add the columns missing from an older registry schema. They read as null until populated."""
    with store.run("registry_upgrade") as run:
        old_schema = run.schema(REGISTRY)
        run.declare(REGISTRY, STORED_REGISTRY_SCHEMA)
        if added_count := len(run.schema(REGISTRY)) - len(old_schema):
            mark_replaced(run, REGISTRY)
        run.report(message=f"added {added_count} columns")


def run_pass_job(
    store: Store,
    source: DataFrame,
    orders: DataFrame,
    now: datetime,
    full_reload: bool = False,
    with_fact: bool = True,
) -> PassJobOutcome:
    """Ingest new passes, merge them into the registry and refresh the enriched fact table.

    The downstream steps run only if the registry lags the landing table. This skips them when
    there is no new data, and catches up if the previous run stopped between steps.
    """
    new_pass_count = sync_passes(store, source, full_reload)
    snapshot = store.latest()
    if _highest_landed_id(snapshot, get_watermark(snapshot, REGISTRY)) is None:
        return PassJobOutcome(new_pass_count)
    body_count = refresh_registry(store, None, orders, now, with_fact=with_fact)
    return PassJobOutcome(new_pass_count, body_count, downstream_refreshed=True)


def _highest_id(passes: DataFrame, after_id: int | None) -> int | None:
    return id_range(passes, "id", after_id).agg(F.max("id")).first()[0]


def _highest_landed_id(snapshot: Snapshot, after_id: int | None) -> int | None:
    """Return the landing watermark if above ``after_id``. Imported passes lack one and are scanned."""
    if (watermark := get_watermark(snapshot, PASSES)) is None:
        return _highest_id(snapshot.read(PASSES), after_id)
    return watermark if after_id is None or watermark > after_id else None
