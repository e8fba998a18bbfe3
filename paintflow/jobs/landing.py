"""Ingest source tables into a store by full snapshot, upsert or incremental id watermark."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import localize
from paintflow.functions.vehicles import code_to_label
from paintflow.jobs.copies import sync_from_source, mark_replaced
from paintflow.jobs.position_layout import set_position_partitioning
from paintflow.jobs.tables import ORDERS, POSITIONS, set_watermark, get_watermark
from paintflow.operators.id_ranges import id_range
from paintflow.operators.merge import diff_rows, upsert
from paintflow.operators.registry import changed_pins
from paintflow.session import observe_metrics
from paintflow.sources.jdbc import DatabaseTable
from paintflow.sources.store import Run, Snapshot, Store, Table

# An id range is closed once it reaches this many rows, and its folder is never rewritten.
CLOSED_ROWS = 10_000_000
# In the open range, the newest segments are compacted once this many share a compaction level.
JOINED_AT_ONCE = 16


class _Segment(NamedTuple):
    """A folder in the open id range: its exclusive lower bound, row count and compaction level."""

    after: int | None
    rows: int
    joins: int = 0


def land_by_id(
    store: Store,
    job: str,
    table: Table,
    read_after: Callable[[int | None], DataFrame],
    full_reload: bool = False,
) -> int:
    """Append the source rows above the table's watermark and return the row count.

    Rows and watermark are committed atomically, so an interrupted run creates no duplicates.
    A full reload overwrites the table instead, dropping rows purged from the source. Wall-clock
    timestamps are converted to instants, and ``run_no`` identifies the run that ingested each row.
    """
    (id_column,) = table.key
    with store.run(job) as run:
        run.report(watermark_before=get_watermark(run, table))
        watermark = None if full_reload else get_watermark(run, table)
        run_no = F.lit(run.count_up(f"{table.name}.runs"))
        source_df = read_after(watermark)
        count, max_id = 0, watermark
        if watermark is None or not source_df.isEmpty():
            batch_df = localize(source_df).withColumn("run_no", run_no)
            batch_df, get_metrics = observe_metrics(
                batch_df, count=F.count("*"), id=F.max(id_column).cast("bigint")
            )
            run.write(table, batch_df, [] if watermark is None else run.folders(table))
            count = get_metrics()["count"]
            max_id = get_metrics()["id"] if count else watermark
            _append_and_compact(run, table, _Segment(watermark, count))
        set_watermark(run, table, max_id)
        run.report(
            candidate_count=count,
            upserted_count=count,
            watermark_after=max_id,
            message=f"{'reloaded' if full_reload else 'landed'} {count} rows",
        )
    return count


def read_landed_after(snapshot: Snapshot, table: Table, after: int | None) -> DataFrame:
    """Read ``land_by_id`` rows with ids above ``after``, pruning earlier folders before listing."""
    closed_bounds, segments = _get_id_ranges(snapshot, table)
    lower_bounds = enumerate([*closed_bounds, *(segment.after for segment in segments)])
    start_indexes = (
        index
        for index, bound in lower_bounds
        if None not in (after, bound) and bound <= after
    )
    df = snapshot.scan(
        snapshot.schema(table), snapshot.folders(table)[max(start_indexes, default=0) :]
    )
    return id_range(df, *table.key, after)


def land_database_table(
    store: Store, source: DatabaseTable, name: str, full_reload: bool = False
) -> DataFrame:
    """Ingest a SQL table by id watermark, or as a full snapshot if it has no id column."""
    job = f"land_{name}"
    if source.id_column is None:
        with store.run(job) as run:
            return run.replace(Table(name), localize(source.read(store.spark)))
    table = Table(name, (source.id_column,))
    land_by_id(store, job, table, partial(source.read, store.spark), full_reload)
    return store.read(table)


def import_tables(store: Store, table_data: Mapping[Table, DataFrame]) -> None:
    """Bootstrap tables with data migrated from another system."""
    with store.run("import") as run:
        if POSITIONS in table_data:
            set_position_partitioning(run, table_data[POSITIONS].count())
        run.replace_all(table_data)
        for table in table_data:
            mark_replaced(run, table)
        run.report(message=", ".join(table.name for table in table_data))


def replace_snapshot(store: Store, table: Table, source_df: DataFrame) -> DataFrame:
    """Overwrite a table with the source's rows, so that deletes are propagated.

    Returns one row per key in either version, with its current values and a ``change_kind`` of
    inserted, deleted, changed or unchanged. If the write fails, the existing table is preserved.
    """
    with store.run(f"snapshot_{table.name}") as run:
        old_df = run.read_declared(table, source_df.schema)
        new_df = run.replace(table, source_df)
        mark_replaced(run, table)
    change_labels = {"insert": "inserted", "delete": "deleted", "update": "changed"}
    return diff_rows(old_df, new_df, table.key).select(
        *(name if name in table.key else f"new.{name}" for name in source_df.columns),
        F.coalesce(
            code_to_label("change_kind", change_labels), F.lit("unchanged")
        ).alias("change_kind"),
    )


def merge_orders(run: Run, orders: DataFrame) -> None:
    """Upsert project orders, preserving ``created_at`` and orders deleted from the source."""
    merge_fn = partial(upsert, keys=ORDERS.key, keep=["created_at"])
    sync_from_source(run, ORDERS, orders, merge_fn, changed_pins)


def upsert_orders(store: Store, orders: DataFrame) -> DataFrame:
    """Call ``merge_orders`` in a separate run and return the stored orders."""
    with store.run("project_orders") as run:
        merge_orders(run, orders)
    return run.read(ORDERS)


def _append_and_compact(run: Run, table: Table, new_segment: _Segment) -> None:
    """Register a segment and apply tiered compaction to limit folder count and write amplification.

    A row is rewritten whenever ``JOINED_AT_ONCE`` segments accumulate at its level, and at most
    once more when its range closes. A batch that fills a range by itself is never rewritten.
    """
    closed_bounds, segments = (
        ([], []) if new_segment.after is None else _get_id_ranges(run, table)
    )

    def compact(segment_start: int, segment_end: int) -> None:
        folders = run.folders(table)
        to_compact = segments[segment_start:segment_end]
        start = len(closed_bounds) + segment_start
        end = len(closed_bounds) + segment_end
        df = run.scan(run.schema(table), folders[start:end]).orderBy(*table.key)
        run.write(table, df, folders[:start], folders[end:])
        row_count = sum(segment.rows for segment in to_compact)
        segments[segment_start:segment_end] = [
            _Segment(to_compact[0].after, row_count, to_compact[0].joins + 1)
        ]

    segments.append(new_segment)
    if sum(segment.rows for segment in segments) >= CLOSED_ROWS:
        if (
            num_small_segments := len(segments) - (new_segment.rows >= CLOSED_ROWS)
        ) > 1:
            compact(0, num_small_segments)
        closed_bounds, segments = [
            *closed_bounds,
            *(segment.after for segment in segments),
        ], []
    while (
        sum(segment.joins == segments[-1].joins for segment in segments)
        >= JOINED_AT_ONCE
    ):
        compact(len(segments) - JOINED_AT_ONCE, len(segments))
    run.marks[f"{table.name}.ranges"] = closed_bounds, segments


def _get_id_ranges(
    snapshot: Snapshot, table: Table
) -> tuple[list[int | None], list[_Segment]]:
    """Return the closed ranges' exclusive lower bounds and the open segments, in folder order."""
    closed_bounds, segments = snapshot.marks.get(f"{table.name}.ranges", ([], []))
    return closed_bounds, [_Segment(*segment) for segment in segments]
