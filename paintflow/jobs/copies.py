"""Incremental sync of a source table that has no change tracking, using one scan to find changes.

The target is partitioned into ranges by key hash, and a digest of the source rows is saved for each
range. A run scans the source once, without a shuffle, and reloads only the ranges whose digest has
changed. The saved digests are computed from the rows actually loaded, so if the source changes
between the two reads, the next run picks up the difference.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paintflow.jobs.census import counting, write_with_stats
from paintflow.jobs.handover import (
    propagate_changes,
    propagate_changed_keys,
    add_pending_changes,
)
from paintflow.jobs.tables import TABLE_DEPENDENCIES
from paintflow.operators.digests import compute_range_digests, write_with_digests
from paintflow.operators.sizes import estimate_input_bytes
from paintflow.session import get_setting
from paintflow.sources.scratch import materialize
from paintflow.sources.store import MAX_PARTITIONS, Run, Table

# Each range is one partition, and the range count is a power of two.
MAX_RANGES = 2 ** (MAX_PARTITIONS.bit_length() - 1)
_DEFAULT_RANGE_COUNT = 8

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def sync_from_source(
    run: Run,
    table: Table,
    source: DataFrame,
    merge: MergeFunction | None = None,
    concerned: MergeFunction | None = None,
) -> None:
    """Mirror the source into the table, or combine it with the existing rows using ``merge``.

    ``merge`` must be idempotent and handle each key independently. ``concerned`` takes the old and
    new rows of the rewritten ranges and returns the affected keys to propagate to downstream
    tables. Without it, any change fully invalidates those tables.
    """
    has_same_columns = run.has(table) and _column_types(
        run.schema(table)
    ) == _column_types(source.schema)
    saved_digests = (
        run.marks.get(_digests_key(table), []) if has_same_columns or merge else []
    )
    ranged_table, num_ranges = _partition_by_range(table, source, len(saved_digests))
    range_id = ranged_table.partition() if num_ranges > 1 else F.lit(0)
    stale_ranges = range(num_ranges)
    if len(saved_digests) == num_ranges:
        # A merged range may contain rows missing from the source, so it is not yet an exact copy.
        expected = [
            digest if merge or is_copy else None for digest, is_copy in saved_digests
        ]
        current = compute_range_digests(source, range_id, num_ranges)
        if not (stale_ranges := [i for i in stale_ranges if current[i] != expected[i]]):
            return
    partitions = stale_ranges if len(stale_ranges) < num_ranges else None
    updates_df = source.filter(range_id.isin(partitions)) if partitions else source

    should_merge = merge is not None and run.has(table)
    if should_merge:
        run.declare(table, source.schema)
    old_df = run.read(table, partitions) if should_merge or has_same_columns else None
    if should_merge:
        updates_df, digests = write_with_digests(
            updates_df, materialize, source.columns, range_id, stale_ranges
        )
        new_df = write_with_stats(
            run, ranged_table, merge(old_df, updates_df), partitions, like=updates_df
        )
    else:
        with counting(run, ranged_table, updates_df, partitions) as prepared_df:
            write = partial(run.replace, ranged_table, partitions=partitions)
            new_df, digests = write_with_digests(
                prepared_df, write, source.columns, range_id, stale_ranges
            )
    run.marks[_digests_key(table)] = [
        (digests[i], not should_merge) if i in digests else saved_digests[i]
        for i in range(num_ranges)
    ]
    if old_df is None or concerned is None:
        propagate_changes(run, table)
    else:
        propagate_changed_keys(run, table, lambda: concerned(old_df, new_df))


def mark_replaced(run: Run, table: Table) -> None:
    """Invalidate the digests and incremental state of a table overwritten outside the sync."""
    invalidate_source_digests(run, table)
    propagate_changes(run, table)
    if table in TABLE_DEPENDENCIES:
        add_pending_changes(run, table)


def invalidate_source_digests(run: Run, table: Table) -> None:
    """Discard the saved digests of a table modified since its last ``sync_from_source``."""
    run.marks.pop(_digests_key(table), None)


def _partition_by_range(
    table: Table, source: DataFrame, min_ranges: int
) -> tuple[Table, int]:
    """Return the table partitioned by key hash and its range count.

    The count doubles as the source grows. A table that already has ``cluster_by`` is one range.
    """
    size = estimate_input_bytes(source)
    target_size = get_setting(source.sparkSession, "spark.paintflow.rangeBytes")
    desired_ranges = (
        _DEFAULT_RANGE_COUNT
        if size is None
        else 2 ** ceil(log2(max(size / target_size, 1)))
    )
    num_ranges = max(min(desired_ranges, MAX_RANGES), min_ranges)
    if table.cluster_by or num_ranges == 1:
        return table, 1
    return (
        replace(
            table, cluster_by=f"pmod(xxhash64({', '.join(table.key)}), {num_ranges})"
        ),
        num_ranges,
    )


def _column_types(schema: StructType) -> list[tuple]:
    return [(field.name, field.dataType) for field in schema]


def _digests_key(table: Table) -> str:
    return f"{table.name}.source_digests"
