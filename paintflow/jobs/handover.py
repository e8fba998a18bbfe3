"""Propagate changes from a table to its downstream tables.

The upstream job writes the changed keys to a folder and records that folder and the affected
partitions as pending changes for each downstream table. The job that updates a downstream table
consumes them. Pending changes are stored in the run's marks, so they commit atomically with the
rows they describe.
"""

import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.jobs.tables import TABLE_DEPENDENCIES
from paintflow.session import observe_metrics
from paintflow.sources.store import Run, Table

# A table with more pending batches than this gets a full refresh, which bounds the backlog.
MAX_WAITING_BATCHES = 1_000
_CHANGED_KEYS_SCHEMA = "vehicle_id string, history_id bigint, position_id bigint"
_PENDING_CHANGES_LOCK = threading.Lock()


class Changes(NamedTuple):
    """A downstream table's stale partitions (None for all) and the folders of changed keys."""

    partitions: list[int] | None
    folders: list[str]

    def keys(self, run: Run) -> DataFrame:
        """Read the changed ``vehicle_id``, ``history_id`` and ``position_id`` (null if unused)."""
        return run.scan(_CHANGED_KEYS_SCHEMA, self.folders)


FULL_REFRESH = Changes(None, [])


def propagate_changes(run: Run, table: Table, changes: Changes = FULL_REFRESH) -> None:
    """Record the same pending changes for every table downstream of ``table``."""
    for dependent in _incremental_readers(run, table):
        add_pending_changes(run, dependent, changes)


def propagate_changed_keys(
    run: Run, table: Table, find_keys: Callable[[], DataFrame]
) -> None:
    """Propagate changed keys downstream, calling ``find_keys`` only if some table needs them.

    An unclustered downstream table is marked for a full refresh if any key changed.
    """
    if not (dependents := _incremental_readers(run, table)):
        return
    partition_aggs = {
        dependent.name: F.collect_set(run.layout(dependent).partition())
        for dependent in dependents
    }
    keys, get_metrics = observe_metrics(find_keys(), **partition_aggs)
    folders = run.save(Table(f"{table.name}.changed_keys"), keys)
    for dependent in dependents:
        if partitions := get_metrics()[dependent.name]:
            add_pending_changes(
                run,
                dependent,
                Changes(partitions, folders) if dependent.cluster_by else FULL_REFRESH,
            )


def add_pending_changes(
    run: Run, table: Table, changes: Changes = FULL_REFRESH
) -> None:
    """Merge ``changes`` into the table's pending changes."""
    with _PENDING_CHANGES_LOCK:
        pending = _get_pending_changes(run, table) or Changes([], [])
        folders = [*pending.folders, *changes.folders]
        if FULL_REFRESH in (pending, changes) or len(folders) > MAX_WAITING_BATCHES:
            run.marks[_pending_changes_key(table)] = FULL_REFRESH
        else:
            run.marks[_pending_changes_key(table)] = (
                sorted({*pending.partitions, *changes.partitions}),
                folders,
            )


def take(run: Run, table: Table) -> Changes | None:
    """Pop and return the table's pending changes, or None if it is up to date."""
    changes = _get_pending_changes(run, table)
    run.marks.pop(_pending_changes_key(table), None)
    return changes


def _incremental_readers(run: Run, table: Table) -> list[Table]:
    dependents = (
        dependent for dependent, inputs in TABLE_DEPENDENCIES.items() if table in inputs
    )
    return [
        dependent
        for dependent in dependents
        if _get_pending_changes(run, dependent) != FULL_REFRESH
    ]


def _get_pending_changes(run: Run, table: Table) -> Changes | None:
    pending = (
        run.marks.get(_pending_changes_key(table)) if run.has(table) else FULL_REFRESH
    )
    return pending and Changes(*pending)


def _pending_changes_key(table: Table) -> str:
    return f"{table.name}.out_of_date"
