"""Choose the partition count for the positions table and the live overview.

Sparse ids leave their ranges nearly empty, so one folder per range would make every batch write,
list and publish thousands of small files. Ranges are therefore bucketed into about as many
partitions as the positions can fill. Both tables use the same partition count, since each overview
partition is updated from the positions partition with the same number.
"""

from paintflow import rules
from paintflow.jobs.handover import propagate_changes
from paintflow.jobs.tables import LIVE_OVERVIEW, POSITIONS
from paintflow.sources.store import Run, choose_partition_count


def set_position_partitioning(run: Run, row_count: int) -> None:
    """Set the partition count for ``row_count`` positions, before overwriting the stored ones."""
    for table in (POSITIONS, LIVE_OVERVIEW):
        run.divide(table, _partition_count(row_count))
    propagate_changes(run, POSITIONS)


def repartition_positions_if_needed(run: Run, row_count: int) -> None:
    """Repartition the stored positions if their current ``row_count`` needs more partitions."""
    if _partition_count(row_count) > run.layout(POSITIONS).partition_count:
        set_position_partitioning(run, row_count)
        run.replace(POSITIONS, run.read(POSITIONS))


def _partition_count(row_count: int) -> int:
    return choose_partition_count(row_count / rules.POSITION_RANGE_IDS)
