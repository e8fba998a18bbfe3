"""Orchestrate the plant's tracking service and the downstream warehouse refresh cycle.

Each has its own store and writer under a shared root, so a slow or failed refresh never blocks
tracking. A refresh reads positions and dictionaries from a consistent snapshot, as committed by
a single micro-batch of frames.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paintflow.jobs.cycle import StepOutcome, run_cycle
from paintflow.jobs.defects import DefectSettings
from paintflow.jobs.landing import import_tables
from paintflow.jobs.master_data import source_from_snapshot, source_from_store
from paintflow.jobs.tables import CODE_DICTIONARY, MODEL_MAP, POSITIONS, PROCESS_AREAS
from paintflow.sources.store import Store, Table
from paintflow.sources.tables import Source
from paintflow.streaming.tracking import run_tracking_job

_TRACKED_SOURCE_NAMES = {
    POSITIONS: "rb_positions",
    PROCESS_AREAS: "process_areas",
    CODE_DICTIONARY: "code_dictionary",
}


class Deployment:
    """The tracking and warehouse stores under ``root``, both published to ``database``.

    All progress is persisted in the stores, so a new instance resumes where the last one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Source,
        database: str,
        settings: DefectSettings = DefectSettings(source_models=True),
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        self.tracking = Store(spark, f"{root}/tracking")
        self.warehouse = Store(spark, f"{root}/warehouse")
        self._source, self._database = source, database
        self._settings, self._clock = settings, clock

    def run(self, frames_df: DataFrame) -> list[StepOutcome]:
        """Process all available frames, then refresh the warehouse. Works with any scheduler."""
        self.track(frames_df).awaitTermination()
        return self.refresh()

    def track(
        self, frames_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the tracking job, importing master data from the source on the first run."""
        self._adopt(self.tracking, _TRACKED_SOURCE_NAMES)
        inputs = self._source("config_files"), partial(self._source, "project_orders")
        return run_tracking_job(
            frames_df,
            self.tracking,
            *inputs,
            self._database,
            trigger_interval,
            self._clock,
        )

    def refresh(self) -> list[StepOutcome]:
        """Run one refresh cycle on the latest tracking snapshot. Tracking can run concurrently."""
        if self._settings.loads_models:
            self._adopt(self.warehouse, {MODEL_MAP: "model_map"})
        warehouse_source = source_from_store(self.warehouse, self._source)
        source = source_from_snapshot(self.tracking.latest(), warehouse_source)
        return run_cycle(
            self.warehouse, source, self._clock(), self._settings, self._database
        )

    def _adopt(self, store: Store, source_names: dict[Table, str]) -> None:
        snapshot = store.latest()
        if missing_tables := {
            t: self._source(name)
            for t, name in source_names.items()
            if not snapshot.has(t)
        }:
            import_tables(store, missing_tables)
