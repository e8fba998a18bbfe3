"""Incrementally refresh the defect summary, replaying late-arriving details and applying retention."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import localize
from paintflow.jobs.census import (
    max_partition_rows,
    get_summary_stats,
    write_with_stats,
)
from paintflow.jobs.copies import invalidate_source_digests
from paintflow.jobs.device_configs import filter_by_kind
from paintflow.jobs.handover import propagate_changed_keys
from paintflow.jobs.master_data import load_model_map
from paintflow.jobs.tables import MODEL_MAP, SUMMARY, set_watermark, get_watermark
from paintflow.operators.defects import summarize_inspections
from paintflow.operators.digests import find_changed_keys
from paintflow.operators.id_ranges import id_range, find_nth_id
from paintflow.operators.merge import upsert
from paintflow.operators.monitoring import STATUS_ROWS, get_summary_status
from paintflow.operators.replay import select_refresh_candidates
from paintflow.operators.retention import Retention, build_retention_conditions
from paintflow.schemas import SUMMARY_SCHEMA
from paintflow.sources.documents import read_json_files
from paintflow.sources.store import Run, Store
from paintflow.sources.tables import Source

JOB = "defect_summary"
JOB_MODES = ("init", "refresh", "status")
BOOTSTRAP_MODES = ("from_summary", "from_zero")
# Set once the job is initialised. Stores the timestamp associated with the watermark.
_STATE_KEY = f"{SUMMARY.name}.state"


@dataclass(frozen=True)
class DefectSettings:
    """Settings for the defect summary job.

    ``batch_size`` limits the new inspections per batch; None processes the backlog in one batch.
    ``replay_window`` is the lookback, in ids below the watermark, that is reprocessed to pick up
    late-arriving details. ``model_files`` are JSON files of model names, which are loaded into the
    stored model map before each refresh. If ``source_models`` is set, the source's ``config_files``
    of kind ``models`` are loaded first.
    """

    batch_size: int | None = None
    replay_window: int = 500
    bootstrap_mode: str = "from_summary"
    retention: Retention = Retention()
    model_files: tuple[str, ...] = ()
    source_models: bool = False

    @property
    def loads_models(self) -> bool:
        return self.source_models or bool(self.model_files)

    def __post_init__(self):
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be positive")
        if self.replay_window < 0:
            raise ValueError("replay_window must not be negative")
        if self.bootstrap_mode not in BOOTSTRAP_MODES:
            raise ValueError(f"bootstrap mode must be one of {BOOTSTRAP_MODES}")


def run_defect_job(
    store: Store,
    source: Source,
    mode: str,
    now: datetime,
    settings: DefectSettings = DefectSettings(),
) -> DataFrame:
    """Run the job in ``init``, ``refresh`` or read-only ``status`` mode and return its status."""
    if mode not in JOB_MODES:
        raise ValueError(f"mode must be one of {JOB_MODES}, not {mode!r}")
    if mode == "init":
        initialize(store, settings)
    elif mode == "refresh":
        refresh_summary(store, source, now, settings)
    return get_summary_status(
        store.last_runs(JOB, STATUS_ROWS), JOB, get_summary_stats(store.latest())
    )


def initialize(store: Store, settings: DefectSettings = DefectSettings()) -> None:
    """Create the summary table and job state, unless the job is already initialised.

    The watermark starts at the stored summary's maximum id, or is left unset with ``from_zero``.
    """
    if _STATE_KEY in store.latest().marks:
        return
    with store.run(JOB) as run:
        max_id = watermark_micros = None
        if settings.bootstrap_mode == "from_summary" and run.has(SUMMARY):
            max_time_expr = F.unix_micros(F.max("date_time"))
            max_id, watermark_micros = (
                run.read(SUMMARY).agg(F.max("history_id"), max_time_expr).first()
            )
        run.declare(SUMMARY, SUMMARY_SCHEMA)
        _update_job_state(run, max_id, watermark_micros)
        _report_watermark(run)
        run.report(status="initialized", message=settings.bootstrap_mode)


def job_state(store: Store) -> DataFrame:
    """Return one row with the watermark (0 if unset), its timestamp, last status and log row count."""
    snapshot = store.latest()
    watermark_micros = F.lit(
        snapshot.marks.get(_STATE_KEY, {}).get("watermark_micros")
    ).cast("bigint")
    job_log = store.log().filter(F.col("job_name") == JOB)
    return job_log.agg(
        F.lit(get_watermark(snapshot, SUMMARY) or 0)
        .cast("bigint")
        .alias("last_success_history_id"),
        F.timestamp_micros(watermark_micros).alias("last_success_date_time"),
        F.max_by("status", "id").alias("last_status"),
        F.count("*").alias("log_rows"),
    )


def refresh_summary(
    store: Store,
    source: Source,
    now: datetime,
    settings: DefectSettings = DefectSettings(),
) -> None:
    """Refresh the summary in batches until it is up to date, then apply retention.

    Each batch commits its rows and watermark atomically. A failed batch is logged and changes
    nothing, and the next refresh resumes from it.
    """
    source = _with_loaded_models(store, source, settings)
    initialize(store, settings)
    caught_up = False
    while not caught_up:
        with store.run(JOB) as run:
            caught_up = _refresh_batch(run, source, settings)
    apply_retention(store, settings.retention, now)


def apply_retention(store: Store, retention: Retention, now: datetime) -> None:
    """Delete summary rows outside the retention policy, leaving the watermark unchanged."""
    if retention.mode == "off":
        return
    with store.run(JOB) as run:
        _report_watermark(run)
        summary = run.read(SUMMARY)
        (is_retained,) = build_retention_conditions(summary, [retention], now)
        agg_exprs = F.count("*"), F.collect_set(SUMMARY.partition())
        deleted_count, partitions = summary.filter(~is_retained).agg(*agg_exprs).first()
        if deleted_count:
            retained_df = run.read(SUMMARY, partitions).filter(is_retained)
            rewrite_summary(
                run, retained_df, partitions, lambda df: df.filter(~is_retained)
            )
        (stats_json,) = get_summary_stats(run).select(F.to_json(F.struct("*"))).first()
        run.report(
            status="retention_applied" if deleted_count else "retention_noop",
            candidate_count=deleted_count,
            message=f"{retention.mode}: deleted {deleted_count} rows, leaving {stats_json}",
        )


def rewrite_summary(
    run: Run,
    rows: DataFrame,
    partitions: Collection[int],
    touched: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
    most_added: float = inf,
) -> None:
    """Overwrite summary partitions and propagate the changed inspection keys downstream.

    ``touched`` filters a DataFrame to the rows that may have changed. A corrected serial number
    propagates both the old and the new vehicle id. ``most_added`` is an upper bound on the number
    of inserted rows.
    """
    old_df = run.read(SUMMARY, partitions)
    max_rows = max_partition_rows(run, [SUMMARY], partitions) + most_added
    new_df = write_with_stats(run, SUMMARY, rows, partitions, like, max_rows)

    def get_changed_keys() -> DataFrame:
        keys = find_changed_keys(
            touched(old_df), touched(new_df), ["history_id", "serial_number"]
        )
        return keys.toDF("history_id", "vehicle_id").filter(F.trim("vehicle_id") != "")

    invalidate_source_digests(run, SUMMARY)
    propagate_changed_keys(run, SUMMARY, get_changed_keys)


def _with_loaded_models(
    store: Store, source: Source, settings: DefectSettings
) -> Source:
    """Upsert any configured model files into the stored map and return a source that reads it."""
    if settings.source_models:
        load_model_map(store, filter_by_kind(source("config_files"), "models"))
    if settings.model_files:
        load_model_map(
            store, read_json_files(store.spark, settings.model_files, "models")
        )
    if not settings.loads_models:
        return source
    return lambda name: store.read(MODEL_MAP) if name == "model_map" else source(name)


def _refresh_batch(run: Run, source: Source, settings: DefectSettings) -> bool:
    """Summarise the replay window and the next batch of new ids. Return True once caught up."""
    _report_watermark(run)
    watermark = get_watermark(run, SUMMARY)
    inspections = localize(source("inspections"))
    pending_df = id_range(inspections, "history_id", watermark)
    batch_end = (
        find_nth_id(pending_df, "history_id", settings.batch_size)
        if settings.batch_size
        else None
    )
    candidates = select_refresh_candidates(
        inspections, watermark, settings.replay_window, batch_end
    )
    count, min_id, max_id, watermark_micros, partitions = candidates.agg(
        F.count("*"),
        F.min("history_id"),
        F.max("history_id"),
        F.unix_micros(F.max_by("date_time", "history_id")),
        F.collect_set(SUMMARY.partition()),
    ).first()
    if count == 0:
        run.report(status="noop", message="no inspections to summarise")
        return True

    # Pin both inputs to the same id range, even if new rows arrive in the source mid-batch.
    headers, details = (
        select_refresh_candidates(df, watermark, settings.replay_window, max_id)
        for df in (inspections, source("defect_details"))
    )
    updates_df = summarize_inspections(headers, details, source("model_map"))
    has_new_ids = watermark is None or max_id > watermark
    existing_df = run.read(SUMMARY, partitions)
    if (
        has_new_ids
        or not updates_df.subtract(existing_df.select(*updates_df.columns)).isEmpty()
    ):
        merged_df = upsert(existing_df, updates_df, SUMMARY.key)
        ids = existing_df.select("history_id").union(headers.select("history_id"))
        in_batch = F.col("history_id").between(min_id, max_id)
        rewrite_summary(
            run, merged_df, partitions, lambda df: df.filter(in_batch), ids, count
        )
    if has_new_ids:
        _update_job_state(run, max_id, watermark_micros)
    run.report(
        candidate_count=count,
        upserted_count=count,
        batch_min_history_id=min_id,
        batch_max_history_id=max_id,
        watermark_after=get_watermark(run, SUMMARY),
        message="new_and_replay" if has_new_ids else "replay_only",
    )
    return batch_end is None


def _report_watermark(run: Run) -> None:
    watermark = get_watermark(run, SUMMARY) or 0
    run.report(watermark_before=watermark, watermark_after=watermark)


def _update_job_state(
    run: Run, history_id: int | None, watermark_micros: int | None
) -> None:
    set_watermark(run, SUMMARY, history_id)
    run.marks[_STATE_KEY] = {"watermark_micros": watermark_micros}
