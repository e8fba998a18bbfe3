"""Streaming services for the PLC feed: position state tracking and raw event archiving."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paintflow.jobs.device_configs import load_entries, filter_by_kind
from paintflow.jobs.master_data import (
    add_unseen_codes,
    hand_on_positions,
    load_dictionaries,
    seed_positions,
)
from paintflow.jobs.overview import update_overview
from paintflow.jobs.publishing import publish
from paintflow.jobs.tables import LIVE_OVERVIEW, POSITIONS
from paintflow.operators.devices import get_configured_devices, read_entries
from paintflow.operators.frames import (
    body_events,
    decode_frames,
    extract_raw_events,
    build_tag_routes,
)
from paintflow.operators.positions import apply_events, get_latest_events
from paintflow.session import background, cached
from paintflow.sources.store import Run, Store
from paintflow.streaming.batches import merge_batches, build_stream_writer

JOB_NAME = "position_tracking"
ARCHIVE_SCHEMA = "seq bigint, tag string, value_text string, event_time timestamp_ntz"


def track_positions(
    frames_df: DataFrame,
    store: Store,
    active_files_df: DataFrame,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Update stored positions from a stream of frames and add new codes to the dictionary.

    Malformed and rejected frames are skipped. Tag routes are built from the configuration and
    positions at startup, so restart the service after changing either.
    """
    merge = _make_frame_merger(store, read_entries(active_files_df), clock)
    return merge_batches(frames_df, store, JOB_NAME, merge, trigger_interval)


def run_tracking_job(
    frames_df: DataFrame,
    store: Store,
    files_df: DataFrame,
    load_orders: Callable[[], DataFrame],
    database: str,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Seed dictionaries and positions from ``files_df``, then maintain them and the overview.

    The overview is committed atomically with each batch's positions and codes, and can be queried
    in SQL as ``live_position_overview`` in ``database``. Restarts do not create duplicates.
    """
    active_files_df = filter_by_kind(files_df, "active")
    load_dictionaries(store, filter_by_kind(files_df, "dictionary"), clock())
    entries_df = load_entries(active_files_df)
    seed_positions(store, active_files_df, clock(), entries=entries_df)
    merge_frames = _make_frame_merger(store, entries_df, clock)
    publish_overview = partial(publish, store, database, [LIVE_OVERVIEW])

    def merge(run: Run, batch_df: DataFrame) -> None:
        merge_frames(run, batch_df)
        update_overview(run, load_orders())

    with store.run("position_overview") as run:
        update_overview(run, load_orders())
    publish_overview()
    return merge_batches(
        frames_df, store, JOB_NAME, merge, trigger_interval, publish_overview
    )


def archive_events(
    frames_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each data change event in the stream to the archive in ``folder`` exactly once."""
    writer = build_stream_writer(
        extract_raw_events(frames_df), f"{folder}/checkpoint", trigger_interval
    )
    return writer.format("parquet").start(f"{folder}/events")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events from all batches committed by ``archive_events``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/events")


def _make_frame_merger(
    store: Store, entries_df: DataFrame, clock: Callable[[], datetime]
) -> Callable[[Run, DataFrame], None]:
    devices_df = get_configured_devices(entries_df)
    routes = build_tag_routes(devices_df, store.read(POSITIONS), reused=True)

    def merge(run: Run, batch_df: DataFrame) -> None:
        with cached(decode_frames(batch_df, routes).drop("vehicle_id")) as events_df:
            run.report(candidate_count=events_df.count())
            latest_df = get_latest_events(events_df)
            keys_df = events_df.selectExpr("position_id AS id")
            with background(store.spark) as submit:
                submit(
                    run.update,
                    POSITIONS,
                    keys_df,
                    lambda positions_df: apply_events(positions_df, latest_df),
                )
                submit(hand_on_positions, run, latest_df)
                submit(add_unseen_codes, run, body_events(events_df), clock())

    return merge
