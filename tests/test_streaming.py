"""Test the streaming jobs with out-of-order input, a restart after each batch, and batch replay."""

import json
import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paintflow.jobs import tables
from paintflow.jobs.device_configs import filter_by_kind
from paintflow.jobs.landing import import_tables
from paintflow.plans.sql import load_statements
from paintflow.schemas import POSITION_COLUMNS, REGISTRY_COLUMNS, SUMMARY_COLUMNS
from paintflow.sources.files import Folder
from paintflow.sources.tables import folder_source, stream_table
from paintflow.streaming.defects import maintain_summary
from paintflow.streaming.passes import maintain_throughput, maintain_registry
from paintflow.streaming.tracking import archive_events, read_archive, track_positions
from tests import builders as make
from tests.builders import BODY_A, make_pass, deliver, collect_rows, collect_values
from tests.compare import assert_same_rows, run_sql

SQL = load_statements()


@pytest.fixture
def source(spark, awkward_dir):
    return folder_source(spark, awkward_dir)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a generator that writes a random third of each table per batch and yields the streams.

    Each file is backdated sixty days before the previous one to simulate a restored backlog.
    """

    def generate_batches(*table_names):
        rows_by_table = {
            n: pq.read_table(f"{awkward_dir}/{n}.parquet").to_pylist()
            for n in table_names
        }
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)
        for batch_index in range(3):
            for name, rows in rows_by_table.items():
                deliver(tmp_path, name, rows[batch_index::3], days_old=60 * batch_index)
            yield [stream_table(spark, str(tmp_path), name) for name in table_names]

    return generate_batches


@pytest.fixture
def run_with_a_crash(store, feed, monkeypatch):
    """Run a streaming job over all batches, crashing once just after a batch commits to the store."""
    create_text = Folder.create_text

    def commit_then_crash(folder, name, text):
        monkeypatch.undo()
        create_text(folder, name, text)
        raise OSError("killed")

    def run(start_query, *table_names):
        for batch_index, streams in enumerate(feed(*table_names)):
            if batch_index == 1:
                monkeypatch.setattr(Folder, "create_text", commit_then_crash)
                with pytest.raises(StreamingQueryException, match="killed"):
                    start_query(*streams).awaitTermination()
            start_query(*streams).awaitTermination()
        assert collect_values(store.log().filter("status = 'noop'"), "message") == [
            "batch 1"
        ]

    return run


def test_tracking_matches_in_order_processing(
    store, source, awkward_dir, run_with_a_crash
):
    seed_tables = {
        tables.POSITIONS: "rb_positions",
        tables.CODE_DICTIONARY: "code_dictionary",
    }
    import_tables(
        store, {table_def: source(name) for table_def, name in seed_tables.items()}
    )
    active_config_df = filter_by_kind(source("config_files"), "active")
    run_with_a_crash(
        lambda frame_stream: track_positions(frame_stream, store, active_config_df),
        "tag_frames",
    )
    positions_df = store.read(tables.POSITIONS).select(*POSITION_COLUMNS)
    assert_same_rows(
        positions_df, run_sql(awkward_dir, SQL["track_position_state_stream"])
    )
    codes_df = store.read(tables.CODE_DICTIONARY)
    columns = ["kind", "code", "code_name", "is_defined"]
    expected = run_sql(awkward_dir, SQL["discover_vehicle_codes"]).select(columns)
    assert_same_rows(codes_df.filter("kind <> 'carrier'").select(columns), expected)
    assert len(set(collect_values(codes_df, "id"))) == codes_df.count()


def test_archive_stores_each_frame_exactly_once(spark, feed, awkward_dir, tmp_path):
    archive_dir = str(tmp_path / "archive")
    for (frame_stream,) in feed("tag_frames"):
        for _ in range(2):
            archive_events(frame_stream, archive_dir).awaitTermination()
    assert_same_rows(
        read_archive(spark, archive_dir),
        run_sql(awkward_dir, SQL["archive_tag_events_stream"]),
    )


def test_frame_stream_supports_json_lines(spark, tmp_path):
    # One synthetic frame and one deliberately truncated line.
    lines = [
        json.dumps(make.make_frame(1, "P1.skid", 17), default=datetime.isoformat),
        "{cut off",
    ]
    (tmp_path / "tag_frames.json").write_text("\n".join(lines))
    frame_stream = stream_table(spark, str(tmp_path), "tag_frames", "json")
    archive_dir = f"{tmp_path}/out"
    archive_events(frame_stream, archive_dir).awaitTermination()
    received_at = datetime(2026, 5, 10, 8, 0, 1)
    assert collect_rows(read_archive(spark, archive_dir)) == [
        (1, "P1.skid", "17", received_at)
    ]


def test_live_registry_matches_full_rebuild(
    store, source, awkward_dir, run_with_a_crash
):
    load_orders = partial(source, "project_orders")
    run_with_a_crash(
        lambda pass_stream: maintain_registry(pass_stream, store, load_orders),
        "station_passes",
    )
    registry_df = store.read(tables.LIVE_REGISTRY).select(*REGISTRY_COLUMNS)
    assert_same_rows(registry_df, run_sql(awkward_dir, SQL["rebuild_body_registry"]))


def test_live_registry_applies_order_changes_to_bodies_without_new_passes(
    spark, store, tmp_path
):
    for pass_id, order_numbers in enumerate([[], ["P-1"], []]):
        body_id = make.BODY_C if pass_id else BODY_A
        deliver(tmp_path, "station_passes", [make_pass(pass_id, body_id, 0)])
        orders_df = make.table(
            spark, "project_orders", [make.make_order(n, BODY_A) for n in order_numbers]
        )
        pass_stream = stream_table(spark, str(tmp_path), "station_passes")
        maintain_registry(pass_stream, store, lambda: orders_df).awaitTermination()
        matched_df = store.read(tables.LIVE_REGISTRY).dropna(
            subset="project_vehicle_no"
        )
        assert collect_values(matched_df, "project_vehicle_no") == order_numbers


def test_live_summary_matches_full_refresh(
    store, source, awkward_dir, run_with_a_crash
):
    start_query = partial(
        maintain_summary, store=store, model_map=partial(source, "model_map")
    )
    run_with_a_crash(start_query, "inspections", "defect_details")
    summary_df = store.read(tables.SUMMARY).select(*SUMMARY_COLUMNS)
    assert_same_rows(summary_df, run_sql(awkward_dir, SQL["refresh_defect_summary"]))
    pending_ids = set(
        collect_values(store.read(tables.PENDING_DEFECT_COUNTS), "history_id")
    )
    assert pending_ids and pending_ids.isdisjoint(
        collect_values(summary_df, "history_id")
    )


def test_late_arriving_pass_updates_its_hourly_window_in_running_query(
    spark, store, tmp_path
):
    first_batch = [
        make_pass(1, BODY_A, 0),
        make_pass(2, None, 0.5, None, skid_is_empty=1),
        make_pass(3, "", 2000),
    ]
    deliver(tmp_path, "station_passes", first_batch)
    pass_stream = stream_table(spark, str(tmp_path), "station_passes")
    query = maintain_throughput(pass_stream, store, every="1 second")
    query.processAllAvailable()
    deliver(
        tmp_path,
        "station_passes",
        [make_pass(4, BODY_A, 0.99), make_pass(5, BODY_A, 0, None)],
    )
    query.processAllAvailable()
    query.stop()
    assert collect_rows(store.read(tables.THROUGHPUT)) == [
        (None, make.START, 2, 1, 1),
        ("S1", make.START, 2, 2, 0),
        ("S1", first_batch[2]["date_evt"], 1, 0, 0),
    ]
