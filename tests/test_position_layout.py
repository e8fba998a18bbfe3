"""Test that position and overview partition counts depend on row count, even with sparse ids."""

from paintflow import rules
from paintflow.jobs.landing import import_tables
from paintflow.jobs.tables import LIVE_OVERVIEW, POSITIONS
from paintflow.operators import devices
from paintflow.sources.store import Store, partition_of
from paintflow.sources.tables import stream_table
from paintflow.streaming.tracking import run_tracking_job
from tests import builders as make
from tests.builders import (
    BODY_A,
    BODY_B,
    make_frame,
    make_body_value,
    deliver,
    collect_rows,
    table,
)
from tests.work import get_rewritten_partitions

# Each position falls in a separate id range.
SPARSE_POSITIONS = [
    make.make_position(i * rules.POSITION_RANGE_IDS, BODY_A, tag=f".place{i}")
    for i in range(100)
]
VEHICLE_BY_TAG = {position["tag"]: BODY_A for position in SPARSE_POSITIONS}


def track(store, input_dir, frames, device_configs=()):
    """Start a new tracking job, process the frames, and return the overview's tags and vehicles."""
    spark = store.spark
    config_df = table(
        spark,
        "config_files",
        [make.a_file(1, "active", {"config": {"P1": device_configs}})],
    )
    deliver(input_dir, "tag_frames", frames)
    frame_stream = stream_table(spark, str(input_dir), "tag_frames")
    orders_df = table(spark, "project_orders")
    reopened_store = Store(spark, store.root)
    run_tracking_job(
        frame_stream, reopened_store, config_df, lambda: orders_df, "sparse"
    ).awaitTermination()
    return collect_rows(
        spark.table("sparse.live_position_overview"), "tag", "vehicle_id"
    )


def partition_counts(store):
    folders_per_table = map(store.latest().folders, (POSITIONS, LIVE_OVERVIEW))
    return [len({*map(partition_of, folders)}) for folders in folders_per_table]


def test_sparse_ids_share_partitions_and_frames_rewrite_only_affected_partitions(
    spark, store, tmp_path
):
    import_tables(store, {POSITIONS: table(spark, "rb_positions", SPARSE_POSITIONS)})
    device_configs = [{"tag": ".place70", "tag_carrier_id": ".skid70"}]
    track(store, tmp_path, [], device_configs)
    assert partition_counts(store) == [31, 31]
    snapshot_before = store.latest()
    frames = [
        make_frame(1, ".place99", make_body_value(BODY_B)),
        make_frame(2, ".skid70", "0"),
    ]
    expected = VEHICLE_BY_TAG | {".place99": BODY_B}
    del expected[".place70"]
    assert track(store, tmp_path, frames, device_configs) == sorted(expected.items())
    for table_def in (POSITIONS, LIVE_OVERVIEW):
        assert get_rewritten_partitions(table_def, store.latest(), snapshot_before) == {
            99 % 31,
            70 % 31,
        }


def test_partition_count_grows_when_positions_exceed_capacity(
    spark, store, tmp_path, monkeypatch
):
    # With a capacity of four rows per partition, 31 partitions hold 100 positions but not 130.
    monkeypatch.setattr(rules, "POSITION_RANGE_IDS", 4)
    import_tables(store, {POSITIONS: table(spark, "rb_positions", SPARSE_POSITIONS)})
    track(store, tmp_path, [])
    assert partition_counts(store) == [31, 31]
    new_positions = {f".new{i}": None for i in range(30)}
    device_configs = [{"tag": tag, "carrier_id": "7"} for tag in new_positions]
    overview_rows = track(
        store,
        tmp_path,
        [make_frame(1, ".place99", make_body_value(BODY_B))],
        device_configs,
    )
    assert overview_rows == sorted(
        (VEHICLE_BY_TAG | new_positions | {".place99": BODY_B}).items()
    )
    assert partition_counts(store) == [61, 61]
    assert collect_rows(store.read(POSITIONS), "tag", "vehicle_id") == overview_rows


def test_startup_parses_device_config_once_for_positions_and_routes(
    store, tmp_path, monkeypatch
):
    original_parse = devices.parse_documents
    calls = []
    monkeypatch.setattr(
        devices,
        "parse_documents",
        lambda config_df: calls.append(1) or original_parse(config_df),
    )
    frames = [make_frame(1, ".body", make_body_value()), make_frame(2, ".skid", 7)]
    device_configs = [{"tag": ".body", "tag_carrier_id": ".skid"}]
    assert track(store, tmp_path, frames, device_configs) == [(".body", BODY_A)]
    assert len(calls) == 1
