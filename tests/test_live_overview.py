"""Tests for per-partition live overview updates from frames, codes, orders and manual changes."""

import pytest

from paintflow.jobs import master_data
from paintflow.jobs.landing import import_tables
from paintflow.jobs.tables import (
    CODE_DICTIONARY,
    LIVE_OVERVIEW,
    POSITIONS,
    PROCESS_AREAS,
)
from paintflow.operators.facts import carrier_positions
from paintflow.operators.marts import position_overview
from paintflow.rules import POSITION_RANGE_IDS
from paintflow.sources.tables import folder_source, stream_table
from paintflow.streaming.plant import Deployment
from paintflow.streaming.tracking import run_tracking_job
from tests import builders as make
from tests.builders import (
    BODY_A,
    BODY_B,
    BODY_C,
    make_frame,
    make_body_value,
    deliver,
    collect_rows,
    table,
)
from tests.compare import assert_same_rows
from tests.work import get_rewritten_partitions

# One position in each of four ID-range partitions. The second has a body type that is not in any dictionary.
VEHICLE_STATES = [(None, None), ("x", "BT999"), (BODY_C, None), ("y", None)]
POSITION_ROWS = [
    make.make_position(
        partition * POSITION_RANGE_IDS,
        vehicle_id,
        tag=f".place{partition}",
        body_type=body_type,
    )
    | {"process_area": f"Area {partition}"}
    for partition, (vehicle_id, body_type) in enumerate(VEHICLE_STATES)
]


@pytest.fixture
def running():
    queries = []
    yield queries.append
    for query in queries:
        query.stop()


def test_changes_rewrite_only_affected_partitions_and_match_full_rebuild(
    spark, store, tmp_path, running
):
    import_tables(store, {POSITIONS: table(spark, "rb_positions", POSITION_ROWS)})
    deliver(tmp_path, "tag_frames", [])
    stream_df = stream_table(spark, str(tmp_path), "tag_frames")
    order_rows = []

    def read_orders():
        return table(spark, "project_orders", order_rows)

    query = run_tracking_job(
        stream_df, store, table(spark, "config_files"), read_orders, "live", "0 seconds"
    )
    running(query)
    query.processAllAvailable()

    def process_frame(frame):
        before = store.latest()
        deliver(tmp_path, "tag_frames", [frame])
        query.processAllAvailable()
        after = store.latest()
        carriers_df = carrier_positions(after.read(POSITIONS), read_orders())
        rebuilt_df = position_overview(
            carriers_df, *map(after.read, (PROCESS_AREAS, CODE_DICTIONARY))
        )
        assert_same_rows(spark.table("live.live_position_overview"), rebuilt_df)
        return get_rewritten_partitions(LIVE_OVERVIEW, after, before)

    assert process_frame(make_frame(1, ".place0", make_body_value(BODY_A))) == {0}
    assert process_frame(
        make_frame(2, ".place0", make_body_value(BODY_B, "BT999"))
    ) == {0, 1}
    assert process_frame(make_frame(3, ".unknown", make_body_value())) == set()
    order_rows.append(make.make_order("P-1", BODY_C))
    master_data.clear_positions(
        store, make.make_df(spark, "tag string", [(".place3",)])
    )
    assert process_frame(make_frame(4, ".unknown", make_body_value())) == {2, 3}
    document = {"process_areas": [{"area_name": "Area 1", "description": "Oven"}]}
    config_df = table(spark, "config_files", [make.a_file(1, "dictionary", document)])
    for seq, expected_partitions in ((5, {1}), (6, set())):
        master_data.load_dictionaries(store, config_df, make.received(seq))
        assert (
            process_frame(make_frame(seq, ".unknown", make_body_value()))
            == expected_partitions
        )


def test_failed_refresh_preserves_warehouse_and_does_not_stop_tracking(
    spark, tmp_path, running
):
    inspections = [make.make_inspection(1, BODY_A)]
    source_dir = make.write_tables(
        tmp_path, rb_positions=POSITION_ROWS[:1], inspections=inspections
    )
    (stream_dir := tmp_path / "inbox").mkdir()
    unavailable_tables = set()

    def read_source(name):
        return folder_source(
            spark, "/nowhere" if name in unavailable_tables else source_dir
        )(name)

    def process_and_refresh(frame):
        deliver(stream_dir, "tag_frames", [frame])
        query.processAllAvailable()
        statuses = [outcome.status for outcome in deployment.refresh()]
        columns = ("vehicle_id", "tracking_type_name", "current_position_id")
        return statuses[-1], collect_rows(
            spark.table("deployed.dim_vehicle_profile"), *columns
        )

    deployment = Deployment(spark, str(tmp_path / "plant"), read_source, "deployed")
    deliver(stream_dir, "tag_frames", [])
    running(
        query := deployment.track(
            stream_table(spark, str(stream_dir), "tag_frames"), "0 seconds"
        )
    )
    initial_rows = [(BODY_A, "未定义车型-BT001", 0)]
    assert process_and_refresh(make_frame(1, ".place0", make_body_value(BODY_A))) == (
        "success",
        initial_rows,
    )
    unavailable_tables.add("inspections")
    assert process_and_refresh(make_frame(2, ".place0", make_body_value(BODY_B))) == (
        "skipped",
        initial_rows,
    )
    assert collect_rows(
        spark.table("deployed.live_position_overview"), "vehicle_id"
    ) == [(BODY_B,)]
    unavailable_tables.clear()
    final_rows = [(BODY_A, None, None), (BODY_C, "未定义车型-BT002", 0)]
    assert process_and_refresh(
        make_frame(3, ".place0", make_body_value(BODY_C, "BT002"))
    ) == ("success", final_rows)
