"""Tests that incremental batches process only changed data and match a full rebuild."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paintflow.jobs import landing, tables
from paintflow.jobs.cycle import run_cycle
from paintflow.jobs.defects import DefectSettings
from paintflow.jobs.warehouse import table_totals
from paintflow.operators.id_ranges import id_range
from paintflow.operators.monitoring import compute_freshness_watermarks
from paintflow.operators.retention import Retention
from paintflow.rules import BODY_RANGE_DIGITS, INSPECTION_RANGE_IDS
from paintflow.sources.store import MAX_PARTITIONS, Store, Table, partition_of
from paintflow.sources.tables import folder_source
from tests import builders as make
from tests.builders import NOW, make_pass, make_inspection, collect_values
from tests.compare import assert_same_rows
from tests.work import folders_opened, get_rewritten_partitions

NUM_PARTITIONS = 8
VEHICLE_PARTITIONED_TABLES = (
    tables.REGISTRY,
    tables.DETECTIONS,
    tables.ENRICHED,
    tables.VEHICLE_PROFILES,
    tables.QUALITY_MART,
)


def make_body_id(partition: int, serial: int) -> str:
    return f"7820260{partition:02d}{serial:04d}0"


BODY_IDS = [
    make_body_id(partition, serial)
    for partition in range(NUM_PARTITIONS)
    for serial in range(5)
]
SOURCE_ROWS = {
    "station_passes": [make_pass(n, body_id, n) for n, body_id in enumerate(BODY_IDS)],
    "inspections": [
        make_inspection(n, body_id)
        for n, body_id in enumerate([*BODY_IDS, make_body_id(7, 9)], 1)
    ],
    "rb_positions": [make.make_position(1, make_body_id(1, 0))],
    "project_orders": [make.make_order("P-1", make_body_id(2, 0))],
}


@pytest.fixture
def plant_with(spark, tmp_path_factory):
    def make_source(**overrides):
        source_dir = make.write_tables(
            tmp_path_factory.mktemp("plant"), **{**SOURCE_ROWS, **overrides}
        )
        return folder_source(spark, source_dir)

    return make_source


def cycle(store, source, settings=DefectSettings()):
    assert [step.status for step in run_cycle(store, source, NOW, settings)] == [
        "success"
    ] * 3
    return store.latest()


def relative_partition_numbers(partitions):
    return {
        number - int(make_body_id(0, 0)[:BODY_RANGE_DIGITS]) % MAX_PARTITIONS
        for number in partitions
    }


def written(after, before):
    """Return the partitions rewritten between two snapshots for each vehicle-partitioned table."""
    return [
        relative_partition_numbers(get_rewritten_partitions(t, after, before))
        for t in VEHICLE_PARTITIONED_TABLES
    ]


def test_cycles_process_only_changed_partitions(spark, store, plant_with, tmp_path):
    initial = cycle(store, plant_with())
    after_noop = cycle(store, plant_with())
    assert [
        name
        for name in after_noop.tables
        if after_noop.tables[name] != initial.tables[name]
    ] == [tables.FRESHNESS.name]

    passes = SOURCE_ROWS["station_passes"] + [
        make_pass(100 + n, make_body_id(7, n % 10), 99 + n) for n in range(200)
    ]
    with folders_opened() as opened_paths:
        after_batch = cycle(store, plant_with(station_passes=passes))
    assert written(after_batch, after_noop) == [{7}, set(), {7}, {7}, {7}]
    prefixes = tuple(f"{table.name}/" for table in VEHICLE_PARTITIONED_TABLES)
    assert relative_partition_numbers(
        partition_of(path) for path in opened_paths if path.startswith(prefixes)
    ) == {7}

    corrected_inspection = make_inspection(len(BODY_IDS), f" {make_body_id(3, 0)}")
    updated_source = plant_with(
        station_passes=passes,
        inspections=[
            *SOURCE_ROWS["inspections"][:-2],
            corrected_inspection,
            SOURCE_ROWS["inspections"][-1],
        ],
        rb_positions=[make.make_position(1, make_body_id(4, 0))],
        project_orders=[
            *SOURCE_ROWS["project_orders"],
            make.make_order("P-2", make_body_id(5, 0)),
        ],
    )
    retention_settings = DefectSettings(retention=Retention("max_rows", len(BODY_IDS)))
    latest = cycle(store, updated_source, retention_settings)
    affected_partitions = {0, 1, 3, 4, 5, 7}
    assert written(latest, after_batch) == [
        {5},
        {0, 3, 7},
        {0, 5, 7},
        affected_partitions,
        affected_partitions - {3},
    ]
    rebuilt = cycle(
        Store(spark, str(tmp_path / "rebuilt")), updated_source, retention_settings
    )
    for table in tables.WAREHOUSE_TABLES:
        assert_same_rows(latest.read(table), rebuilt.read(table))
    assert_same_rows(table_totals(latest), table_totals(rebuilt))


def test_new_code_name_rewrites_only_partitions_using_that_code(
    spark, store, plant_with
):
    rare_color_pass = make_pass(
        99, make_body_id(6, 0), 99, mds_data=make.make_telegram(color="C777")
    )
    passes = [*SOURCE_ROWS["station_passes"], rare_color_pass]
    initial = cycle(store, plant_with(station_passes=passes))
    codes = [{"id": 1, "kind": "color", "code": "C777", "code_name": "Teal"}]
    updated = cycle(store, plant_with(station_passes=passes, code_dictionary=codes))
    assert written(updated, initial) == [set(), set(), set(), {6}, {6}]
    teal_df = updated.read(tables.QUALITY_MART).filter("tracking_color_name = 'Teal'")
    assert collect_values(teal_df, "vehicle_id") == [make_body_id(6, 0)]


def test_new_inspections_update_freshness_watermarks_without_full_scan(
    store, plant_with
):
    existing_rows = [
        make_inspection(n * INSPECTION_RANGE_IDS, BODY_IDS[n], 9 - n) for n in range(4)
    ]
    latest_row = make_inspection(existing_rows[-1]["history_id"] + 1, BODY_IDS[0], 20)
    cycle(store, plant_with(inspections=existing_rows))
    # The second iteration backdates the latest inspection, so the watermark must move backward.
    for new_row in (latest_row, {**latest_row, "date_time": make.START}):
        with folders_opened() as opened_paths:
            snapshot = cycle(store, plant_with(inspections=[*existing_rows, new_row]))
        summary_paths = [
            path for path in opened_paths if path.startswith("defect_summary/")
        ]
        assert summary_paths and all("partition_no=3" in path for path in summary_paths)
        expected_df = compute_freshness_watermarks(
            snapshot.read(tables.LANDED_POSITIONS), snapshot.read(tables.SUMMARY)
        )
        assert_same_rows(
            snapshot.read(tables.FRESHNESS).drop("updated_at"), expected_df
        )


LOG_TABLE = Table("log", ("id",))


def ingest_up_to(store, count):
    source_df = store.spark.range(0, count, 1, 1)
    landing.land_by_id(
        store, "landing", LOG_TABLE, lambda last_id: id_range(source_df, "id", last_id)
    )
    return store.latest()


def test_small_batches_have_at_most_2x_write_amplification(store):
    folder_counts = [
        len(ingest_up_to(store, 2 * n).folders(LOG_TABLE)) for n in range(1, 101)
    ]
    root = Path(store.root.removeprefix("file:"))
    assert (
        sum(pq.read_metadata(file).num_rows for file in root.rglob("*.parquet"))
        <= 2 * 200
    )
    assert max(folder_counts) <= 20
    assert max(run_file.stat().st_size for run_file in root.glob("runs/*.json")) < 500
    assert collect_values(store.read(LOG_TABLE), "id") == list(range(200))
    recent_df = landing.read_landed_after(store.latest(), LOG_TABLE, 195)
    assert (collect_values(recent_df, "run_no"), len(recent_df.inputFiles())) == (
        [99, 99, 100, 100],
        2,
    )


def test_compaction_never_rewrites_closed_ranges(store, monkeypatch):
    monkeypatch.setattr(landing, "CLOSED_ROWS", 10)
    monkeypatch.setattr(landing, "JOINED_AT_ONCE", 2)
    snapshots = {
        count: ingest_up_to(store, count)
        for count in (1, 2, 3, 4, 11, 12, 13, 14, 40, 41, 42)
    }
    folder_counts = [
        len(snapshot.folders(LOG_TABLE)) for snapshot in snapshots.values()
    ]
    assert folder_counts == [1, 1, 2, 1, 1, 2, 2, 3, 3, 4, 4]
    latest = snapshots[42]
    assert latest.folders(LOG_TABLE)[:1] == snapshots[11].folders(LOG_TABLE)
    assert latest.folders(LOG_TABLE)[:3] == snapshots[40].folders(LOG_TABLE)
    ids_per_folder = [
        collect_values(latest.scan(latest.schema(LOG_TABLE), [folder]), "id")
        for folder in latest.folders(LOG_TABLE)
    ]
    assert ids_per_folder == [[*range(11)], [11, 12, 13], [*range(14, 40)], [40, 41]]
    assert collect_values(
        landing.read_landed_after(latest, LOG_TABLE, 12), "id"
    ) == list(range(13, 42))
