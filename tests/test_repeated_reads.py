"""Test that jobs read their input once and sample it only when that can affect the write."""

import pytest

from paintflow.jobs import census, master_data, tables
from paintflow.jobs.cycle import run_cycle
from paintflow.jobs.passes import refresh_registry, sync_passes
from paintflow.operators.registry import summarize_passes
from paintflow.schemas import REGISTRY_COLUMNS
from paintflow.sources import scratch
from paintflow.sources.store import Store
from paintflow.sources.tables import folder_source, stream_table
from paintflow.streaming.tracking import track_positions
from tests import builders as make
from tests.builders import (
    BODY_A,
    BODY_B,
    BODY_C,
    NOW,
    make_pass,
    make_inspection,
    collect_rows,
)
from tests.compare import assert_same_rows
from tests.work import task_totals

BODY_IDS = (BODY_A, BODY_B, BODY_C)


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled."""
    return make.with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def store(unbroadcast, tmp_path):
    return Store(unbroadcast, str(tmp_path / "store"))


@pytest.fixture
def source_with(unbroadcast, tmp_path_factory):
    def build_source(**rows_by_table):
        return folder_source(
            unbroadcast,
            make.write_tables(tmp_path_factory.mktemp("in"), **rows_by_table),
        )

    return build_source


def spy_on_calls(monkeypatch, module, name):
    original, calls = getattr(module, name), []
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def cycle(store, source):
    assert [step.status for step in run_cycle(store, source, NOW)] == ["success"] * 3


def test_initial_registry_load_reads_passes_once(store, source_with):
    pass_rows = [make_pass(n, BODY_IDS[n % 3], n) for n in range(900)]
    source = source_with(station_passes=pass_rows)
    sync_passes(store, source("station_passes"))
    with task_totals(store.spark) as metrics:
        refresh_registry(store, None, source("project_orders"), NOW)
    assert len(pass_rows) <= metrics["read"] < 1.1 * len(pass_rows)


@pytest.mark.parametrize("copies", [0, 2])
def test_initial_registry_load_handles_empty_input_and_malformed_passes(
    store, source_with, copies
):
    malformed_passes = [
        make_pass(1, None, 1),
        make_pass(2, "", 2),
        make_pass(3, BODY_A, 3, None, mds_data=None),
    ]
    source = source_with(
        station_passes=[*malformed_passes, make_pass(4, BODY_B, 4, date_evt=None)]
        * copies
    )
    refresh_registry(store, source("station_passes"), source("project_orders"), NOW)
    registry_df = store.read(tables.REGISTRY).select(*REGISTRY_COLUMNS)
    assert_same_rows(registry_df, summarize_passes(source("station_passes")))


def test_cycle_skips_hot_key_sampling_for_known_small_partitions(
    store, source_with, monkeypatch
):
    def build_source(body_count):
        return source_with(
            station_passes=[make_pass(n, BODY_IDS[n], n) for n in range(body_count)],
            inspections=[make_inspection(n, BODY_IDS[n]) for n in range(body_count)],
            rb_positions=[make.make_position(1, BODY_A)],
            project_orders=[
                make.make_order(f"P-{n}", BODY_IDS[n]) for n in range(body_count)
            ],
        )

    cycle(store, build_source(1))
    sampling_calls = spy_on_calls(monkeypatch, census, "hot_keys")
    cycle(store, build_source(3))
    assert sampling_calls == []
    assert make.collect_values(store.read(tables.QUALITY_MART), "vehicle_id") == [
        *BODY_IDS
    ]


def test_skewed_vehicle_key_is_still_salted(splitting_spark, tmp_path, monkeypatch):
    store = Store(splitting_spark, str(tmp_path / "store"))
    inspections = [make_inspection(n) for n in range(200)]
    source = make.make_source(
        splitting_spark,
        station_passes=[make_pass(1, BODY_A, 0)],
        inspections=inspections,
    )
    write_calls = spy_on_calls(monkeypatch, census, "_gathered")
    cycle(store, source)
    salted_tables = {
        table for table, df, _ in write_calls if df.filter("_lane > 0").count()
    }
    assert salted_tables >= {tables.SUMMARY, tables.DETECTIONS, tables.ENRICHED}


def test_partition_written_without_stats_has_unbounded_size_estimate(store):
    df = (
        store.spark.range(5)
        .toDF("history_id")
        .selectExpr("*", "current_timestamp() date_time")
    )
    with store.run("job") as run:
        census.write_with_stats(run, tables.SUMMARY, df)
        assert census.max_partition_rows(run, [tables.SUMMARY], None) == 5
        run.append(tables.SUMMARY, df)
        assert census.max_partition_rows(run, [tables.SUMMARY], None) == float("inf")
        assert census.max_partition_rows(run, [tables.SUMMARY], [1]) == 0


def test_master_data_documents_are_read_once(store, source_with):
    areas = {
        "process_areas": [{"area_name": "oven"}, {}],
        "carrier_types": [{"type_code": "S"}],
    }
    models = [{"model": 1, "type_name": "saloon"}, {"model": None}]
    for document, load in (
        (areas, lambda config_df: master_data.load_dictionaries(store, config_df, NOW)),
        (models, lambda config_df: master_data.load_model_map(store, config_df)),
    ):
        config_rows = [
            make.a_file(n, "any", type(document)() if n else document)
            for n in range(300)
        ]
        with task_totals(store.spark) as metrics:
            load(source_with(config_files=config_rows)("config_files"))
        assert len(config_rows) <= metrics["read"] < 1.5 * len(config_rows)
    assert collect_rows(store.read(tables.PROCESS_AREAS), "area_name") == [("oven",)]
    assert collect_rows(store.read(tables.MODEL_MAP), "model", "type_name") == [
        (1, "saloon")
    ]
    for skipped_table in (tables.SKIPPED_ENTRIES, tables.SKIPPED_MODELS):
        assert store.read(skipped_table).count() == 1


def test_tracking_materializes_routes_once(store, source_with, tmp_path, monkeypatch):
    source = source_with(rb_positions=[make.make_position(1)])
    with store.run("job") as run:
        run.replace(tables.POSITIONS, source("rb_positions"))
    make.deliver(
        tmp_path, "tag_frames", [make.make_frame(1, "P1.body1", make.make_body_value())]
    )
    scratch_calls = spy_on_calls(monkeypatch, scratch, "scratch_folder")
    frame_stream = stream_table(store.spark, str(tmp_path), "tag_frames")
    track_positions(frame_stream, store, source("config_files")).awaitTermination()
    assert len(scratch_calls) == 1
    assert collect_rows(store.read(tables.POSITIONS), "vehicle_id") == [(BODY_A,)]
