import pytest
from pyspark.sql import functions as F

from paintflow.jobs import landing, master_data, tables
from tests import builders as make
from tests.builders import (
    NOW,
    a_file,
    make_position,
    make_order,
    collect_run_log,
    collect_rows,
    table,
    collect_values,
)
from tests.compare import assert_same_rows


def test_seed_positions_deduplicates_tags_and_reports_skipped_devices(spark, store):
    landing.import_tables(
        store, {tables.POSITIONS: table(spark, "rb_positions", [make_position(7)])}
    )
    devices = [{"tag": ".body7"}, {"tag": "new", "remark": "first"}, {"tag": "new"}, {}]
    document = {"config": {"P2": devices}, "metadata": {"totalDevices": 4}}
    config_df = table(spark, "config_files", [a_file(1, "active", document)])
    for _ in range(2):
        master_data.seed_positions(store, config_df, NOW)
    assert collect_rows(store.read(tables.POSITIONS), "id", "plc", "tag", "remark") == [
        (7, "P1", ".body7", None),
        (8, "P2", "new", "first"),
    ]
    runs = collect_run_log(store, "seed_positions", "upserted_count", "message")
    (first_run_count, message), (second_run_count, _) = runs
    assert (first_run_count, second_run_count) == (1, 0)
    assert message.startswith(
        "2 positions for 4 declared devices; 1 devices without a tag"
    )
    master_data.seed_positions(store, config_df, NOW, clear_first=True)
    assert collect_rows(store.read(tables.POSITIONS), "id", "plc") == [
        (1, "P2"),
        (2, "P2"),
    ]


def test_clear_positions_keeps_carrier_and_ignores_unknown_and_duplicate_tags(
    spark, store
):
    positions_df = table(
        spark, "rb_positions", [make_position(n, make.BODY_A) for n in (1, 2)]
    )
    landing.import_tables(store, {tables.POSITIONS: positions_df})
    tags_df = make.make_df(
        spark, "tag string", [(".body1",), (".body1",), (".unknown",), (None,)]
    )
    master_data.clear_positions(store, tags_df)
    position_rows = collect_rows(
        store.read(tables.POSITIONS), "id", "vehicle_id", "carrier_id"
    )
    assert position_rows == [(1, None, "7"), (2, make.BODY_A, "7")]


def test_reloading_dictionaries_preserves_ids_and_quarantines_invalid_entries(
    spark, store
):
    areas = [{"area_name": "B"}, {"area_name": "A"}, {"description": "no name"}]
    document = {"process_areas": areas, "carrier_types": [{"type_code": "Skid"}]}
    config_df = table(
        spark, "config_files", [a_file(1, "dictionary", document), a_file(2, "", "{")]
    )
    reload_time = NOW.replace(hour=13)
    for now in (NOW, reload_time):
        master_data.load_dictionaries(store, config_df, now)
    area_rows = collect_rows(store.read(tables.PROCESS_AREAS))
    assert area_rows == [
        (1, "A", "", 0, NOW, reload_time),
        (2, "B", "", 0, NOW, reload_time),
    ]
    assert collect_rows(store.read(tables.CODE_DICTIONARY), "id", "kind") == [
        (1, "carrier")
    ]
    skipped_rows = collect_rows(
        store.read(tables.SKIPPED_ENTRIES), "file_id", "entry_no", "problem"
    )
    assert skipped_rows == [(1, 3, "missing_field"), (2, None, "unreadable_file")]


def test_stored_model_map_overrides_source_model_map(spark, store):
    fallback = make.make_source(spark, model_map=[{"model": 1, "type_name": "Source"}])
    source = master_data.source_from_store(store, fallback)
    assert collect_values(source("model_map"), "type_name") == ["Source"]
    entries = [
        {"model": 1, "type_name": "Stored"},
        {"model": "x", "type_name": "Bad"},
        None,
    ]
    master_data.load_model_map(
        store, table(spark, "config_files", [a_file(1, "models", entries)])
    )
    assert collect_values(source("model_map"), "type_name") == ["Stored"]
    assert collect_values(store.read(tables.SKIPPED_MODELS), "entry_no") == [2, 3]


def test_failed_snapshot_write_leaves_previous_snapshot_readable(spark, store):
    orders_df = table(spark, "project_orders", [make_order("A", make.BODY_A)])
    landing.replace_snapshot(store, tables.ORDERS, orders_df)
    failing_df = orders_df.repartition(2).withColumn(
        "pin_no", F.raise_error("link down").cast("string")
    )
    with pytest.raises(Exception, match="link down"):
        landing.replace_snapshot(store, tables.ORDERS, failing_df)
    assert_same_rows(store.read(tables.ORDERS), orders_df)
