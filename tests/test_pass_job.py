import pytest

from paintflow.jobs import defects, passes, tables
from paintflow.jobs.enriched import refresh_enriched
from paintflow.jobs.landing import import_tables
from paintflow.jobs.passes import PassJobOutcome
from paintflow.operators.checks import registry_invariants
from paintflow.operators.facts import with_inspections
from paintflow.operators.id_ranges import id_range
from paintflow.operators.registry import summarize_passes
from paintflow.operators.retention import Retention
from paintflow.schemas import REGISTRY_COLUMNS
from paintflow.sources.files import Folder
from paintflow.sources.tables import read_table
from tests import builders as make
from tests.builders import (
    BODY_A,
    BODY_B,
    BODY_C,
    NOW,
    make_pass,
    collect_run_log,
    collect_rows,
    table,
    collect_values,
)
from tests.compare import assert_same_rows
from tests.work import folders_opened, stages_per_job

EARLY_PASSES = [
    make_pass(1, BODY_A, 5, "K1IS135"),
    make_pass(2, BODY_C, 6),
    make_pass(4, None, 7),
]
LATE_PASSES = [
    make_pass(7, BODY_A, 1, "S0", mds_data="short"),
    make_pass(8, BODY_B, 8),
    make_pass(9, "-", 9),
]


@pytest.fixture
def log(spark):
    return lambda rows: table(spark, "station_passes", rows)


@pytest.fixture
def no_orders(spark):
    return table(spark, "project_orders")


def crash_before_run_record(monkeypatch, record_number):
    """Simulate a process crash just before run record ``record_number`` is written."""
    create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        if int(name.removesuffix(".json")) == record_number:
            monkeypatch.undo()
            raise KeyboardInterrupt
        create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", failing_create_text)


def test_scan_pushes_down_watermark_filter_and_prunes_columns(spark, small_dir):
    new_passes_df = id_range(read_table(spark, small_dir, "station_passes"), "id", 5)
    plan = summarize_passes(new_passes_df)._jdf.queryExecution().sparkPlan()
    scan_metadata = plan.collectLeaves().head().metadata()
    assert "GreaterThan(id,5)" in scan_metadata.apply("PushedFilters")
    assert "skid_id" not in scan_metadata.apply("ReadSchema")


@pytest.mark.parametrize(
    ("fatal_record", "idle_syncs"), [(3, 1), (4, 2)], ids=["sync", "merge"]
)
def test_restart_after_crash_ingests_each_pass_exactly_once(
    store, log, no_orders, monkeypatch, fatal_record, idle_syncs
):
    assert passes.run_pass_job(
        store, log(EARLY_PASSES), no_orders, NOW
    ) == PassJobOutcome(3, 2, True)
    crash_before_run_record(monkeypatch, fatal_record)
    with pytest.raises(KeyboardInterrupt):
        passes.run_pass_job(store, log(EARLY_PASSES + LATE_PASSES), no_orders, NOW)
    assert passes.run_pass_job(
        store, log(EARLY_PASSES + LATE_PASSES), no_orders, NOW
    ).downstream_refreshed
    assert passes.run_pass_job(
        store, log(EARLY_PASSES + LATE_PASSES), no_orders, NOW
    ) == PassJobOutcome(0)
    assert collect_values(store.read(tables.PASSES), "id") == [1, 2, 4, 7, 8, 9]
    pass_counts = collect_rows(
        store.read(tables.ENRICHED), "vehicle_id", "station_pass_count"
    )
    assert pass_counts == [(BODY_A, 2), (BODY_B, 1), (BODY_C, 1)]
    sync_runs = collect_run_log(store, "pass_sync", "upserted_count", "watermark_after")
    assert sync_runs == [(3, 4), (3, 9), *[(0, 9)] * idle_syncs]


def test_registry_reads_only_folders_ingested_after_watermark(store, log, no_orders):
    passes.run_pass_job(store, log(EARLY_PASSES), no_orders, NOW, with_fact=False)
    merged_files = store.read(tables.PASSES).inputFiles()
    for rows in (EARLY_PASSES + LATE_PASSES[:1], EARLY_PASSES + LATE_PASSES):
        passes.sync_passes(store, log(rows))
    unmerged_df = passes.unmerged_passes(store.latest())
    assert collect_values(unmerged_df, "id") == [7, 8, 9]
    assert set(unmerged_df.inputFiles()).isdisjoint(merged_files)


def test_up_to_date_registry_skips_reading_passes(spark, store, log, no_orders):
    passes.run_pass_job(store, log(EARLY_PASSES), no_orders, NOW, with_fact=False)
    with stages_per_job(spark) as jobs, folders_opened() as opened_folders, store.run(
        "job"
    ) as run:
        assert passes.summarize_new_passes(run, None, NOW) is None
    assert (jobs, opened_folders) == ([], [])


def test_imported_passes_merge_into_registry_without_sync(store, log, no_orders):
    import_tables(store, {tables.PASSES: log(EARLY_PASSES)})
    assert [passes.refresh_registry(store, None, no_orders, NOW) for _ in range(2)] == [
        2,
        0,
    ]
    assert tables.get_watermark(store.latest(), tables.REGISTRY) == 4


@pytest.mark.parametrize("method", ["recompute", "rebuild"])
def test_late_arriving_pass_is_aggregated_with_existing_passes_of_same_body(
    store, log, no_orders, method
):
    for rows in (EARLY_PASSES, EARLY_PASSES + LATE_PASSES):
        passes.sync_passes(store, log(rows))
        passes.refresh_registry(store, None, no_orders, NOW, method)
    registry_df = store.read(tables.REGISTRY).select(*REGISTRY_COLUMNS)
    assert_same_rows(registry_df, summarize_passes(log(EARLY_PASSES + LATE_PASSES)))


def test_full_reload_drops_purged_passes_but_keeps_registry_rows(store, log, no_orders):
    passes.run_pass_job(store, log(EARLY_PASSES), no_orders, NOW, with_fact=False)
    outcome = passes.run_pass_job(
        store, log(EARLY_PASSES[1:2]), no_orders, NOW, full_reload=True
    )
    snapshot = store.latest()
    assert outcome == PassJobOutcome(1)
    assert collect_values(snapshot.read(tables.PASSES), "id") == [2]
    assert [
        tables.get_watermark(snapshot, t) for t in (tables.PASSES, tables.REGISTRY)
    ] == [2, 4]
    assert collect_values(snapshot.read(tables.REGISTRY), "vehicle_id") == [
        BODY_A,
        BODY_C,
    ]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("merge", ("K1IS135", "S0", 2, None, "K1IS135")),
        ("recompute", ("S0", "K1IS135", 2, "BT001", "K1IS135")),
        ("rebuild", ("S0", "K1IS135", 2, "BT001", "K1IS135")),
    ],
)
def test_late_arriving_pass_handling_by_refresh_method(
    store, log, no_orders, method, expected
):
    for rows in (EARLY_PASSES, EARLY_PASSES + LATE_PASSES, EARLY_PASSES + LATE_PASSES):
        passes.refresh_registry(store, log(rows), no_orders, NOW, method)
    registry_df = store.read(tables.REGISTRY)
    columns = ("first_rw_station", "last_rw_station", "station_pass_count", "body_type")
    body_df = registry_df.filter(registry_df.vehicle_id == BODY_A)
    assert collect_rows(body_df, *columns, "retention_checkpoint_station") == [expected]
    assert collect_rows(registry_invariants(registry_df), "row_count", "passed") == [
        (3, method != "merge")
    ]


def test_registry_invariants_detect_invalid_and_duplicate_ids(log):
    registry_df = summarize_passes(log(EARLY_PASSES))
    invalid_df = registry_df.union(registry_df.replace(BODY_C, "55000000000000"))
    assert collect_rows(registry_invariants(invalid_df)) == [(4, 0, 1, 1, False)]


def test_late_arriving_order_is_matched_and_retained(spark, store, log, no_orders):
    orders_df = table(
        spark,
        "project_orders",
        [make.make_order(order_number, BODY_C) for order_number in "aB"],
    )
    for current_orders_df in (no_orders, orders_df, no_orders):
        passes.refresh_registry(
            store, log(EARLY_PASSES), current_orders_df, NOW, with_fact=True
        )
    order_numbers = collect_rows(
        store.read(tables.ENRICHED), "vehicle_id", "project_vehicle_no"
    )
    assert order_numbers == [(BODY_A, None), (BODY_C, "B")]


def test_schema_migration_adds_columns_without_rewriting_files(store, log, no_orders):
    with store.run("old") as run:
        legacy_df = run.replace(
            tables.REGISTRY,
            summarize_passes(log(EARLY_PASSES))[list(REGISTRY_COLUMNS[:8])],
        )
        tables.set_watermark(run, tables.REGISTRY, 4)
    passes.migrate_registry_schema(store)
    assert sorted(store.read(tables.REGISTRY).inputFiles()) == sorted(
        legacy_df.inputFiles()
    )
    passes.refresh_registry(store, log(EARLY_PASSES + LATE_PASSES), no_orders, NOW)
    passes.migrate_registry_schema(store)
    migrated_rows = collect_rows(
        store.read(tables.REGISTRY), "vehicle_id", "station_pass_count", "body_type"
    )
    assert migrated_rows == [(BODY_A, 2, None), (BODY_B, 1, "BT001"), (BODY_C, 1, None)]


def test_enriched_fact_reflects_new_corrected_and_pruned_inspections(
    spark, store, log, no_orders
):
    def refresh_and_collect_changes(inspections, retention=Retention()):
        source = make.make_source(spark, inspections=inspections)
        defects.refresh_summary(
            store, source, NOW, defects.DefectSettings(retention=retention)
        )
        changes = collect_rows(
            refresh_enriched(store), "vehicle_id", "history_id", "change_kind"
        )
        registry_df = store.read(tables.REGISTRY).select(*REGISTRY_COLUMNS)
        rebuilt_df = with_inspections(registry_df, store.read(tables.SUMMARY))
        assert_same_rows(store.read(tables.ENRICHED), rebuilt_df)
        return changes

    passes.refresh_registry(
        store, log(EARLY_PASSES + LATE_PASSES), no_orders, NOW, with_fact=True
    )
    original = make.make_inspection(1, BODY_A)
    corrected = make.make_inspection(1, BODY_B)
    assert refresh_and_collect_changes([original]) == [
        (BODY_A, None, "delete"),
        (BODY_A, 1, "insert"),
    ]
    assert collect_values(store.read(tables.RECOMPUTED_BODIES), "vehicle_id") == [
        BODY_A
    ]
    assert refresh_and_collect_changes([corrected]) == [
        (BODY_A, None, "insert"),
        (BODY_A, 1, "delete"),
        (BODY_B, None, "delete"),
        (BODY_B, 1, "insert"),
    ]
    prune_changes = refresh_and_collect_changes(
        [corrected, make.make_inspection(2, None)], Retention("max_rows", 1)
    )
    assert prune_changes == [(BODY_B, None, "insert"), (BODY_B, 1, "delete")]
