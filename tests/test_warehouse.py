import re

import pytest
from pyspark.sql import functions as F

from paintflow.jobs import tables, warehouse
from paintflow.jobs.cycle import LAST_COMPLETE_CYCLE, run_cycle
from paintflow.jobs.publishing import publish
from paintflow.operators import facts
from paintflow.plans.index import PLANS
from paintflow.plans.sql import load_statements
from paintflow.rules import INSPECTION_RANGE_IDS
from paintflow.session import map_concurrently
from paintflow.sources.store import Store
from paintflow.sources.tables import folder_source
from tests import builders as make
from tests.builders import (
    BODY_A,
    BODY_B,
    NOW,
    make_position,
    collect_run_log,
    collect_rows,
    table,
)
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.work import stages_per_job

SQL = load_statements()
STATEMENT_BY_TABLE = {
    "body_registry": "rebuild_body_registry",
    "defect_summary": "refresh_defect_summary",
}


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    outcomes = run_cycle(store, folder_source(spark, awkward_dir), NOW, database="shop")
    assert [outcome.status for outcome in outcomes] == ["success"] * 3
    return store


def assert_published(spark, data_dir, table_name):
    expected = run_sql(data_dir, SQL[STATEMENT_BY_TABLE.get(table_name, table_name)])
    assert_same_rows(
        spark.sql(f"SELECT * FROM shop.{table_name}").select(*expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    "name", [table_def.name for table_def in tables.WAREHOUSE_TABLES]
)
def test_each_table_is_published_with_rows_and_descriptions(
    spark, refreshed, awkward_dir, name
):
    assert_published(spark, awkward_dir, name)
    assert spark.catalog.getTable(f"shop.{name}").description.startswith("One row per")
    assert all(
        column.description for column in spark.catalog.listColumns(f"shop.{name}")
    )


def test_totals_and_unique_key_checks_do_not_scan_data(spark, refreshed, awkward_dir):
    with stages_per_job(spark) as jobs, refreshed.run("check") as run:
        warehouse._verify_unique_keys(run)
        totals_df = warehouse.table_totals(run)
    assert (jobs, totals_df.inputFiles()) == ([], [])
    assert_same_rows(totals_df, run_sql(awkward_dir, SQL["refresh_warehouse"]))


def test_failed_step_skips_downstream_steps_and_next_cycle_recovers(
    spark, refreshed, awkward_dir
):
    source = folder_source(spark, awkward_dir)
    next_run_time = NOW.replace(hour=13)

    def source_without_inspections(name):
        return (
            folder_source(spark, "/nowhere")(name)
            if name == "inspections"
            else source(name)
        )

    outcomes = run_cycle(
        refreshed, source_without_inspections, next_run_time, database="shop"
    )
    assert [outcome.status for outcome in outcomes] == ["success", "failed", "skipped"]
    assert refreshed.latest().marks[LAST_COMPLETE_CYCLE] == NOW.isoformat()
    run_cycle(refreshed, source, next_run_time, database="shop")
    assert refreshed.latest().marks[LAST_COMPLETE_CYCLE] == next_run_time.isoformat()
    statuses = [
        status for (status,) in collect_run_log(refreshed, "cycle.warehouse", "status")
    ]
    assert statuses == ["success", "skipped", "success"]
    for table_def in (tables.REGISTRY, tables.ENRICHED, tables.QUALITY_MART):
        assert_published(spark, awkward_dir, table_def.name)
        published_files = spark.table(f"shop.{table_def.name}").inputFiles()
        assert sorted(published_files) == sorted(refreshed.read(table_def).inputFiles())
    assert refreshed.read(tables.FRESHNESS).count() == 3


def test_duplicate_key_fails_refresh_and_leaves_tables_unchanged(
    spark, refreshed, awkward_dir
):
    source = folder_source(spark, awkward_dir)
    tables_before = refreshed.latest().tables

    def source_with_duplicates(name):
        return (
            source(name).union(source(name)) if name == "rb_positions" else source(name)
        )

    with pytest.raises(
        warehouse.DuplicateKeyError, match="in fct_position_current_all"
    ):
        warehouse.refresh_warehouse(
            refreshed, source_with_duplicates, NOW, database="shop"
        )
    assert refreshed.latest().tables == tables_before
    assert collect_run_log(refreshed, warehouse.JOB, "status")[-1] == ("failed",)
    assert_published(spark, awkward_dir, "fct_position_current_all")


def test_republishing_replaces_rows_and_preserves_comments(
    spark, small_dir, awkward_dir
):
    for data_dir in (small_dir, awkward_dir):
        column_metadata = collect_rows(
            PLANS["publish_documented_marts"](spark, data_dir, "marts")
        )
        expected = {
            mart.name: run_sql(data_dir, SQL[mart.name]) for mart in tables.MARTS
        }
        assert [
            (name, column, count) for name, column, _, count, _, _ in column_metadata
        ] == sorted(
            (name, column, expected_table.num_rows)
            for name, expected_table in expected.items()
            for column in expected_table.column_names
        )
        assert all(
            table_comment and column_comment
            for *_, table_comment, column_comment in column_metadata
        )
    assert (
        "several rows"
        in spark.catalog.getTable("marts.mart_vehicle_quality_360").description
    )


def test_catalog_reflects_partition_and_schema_changes(spark, store):
    def write_and_publish(df):
        with store.run("job") as run:
            written_df = run.replace(tables.SUMMARY, df)
        publish(store, "moving", [tables.SUMMARY])
        assert_same_rows(spark.table("moving.defect_summary"), df)
        return written_df

    first_version_df = write_and_publish(
        spark.range(0, 2 * 10**6, 10**6).toDF("history_id")
    )
    write_and_publish(
        spark.range(10**6, 3 * 10**6, 10**6).selectExpr("id history_id", "1 tunnel")
    )
    write_and_publish(spark.range(0).selectExpr("id history_id", "1 tunnel"))
    assert first_version_df.count() == 2


@pytest.mark.parametrize("partitions", [2, 40])
def test_publish_swaps_table_atomically_in_one_statement(
    spark, store, monkeypatch, partitions
):
    summary_table = tables.SUMMARY
    table_name = f"switch_{partitions}.defect_summary"
    ids_df = spark.range(partitions + 1).selectExpr(
        f"id * {INSPECTION_RANGE_IDS} AS history_id"
    )
    original_sql = spark.sql
    ddl_statements = []
    observed_sums = set()

    def execute_and_read_table(statement):
        result = original_sql(statement)
        if statement.startswith(("ALTER", "CREATE TABLE", "DROP")):
            ddl_statements.append(statement)
        observed_sums.add(spark.table(table_name).agg(F.sum("tunnel")).first()[0])
        return result

    with store.run("job") as run:
        run.replace(summary_table, ids_df.withColumn("tunnel", F.lit(0)))
    publish(store, f"switch_{partitions}", [summary_table])
    with store.run("job") as run:
        updated_df = ids_df.filter("history_id > 0").withColumn("tunnel", F.lit(1))
        run.replace(summary_table, updated_df, range(1, partitions + 1))
    monkeypatch.setattr(spark, "sql", execute_and_read_table)
    for _ in range(2):
        publish(store, f"switch_{partitions}", [summary_table])
    assert (len(ddl_statements), observed_sums) == (1, {0, partitions})
    assert spark.table(table_name).count() == partitions + 1


def test_concurrent_publishing_succeeds(spark, store):
    published_tables = [tables.SUMMARY, tables.AREA_DIMENSION]
    with store.run("job") as run:
        run.replace_all(
            dict.fromkeys(published_tables, spark.range(3).toDF("history_id"))
        )
    map_concurrently(
        spark, lambda _: publish(store, "crowded", published_tables), range(4)
    )
    assert [
        spark.table(f"crowded.{table_def.name}").count()
        for table_def in published_tables
    ] == [3, 3]


def test_publish_refuses_to_replace_managed_table(spark, store, tmp_path):
    spark.sql(f"CREATE DATABASE owned LOCATION '{tmp_path}/owned'")
    spark.range(1).write.saveAsTable("owned.dim_process_area")
    with store.run("job") as run:
        run.replace(tables.AREA_DIMENSION, spark.range(5))
    with pytest.raises(ValueError, match="not an external table"):
        publish(store, "owned", [tables.AREA_DIMENSION])
    assert spark.table("owned.dim_process_area").count() == 1


def test_positions_are_classified_by_project_order_then_id_prefix(spark):
    vehicle_ids = [BODY_A, f" {BODY_B} ", "78202500000011", "-" * 14, " "]
    positions = [
        make_position(n, vehicle_id, carrier_id="00")
        for n, vehicle_id in enumerate(vehicle_ids)
    ]
    positions += [
        make_position(9, BODY_A, carrier_id=carrier_id)
        for carrier_id in (None, "", " 0 ")
    ]
    orders = [
        make.make_order("b", BODY_A),
        make.make_order("C", BODY_A),
        make.make_order(" ", BODY_B),
    ]
    carriers_df = facts.carrier_positions(
        table(spark, "rb_positions", positions), table(spark, "project_orders", orders)
    )
    columns = ("position_id", "project_vehicle_no", "entity_type", "abnormal_type")
    assert collect_rows(carriers_df, *columns) == [
        (0, "C", "project_vehicle", None),
        (1, " ", "product_vehicle", None),
        (2, None, "abnormal_vehicle", "non_product_prefix"),
        (3, None, "abnormal_vehicle", "empty_vehicle_id_with_carrier"),
        (4, None, "abnormal_vehicle", "blank_vehicle_id_with_carrier"),
    ]


def test_small_position_table_prefilters_orders_with_broadcast_semi_join(
    spark, tmp_path
):
    orders = [make.make_order(f"P-{n}", f"782026{n:07d}") for n in range(3_000)]
    positions = [make_position(1, BODY_A)]
    data_dir = make.write_tables(
        tmp_path, rb_positions=positions, project_orders=orders
    )
    session = make.with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})
    source = folder_source(session, data_dir)
    carriers_df = facts.carrier_positions(
        source("rb_positions"), source("project_orders")
    )
    assert collect_rows(carriers_df, "position_id", "project_vehicle_no") == [
        (1, "P-1")
    ]
    assert re.search(
        r"BroadcastHashJoin \[composite_pin_no.*LeftSemi", physical_plan(carriers_df)
    )
