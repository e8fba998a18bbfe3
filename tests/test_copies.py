"""Syncing orders takes one scan if nothing changed, and rewrites one range per changed order."""

import pytest
from pyspark.sql import functions as F

from paintflow.jobs import copies, handover, landing
from paintflow.jobs.tables import ORDERS, REGISTRY
from paintflow.operators.digests import (
    MAX_OBSERVED_RANGES,
    compute_range_digests,
    write_with_digests,
)
from paintflow.sources.scratch import materialize
from paintflow.sources.store import MAX_PARTITIONS, Store
from paintflow.sources.tables import read_table
from tests import builders as make
from tests.builders import make_order, make_df, received, collect_values
from tests.compare import assert_same_rows
from tests.work import fail_first_task_attempt, get_rewritten_partitions, stages_per_job

ORDER_ROWS = [
    make_order(f"P-{n}", f"7820260{n % 50:02d}{n:05d}", created_at=received(0))
    for n in range(400)
]


@pytest.fixture(scope="module")
def spark(spark):
    return make.with_settings(spark, {"spark.paintflow.rangeBytes": "1500"})


@pytest.fixture
def orders(spark, tmp_path_factory):
    def make_orders_df(rows):
        data_dir = make.write_tables(
            tmp_path_factory.mktemp("orders"), project_orders=rows
        )
        return read_table(spark, data_dir, "project_orders")

    return make_orders_df


def test_unchanged_orders_are_scanned_once_and_not_shuffled(spark, store, orders):
    landing.upsert_orders(store, orders(ORDER_ROWS))
    before = store.latest()
    reordered_df = orders(ORDER_ROWS[::-1])
    with stages_per_job(spark) as jobs:
        landing.upsert_orders(Store(spark, store.root), reordered_df)
    assert jobs == [1]
    assert store.latest().tables == before.tables


def test_changed_order_rewrites_one_range_and_propagates_old_and_new_pins(
    store, orders
):
    landing.upsert_orders(store, orders(ORDER_ROWS))
    with store.run("registry") as before:
        before.declare(REGISTRY, "vehicle_id string")
    assert len(before.folders(ORDERS)) == 8
    updated_order = {**ORDER_ROWS[7], "composite_pin_no": "7820260990000"}
    other_orders = ORDER_ROWS[:7] + ORDER_ROWS[8:]
    stored_df = landing.upsert_orders(
        store, orders([{**updated_order, "created_at": received(9)}, *other_orders])
    )
    assert len(get_rewritten_partitions(ORDERS, store.latest(), before)) == 1
    assert_same_rows(stored_df, orders([updated_order, *other_orders]))
    with store.run("registry") as run:
        changes = handover.take(run, REGISTRY)
    assert changes.partitions == [
        prefix % MAX_PARTITIONS for prefix in (782026007, 782026099)
    ]
    assert collect_values(changes.keys(run), "vehicle_id") == [
        "7820260070000",
        "7820260990000",
    ]
    assert handover.take(run, REGISTRY) is None


def test_sync_removes_deleted_order_that_upsert_retains(store, orders):
    subset_df = orders(ORDER_ROWS[1:])
    for source_df in (orders(ORDER_ROWS), subset_df):
        assert landing.upsert_orders(store, source_df).count() == len(ORDER_ROWS)
    after_upsert = store.latest()
    with store.run("copy") as run:
        copies.sync_from_source(run, ORDERS, subset_df)
    assert_same_rows(store.read(ORDERS), subset_df)
    assert len(get_rewritten_partitions(ORDERS, run, after_upsert)) == 1


def test_range_count_doubles_as_source_grows_and_import_invalidates_digests(
    store, orders
):
    landing.upsert_orders(store, orders(ORDER_ROWS[:20]))
    assert len(store.latest().folders(ORDERS)) == 4
    all_orders_df = orders(ORDER_ROWS)
    assert_same_rows(
        landing.upsert_orders(store, orders(ORDER_ROWS[1:])), all_orders_df
    )
    assert len(store.latest().folders(ORDERS)) == 8
    landing.import_tables(store, {ORDERS: orders(ORDER_ROWS[:1])})
    assert_same_rows(
        landing.upsert_orders(store, orders(ORDER_ROWS[1:])), all_orders_df
    )


@pytest.mark.parametrize("is_merged", [True, False])
def test_single_change_rewrites_one_of_many_ranges(spark, store, tmp_path, is_merged):
    session = make.with_settings(spark, {"spark.paintflow.rangeBytes": "80"})

    def sync_and_count_rewrites(rows):
        data_dir = make.write_tables(tmp_path, project_orders=rows)
        source_df = read_table(session, data_dir, "project_orders")
        before = store.latest()
        with store.run("job") as run:
            if is_merged:
                landing.merge_orders(run, source_df)
            else:
                copies.sync_from_source(run, ORDERS, source_df)
        assert_same_rows(run.read(ORDERS), source_df)
        return len(get_rewritten_partitions(ORDERS, run, before))

    assert sync_and_count_rewrites(ORDER_ROWS) > MAX_OBSERVED_RANGES
    updated_rows = [{**ORDER_ROWS[0], "project_stage": "later"}, *ORDER_ROWS[1:]]
    assert [
        sync_and_count_rewrites(updated_rows),
        sync_and_count_rewrites(updated_rows[::-1]),
    ] == [1, 0]


def test_observed_digests_match_aggregated_digests_despite_task_retries(spark):
    df = spark.range(50)
    range_no = F.col("id") % 3
    ranges = range(4)
    aggregated_digests = compute_range_digests(df, range_no, MAX_OBSERVED_RANGES + 1)
    written_df, digests = write_with_digests(
        df,
        lambda observed_df: materialize(fail_first_task_attempt(observed_df)),
        ["id"],
        range_no,
        ranges,
    )
    assert digests == {range_id: aggregated_digests[range_id] for range_id in ranges}
    assert len(set(digests.values())) == 4
    assert_same_rows(written_df, df)


def test_digests_are_sensitive_to_null_position_and_duplicate_rows(spark):
    rows = [(0, "x", None), (1, None, "x"), *[(2, "x", None)] * 3, (3, "x", "")]
    df = make_df(spark, "number int, a string, b string", rows)
    case_dfs = (df.filter(df.number == n).drop("number") for n in range(5))
    assert (
        len({compute_range_digests(case_df, F.lit(0), 1)[0] for case_df in case_dfs})
        == 5
    )


def test_consumer_gets_full_refresh_when_backlog_exceeds_limit(store, monkeypatch):
    monkeypatch.setattr(handover, "MAX_WAITING_BATCHES", 2)
    with store.run("job") as run:
        run.declare(REGISTRY, "vehicle_id string")
        for batch_count, expected in (
            (2, ([0, 1], ["keys"] * 2)),
            (3, handover.FULL_REFRESH),
        ):
            for partition in range(batch_count):
                handover.propagate_changes(
                    run, ORDERS, handover.Changes([partition], ["keys"])
                )
            assert handover.take(run, REGISTRY) == expected
