"""Statistics observed during writes match those computed from the stored rows."""

from random import Random

import pytest
from pyspark.sql import functions as F

from paintflow.jobs import census
from paintflow.jobs.tables import CARRIER_POSITIONS, ENRICHED, QUALITY_MART, SUMMARY
from paintflow.operators.defects import compute_summary_stats
from tests.builders import BODY_A, BODY_C, make_df, received
from tests.compare import assert_same_rows
from tests.work import fail_first_task_attempt, stages_per_job

FACT_SCHEMA = "vehicle_id string, history_id bigint, position_id bigint, total_defect_count bigint"


def make_skewed_df(spark):
    """Build a DataFrame with a third of its rows on one vehicle, some null IDs and a few duplicates."""
    rng = Random(1)
    other_ids = [None, "---", *(f"7820260{n % 3:02d}{n:05d}" for n in range(150))]
    vehicle_ids = [BODY_A] * 300 + rng.choices(other_ids, k=600)
    rows = [
        (vehicle_id, n, n, rng.choice([None, 0, 7]))
        for n, vehicle_id in enumerate(vehicle_ids)
    ]
    return make_df(
        spark, FACT_SCHEMA, [*rows, *rows[::100], (BODY_C, None, None, None)]
    )


def collect_counts(df, table):
    count_exprs = (
        F.count("*"),
        F.countDistinct(F.struct(*table.key)),
        F.countDistinct("vehicle_id"),
    )
    stats_row = df.agg(*count_exprs, F.sum("total_defect_count")).first()
    return dict(
        zip(("row_count", "key_count", "vehicle_count", "defect_total"), stats_row)
    )


@pytest.mark.parametrize(
    "table", [ENRICHED, CARRIER_POSITIONS], ids=lambda table: table.name
)
def test_stats_are_exact_when_hot_key_spans_buckets(splitting_spark, store, table):
    df = make_skewed_df(splitting_spark)
    with store.run("job") as run:
        census.write_with_stats(run, table, df)
    with stages_per_job(splitting_spark) as jobs:
        stats = census.get_table_stats(store.latest(), table)
    assert (stats, jobs) == (collect_counts(df, table), [])
    assert_same_rows(store.read(table), df)
    hot_key_df = census._assign_buckets(table, df, df).filter(
        F.col("vehicle_id") == BODY_A
    )
    assert hot_key_df.groupBy("_lane").count().agg(F.max("count")).first()[0] < 75


def test_retried_task_is_counted_once(splitting_spark, store):
    df = make_skewed_df(splitting_spark)
    with store.run("job") as run, census.counting(run, ENRICHED, df) as observed_df:
        run.replace(ENRICHED, fail_first_task_attempt(observed_df))
    with stages_per_job(splitting_spark) as jobs:
        stats = census.get_table_stats(store.latest(), ENRICHED)
    assert (stats, jobs) == (collect_counts(df, ENRICHED), [])
    assert_same_rows(store.read(ENRICHED), df)


def test_min_max_stats_reflect_updates_deletes_and_writes_without_stats(spark, store):
    rows = [(n * 50_000, received(n % 7)) for n in range(10)]
    summary_df = make_df(spark, "history_id bigint, date_time timestamp", rows)
    deletes = ([2], "history_id <> 300000"), ([0, 3], "false"), ([1, 2], "false")
    with store.run("job") as run:
        run.replace(SUMMARY, summary_df)
        for partitions, keep_condition in deletes:
            remaining_df = run.read(SUMMARY, partitions).filter(keep_condition)
            census.write_with_stats(run, SUMMARY, remaining_df, partitions)
            assert_same_rows(
                census.get_summary_stats(run), compute_summary_stats(run.read(SUMMARY))
            )


@pytest.mark.parametrize("copies", [1, 2])
def test_mart_reuses_fact_stats_unless_join_fans_out(spark, store, copies):
    repeats = F.sequence(
        F.lit(1), F.when(F.col("history_id") == 5, copies).otherwise(1)
    )
    with store.run("job") as run:
        fact_df = census.write_with_stats(run, ENRICHED, make_skewed_df(spark))
        census.write_mart_with_fact_stats(
            run, QUALITY_MART, fact_df.select("*", F.explode(repeats)), ENRICHED
        )
    with stages_per_job(spark) as jobs:
        stats = census.get_table_stats(run, QUALITY_MART)
    assert stats == collect_counts(store.read(QUALITY_MART), QUALITY_MART)
    assert bool(jobs) == (copies > 1)
