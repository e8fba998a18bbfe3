import pytest
from pyspark.sql import functions as F

from paintflow.operators.graph import connected_components
from paintflow.operators.joins import fan_out, lookup_join, anti_join
from paintflow.operators.merge import conform_schema, diff_rows, upsert, with_new_ids
from paintflow.sources.scratch import materialize
from tests.builders import make_df, collect_rows, collect_values, with_settings
from tests.compare import assert_same_rows, physical_plan

FACT_ROWS = list(
    enumerate(["hot"] * 40 + [None] * 20 + ["unmatched"] * 20 + ["warm"] * 3 + ["cold"])
)
DIMENSION_ROWS = [("hot", 1), ("warm", 2), ("cold", 3), ("lonely", 4), (None, 5)]


def make_join_inputs(spark):
    return make_df(spark, "id int, key string", FACT_ROWS), make_df(
        spark, "key string, v int", DIMENSION_ROWS
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(splitting_spark, how):
    fact_df, dim_df = make_join_inputs(splitting_spark)
    joined_df = lookup_join(fact_df, dim_df, "key", "id", how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))


def test_salted_fan_out_matches_unsalted_left_join(splitting_spark):
    fact_df, dim_df = make_join_inputs(splitting_spark)
    assert_same_rows(
        fan_out(dim_df, fact_df, "key", "id"), dim_df.join(fact_df, "key", "left")
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    for threshold, is_broadcast in (("10m", True), ("100b", False)):
        fact_df, dim_df = make_join_inputs(
            with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
        )
        plan = physical_plan(lookup_join(fact_df, materialize(dim_df), "key", "id"))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_skewed_key_is_detected_by_sampling_and_spread_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = with_settings(spark, shuffle_join_conf)
    fact_df = session.range(600_000).selectExpr("id", "greatest(id, 500000) AS key")
    joined_df = fan_out(
        session.range(500_000, 600_000).toDF("key"), fact_df, "key", "id"
    )
    partition_sizes = collect_values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 200_000


def test_anti_join_is_not_pushed_below_aggregation(spark):
    fact_df, dim_df = make_join_inputs(spark)
    unmatched_df = anti_join(fact_df.groupBy("key").count(), materialize(dim_df), "key")
    plan = physical_plan(unmatched_df)
    assert plan.index("Join") < plan.index("partial_count")
    assert collect_rows(unmatched_df) == [(None, 20), ("unmatched", 20)]


def test_upsert_overwrites_with_nulls_and_preserves_keep_columns(spark):
    schema = "id int, text string, created int"
    target_df = make_df(spark, schema, [(1, "stays", 1), (2, "old", None)])
    source_df = make_df(spark, schema, [(2, None, 9), (3, "new", 9)])
    unchanged_row = (1, "stays", 1)
    inserted_row = (3, "new", 9)
    assert collect_rows(upsert(target_df, source_df, ["id"])) == [
        unchanged_row,
        (2, None, 9),
        inserted_row,
    ]
    upserted_df = upsert(target_df, source_df, ["id"], keep=["created"])
    assert collect_rows(upserted_df) == [unchanged_row, (2, None, None), inserted_row]


def test_diff_rows_matches_null_keys_and_distinguishes_null_from_empty(spark):
    old_df = make_df(spark, "id int, text string", [(None, None), (1, None), (2, "x")])
    new_df = make_df(spark, "id int, text string", [(None, None), (1, ""), (3, "x")])
    assert collect_rows(diff_rows(old_df, new_df, ["id"]), "id", "change_kind") == [
        (None, None),
        (1, "update"),
        (2, "delete"),
        (3, "insert"),
    ]


def test_conform_schema_adds_typed_nulls_and_is_idempotent(spark):
    target_schema = make_df(spark, "id int, seen timestamp", []).schema
    conformed_df = conform_schema(
        conform_schema(make_df(spark, "id int", [(1,)]), target_schema), target_schema
    )
    assert conformed_df.dtypes == [("id", "int"), ("seen", "timestamp")]
    assert collect_rows(conformed_df) == [(1, None)]


def test_new_ids_are_unique_across_partitions_and_exceed_existing_ids(spark):
    session = with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    ids = collect_values(
        with_new_ids(session.range(100).toDF("key"), session.range(8), ["key"]), "id"
    )
    assert len(set(ids)) == 100
    assert min(ids) == 8


def test_connected_components_handles_long_chains(spark):
    chain = [(7 * n % 31, 7 * (n + 1) % 31) for n in range(30)]
    edges_df = make_df(spark, "a int, b int", [*chain, (50, 51), (52, 51), (60, 60)])
    expected = [(node, 0) for node in range(1, 31)] + [(51, 50), (52, 50)]
    assert collect_rows(connected_components(edges_df)) == expected


def test_duplicate_rows_from_one_partition_are_spread_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = with_settings(spark, shuffle_join_conf)
    duplicates_df = session.range(0, 200_000, numPartitions=1).selectExpr(
        "id DIV 199990 AS key"
    )
    joined_df = lookup_join(
        duplicates_df, session.range(3).toDF("key"), "key", None, "left_semi"
    )
    partition_sizes = collect_values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (joined_df.columns, sum(partition_sizes)) == (["key"], 200_000)
    assert max(partition_sizes) < 70_000
