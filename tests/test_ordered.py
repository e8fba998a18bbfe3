"""Tests for the sliced window operators against pure-Python references, using a few rows per slice."""

from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paintflow.operators import ordered
from paintflow.operators.id_ranges import find_nth_id
from tests.builders import make_df, collect_rows, with_settings

SCHEMA = "key string, place bigint, value int"
KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
VALUES = st.sampled_from([1, 1, 2, None])
HISTORIES = st.lists(st.tuples(KEYS, VALUES), min_size=20, max_size=120)
few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def numbered(history):
    return [(key, index, value) for index, (key, value) in enumerate(history)]


def group_rows_by_key(rows):
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


@few_examples
@given(HISTORIES)
def test_with_next_row_crosses_slice_boundaries_but_not_keys(splitting_spark, history):
    rows = numbered(history)
    df = make_df(splitting_spark, SCHEMA, rows)
    result_df = ordered.with_next_row(df, ["key"], ["place"], ["place", "value"])
    assert set(collect_rows(result_df.selectExpr("place AS here", "next.*"))) == {
        (row[1], *next_row[1:])
        for group in group_rows_by_key(rows)
        for row, next_row in zip(group, [*group[1:], (None,) * 3])
    }


@few_examples
@given(HISTORIES)
def test_running_sums_accumulate_across_slices(splitting_spark, history):
    rows = numbered(history)
    df = make_df(splitting_spark, SCHEMA, rows)
    result_df = ordered.with_running_aggregates(
        df, ["key"], ["place"], {"value": F.sum}
    )
    assert collect_rows(result_df, "place", "value") == sorted(
        (row[1], total or None)
        for group in group_rows_by_key(rows)
        for row, total in zip(group, accumulate(value or 0 for _, _, value in group))
    )


@few_examples
@given(HISTORIES)
@example([("hot", None)] * 60 + [("hot", 1)] * 60 + [("hot", None)])
def test_collapse_runs_merges_runs_across_slices(splitting_spark, history):
    rows = numbered(history)
    expected = []
    for group in group_rows_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        run_starts = [run[0][1] for run in runs] + [None]
        expected += [
            (*run[0], len(run), next_start)
            for run, next_start in zip(runs, run_starts[1:])
        ]
    result_df = ordered.collapse_runs(
        make_df(splitting_spark, SCHEMA, rows), ["key"], ["place"], "value"
    )
    result_df = result_df.selectExpr(
        "key", "place", "value", "row_count", "next.place AS after"
    )
    assert sorted(collect_rows(result_df), key=repr) == sorted(expected, key=repr)


@few_examples
@given(*[st.lists(st.tuples(KEYS, st.integers(0, 12)), min_size=20, max_size=80)] * 2)
def test_as_of_join_matches_latest_row_at_or_before_each_probe(
    splitting_spark, probe_pairs, event_pairs
):
    probes = numbered(probe_pairs)
    history = numbered(event_pairs)
    result_df = ordered.as_of_join(
        make_df(splitting_spark, "key string, probe bigint, at int", probes),
        make_df(splitting_spark, "key string, event bigint, time int", history),
        "key",
        ("at", "probe"),
        ("time", "event"),
    )

    def find_latest_event(key, probe_time):
        candidates = [
            (time, event)
            for k, event, time in history
            if key and k == key and time <= probe_time
        ]
        return max(candidates, default=(None, None))[1]

    assert collect_rows(result_df, "probe", "match.event") == [
        (p, find_latest_event(key, time)) for key, p, time in probes
    ]


def test_row_numbers_are_consecutive_without_partition_key(splitting_spark):
    df = splitting_spark.range(500).selectExpr("id", "nullif(id DIV 200, 2) AS tied")
    numbered_df = ordered.with_row_numbers(df, [], ["tied", "id"], "number")
    assert collect_rows(numbered_df, "number", "id") == list(
        enumerate([*range(400, 500), *range(400)], start=1)
    )


def test_single_skewed_key_is_spread_across_partitions(spark):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(400_000).withColumn("key", F.lit("hot"))
    result_df = ordered.with_next_row(df, ["key"], ["id"], ["id"])
    partition_sizes = collect_rows(
        result_df.groupBy(F.spark_partition_id()).agg(F.count("next").alias("n")), "n"
    )
    assert sum(n for (n,) in partition_sizes) == 399_999
    assert max(partition_sizes) < (400_000 / 3,)


@pytest.mark.parametrize(
    ("n", "descending", "expected"),
    [
        (1, False, -(2**63)),
        (4, False, 65_536),
        (2, True, 65_537),
        (6, True, -(2**63)),
        (7, True, None),
    ],
)
def test_find_nth_id(splitting_spark, n, descending, expected):
    ids = [(-(2**63),), (-1,), (65_535,), (65_536,), (65_537,), (2**63 - 1,)]
    assert (
        find_nth_id(make_df(splitting_spark, "id bigint", ids), "id", n, descending)
        == expected
    )
