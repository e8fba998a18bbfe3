"""Check approximate aggregates against exact values, and large-input strategies against reference SQL."""

from collections import defaultdict
from math import ceil, floor

import pytest

from paintflow.analytics.exit_forecast import forecast_time_to_exit
from paintflow.analytics.last_day import last_day_features
from paintflow.plans.index import PLANS
from paintflow.plans.plant import PlantTables
from paintflow.plans.sql import load_statements
from tests.builders import collect_rows, with_settings
from tests.compare import assert_same_rows, run_sql

SQL = load_statements()


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("busy_above", [0, 10**6], ids=["running totals", "join"])
def test_last_day_features_match_sql_for_both_strategies(
    splitting_spark, awkward_dir, busy_above
):
    plant = PlantTables(splitting_spark, awkward_dir)
    features_df = last_day_features(plant.counted_inspections, plant.passes, busy_above)
    assert_same_rows(features_df, run_sql(awkward_dir, SQL["pre_inspection_features"]))


def test_distributed_exit_forecast_matches_single_task_forecast(spark, awkward_dir):
    distributed_spark = with_settings(
        spark, {"spark.paintflow.maxLocalTransitions": "0"}
    )
    assert_same_rows(
        *(
            forecast_time_to_exit(PlantTables(s, awkward_dir).passes, steps=7)
            for s in (distributed_spark, spark)
        )
    )


def test_transit_percentile_rank_error_is_within_half_a_percent(spark, folder):
    durations = defaultdict(list)
    for move in run_sql(folder, SQL["station_moves"]).to_pylist():
        if move["to_station"] not in (None, move["from_station"]):
            durations[move["from_station"], move["to_station"]].append(move["seconds"])
    actual = collect_rows(PLANS["approx_transit_percentiles"](spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*k, len(v)) for k, v in durations.items()
    )
    for from_station, to_station, count, *estimates in actual:
        sorted_durations = sorted(durations[from_station, to_station])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = floor((quantile - 0.005) * count)
            max_rank = ceil((quantile + 0.005) * count)
            assert (
                sorted_durations[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_durations[min(max_rank, count) - 1]
            )


def test_approx_distinct_body_counts_are_within_tolerance(spark, folder):
    ids_by_group = defaultdict(list)
    passes = run_sql(folder, SQL["body_passes"]).select(
        ["rw_station_id", "date_evt", "vehicle_id"]
    )
    for station, event_time, vehicle_id in zip(
        *passes.drop_null().to_pydict().values()
    ):
        day = event_time.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            ids_by_group[station, *period].append(vehicle_id)
    actual = collect_rows(PLANS["approx_distinct_bodies"](spark, folder))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(ids) for key, ids in ids_by_group.items()
    }
    count_pairs = [(row[4], len(set(ids_by_group[row[:3]]))) for row in actual]
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 4) for estimate, exact in count_pairs
    )
    num_within_tolerance = sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in count_pairs
    )
    assert num_within_tolerance >= 0.99 * len(count_pairs)


def test_heavy_hitter_tags_are_reported_with_exact_counts(spark, folder):
    counts = {
        tuple(row.values())
        for row in run_sql(folder, SQL["frames_per_tag"]).to_pylist()
    }
    required, allowed = (
        {row for row in counts if row[1] >= threshold * row[2]}
        for threshold in (0.005, 0.004)
    )
    assert (
        set()
        < required
        <= set(collect_rows(PLANS["approx_chattering_tags"](spark, folder)))
        <= allowed
    )
