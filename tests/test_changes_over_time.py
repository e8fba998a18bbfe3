"""Tests for hourly occupancy and defect tracking, using hand-computed expected rows."""

from datetime import UTC, datetime, timedelta
from math import dist
from random import Random

import pytest

from paintflow.analytics.defect_tracking import defect_changes
from paintflow.analytics.occupancy import hourly_occupancy
from tests.builders import (
    BODY_A,
    BODY_B,
    make_defect,
    make_position,
    make_inspection,
    make_df,
    collect_rows,
    table,
    with_settings,
)
from tests.work import task_totals

NOON = datetime(2026, 5, 10, 12, tzinfo=UTC)
EVENTS_SCHEMA = """seq bigint, position_id bigint, event_kind string, value_text string,
    vehicle_id string, received_at timestamp"""


def test_snapshot_uses_latest_frame_received_by_snapshot_time(spark):
    hour = timedelta(hours=1)
    events = [
        (5, 1, "body", None, BODY_A, NOON + hour),
        (4, 1, "body", None, "-" * 14, NOON + 2 * hour),
        (6, 1, "carrier", " 0 ", None, NOON + 2 * hour + timedelta(microseconds=1)),
    ]
    positions_df = table(
        spark, "rb_positions", [make_position(1), make_position(2, carrier_id=None)]
    )
    inputs = (
        make_df(spark, EVENTS_SCHEMA, events),
        positions_df,
        table(spark, "project_orders"),
    )
    snapshots_df = hourly_occupancy(*inputs, NOON, NOON + 3 * hour).orderBy(
        "snapshot_at"
    )
    assert [tuple(row)[1:] for row in snapshots_df.collect()] == [
        (None, 2, 1, 0, 0, 1, 0.5),
        (None, 2, 1, 0, 1, 0, 0.5),
        (None, 2, 1, 0, 1, 0, 0.5),
        (None, 2, 0, 0, 0, 0, 0.0),
    ]


def test_defects_match_within_radius_and_across_tiles(spark):
    inspections = [
        make_inspection(9, hour=0),
        make_inspection(2, hour=1, model=7),
        make_inspection(3, f" {BODY_A} ", hour=2),
        make_inspection(4, hour=2),
    ]
    earlier = [
        make_defect(9, x=-1, y=-1),
        make_defect(9, x=200),
        make_defect(9, station=2, x=14, y=19),
    ]
    later = [
        make_defect(3, x=14, y=19),
        make_defect(3, x=14, y=19),
        make_defect(3, x=225, y=1),
    ]
    changes_df = defect_changes(
        table(spark, "inspections", inspections),
        table(spark, "defect_details", earlier + later),
        table(
            spark,
            "model_map",
            [{"model": 7, "type_name": "roof", "black_roof": "黑顶"}],
        ),
    )
    assert collect_rows(changes_df, *changes_df.columns) == [
        (3, BODY_A, 9, 3, 3, 2, 2, 1),
        (4, BODY_A, 3, 3, 0, 3, 0, 0),
    ]


def compute_defect_changes(spark, inspections, details, radius=25):
    sources = {"inspections": inspections, "defect_details": details, "model_map": []}
    return defect_changes(
        *(table(spark, name, rows) for name, rows in sources.items()), radius
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
@pytest.mark.parametrize("radius", [1, 4, 25])
def test_defect_matching_agrees_with_brute_force(request, session, radius):
    rng = Random(radius)
    coord_range = range(-17 * radius, 17 * radius)
    earlier, later = (
        [rng.choices(coord_range, k=2) for _ in range(250)] * 2 for _ in range(2)
    )
    details = [
        make_defect(n, x=x, y=y)
        for n, points in ((1, earlier), (2, later))
        for x, y in points
    ]
    inspections = [make_inspection(1), make_inspection(2)]
    changes_df = compute_defect_changes(
        request.getfixturevalue(session), inspections, details, radius
    )
    removed_count, new_count = (
        sum(all(dist(point, other) > radius for other in others) for point in points)
        for points, others in ((earlier, later), (later, earlier))
    )
    assert collect_rows(changes_df) == [
        (2, BODY_A, 1, 500, 500, removed_count, 500 - new_count, new_count)
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_incomplete_defects_are_excluded_and_duplicate_inspection_pairs_with_itself(
    request, session
):
    inspections = [
        *(make_inspection(n, hour=n) for n in (1, 2, 2)),
        *(make_inspection(n, BODY_B, hour=n) for n in (3, 4)),
        *(make_inspection(n, None, hour=n) for n in (5, 6)),
    ]
    incomplete = [
        make_defect(3, x=None),
        make_defect(4, y=None),
        make_defect(None),
        make_defect(4, None),
    ]
    details = [
        make_defect(1),
        make_defect(2, x=100),
        make_defect(3),
        make_defect(5),
        *incomplete,
    ]
    assert collect_rows(
        compute_defect_changes(request.getfixturevalue(session), inspections, details)
    ) == [
        (2, BODY_A, 1, 2, 2, 1, 2, 0),
        (2, BODY_A, 2, 2, 2, 1, 2, 0),
        (4, BODY_B, 3, 1, 0, 1, 0, 0),
    ]


def test_shuffle_volume_is_bounded_for_scattered_defects(spark):
    no_broadcast_spark = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng, coord_range = Random(1), range(20_000)
    details = [
        make_defect(1 + n % 2, 1, *rng.choices(coord_range, k=2)) for n in range(2_000)
    ]
    changes_df = compute_defect_changes(
        no_broadcast_spark, [make_inspection(1), make_inspection(2)], details
    )
    with task_totals(spark) as metrics:
        changes_df.collect()
    assert metrics["shuffled"] < 3 * len(details)


def test_points_near_tile_corners_are_not_shuffled_per_tile(spark):
    no_broadcast_spark = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    corner_points = [(x, y) for x in range(190, 210) for y in range(390, 410)]
    details = [make_defect(n, x=x, y=y) for n in (1, 2) for x, y in corner_points]
    changes_df = compute_defect_changes(
        no_broadcast_spark, [make_inspection(1), make_inspection(2)], details
    )
    with task_totals(spark) as metrics:
        assert collect_rows(changes_df) == [(2, BODY_A, 1, 400, 400, 0, 400, 0)]
    # Each defect is shuffled once to join its inspection pair and once to its block.
    assert metrics["shuffled"] < 2.1 * len(details)


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_defects_match_across_block_corners(request, session):
    corners = (-800, 0, 800)
    earlier = [make_defect(1, x=corner - 1, y=corner - 1) for corner in corners] * 2
    within_radius = [make_defect(2, x=corner + 14, y=corner + 19) for corner in corners]
    outside_radius = [
        make_defect(2, x=corner + 15, y=corner + 19) for corner in corners
    ]
    details = [
        *earlier,
        *within_radius,
        *outside_radius,
        make_defect(2, x=None, y=799),
        make_defect(1, x=799, y=None),
    ]
    inspections = [make_inspection(1), make_inspection(2)]
    changes_df = compute_defect_changes(
        request.getfixturevalue(session), inspections, details
    )
    assert collect_rows(changes_df) == [(2, BODY_A, 1, 6, 6, 0, 3, 3)]
