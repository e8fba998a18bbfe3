"""Test the named queries against a small plant dataset with hand-computed expected rows.

Body A is inspected twice, the second time exactly at midnight, and occupies two positions with
tied timestamps. B's only inspection has a whitespace-padded serial number. C is never inspected
and is stalled.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from paintflow import rules
from paintflow.plans.index import PLANS
from paintflow.plans.plant import plant_time
from tests import builders as make
from tests.builders import BODY_A as A
from tests.builders import BODY_B as B
from tests.builders import BODY_C as C
from tests.builders import (
    make_defect,
    make_frame,
    make_pass,
    make_position,
    make_inspection,
    received,
    collect_rows,
)


def at(hour: float) -> datetime:
    """Return the UTC timestamp ``hour`` hours after 2026-05-01 00:00 in the plant's time zone."""
    return (plant_time(2026, 5, 1) + timedelta(hours=hour)).astimezone(UTC)


def make_run_record(run_id: int, status: str, seconds: int, **overrides) -> dict:
    timestamps = {"started_at": received(0), "finished_at": received(seconds)}
    defaults = {"job_name": "defect_summary", "candidate_count": 0, "upserted_count": 0}
    return {"id": run_id, "status": status, **timestamps, **defaults, **overrides}


LATE_TIME = make.START + timedelta(hours=30)
DEVICES = [{"tag": ".body1", "tag_carrier_id": ".body5"}, {"tag": ".body6"}]
SOURCE_ROWS = {
    "station_passes": [
        make_pass(1, A, -3, "S1"),
        make_pass(2, A, -2, "S2"),
        make_pass(3, A, -2, "S1"),
        make_pass(4, A, 0, "S1", mds_data="short"),
        make_pass(5, B, 1, "K1IS135", mds_data=make.make_telegram("BT002", "C002")),
        make_pass(6, B, 1, "EX900", mds_data=""),
        make_pass(7, C, 707.5, "K2IS075", mds_data=""),
        make_pass(8, C, 709, None, mds_data=""),
        make_pass(9, "-" * 14, 2),
    ],
    "inspections": [
        make_inspection(1, A, -1, tunnel=1, cycle_no=1, color_code="C001"),
        make_inspection(2, A, 0, tunnel=1, cycle_no=2, color_code="C009", model=2),
        make_inspection(3, f" {B}", 5, color_code="C003"),
        make_inspection(12, " ", 6, model=9),
    ],
    "defect_details": [
        *[make_defect(1, 1, x=-1, subtype=7, written_at=make.START)] * 2,
        make_defect(1, 3, x=100, subtype=7, subtype_manual=4),
        make_defect(1, 6),
        make_defect(1, diameter=0.0),
        make_defect(2, 3, x=199, subtype=4, written_at=LATE_TIME),
        make_defect(3, 2, written_at=LATE_TIME),
    ],
    "model_map": [
        {"model": 1, "type_name": "M"},
        {"model": 2, "type_name": "M", "black_roof": "黑"},
    ],
    "rb_positions": [
        make_position(1, A, process_area="Oven", vehicle_updated_at=at(1)),
        make_position(
            2, A, process_area="Booth", vehicle_updated_at=at(1), color_code="C007"
        ),
        make_position(3, "-" * 14, process_area="Oven", tag="body3"),
        *(make_position(n, carrier_id=" 0 ") for n in (4, 5, 6, 7)),
    ],
    "process_areas": [
        {"id": 1, "area_name": "Oven", "description": "Dries", "sort_order": 2}
    ],
    "code_dictionary": [
        {"id": 1, "kind": "body", "code": "BT001", "code_name": "Saloon"}
    ],
    "project_orders": [
        make.make_order("P-2", C, block_no=2),
        make.make_order("P-1", C, block_no=1),
    ],
    "config_files": [make.a_file(1, "active", {"config": {"P1": DEVICES}})],
    "tag_frames": [
        *(
            make_frame(n, f".body{p}", make.make_body_value(B))
            for n, p in enumerate((1, 1, 2, 1), 1)
        ),
        make_frame(5, ".body4", "too short"),
    ],
    "refresh_log": [
        make_run_record(1, "success", 2, watermark_after=5),
        *(make_run_record(n, "failed", 4) for n in (2, 3, 6)),
        make_run_record(4, "skipped", 1),
        make_run_record(5, "running", 9),
    ],
}
# Query name -> (columns to compare, all expected rows in sorted order).
EXPECTED = {
    "vehicle_area_paths": (
        "first_seq process_area entered_at left_at event_count",
        [
            (1, "Oven", received(1), received(3), 2),
            (3, "Booth", received(3), received(4), 1),
            (4, "Oven", received(4), None, 1),
        ],
    ),
    "silent_positions": (
        "position_id reason rejected_frames",
        [
            (3, "tag_without_leading_dot", 0),
            (4, "only_bad_values", 1),
            (5, "tag_taken_as_carrier_tag", 0),
            (6, "no_frames", 0),
            (7, "not_configured", 0),
        ],
    ),
    "replay_window_report": (
        "replay_window missed_defects affected_inspections missed_share",
        [
            (10, 1, 1, 0.25),
            *((window, 0, 0, 0.0) for window in (100, 500, 2_000, 10_000)),
        ],
    ),
    "check_registry_drift": (
        "vehicle_id column_name kept_value rebuilt_value",
        [
            (A, "black_roof_flag", None, "0"),
            (A, "body_type", None, "BT001"),
            (A, "color_code", None, "C001"),
            (A, "platform_code", None, "PF1"),
            (A, "reserved_1", None, "a"),
            (A, "reserved_2", None, "b"),
            (A, "rework_flag", None, "0"),
        ],
    ),
    "check_attribute_consistency": (
        "vehicle_id body_type_count color_count",
        [(A, 1, 2)],
    ),
    "check_fill_rates": (
        "row_count body_type_pct passed",
        [(3, Decimal("33.3"), False), (3, Decimal("66.7"), False)],
    ),
    "held_bodies": ("vehicle_id hours_held last_rw_station", [(C, 24, None)]),
    "rework_loops": (
        "vehicle_id visit_count return_count top_station",
        [(A, 3, 1, "S1")],
    ),
    "position_at_inspection": (
        "history_id vehicle_id rw_station_id passed_at position_id",
        [
            (1, A, "S1", at(-2), None),
            (2, A, "S1", at(0), None),
            (3, B, "EX900", at(1), None),
            (12, None, None, None, None),
        ],
    ),
    "route_defect_comparison": ("route body_count total_defects", [("S1>S2>S1", 1, 3)]),
    "dwell_defect_correlation": (
        "rw_station_id mean_dwell_seconds correlation",
        [("S1", 3600.0, None), ("S2", 0.0, None)],
    ),
    "defect_type_pareto": (
        "rank_no defect_class defect_count inspection_count cumulative_share",
        [(1, 4, 2, 2, 0.4), (2, 7, 2, 1, 0.8), (3, None, 1, 1, 1.0)],
    ),
    "defect_heatmap": (
        "tunnel station cell_x defect_count hit_rate",
        [(None, 2, 0, 1, 0.5), (1, 1, -1, 2, 0.5), (1, 3, 1, 2, 1.0)],
    ),
    "dim_vehicle_profile": (
        "vehicle_id color_code is_black_roof has_defect_record current_position_id",
        [
            (A, "C007", True, True, 2),
            (B, "C003", False, True, None),
            (C, None, False, False, None),
        ],
    ),
    "mart_vehicle_quality_360": (
        "vehicle_id history_id total_defect_count tracking_type_name full_rb_code",
        [
            (A, 1, 3, "Saloon", "P1R2"),
            (A, 2, 1, "Saloon", "P1R2"),
            (B, None, None, None, None),
            (C, None, None, None, None),
        ],
    ),
    "mart_abnormal_vehicle_current": (
        "position_id process_area_description",
        [(3, "Dries")],
    ),
    "mart_position_current_overview": (
        "position_id vehicle_status_code process_area_sort_order",
        [
            (1, "product_vehicle", 2),
            (2, "product_vehicle", None),
            (3, "empty_vehicle_id_with_carrier", 2),
        ],
    ),
    "newest_bodies": ("rank_no vehicle_id", [(1, C), (2, B), (3, A)]),
    "uninspected_vehicles": ("vehicle_id body_type", [(B, "BT002"), (C, None)]),
    "missed_inspections": ("vehicle_id carbody_station_pass_count", [(C, 2)]),
    "project_vehicle_details": (
        "vehicle_id project_vehicle_no block_no",
        [(C, "P-1", 1)],
    ),
    "area_vehicles_and_defects": (
        "current_process_area vehicle_count mart_row_count inspection_count total_defects",
        [(None, 2, 2, 0, 0), ("Booth", 1, 2, 2, 4)],
    ),
    "vehicle_quality_summary": (
        "vehicle_id total_defect_count quality_status",
        [
            (A, 4, rules.FAILED_LABEL),
            (B, 1, rules.FAILED_LABEL),
            (C, 0, rules.PASSED_LABEL),
        ],
    ),
    "vehicle_defect_totals": ("vehicle_id total_defects is_repeat", [(A, 4, True)]),
    "inspection_coverage": ("has_defect_record vehicle_count", [(False, 2), (True, 1)]),
    "monthly_defect_trend": (
        "plant_month avg_defects",
        [(date(2026, 4, 1), Decimal("3.00")), (date(2026, 5, 1), Decimal("1.00"))],
    ),
    "recent_inspections": ("rank_no history_id", [(1, 2), (2, 1)]),
    "defects_by_model": (
        "plant_day inspection_count mean_defects",
        [(None, 2, 2.0), (date(2026, 4, 30), 1, 3.0), (date(2026, 5, 1), 1, 1.0)],
    ),
    "black_roof_comparison": (
        "is_black_roof total_defects roof_defects",
        [(False, 3, 1), (True, 1, 1)],
    ),
    "defect_station_distribution": (
        "station defect_share",
        [(1, 0.5), (2, 0.0), (3, 0.5), (4, 0.0), (5, 0.0)],
    ),
    "refresh_health": (
        "run_count longest_failure_streak current_failure_streak mean_seconds recent_skipped_share",
        [(5, 2, 1, 3.0, 0.2)],
    ),
    "summary_refresh_status": ("id current_watermark", [(n, 5) for n in range(2, 7)]),
    "source_freshness": (
        "watermark_value",
        [("12",), ("2026-05-01 01:00:00+08",), ("2026-05-01 06:00:00+08",)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return make.write_tables(tmp_path_factory.mktemp("worked"), **SOURCE_ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_rows(PLANS[name](spark, folder), *columns.split()) == expected_rows


def test_time_range_includes_start_and_excludes_end(spark, folder):
    report_df = PLANS["defects_by_model"](spark, folder, at(-1), at(0))
    assert collect_rows(report_df, "plant_day", "total_defects") == [
        (None, 3),
        (date(2026, 4, 30), 3),
    ]


def test_body_is_not_stalled_at_exactly_24_hours(spark, folder):
    assert PLANS["held_bodies"](spark, folder, at(731.5)).isEmpty()
