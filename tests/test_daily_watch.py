"""Hand-computed cases for the production report, trend alerts, serial recovery and device validation."""

from datetime import date
from random import Random

import pytest

from paintflow.analytics.production import daily_production
from paintflow.analytics.unlinked import recover_inspections
from paintflow.jobs.device_configs import validate_files
from paintflow.jobs.tables import FILE_VERDICTS
from paintflow.operators.devices import STANDARD_FIELDS
from paintflow.plans import analytics
from paintflow.plans.sql import load_statements
from paintflow.rules import TUNNEL_STATIONS
from tests import builders as make
from tests.builders import (
    BODY_A,
    BODY_B,
    BODY_C,
    make_pass,
    make_inspection,
    collect_rows,
    table,
)
from tests.compare import assert_same_rows, run_sql

SECOND_IN_HOURS = 1 / 3600


def test_daily_production_includes_idle_days_and_uses_first_exit(spark):
    pass_hours_by_body = {BODY_A: (1, 49, 60), BODY_B: (2, 54), BODY_C: (73,)}
    passes = [
        make_pass(hour, body, hour, "EX900" if step else "S1")
        for body, hours in pass_hours_by_body.items()
        for step, hour in enumerate(hours)
    ]
    repair_flags = [
        (BODY_A, False),
        (BODY_A, True),
        (BODY_B, False),
        (BODY_B, None),
        (BODY_C, True),
    ]
    inspections = [
        make_inspection(n, body, repaired=repaired)
        for n, (body, repaired) in enumerate(repair_flags)
    ]
    source = make.make_source(spark, station_passes=passes, inspections=inspections)
    report_df = daily_production(source("station_passes"), source("inspections"))
    assert collect_rows(report_df) == [
        ("BT001", date(2026, 5, 1), 2, 0, 2, None, 0, 0, None),
        ("BT001", date(2026, 5, 2), 0, 0, 2, None, 0, 0, None),
        ("BT001", date(2026, 5, 3), 0, 2, 0, 50 * 3600.0, 2, 1, 0.5),
        ("BT001", date(2026, 5, 4), 1, 0, 1, None, 0, 0, None),
    ]


def test_trend_alerts_compare_week_to_preceding_28_day_baseline(spark, tmp_path):
    daily_defect_counts = [(0, 50), (1, 1), (28, 3), (29, 8), (35, 12)]
    data_dir = make.write_tables(
        tmp_path,
        station_passes=[make_pass(1, BODY_A, 0)],
        inspections=[
            *(make_inspection(day, BODY_A, 24 * day) for day, _ in daily_defect_counts),
            make_inspection(99, BODY_B, 24 * 35),
        ],
        defect_details=[
            make.make_defect(day) for day, n in daily_defect_counts for _ in range(n)
        ],
    )
    first, *_, last = (
        row[3:] for row in collect_rows(analytics.defect_trend_alerts(spark, data_dir))
    )
    assert first == (1, 0, 50.0, None, None, None)
    assert last == (2, 2, 10.0, 2.0, pytest.approx(8 / 5**0.5), "rising")


def test_serial_recovery_outcomes(spark):
    pass_hours_by_body = {BODY_A: (0, 1, 1), BODY_B: (2, 3), BODY_C: (3, 4)}
    passes = [
        (body, hour) for body in pass_hours_by_body for hour in pass_hours_by_body[body]
    ]
    cases = [
        (f"\t{BODY_A} ", 600 * SECOND_IN_HOURS, ("trimmed", BODY_A, None)),
        ("NOREAD", 0, ("no_candidate", None, 0)),
        (None, 1 + 600 * SECOND_IN_HOURS, ("matched", BODY_A, 1)),
        ("", 2 + 601 * SECOND_IN_HOURS, ("no_candidate", None, 0)),
        ("NOREAD", 3, ("ambiguous", None, 2)),
        ("NOREAD", 4, ("ambiguous", None, 1)),
        ("NOREAD", 4.1, ("ambiguous", None, 1)),
        ("55000000000000", 4, ("unregistered", None, None)),
    ]
    inspections = [
        make_inspection(n, *case[:2], tunnel=1) for n, case in enumerate(cases)
    ]
    pass_rows = [
        make_pass(n, body, hour, "LT105") for n, (body, hour) in enumerate(passes)
    ]
    source = make.make_source(spark, station_passes=pass_rows, inspections=inspections)
    recovered_df = recover_inspections(source("inspections"), source("station_passes"))
    assert [row[2:] for row in collect_rows(recovered_df)] == [
        outcome for *_, outcome in cases
    ]


def test_sweep_line_recovery_matches_all_pairs_sql_on_dense_data(
    splitting_spark, tmp_path
):
    rng = Random(2)
    bodies = [f"782026{n:08d}" for n in range(12)]
    serials = [*bodies, *(f" {body}" for body in bodies[:4]), *[None] * 14]
    stations = list(TUNNEL_STATIONS.values())
    tunnels = [1, 2, 3, 4, None]

    def random_hour():
        return rng.randrange(600) * 150 * SECOND_IN_HOURS

    data_dir = make.write_tables(
        tmp_path,
        station_passes=[
            make_pass(n, rng.choice(bodies), random_hour(), rng.choice(stations))
            for n in range(700)
        ],
        inspections=[
            make_inspection(
                n, rng.choice(serials), random_hour(), tunnel=rng.choice(tunnels)
            )
            for n in range(900)
        ],
    )
    expected = run_sql(data_dir, load_statements()["recover_unlinked_inspections"])
    assert {"matched", "ambiguous", "no_candidate"} < set(
        expected["outcome"].to_pylist()
    )
    assert_same_rows(
        analytics.recover_unlinked_inspections(splitting_spark, data_dir), expected
    )


def test_devices_are_validated_per_field_and_within_their_config(spark, store):
    def make_device(tag, carrier_tag="", **overrides):
        defaults = dict.fromkeys(STANDARD_FIELDS.values(), "")
        return defaults | {"tag": tag, "tag_carrier_id": carrier_tag, **overrides}

    device_lists = [
        ("active", [make_device("P1.a", ".skid", carrier_id="7"), make_device(".b")]),
        ("active", [make_device("skid"), dict(reversed(make_device(".c").items()))]),
        (
            "draft",
            [
                make_device(".b"),
                make_device(".d", remark=None, rbindex="1", Tag="x"),
                make_device(""),
            ],
        ),
    ]
    files = [
        make.a_file(n, kind, {"config": {"P": devices}})
        for n, (kind, devices) in enumerate(device_lists)
    ]
    validation_df = validate_files(store, table(spark, "config_files", files))
    assert [row[6:] for row in collect_rows(validation_df)] == [
        ("", "", True, False, True, False),
        ("", "", True, False, False, True),
        ("", "", True, True, False, False),
        ("", "", False, False, False, False),
        ("", "", True, False, False, True),
        ("remark", "Tag,rbindex", True, False, False, False),
        ("", "", True, False, False, False),
    ]
    file_results = collect_rows(store.read(FILE_VERDICTS))
    assert [row[2:] for row in file_results] == [(2, 1, 0.5), (2, 2, 0), (3, 2, 0)]
