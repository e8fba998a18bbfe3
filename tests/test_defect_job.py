from datetime import datetime

import pytest

from paintflow.jobs import defects, landing
from paintflow.jobs.defects import DefectSettings
from paintflow.jobs.tables import SUMMARY
from paintflow.operators.defects import COUNT_COLUMNS, select_inspection_headers
from paintflow.operators.replay import plan_catch_up_batches
from paintflow.operators.retention import Retention
from paintflow.plans.plant import plant_time
from tests.builders import (
    NOW,
    make_defect,
    make_inspection,
    collect_run_log,
    collect_rows,
    make_source,
    table,
    collect_values,
)

IDS = (1, 7, 8, 10, 11, 15, 20, 21)
INSPECTIONS = [make_inspection(history_id, hour=-history_id) for history_id in IDS]
BATCH_COLUMNS = (
    "candidate_count",
    "batch_min_history_id",
    "batch_max_history_id",
    "watermark_after",
)


@pytest.mark.parametrize(
    "build",
    [
        lambda: DefectSettings(batch_size=0),
        lambda: DefectSettings(replay_window=-1),
        lambda: DefectSettings(bootstrap_mode="from_yesterday"),
        lambda: Retention("sometimes"),
        lambda: Retention("both", max_rows=0),
        lambda: Retention("max_months", max_months=0),
        lambda: defects.run_defect_job(None, None, "repair", NOW),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_counts_only_measured_defects_in_the_five_zones(spark, store):
    measurements = [
        (1, 0.5),
        (1, 0.5),
        (1, 0.0),
        (2, None),
        (3, float("nan")),
        (5, 1.0),
        (6, 1.0),
    ]
    details = [
        make_defect(1, station, diameter=diameter, hit_count=9)
        for station, diameter in measurements
    ]
    source = make_source(
        spark, inspections=INSPECTIONS[:2], defect_details=[*details, make_defect(3)]
    )
    status_df = defects.run_defect_job(store, source, "refresh", NOW)
    counts = collect_rows(store.read(SUMMARY), "history_id", *COUNT_COLUMNS)
    assert counts == [(1, 2, 0, 1, 0, 1, 4), (7, 0, 0, 0, 0, 0, 0)]
    assert collect_rows(
        status_df, "rank_no", "status", "current_watermark", "summary_rows"
    ) == [
        (1, "success", 7, 2),
        (2, "initialized", 7, 2),
    ]


def test_late_arriving_details_are_processed_only_within_replay_window(spark, store):
    settings = DefectSettings(replay_window=3)
    defects.refresh_summary(
        store, make_source(spark, inspections=INSPECTIONS[:4]), NOW, settings
    )
    late_source = make_source(
        spark,
        inspections=INSPECTIONS[:5],
        defect_details=[make_defect(7), make_defect(8)],
    )
    defects.refresh_summary(store, late_source, NOW, settings)
    totals = collect_rows(store.read(SUMMARY), "history_id", "total_defect_count")
    assert totals == [(1, 0), (7, 0), (8, 1), (10, 0), (11, 0)]


def test_catch_up_run_log_matches_planned_batches(spark, store):
    source = make_source(spark, inspections=INSPECTIONS)
    defects.refresh_summary(
        store, source, NOW, DefectSettings(batch_size=4, replay_window=7)
    )
    logged_batches = collect_run_log(store, defects.JOB, "message", *BATCH_COLUMNS)[1:]
    assert logged_batches == [
        ("new_and_replay", 4, 1, 10, 10),
        ("new_and_replay", 7, 7, 21, 21),
        ("replay_only", 3, 15, 21, 21),
    ]
    planned_df = plan_catch_up_batches(
        source("inspections"), batch_size=4, replay_window=7
    )
    assert [
        row[1:]
        for row in collect_rows(planned_df, "batch_no", "batch_type", *BATCH_COLUMNS)
    ] == logged_batches


def test_failed_batch_is_logged_and_next_refresh_resumes_from_watermark(spark, store):
    source = make_source(spark, inspections=INSPECTIONS)
    tables_read = []

    def flaky_source(name):
        tables_read.append(name)
        if tables_read.count("defect_details") == 2:
            raise ConnectionError("link down")
        return source(name)

    settings = DefectSettings(batch_size=5, replay_window=0)
    with pytest.raises(ConnectionError):
        defects.refresh_summary(store, flaky_source, NOW, settings)
    assert collect_rows(defects.job_state(store)) == [
        (11, plant_time(2026, 4, 30, 13), "failed", 3)
    ]
    for _ in range(2):
        defects.refresh_summary(store, source, NOW, settings)
    assert collect_values(store.read(SUMMARY), "history_id") == list(IDS)
    assert collect_run_log(
        store, defects.JOB, "status", "upserted_count", "watermark_after"
    )[2:] == [
        ("failed", 0, 11),
        ("success", 3, 21),
        ("noop", 0, 21),
    ]


def test_initialize_bootstraps_from_existing_summary_and_is_idempotent(spark, store):
    summary_df = select_inspection_headers(table(spark, "inspections", INSPECTIONS))
    landing.import_tables(store, {SUMMARY: summary_df})
    for mode in defects.BOOTSTRAP_MODES:
        defects.initialize(store, DefectSettings(bootstrap_mode=mode))
    latest_time = plant_time(2026, 4, 30, 23)
    assert collect_rows(defects.job_state(store)) == [
        (21, latest_time, "initialized", 1)
    ]


def test_retention_applies_row_limit_then_age_limit_and_preserves_watermark(
    spark, store
):
    cutoff = datetime(2026, 2, 28, 12)
    times = [
        datetime(2026, 5, 1),
        cutoff,
        datetime(2026, 5, 1),
        cutoff.replace(hour=11, minute=59),
    ]
    inspections = [
        make_inspection(n * 10**6, date_time=time) for n, time in enumerate(times)
    ]
    policy = Retention("both", max_rows=3)
    source = make_source(spark, inspections=inspections)
    defects.refresh_summary(store, source, NOW, DefectSettings(retention=policy))
    defects.apply_retention(store, policy, NOW)
    assert collect_values(store.read(SUMMARY), "history_id") == [10**6, 2 * 10**6]
    assert collect_run_log(
        store, defects.JOB, "status", "candidate_count", "watermark_after"
    )[2:] == [
        ("retention_applied", 2, 3 * 10**6),
        ("retention_noop", 0, 3 * 10**6),
    ]


def test_refresh_reloads_modified_model_file(spark, store, tmp_path):
    source = make_source(spark, inspections=[make_inspection(1)])
    settings = DefectSettings(model_files=(str(tmp_path / "models.json"),))
    for name in ("Old", "New"):
        (tmp_path / "models.json").write_text(
            f'[{{"model": 1, "type_name": "{name}"}}]'
        )
        defects.refresh_summary(store, source, NOW, settings)
        assert collect_values(store.read(SUMMARY), "type_name") == [name]


def test_status_report_lists_last_five_runs_regardless_of_other_jobs(spark, store):
    source = make_source(spark, inspections=INSPECTIONS)
    defects.refresh_summary(
        store, source, NOW, DefectSettings(batch_size=3, replay_window=0)
    )
    for job in [defects.JOB, *["other"] * 200]:
        with store.run(job):
            pass
    report_df = defects.run_defect_job(store, source, "refresh", NOW)
    assert collect_rows(
        report_df, "rank_no", "id", "current_watermark", "summary_rows"
    ) == [
        (rank, run_id, 21, 8) for rank, run_id in enumerate([206, 5, 4, 3, 2], start=1)
    ]
    assert len(report_df.inputFiles()) == 5
    assert collect_rows(
        defects.run_defect_job(store, source, "status", NOW)
    ) == collect_rows(report_df)
