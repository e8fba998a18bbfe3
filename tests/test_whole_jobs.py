"""End-to-end tests for multi-step jobs, with hand-computed expected results."""

import json
from datetime import UTC, datetime

import pytest

from paintflow.cli import main
from paintflow.jobs import defects, tables
from paintflow.jobs.release import read_validated_configuration
from paintflow.operators.defects import flag_stale_names
from paintflow.sources.tables import stream_table
from paintflow.streaming.tracking import run_tracking_job
from tests.builders import (
    BODY_A,
    a_file,
    make_frame,
    make_inspection,
    make_body_value,
    deliver,
    collect_rows,
    make_source,
    table,
)

NOW = datetime(2026, 5, 31, tzinfo=UTC)


def test_tracking_initializes_empty_store_and_resumes_after_restart(
    spark, store, tmp_path
):
    device = {"plc": "P1", "tag": ".body", "RBindex": "R1", "tag_carrier_id": ".skid"}
    config_files = table(
        spark, "config_files", [a_file(1, "active", {"config": {"P1": [device]}})]
    )
    orders = table(spark, "project_orders")

    def process_frames(*frames):
        deliver(tmp_path, "tag_frames", list(frames))
        stream_df = stream_table(spark, str(tmp_path), "tag_frames")
        run_tracking_job(
            stream_df, store, config_files, lambda: orders, "floor"
        ).awaitTermination()
        return collect_rows(
            spark.table("floor.live_position_overview"), "vehicle_id", "carrier_id"
        )

    assert process_frames(
        make_frame(5, ".body", make_body_value()), make_frame(6, ".skid", 7)
    ) == [(BODY_A, "7")]
    stale_frame = make_frame(1, ".body", "-" * 30)
    assert process_frames(stale_frame, make_frame(8, ".skid", 9)) == [(BODY_A, "9")]
    assert store.read(tables.POSITIONS).count() == 1


def test_model_name_changes_apply_only_to_recomputed_rows(spark, store):
    settings = defects.DefectSettings(replay_window=1, source_models=True)
    for name in ("old", "edited"):
        config_files = [a_file(1, "models", [{"model": 1, "type_name": name}])]
        inspections = [make_inspection(1), make_inspection(2)]
        source = make_source(spark, inspections=inspections, config_files=config_files)
        defects.run_defect_job(store, source, "refresh", NOW, settings)
    flagged_df = flag_stale_names(
        store.read(tables.SUMMARY), store.read(tables.MODEL_MAP)
    )
    names = collect_rows(flagged_df, "history_id", "type_name", "has_stale_names")
    assert names == [(1, "old", True), (2, "edited", False)]


def test_release_writes_both_configurations_and_backup(spark, tmp_path):
    active = {
        "version": 2,
        "config": {"M": [{"tag": "m", "on": True}]},
        "metadata": {"by": [1]},
    }
    documents = {
        "active": active,
        "draft1": {"config": {"Z": [{"tag": "replaced"}], "M": [{"tag": "known"}]}},
        "draft2": {"config": {"A": [], "Z": [{"tag": "z", "DataSkidNo": "skid"}]}},
    }
    for name, document in documents.items():
        (tmp_path / name).write_text(json.dumps(document))
    active_path, *draft_paths = (str(tmp_path / name) for name in documents)
    output = tmp_path / "release"
    options = ["--header", '{"version": "3"}', "--output", str(output)]
    assert (
        main(["release", "--active", active_path, "--drafts", *draft_paths, *options])
        == 0
    )

    merged, extended = (
        json.loads(next(output.glob(f"{name}/part-*")).read_text())
        for name in ("merged", "main")
    )
    assert merged["version"] == "3"
    assert merged["metadata"] == {"totalDevices": 2, "deviceTypes": ["Z", "M", "A"]}
    assert [(d["tag"], d["tag_carrier_id"]) for d in merged["config"]["Z"]] == [
        ("z", "skid")
    ]
    assert extended == {
        "version": 2,
        "config": merged["config"] | active["config"],
        "metadata": {"by": [1], "totalDevices": 2, "deviceTypes": ["A", "M", "Z"]},
    }
    assert spark.read.parquet(f"{output}/backup").first().json_text == json.dumps(
        active
    )


@pytest.mark.parametrize(
    ("total", "plcs", "fault"), [(2, ["P"], "declares 2"), (1, [], "PLCs")]
)
def test_rejects_metadata_inconsistent_with_device_lists(
    spark, tmp_path, total, plcs, fault
):
    # Synthetic document with deliberately inconsistent metadata.
    lines = ['{"config":{', '  "P": [', "    {}", "  ]"]
    lines += [f'}},"metadata":{{"totalDevices":{total},"deviceTypes":[']
    lines += [*(f'      "{plc}"' for plc in plcs), "]}}"]
    (tmp_path / "part-00000").write_text("\n".join(lines))
    with pytest.raises(ValueError, match=fault):
        read_validated_configuration(spark, str(tmp_path))
