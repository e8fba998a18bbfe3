import json

import pytest

from paintflow.cli import main
from paintflow.jobs import tables
from paintflow.sources.documents import read_json_files
from tests import builders as make
from tests.builders import BODY_A, collect_rows, collect_values

CONFIG = {
    "config": {
        "P1": [{"tag": ".body", "tag_carrier_id": ".skid", "process_area": "Oven"}]
    }
}


def write_json_file(directory, name, content):
    (directory / name).write_text(json.dumps(content))
    return str(directory / name)


def test_end_to_end_from_config_files_and_stream_to_quality_mart(
    store, tmp_path, capsys
):
    data_dir = make.write_tables(
        tmp_path,
        config_files=[make.a_file(1, "active", CONFIG)],
        tag_frames=[
            make.make_frame(1, "P1.body", make.make_body_value()),
            make.make_frame(2, "P1.skid", 42),
        ],
        station_passes=[make.make_pass(1, BODY_A, 0)],
        inspections=[make.make_inspection(1)],
        defect_details=[make.make_defect(1)],
    )
    models_path = write_json_file(
        tmp_path, "models.json", [{"model": 1, "type_name": "One"}]
    )
    for command in (
        ["load", "positions", write_json_file(tmp_path, "devices.json", CONFIG)],
        ["load", "models", models_path],
        ["stream", "positions", "--data", data_dir],
        [
            "cycle",
            "--data",
            data_dir,
            "--retention",
            "both",
            "--now",
            make.NOW.isoformat(),
        ],
        ["defects", "status", "--data", data_dir],
        ["registry", "--upgrade", "--method", "recompute", "--data", data_dir],
        ["clear", ".body"],
        ["health"],
    ):
        assert main([*command, "--store", store.root]) == 0
    columns = (
        "vehicle_id",
        "defect_type_name",
        "total_defect_count",
        "process_area",
        "carrier_id",
    )
    assert collect_rows(store.read(tables.QUALITY_MART), *columns) == [
        (BODY_A, "One", 1, "Oven", "42")
    ]
    assert collect_rows(store.read(tables.POSITIONS), "vehicle_id", "carrier_id") == [
        (None, "42")
    ]
    assert "retention_noop" in capsys.readouterr().out


def test_failed_cycle_returns_nonzero_exit_code(store, tmp_path):
    assert main(["cycle", "--data", str(tmp_path), "--store", store.root]) == 1


def test_query_does_not_overwrite_existing_output(spark, small_dir, tmp_path):
    command = [
        "query",
        "occupancy_stats",
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(command) == 0
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert None in collect_values(spark.read.parquet(str(tmp_path / "out")), "plc")


def test_device_files_are_merged_into_one_document(spark, tmp_path):
    active_path = write_json_file(tmp_path, "active.json", CONFIG)
    draft_path = write_json_file(
        tmp_path, "draft.json", {"config": {"P1": [], "P2": [{"tag": ".new"}]}}
    )
    output_dir = str(tmp_path / "out")
    main(
        [
            "devices",
            "new-plcs",
            "--active",
            active_path,
            "--drafts",
            draft_path,
            "--output",
            output_dir,
        ]
    )
    (merged_json,) = collect_values(
        read_json_files(spark, [output_dir], "active"), "json_text"
    )
    assert json.loads(merged_json)["config"] == {
        **CONFIG["config"],
        "P2": [{"tag": ".new"}],
    }

    second_draft_path = write_json_file(
        tmp_path, "later.json", {"config": {"P2": [], "P3": []}}
    )
    second_args = [
        "--active-parts",
        output_dir,
        "--drafts",
        second_draft_path,
        "--output",
        f"{output_dir}-again",
    ]
    main(["devices", "new-plcs", *second_args])
    (extended_json,) = collect_values(
        read_json_files(spark, [second_args[-1]], "active"), "json_text"
    )
    assert json.loads(extended_json)["config"] == {
        **json.loads(merged_json)["config"],
        "P3": [],
    }


def test_validate_returns_nonzero_exit_code_for_incomplete_device(store, tmp_path):
    draft_path = write_json_file(tmp_path, "draft.json", CONFIG)
    assert main(["validate", "--drafts", draft_path, "--store", store.root]) == 1
