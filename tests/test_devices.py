"""Tests for reading, merging and writing device configurations. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest

from paintflow.jobs import device_configs
from paintflow.operators import devices
from paintflow.sources.documents import read_documents, read_json_files
from paintflow.sources.tables import read_table
from tests.builders import a_file, collect_rows, table, collect_values, with_settings
from tests.compare import assert_same_rows

A, B, C = (
    {"tag": f".{name}", "gain": 1.5, "limits": {"max": [1, None]}} for name in "abc"
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "documents")


def make_config_files_df(spark, **configs):
    kinds = (name.rstrip("0123456789") for name in configs)
    rows = map(
        a_file, range(len(configs)), kinds, ({"config": c} for c in configs.values())
    )
    return table(spark, "config_files", rows)


def written(spark, output_dir):
    rows = collect_rows(read_documents(spark, output_dir), "file_id", "json_text")
    return [json.loads(json_text) for _, json_text in rows]


def read_json_parts(output_dir):
    return json.loads(
        b"".join(part.read_bytes() for part in sorted(Path(output_dir).glob("part-*")))
    )


def test_malformed_files_are_skipped_entirely(spark, caplog):
    valid_json = '{"config": {"P1": [{"tag": ".a"}]}}'
    malformed = [
        "",
        "{}",
        valid_json[:-1],
        valid_json + "}",
        '{"config": []}',
        '{"config": null}',
    ]
    invalid_device_lists = ("null", "5", "[null]", "[5]", "{}", '["{oops"]', '["{}"]')
    malformed += [
        valid_json.replace("]", f'], "P2": {value}') for value in invalid_device_lists
    ]
    rows = [
        a_file(n, "draft", json_text)
        for n, json_text in enumerate([*malformed, valid_json])
    ]
    entries_df = device_configs.load_entries(table(spark, "config_files", rows))
    assert collect_values(devices.find_unreadable_files(entries_df), "file_id") == list(
        range(len(malformed))
    )
    actual = collect_rows(
        devices.get_configured_devices(entries_df),
        "file_id",
        "plc",
        "device_type",
        "remark",
    )
    assert actual == [(len(malformed), "P1", "advise", "")]
    assert f"{len(malformed)} unreadable device files" in caplog.text


def test_conversion_round_trips_and_is_idempotent(spark, awkward_dir, tmp_path):
    drafts_df = device_configs.filter_by_kind(
        read_table(spark, awkward_dir, "config_files"), "draft"
    )
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    converted_df = device_configs.convert_files(drafts_df, first_dir)
    reloaded_df = devices.filter_device_entries(
        devices.read_entries(read_documents(spark, first_dir))
    )
    assert_same_rows(reloaded_df, converted_df.select(*reloaded_df.columns))
    device_configs.convert_files(read_documents(spark, first_dir), second_dir)
    assert written(spark, second_dir) == written(spark, first_dir)
    for document in written(spark, first_dir):
        all_devices = [
            device
            for plc_devices in document["config"].values()
            for device in plc_devices
        ]
        plcs = sorted({device["plc"] for device in all_devices} - {""})
        assert document["metadata"] == {
            "totalDevices": len(all_devices),
            "deviceTypes": plcs,
        }


def test_concat_merge_preserves_all_fields_duplicates_and_empty_lists(spark, output):
    files_df = make_config_files_df(
        spark, draft1={"P2": [A], "P3": []}, draft2={"P2": [B, A], "P1": [C]}
    )
    device_configs.merge_files(files_df, output, devices.merge_by_concatenating)
    document = read_json_parts(output)
    assert document["config"] == {"P1": [C], "P2": [A, B, A], "P3": []}
    assert document["metadata"]["totalDevices"] == 4
    assert document["metadata"]["deviceTypes"] == ["P1", "P2", "P3"]


def test_replace_merge_overwrites_with_empty_list_and_keeps_only_standard_fields(
    spark, output
):
    files_df = make_config_files_df(
        spark, draft1={"P1": [A], "P2": [B]}, draft2={"P1": [], "P2": [C]}
    )
    device_configs.merge_files(files_df, output, devices.merge_by_replacing)
    expected_device = {
        **dict.fromkeys(devices.STANDARD_FIELDS.values(), ""),
        "tag": ".c",
    }
    assert read_json_parts(output)["config"] == {"P1": [], "P2": [expected_device]}


@pytest.mark.parametrize(
    ("append", "expected"),
    [
        (devices.append_new_plcs, {"P1": [A], "P2": [], "P3": [A, B, C]}),
        (devices.append_new_devices, {"P1": [A, B], "P2": [C]}),
    ],
)
def test_append_adds_only_entries_missing_from_base(spark, tmp_path, append, expected):
    base = {"P1": [A], "P2": []}
    draft = {"P1": [B], "P2": [C], "P3": [A, B, C]}
    for attempt in ("first", "again"):
        output_dir = str(tmp_path / attempt)
        device_configs.extend_active(
            make_config_files_df(spark, draft=draft, active=base), output_dir, append
        )
        base = read_json_parts(output_dir)["config"]
        assert base == expected


def test_backfill_updates_only_carrier_tag(spark, output):
    active = {
        "note": '线 "1"',
        "config": {"P2": [A, B], "P1": []},
        "metadata": {"totalDevices": 9},
    }
    draft_devices = [
        {"tag": ".a", "DataSkidNo": tag} for tag in (".early", ".late", "")
    ]
    rows = [
        a_file(1, "active", active),
        a_file(2, "draft", {"config": {"X": draft_devices}}),
    ]
    device_configs.backfill_active(table(spark, "config_files", rows), output)
    (document,) = written(spark, output)
    assert document == {
        **active,
        "config": {"P2": [{**A, "tag_carrier_id": ".late"}, B], "P1": []},
    }
    assert list(document["config"]) == ["P2", "P1"]


def test_duplicate_json_key_does_not_drop_other_fields(spark, output):
    json_text = '{"version": 2, "on": true, "config": {"P1": [{"tag": ".a", "tag": ".b"}]}, "v": "[1]"}'
    device_configs.convert_files(
        table(spark, "config_files", [a_file(1, "draft", json_text)]), output
    )
    (document,) = written(spark, output)
    assert (document["version"], document["on"], document["v"]) == (2, True, "[1]")
    assert [device["tag"] for device in document["config"]["P1"]] == [".b"]


def test_append_preserves_base_header(spark, output):
    base = {
        "version": 2.5,
        "config": {"P2": [A]},
        "metadata": {"totalDevices": 9, "site": "north"},
    }
    file_specs = [
        ("draft", {"version": 1, "config": {"P1": [B]}}),
        ("active", "{"),
        ("active", base),
    ]
    files_df = table(
        spark, "config_files", [a_file(n, *spec) for n, spec in enumerate(file_specs)]
    )
    device_configs.extend_active(files_df, output, devices.append_new_plcs)
    metadata = {"site": "north", "totalDevices": 2, "deviceTypes": ["P1", "P2"]}
    expected = {"version": 2.5, "config": {"P1": [B], "P2": [A]}, "metadata": metadata}
    assert read_json_parts(output) == expected


def test_large_device_list_is_split_into_part_files_and_round_trips(spark, output):
    partition_size_keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "spark.sql.files.maxPartitionBytes",
    )
    session = with_settings(spark, dict.fromkeys(partition_size_keys, "10k"))
    config = {
        "hot": [{"tag": f".{n}"} for n in range(21_000)],
        ' "[\n': [A],
        "P2],": [],
    }
    files_df = make_config_files_df(session, draft=config)
    device_configs.merge_files(files_df, output, devices.merge_by_concatenating)
    metadata = {"totalDevices": 21_001, "deviceTypes": sorted(config)}
    assert read_json_parts(output) == {"config": config, "metadata": metadata}
    part_sizes = [part.stat().st_size for part in Path(output).glob("part-*")]
    assert max(part_sizes) < sum(part_sizes) / 4

    fragments_df = device_configs.read_configuration(session, output)
    assert max(map(len, collect_values(fragments_df, "json_text"))) < 100
    with pytest.raises(ValueError, match="in pieces"):
        device_configs.convert_files(fragments_df, f"{output}-converted")
    replaced_df = device_configs.merge_files(
        fragments_df, f"{output}-again", devices.merge_by_replacing
    )
    tags = collect_rows(replaced_df.filter("config_key = 'hot'"), "device_no", "tag")
    assert tags == [(n + 1, f".{n}") for n in range(21_000)]
    assert read_json_parts(f"{output}-again")["metadata"] == metadata


def test_merging_no_files_writes_empty_document(spark, output):
    device_configs.merge_files(
        make_config_files_df(spark), output, devices.merge_by_replacing
    )
    assert read_json_parts(output) == {
        "config": {},
        "metadata": {"totalDevices": 0, "deviceTypes": []},
    }


def test_multiline_json_files_are_read_and_numbered_in_name_order(spark, tmp_path):
    for name, device in (("b.json", B), ("a.json", A)):
        (tmp_path / name).write_text(json.dumps({"config": {"P1": [device]}}, indent=2))
    entries_df = devices.read_entries(read_json_files(spark, [str(tmp_path)], "active"))
    assert collect_rows(entries_df, "file_id", "kind", "tag") == [
        (1, "active", ".a"),
        (2, "active", ".b"),
    ]
