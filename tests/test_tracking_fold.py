"""Compare the tracking job with a Python reference implementation that applies frames in order."""

import json
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paintflow.plans.tracking import track_position_state_stream
from tests.compare import assert_same_rows

BODY_VALUE_PATTERN = re.compile(
    "(?P<raw_data>(?P<vehicle_id>.{14})(?P<body_type>.{5})(?P<color_code>.{4})"
    "(?P<platform_code>.{3})(?P<black_roof_flag>.)(?P<rework_flag>.)"
    "(?P<reserved_1>.)(?P<reserved_2>.))",
    re.DOTALL,
)


def try_parse(parser, text):
    try:
        return parser(text)
    except (TypeError, ValueError):
        return None


def normalize_tag(tag):
    return "." + tag.split(".", 1)[-1]


def utc_stamp(text):
    return (
        datetime.fromisoformat(text)
        if re.fullmatch(r".{10}T.{8}\.\d{1,6}Z", text)
        else None
    )


def parse_position_update(frame, position_by_carrier_tag):
    """Return the frame's target position tag and the column values to update."""
    match try_parse(json.loads, frame["message"]):
        case {"type": "dataChange", "tag": str(tag), "value": value, **rest} if tag:
            update = {"vehicle_updated_at": frame["received_at"]}
            if normalize_tag(tag) in position_by_carrier_tag:
                if timestamp := try_parse(utc_stamp, rest.get("ts")):
                    update["vehicle_updated_at"] = timestamp
                if value and type(value) in (str, int):
                    return position_by_carrier_tag[normalize_tag(tag)], update | {
                        "carrier_id": str(value)
                    }
            elif body_match := try_parse(BODY_VALUE_PATTERN.fullmatch, value):
                return normalize_tag(tag), update | body_match.groupdict()
    return None, {}


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_final_state_matches_reference_implementation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sort_keys = {"config_files": "file_id", "tag_frames": "seq", "rb_positions": "id"}
    config_files, frames, positions = (
        pq.read_table(f"{folder}/{name}.parquet").sort_by(key)
        for name, key in sort_keys.items()
    )
    position_by_carrier_tag = {
        normalize_tag(device["tag_carrier_id"]): normalize_tag(device.get("tag", ""))
        for config_file in config_files.to_pylist()
        if config_file["kind"] == "active"
        for devices in (try_parse(json.loads, config_file["json_text"]) or {})
        .get("config", {})
        .values()
        for device in devices
        if device.get("tag_carrier_id")
    }
    state = {position["tag"]: position for position in positions.to_pylist()}
    for frame in frames.to_pylist():
        tag, update = parse_position_update(frame, position_by_carrier_tag)
        state.get(tag, {}).update(update)
    expected = pa.Table.from_pylist(list(state.values()), positions.schema)
    assert_same_rows(track_position_state_stream(spark, folder), expected)
