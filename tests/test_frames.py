"""Tests for parsing and routing the PLC feed. The malformed messages are synthetic."""

from datetime import UTC, datetime

import pytest

from paintflow.functions.times import to_instant, instant_literal, to_wall_clock
from paintflow.operators import frames
from paintflow.operators.devices import get_configured_devices, read_entries
from paintflow.operators.positions import (
    VEHICLE_COLUMNS,
    apply_events,
    get_latest_events,
)
from tests import builders as make
from tests.builders import make_frame, raw_frame, received, collect_rows, table
from tests.compare import assert_same_rows

BODY_VALUE = make.make_body_value()
VALID_PAYLOAD = f'{{"type":"dataChange","tag":".body1","value":"{BODY_VALUE}"}}'


@pytest.fixture(scope="module")
def positions(spark):
    return table(spark, "rb_positions", [make.make_position(n) for n in (1, 2)])


@pytest.fixture(scope="module")
def routes(spark, positions):
    devices = [
        {"tag": ".body2", "tag_carrier_id": ".skid"},
        {"tag": "P1.body1", "tag_carrier_id": "P1.skid"},
        {"tag": ".nowhere", "tag_carrier_id": ".lost"},
    ]
    config_df = table(
        spark, "config_files", [make.a_file(1, "active", {"config": {"P1": devices}})]
    )
    return frames.build_tag_routes(
        get_configured_devices(read_entries(config_df)), positions
    )


def collect_outcomes(spark, routes, rows):
    classified_df = frames.classify_frames(table(spark, "tag_frames", rows), routes)
    return [outcome for _, outcome in collect_rows(classified_df, "seq", "outcome")]


def test_payload_must_be_a_single_json_object(spark, routes):
    invalid = [
        None,
        "",
        " ",
        "null",
        "5",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    invalid += [
        VALID_PAYLOAD + suffix
        for suffix in (
            "x",
            "}",
            ",",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            ',"quality":1',
            "]",
        )
    ]
    invalid += [
        VALID_PAYLOAD[:-1] + suffix
        for suffix in (',"q":NaN}', ',"q":01}', ',"q":"\t"}', ",}")
    ]
    valid = [
        f" {VALID_PAYLOAD}\n",
        VALID_PAYLOAD.replace("body", "\\u0062ody"),
        '{"type":"info",' + VALID_PAYLOAD[1:],
    ]
    outcomes = collect_outcomes(
        spark, routes, [raw_frame(*pair) for pair in enumerate(invalid + valid)]
    )
    assert outcomes == ["not_json_object"] * len(invalid) + ["accepted"] * len(valid)


def test_classify_frames_assigns_first_matching_outcome(spark, routes):
    cases = [
        ("other_type", "", BODY_VALUE, {"type": "DataChange"}),
        ("no_tag", "", BODY_VALUE, {}),
        ("no_tag", 1, BODY_VALUE, {}),
        ("no_tag", [".body1"], BODY_VALUE, {}),
        *(
            ("bad_carrier_value", ".skid", value, {})
            for value in ("", 0, 1.0, True, None, [1])
        ),
        *(("accepted", "P7.skid", value, {}) for value in ("0", 17, -1, 10**25)),
        *(
            ("bad_body_value", ".body1", value, {})
            for value in (BODY_VALUE[1:], f"{BODY_VALUE} ", 10**29)
        ),
        ("bad_body_value", ".unknown", 5, {}),
        ("unknown_position", ".unknown", BODY_VALUE, {}),
        ("unknown_position", ".lost", "5", {}),
        ("accepted", "body1", "车" * 30, {"quality": 0}),
    ]
    rows = [
        make_frame(seq, tag, value, **overrides)
        for seq, (_, tag, value, overrides) in enumerate(cases)
    ]
    assert collect_outcomes(spark, routes, rows) == [outcome for outcome, *_ in cases]


def test_prefilter_keeps_equivalent_json_encodings_of_body_value(spark, routes):
    payloads = [
        VALID_PAYLOAD.replace(':"78', prefix)
        for prefix in (': "78', ':"\\u00378', ':"7\\u0038')
    ]
    rows = [
        raw_frame(*pair)
        for pair in enumerate([*payloads, VALID_PAYLOAD.replace("78", "55"), None])
    ]
    filtered_df = frames.prefilter_body_frames(table(spark, "tag_frames", rows))
    assert (
        collect_rows(frames.decode_frames(filtered_df, routes), "vehicle_id")
        == [(make.BODY_A,)] * 3
    )


def test_events_are_applied_in_arrival_order_regardless_of_timestamp(
    spark, routes, positions
):
    rows = [
        make_frame(1, ".body1", "-" * 30),
        make_frame(2, ".skid", 17, ts="2026-01-01T00:00:00+08:00"),
        make_frame(3, ".body1", BODY_VALUE, ts="2026-01-01T00:00:00.5Z"),
        make_frame(4, ".skid", "0", ts="2026-01-01T00:00:00.5Z"),
        make_frame(5, ".skid", 0),
    ]
    events_df = frames.decode_frames(table(spark, "tag_frames", rows), routes)
    payload_ts = datetime(2026, 1, 1, 0, 0, 0, 500_000, UTC)
    expected_times = [*map(received, (1, 2, 3)), payload_ts]
    assert collect_rows(events_df, "seq", "event_at") == list(
        enumerate(expected_times, start=1)
    )
    state_df = apply_events(positions, get_latest_events(events_df))
    assert collect_rows(
        state_df, "id", "carrier_id", "vehicle_updated_at", *VEHICLE_COLUMNS
    ) == [
        (
            1,
            "0",
            payload_ts,
            make.BODY_A,
            "BT001",
            "C001",
            "P01",
            "1",
            "0",
            "x",
            "y",
            BODY_VALUE,
        ),
        (2, "7", *[None] * 10),
    ]
    newer_state_df = apply_events(
        positions, get_latest_events(events_df.filter("seq > 2"))
    )
    assert_same_rows(
        apply_events(newer_state_df, get_latest_events(events_df.filter("seq <= 3"))),
        state_df,
    )


def test_extract_raw_events_preserves_original_values(spark):
    rows = [
        make_frame(1, "P1.x", {"b": 1.0, "a": None}, ts="2026-03-08T02:30:00.5-08:00"),
        make_frame(2, "x", 0, ts="2026-03-08 02:30:00"),
        make_frame(3, "x", False, ts="2026-03-08 02:30:00+08:00"),
        make_frame(4, "x", "null", ts="2026-03-08T24:00:00"),
        raw_frame(5, '{"type":"dataChange","tag":"x"}'),
        make_frame(6, "x", None),
    ]
    assert collect_rows(
        frames.extract_raw_events(table(spark, "tag_frames", rows))
    ) == [
        (1, "P1.x", '{"b":1.0,"a":null}', datetime(2026, 3, 8, 2, 30, 0, 500_000)),
        (2, "x", "0", datetime(2026, 3, 8, 2, 30)),
        (3, "x", "false", datetime(2026, 5, 10, 8, 0, 3)),
        (4, "x", "null", datetime(2026, 5, 10, 8, 0, 4)),
        (5, "x", "", datetime(2026, 5, 10, 8, 0, 5)),
    ]


def test_plant_time_round_trips_across_session_time_zone_dst_transitions(spark):
    local_times = [
        datetime(2026, 3, 8, 2, 30),
        *(datetime(2026, 11, 1, h, 30, 0, 1) for h in (13, 14)),
    ]
    df = make.make_df(spark, "wall timestamp_ntz", [(ts,) for ts in local_times])
    df = df.withColumn("moment", to_instant("wall")).withColumn(
        "back", to_wall_clock("moment")
    )
    plant_tz = make.NOW.tzinfo
    assert collect_rows(df) == [
        (ts, ts.replace(tzinfo=plant_tz), ts) for ts in local_times
    ]


def test_instant_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        instant_literal(datetime(2026, 1, 1))


def test_extract_raw_events_preserves_number_literals_and_duplicate_keys(spark):
    values = [
        "0.1234567890123456789012",
        "1e2",
        "1" * 50,
        '{"a":1,"a":2}',
        '[{"a":1,"a":1.0}]',
    ]
    payloads = [
        f'{{"type": "dataChange", "tag": "t", "value": {value} }}' for value in values
    ]
    raw_events_df = frames.extract_raw_events(
        table(spark, "tag_frames", map(raw_frame, range(9), payloads))
    )
    assert collect_rows(raw_events_df, "seq", "value_text") == list(enumerate(values))
