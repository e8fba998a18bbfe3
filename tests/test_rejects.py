"""Test which records the audits quarantine. The invalid frames and rows are synthetic."""

import json

from paintflow.jobs import tables
from paintflow.jobs.rejects import audit_frames, audit_sources
from tests import builders as make
from tests.builders import BODY_A, make_pass, make_position, make_order, collect_rows


def test_rejected_frames_are_stored_with_raw_message_and_reason(spark, store):
    frames = [
        make.make_frame(1, ".a", make.make_body_value()),
        make.make_frame(2, ".a", "short"),
    ]
    frames_df = make.table(spark, "tag_frames", [*frames, make.raw_frame(3, None)])
    routes_schema = "route string, is_carrier boolean, position_id bigint"
    counts_df = audit_frames(
        store, frames_df, make.make_df(spark, routes_schema, [(".a", False, 1)])
    )
    assert collect_rows(counts_df, "first_seq", "frame_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert collect_rows(
        store.read(tables.REJECTED_FRAMES), "seq", "outcome", "message"
    ) == [
        (2, "bad_body_value", frames[1]["message"]),
        (3, "not_json_object", None),
    ]


def test_each_row_violating_a_constraint_is_stored_once(spark, store):
    source = make.make_source(
        spark,
        station_passes=[make_pass(n, BODY_A, 0) for n in (1, 1, None, 2)]
        + [make_pass(3, "车" * 15, 0)],
        inspections=[
            make.make_inspection(1, model=None),
            make.make_inspection(2, "车" * 255),
        ],
        rb_positions=[
            make_position(1),
            make_position(1),
            make_position(2, tag=".body1"),
            make_position(3),
        ],
        project_orders=[
            make_order(*pair) for pair in zip("ABCDE", [BODY_A, BODY_A, "", "", None])
        ],
    )
    assert collect_rows(audit_sources(store, source)) == [
        ("inspection_key", 2, 1),
        ("inspection_length", 2, 0),
        ("order_key", 5, 0),
        ("order_pin", 5, 2),
        ("pass_key", 5, 3),
        ("pass_length", 5, 1),
        ("position_key", 4, 3),
        ("position_length", 4, 0),
    ]
    rejected_df = store.read(tables.REJECTED_ROWS).filter("rule_name = 'pass_length'")
    ((table_name, row_json),) = collect_rows(rejected_df, "table_name", "row_json")
    assert (table_name, json.loads(row_json)["id"]) == ("station_passes", 3)
