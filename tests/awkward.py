"""Generate a small synthetic plant dataset that covers edge cases.

The data is skewed: one hot body ID and one hot tag account for a third of their tables. Timestamps
include ties, fractional seconds and exact window boundaries. IDs start below zero, and optional
columns are often null, blank or padded.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from paintflow import rules
from tests import builders as make

HOT_BODY_ID = "78202600000000"
BODY_IDS = [f"782026{n:07d}{n % 10}" for n in range(1, 25)] + [
    "78202500000301",
    "55000000000402",
]
MALFORMED_IDS = [
    None,
    "",
    "  ",
    "-" * 14,
    f" {BODY_IDS[0]}",
    f"{BODY_IDS[1]} ",
    f"{BODY_IDS[2]}\t",
    "78",
    "车",
]
STATIONS = [
    "S1",
    "S2",
    "S3",
    "s1",
    "",
    None,
    rules.EXIT_STATION,
    *rules.CHECKPOINT_STATIONS[:2],
]
AREAS = ["Dip", "dip", "Oven", "", None]
FLAGS = ["1", "Y", "t", "0", "N", "-", None]
TIMESTAMP_STRINGS = [
    "2026-05-06T04:00:27.5Z",
    "2026-03-08T07:30:00.123456Z",
    "2026-05-06T04:00:27Z",
    "2026-02-30T04:00:27.5Z",
    "2026-03-08T02:30:00.25+08:00",
    "2026-05-06T12:00:27-08:00",
    "2026-05-06 12:00:27",
    "2026-05-06 12:00:27.5",
    "",
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return make.write_tables(
        folder,
        station_passes=_generate_passes(rng),
        tag_frames=_generate_frames(rng),
        inspections=_generate_inspections(rng),
        defect_details=_generate_details(rng),
        rb_positions=_generate_positions(rng),
        config_files=_generate_config_files(rng),
        project_orders=_generate_orders(rng, ["B", "a", "A", " ", "项目", "C", "D"]),
        landed_orders=_generate_orders(rng, ["B", "a", "gone", "A "]),
        refresh_log=_log(rng),
        model_map=[
            {"model": 1, "type_name": "One", "black_roof": None},
            {"model": 2, "type_name": "One", "black_roof": "黑顶"},
            {"model": 3, "type_name": "Three", "black_roof": ""},
        ],
        process_areas=[
            {
                "id": n,
                "area_name": name,
                "sort_order": sort_order,
                "description": f"area {n}",
            }
            for n, (name, sort_order) in enumerate(
                [("Dip", 2), ("Oven", None), ("", 2), ("Z", -1)]
            )
        ],
        code_dictionary=[
            {
                "id": 1,
                "kind": "body",
                "code": "BT001",
                "code_name": "Saloon",
                "is_defined": True,
            },
            {"id": 2, "kind": "color", "code": "C001", "code_name": None},
            {"id": 3, "kind": "color", "code": "", "code_name": "Unpainted"},
            {"id": 4, "kind": "platform", "code": "PF1", "code_name": "First"},
            {
                "id": 5,
                "kind": "carrier",
                "code": "Skid",
                "code_name": "滑橇",
                "sort_order": 1,
            },
            {
                "id": 6,
                "kind": "carrier",
                "code": "BT001",
                "code_name": "Not a body type",
            },
        ],
    )


def _random_body_id(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices([[HOT_BODY_ID], BODY_IDS, MALFORMED_IDS], [3, 5, 1])[0]
    )


def _random_local_time(rng: random.Random) -> datetime:
    """Pick a time near a month boundary, the retention cutoff, a non-local DST change or the data's end."""
    boundary_dates = [(5, 1), (5, 1), (5, 1), (2, 28), (3, 8), (5, 30)]
    base_time = datetime(2026, *rng.choice(boundary_dates)) + timedelta(
        hours=12 * rng.randint(-2, 2)
    )
    return base_time + timedelta(seconds=rng.choice([0, 0, 0, 0.000001, 0.25, 9000]))


def _random_utc_time(rng: random.Random) -> datetime:
    return (_random_local_time(rng) - timedelta(hours=8)).replace(tzinfo=UTC)


def _maybe_null(rng: random.Random, value: object) -> object:
    return value if rng.random() < 0.8 else None


def _generate_passes(rng: random.Random) -> list[dict]:
    telegrams = [
        make.make_telegram(),
        make.make_telegram("BT002", "C002", "Yx1z"),
        "车" * 44 + make.make_telegram("BT车03", "    ")[44:],
        make.make_telegram() + "x" * 600,
        "车" * 139,
        "",
    ]
    return [
        make.make_pass(
            3 * n - 30,
            _random_body_id(rng),
            0,
            rng.choice(STATIONS),
            date_evt=_random_local_time(rng),
            etl_modify_date=datetime(2026, 5, 1)
            + timedelta(hours=n - 340 + rng.randint(-9, 9)),
            mds_data=rng.choice(telegrams),
            body_type=rng.choice(["A", "B", None, "x" * 13]),
            rw_station_status=rng.choice([0, 0, 3, None]),
            skid_id=rng.choice(["1", "2", "0", None]),
            skid_is_empty=rng.choice([0, 1, None]),
        )
        for n in range(400)
    ]


def _generate_inspections(rng: random.Random) -> list[dict]:
    rows = [
        make.make_inspection(
            0,
            _random_body_id(rng),
            date_time=_random_local_time(rng),
            model=rng.randint(1, 4),
            color_code=rng.choice(["C001", "c001", "", None]),
            tunnel=rng.choice([1, 2, None]),
            cycle_no=rng.choice([1, 2, None]),
            repaired=rng.choice([True, False, None]),
        )
        for _ in range(110)
    ]
    rows.sort(key=lambda row: row["date_time"] + timedelta(hours=rng.randint(0, 20)))
    return [{**row, "history_id": 20 * n - 40} for n, row in enumerate(rows)]


def _generate_details(rng: random.Random) -> list[dict]:
    rows = [
        make.make_defect(
            rng.choice([200, 20 * rng.randint(-2, 115), 20 * rng.randint(-2, 115)]),
            rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 6]),
            5 * rng.randint(-30, 30),
            5 * rng.randint(-30, 30),
            diameter=rng.choice([0.5, 1.0, 2.0, 3.0, 0.0, -1.0, None, float("nan")]),
            size_px=rng.choice([10.0, 0.0, None]),
            subtype=rng.choice([1, 2, None]),
            subtype_manual=rng.choice([1, 3, None, None]),
            written_at=_maybe_null(rng, _random_local_time(rng)),
        )
        for _ in range(900)
    ]
    return rows + rows[:50]


def _generate_positions(rng: random.Random) -> list[dict]:
    return [
        make.make_position(
            n,
            _random_body_id(rng),
            plc=rng.choice(["P1", "p1", "Q000000"]),
            tag=f"body{n}" if n == 5 else f".body{n}",
            rb_index=rng.choice(["AP01", "AP02"]),
            process_area=rng.choice(AREAS),
            carrier_id=rng.choice(["7", "8", "9", "00", " 0 ", "0", "", None]),
            carrier_type=rng.choice(["Skid", "skid", None]),
            body_type=rng.choice(["BT001", "-----", None]),
            color_code=rng.choice(["C001", "", None]),
            platform_code=rng.choice(["PF1", None]),
            black_roof_flag=rng.choice(FLAGS),
            rework_flag=rng.choice(FLAGS),
            position_created_at=_maybe_null(rng, _random_utc_time(rng)),
            vehicle_updated_at=_maybe_null(rng, _random_utc_time(rng)),
        )
        for n in range(-3, 70)
    ]


def _generate_frames(rng: random.Random) -> list[dict]:
    malformed_payloads = [
        None,
        "",
        "null",
        "[1]",
        "{}",
        '{"type":"dataChange","tag":".body1"',
        '{"a":1} 2',
    ]
    malformed_payloads += [
        '{"type":"dataChange","tag":".body1"}',
        '{"type":"dataChange","tag":5,"value":1}',
    ]

    def generate_frame(seq: int) -> dict:
        tag_number = rng.choice([1, rng.randint(0, 12), rng.randint(0, 80)])
        random_value = rng.random()
        if random_value < 0.1:
            return make.raw_frame(seq, rng.choice(malformed_payloads))
        if random_value < 0.35:
            tag = f"P1.skid{tag_number}"
            value = rng.choice(["0", "17", "", 0, 17, -4, None, True])
        else:
            vehicle_id = rng.choice(
                [HOT_BODY_ID, HOT_BODY_ID, "-" * 14, " " * 14, *BODY_IDS[:4]]
            )
            body_value = make.make_body_value(
                vehicle_id, rng.choice(["BT001", "BT车09"])
            )
            tag = rng.choice(["P1.", ".", ""]) + f"body{tag_number}"
            value = rng.choice([body_value] * 8 + [body_value[1:], f"{body_value} ", 7])
        return make.make_frame(seq, tag, value, ts=rng.choice(TIMESTAMP_STRINGS))

    return [
        {**generate_frame(2 * n - 9), "received_at": _random_utc_time(rng)}
        for n in range(600)
    ]


def _generate_config_files(rng: random.Random) -> list[dict]:
    def generate_device() -> dict:
        tag_number = rng.choice([rng.randint(0, 12), rng.randint(60, 80)])
        fields = {
            "id": "",
            "type": rng.choice(["advise", "poll"]),
            "plc": rng.choice(["P1", "", "控制"]),
            "tag": rng.choice(
                [f".body{tag_number}", f".body{tag_number}", f"body{tag_number}", ""]
            ),
            "RBindex": f"R{tag_number}",
            "remark": 'a "quoted" \\ note',
            "tag_carrier_id": rng.choice([f".skid{tag_number}", "P9.skid1", ""]),
            "DataSkidNo": rng.choice([f".old{tag_number}", "", None]),
            "tagSkidNo": ".older",
            "Tag": ".wrong case",
            "gain": 1.5,
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def generate_document() -> dict:
        keys = rng.sample(["P2", "P1", "p1", "控制", *(f"K{n}" for n in range(12))], 3)
        config = {
            key: [generate_device() for _ in range(rng.choice([0, 2, 5]))]
            for key in keys
        }
        return {"config": config, "metadata": rng.choice([{"totalDevices": 7}, {}])}

    contents = [
        (rng.choice(["active", "draft"]), generate_document()) for _ in range(16)
    ]
    contents += [
        ("draft", text) for text in ("", '{"config": {"P1": [{"tag": ".cut"}', "[]")
    ]
    contents += [
        ("active", {"config": {}}),
        ("active", {"metadata": {"totalDevices": 3}}),
    ]
    areas = [
        {"area_name": "Dip"},
        {"area_name": "New", "sort_order": 1},
        {"description": "x"},
    ]
    contents += [
        (
            "dictionary",
            {"process_areas": areas, "carrier_types": [{"type_code": "Skid"}]},
        ),
        (
            "dictionary",
            {"process_areas": [{"area_name": "New", "description": "later"}]},
        ),
        (
            "dictionary",
            {"carrier_types": [{"type_code": "C001", "type_name_cn": "吊具"}]},
        ),
        ("dictionary", '{"process_areas": [{"area_name": "Cut"}'),
        (
            "models",
            [{"model": 2, "type_name": "Two"}, {"model": 9, "type_name": "Old"}],
        ),
        (
            "models",
            [{"model": 9, "type_name": "Nine"}, {"model": 1}, {"type_name": "None"}],
        ),
        ("models", '[{"model": 3, "type_name": "Cut"}'),
    ]
    return [make.a_file(n, kind, content) for n, (kind, content) in enumerate(contents)]


def _generate_orders(rng: random.Random, order_numbers: list[str]) -> list[dict]:
    body_ids = [HOT_BODY_ID, BODY_IDS[-1], BODY_IDS[-1], BODY_IDS[3], "78", "", None]
    return [
        make.make_order(
            order_number,
            body_id,
            created_at=_maybe_null(rng, _random_utc_time(rng)) if n else None,
        )
        for n, (order_number, body_id) in enumerate(zip(order_numbers, body_ids))
    ]


def _log(rng: random.Random) -> list[dict]:
    statuses = [
        "success",
        "failed",
        "failed",
        "failed",
        "skipped",
        "noop",
        "running",
        "Failed",
    ]
    return [
        {
            "id": n,
            "job_name": (
                "never_works"
                if n % 100 == 0
                else rng.choice(["defect_summary", "other"])
            ),
            "status": "failed" if n % 100 == 0 else rng.choice(statuses),
            "started_at": _random_utc_time(rng),
            "finished_at": _maybe_null(rng, _random_utc_time(rng)),
            "candidate_count": 0,
            "upserted_count": 0,
            "watermark_after": rng.choice([n, None]),
        }
        for n in range(400)
    ]
