"""Builders for small source tables used in tests. All ids, tags and messages are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paintflow.plans.plant import plant_time
from paintflow.schemas import SOURCE_SCHEMAS
from paintflow.sources.tables import Source
from tests.compare import sorted_rows

NOW = plant_time(2026, 5, 31, 12)
START = datetime(2026, 5, 1)
BODY_A = "78202600000011"
BODY_B = "78202600000022"
BODY_C = "78202612000033"

FORCE_SPLIT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.paintflow.minSliceRows": "3",
    "spark.paintflow.hotKeyRows": "3",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(names, r)) for r in rows]), schema
    )


def table(spark: SparkSession, name: str, rows: list[dict] = ()) -> DataFrame:
    """Create a DataFrame with the named source table's schema. Omitted columns are null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame(make_arrow_table(schema, list(rows)), schema)


def make_source(spark: SparkSession, **tables: list[dict]) -> Source:
    return lambda name: table(spark, name, tables.get(name, []))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def deliver(folder: Path, name: str, rows: list[dict], days_old: int = 0) -> None:
    """Append a Parquet file to a streaming source table."""
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    path = folder / f"{name}.parquet" / f".{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(SOURCE_SCHEMAS[name], rows), path)
    os.utime(path, (0, path.stat().st_mtime - timedelta(days=days_old).total_seconds()))
    path.rename(path.with_name(path.name[1:]))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls first. Timezone-aware timestamps are in UTC."""
    rows = sorted_rows(df.select(*columns or df.columns).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def collect_run_log(store, job: str, *columns: str) -> list[tuple]:
    log_df = store.log().filter(f"job_name = '{job}'")
    return [row[1:] for row in collect_rows(log_df, "id", *columns)]


def make_telegram(
    body_type: str = "BT001", color: str = "C001", flags: str = "0a0b"
) -> str:
    return f"{'.' * 44}{body_type}|PF1|000|{color}".ljust(136, ".") + flags


def make_pass(
    pass_id: int, body: str | None, hour: float, station: str | None = "S1", **overrides
) -> dict:
    event_time = START + timedelta(hours=hour)
    defaults = {
        "id": pass_id,
        "body_id": body,
        "rw_station_id": station,
        "mds_data": make_telegram(),
    }
    return {
        **defaults,
        "date_evt": event_time,
        "etl_modify_date": event_time,
        **overrides,
    }


def make_inspection(
    history_id: int, serial: str | None = BODY_A, hour: float = 0, **overrides
) -> dict:
    defaults = {"history_id": history_id, "serial_number": serial, "model": 1}
    return {**defaults, "date_time": START + timedelta(hours=hour), **overrides}


def make_defect(
    history_id: int, station: int = 1, x: int = 0, y: int = 0, **overrides
) -> dict:
    defaults = {
        "history_id": history_id,
        "station": station,
        "x_layout": x,
        "y_layout": y,
    }
    return {
        **defaults,
        "defect": 1,
        "panel": 1,
        "zone_no": 1,
        "hit_count": 1,
        "diameter": 1.0,
        **overrides,
    }


def make_position(position_id: int, vehicle: str | None = None, **overrides) -> dict:
    defaults = {
        "id": position_id,
        "plc": "P1",
        "tag": f".body{position_id}",
        "carrier_id": "7",
    }
    return {
        **defaults,
        "rb_index": f"R{position_id}",
        "vehicle_id": vehicle,
        **overrides,
    }


def make_order(number: str, body: str | None, **overrides) -> dict:
    pin = body and body[:13]
    return {
        "project_vehicle_no": number,
        "file_name": "orders",
        "composite_pin_no": pin,
        **overrides,
    }


def a_file(file_id: int, kind: str, content: object) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "file_id": file_id,
        "kind": kind,
        "file_name": f"{file_id}.json",
        "json_text": text,
    }


def received(seq: int) -> datetime:
    return datetime(2026, 5, 10, tzinfo=UTC) + timedelta(seconds=seq)


def make_frame(seq: int, tag: object, value: object, **overrides) -> dict:
    return raw_frame(
        seq, json.dumps({"type": "dataChange", "tag": tag, "value": value, **overrides})
    )


def raw_frame(seq: int, message: str | None) -> dict:
    return {"seq": seq, "received_at": received(seq), "message": message}


def make_body_value(vehicle: str = BODY_A, body_type: str = "BT001") -> str:
    return f"{vehicle}{body_type}C001P0110xy"
