"""Serialize a merged configuration to the lines of one JSON document, and parse it back.

Each line holds at most one device, so the document can be written and read in parallel::

    {"version":"2","config":{
      "P1": [
        {"tag":".a"},
        {"tag":".b"}
      ],
      "P2": []
    },"metadata":{"totalDevices":2,"deviceTypes":[
          "P1",
          "P2"
    ]}}

Indentation identifies each line's type, regardless of how the text is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.json_text import json_value, raw_member, with_members
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.operators.ordered import with_running_aggregates, with_row_numbers
from paintflow.sources.scratch import materialize

LINE_ORDER = ("section", "plc_no", "place")
_OPENING, _LISTS, _MIDDLE, _PLC_NAMES, _CLOSING = range(5)
_FRAME_INDENT = 0
_KEY_INDENT = 2
_DEVICE_INDENT = 4
_NAME_INDENT = 6


def number_config_keys(
    entries: DataFrame, key_order: DataFrame | None = None
) -> DataFrame:
    """Return each ``config_key`` with its ``devices`` count and its ``plc_no`` after merging.

    Keys are sorted by name, or by first occurrence in ``key_order`` (the unmerged entries) if given.
    """
    grouped = entries.dropna(subset="config_key").groupBy("config_key")
    keys = grouped.agg(F.count("device_no").alias("devices"))
    sort_col = "config_key"
    if key_order is not None:
        first_seen = F.min(F.struct("file_id", "plc_no")).alias("first_seen")
        keys = keys.join(key_order.groupBy("config_key").agg(first_seen), "config_key")
        sort_col = "first_seen"
    numbered = with_row_numbers(materialize(keys), [], [sort_col], "plc_no")
    return materialize(numbered.select("config_key", "devices", "plc_no"))


def render_document_lines(
    entries: DataFrame, keys: DataFrame, header: DataFrame
) -> tuple[DataFrame, int]:
    """Return the document's lines with their ``LINE_ORDER`` columns, and the total device count.

    All ``header`` members are preserved, except the device total and PLC list in its metadata.
    """
    key_count, total_devices = keys.agg(
        F.count("*"), F.coalesce(F.sum("devices"), F.lit(0))
    ).first()
    key_json = json_value(F.col("config_key"))
    device_count = F.col("devices")
    key_separator = _comma_if(F.col("plc_no") < key_count)
    list_start = F.when(device_count > 0, "[").otherwise(
        F.concat(F.lit("[]"), key_separator)
    )
    key_lines = F.array(
        _line_struct(_LISTS, F.lit(0), _KEY_INDENT, key_json, F.lit(": "), list_start),
        F.when(
            device_count > 0,
            _line_struct(
                _LISTS, device_count + 1, _KEY_INDENT, F.lit("]"), key_separator
            ),
        ),
        _line_struct(_PLC_NAMES, F.lit(0), _NAME_INDENT, key_json, key_separator),
    )

    devices = entries.select("config_key", "device_no", "device_json").dropna()
    device_fragments = F.col("device_json"), _comma_if(
        F.col("device_no") < device_count
    )
    device_lines = F.array(
        _line_struct(_LISTS, F.col("device_no"), _DEVICE_INDENT, *device_fragments)
    )

    old_metadata = F.when(
        F.col("metadata").startswith("{"), F.col("metadata")
    ).otherwise("{}")
    metadata = with_members(
        old_metadata, totalDevices=F.lit(str(total_devices)), deviceTypes=F.lit("[]")
    )
    opening = with_members(
        F.col("header"), metadata=F.lit(None).cast("string"), config=F.lit("{}")
    )
    frame_lines = F.array(
        _line_struct(
            _OPENING, F.lit(0), _FRAME_INDENT, _strip_closing_brackets(opening)
        ),
        _line_struct(
            _MIDDLE,
            F.lit(0),
            _FRAME_INDENT,
            F.lit('},"metadata":'),
            _strip_closing_brackets(metadata),
        ),
        _line_struct(_CLOSING, F.lit(0), _FRAME_INDENT, F.lit("]}}")),
    )
    raw_metadata = raw_member(F.col("header"), "metadata")
    header_row = header.withColumns({"metadata": raw_metadata, "plc_no": F.lit(0)})
    line_dfs = (
        header_row.select(F.inline(frame_lines)),
        keys.select(F.inline(F.array_compact(key_lines))),
        lookup_join(devices, keys, "config_key", "device_no", "inner").select(
            F.inline(device_lines)
        ),
    )
    return union_all(line_dfs), total_devices


def lines_to_chunks(
    lines: DataFrame, kind: str = "active", file_id: int = 1
) -> DataFrame:
    """Convert numbered lines to chunks of one file, which device jobs read like regular files."""
    line = F.col("line")
    is_key = (_indent_width() == _KEY_INDENT) & F.ltrim("line").startswith('"')
    config_lines = lines.filter(
        is_key | (_indent_width() == _DEVICE_INDENT)
    ).withColumns(
        {
            "plc_no": is_key.cast("bigint"),
            "key": F.when(is_key, F.struct("line_no", "line")),
        }
    )
    keyed_lines = with_running_aggregates(
        config_lines, [], ["line_no"], {"plc_no": F.sum, "key": F.max}
    )
    list_start = F.regexp_replace("key.line", r"\],?$", "")
    device_json = F.when(~is_key, _trim_line(line))
    device_offset = F.greatest(F.col("line_no") - F.col("key.line_no") - 1, F.lit(0))
    chunks = keyed_lines.filter(~line.endswith("[")).select(
        (F.col("plc_no") - 1).cast("int").alias("plc_offset"),
        device_offset.cast("int").alias("device_offset"),
        F.concat_ws(
            "", F.lit('{"config":{'), list_start, device_json, F.lit("]}}")
        ).alias("json_text"),
    )
    frame_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    header = lines.filter(_indent_width() == _FRAME_INDENT).agg(
        F.array_join(frame_lines, "").alias("json_text")
    )
    return union_all([header, chunks]).withColumns(
        {
            "file_id": F.lit(file_id).cast("bigint"),
            "kind": F.lit(kind),
            "file_name": F.lit("parts"),
        }
    )


def parse_plc_list(lines: DataFrame) -> DataFrame:
    """Parse the metadata's PLC list into ``config_key`` and ``plc_no`` rows."""
    name_lines = lines.filter(_indent_width() == _NAME_INDENT)
    config_key = F.from_json(
        F.concat(F.lit("["), _trim_line(F.col("line")), F.lit("]")), "array<string>"
    )[0]
    plc_no = F.col("line_no") - name_lines.agg(F.min("line_no")).scalar() + 1
    return name_lines.select(config_key.alias("config_key"), plc_no.alias("plc_no"))


def _line_struct(
    section: int, position: Column, indent: int, *fragments: Column
) -> Column:
    # Valid JSON strings cannot contain raw line breaks, so they are safe to remove.
    line = F.translate(F.concat(F.lit(" " * indent), *fragments), "\r\n", "").alias(
        "line"
    )
    sort_keys = zip((F.lit(section), F.col("plc_no"), position), LINE_ORDER)
    return F.struct(
        *(value.cast("bigint").alias(name) for value, name in sort_keys), line
    )


def _comma_if(condition: Column) -> Column:
    return F.when(condition, ",").otherwise("")


def _strip_closing_brackets(json_text: Column) -> Column:
    """Strip the last two brackets from a JSON object that ends in an empty array or object."""
    return F.regexp_replace(json_text, r"..\z", "")


def _indent_width() -> Column:
    return F.length("line") - F.length(F.ltrim("line"))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" ,"))
