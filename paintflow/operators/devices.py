"""Parse, convert and merge device configurations, and serialize them back to JSON documents.

A document maps PLC keys to lists of devices. It is flattened to *entries*: one row per device,
with the device's raw field values and its full JSON text. To keep this lossless, an empty list
produces a row with a null ``device_no``, and an unreadable file or one with no keys produces a
row with a null ``config_key``.

A merged configuration can be far larger than any of its input files, so it is read in *chunks*:
rows that share a ``file_id``. One chunk holds the header. Each of the others is a document with
a slice of one key's list, positioned by its ``plc_offset`` and ``device_offset``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.json_text import (
    json_array,
    json_member,
    json_object,
    json_value,
    parse_json_strict,
    with_members,
    with_parsed_json,
)
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import first_per_key, with_running_aggregates
from paintflow.operators.sizes import repartition_for_parsing
from paintflow.schemas import CHUNK_OFFSET_COLUMNS

# Column name to JSON field name, for the nine standard fields.
STANDARD_FIELDS = {
    "device_id": "id",
    "device_type": "type",
    "plc": "plc",
    "tag": "tag",
    "rb_index": "RBindex",
    "remark": "remark",
    "process_area": "process_area",
    "carrier_type": "carrier_type",
    "tag_carrier_id": "tag_carrier_id",
}
# The preset carrier, and the two legacy names of the carrier tag.
_EXTRA_FIELDS = {
    "carrier_id": "carrier_id",
    "data_skid_no": "DataSkidNo",
    "tag_skid_no": "tagSkidNo",
}
# Document metadata fields: the device total and the list of PLCs.
_METADATA_FIELDS = ("totalDevices", "deviceTypes")

DEVICE_ORDER = ("file_id", "plc_no", "device_no")
_FILE_COLUMNS = ("file_id", "kind", "file_name")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each file's ``config`` (null if unreadable) and its declared device total."""
    schema = "struct<config: map<string, array<string>>, metadata: string>"
    parsed = with_parsed_json(
        repartition_for_parsing(files, "file_id"), "json_text", schema, "document"
    )

    def is_device_list(items: Column) -> Column:
        return F.forall(items, lambda item: item.startswith("{"))

    # Parsed as text, a string starting with a brace looks like an object. A struct schema rejects it.
    strictly_parsed = parse_json_strict(
        "json_text", "struct<config: map<string, array<struct<id: string>>>>"
    )
    config = F.col("document.config")
    is_readable = (
        F.forall(F.map_values(config), is_device_list) & strictly_parsed.isNotNull()
    )
    return parsed.select(
        *_FILE_COLUMNS,
        *map(partial(_column_or_default, files), CHUNK_OFFSET_COLUMNS),
        F.when(is_readable, config).alias("config"),
        _declared_total().alias("declared_total"),
    )


def declared_total(files: DataFrame) -> DataFrame:
    """Return one row with the sum of the device totals declared by valid JSON files."""
    parsed = with_parsed_json(
        files, "json_text", "struct<metadata: string>", "document"
    )
    return parsed.agg(F.sum(_declared_total()).alias("declared_total"))


def compute_document_totals(files: DataFrame) -> DataFrame:
    """Return each file's device count and PLC keys, and whether its declared total matches."""
    device_lists = F.map_values("config")
    parsed = parse_documents(require_unchunked_files(files))
    flagged = parsed.withColumn("readable", F.col("config").isNotNull())
    metrics = {
        "device_count": F.size(F.flatten(device_lists)).cast("bigint"),
        "plc_count": F.size(device_lists).cast("bigint"),
        "plc_list": F.array_join(F.sort_array(F.map_keys("config")), ","),
        "declared_total": F.col("declared_total"),
    }
    return flagged.select(
        "file_id",
        "kind",
        F.col("readable").alias("is_readable"),
        *(
            F.when(F.col("readable"), metric).alias(name)
            for name, metric in metrics.items()
        ),
    ).withColumn("totals_match", F.col("declared_total") == F.col("device_count"))


def read_entries(files: DataFrame) -> DataFrame:
    """Flatten documents to entries. ``plc_no`` and ``device_no`` are 1-based, in document order."""
    fields = STANDARD_FIELDS | _EXTRA_FIELDS
    schema = ", ".join(f"{name} string" for name in fields.values())
    device_lists = parse_documents(files).select(
        *_FILE_COLUMNS,
        *CHUNK_OFFSET_COLUMNS,
        F.col("config").isNotNull().alias("is_readable"),
        F.posexplode_outer("config").alias("plc_no", "config_key", "items"),
    )
    exploded = device_lists.select(
        "*", F.posexplode_outer("items").alias("device_no", "device_json")
    )
    return exploded.withColumn("device", F.from_json("device_json", schema)).select(
        *_FILE_COLUMNS,
        "is_readable",
        "config_key",
        (F.col("plc_offset") + F.col("plc_no") + 1).alias("plc_no"),
        (F.col("device_offset") + F.col("device_no") + 1).alias("device_no"),
        *(F.col("device")[name].alias(column) for column, name in fields.items()),
        "device_json",
    )


def find_unreadable_files(entries: DataFrame) -> DataFrame:
    """Return the files that are not a JSON object whose ``config`` maps keys to device lists."""
    return entries.filter(~F.col("is_readable")).select(*_FILE_COLUMNS)


def filter_device_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that represent a device, dropping placeholder rows."""
    return entries.filter(F.col("device_no").isNotNull())


def get_configured_devices(entries: DataFrame) -> DataFrame:
    """Return one row per device, with the tracking service's defaults for missing fields."""
    defaults = {
        "plc": F.col("config_key"),
        "device_type": F.lit(rules.DEFAULT_DEVICE_TYPE),
    }
    filled_cols = [
        F.coalesce(name, defaults.get(name, F.lit(""))).alias(name)
        for name in (*STANDARD_FIELDS, "carrier_id")
    ]
    return filter_device_entries(entries).select(
        "file_id", "kind", "config_key", "plc_no", "device_no", *filled_cols
    )


def convert_layout(
    entries: DataFrame,
    process_area: str = rules.UNASSIGNED_AREA,
    carrier_type: str = rules.DEFAULT_CARRIER_TYPE,
    remark: str = "",
) -> DataFrame:
    """Convert devices from any legacy schema to the standard fields.

    ``process_area``, ``carrier_type`` and ``remark`` overwrite existing values. The carrier tag is
    taken from the first of its aliases that is present, even if the value is empty.
    """
    overrides = {
        "device_type": F.coalesce("device_type", F.lit(rules.DEFAULT_DEVICE_TYPE)),
        "tag_carrier_id": F.coalesce("data_skid_no", "tag_skid_no", "tag_carrier_id"),
        "process_area": F.lit(process_area),
        "carrier_type": F.lit(carrier_type),
        "remark": F.lit(remark),
    }
    return _standardize(entries.withColumns(overrides))


def merge_by_replacing(entries: DataFrame) -> DataFrame:
    """Keep the last file's list for each PLC key, even if empty, with only the standard fields."""
    keyed_entries = _filter_keyed_entries(entries)
    source = F.struct("file_id", "plc_no")
    latest_sources = keyed_entries.groupBy("config_key").agg(
        F.max(source).alias("winner")
    )
    joined = lookup_join(
        keyed_entries, latest_sources, "config_key", F.struct(*DEVICE_ORDER), "inner"
    )
    return _standardize(joined.filter(source == F.col("winner")).drop("winner"))


def merge_by_concatenating(entries: DataFrame) -> DataFrame:
    """Concatenate each PLC key's lists in file order, without deduplicating devices."""
    return _renumber(_filter_keyed_entries(entries), DEVICE_ORDER)


def append_new_plcs(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Append the device lists from ``extra`` whose PLC keys are not in ``base``."""
    return _append_entries(
        base, _find_new_entries(_filter_keyed_entries(extra), base, "config_key")
    )


def append_new_devices(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Append the first device from ``extra`` for each tag that is not under any key in ``base``."""
    tagged = extra.filter(F.col("tag") != "")
    return _append_entries(
        base,
        _find_new_entries(first_per_key(tagged, ["tag"], DEVICE_ORDER), base, "tag"),
    )


def backfill_carrier_tags(target: DataFrame, source: DataFrame) -> DataFrame:
    """Copy carrier tags from legacy-schema devices to target devices with the same body tag.

    If several source devices match, the last is used. Adds ``old_carrier_tag`` and ``is_changed``.
    """
    carrier_tags = (
        source.filter((F.col("tag") != "") & (F.col("data_skid_no") != ""))
        .groupBy("tag")
        .agg(F.max_by("data_skid_no", F.struct(*DEVICE_ORDER)).alias("offered"))
    )
    updated_json = with_members(
        F.col("device_json"), tag_carrier_id=json_value(F.col("offered"))
    )
    device_json = F.when(F.col("is_changed"), updated_json).otherwise(
        F.col("device_json")
    )
    return (
        lookup_join(target, carrier_tags, "tag", F.struct(*DEVICE_ORDER))
        .withColumn("old_carrier_tag", F.coalesce("tag_carrier_id", F.lit("")))
        .withColumn("tag_carrier_id", F.coalesce("offered", "old_carrier_tag"))
        .withColumn("is_changed", F.col("tag_carrier_id") != F.col("old_carrier_tag"))
        .withColumn("device_json", device_json)
        .drop("offered")
    )


def rebuild_documents(
    entries: DataFrame, files: DataFrame, new_metadata: bool
) -> DataFrame:
    """Serialize each file's entries back into its document, preserving the other members.

    If ``new_metadata`` is set, the device total and the list of PLCs are recomputed. Each
    aggregation group is bounded by the size of its source document.
    """
    nested = _nest_entries(entries.filter("is_readable"))
    members = {"config": F.col("config_json")}
    if new_metadata:
        members["metadata"] = F.to_json(F.struct(*_METADATA_FIELDS))
    document = with_members(F.col("json_text"), **members).alias("json_text")
    return (
        repartition_for_parsing(files, "file_id")
        .join(nested, "file_id")
        .select(*_FILE_COLUMNS, document)
    )


def get_first_header(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row with the first readable file's ``header``: all members except ``config``."""
    first_file_id = entries.filter("is_readable").agg(F.min("file_id")).scalar()
    chunk_order = _column_or_default(files, "plc_offset", otherwise=-1)
    first_document = files.filter(F.col("file_id") == first_file_id).agg(
        F.min_by("json_text", chunk_order).alias("text")
    )
    header = with_members(
        F.coalesce("text", F.lit("{}")), config=F.lit(None).cast("string")
    )
    return first_document.select(header.alias("header"))


def require_unchunked_files(files: DataFrame) -> DataFrame:
    """Return ``files`` for per-file processing, raising ``ValueError`` if they are chunked."""
    if CHUNK_OFFSET_COLUMNS[0] in files.columns:
        raise ValueError(
            "a configuration in pieces can only be merged, extended or released"
        )
    return files


def _declared_total() -> Column:
    return F.get_json_object("document.metadata", "$.totalDevices").try_cast("bigint")


def _column_or_default(files: DataFrame, name: str, otherwise: int = 0) -> Column:
    existing_cols = [name] if name in files.columns else []
    return F.coalesce(*existing_cols, F.lit(otherwise)).alias(name)


def _collect_ordered(place: str, text: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(place, text.alias("text"))))["text"]


def _nest_entries(entries: DataFrame) -> DataFrame:
    device_lists = (
        entries.repartition("file_id")
        .groupBy("file_id", "plc_no", "config_key")
        .agg(
            json_array(_collect_ordered("device_no", F.col("device_json"))).alias(
                "list_json"
            ),
            F.count("device_no").alias("devices"),
            F.collect_set(F.nullif("plc", F.lit(""))).alias("plcs"),
        )
    )
    member = json_member(F.col("config_key"), F.col("list_json"))
    members = _collect_ordered(
        "plc_no", F.when(F.col("config_key").isNotNull(), member)
    )
    return device_lists.groupBy("file_id").agg(
        json_object(members).alias("config_json"),
        F.sum("devices").alias("totalDevices"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("plcs")))).alias(
            "deviceTypes"
        ),
    )


def _standardize(entries: DataFrame) -> DataFrame:
    filled = entries.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in STANDARD_FIELDS}
    )
    device = F.struct(
        *(F.col(column).alias(name) for column, name in STANDARD_FIELDS.items())
    )
    device_json = F.when(F.col("device_no").isNotNull(), F.to_json(device))
    null_extra_fields = {name: F.lit(None).cast("string") for name in _EXTRA_FIELDS}
    return filled.withColumns({"device_json": device_json, **null_extra_fields})


def _filter_keyed_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("config_key").isNotNull())


def _find_new_entries(candidates: DataFrame, base: DataFrame, key: str) -> DataFrame:
    existing_keys = base.select(key).distinct()
    return lookup_join(
        candidates, existing_keys, key, F.struct(*DEVICE_ORDER), "left_anti"
    )


def _append_entries(base: DataFrame, new_entries: DataFrame) -> DataFrame:
    combined = _filter_keyed_entries(base).withColumn("is_added", F.lit(False))
    combined = combined.unionByName(new_entries.withColumn("is_added", F.lit(True)))
    return _renumber(combined, ("is_added", *DEVICE_ORDER))


def _renumber(entries: DataFrame, order: tuple[str, ...]) -> DataFrame:
    is_device = F.col("device_no").isNotNull()
    numbered = entries.withColumn("place", is_device.cast("bigint"))
    numbered = with_running_aggregates(
        numbered, ["config_key"], order, {"place": F.sum}
    )
    device_no = F.when(is_device, F.col("place").cast("int"))
    return numbered.withColumn("device_no", device_no).drop("place")
