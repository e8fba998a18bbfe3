"""Release a new active device configuration from drafts in any layout."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.device_configs import (
    load_entries,
    filter_by_kind,
    write_configuration,
)
from paintflow.operators import devices
from paintflow.operators.config_lines import lines_to_chunks, parse_plc_list
from paintflow.operators.merge import union_all
from paintflow.session import map_concurrently
from paintflow.sources.documents import read_text_parts
from paintflow.sources.scratch import materialize

CONFIGURATIONS = ("merged", "main")
# Maps output column names to the header's string fields in the JSON document.
_HEADER_FIELDS = {
    "description": "description",
    "version": "version",
    "last_modified": "lastModified",
}
_HEADER_SCHEMA = """
    description string, version string, lastModified string,
    metadata struct<totalDevices: bigint>"""


def release_configuration(
    files: DataFrame, output_dir: str, header: Mapping[str, object]
) -> DataFrame:
    """Convert and merge the drafts, append their new PLCs to the active files, and validate both.

    Three subfolders are written to the new ``output_dir``. ``backup`` holds the unmodified active
    files as Parquet. ``merged`` holds the drafts under ``header``, with PLCs in order of first
    appearance. ``main`` is the new active configuration, with the header of the first readable
    active file. Unreadable files are reported and skipped. Returns the union of
    ``read_validated_configuration`` for ``merged`` and ``main``, labelled by ``config_name``.
    """
    spark = files.sparkSession
    active_files = filter_by_kind(files, "active")
    active_files.write.parquet(f"{output_dir}/backup")
    entries = load_entries(filter_by_kind(files, "active", "draft"))
    active = filter_by_kind(entries, "active")
    drafts = filter_by_kind(entries, "draft")
    merged = materialize(devices.merge_by_replacing(devices.convert_layout(drafts)))

    def write_and_validate(name: str) -> DataFrame:
        if name == "merged":
            header_json = F.lit(json.dumps(dict(header), ensure_ascii=False)).alias(
                "header"
            )
            content = merged
            header_df = spark.range(1).select(header_json)
            key_order = drafts
        else:
            content = materialize(devices.append_new_plcs(active, merged))
            header_df = devices.get_first_header(active_files, active)
            key_order = None
        path = f"{output_dir}/{name}"
        write_configuration(content, header_df, path, key_order)
        return read_validated_configuration(spark, path).select(
            F.lit(name).alias("config_name"), "*"
        )

    return union_all(map_concurrently(spark, write_and_validate, CONFIGURATIONS))


def read_validated_configuration(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged configuration, raising ValueError if its metadata and device lists disagree.

    Returns one row per device, with the header fields and total device count. An empty device
    list yields a row with ``device_no`` 0.
    """
    lines = read_text_parts(spark, path)
    chunks = materialize(lines_to_chunks(lines))
    is_header = F.col("plc_offset").isNull()
    header_df = chunks.filter(is_header).select(
        F.inline(F.array(F.from_json("json_text", _HEADER_SCHEMA)))
    )
    entries = materialize(devices.read_entries(chunks.filter(~is_header)))

    *header_values, declared_count = header_df.select(
        *_HEADER_FIELDS.values(), "metadata.totalDevices"
    ).first()
    if declared_count != (
        actual_count := devices.filter_device_entries(entries).count()
    ):
        raise ValueError(
            f"{path} declares {declared_count} devices but holds {actual_count}"
        )
    actual_plcs = entries.select("config_key", "plc_no").distinct()
    plc_counts = (
        parse_plc_list(lines).union(actual_plcs).groupBy(*actual_plcs.columns).count()
    )
    if mismatch := plc_counts.filter(F.col("count") != 2).first():
        raise ValueError(
            f"the list of PLCs in {path} is wrong about {mismatch.config_key!r}"
        )

    return entries.select(
        "config_key",
        F.coalesce("device_no", F.lit(0)).alias("device_no"),
        "plc_no",
        "tag",
        "tag_carrier_id",
        "process_area",
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in zip(_HEADER_FIELDS, header_values)
        ),
        F.lit(declared_count).cast("bigint").alias("total_devices"),
    )
