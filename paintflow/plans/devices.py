"""Plans for device configs: the active files used by tracking and the drafts to merge into them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs import device_configs
from paintflow.jobs.release import release_configuration
from paintflow.operators import devices
from paintflow.plans.plant import PlantTables
from paintflow.sources.scratch import scratch_folder

# Default header for merged drafts.
RELEASE_HEADER = {
    "description": "设备参数配置文件 - 分色线全区域合并版本 (L1/L2/L3分色线)",
    "version": "2.4.0",
    "lastModified": "2026年05月22日",
}
_MERGED_DEVICE_COLUMNS = ("config_key", "device_no", "file_id")


def read_device_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device in the active and draft files, with defaults for missing fields."""
    files = PlantTables(spark, data_dir).files("active", "draft")
    return devices.get_configured_devices(device_configs.load_entries(files))


def check_device_config_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's device count and PLC keys, checked against its declared total."""
    return devices.compute_document_totals(
        PlantTables(spark, data_dir).files("active", "draft")
    )


def validate_device_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and misplaced fields and duplicate tags for each device."""
    plant = PlantTables(spark, data_dir)
    return device_configs.validate_files(
        plant.trial_store(), plant.files("active", "draft")
    )


def convert_device_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the drafts to the standard layout and return their devices."""
    converted_df = device_configs.convert_files(
        PlantTables(spark, data_dir).files("draft"), _output_path(spark)
    )
    key_columns = ("file_id", "config_key", "plc_no", "device_no")
    return converted_df.select(
        *key_columns, *devices.STANDARD_FIELDS, "total_devices", "plc_list"
    )


def merge_device_configs_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the drafts, keeping the last file's device list for each PLC."""
    drafts = PlantTables(spark, data_dir).files("draft")
    merged_df = device_configs.merge_files(
        drafts, _output_path(spark), devices.merge_by_replacing
    )
    return merged_df.select(*_MERGED_DEVICE_COLUMNS, *devices.STANDARD_FIELDS)


def merge_device_configs_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the drafts by concatenating each PLC's device lists in file order."""
    drafts = PlantTables(spark, data_dir).files("draft")
    merged_df = device_configs.merge_files(
        drafts, _output_path(spark), devices.merge_by_concatenating
    )
    return merged_df.select(
        *_MERGED_DEVICE_COLUMNS, "tag", "rb_index", "tag_carrier_id", "total_devices"
    )


def append_new_plcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append draft PLCs that are not yet in the active config."""
    files = PlantTables(spark, data_dir).source("config_files")
    extended_df = device_configs.extend_active(
        files, _output_path(spark), devices.append_new_plcs
    )
    return extended_df.select(*_MERGED_DEVICE_COLUMNS, "tag", "rb_index", "is_added")


def append_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append draft devices whose tag is not yet in the active config."""
    files = PlantTables(spark, data_dir).source("config_files")
    extended_df = device_configs.extend_active(
        files, _output_path(spark), devices.append_new_devices
    )
    return extended_df.select(
        *_MERGED_DEVICE_COLUMNS, "tag", "rb_index", "is_added"
    ).fillna("")


def backfill_carrier_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill carrier tags on active devices from legacy-layout drafts, matching on body tag."""
    files = PlantTables(spark, data_dir).source("config_files")
    backfilled_df = device_configs.backfill_active(files, _output_path(spark)).fillna(
        "", "tag"
    )
    return backfilled_df.select(
        *devices.DEVICE_ORDER, "tag", "old_carrier_tag", "tag_carrier_id", "is_changed"
    )


def release_device_config(
    spark: SparkSession, data_dir: str, header: Mapping[str, object] = RELEASE_HEADER
) -> DataFrame:
    """Convert and merge the drafts, append them to the active files, and return both as written."""
    files = PlantTables(spark, data_dir).source("config_files")
    return release_configuration(files, _output_path(spark), header)


def _output_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark)}/documents"
