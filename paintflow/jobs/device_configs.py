"""Jobs that maintain device configurations. Each writes its documents to a new folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.rejects import warn_about_rows
from paintflow.jobs.tables import DEVICE_FAULTS, FILE_VERDICTS
from paintflow.operators import config_lines, devices
from paintflow.operators.device_checks import (
    validate_devices,
    summarize_file_validation,
)
from paintflow.sources.documents import (
    read_text_parts,
    write_documents,
    write_text_parts,
)
from paintflow.sources.scratch import materialize
from paintflow.sources.store import Store


def load_entries(files: DataFrame) -> DataFrame:
    """Parse documents into materialised entries and log a warning for unreadable files."""
    entries = materialize(devices.read_entries(files))
    warn_about_rows(devices.find_unreadable_files(entries), "unreadable device files")
    return entries


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Return the files or entries of the given kinds."""
    return df.filter(F.col("kind").isin(*kinds))


def validate_files(store: Store, files: DataFrame) -> DataFrame:
    """Validate all devices, store the errors and a per-file summary, and return the errors."""
    with store.run("validate_devices") as run:
        errors = run.replace(DEVICE_FAULTS, validate_devices(load_entries(files)))
        file_results = run.replace(FILE_VERDICTS, summarize_file_validation(errors))
        incomplete_files = file_results.filter(F.col("carrier_tag_share") < 1)
        run.report(
            message=warn_about_rows(
                incomplete_files, "files in which devices lack a carrier tag"
            )
        )
    return errors


def write_configuration(
    entries: DataFrame,
    header: DataFrame,
    folder: str,
    key_order: DataFrame | None = None,
) -> int:
    """Write merged entries as one JSON document split into part files, and return the device count."""
    keys = config_lines.number_config_keys(entries, key_order)
    lines, device_count = config_lines.render_document_lines(entries, keys, header)
    write_text_parts(lines, config_lines.LINE_ORDER, folder)
    return device_count


def read_configuration(
    spark: SparkSession, folder: str, kind: str = "active", file_id: int = 1
) -> DataFrame:
    """Read the output of ``write_configuration`` as chunks, for a later merge or for tracking."""
    return config_lines.lines_to_chunks(read_text_parts(spark, folder), kind, file_id)


def convert_files(files: DataFrame, folder: str, **overrides: str) -> DataFrame:
    """Write each readable file in the standard layout and return the converted devices.

    Each device row includes its document's ``total_devices`` and ``plc_list``. ``overrides`` are
    passed to ``devices.convert_layout``.
    """
    converted = devices.convert_layout(
        load_entries(devices.require_unchunked_files(files)), **overrides
    )
    write_documents(
        devices.rebuild_documents(converted, files, new_metadata=True), folder
    )
    device_entries = devices.filter_device_entries(converted)
    plcs = F.sort_array(F.collect_set(F.nullif("plc", F.lit(""))))
    file_totals = device_entries.groupBy("file_id").agg(
        F.count("*").alias("total_devices"), F.array_join(plcs, ",").alias("plc_list")
    )
    return device_entries.join(file_totals, "file_id")


def merge_files(
    files: DataFrame,
    folder: str,
    merge: Callable[[DataFrame], DataFrame],
    base_kind: str | None = None,
) -> DataFrame:
    """Merge the files' entries with ``merge``, write the result as part files and return its devices.

    The header comes from the first readable file, restricted to ``base_kind`` if given. Each
    device row includes the merged ``total_devices``.
    """
    entries = load_entries(files)
    merged = materialize(merge(entries))
    header_inputs = (
        filter_by_kind(df, base_kind) if base_kind else df for df in (files, entries)
    )
    device_count = write_configuration(
        merged, devices.get_first_header(*header_inputs), folder
    )
    return devices.filter_device_entries(merged).withColumn(
        "total_devices", F.lit(device_count).cast("bigint")
    )


def extend_active(
    files: DataFrame, folder: str, append: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Append draft entries to the active configuration using ``merge_files``."""
    return merge_files(
        filter_by_kind(files, "active", "draft"),
        folder,
        lambda entries: append(
            filter_by_kind(entries, "active"), filter_by_kind(entries, "draft")
        ),
        base_kind="active",
    )


def backfill_active(files: DataFrame, folder: str) -> DataFrame:
    """Write the active files with carrier tags backfilled from drafts, and return their devices."""
    entries = load_entries(
        filter_by_kind(devices.require_unchunked_files(files), "active", "draft")
    )
    backfilled = devices.backfill_carrier_tags(
        filter_by_kind(entries, "active"), filter_by_kind(entries, "draft")
    )
    documents = devices.rebuild_documents(
        backfilled, filter_by_kind(files, "active"), new_metadata=False
    )
    write_documents(documents, folder)
    return devices.filter_device_entries(backfilled)
