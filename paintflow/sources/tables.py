"""Readers for source tables stored at ``<folder>/<name>.<format>``, as a file or a folder of files.

The default format is Parquet. ``json`` means JSON Lines, which suits feeds that a lightweight
bridge process lands incrementally.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paintflow.schemas import SOURCE_SCHEMAS

# Returns the current rows of a source table by name. Jobs call it lazily, so an unreachable
# source fails the step that reads it.
Source = Callable[[str], DataFrame]
# By default Spark skips files over a week older than the newest. This limit extends past the epoch.
_MAX_FILE_AGE = "365000d"


def folder_source(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Source:
    """Return a ``Source`` that reads tables from ``folder``."""
    return partial(read_table, spark, folder, file_format=file_format)


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.load(
        f"{folder}/{name}.{file_format}", file_format, SOURCE_SCHEMAS[name]
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str = "parquet",
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Read a source table's existing and newly arriving files as a stream.

    A backlog is processed in micro-batches of about ``max_batch_bytes``. There is no age limit on
    rows or files, so a restored or moved backlog is also read.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    # The streaming file source accepts a single file only if its path is a glob pattern.
    glob_pattern = f"{folder}/{{{name}.{file_format}}}"
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": _MAX_FILE_AGE}
    return reader.load(glob_pattern, file_format, **options)
