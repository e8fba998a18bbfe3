"""Read and write JSON documents as DataFrames with the ``config_files`` schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.functions.json_text import (
    json_member,
    json_object,
    json_value,
    raw_member,
)
from paintflow.operators.ordered import with_row_numbers
from paintflow.sources.scratch import materialize


def read_json_files(spark: SparkSession, paths: Sequence[str], kind: str) -> DataFrame:
    """Read each file's full text into one row, assigning ``file_id`` in file name order."""
    files_df = spark.read.text(
        list(paths), wholetext=True, recursiveFileLookup=True
    ).select(
        F.lit(kind).alias("kind"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("json_text"),
    )
    return with_row_numbers(files_df, [], ["file_name"], "file_id").select(
        "file_id", *files_df.columns
    )


def write_json_files(files_df: DataFrame, folder: str) -> None:
    """Write each document to its own file, partitioned by file ID and source file name."""
    document_name = F.format_string(
        "%06d-%s", "file_id", F.substring_index("file_name", "/", -1)
    )
    files_df.select(document_name.alias("document"), "json_text").write.partitionBy(
        "document"
    ).text(folder)


def write_documents(files_df: DataFrame, folder: str) -> None:
    """Write documents to a new folder as JSON Lines, with file metadata and a ``document`` field.

    Each output file holds many documents, so a large export does not create millions of small files.
    """
    metadata_columns = ("file_id", "kind", "file_name")
    members = [
        json_member(F.lit(name), json_value(F.col(name))) for name in metadata_columns
    ]
    document = json_member(F.lit("document"), F.col("json_text"))
    files_df.select(json_object(*members, document)).write.text(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_documents``."""
    metadata = F.from_json("value", "file_id bigint, kind string, file_name string")
    document = raw_member(F.col("value"), "document").alias("json_text")
    return spark.read.text(folder).select(F.inline(F.array(metadata)), document)


def write_text_parts(lines_df: DataFrame, order_by: Sequence[str], folder: str) -> None:
    """Write sorted lines to a new folder as range-partitioned part files.

    Concatenate them with ``cat folder/part-*`` or ``hadoop fs -getmerge`` to get the full text.
    Small inputs produce a single part file.
    """
    lines_df.orderBy(*order_by).select("line").write.text(folder)


def read_text_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_text_parts`` as ``line_no`` and ``line`` columns."""
    sort_columns = {
        "part": F.regexp_extract("_metadata.file_name", r"\d+", 0).try_cast("bigint"),
        "file": F.col("_metadata.file_name"),
        "split": F.col("_metadata.file_block_start"),
        "serial": F.monotonically_increasing_id(),
    }
    lines_df = materialize(spark.read.text(folder).withColumns(sort_columns))
    numbered_df = with_row_numbers(lines_df, [], list(sort_columns), "line_no")
    return materialize(numbered_df.select("line_no", F.col("value").alias("line")))
