"""Register stored tables and their comments in the Spark catalog for SQL access."""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Without this, a Hive metastore would treat a glob as a literal directory name and create it.
_PATH_AS_PROPERTY = "OPTIONS (skipHiveMetadata 'true')"


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def build_location_glob(base_path: str, folders: Sequence[str]) -> str:
    """Return one path matching all ``folders`` under ``base_path``, as a glob if there are several."""
    by_parent = groupby(
        sorted(folder.rpartition("/") for folder in folders), lambda path: path[0]
    )
    patterns = [
        f"{parent}/{_glob_alternation([path[2] for path in paths])}"
        for parent, paths in by_parent
    ]
    return f"{base_path}/{_glob_alternation(patterns)}"


def _glob_alternation(names: list[str]) -> str:
    if len(names) == 1:
        return names[0]
    prefix = commonprefix(names)[:-1]
    return prefix + "{" + ",".join(name.removeprefix(prefix) for name in names) + "}"


def register_external_table(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    schema: StructType,
    comment: str,
    column_comments: Mapping[str, str],
) -> None:
    """Create or update the external Parquet table ``database.name`` at ``location``.

    An existing table is altered rather than dropped, so it stays available to readers and keeps
    its comments and grants. Missing columns are added first and read as null until the location
    is updated. This is a no-op if the table is already up to date.
    """
    table = _quote_identifier(database, name)
    fields = [
        StructField(
            f.name, f.dataType, metadata={"comment": column_comments.get(f.name, "")}
        )
        for f in schema
    ]
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({StructType(fields).toDDL()}) USING parquet "
            f"{_PATH_AS_PROPERTY} COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
        )
        return
    ((metadata_json,),) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {table} AS JSON"
    ).collect()
    table_metadata = json.loads(metadata_json)
    if table_metadata["type"] != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    existing_columns = [column["name"] for column in table_metadata["columns"]]
    if new_fields := [field for field in fields if field.name not in existing_columns]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    if unquote(table_metadata["location"]).replace(":///", ":/") != location:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")


def describe_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return a table's catalog metadata and row count, with one row per column."""
    table = _quote_identifier(database, name)
    return spark.sql(f"DESCRIBE TABLE {table}").select(
        F.lit(name).alias("table_name"),
        F.col("col_name").alias("column_name"),
        "data_type",
        spark.table(table).agg(F.count("*")).scalar().alias("row_count"),
        F.lit(spark.catalog.getTable(table).description)
        .cast("string")
        .alias("table_comment"),
        F.col("comment").alias("column_comment"),
    )
