"""Key-based merges, written as pure functions from existing rows and changes to merged rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, returning each side's row as the structs ``old`` and ``new``.

    A struct is null if its side has no row for the key. Key comparison is null-safe.
    """
    left = old.select(F.struct(*old.columns).alias("old"))
    right = new.select(F.struct(*new.columns).alias("new"))
    join_condition = [
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
    ]
    merged_keys = [F.coalesce(f"old.{key}", f"new.{key}").alias(key) for key in keys]
    return left.join(right, join_condition, "full").select(*merged_keys, "old", "new")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Insert source rows with new keys and update matched rows. Source nulls overwrite too.

    Matched rows retain the target's values for the ``keep`` columns. Keys must be unique and
    non-null on both sides.
    """
    if not keep:
        unmatched = target.join(source.select(*keys), list(keys), "left_anti")
        return unmatched.select(*target.columns).unionByName(source)

    def merge_column(name: str):
        use_target = F.col("old").isNotNull() if name in keep else F.col("new").isNull()
        return (
            F.when(use_target, F.col(f"old.{name}"))
            .otherwise(F.col(f"new.{name}"))
            .alias(name)
        )

    return join_old_and_new(target, source, keys).select(
        *map(merge_column, target.columns)
    )


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join old and new rows and add ``change_kind``: insert, delete, update, or null if equal."""
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old") != F.col("new"), "update")
    )
    return join_old_and_new(old, new.select(*old.columns), keys).withColumn(
        "change_kind", change_kind
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def with_new_ids(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row a surrogate ``id`` above all existing ids. Ids are unique but may have gaps.

    Each partition is sorted by the unique ``keys`` before numbering, so the ids are deterministic
    across task retries.
    """
    max_id = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.withColumn("id", max_id + 1 + F.monotonically_increasing_id())


def flag_new_ids(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``is_new``, true for rows whose id ``with_new_ids`` assigned on top of ``existing``."""
    max_id = existing.agg(F.max("id")).scalar()
    return df.withColumn("is_new", F.coalesce(F.col("id") > max_id, F.lit(True)))
