"""Range operations on a unique, monotonically increasing id, used by all incremental reads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import wall_clock_literal
from paintflow.operators.ordered import with_running_aggregates

_BLOCK_BITS = 16


def id_range(
    df: DataFrame, column: str, after: int | None = None, up_to: int | None = None
) -> DataFrame:
    """Filter to ``after < id <= up_to``; None means unbounded. Both bounds are pushed down."""
    if after is not None:
        df = df.filter(F.col(column) > after)
    if up_to is not None:
        df = df.filter(F.col(column) <= up_to)
    return df


def split_by_arrival(
    df: DataFrame, column: str, wall_time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows visible to a run at ``cutoff`` and the rows that arrived later.

    That run sees every id up to the highest one whose ``wall_time_column`` is before the cutoff.
    """
    (max_id,) = (
        df.filter(F.col(wall_time_column) < wall_clock_literal(cutoff))
        .agg(F.max(column))
        .first()
    )
    if max_id is None:
        return df.limit(0), df
    return id_range(df, column, up_to=max_id), id_range(df, column, after=max_id)


def find_nth_id(
    df: DataFrame, column: str, n: int, descending: bool = False
) -> int | None:
    """Return the ``n``-th lowest (or highest) id, or None if there are fewer than ``n`` rows.

    Ids are counted in blocks of 65,536 values, and only the block containing the result is sorted.
    """
    sort_key = F.bitwise_not(column) if descending else F.col(column)
    ids = df.select(
        column,
        sort_key.alias("rank"),
        F.shiftright(sort_key, _BLOCK_BITS).alias("block"),
    )
    blocks = ids.groupBy("block").agg(
        F.count("*").alias("size"), F.count("*").alias("through")
    )
    blocks = with_running_aggregates(blocks, [], ["block"], {"through": F.sum})
    offset = n - (F.col("through") - F.col("size"))
    target_block = (
        blocks.filter(offset.between(1, F.col("size"))).select("block", offset).first()
    )
    if target_block is None:
        return None
    block_id, offset_in_block = target_block
    top_ids = (
        ids.filter(F.col("block") == block_id).orderBy("rank").limit(offset_in_block)
    )
    return top_ids.agg(F.max_by(column, "rank")).first()[0]
