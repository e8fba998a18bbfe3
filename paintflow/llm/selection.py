"""Document selection by a materialized key table, avoiding a shuffle of the text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a materialized table of at most ``max_rows`` fixed-width keys.

    Spark's auto-broadcast threshold considers only the size of the keys, even though the
    alternative shuffles every text. Because the keys are fixed-width, the row count bounds the
    size. Larger tables fall back to a shuffle join with the same result.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys
