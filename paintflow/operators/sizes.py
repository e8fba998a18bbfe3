"""Input size heuristics based on query plan statistics, without executing the query."""

from pyspark.sql import DataFrame

# Spark's default minimum split size for a scan task, regardless of downstream processing cost.
_BYTES_PER_SCAN_TASK = 4 * 2**20
_BYTES_PER_PARSE_TASK = 128 * 2**10
_UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the estimated total size of the inputs of ``df`` in bytes, or None if unknown."""
    if df.isStreaming:
        return None
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def is_small(df: DataFrame) -> bool:
    """Whether all that ``df`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = estimate_input_bytes(df)
    return size is not None and size <= threshold


def repartition_for_parsing(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition ``df`` to increase parallelism if its scan would leave most cores idle.

    Parsing JSON is far more expensive than scanning it. Large and streaming inputs are returned
    unchanged.
    """
    size = estimate_input_bytes(df)
    if size is None:
        return df
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _BYTES_PER_PARSE_TASK
    )
    return (
        df.repartition(num_partitions, id_column)
        if num_partitions >= 2 * (size // _BYTES_PER_SCAN_TASK + 1)
        else df
    )
