"""Skew-aware joins between a table with unique keys and a table whose keys may be heavily skewed.

Adaptive query execution (AQE) cannot split a hot key when the other side ends in an aggregation,
or when the skewed side is the nullable side of an outer join. Both are common here, so hot keys
are salted.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.operators.sizes import is_small
from paintflow.session import get_setting, get_parallelism

_SPLITS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 50

Sampler = Callable[[float], DataFrame]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: Column | str | None,
    how: str = "left",
    sample: Sampler | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per ``key``.

    ``lookup`` is broadcast if it is known to be small. Otherwise hot keys are salted by ``row_id``,
    or by a generated row id if it is None. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``. If ``df`` is expensive to compute, pass ``sample``: a function that samples a
    given fraction of rows with the same key distribution as ``df``.
    """
    if is_small(lookup):
        return df.join(F.broadcast(lookup), key, how)
    salt_count = _estimate_salt_counts(df, key, sample)
    if salt_count is None:
        return df.join(lookup, key, how)
    if row_id is None:
        # Sort first so that the generated ids are deterministic across task retries.
        sorted_df = df.sortWithinPartitions(*df.columns)
        df = sorted_df.withColumn("_serial", F.monotonically_increasing_id())
        row_id = "_serial"
    df, lookup = _salt_join_inputs(df, lookup, salt_count, row_id)
    return df.join(lookup, [key, "_salt"], how).drop("_salt", "_serial")


def fan_out(
    parents: DataFrame, children: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join ``parents`` one-to-many to ``children`` on ``key``. ``row_id`` must be non-null."""
    salt_count = _estimate_salt_counts(children.dropna(subset=key), key)
    if salt_count is None:
        return parents.join(children, key, "left")
    children, parents = _salt_join_inputs(children, parents, salt_count, row_id)
    joined = parents.join(children, [key, "_salt"], "left")
    # A hot key is known to have matches, so its unmatched replicas are only a salting artifact.
    return joined.filter(F.col(row_id).isNotNull() | (salt_count == 1)).drop("_salt")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left``, which has one row per key, whose key is not in ``right``.

    Uses an outer join because Spark may push an anti join below the aggregation that produced
    ``left``, which shuffles a hot key's raw rows to a single task. Outer joins are not pushed down.
    """
    right_keys = right.select(key, F.lit(True).alias("_present")).distinct()
    return (
        left.join(right_keys, key, "left")
        .filter(F.col("_present").isNull())
        .drop("_present")
    )


def hot_keys(
    df: DataFrame, key: str, sample: Sampler | None = None
) -> dict[object, float]:
    """Detect hot keys by sampling, and return the estimated row count of each.

    Returns at most four keys per task, so any key cut off by that limit holds at most a quarter
    of a task's rows.
    """
    if is_small(df):
        return {}
    threshold = get_setting(df.sparkSession, "spark.paintflow.hotKeyRows")
    max_keys = _SPLITS_PER_TASK * get_parallelism(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (sample or df.select(key).sample)(fraction).groupBy(key).count()
    top_keys = (
        counts.filter(F.col("count") >= fraction * threshold)
        .orderBy(F.desc("count"))
        .take(max_keys)
    )
    return {value: count / fraction for value, count in top_keys}


def map_key_to_literal(
    key: str, mapping: Mapping[object, object], default: object
) -> Column:
    """Map each row's key to its literal in ``mapping``, or ``default``. Null keys are supported."""
    keys_by_literal = defaultdict(list)
    for value, literal in mapping.items():
        keys_by_literal[literal].append(value)

    def null_safe_isin(values: list) -> Column:
        is_match = F.col(key).isin([value for value in values if value is not None])
        return F.when(F.col(key).isNull(), None in values).otherwise(is_match)

    cases = (
        F.when(null_safe_isin(values), literal)
        for literal, values in keys_by_literal.items()
    )
    return F.coalesce(*cases, F.lit(default))


def _estimate_salt_counts(
    df: DataFrame, key: str, sample: Sampler | None = None
) -> Column | None:
    """Return each key's salt count, based on its share of the rows, or None if no key is hot."""
    if not (row_counts := hot_keys(df, key, sample)):
        return None
    split_size = sum(row_counts.values()) / (
        _SPLITS_PER_TASK * get_parallelism(df.sparkSession)
    )
    return map_key_to_literal(
        key,
        {k: 2 ** max(ceil(log2(n / split_size)), 1) for k, n in row_counts.items()},
        1,
    )


def _salt_join_inputs(
    skewed: DataFrame, lookup: DataFrame, salt_count: Column, row_id: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each ``skewed`` row, and replicate each ``lookup`` row once per salt."""
    salt = F.pmod(F.xxhash64(row_id), salt_count).cast("int")
    all_salts = F.sequence(F.lit(0), salt_count - 1)
    return skewed.withColumn("_salt", salt), lookup.withColumn(
        "_salt", F.explode(all_salts)
    )
