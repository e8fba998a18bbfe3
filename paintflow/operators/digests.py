"""Change detection using order-independent digests instead of row-by-row comparison."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.session import observe_metrics

# Observed metrics test every row against every range, which is only cheap for a few ranges.
MAX_OBSERVED_RANGES = 64


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns with null markers, since Spark's built-in hash functions skip nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}` IS NULL, `{name}`' for name in columns)})"
    )


def write_with_digests(
    df: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    range_no: Column,
    ranges: Collection[int],
) -> tuple[DataFrame, dict[int, str]]:
    """Write ``df`` with ``write_fn`` and return the written rows and each range's digest."""
    if len(ranges) > MAX_OBSERVED_RANGES:
        written = write_fn(df)
        return written, _aggregate_digests(written.select(*columns), range_no, ranges)
    observed, get_digests = _observe_digests(df, columns, range_no, ranges)
    return write_fn(observed), get_digests()


def compute_range_digests(
    df: DataFrame, range_no: Column, num_ranges: int
) -> dict[int, str]:
    """Compute the digest of each range in a single scan, without shuffling the input rows."""
    if num_ranges > MAX_OBSERVED_RANGES:
        return _aggregate_digests(df, range_no, range(num_ranges))
    observed, get_digests = _observe_digests(
        df, df.columns, range_no, range(num_ranges)
    )
    observed.write.format("noop").mode("append").save()
    return get_digests()


def find_changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` of added, removed or changed rows. Only keys and hashes are shuffled."""
    signed_hashes = (
        df.select(
            *keys, row_hash(new.columns).alias("_hash"), F.lit(sign).alias("_sign")
        )
        for df, sign in ((old, -1), (new, 1))
    )
    net_counts = (
        next(signed_hashes)
        .union(next(signed_hashes))
        .groupBy(*keys, "_hash")
        .agg(F.sum("_sign").alias("_n"))
    )
    return net_counts.filter(F.col("_n") != 0).select(*keys)


def _observe_digests(
    df: DataFrame, columns: Sequence[str], range_no: Column, ranges: Collection[int]
) -> tuple[DataFrame, Callable[[], dict[int, str]]]:
    """Return ``df`` with digests as observed metrics, and a callable to get them after the write."""
    metrics = {
        f"range_{n}": _digest_agg(f"if(_range = {n}, _hash, NULL)") for n in ranges
    }
    hashed = df.select("*", row_hash(columns).alias("_hash"), range_no.alias("_range"))
    observed, get_metrics = observe_metrics(hashed, **metrics)
    return observed.drop("_hash", "_range"), lambda: {
        n: get_metrics()[f"range_{n}"] for n in ranges
    }


def _aggregate_digests(
    df: DataFrame, range_no: Column, ranges: Collection[int]
) -> dict[int, str]:
    """Compute the digests with a grouped aggregation. Each task shuffles two numbers per range."""
    hashed = df.select(row_hash(df.columns).alias("_hash"), range_no.alias("_range"))
    digests = dict(hashed.groupBy("_range").agg(_digest_agg("_hash")).collect())
    return {n: digests.get(n, "") for n in ranges}


def _digest_agg(hash_expr: str) -> Column:
    """Combine the hashes' XOR with a sum of their high bits, so duplicates do not cancel out."""
    return F.expr(
        f"concat_ws('/', string(bit_xor({hash_expr})), string(sum(({hash_expr} >>> 40) + 1)))"
    )
