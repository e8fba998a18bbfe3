"""Skew-tolerant window and ordering operators.

A plain window sorts all rows of a key in a single task. These operators use a bounded sample to
detect hot keys and range-partition each into slices of similar size, so that a window processes
one slice of one key. State is passed between adjacent slices through a table with at most two
rows per slice. The cut points only affect how the work is distributed; results are exact.

``order`` lists columns that sort ascending with nulls first and must be unique within a key.
The input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paintflow.operators.sizes import estimate_input_bytes
from paintflow.session import get_setting, get_parallelism

_MAX_SLICES = 2**14
_SLICES_PER_TASK = 8
# Deliberately high, so that a sample sized from the input bytes still has a row per cut point.
_BYTES_PER_ROW = 1_000

Aggregate = Callable[[str], Column]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in a leading ``rank_no`` column."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank_no"), "*")


def with_next_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row, or null on its last row."""
    next_in_slice = F.lead(F.struct(*columns)).over(_slice_window(keys, order))
    sliced = _assign_slices(df, keys, order, columns)
    return sliced.select(
        *df.columns, F.coalesce(next_in_slice, "_beyond").alias("next")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace columns with their running aggregate per key, up to and including the current row.

    Each aggregate must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    Each slice starts with a seed row that holds the aggregate of the preceding slices.
    """

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: aggregate(name).over(frame) for name, aggregate in aggregates.items()
        }

    sliced = _assign_slices(df, keys, order)
    seeds = (
        sliced.filter("_is_hot")
        .groupBy(*keys, "_slice")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(build_running_columns(Window.partitionBy(*keys).orderBy("_slice")))
        .withColumn("_slice", F.col("_slice") + 1)
    )
    return (
        sliced.withColumn("_is_row", F.lit(True))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(build_running_columns(_slice_window(keys, ["_is_row", *order])))
        .filter("_is_row")
        .select(*df.columns)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add a 1-based row number within each key, or across all rows if ``keys`` is empty."""
    return with_running_aggregates(
        df.withColumn(column, F.lit(1).cast("bigint")), keys, order, {column: F.sum}
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Collapse consecutive rows with the same ``value_column`` into one row. Nulls compare equal.

    Each run has the ``order`` and ``extra_columns`` values of its first row, its ``row_count``, and
    a ``next`` struct with those columns from the following run, or null for a key's last run.
    """
    start_columns = [*order, *extra_columns]
    # Partitioning by ``_is_hot`` lets Spark push down the boundary branch's filter, so that branch
    # reads only the rows of hot keys.
    window = _slice_window([*keys, "_is_hot"], order)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.col("_row") == 1
    run_end = F.coalesce(F.lead("_row").over(window), F.col("_rows") + 1)
    next_run = F.lead(F.struct(*start_columns)).over(window)
    runs = (
        _assign_slices(df.select(*keys, value_column, *start_columns), keys, order)
        .select(
            "*",
            F.row_number().over(window).alias("_row"),
            F.count("*").over(full_frame).alias("_rows"),
            F.lag(value_column).over(window).alias("_before"),
        )
        .filter(is_first | ~F.col(value_column).eqNullSafe(F.col("_before")))
        .withColumns({"row_count": run_end - F.col("_row"), "next": next_run})
    )
    is_boundary = F.col("_is_hot") & (is_first | F.col("next").isNull())
    merged = _merge_boundary_runs(
        runs.filter(is_boundary), keys, order, value_column, start_columns
    )
    return runs.filter(~is_boundary).select(*merged.columns).unionByName(merged)


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    probe_order: tuple[str, str],
    history_order: tuple[str, str],
) -> DataFrame:
    """Match each probe row to the latest history row with the same key at or before its time.

    Each order is (time column, unique id column). The result has the probe's id and a ``match``
    struct with the history row, or null. Both sides are unioned into one timeline and forward
    filled, which avoids a range join. Null keys never match.
    """

    def to_timeline(
        df: DataFrame, order: tuple[str, str], is_probe: bool, *extra_columns
    ) -> DataFrame:
        time, row_id = map(F.col, order)
        probe_flag = F.lit(is_probe).alias("_is_probe")
        return df.select(
            key, time.alias("_time"), probe_flag, row_id.alias("_id"), *extra_columns
        )

    payload = [name for name in history.columns if name not in (key, *history_order)]
    match = F.struct(*history_order, *payload).alias("match")
    timeline = to_timeline(
        history.dropna(subset=key), history_order, False, match
    ).unionByName(to_timeline(probes, probe_order, True), allowMissingColumns=True)
    filled = with_running_aggregates(
        timeline, [key], ["_time", "_is_probe", "_id"], {"match": F.max}
    )
    return filled.filter("_is_probe").select(
        F.col("_id").alias(probe_order[1]), "match"
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 0-based ``_slice`` index within its key, and an ``_is_hot`` flag for the key.

    Every slice after the first starts at a cut point. ``_beyond`` holds the ``lead_columns`` of
    the next cut point.
    """
    max_cuts = min(_MAX_SLICES, _SLICES_PER_TASK * get_parallelism(df.sparkSession)) - 1
    cuts = _cuts(df, keys, order, lead_columns or order, max_cuts)
    if keys:
        key_cuts = F.broadcast(
            cuts.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
        )
        sliced = df.join(
            key_cuts, [F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys], "left"
        )
    else:
        sliced = df.withColumn("_cuts", cuts.scalar())
    # Binary search over the key's cut points, unrolled so that it stays in whole-stage codegen.
    sliced = sliced.withColumns({"_place": F.struct(*order), "_slice": F.lit(0)})
    for step in (2**power for power in reversed(range(max_cuts.bit_length()))):
        reached_cut = f"get(_cuts, _slice + {step - 1}).place <= _place"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice + if({reached_cut}, {step}, 0)")
        )
    extra_exprs = (
        "_cuts IS NOT NULL AS _is_hot",
        "get(_cuts, _slice).carry AS _beyond",
    )
    return sliced.select(*df.columns, "_slice", *map(F.expr, extra_exprs))


def _cuts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lead_columns: Sequence[str],
    max_cuts: int,
) -> DataFrame:
    """Sample up to ``max_cuts`` rows and return sorted ``_cuts`` for keys sampled more than once.

    Sampling is hash-based, so the cut points are deterministic across evaluations and task retries.
    """
    rows_per_sample = max(
        get_setting(df.sparkSession, "spark.paintflow.minSliceRows"),
        (estimate_input_bytes(df) or 0) // (max_cuts * _BYTES_PER_ROW),
    )
    cut = F.struct(
        F.struct(*order).alias("place"), F.struct(*lead_columns).alias("carry")
    )
    return (
        df.select(*keys, cut.alias("_cut"), F.xxhash64(*keys, *order).alias("_draw"))
        .filter(F.col("_draw") <= -(2**63) + (2**64 - 1) // rows_per_sample)
        .orderBy("_draw", "_cut", *keys)
        .limit(max_cuts)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        .filter(F.size("_cuts") > 1)
    )


def _slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order)


def _merge_boundary_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    start_columns: Sequence[str],
) -> DataFrame:
    """Merge each slice's last run with the next slice's first run if their values are equal."""
    window = Window.partitionBy(*keys).orderBy(*order)
    continues_run = (F.col("_row") == 1) & F.col(value_column).eqNullSafe(
        F.lag(value_column).over(window)
    )
    next_run = F.coalesce("next", F.lead(F.struct(*start_columns)).over(window))
    return (
        runs.withColumns({"_opens": ~continues_run, "next": next_run})
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run", value_column)
        .agg(
            F.min(F.struct(*start_columns)).alias("_first"),
            F.sum("row_count").alias("row_count"),
            F.max_by("next", F.struct(*order)).alias("next"),
        )
        .select(*keys, value_column, "_first.*", "row_count", "next")
    )
