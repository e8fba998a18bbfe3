"""Table statistics collected on write: row, key and vehicle counts, defect totals and min/max.

A write already has to group rows by partition. This module also sorts them by vehicle and key, so
that window functions yield the partition's statistics on its last row. An ``Observation`` collects
them in the write stage, where a retried task is counted only once. Statistics are stored per
folder, so totals, key checks and freshness markers stay exact after any update without a scan.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from math import ceil, inf, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.jobs.tables import LANDED_POSITIONS, SUMMARY, WAREHOUSE_TABLES
from paintflow.operators.joins import hot_keys, map_key_to_literal
from paintflow.operators.sizes import is_small
from paintflow.session import observe_metrics, get_setting
from paintflow.sources.store import PARTITION_COLUMN, Run, Snapshot, Table, partition_of

TableStats = dict[str, int | None]

TABLES_WITH_STATS = (*WAREHOUSE_TABLES, LANDED_POSITIONS)
# A partition is split across tasks once it exceeds this multiple of the hot-key row threshold.
_HOT_KEYS_PER_BUCKET = 20
# Opening files dominates the cost of a small write to many partitions, so spread it over tasks.
_SMALL_INPUT_TASKS = 16
# Timestamps are stored as epoch microseconds.
_MIN_MAX_AGGREGATES = {
    SUMMARY.name: {
        "min_history_id": "min(history_id)",
        "max_history_id": "max(history_id)",
        "min_date_time": "min(unix_micros(date_time))",
        "max_date_time": "max(unix_micros(date_time))",
    },
    LANDED_POSITIONS.name: {
        "max_vehicle_updated_at": "max(unix_micros(vehicle_updated_at))"
    },
}


def write_with_stats(
    run: Run,
    table: Table,
    rows: DataFrame,
    partitions: Collection[int] | None = None,
    like: DataFrame | None = None,
    largest: float = inf,
) -> DataFrame:
    """Write ``rows`` with ``Run.replace`` and record their statistics.

    Skewed partitions and vehicles are detected by sampling and spread over several tasks. If
    ``rows`` is expensive to compute, pass a DataFrame with the same key skew as ``like`` to sample
    instead. ``largest`` is an upper bound on rows per partition; sampling is skipped if it rules
    out skew.
    """
    with counting(run, table, rows, partitions, like, largest) as prepared_df:
        return run.replace(table, prepared_df, partitions)


@contextmanager
def counting(
    run: Run,
    table: Table,
    rows: DataFrame,
    partitions: Collection[int] | None = None,
    like: DataFrame | None = None,
    largest: float = inf,
) -> Iterator[DataFrame]:
    """Yield the rows for the ``with`` block to write to the table, then record their statistics.

    For tables that do not track statistics, the rows are only grouped by partition.
    """
    if table not in TABLES_WITH_STATS:
        yield table.arranged(rows)
        return
    existing_folders = set(run.folders(table))
    bucketed_df = _assign_buckets(table, rows, rows if like is None else like, largest)
    stats_df, aggregates = _with_bucket_stats(
        table, _gathered(table, bucketed_df, partitions)
    )
    observed_df, get_metrics = observe_metrics(stats_df, **aggregates)
    yield observed_df.select(*rows.columns, PARTITION_COLUMN)
    _record_folder_stats(
        run, table, existing_folders, _merge_stats_by_partition(**get_metrics())
    )


def write_mart_with_fact_stats(
    run: Run,
    mart: Table,
    rows: DataFrame,
    fact: Table,
    partitions: Collection[int] | None = None,
) -> None:
    """Write a mart that only left-joins columns onto its fact table, reusing the fact's statistics.

    Left joins never drop rows, so if the row counts match, the mart has the same keys and
    statistics as the fact table. This avoids bucketing and sorting the mart to compute them.
    """
    existing_folders = set(run.folders(mart))
    rows, get_metrics = observe_metrics(mart.arranged(rows), row_count=F.count("*"))
    run.replace(mart, rows, partitions)
    fact_stats = _get_folder_stats(run, fact)
    inherited = {
        partition_of(folder): fact_stats[folder]
        for folder in run.folders(fact, partitions)
    }
    if get_metrics()["row_count"] == _merge_stats(inherited.values())["row_count"]:
        _record_folder_stats(run, mart, existing_folders, inherited)


def get_table_stats(state: Snapshot, table: Table) -> TableStats:
    """Return the table's statistics, scanning only folders that have none recorded.

    ``row_count`` and ``key_count`` are always present. ``vehicle_count``, ``defect_total`` and the
    min/max values are present if the table has the corresponding columns with non-null values.

    In tables with vehicles, distinct keys are counted per vehicle. This detects duplicates caused
    by join fan-out; duplicate keys in the source are detected in its landing table.
    """
    return _merge_stats(_get_folder_stats(state, table).values())


def recorded_row_counts(
    state: Snapshot, table: Table, partitions: Collection[int] | None = None
) -> Counter:
    """Return row counts per partition from metadata. A folder without statistics counts as inf."""
    folder_stats = state.marks.get(_stats_key(table), {})
    row_counts = Counter()
    for folder in state.folders(table, partitions):
        row_counts[partition_of(folder)] += folder_stats.get(folder, {}).get(
            "row_count", inf
        )
    return row_counts


def max_partition_rows(
    state: Snapshot, tables: Iterable[Table], partitions: Collection[int] | None
) -> float:
    """Return the largest per-partition sum of ``recorded_row_counts`` for co-partitioned tables."""
    totals = sum(
        (recorded_row_counts(state, table, partitions) for table in tables), Counter()
    )
    return max(totals.values(), default=0)


def get_summary_stats(state: Snapshot) -> DataFrame:
    """Return one row with the stored summary's row count and its min/max ids and timestamps."""
    stats = get_table_stats(state, SUMMARY)
    min_max_columns = (
        stat_literal(stats, name) for name in _MIN_MAX_AGGREGATES[SUMMARY.name]
    )
    return state.spark.sql("SELECT 1").select(
        stat_literal(stats, "row_count").alias("summary_rows"), *min_max_columns
    )


def stat_literal(stats: TableStats, name: str) -> Column:
    """Return the named statistic as a bigint or timestamp literal column."""
    value = F.lit(stats.get(name)).cast("bigint")
    return (
        F.timestamp_micros(value) if name.endswith(("_time", "_at")) else value
    ).alias(name)


def _get_folder_stats(state: Snapshot, table: Table) -> dict[str, TableStats]:
    recorded = state.marks.get(_stats_key(table), {})
    computed = {}
    if missing_folders := [
        folder for folder in state.folders(table) if folder not in recorded
    ]:
        rows = state.scan(state.schema(table), missing_folders)
        stats_df, aggregates = _with_bucket_stats(
            table, _assign_buckets(table, rows, rows)
        )
        computed = _merge_stats_by_partition(
            *stats_df.agg(*aggregates.values()).first()
        )
    return _record_folder_stats(state, table, recorded, computed)


def _record_folder_stats(
    state: Snapshot,
    table: Table,
    existing_folders: Collection[str],
    new_stats: dict[int, TableStats],
) -> dict[str, TableStats]:
    """Record its partition's statistics for each folder that is not in ``existing_folders``."""
    recorded = state.marks.get(_stats_key(table), {})
    state.marks[_stats_key(table)] = {
        folder: (
            recorded[folder]
            if folder in existing_folders
            else new_stats.get(partition_of(folder), {})
        )
        for folder in state.folders(table)
        if folder in recorded or folder not in existing_folders
    }
    return state.marks[_stats_key(table)]


def _with_bucket_stats(
    table: Table, rows: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Add stats (``_tally``) to each bucket's last row; also return aggregates to collect them."""
    vehicle_window = (
        f"PARTITION BY {PARTITION_COLUMN}, _lane ORDER BY _vehicle NULLS LAST"
    )
    key_window = ", ".join([vehicle_window, *table.key])
    agg_exprs = {"row_count": "count(*)", **_MIN_MAX_AGGREGATES.get(table.name, {})}
    if "total_defect_count" in rows.columns:
        agg_exprs["defect_total"] = "sum(total_defect_count)"
    running_window = f"{key_window} ROWS UNBOUNDED PRECEDING"
    fields = [
        f"{expr} OVER ({running_window}) {name}" for name, expr in agg_exprs.items()
    ]
    fields += [f"dense_rank() OVER ({key_window}) key_count", PARTITION_COLUMN]
    stats_expr = f"if(lead(_lane) OVER ({key_window}) IS NULL, struct({', '.join(fields)}), NULL) _tally"
    stats_df = rows.selectExpr("*", stats_expr)
    if not _tracks_vehicle_count(table, rows):
        return stats_df, {"lanes": F.collect_list("_tally")}

    is_keyed_by_vehicle = table.key == ("vehicle_id",)
    distinct_count = (
        "_tally.key_count"
        if is_keyed_by_vehicle
        else f"dense_rank() OVER ({vehicle_window})"
    )
    hot_vehicle_expr = (
        f"if(_vehicle <=> vehicle_id, NULL, struct({PARTITION_COLUMN}, vehicle_id))"
    )
    return stats_df.selectExpr(
        "*", f"{distinct_count} - int(_vehicle IS NULL) _vehicles"
    ), {
        "lanes": F.collect_list(
            F.col("_tally").withField("vehicle_count", F.col("_vehicles"))
        ),
        "spread_vehicles": F.expr(f"collect_set({hot_vehicle_expr})"),
    }


def _assign_buckets(
    table: Table, rows: DataFrame, like: DataFrame, largest: float = inf
) -> DataFrame:
    """Add each row's partition and its bucket (``_lane``) within it. Equal keys share a bucket.

    Rows are bucketed by vehicle (``_vehicle``), except for hot vehicles, whose rows are
    distributed by the table key.
    """
    bucket_size = _HOT_KEYS_PER_BUCKET * get_setting(
        rows.sparkSession, "spark.paintflow.hotKeyRows"
    )
    sizes = {}
    if largest > bucket_size:
        sizes = hot_keys(like, PARTITION_COLUMN, like.select(table.partition()).sample)
    bucket_counts = {
        n: 2 ** ceil(log2(size / bucket_size))
        for n, size in sizes.items()
        if size > bucket_size
    }
    has_vehicles = _tracks_vehicle_count(table, rows)
    vehicle = F.col("vehicle_id") if has_vehicles else F.lit(None).cast("string")
    if bucket_counts and has_vehicles and table.key != ("vehicle_id",):
        is_hot = map_key_to_literal(
            "vehicle_id", dict.fromkeys(hot_keys(like, "vehicle_id"), True), False
        )
        vehicle = F.when(~is_hot, vehicle)
    bucket_hash = F.when(vehicle.isNull(), F.xxhash64(F.lit(1), *table.key)).otherwise(
        F.hash(vehicle)
    )
    keyed_df = rows.select("*", table.partition(), vehicle.alias("_vehicle"))
    return keyed_df.withColumn(
        "_lane",
        F.pmod(bucket_hash, map_key_to_literal(PARTITION_COLUMN, bucket_counts, 1)),
    )


def _gathered(
    table: Table, rows: DataFrame, partitions: Collection[int] | None
) -> DataFrame:
    """Coalesce or repartition small inputs, which Spark would shuffle and write in one task."""
    if not is_small(rows):
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_cores, _SMALL_INPUT_TASKS if partitions is None else len(partitions)
    )
    is_single_file = table.cluster_by is None or num_tasks <= 1
    return (
        rows.coalesce(1)
        if is_single_file
        else rows.repartition(num_tasks, PARTITION_COLUMN)
    )


def _tracks_vehicle_count(table: Table, rows: DataFrame) -> bool:
    return table in WAREHOUSE_TABLES and "vehicle_id" in rows.columns


def _merge_stats_by_partition(
    lanes: list, spread_vehicles: list = ()
) -> dict[int, TableStats]:
    by_partition: dict[int, list[TableStats]] = {}
    for stats in (bucket.asDict() for bucket in lanes):
        by_partition.setdefault(stats.pop(PARTITION_COLUMN), []).append(stats)
    for partition, count in Counter(
        partition for partition, _ in spread_vehicles
    ).items():
        by_partition[partition].append({"vehicle_count": count})
    return {
        partition: _merge_stats(partials)
        for partition, partials in by_partition.items()
    }


def _merge_stats(partial_stats: Iterable[TableStats]) -> TableStats:
    merged = {"row_count": 0, "key_count": 0}
    for name, value in (item for stats in partial_stats for item in stats.items()):
        if value is not None:
            combine = {"min": min, "max": max}.get(name[:3], sum)
            merged[name] = combine([merged[name], value]) if name in merged else value
    return merged


def _stats_key(table: Table) -> str:
    return f"{table.name}.figures"
