"""Features from a vehicle's passes in the 24 hours before each inspection, with its defect count.

Most vehicles have few inspections, so their passes are joined directly to those inspections.
For a skewed key, such as a calibration body that is inspected constantly, that join would be
quadratic. Its windows are computed from running totals instead, with the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow.analytics.flow import PASS_ORDER
from paintflow.functions.times import wall_clock_epoch, wall_seconds_between
from paintflow.operators.defects import filter_identified_inspections
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.operators.ordered import as_of_join, with_running_aggregates
from paintflow.sources.scratch import materialize

_COUNT_COLUMNS = ("pass_count", "station_count", "fault_count")


def last_day_features(
    inspections: DataFrame, passes: DataFrame, skew_threshold: int = 8
) -> DataFrame:
    """Count the vehicle's passes, stations and read faults in the 24 hours up to each inspection.

    ``inspections`` holds the source inspections with ``total_defect_count``. Running totals are
    used for vehicles with more than ``skew_threshold`` inspections on any one day.
    """
    identified = filter_identified_inspections(inspections)
    windows = identified.select("history_id", "vehicle_id", "date_time")
    is_fault = F.coalesce(F.col("rw_station_status") != 0, F.lit(False))
    vehicle_passes = passes.select(
        F.col("body_id").alias("vehicle_id"),
        *PASS_ORDER,
        "rw_station_id",
        is_fault.cast("bigint").alias("fault_count"),
    )
    daily_counts = windows.groupBy("vehicle_id", _to_day("date_time")).count()
    skewed_keys = materialize(
        daily_counts.filter(F.col("count") > skew_threshold)
        .select("vehicle_id")
        .distinct()
    )

    def filter_by_skew(how: str) -> tuple[DataFrame, DataFrame]:
        return (
            lookup_join(windows, skewed_keys, "vehicle_id", "history_id", how),
            lookup_join(vehicle_passes, skewed_keys, "vehicle_id", "id", how),
        )

    if skewed_keys.isEmpty():
        features = _aggregate_by_join(windows, vehicle_passes)
    else:
        skewed_features = _aggregate_by_running_totals(
            *map(materialize, filter_by_skew("left_semi"))
        )
        features = _aggregate_by_join(*filter_by_skew("left_anti")).unionByName(
            skewed_features
        )

    def seconds_since(time_col: str) -> Column:
        elapsed = wall_seconds_between(F.col(time_col), F.col("date_time")).cast(
            "double"
        )
        return F.when(F.col("pass_count") > 0, elapsed)

    return (
        identified.join(features, "history_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .select(
            "history_id",
            "vehicle_id",
            *_COUNT_COLUMNS,
            seconds_since("earliest").alias("seconds_since_first"),
            seconds_since("latest").alias("seconds_since_last"),
            "total_defect_count",
        )
    )


def _to_day(time_col: str) -> Column:
    return F.col(time_col).cast("date").alias("day")


def _one_day_interval() -> Column:
    return F.expr("INTERVAL '24' HOUR")


def _aggregate_by_join(windows: DataFrame, passes: DataFrame) -> DataFrame:
    """Aggregate passes by joining on vehicle and day; a window spans at most two calendar days."""
    days = F.explode(F.array(_to_day("date_time"), F.date_sub(_to_day("date_time"), 1)))
    pass_time = F.col("date_evt")
    window_end = F.col("date_time")
    join_key = F.concat(F.col("day").cast("string"), F.lit(" "), "vehicle_id").alias(
        "vehicle_day"
    )
    # These arrays stay small because skewed vehicles are handled with running totals instead.
    window_list = F.collect_list(F.struct("history_id", "date_time")).alias("windows")
    windows_by_day = windows.withColumn("day", days).groupBy(join_key).agg(window_list)
    keyed_passes = passes.select("*", _to_day("date_evt")).select("*", join_key)
    return (
        lookup_join(keyed_passes, windows_by_day, "vehicle_day", "id", "inner")
        .select("*", F.inline("windows"))
        .filter(
            (pass_time > window_end - _one_day_interval()) & (pass_time <= window_end)
        )
        .groupBy("history_id")
        .agg(
            F.count("*").alias("pass_count"),
            F.countDistinct("rw_station_id").alias("station_count"),
            F.sum("fault_count").alias("fault_count"),
            F.min(pass_time).alias("earliest"),
            F.max(pass_time).alias("latest"),
        )
    )


def _aggregate_by_running_totals(windows: DataFrame, passes: DataFrame) -> DataFrame:
    """Read running totals at both ends of each window, and take their difference."""
    bounds = F.posexplode(
        F.array(F.col("date_time") - _one_day_interval(), "date_time")
    )
    timeline = union_all(
        [
            passes.drop("rw_station_id").withColumns(
                {"pass_count": F.lit(1), "latest": F.col("date_evt")}
            ),
            _station_presence_deltas(passes),
            windows.select(
                "vehicle_id", "history_id", bounds.alias("is_end", "date_evt")
            ),
        ]
    )
    # Only window bounds have a history_id, so they sort after all other rows with the same time.
    order_by = ["date_evt", "history_id", "id", "rw_station_id", "sign"]
    aggregates = {**dict.fromkeys(_COUNT_COLUMNS, F.sum), "latest": F.max}
    boundary_totals = with_running_aggregates(
        timeline, ["vehicle_id"], order_by, aggregates
    ).dropna(subset="history_id")

    def value_at_end(name: str) -> Column:
        return F.when(F.col("is_end") == 1, F.col(name))

    counts = boundary_totals.groupBy("history_id").agg(
        F.sum(value_at_end("pass_count").otherwise(-F.col("pass_count"))).alias(
            "pass_count"
        ),
        F.max(value_at_end("station_count")).alias("station_count"),
        F.sum(value_at_end("fault_count").otherwise(-F.col("fault_count"))).alias(
            "fault_count"
        ),
        F.max(value_at_end("latest")).alias("latest"),
    )
    return counts.join(_first_pass_per_window(windows, passes), "history_id")


def _station_presence_deltas(passes: DataFrame) -> DataFrame:
    """Emit +1 when a station enters the vehicle's trailing 24-hour window and -1 when it leaves."""
    station_window = Window.partitionBy("vehicle_id", "rw_station_id").orderBy("day")
    expires_at = F.least(
        F.col("last_read") + _one_day_interval(),
        F.lead("first_read").over(station_window),
    )
    return (
        passes.filter(F.col("rw_station_id").isNotNull())
        .groupBy("vehicle_id", "rw_station_id", _to_day("date_evt"))
        .agg(
            F.min("date_evt").alias("first_read"), F.max("date_evt").alias("last_read")
        )
        .withColumn(
            "changes", F.create_map(F.lit(1), "first_read", F.lit(-1), expires_at)
        )
        .select(
            "vehicle_id",
            "rw_station_id",
            F.explode("changes").alias("sign", "date_evt"),
        )
        .withColumn("station_count", F.col("sign"))
    )


def _first_pass_per_window(windows: DataFrame, passes: DataFrame) -> DataFrame:
    """Find the first pass after each window's start, using an as-of join on negated time."""
    epoch = wall_clock_epoch()
    window_start = (
        F.col("date_time") - _one_day_interval() + F.expr("INTERVAL '0.000001' SECOND")
    )
    return as_of_join(
        windows.withColumn("countdown", epoch - window_start),
        passes.select(
            "vehicle_id", *PASS_ORDER, (epoch - F.col("date_evt")).alias("countdown")
        ),
        "vehicle_id",
        ("countdown", "history_id"),
        ("countdown", "id"),
    ).select("history_id", F.col("match.date_evt").alias("earliest"))
