"""Daily production metrics: bodies started, finished and still in the shop, lead time and yield."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import wall_seconds_between
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.operators.ordered import with_running_aggregates
from paintflow.operators.registry import body_passes, has_telegram, sortable_pass_struct
from paintflow.sources.scratch import materialize

_DAILY_KEYS = ["body_type", "plant_day"]
_COUNT_COLUMNS = ("started_count", "finished_count", "judged_count", "first_pass_count")


def daily_production(passes: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per body type and day, from the type's first start to the last pass overall.

    A body starts at its first pass and finishes at its first exit station pass. Lead time and
    yield cover the bodies that finished that day. A body counts as judged if any inspection has a
    non-null ``repaired`` flag, and toward first-pass yield if none of those flags is true.
    """
    bodies = materialize(_summarize_bodies(passes, inspections))
    daily_starts = bodies.groupBy(
        "body_type", F.to_date("started_at").alias("plant_day")
    ).agg(F.count("*").alias("started_count"))
    finished_bodies = bodies.dropna(subset="finished_at").withColumn(
        "plant_day", F.to_date("finished_at")
    )
    daily_finishes = materialize(
        finished_bodies.groupBy(*_DAILY_KEYS).agg(
            F.count("*").alias("finished_count"),
            F.count("was_repaired").alias("judged_count"),
            F.count_if(~F.col("was_repaired")).alias("first_pass_count"),
        )
    )
    last_day = bodies.agg(F.to_date(F.max("last_seen_at"))).scalar()
    first_days = bodies.groupBy("body_type").agg(
        F.to_date(F.min("started_at")).alias("first_day")
    )
    day_range = F.explode(
        F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))
    ).alias("day")
    calendar = first_days.withColumn("last_day", last_day).select(
        "body_type", day_range
    )
    calendar = calendar.select(
        "body_type", F.date_from_unix_date("day").alias("plant_day")
    )

    by_day = union_all(
        [
            calendar,
            daily_starts,
            daily_finishes,
            _median_lead_time_rows(finished_bodies, daily_finishes),
        ]
    ).groupBy(*_DAILY_KEYS)
    counts = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    median = F.avg(F.col("lead").cast("double")).alias("median_lead_seconds")
    # Each window partition has one row per day, regardless of how many bodies the type has.
    running_window = Window.partitionBy("body_type").orderBy("plant_day")
    return by_day.agg(*counts, median).select(
        *_DAILY_KEYS,
        "started_count",
        "finished_count",
        F.sum(F.col("started_count") - F.col("finished_count"))
        .over(running_window)
        .alias("in_shop_count"),
        "median_lead_seconds",
        "judged_count",
        "first_pass_count",
        F.try_divide("first_pass_count", "judged_count").alias("first_pass_yield"),
    )


def _summarize_bodies(passes: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return each body's type (derived as in the registry), timestamps and ``was_repaired``."""
    reported_type = F.substring("mds_data", *rules.TELEGRAM_FIELDS["body_type"])
    exit_time = F.when(F.col("rw_station_id") == rules.EXIT_STATION, F.col("date_evt"))
    typed_passes = body_passes(passes).withColumn(
        "told_type", F.when(has_telegram(), reported_type)
    )
    telegram = F.when(F.col("told_type").isNotNull(), sortable_pass_struct("told_type"))
    bodies = typed_passes.groupBy("vehicle_id").agg(
        F.max(telegram)["told_type"].alias("body_type"),
        F.min("date_evt").alias("started_at"),
        F.min(exit_time).alias("finished_at"),
        F.max("date_evt").alias("last_seen_at"),
    )
    by_serial = inspections.groupBy(F.col("serial_number").alias("vehicle_id"))
    return bodies.join(
        by_serial.agg(F.max("repaired").alias("was_repaired")), "vehicle_id", "left"
    )


def _median_lead_time_rows(
    finished_bodies: DataFrame, daily_finishes: DataFrame
) -> DataFrame:
    """Return each day's one or two middle ``lead`` values, without sorting a day in one task."""
    lead_time = wall_seconds_between(F.col("started_at"), F.col("finished_at")).alias(
        "lead"
    )
    histogram = materialize(
        finished_bodies.groupBy(*_DAILY_KEYS, lead_time).agg(
            F.count("*").alias("bodies")
        )
    )
    cumulative = histogram.withColumn("through", F.col("bodies"))
    cumulative = with_running_aggregates(
        cumulative, _DAILY_KEYS, ["lead"], {"through": F.sum}
    )
    join_key = F.to_json(F.struct(*_DAILY_KEYS)).alias("day")
    join_inputs = cumulative.select("*", join_key), daily_finishes.select(
        join_key, "finished_count"
    )
    with_totals = lookup_join(
        *join_inputs, "day", "lead", "inner", sample=histogram.select(join_key).sample
    )
    preceding_count = F.col("through") - F.col("bodies")
    midpoint = F.col("finished_count") / 2
    return with_totals.filter(
        midpoint.between(preceding_count, F.col("through"))
    ).select(*_DAILY_KEYS, "lead")
