"""Daily quality trend alerts, comparing each model's last week with the preceding four weeks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.times import to_wall_clock
from paintflow.functions.vehicles import indicates_black_roof
from paintflow.operators.joins import lookup_join
from paintflow.operators.registry import body_passes

_SERIES_KEYS = ("type_name", "is_black_roof")
# Integer decimals keep the sums exact, so a zero variance evaluates to exactly 0.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def filter_known_bodies(summary: DataFrame, passes: DataFrame) -> DataFrame:
    """Keep the inspections whose raw serial number matches a body in the pass log."""
    bodies = (
        body_passes(passes)
        .select(F.col("vehicle_id").alias("serial_number"))
        .distinct()
    )
    return lookup_join(summary, bodies, "serial_number", "history_id", "left_semi")


def trend_alerts(
    summary: DataFrame,
    week_days: int = 7,
    baseline_days: int = 28,
    threshold: float = 2.0,
) -> DataFrame:
    """Compute Welch's t-statistic of defects per inspection for each series and inspection day.

    A series is a model name, with black roofs separate since their inspections cover only the roof.
    ``alert`` is ``rising`` or ``falling`` when the score is beyond ``threshold``. The score is null
    if either period has fewer than two inspections, or if both have zero variance. The windows run
    over daily sums, so their size does not depend on the number of inspections.
    """
    defects = F.col("total_defect_count").cast(_EXACT_DECIMAL_TYPE)
    aggregates = {
        "n": F.count("*"),
        "sum": F.sum(defects),
        "squares": F.sum(defects * defects),
    }
    daily = summary.groupBy(
        "type_name",
        indicates_black_roof("black_roof").alias("is_black_roof"),
        to_wall_clock("date_time").cast("date").alias("plant_day"),
    ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(F.unix_date("plant_day"))

    def aggregate_period(days: int, days_ago: int) -> Column:
        frame = series_window.rangeBetween(1 - days - days_ago, -days_ago)
        return F.struct(*(F.sum(name).over(frame).alias(name) for name in aggregates))

    periods = {
        "week": aggregate_period(week_days, 0),
        "base": aggregate_period(baseline_days, week_days),
    }
    week, baseline = map(F.col, periods)
    standard_error = F.sqrt(_variance_of_mean(week) + _variance_of_mean(baseline))
    score = F.try_divide(_mean(week) - _mean(baseline), standard_error)
    rounded_score = F.round(score, 6)
    return daily.withColumns(periods).select(
        *_SERIES_KEYS,
        "plant_day",
        week.n.alias("week_count"),
        F.zeroifnull(baseline.n).alias("base_count"),
        _mean(week).alias("week_mean"),
        _mean(baseline).alias("base_mean"),
        score.alias("score"),
        F.when(rounded_score > threshold, "rising")
        .when(rounded_score < -threshold, "falling")
        .alias("alert"),
    )


def _mean(period: Column) -> Column:
    return period["sum"].cast("double") / period.n


def _variance_of_mean(period: Column) -> Column:
    """Return the sample variance divided by the count, or null for fewer than two inspections."""
    numerator = period.n * period.squares - period["sum"] * period["sum"]
    n = period.n.cast("double")
    return F.try_divide(numerator.cast("double"), n * n * (n - 1))
