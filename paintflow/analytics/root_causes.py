"""Attribute excess defects to a station, a period at a station, a carrier or a shop-wide period.

Each body is scored on its first inspection by standardizing its defect count within its model.
Every station, carrier and period that bodies were exposed to beforehand is a suspect (a candidate
root cause), and is tested by comparing the scores of exposed and unexposed bodies.
"""

from collections.abc import Sequence
from math import log, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.analytics.inspection_context import (
    first_inspections,
    passes_before_inspection,
)
from paintflow.functions.times import wall_clock_epoch, wall_seconds_between
from paintflow.functions.vehicles import code_to_label
from paintflow.operators.defects import (
    defect_class,
    filter_valid_defects,
    with_defect_counts,
)
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.operators.ordered import first_per_key, with_row_numbers
from paintflow.sources.scratch import materialize

# Period bounds are computed as hours since the epoch and reported in plant wall-clock time.
_PERIOD_COLUMNS = {"from_hour": "spell_start", "to_hour": "spell_end"}
_SUSPECT_KEYS = ("cause_kind", "suspect", *_PERIOD_COLUMNS)
_SUM_COLUMNS = ("body_count", "defects", "expected", "score")
# Clip scores so that one outlier with hundreds of defects cannot flag all of its exposures.
_SCORE_LIMIT = 3.0
# A body is bad if its defects are over this many standard deviations above its model's mean.
_BAD_SCORE_THRESHOLD = 1.0


def trace_root_causes(
    details: DataFrame,
    inspections: DataFrame,
    passes: DataFrame,
    period_hours: Sequence[int] = (4, 8, 24, 48, 96, 192),
    false_alarm_rate: float = 0.05,
) -> DataFrame:
    """Return every suspect with more defects than expected, ranked by ``z_score``.

    The kinds are ``station`` (persistently worse), ``station_spell`` (worse than its own baseline
    for one of ``period_hours``), ``carrier`` and ``shop_spell`` (the whole shop, by inspection
    time). ``is_significant`` is corrected for multiple comparisons. Stations on one line share
    their bodies, so ``explained_bodies`` counts each bad body only for its top-ranked suspect.
    ``main_zone`` and ``main_class`` are the most common zone and class of its bad bodies' defects.
    """
    bodies = materialize(
        _score_bodies(first_inspections(with_defect_counts(inspections, details)))
    )
    exposures = materialize(_build_exposures(bodies, passes, min(period_hours)))
    candidates = union_all(
        [
            _score_period_suspects(exposures, period_hours),
            _score_persistent_suspects(exposures, bodies),
        ]
    )
    tested = materialize(candidates)
    # The normal tail is below exp(-z^2 / 2) / 2, so this bounds the family-wise error rate.
    z_threshold = sqrt(2 * log(max(tested.count(), 2) / (2 * false_alarm_rate)))
    peaks = _select_peak_suspects(tested, max(period_hours)).withColumn(
        "weakness", -F.col("z_score")
    )
    is_significant = F.col("z_score") > z_threshold
    order_by = ["weakness", *_SUSPECT_KEYS]
    suspects = with_row_numbers(materialize(peaks), [], order_by, "rank_no").select(
        "rank_no",
        *_SUSPECT_KEYS,
        "exposure",
        "body_count",
        (F.col("defects") / F.col("body_count")).alias("mean_defects"),
        (F.col("expected") / F.col("body_count")).alias("expected_defects"),
        "z_score",
        is_significant.alias("is_significant"),
    )
    return (
        _with_common_traits(materialize(suspects), exposures, details)
        .withColumns(
            {
                name: wall_clock_epoch() + _one_hour_interval() * F.col(name)
                for name in _PERIOD_COLUMNS
            }
        )
        .withColumnsRenamed(_PERIOD_COLUMNS)
        .drop("exposure")
        .orderBy("rank_no")
    )


def _one_hour_interval() -> Column:
    return F.expr("INTERVAL '1' HOUR")


def _score_bodies(bodies: DataFrame) -> DataFrame:
    log_defects = F.log1p("defects")
    model_stats = bodies.groupBy("model").agg(
        F.avg(log_defects).alias("usual"),
        F.stddev_pop(log_defects).alias("spread"),
        F.avg("defects").alias("expected"),
    )
    standardized = F.when(
        F.col("spread") > 1e-9, (log_defects - F.col("usual")) / F.col("spread")
    )
    score = F.greatest(
        F.least(standardized.otherwise(0.0), F.lit(_SCORE_LIMIT)), F.lit(-_SCORE_LIMIT)
    )
    return lookup_join(bodies, model_stats, "model", "history_id").withColumn(
        "score", score
    )


def _build_exposures(
    bodies: DataFrame, passes: DataFrame, bucket_hours: int
) -> DataFrame:
    """Return one row per body and pre-inspection station or carrier, plus one shop row per body."""

    def to_bucket(time: Column) -> Column:
        hours = wall_seconds_between(wall_clock_epoch(), time).cast("double") / 3600
        return (F.floor(hours / bucket_hours) * bucket_hours).alias("hour")

    outcome_cols = ["history_id", "defects", "expected", "score"]
    exposure_map = F.create_map(
        F.lit("station"), "rw_station_id", F.lit("carrier"), "skid_id"
    )
    equipment_exposures = (
        passes_before_inspection(passes, bodies)
        .select(
            *outcome_cols,
            "date_evt",
            F.explode(exposure_map).alias("exposure", "suspect"),
        )
        .filter(~F.trim("suspect").isin(*rules.EMPTY_CARRIER_IDS))
        .groupBy(*outcome_cols, "exposure", "suspect")
        .agg(to_bucket(F.min("date_evt")))
    )
    shop_cols = [F.lit("shop"), F.lit("all stations"), to_bucket(F.col("inspected_at"))]
    return equipment_exposures.union(
        bodies.select(*outcome_cols, *shop_cols)
    ).withColumn("body_count", F.lit(1))


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _score_persistent_suspects(exposures: DataFrame, bodies: DataFrame) -> DataFrame:
    """Score each station and carrier over the full time range, against all other bodies."""
    total_bodies, total_score = bodies.agg(F.count("*"), F.sum("score")).first()
    return (
        exposures.filter(F.col("exposure") != "shop")
        .groupBy("exposure", "suspect")
        .agg(*_sum_aggregates())
        .withColumn("cause_kind", F.col("exposure"))
        .withColumn("z_score", _z_score(F.lit(total_bodies), F.lit(total_score)))
    )


def _score_period_suspects(
    exposures: DataFrame, period_hours: Sequence[int]
) -> DataFrame:
    """Score periods against the suspect's other times. Windows span time buckets, not bodies."""
    suspect_window = Window.partitionBy("exposure", "suspect")

    def aggregate_period(hours: int) -> Column:
        frame = suspect_window.orderBy("hour").rangeBetween(0, hours - 1)
        sums = (F.sum(name).over(frame).alias(name) for name in _SUM_COLUMNS)
        return F.struct(
            (F.max("hour").over(frame) + min(period_hours)).alias("to_hour"), *sums
        )

    return (
        exposures.filter(F.col("exposure") != "carrier")
        .groupBy("exposure", "suspect", "hour")
        .agg(*_sum_aggregates())
        .select(
            "exposure",
            "suspect",
            F.concat("exposure", F.lit("_spell")).alias("cause_kind"),
            F.col("hour").alias("from_hour"),
            F.sum("body_count").over(suspect_window).alias("all_bodies"),
            F.sum("score").over(suspect_window).alias("all_score"),
            F.array_distinct(F.array(*map(aggregate_period, period_hours))).alias(
                "spells"
            ),
        )
        .select("*", F.inline("spells"))
        .withColumn("z_score", _z_score(F.col("all_bodies"), F.col("all_score")))
        .drop("spells", "all_bodies", "all_score")
    )


def _z_score(total_bodies: Column, total_score: Column) -> Column:
    """Return how many standard errors a group's scores lie above the rest of its population."""
    fraction = F.col("body_count") / total_bodies
    excess = F.col("score") - fraction * total_score
    return F.round(
        F.try_divide(excess, F.sqrt(F.col("body_count") * (1 - fraction))), 6
    )


def _select_peak_suspects(candidates: DataFrame, radius_hours: int) -> DataFrame:
    """Keep positive z-scores, and only the highest of periods starting within ``radius_hours``."""
    elevated = candidates.filter(F.col("z_score") > 0)
    start_window = Window.partitionBy("cause_kind", "suspect").orderBy("from_hour")
    sort_key = F.struct("z_score", *_PERIOD_COLUMNS)
    is_peak = sort_key == F.max(sort_key).over(
        start_window.rangeBetween(1 - radius_hours, radius_hours - 1)
    )
    return elevated.withColumn("is_peak", is_peak).filter("is_peak")


def _with_common_traits(
    suspects: DataFrame, exposures: DataFrame, details: DataFrame
) -> DataFrame:
    """Add ``explained_bodies``, ``main_zone`` and ``main_class`` from each suspect's bad bodies."""
    start, end = map(F.col, _PERIOD_COLUMNS)
    join_key = F.concat_ws(":", "exposure", "suspect").alias("met")
    # Peaks are at least a full period apart, so each station's array stays small.
    causes_by_key = suspects.groupBy(join_key).agg(
        F.collect_list(F.struct("rank_no", *_PERIOD_COLUMNS)).alias("causes")
    )
    bad_exposures = exposures.filter(F.col("score") > _BAD_SCORE_THRESHOLD).select(
        join_key, "history_id", "hour"
    )
    affected_bodies = (
        lookup_join(bad_exposures, causes_by_key, "met", "history_id", "inner")
        .select("history_id", "hour", F.inline("causes"))
        .filter(start.isNull() | F.col("hour").between(start, end - 1))
        .groupBy("history_id")
        .agg(F.collect_set("rank_no").alias("ranks"))
    )
    by_top_suspect = affected_bodies.groupBy(F.array_min("ranks").alias("rank_no"))
    explained_counts = by_top_suspect.agg(F.count("*").alias("explained_bodies"))
    trait_cols = ["station", "main_class"]
    trait_counts = (
        filter_valid_defects(details)
        .groupBy("history_id", "station", defect_class().alias("main_class"))
        .count()
        .join(affected_bodies, "history_id")
        .select(F.explode("ranks").alias("rank_no"), *trait_cols, "count")
        .groupBy("rank_no", *trait_cols)
        .agg(F.sum("count").alias("count"))
    )
    top_traits = first_per_key(
        trait_counts, ["rank_no"], [F.desc("count"), *trait_cols]
    ).select(
        "rank_no",
        code_to_label("station", rules.BODY_ZONES).alias("main_zone"),
        "main_class",
    )
    enriched = suspects.join(explained_counts, "rank_no", "left").join(
        top_traits, "rank_no", "left"
    )
    return enriched.fillna(0, "explained_bodies")
