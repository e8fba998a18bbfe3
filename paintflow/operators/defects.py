"""The defect summary: one row per inspection, with its findings counted per body zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import localize, wall_clock_literal
from paintflow.functions.vehicles import trimmed_id
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import first_per_key
from paintflow.schemas import SUMMARY_COLUMNS

STATION_COUNT_COLUMNS = {
    station: f"station_{station}_defect_count" for station in rules.BODY_ZONES
}
COUNT_COLUMNS = (*STATION_COUNT_COLUMNS.values(), "total_defect_count")
HEADER_COLUMNS = (
    "model",
    "serial_number",
    "date_time",
    "color_code",
    "tunnel",
    "cycle_no",
)


def filter_valid_defects(details: DataFrame) -> DataFrame:
    """The findings that count: on one of the five body zones, with a diameter above 0."""
    # NaN ranks above 0. Naming it keeps Parquet statistics, which omit NaN, from skipping it.
    measured = (F.col("diameter") > 0) | F.isnan("diameter")
    return details.filter(F.col("station").isin(*rules.BODY_ZONES) & measured)


def defect_class() -> Column:
    """A finding's class. One assigned by hand overrides the automatic one."""
    return F.coalesce("subtype_manual", "subtype")


def count_defects_by_station(defects: DataFrame) -> DataFrame:
    """Defects per ``history_id`` and station. Repeated rows count each time."""
    per_station = [
        F.count_if(F.col("station") == s).alias(n)
        for s, n in STATION_COUNT_COLUMNS.items()
    ]
    total = F.count("*").alias("total_defect_count")
    return defects.groupBy("history_id").agg(*per_station, total)


def with_defect_counts(inspections: DataFrame, details: DataFrame) -> DataFrame:
    """Add the six counts to inspections; they are 0 without defects."""
    counted = inspections.join(
        count_defects_by_station(filter_valid_defects(details)), "history_id", "left"
    )
    return counted.fillna(0, list(COUNT_COLUMNS))


def with_model_names(inspections: DataFrame, model_map: DataFrame) -> DataFrame:
    """Add the model's ``type_name`` and ``black_roof`` text, null for an unmapped model."""
    names = model_map.select("model", "type_name", "black_roof")
    return lookup_join(inspections, names, "model", "history_id")


def flag_stale_names(summary: DataFrame, model_map: DataFrame) -> DataFrame:
    """Add ``has_stale_names``: whether the model map now gives other names than a row has."""
    current = model_map.selectExpr(
        "model", "type_name AS _type_name", "black_roof AS _black_roof"
    )
    is_stale = F.expr("NOT (type_name <=> _type_name AND black_roof <=> _black_roof)")
    compared = lookup_join(summary, current, "model", "history_id")
    return compared.select(*summary.columns, is_stale.alias("has_stale_names"))


def select_inspection_headers(inspections: DataFrame) -> DataFrame:
    """The columns of inspections that the summary keeps, with the time as an instant."""
    return localize(inspections.select("history_id", *HEADER_COLUMNS))


def summarize_inspections(
    inspections: DataFrame, details: DataFrame, model_map: DataFrame
) -> DataFrame:
    """The summary rows of these inspections. Details of other inspections are ignored."""
    counted = with_defect_counts(select_inspection_headers(inspections), details)
    return with_model_names(counted, model_map).select(*SUMMARY_COLUMNS)


def filter_by_inspection_time(
    inspections: DataFrame, details: DataFrame, start: datetime, end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Both sources narrowed to a time range, by conditions that reach their scans.

    The range is an hour wider on each side, since a wall clock can repeat or skip an hour.
    """
    hour = timedelta(hours=1)
    time = F.col("date_time")
    low = wall_clock_literal(start) - F.lit(hour)
    high = wall_clock_literal(end) + F.lit(hour)
    chosen = inspections.filter((time >= low) & (time < high))
    first, last = (chosen.agg(edge("history_id")).scalar() for edge in (F.min, F.max))
    return chosen, details.filter(F.col("history_id").between(first, last))


def filter_identified_inspections(summary: DataFrame) -> DataFrame:
    """Inspections that name a vehicle, with the trimmed serial as ``vehicle_id``."""
    named = summary.withColumn("vehicle_id", trimmed_id("serial_number"))
    return named.filter(F.col("vehicle_id").isNotNull())


def select_profile_inspections(summary: DataFrame) -> DataFrame:
    """What a profile tells of an inspection. After the vehicle come the columns that order them."""
    time = F.col("date_time").alias("detect_time")
    details = ("model", "type_name", "black_roof", "color_code")
    return filter_identified_inspections(summary).select(
        "vehicle_id", time, "history_id", *details
    )


def get_latest_inspections(summary: DataFrame) -> DataFrame:
    """Each vehicle's most recent inspection; of equal times, the one with the highest id."""
    described = select_profile_inspections(summary)
    described = described.select(*described.drop("detect_time").columns, "detect_time")
    return first_per_key(
        described, ["vehicle_id"], [F.desc("detect_time"), F.desc("history_id")]
    )


def compute_summary_stats(summary: DataFrame) -> DataFrame:
    """One row with the summary's size and its ranges of ids and times."""
    return summary.agg(
        F.count("*").alias("summary_rows"),
        F.min("history_id").alias("min_history_id"),
        F.max("history_id").alias("max_history_id"),
        F.min("date_time").alias("min_date_time"),
        F.max("date_time").alias("max_date_time"),
    )
