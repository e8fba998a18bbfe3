"""Data-quality checks. Each returns its findings as a DataFrame without modifying the data."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow import rules
from paintflow.functions.times import to_wall_clock
from paintflow.functions.vehicles import parse_fixed_width, is_body
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import join_old_and_new, union_all
from paintflow.operators.registry import body_passes, has_telegram
from paintflow.sources.scratch import materialize


@dataclass(frozen=True)
class Constraint:
    """Not-null, uniqueness and length constraints on a table. ``unique`` holds SQL expressions."""

    name: str
    table: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


# Keys, required columns and column widths of the plant's databases.
SOURCE_CONSTRAINTS = (
    Constraint("pass_key", "station_passes", required=("id",), unique=("id",)),
    Constraint(
        "pass_length",
        "station_passes",
        max_lengths={"body_id": 14, "body_type": 12, "rw_station_id": 64},
    ),
    Constraint(
        "inspection_key",
        "inspections",
        required=("history_id", "model", "date_time"),
        unique=("history_id",),
    ),
    Constraint(
        "inspection_length",
        "inspections",
        max_lengths={"serial_number": 255, "color_code": 255},
    ),
    Constraint(
        "position_key",
        "rb_positions",
        required=("id", "tag", "plc", "rb_index"),
        unique=("id", "tag"),
    ),
    Constraint(
        "position_length",
        "rb_positions",
        max_lengths={
            "plc": 20,
            "tag": 200,
            "rb_index": 20,
            "remark": 100,
            "process_area": 50,
            "carrier_id": 50,
            "carrier_type": 20,
            "vehicle_id": 14,
        },
    ),
    Constraint(
        "order_key",
        "project_orders",
        required=("project_vehicle_no",),
        unique=("project_vehicle_no",),
    ),
    Constraint("order_pin", "project_orders", unique=("nullif(composite_pin_no, '')",)),
)


def find_violations(df: DataFrame, constraint: Constraint) -> DataFrame:
    """Return each row that violates the constraint once, including all rows of a duplicate key."""
    conditions = [F.col(name).isNull() for name in constraint.required]
    conditions += [
        F.length(name) > limit for name, limit in constraint.max_lengths.items()
    ]
    flagged_df = df
    for i, expression in enumerate(constraint.unique):
        value = F.expr(expression).alias("_value")
        flag_col = f"_shared_{i}"
        values_df = (
            df.select(value)
            .dropna()
            .groupBy("_value")
            .agg((F.count("*") > 1).alias(flag_col))
        )
        # Duplicates are rare. Materializing exposes their size, so the join need not shuffle ``df``.
        duplicates_df = materialize(values_df.filter(flag_col))
        if not duplicates_df.isEmpty():
            flagged_df = lookup_join(
                flagged_df.select("*", value), duplicates_df, "_value", None
            ).drop("_value")
            conditions.append(F.col(flag_col))
    return flagged_df.filter(reduce(or_, conditions, F.lit(False))).select(*df.columns)


def registry_invariants(registry: DataFrame) -> DataFrame:
    """Count rows with ``first_seen_at`` after ``last_seen_at``, non-body ids and duplicate ids."""
    per_id_df = registry.groupBy("vehicle_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("first_seen_at") > F.col("last_seen_at")).alias("reversed"),
    )
    violation_counts = {
        "first_after_last": F.sum("reversed"),
        "wrong_prefix": F.count_if(~is_body("vehicle_id").eqNullSafe(True)),
        "repeated_ids": F.count_if(F.col("rows") > 1),
    }
    return (
        per_id_df.agg(
            F.sum("rows").alias("row_count"),
            *(c.alias(n) for n, c in violation_counts.items()),
        )
        .fillna(0)
        .withColumn("passed", F.greatest(*violation_counts) == 0)
    )


def find_registry_drift(incremental_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return one row per body and column where the incremental registry differs from a rebuild.

    Timestamps are reported in the plant's local time.
    """

    def cast_to_strings(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {n: to_wall_clock(n) for n, dtype in df.dtypes if dtype == "timestamp"}
        )
        return df.select(*(F.col(name).cast("string") for name in rebuilt_df.columns))

    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"old.{name}").alias("kept_value"),
            F.col(f"new.{name}").alias("rebuilt_value"),
        )
        for name in rebuilt_df.columns
    ]
    return (
        join_old_and_new(
            cast_to_strings(incremental_df), cast_to_strings(rebuilt_df), ["vehicle_id"]
        )
        .select("vehicle_id", F.inline(F.array(*comparisons)))
        .filter(~F.col("kept_value").eqNullSafe(F.col("rebuilt_value")))
    )


def fill_rates(registry: DataFrame, above_percent: int = 90) -> DataFrame:
    """Compute the percentage of non-null values for body type, platform and colour."""
    columns = ("body_type", "platform_code", "color_code")
    rate_columns = {f"{column.removesuffix('_code')}_pct": column for column in columns}
    percentages = [
        F.try_divide(F.count(column).cast("decimal(20,0)") * 100, F.count("*"))
        .cast("decimal(4,1)")
        .alias(name)
        for name, column in rate_columns.items()
    ]
    passed = reduce(and_, (F.col(name) > above_percent for name in rate_columns))
    metrics_df = registry.agg(F.count("*").alias("row_count"), *percentages)
    return metrics_df.withColumn("passed", passed.eqNullSafe(True))


def find_attribute_conflicts(passes: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return inspected bodies whose telegrams and inspections disagree on body type or colour."""
    telegram = parse_fixed_width("mds_data", rules.TELEGRAM_FIELDS)
    attributes = [
        F.when(has_telegram(), telegram[n]).alias(n)
        for n in ("body_type", "color_code")
    ]
    from_passes = body_passes(passes).select(
        "vehicle_id", *attributes, F.lit(True).alias("passed")
    )
    from_inspections = inspections.filter(is_body("serial_number")).select(
        F.col("serial_number").alias("vehicle_id"),
        F.nullif("color_code", F.lit("")).alias("color_code"),
        F.lit(False).alias("passed"),
    )
    return (
        union_all([from_passes, from_inspections])
        .distinct()
        .groupBy("vehicle_id")
        .agg(
            F.countDistinct("body_type").alias("body_type_count"),
            F.countDistinct("color_code").alias("color_count"),
            (F.max("passed") != F.min("passed")).alias("in_both"),
        )
        .filter(F.col("in_both") & (F.greatest("body_type_count", "color_count") > 1))
        .drop("in_both")
    )


def reconcile(checks: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare expected and actual totals per check, each summed from a single-column DataFrame."""
    count_columns = ("expected_rows", "actual_rows")
    counts_df = union_all(
        df.toDF(column).withColumn("check_name", F.lit(name))
        for name, pair in checks.items()
        for column, df in zip(count_columns, pair)
    )
    return (
        counts_df.groupBy("check_name")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .fillna(0)
        .withColumn("difference", F.col("actual_rows") - F.col("expected_rows"))
        .withColumn("passed", F.col("difference") == 0)
    )
