"""Retention policies that limit the defect summary by row count or age."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import to_instant, wall_clock_literal
from paintflow.operators.id_ranges import find_nth_id
from paintflow.session import map_concurrently

RETENTION_MODES = ("off", "max_rows", "max_months", "both")


@dataclass(frozen=True)
class Retention:
    """Retention limits: the ``max_rows`` highest ids and the last ``max_months`` calendar months.

    ``mode`` selects whether one, both or neither of the limits applies.
    """

    mode: str = "off"
    max_rows: int = 60_000
    max_months: int = 3

    def __post_init__(self):
        if self.mode not in RETENTION_MODES:
            raise ValueError(
                f"retention mode must be one of {RETENTION_MODES}, not {self.mode!r}"
            )
        if self.limits_rows and self.max_rows < 1:
            raise ValueError("max_rows must be positive")
        if self.limits_age and self.max_months < 1:
            raise ValueError("max_months must be positive")

    @property
    def limits_rows(self) -> bool:
        return self.mode in ("max_rows", "both")

    @property
    def limits_age(self) -> bool:
        return self.mode in ("max_months", "both")


def build_retention_conditions(
    summary: DataFrame, policies: Sequence[Retention], now: datetime
) -> list[Column]:
    """Build one filter condition per policy that matches the summary rows to retain.

    The row limit is computed over the whole summary, so expired rows are not replaced by rows
    with lower ids. A row exactly at the age limit is retained.
    """
    row_limits = sorted({policy.max_rows for policy in policies if policy.limits_rows})
    min_ids = map_concurrently(
        summary.sparkSession,
        lambda n: find_nth_id(summary, "history_id", n, descending=True),
        row_limits,
    )
    min_id_by_limit = dict(zip(row_limits, min_ids))

    def build_condition(policy: Retention) -> Column:
        condition = F.lit(True)
        if policy.limits_rows and min_id_by_limit[policy.max_rows] is not None:
            condition &= F.col("history_id") >= min_id_by_limit[policy.max_rows]
        if policy.limits_age:
            max_age = F.make_ym_interval(months=F.lit(policy.max_months))
            condition &= F.col("date_time") >= to_instant(
                wall_clock_literal(now) - max_age
            )
        return condition

    return [build_condition(policy) for policy in policies]


def retention_report(
    summary: DataFrame, policies: Sequence[Retention], now: datetime
) -> DataFrame:
    """Report what each policy would delete and retain, in a single aggregation over the summary."""

    def build_policy_stats(policy: Retention, is_retained: Column) -> Column:
        deleted_count = F.count_if(~is_retained)
        status = F.when(deleted_count > 0, "retention_applied").otherwise(
            "retention_noop"
        )
        min_max_aggs = [
            agg_func(F.when(is_retained, F.col(column))).alias(f"{prefix}_{column}")
            for column in ("history_id", "date_time")
            for prefix, agg_func in (("min", F.min), ("max", F.max))
        ]
        return F.struct(
            F.lit(policy.mode).alias("retention_mode"),
            F.lit(policy.max_rows).cast("bigint").alias("row_limit"),
            F.count("*").alias("rows_before"),
            F.count_if(is_retained).alias("rows_after"),
            deleted_count.alias("deleted_count"),
            *min_max_aggs,
            F.when(F.lit(policy.mode != "off"), status).alias("status"),
        )

    policy_stats = map(
        build_policy_stats, policies, build_retention_conditions(summary, policies, now)
    )
    return summary.agg(F.array(*policy_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )
