"""Report rejected input and quarantine it for review."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.jobs.tables import REJECTED_FRAMES, REJECTED_ROWS
from paintflow.operators.checks import SOURCE_CONSTRAINTS, Constraint, find_violations
from paintflow.operators.frames import ACCEPTED, classify_frames, count_daily_outcomes
from paintflow.operators.merge import union_all
from paintflow.session import map_concurrently
from paintflow.sources.scratch import materialize
from paintflow.sources.store import Store
from paintflow.sources.tables import Source

logger = logging.getLogger(__name__)


def warn_about_rows(df: DataFrame, description: str) -> str:
    """Log a warning with the row count of ``df`` and an example row, and return the message."""
    count, example = df.agg(
        F.count("*"), F.to_json(F.min(F.struct(*df.columns)))
    ).first()
    if not count:
        return f"no {description}"
    message = f"{count} {description}, such as {example}"
    logger.warning(message)
    return message


def audit_frames(store: Store, frames: DataFrame, routes: DataFrame) -> DataFrame:
    """Quarantine rejected frames with their reason, and count all frames by day and outcome."""
    is_rejected = F.col("outcome") != ACCEPTED
    classified = materialize(
        classify_frames(frames, routes).select(
            "seq",
            "received_at",
            "outcome",
            F.when(is_rejected, F.col("message")).alias("message"),
        )
    )
    with store.run("frame_audit") as run:
        rejected_count = run.replace(
            REJECTED_FRAMES, classified.filter(is_rejected)
        ).count()
        run.report(
            upserted_count=rejected_count, message=f"set {rejected_count} frames aside"
        )
    return count_daily_outcomes(classified)


def audit_sources(
    store: Store, source: Source, constraints: Sequence[Constraint] = SOURCE_CONSTRAINTS
) -> DataFrame:
    """Quarantine source rows that violate a constraint, and count checked and violating rows."""

    def get_violations(constraint: Constraint) -> DataFrame:
        return find_violations(source(constraint.table), constraint).select(
            F.lit(constraint.name).alias("rule_name"),
            F.lit(constraint.table).alias("table_name"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json"),
        )

    def count_checked_rows(constraint: Constraint) -> DataFrame:
        rule_name = F.lit(constraint.name).alias("rule_name")
        return source(constraint.table).agg(
            rule_name, F.count("*").alias("checked_rows")
        )

    with store.run("source_audit") as run:
        violations = union_all(
            map_concurrently(store.spark, get_violations, constraints)
        )
        rejected = run.replace(REJECTED_ROWS, violations)
    violation_counts = rejected.groupBy("rule_name").agg(
        F.count("*").alias("violating_rows")
    )
    return (
        union_all(map(count_checked_rows, constraints))
        .join(violation_counts, "rule_name", "left")
        .fillna(0)
    )
