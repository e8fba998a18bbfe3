"""Logistic regression that predicts repairs from the number and size of an inspection's defects."""

from dataclasses import dataclass
from datetime import datetime
from math import log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.times import wall_clock_literal
from paintflow.operators.defects import filter_valid_defects
from paintflow.sources.scratch import materialize

FEATURES = (
    "log_defects",
    "log_total_diameter",
    "log_largest_diameter",
    "is_reinspection",
)
# Wider than a body. Larger diameters and NaN are sensor faults and are clipped to this value.
_MAX_DIAMETER = 10_000.0
# Distributed sums differ in their last bits, so weights are rounded to keep them reproducible.
_DECIMALS = 4


@dataclass(frozen=True)
class RepairModel:
    """Linear model of the log odds of a repair: an intercept and a weight per ``FEATURES`` item."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in zip(FEATURES, self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def repair_features(inspections: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per inspection, with its time, label, defect count and ``FEATURES``."""
    diameter = F.least("diameter", F.lit(_MAX_DIAMETER)).cast("decimal(8,3)")
    by_inspection = filter_valid_defects(details).groupBy("history_id")
    defect_stats = by_inspection.agg(
        F.count("*").alias("total_defect_count"),
        F.sum(diameter).cast("double").alias("total_diameter"),
        F.max(diameter).cast("double").alias("largest_diameter"),
    )
    return (
        inspections.join(defect_stats, "history_id", "left")
        .fillna(
            0, ["total_defect_count", "total_diameter", "largest_diameter", "cycle_no"]
        )
        .select(
            "history_id",
            "date_time",
            "repaired",
            "total_defect_count",
            F.log1p("total_defect_count").alias("log_defects"),
            F.log1p("total_diameter").alias("log_total_diameter"),
            F.log1p("largest_diameter").alias("log_largest_diameter"),
            (F.col("cycle_no") > 1).cast("double").alias("is_reinspection"),
        )
    )


def fit_repair_model(features: DataFrame) -> RepairModel:
    """Fit on the labelled rows, falling back to the smoothed repair rate if a class is missing."""
    labelled = features.filter(F.col("repaired").isNotNull())
    positives, negatives = labelled.agg(
        F.count_if("repaired"), F.count_if(~F.col("repaired"))
    ).first()
    if not (positives and negatives):
        return RepairModel(log((positives + 1) / (negatives + 1)))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    # Regularization of 1/n matters for small training sets and becomes negligible for large ones.
    estimator = LogisticRegression(
        regParam=1 / (positives + negatives), maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        assembled.withColumn("label", F.col("repaired").cast("double"))
    )
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _DECIMALS
    ).tolist()
    return RepairModel(intercept, tuple(weights))


def score_repairs(
    inspections: DataFrame, details: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on the inspections before ``train_before`` and score those at or after it."""
    features = materialize(repair_features(inspections, details))
    is_training = F.col("date_time") < wall_clock_literal(train_before)
    probability = fit_repair_model(features.filter(is_training)).probability()
    return features.filter(~is_training).select(
        "history_id",
        "repaired",
        "total_defect_count",
        probability.alias("repair_probability"),
    )
