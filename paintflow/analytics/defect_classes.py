"""Defect classification from measurements, trained on manually assigned labels.

The model is Gaussian naive Bayes: a normal distribution per class and feature, plus the accuracy
of the automatically assigned class. It is fitted in a single aggregation. Missing features do not
contribute to the score, so no imputation is needed. The class parameters stay in a DataFrame, so
there is no limit on the number of classes.
"""

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.lambdas import named_struct
from paintflow.functions.times import wall_clock_literal
from paintflow.operators.defects import filter_valid_defects
from paintflow.operators.joins import lookup_join
from paintflow.sources.scratch import materialize

CLASSES_PER_BLOCK = 500
_FEATURE_COLUMNS = ("subtype", "diameter", "size_px", "d_mesh")
_MIN_VARIANCE = 1e-4
# Distributed floating-point sums vary in their last bits. Round to this precision for reproducibility.
_DECIMALS = 6


def measurement_features() -> dict[str, Column]:
    """Return the log width, log area and depth features, with implausible values set to null."""
    raw = {"width": F.ln("diameter"), "area": F.ln("size_px"), "depth": F.col("d_mesh")}
    return {name: F.when(F.abs(value) < 1e6, value) for name, value in raw.items()}


def fit_defect_classifier(defects: DataFrame) -> DataFrame:
    """Return one row per ``subtype_manual``, with the ``mean`` and ``variance`` of each feature.

    ``agreement`` is the log odds added to a class's score when it matches the automatic class.
    Each class's variance is smoothed with one pseudo-observation of the overall variance.
    """

    def compute_moments(value: Column) -> Column:
        agg_fns = {"n": F.count, "mean": F.avg, "variance": F.var_pop}
        return F.struct(
            *(agg_fn(value).alias(name) for name, agg_fn in agg_fns.items())
        )

    labelled = defects.filter(F.col("subtype_manual").isNotNull())
    rolled_up = materialize(
        labelled.rollup("subtype_manual").agg(
            F.count("*").alias("n"),
            F.count_if(F.col("subtype") == F.col("subtype_manual")).alias("agreed"),
            *(
                compute_moments(value).alias(name)
                for name, value in measurement_features().items()
            ),
        )
    )
    is_class_row = F.col("subtype_manual").isNotNull()
    class_stats = rolled_up.filter(is_class_row)
    overall_stats = rolled_up.filter(~is_class_row)

    def fit_gaussian(name: str) -> Column:
        per_class = F.col(name)
        pooled = overall_stats.select(name).scalar()
        variance = (
            F.coalesce(per_class.n * per_class.variance, F.lit(0.0)) + pooled.variance
        ) / (per_class.n + 1)
        return F.struct(
            F.round(F.coalesce(per_class.mean, pooled.mean), _DECIMALS).alias("mean"),
            F.round(F.greatest(variance, F.lit(_MIN_VARIANCE)), _DECIMALS).alias(
                "variance"
            ),
        ).alias(name)

    odds = (
        (F.col("agreed") + 1)
        / (F.col("n") - F.col("agreed") + 1)
        * max(class_stats.count() - 1, 1)
    )
    return class_stats.select(
        F.col("subtype_manual").alias("subtype"),
        F.ln("n").alias("log_prior"),
        F.ln(odds).alias("agreement"),
        *map(fit_gaussian, measurement_features()),
    )


def with_predicted_class(defects: DataFrame, class_params: DataFrame) -> DataFrame:
    """Add ``predicted_subtype``, which is null only if there are no classes.

    Each distinct feature vector is scored once, against bounded-size blocks of classes.
    """
    num_blocks = max(ceil(class_params.count() / CLASSES_PER_BLOCK), 1)
    block = F.pmod(F.hash("subtype"), F.lit(num_blocks)).alias("block")
    blocks = class_params.groupBy(block).agg(
        F.collect_list(F.struct(*class_params.columns)).alias("classes")
    )

    def score_class(candidate: Column) -> Column:
        agreement_bonus = F.when(
            F.col("subtype") == candidate.subtype, candidate.agreement
        ).otherwise(0.0)
        score = agreement_bonus + candidate.log_prior
        for name in measurement_features():
            gaussian = candidate[name]
            deviance = F.pow(F.col(name) - gaussian.mean, 2) / gaussian.variance + F.ln(
                gaussian.variance
            )
            score -= F.coalesce(deviance, F.lit(0.0)) / 2
        return named_struct(score=score, subtype=candidate.subtype)

    keyed = defects.withColumn("evidence", F.to_json(F.struct(*_FEATURE_COLUMNS)))
    distinct_features = (
        keyed.select("evidence", *_FEATURE_COLUMNS)
        .distinct()
        .withColumns(measurement_features())
    )
    features_by_block = distinct_features.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    predictions = (
        lookup_join(
            features_by_block, materialize(blocks), "block", "evidence", "inner"
        )
        .groupBy("evidence")
        .agg(
            F.max(F.array_max(F.transform("classes", score_class))).subtype.alias(
                "predicted_subtype"
            )
        )
    )
    return lookup_join(keyed, predictions, "evidence", None).drop("evidence")


def classify_defects(
    details: DataFrame, inspections: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on defects from inspections before ``train_before`` and classify the later ones."""
    is_training = F.col("date_time") < wall_clock_literal(train_before)
    output_cols = ("history_id", "defect", "station", "subtype", "subtype_manual")
    defects = filter_valid_defects(details).select(
        *dict.fromkeys(output_cols + _FEATURE_COLUMNS)
    )

    def filter_defects(condition: Column) -> DataFrame:
        inspection_ids = inspections.filter(condition).select("history_id")
        return lookup_join(defects, inspection_ids, "history_id", None, "left_semi")

    classified = with_predicted_class(
        filter_defects(~is_training), fit_defect_classifier(filter_defects(is_training))
    )
    return classified.select(*output_cols, "predicted_subtype")
