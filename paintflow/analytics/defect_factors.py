"""Effects of model, colour, tunnel and cycle on defect counts, each controlling for the others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.analytics.linear_systems import solve
from paintflow.sources.scratch import materialize

FACTORS = ("model", "color_code", "tunnel", "cycle_no")


def fit_factor_multipliers(
    inspection_totals: DataFrame,
    factors: Sequence[str] = FACTORS,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a ridge regression of ``ln(1 + defects)`` and return one multiplier per factor level.

    Minimises the mean squared error plus ``penalty`` times the sum of squared effects. Null is
    treated as a level, no reference level is dropped, and the ``intercept`` row is not penalised.
    The normal equations are built from level co-occurrence counts, so factors can have any
    cardinality.
    """

    def encode_term(factor: str, value: Column) -> Column:
        level_text = value.cast("string").alias("level_text")
        return F.to_json(F.struct(F.lit(factor).alias("factor_name"), level_text))

    intercept = encode_term("intercept", F.lit(None))
    group_stats = materialize(
        inspection_totals.groupBy(*factors)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log1p("total_defect_count")).alias("target"),
        )
        .withColumn(
            "terms",
            F.array(intercept, *(encode_term(name, F.col(name)) for name in factors)),
        )
    )
    by_term = group_stats.withColumn("term", F.explode("terms"))
    levels = by_term.groupBy("term").agg(
        F.sum("n").alias("inspection_count"), F.sum("target").alias("target")
    )
    cooccurrences = (
        by_term.withColumn("other", F.explode("terms"))
        .groupBy("term", "other")
        .sum("n")
    )
    is_penalised = (F.col("term") == F.col("other")) & (F.col("term") != intercept)
    ridge = F.when(
        is_penalised, penalty * group_stats.agg(F.sum("n")).scalar()
    ).otherwise(0.0)
    coefficients = cooccurrences.select(
        "term", "other", (F.col("sum(n)") + ridge).alias("weight")
    )
    return levels.join(
        solve(coefficients, levels.select("term", "target")), "term"
    ).select(
        F.inline(F.array(F.from_json("term", "factor_name string, level_text string"))),
        "inspection_count",
        F.exp("value").alias("multiplier"),
    )
