"""Defect frequency by class and by location on the body."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paintflow.operators.defects import defect_class, filter_valid_defects
from paintflow.operators.joins import lookup_join


def class_pareto(details: DataFrame, named_inspections: DataFrame) -> DataFrame:
    """Rank defect classes by frequency within each model name, with cumulative shares."""
    classified = filter_valid_defects(details).withColumn(
        "defect_class", defect_class()
    )
    model_window = Window.partitionBy("type_name")
    rank_window = model_window.orderBy(
        F.desc("defect_count"), F.asc_nulls_last("defect_class")
    )
    defect_sum = F.sum("defect_count")
    return _count_defects_by(
        classified, ["defect_class"], named_inspections, "type_name"
    ).withColumns(
        {
            "rank_no": F.row_number().over(rank_window),
            "cumulative_share": defect_sum.over(rank_window)
            / defect_sum.over(model_window),
        }
    )


def heatmap(
    details: DataFrame, inspections: DataFrame, cell_size: int = 100
) -> DataFrame:
    """Count defects per tunnel, station and grid cell, with the share of the tunnel's inspections affected."""
    cell_cols = {
        f"cell_{axis}": F.floor(F.col(f"{axis}_layout") / cell_size).cast("int")
        for axis in "xy"
    }
    binned = filter_valid_defects(details).withColumns(cell_cols)
    tunnel_totals = inspections.groupBy(F.col("tunnel").alias("line")).agg(
        F.count("*").alias("total")
    )
    return (
        _count_defects_by(binned, ["station", *cell_cols], inspections, "tunnel")
        .join(tunnel_totals, F.col("tunnel").eqNullSafe(F.col("line")))
        .withColumn("hit_rate", F.col("inspection_count") / F.col("total"))
        .drop("line", "total")
    )


def _count_defects_by(
    defects: DataFrame, group_cols: list[str], inspections: DataFrame, attribute: str
) -> DataFrame:
    """Count defects and distinct inspections by inspection ``attribute`` and defect ``group_cols``."""
    per_inspection = defects.groupBy("history_id", *group_cols).count()
    inspection_attrs = inspections.select("history_id", attribute)
    return (
        lookup_join(
            per_inspection,
            inspection_attrs,
            "history_id",
            F.struct(*group_cols),
            "inner",
            defects.sample,
        )
        .groupBy(attribute, *group_cols)
        .agg(
            F.sum("count").alias("defect_count"), F.count("*").alias("inspection_count")
        )
    )
