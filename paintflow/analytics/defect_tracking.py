"""Defect tracking across consecutive inspections of a body, to measure the effect of repairs.

Defects are compared only within square tiles of a station's view. Coordinates are integers and
duplicate points are aggregated first, so a tile's row count is bounded however many defects an
inspection has. Points are shuffled by blocks of tiles, so only those near a block boundary are
replicated in the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.vehicles import is_body, indicates_black_roof
from paintflow.operators.defects import filter_valid_defects, with_model_names
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import with_next_row
from paintflow.session import get_parallelism
from paintflow.sources.scratch import materialize

# Tile width in radii. Wider tiles replicate fewer boundary points, but can hold more points each.
_RADII_PER_TILE = 8
# Block width in tiles. One task processes a whole block, but each collected list holds one tile.
_TILES_PER_BLOCK = 4
_BLOCK_KEYS = ("pair", "station", "block_x", "block_y")


def defect_changes(
    inspections: DataFrame, details: DataFrame, model_map: DataFrame, radius: int = 25
) -> DataFrame:
    """Count removed, persisting and new defects for each pair of consecutive inspections of a body.

    Two defects match if they are at most ``radius`` apart at the same station; one defect may match
    several. Duplicate defects are counted individually. Roof-only inspections are excluded.
    """
    if radius < 1:
        raise ValueError("radius must be positive")
    pairs = materialize(_pair_consecutive_inspections(inspections, model_map))
    point = F.struct("x", "y", "defects")
    is_later = F.col("is_later")
    # Points rarely share a tile, so raw rows are cheaper to shuffle than partially aggregated lists.
    # Rows are exploded into tiles only after the shuffle, so use twice the usual partition count.
    num_partitions = 2 * get_parallelism(details.sparkSession)
    blocks = _assign_blocks(_aggregate_pair_points(details, pairs), radius).repartition(
        num_partitions, *_BLOCK_KEYS
    )
    tiles = _assign_tiles(blocks, radius).groupBy(*_BLOCK_KEYS, "tile_x", "tile_y")
    tile_points = tiles.agg(
        F.collect_list(F.when(~is_later, point)).alias("earlier"),
        F.collect_list(F.when(is_later, point)).alias("later"),
    )
    points_by_metric = {
        "defects_before": F.col("earlier"),
        "defects_after": F.col("later"),
        "removed_count": _filter_unmatched_points("earlier", "later", radius),
        "new_count": _filter_unmatched_points("later", "earlier", radius),
    }
    totals = tile_points.groupBy(F.col("pair").alias("history_id")).agg(
        *(
            F.sum(_sum_defects(points)).alias(name)
            for name, points in points_by_metric.items()
        )
    )
    # With one narrow row per pair, a shuffle hash join needs less memory than a sort-merge join.
    pairs_with_totals = pairs.join(totals.hint("shuffle_hash"), "history_id", "left")
    return pairs_with_totals.fillna(0, list(points_by_metric)).select(
        *pairs.columns,
        "defects_before",
        "defects_after",
        "removed_count",
        (F.col("defects_after") - F.col("new_count")).alias("persisting_count"),
        "new_count",
    )


def _pair_consecutive_inspections(
    inspections: DataFrame, model_map: DataFrame
) -> DataFrame:
    body_inspections = (
        with_model_names(inspections, model_map)
        .filter(~indicates_black_roof("black_roof"))
        .select("history_id", "date_time", F.trim("serial_number").alias("vehicle_id"))
        .filter(is_body("vehicle_id"))
    )
    with_next = with_next_row(
        body_inspections, ["vehicle_id"], ["date_time", "history_id"], ["history_id"]
    )
    return with_next.filter(F.col("next").isNotNull()).select(
        "next.history_id",
        "vehicle_id",
        F.col("history_id").alias("previous_history_id"),
    )


def _aggregate_pair_points(details: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct points of both inspections in each ``pair``, with their ``defects`` count."""
    # An inspection belongs to at most two pairs, so this side of the join is not skewed.
    pair_members = pairs.selectExpr(
        "history_id AS pair",
        "stack(2, previous_history_id, false, history_id, true) AS (history_id, is_later)",
    ).hint("shuffle_hash")
    coords = (F.col(f"{axis}_layout").cast("bigint").alias(axis) for axis in "xy")
    defects = filter_valid_defects(details).select("history_id", "station", *coords)
    paired = lookup_join(defects, pair_members, "history_id", None, "inner")
    # Including ``history_id`` in the grouping keys reuses the join's partitioning, avoiding a shuffle.
    points = paired.groupBy("history_id", "pair", "is_later", "station", "x", "y")
    return points.agg(F.count("*").alias("defects")).drop("history_id")


def _assign_blocks(points: DataFrame, radius: int) -> DataFrame:
    """Replicate each point to every block within ``radius`` along each axis."""
    block_size = _TILES_PER_BLOCK * _RADII_PER_TILE * radius
    for axis in "xy":
        first_block, last_block = (
            F.floor((F.col(axis) + offset) / block_size) for offset in (-radius, radius)
        )
        points = points.withColumn(
            f"block_{axis}", F.explode(F.sequence(first_block, last_block))
        )
    return points


def _assign_tiles(points: DataFrame, radius: int) -> DataFrame:
    """Replicate each point to its block's tiles within ``radius``, with ``defects`` 0 outside its own tile."""
    tile_size = _RADII_PER_TILE * radius
    for axis in "xy":
        first_tile, own_tile, last_tile = (
            F.floor((F.col(axis) + offset) / tile_size)
            for offset in (-radius, 0, radius)
        )
        tile = F.col(f"tile_{axis}")
        points = points.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first_tile, last_tile))
        )
        points = points.filter(
            F.floor(tile / _TILES_PER_BLOCK) == F.col(f"block_{axis}")
        )
        points = points.withColumn(
            "defects", F.when(tile == own_tile, F.col("defects")).otherwise(0)
        )
    return points


def _filter_unmatched_points(
    points_col: str, candidates_col: str, radius: int
) -> Column:
    def is_unmatched(point: Column) -> Column:
        def is_within_radius(candidate: Column) -> Column:
            dx = point.x - candidate.x
            dy = point.y - candidate.y
            return dx * dx + dy * dy <= radius**2

        return (point.defects > 0) & ~F.exists(candidates_col, is_within_radius)

    return F.filter(points_col, is_unmatched)


def _sum_defects(points: Column) -> Column:
    return F.aggregate(
        points, F.lit(0).cast("bigint"), lambda acc, point: acc + point.defects
    )
