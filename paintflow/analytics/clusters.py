"""Spatial clustering of defects, so that a scratch detected as many points is counted once.

A *view* is one station's image of one inspection. Normal-sized views are clustered in memory, many
per task. Oversized views are split into overlapping tiles, and the per-tile clusters are merged
through their shared points.
"""

from math import ceil

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from paintflow.analytics import nearby_points
from paintflow.operators.defects import filter_valid_defects
from paintflow.operators.graph import connected_components
from paintflow.session import get_parallelism
from paintflow.sources.scratch import materialize

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(nearby_points)

_VIEW_KEYS = ["history_id", "station"]
_CLUSTER_KEYS = [*_VIEW_KEYS, "anchor_x", "anchor_y"]
_CLUSTER_KEY_SCHEMA = "history_id bigint, station int, anchor_x int, anchor_y int"
_POINTS_PER_BATCH = 250_000


def cluster_defects(
    details: DataFrame,
    radius: int = 25,
    max_view_rows: int = 50_000,
    tile_size: int = 400,
) -> DataFrame:
    """Return one row per single-linkage cluster in each view, linking defects within ``radius``.

    A cluster is identified by its anchor: the point with the lowest x, then the lowest y.
    ``max_view_rows`` and ``tile_size`` only affect partitioning, not the result.
    """
    if not 0 < radius <= tile_size:
        raise ValueError("radius must be positive and at most tile_size")
    points = filter_valid_defects(details).selectExpr(
        *_VIEW_KEYS, "x_layout AS x", "y_layout AS y"
    )
    view_sizes = points.groupBy(*_VIEW_KEYS).count()
    total_points, largest_view_size = (
        view_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_batches = max(
        ceil(total_points / _POINTS_PER_BATCH),
        4 * get_parallelism(details.sparkSession),
    )
    if largest_view_size <= max_view_rows:
        return _cluster_by_view(points, radius, num_batches)
    large_views = materialize(view_sizes.where(F.col("count") > max_view_rows))
    return _cluster_by_view(
        points.join(large_views, _VIEW_KEYS, "left_anti"), radius, num_batches
    ).unionByName(
        _cluster_by_tiles(
            points.join(large_views, _VIEW_KEYS, "left_semi"),
            radius,
            tile_size,
            num_batches,
        )
    )


def _group_into_batches(
    points: DataFrame, keys: list[str], num_batches: int
) -> GroupedData:
    return points.groupBy(F.pmod(F.xxhash64(*keys), F.lit(num_batches)))


def _cluster_by_view(points: DataFrame, radius: int, num_batches: int) -> DataFrame:
    def summarize_clusters(batch: pd.DataFrame) -> pd.DataFrame:
        clusters = nearby_points.with_cluster_anchors(
            batch, _VIEW_KEYS, radius
        ).groupby(_CLUSTER_KEYS, sort=False)
        return clusters.agg(
            defect_count=("x", "size"),
            max_x=("x", "max"),
            min_y=("y", "min"),
            max_y=("y", "max"),
        ).reset_index()

    schema = (
        f"{_CLUSTER_KEY_SCHEMA}, defect_count bigint, max_x int, min_y int, max_y int"
    )
    return _group_into_batches(points, _VIEW_KEYS, num_batches).applyInPandas(
        summarize_clusters, schema
    )


def _cluster_by_tiles(
    points: DataFrame, radius: int, tile_size: int, num_batches: int
) -> DataFrame:
    tile_keys = [*_VIEW_KEYS, "tile_x", "tile_y"]

    def assign_anchors(batch: pd.DataFrame) -> pd.DataFrame:
        return nearby_points.with_cluster_anchors(batch, tile_keys, radius).drop(
            columns=["tile_x", "tile_y"]
        )

    def aggregate_clusters(df: DataFrame, cluster_col: str) -> DataFrame:
        agg_fns = {
            "defect_count": F.sum,
            "max_x": F.max,
            "min_y": F.min,
            "max_y": F.max,
        }
        return df.groupBy(cluster_col).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )

    tiles = _group_into_batches(
        _assign_tiles(points, radius, tile_size), tile_keys, num_batches
    )
    schema = f"{_CLUSTER_KEY_SCHEMA}, x int, y int, defect_count bigint, shared boolean"
    anchored = materialize(tiles.applyInPandas(assign_anchors, schema))
    anchored = anchored.withColumn("node", F.struct(*_CLUSTER_KEYS))
    # A point belongs to at most four tiles, so the collected sets stay small.
    overlaps = (
        anchored.where("shared")
        .groupBy(*_VIEW_KEYS, "x", "y")
        .agg(F.collect_set("node").alias("met"))
    )
    components = connected_components(
        overlaps.select(F.array_min("met"), F.explode("met"))
    )
    tile_clusters = aggregate_clusters(
        anchored.selectExpr("*", "x AS max_x", "y AS min_y", "y AS max_y"), "node"
    )
    with_roots = tile_clusters.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return aggregate_clusters(with_roots, "root").select(
        "root.*", "defect_count", "max_x", "min_y", "max_y"
    )


def _assign_tiles(points: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Assign distinct points to tiles, each holding at most ``(tile_size + radius) ** 2`` points.

    A point near a tile's upper boundaries is marked ``shared`` and replicated to the adjacent
    tiles with a count of 0. Any two neighbours then both appear in the tile that contains their
    larger x and larger y.
    """
    tiled = points.groupBy(*_VIEW_KEYS, "x", "y").agg(
        F.count("*").alias("defect_count")
    )
    tiled = tiled.withColumn("shared", F.lit(False))
    for axis in "xy":
        coord = F.col(axis).cast("bigint")
        tile_col = f"tile_{axis}"
        own_tile = F.floor(coord / tile_size)
        last_tile = F.floor((coord + radius) / tile_size)
        tiled = tiled.withColumn(
            tile_col, F.explode(F.sequence(own_tile, last_tile))
        ).withColumns(
            {
                "defect_count": F.when(
                    F.col(tile_col) == own_tile, F.col("defect_count")
                ).otherwise(0),
                "shared": F.col("shared") | (own_tile != last_tile),
            }
        )
    return tiled
