"""Check defect clustering against a brute-force flood fill that compares every pair of points."""

import random
from math import dist

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paintflow.analytics.clusters import cluster_defects
from paintflow.analytics.nearby_points import with_cluster_anchors
from tests.builders import make_defect, collect_rows, table


def flood_fill(points, radius):
    """Yield clusters of (view, x, y) points, linking points in the same view within `radius`."""
    unvisited = list(points)
    while unvisited:
        cluster = [unvisited.pop()]
        for view, *coords in cluster:
            neighbors = [
                p for p in unvisited if p[0] == view and dist(p[1:], coords) <= radius
            ]
            cluster += neighbors
            unvisited = [point for point in unvisited if point not in neighbors]
        yield cluster


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(-15, 15), st.integers(-15, 15)),
        min_size=1,
        max_size=80,
    ),
    st.integers(1, 6),
)
def test_anchor_is_minimum_point_of_cluster(points, radius):
    anchored_pdf = with_cluster_anchors(
        pd.DataFrame(points, columns=["view", "x", "y"]), ["view"], radius
    )
    assert sorted(anchored_pdf.itertuples(index=False, name=None)) == sorted(
        (*point, *min(cluster)[1:])
        for cluster in flood_fill(points, radius)
        for point in cluster
    )


@pytest.mark.parametrize(
    "division", [{}, {"max_view_rows": 10, "tile_size": 60}], ids=str
)
def test_clusters_match_with_and_without_tiling(spark, division):
    rng, int_max = random.Random(5), 2**31 - 1
    line_points = [(1, 15 * n - 300, 200 - 20 * n) for n in range(40)]
    random_points = [
        (2, rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(250)
    ]
    extreme_points = [
        (2, int_max, int_max),
        (2, int_max - 25, int_max),
        (2, int_max, -int_max - 1),
        (2, -int_max - 1, 0),
    ]
    small_view_points = [(3, 0, 0), (3, 0, 0), (3, 18, 18), (3, -25, 0)]
    points = (
        line_points
        + random_points
        + random_points[:30]
        + extreme_points
        + small_view_points
    )
    rows = [make_defect(view, 1, x, y) for view, x, y in points]
    rows += [make_defect(3, 1, 9, 9, diameter=0.0), make_defect(3, 6, 9, 9)]
    expected = []
    for cluster in flood_fill(points, 25):
        (view, *anchor), (_, xs, ys) = min(cluster), zip(*cluster)
        expected.append((view, 1, *anchor, len(cluster), max(xs), min(ys), max(ys)))
    clusters_df = cluster_defects(table(spark, "defect_details", rows), **division)
    assert collect_rows(clusters_df) == sorted(expected)
