"""Compact service zones built by k-means clustering of all complaints in an area.

Each iteration of Lloyd's algorithm is one Spark aggregation with a row per zone. To reduce the
iteration count, initial centres are fitted on a fixed-size histogram of the area, seeded with a
uniform grid. No iteration increases the cost, so the zones are never worse than that grid.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
)

from civitally.functions.geo import BoundingBox
from civitally.schemas import KEY, POINT

Point = tuple[float, float]

_HISTOGRAM_CELLS = 2000
_MAX_ITERATIONS = 200


class _Zone(NamedTuple):
    centre: Point
    complaints: int
    cost: float
    mean: Point
    ends: tuple[Point, ...]


def build_service_zones(
    complaints: DataFrame,
    area: BoundingBox,
    grid_shape: tuple[int, int] = (4, 5),
    longitude_scale: float = 0.75,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the ``zone`` and zone centre for every complaint in ``area``.

    There is one zone per cell of ``grid_shape`` (latitude by longitude), unless there are fewer
    distinct points. Fitting converges when the next relative cost reduction is within ``tolerance``.
    """
    points = complaints.filter(area.has_point()).select(KEY, *POINT)
    centres = _fit_histogram_centres(
        points, area, grid_shape, longitude_scale, tolerance
    )
    if centres:
        centres = _refine_centres(
            points, centres, grid_shape[0] * grid_shape[1], longitude_scale, tolerance
        )
    return assign_zones(
        points, centres or [(area.south, area.west)], longitude_scale
    ).select(KEY, "zone", "centre_latitude", "centre_longitude")


def assign_zones(
    points: DataFrame, centres: Sequence[Point], longitude_scale: float
) -> DataFrame:
    """Add the nearest centre, its index as ``zone``, and the squared distance as ``cost``."""
    costs_sql = ", ".join(
        f"pow(latitude - {lat!r}D, 2) + pow((longitude - {lon!r}D) * {longitude_scale!r}D, 2)"
        for lat, lon in centres
    )
    latitudes, longitudes = (lit(list(values)) for values in zip(*centres))
    return (
        points.withColumn("costs", expr(f"array({costs_sql})"))
        .withColumn("cost", array_min("costs"))
        .withColumn("zone", (array_position("costs", col("cost")) - 1).cast("int"))
        .withColumn("centre_latitude", get(latitudes, "zone"))
        .withColumn("centre_longitude", get(longitudes, "zone"))
        .drop("costs")
    )


def _fit_histogram_centres(
    points: DataFrame,
    area: BoundingBox,
    grid_shape: tuple[int, int],
    longitude_scale: float,
    tolerance: float,
) -> list[Point]:
    """Run Lloyd's algorithm on the centroids of at most ``_HISTOGRAM_CELLS`` grid-aligned bins."""
    subdivisions = max(
        1, int((_HISTOGRAM_CELLS / (grid_shape[0] * grid_shape[1])) ** 0.5)
    )

    def bin_index(name: str, low: float, high: float, grid_size: int) -> Column:
        return floor((col(name) - low) / (high - low) * grid_size * subdivisions)

    histogram = points.groupBy(
        bin_index("latitude", area.south, area.north, grid_shape[0]),
        bin_index("longitude", area.west, area.east, grid_shape[1]),
    ).agg(F.count("*"), *map(avg, POINT))
    bins = np.array(sorted(histogram.collect()), dtype=float)
    if not len(bins):
        return []

    scale = np.array([1.0, longitude_scale])
    weights, coords = bins[:, 2], bins[:, 3:] * scale
    grid_row, grid_column = np.minimum(
        bins[:, :2] // subdivisions, np.array(grid_shape) - 1
    ).T
    labels, cost = grid_row * grid_shape[1] + grid_column, np.inf
    for _ in range(_MAX_ITERATIONS):
        labels = np.unique(labels, return_inverse=True)[1]
        sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in coords.T]
        )
        centres = sums / np.bincount(labels, weights)[:, None]
        distances = sum((coords[:, [axis]] - centres[:, axis]) ** 2 for axis in (0, 1))
        labels, prev_cost, cost = (
            distances.argmin(axis=1),
            cost,
            weights @ distances.min(axis=1),
        )
        if prev_cost - cost <= cost * tolerance / 10:
            break
    return [tuple(centre) for centre in (centres / scale).tolist()]


def _compute_zone_stats(
    points: DataFrame, centres: list[Point], longitude_scale: float
) -> list[_Zone]:
    """Return the non-empty zones, each with its centroid and extreme points along both axes."""
    # Clamp to [min, max] so rounding error cannot shift the mean of identical points.
    mean = (least(greatest(avg(name), F.min(name)), F.max(name)) for name in POINT)
    extremes = (
        array(*(agg_func(name, axis) for name in POINT))
        for agg_func in (min_by, max_by)
        for axis in POINT
    )
    zones = assign_zones(points, centres, longitude_scale).groupBy("zone")
    zone_stats = zones.agg(F.count("*"), F.sum("cost"), array(*mean), array(*extremes))
    return [
        _Zone(centres[zone], count, cost, tuple(mean), tuple(map(tuple, extremes)))
        for zone, count, cost, mean, extremes in sorted(zone_stats.collect())
    ]


def _refine_centres(
    points: DataFrame,
    centres: list[Point],
    target_zone_count: int,
    longitude_scale: float,
    tolerance: float,
) -> list[Point]:
    def squared_distance(a: Point, b: Point) -> float:
        return (a[0] - b[0]) ** 2 + ((a[1] - b[1]) * longitude_scale) ** 2

    for _ in range(_MAX_ITERATIONS):
        zones = _compute_zone_stats(points, centres, longitude_scale)
        # Seed missing zones at the farthest extreme points of the highest-cost zones.
        splittable = sorted(
            (z for z in zones if len(set(z.ends)) > 1), key=lambda z: -z.cost
        )
        new_centres = [
            max((squared_distance(point, zone.mean), point) for point in zone.ends)[1]
            for zone in splittable[: target_zone_count - len(zones)]
        ]
        cost_reduction = sum(
            zone.complaints * squared_distance(zone.mean, zone.centre) for zone in zones
        )
        has_converged = cost_reduction <= tolerance * sum(zone.cost for zone in zones)
        if has_converged and not new_centres and len(zones) == len(centres):
            return centres
        centres = [zone.mean for zone in zones] + new_centres
    raise RuntimeError(f"the zones did not settle in {_MAX_ITERATIONS} steps")
