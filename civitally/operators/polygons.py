"""Point-in-polygon lookup as one equi-join against a grid index, without shuffling the points.

Uses ray casting with the even-odd rule: a ring contains a point if an eastward ray from the point
crosses an odd number of edges. Each grid cell lists its candidate districts, each with only the
edges that a ray from that cell can cross.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from civitally.functions.numbers import is_finite
from civitally.operators.frames import with_columns_no_pushdown
from civitally.operators.joins import join_lookup
from civitally.storage.scratch import materialize

_CELLS_PER_EDGE = 3
_MAX_GRID_LINES = 4096
_DISTRICT = ("district_id", "district_name")

_FIRST_CONTAINING_CANDIDATE = """get(filter(candidates, district -> aggregate(
    district.edges, false, (odd, edge) -> odd != (
        latitude >= edge.south AND latitude < edge.north
        AND longitude < edge.foot + (latitude - edge.south) * edge.slope))), 0)"""


@dataclass(frozen=True)
class _GridAxis:
    """Equal-width bins from ``low`` to ``high``. Out-of-range values clamp to the end bins."""

    low: float
    high: float
    steps: int

    def index(self, coordinate_col: str) -> Column:
        width = (self.high / self.steps - self.low / self.steps) or 1.0
        clamped = least(greatest(coordinate_col, lit(self.low)), lit(self.high))
        return floor(least((clamped - self.low) / width, lit(self.steps - 1.0)))


def _edges(districts: DataFrame) -> DataFrame:
    """Return the edges of all valid rings, excluding horizontal edges, which no ray crosses."""
    is_valid_ring = (size("boundary") >= 3) & forall(
        "boundary",
        lambda vertex: is_finite(vertex["latitude"]) & is_finite(vertex["longitude"]),
    )
    # Points sort by latitude first, so ``low`` is an edge's southern endpoint.
    endpoints = """inline(zip_with(
        boundary, concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1)),
        (one, next) -> struct(least(one, next) AS low, greatest(one, next) AS high)))"""
    return (
        districts.filter(is_valid_ring)
        .selectExpr(*_DISTRICT, endpoints)
        .filter("low.latitude < high.latitude")
        .selectExpr(
            *_DISTRICT,
            "low.latitude AS south",
            "high.latitude AS north",
            "least(low.longitude, high.longitude) AS west",
            "greatest(low.longitude, high.longitude) AS east",
            "low.longitude AS foot",
            "(high.longitude - low.longitude) / (high.latitude - low.latitude) AS slope",
        )
    )


def _build_grid(edges: DataFrame) -> tuple[_GridAxis, _GridAxis]:
    """Build a grid with a few cells per edge, using percentile bounds to exclude outliers."""
    bounds = (
        percentile_approx(name, [0.01, 0.99], accuracy=1000)
        for name in ("south", "west")
    )
    edge_count, *extents = edges.agg(count("*"), *bounds).first()
    steps = min(math.isqrt(edge_count * _CELLS_PER_EDGE) + 1, _MAX_GRID_LINES)
    lat_axis, lon_axis = (
        _GridAxis(*(extent or (0.0, 0.0)), steps) for extent in extents
    )
    return lat_axis, lon_axis


def _candidates_per_cell(
    edges: DataFrame, lat_axis: _GridAxis, lon_axis: _GridAxis
) -> DataFrame:
    last_column = lon_axis.index("east")
    edge = struct("south", "north", "foot", "slope", last_column.alias("last_column"))
    crossed_rows = sequence(lat_axis.index("south"), lat_axis.index("north"))
    return (
        edges.withColumn("grid_row", explode(crossed_rows))
        .groupBy(*_DISTRICT, "grid_row")
        .agg(
            collect_list(edge).alias("edges"),
            sequence(F.min(lon_axis.index("west")), F.max(last_column)).alias(
                "spanned"
            ),
        )
        .withColumn("grid_column", explode("spanned"))
        .withColumn(
            "edges", expr("filter(edges, edge -> edge.last_column >= grid_column)")
        )
        .groupBy("grid_row", "grid_column")
        .agg(
            sort_array(collect_list(struct(*_DISTRICT, "edges"))).alias("candidates"),
            F.sum(size("edges")).alias("edge_count"),
        )
    )


def assign_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the ``district_id`` and ``district_name`` of the district containing each point.

    If several districts match, the lowest ID is used. If none match, both columns are null.
    Latitude and longitude are treated as planar coordinates.
    """
    edges = _edges(districts)
    lat_axis, lon_axis = _build_grid(edges)
    cells = materialize(_candidates_per_cell(edges, lat_axis, lon_axis))
    edge_count = cells.agg(F.sum("edge_count")).first()[0] or 0

    cell = {
        "grid_row": lat_axis.index("latitude"),
        "grid_column": lon_axis.index("longitude"),
    }
    joined = join_lookup(
        points.withColumns(cell), cells, list(cell), "left", max_rows=edge_count
    )
    has_coordinates = is_finite(col("latitude")) & is_finite(col("longitude"))
    district = when(has_coordinates, expr(_FIRST_CONTAINING_CANDIDATE))
    assigned = with_columns_no_pushdown(joined, {"district": district})
    return assigned.select(
        *points.columns, "district.district_id", "district.district_name"
    )


def filter_within_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Apply ``assign_districts`` and drop points that fall outside every district."""
    return assign_districts(points, districts).filter(col("district_id").isNotNull())
