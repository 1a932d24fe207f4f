"""Geospatial helpers: coordinate validation, grid cells and bounding boxes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

EARTH_RADIUS_METRES = 6_371_000.0

# Maximum absolute value of each coordinate, in degrees.
COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}


def in_range(coordinate_col: str) -> Column:
    """Check that ``latitude`` or ``longitude`` is within bounds. False for NaN, null for null."""
    limit = COORDINATE_LIMITS[coordinate_col]
    return col(coordinate_col).between(-limit, limit)


def has_valid_location() -> Column:
    """Check that both latitude and longitude are within bounds."""
    return in_range("latitude") & in_range("longitude")


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the row (``cell_y``) and column (``cell_x``) in a regular latitude/longitude grid."""
    return [
        floor(col("latitude") * cells_per_degree).alias("cell_y"),
        floor(col("longitude") * cells_per_degree).alias("cell_x"),
    ]


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees. South and west are inclusive; north and east are exclusive."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south < self.north and self.west < self.east):
            raise ValueError(f"{self} is empty")

    def has_point(self) -> Column:
        """Check whether a row's coordinates fall inside the bounding box."""
        latitude = col("latitude")
        longitude = col("longitude")
        return (
            (latitude >= self.south)
            & (latitude < self.north)
            & (longitude >= self.west)
            & (longitude < self.east)
        )
