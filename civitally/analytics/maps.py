"""Map layers over a regular grid: heat maps, statistical hotspots and a sample of points."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from civitally.functions.geo import BoundingBox, has_valid_location, grid_cell
from civitally.functions.numbers import to_decimal, squared
from civitally.models.staging import lowercase_complaint_type
from civitally.operators.frames import top_n_per_group
from civitally.operators.joins import join_lookup
from civitally.schemas import KEY, POINT
from civitally.storage.scratch import materialize

ZOOM_LEVELS = (16, 64, 256, 1024)

_CELL_COLUMNS = ("cell_y", "cell_x")


def build_heat_map(
    complaints: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Return the count and most frequent type for each non-empty cell at each zoom level.

    Levels are in cells per degree and must be powers of two, so cells nest exactly and coarser
    levels can be rolled up from the finest.
    """
    if any(level.bit_count() != 1 for level in levels):
        raise ValueError(f"levels must be powers of two, not {levels}")
    finest_level = max(levels)

    def enclosing_cell(level: int) -> Column:
        shift_bits = finest_level.bit_length() - level.bit_length()
        cell = (shiftright(name, shift_bits).alias(name) for name in _CELL_COLUMNS)
        return struct(lit(level).alias("cells_per_degree"), *cell)

    type_col = col("complaint_type")
    type_counts = (
        lowercase_complaint_type(complaints.filter(has_valid_location()))
        .groupBy(*grid_cell(finest_level), type_col)
        .count()
        .select(inline(array(*map(enclosing_cell, levels))), type_col, "count")
        .groupBy("cells_per_degree", *_CELL_COLUMNS, type_col)
        .agg(F.sum("count").alias("count"))
    )
    top_type = F.min(when(type_col.isNotNull(), struct(-col("count"), type_col)))
    return type_counts.groupBy("cells_per_degree", *_CELL_COLUMNS).agg(
        F.sum("count").alias("complaint_count"),
        top_type["complaint_type"].alias("top_type"),
    )


def find_hotspots(
    complaints: DataFrame,
    area: BoundingBox,
    cells_per_degree: int = 256,
    min_z_score: float = 1.96,
) -> DataFrame:
    """Return cells, including empty ones, whose 3-by-3 Getis-Ord Gi* exceeds ``min_z_score``."""
    bounds = {
        name: (
            math.floor(low * cells_per_degree),
            math.ceil(high * cells_per_degree) - 1,
        )
        for name, low, high in (
            ("cell_y", area.south, area.north),
            ("cell_x", area.west, area.east),
        )
    }
    cell_count = math.prod(last - first + 1 for first, last in bounds.values())

    def neighbour_range(name: str) -> Column:
        first, last = map(lit, bounds[name])
        return sequence(greatest(col(name) - 1, first), least(col(name) + 1, last))

    in_area = complaints.filter(area.has_point())
    counts = materialize(in_area.groupBy(*grid_cell(cells_per_degree)).count())
    sums = counts.agg(F.sum("count"), F.sum(squared(to_decimal(col("count"))))).first()
    total, sum_squares = (int(value or 0) for value in sums)
    mean = total / cell_count
    stddev = math.sqrt(sum_squares * cell_count - total**2) / cell_count

    is_centre_cell = (col("y") == col("cell_y")) & (col("x") == col("cell_x"))
    kernel_size = (
        size(neighbour_range("cell_y")) * size(neighbour_range("cell_x"))
    ).cast("double")
    z_score = try_divide(
        col("neighbourhood_count") - kernel_size * mean,
        sqrt(kernel_size * (cell_count - kernel_size) / max(cell_count - 1, 1))
        * stddev,
    )
    return (
        counts.withColumn("y", explode(neighbour_range("cell_y")))
        .withColumn("x", explode(neighbour_range("cell_x")))
        .groupBy("y", "x")
        .agg(
            F.sum(when(is_centre_cell, col("count")).otherwise(0)).alias(
                "complaint_count"
            ),
            F.sum("count").alias("neighbourhood_count"),
        )
        .withColumnsRenamed({"y": "cell_y", "x": "cell_x"})
        .withColumn("z_score", z_score)
        .filter(col("z_score") > min_z_score)
    )


def sample_per_type(
    complaints: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` geolocated complaints per type.

    Weights sum to each type's geolocated count. Taking the rows with the lowest key hashes makes
    the sample uniform and deterministic. Only rows under a hash threshold are sorted (Meng, 2013).
    """
    geolocated = lowercase_complaint_type(
        complaints.filter(has_valid_location())
    ).select(KEY, "complaint_type", *POINT)
    # Wrap the join key in a struct to make the join null-safe.
    geolocated = geolocated.withColumn("stratum", struct("complaint_type"))
    with_counts = join_lookup(
        geolocated, geolocated.groupBy("stratum").count(), ["stratum"]
    )
    hashed = with_counts.withColumn("draw", xxhash64(KEY, lit(seed)) / 2.0**64 + 0.5)
    # By the Chernoff bound, fewer than ``sample_size`` rows pass with a probability below 1e-40.
    candidates = hashed.filter(col("draw") * col("count") <= 2 * sample_size + 200)
    weight = col("count") / least(col("count"), lit(sample_size))
    return top_n_per_group(
        candidates, ["complaint_type"], ["draw", KEY], sample_size
    ).select(KEY, "complaint_type", *POINT, weight.alias("weight"))
