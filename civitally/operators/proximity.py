"""Exact fixed-radius neighbour queries on a sphere, without enumerating all neighbouring pairs.

Complaints with the same coordinates are first aggregated into a *site*. Sites are converted to 3D
Cartesian coordinates, where Euclidean distance orders pairs exactly as great-circle distance does
and the poles and antimeridian need no special handling. Coordinates are scaled so that the diagonal
of a unit cube, or *cell*, equals the search radius, making all sites in a cell neighbours.

Queries are evaluated on pairs of bounding boxes. A pair entirely inside or outside the radius is
resolved for all its sites at once. The boxes of the remaining pairs are subdivided until they
contain few sites, and only those sites are compared pairwise. This is the dual-tree method of
Gray and Moore (2000), with one Spark pass per level of the tree.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    cos,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftright,
    sin,
    struct,
    when,
    xxhash64,
)

from civitally import settings
from civitally.functions.clock import minutes, time_slot
from civitally.functions.geo import EARTH_RADIUS_METRES
from civitally.operators.frames import union_all
from civitally.operators.joins import join_lookup, semi_join
from civitally.schemas import KEY, POINT
from civitally.storage.scratch import materialize

_AXES = ("x", "y", "z")
# The search radius is the diagonal of a unit cube, sqrt(3). The upper bound adds a safety margin.
_RADIUS_SQUARED = 3
_RADIUS_UPPER_BOUND = 1.75
# Larger blocks replicate fewer cells across boundaries, but need more comparisons per block.
_CELLS_PER_BLOCK = 12
# Boxes at this depth are under a nanometre wide, roughly the precision of the coordinates.
_MAX_DEPTH = 40


@dataclass(frozen=True)
class Neighbourhood:
    """Neighbour criteria: within ``metres`` and ``minutes``, and equal on the ``same`` columns."""

    metres: float
    minutes: int | None = None
    same: tuple[str, ...] = ()

    @property
    def _lane(self) -> tuple[str, ...]:
        """The non-spatial grouping columns shared by all complaints in a cell."""
        return (*self.same, "slot") if self.minutes else self.same

    def _with_slot(self, complaints: DataFrame) -> DataFrame:
        if not self.minutes:
            return complaints
        return complaints.withColumn(
            "slot", time_slot(col("created_date"), self.minutes)
        )

    def _with_position(self, df: DataFrame) -> DataFrame:
        chord = 2 * math.sin(self.metres / (2 * EARTH_RADIUS_METRES))
        radius = math.sqrt(_RADIUS_SQUARED) / chord
        lat = radians("latitude")
        lon = radians("longitude")
        xy_radius = cos(lat) * radius
        return df.withColumns(
            {
                "x": xy_radius * cos(lon),
                "y": xy_radius * sin(lon),
                "z": sin(lat) * radius,
            }
        )

    def box(self, depth: int = 0) -> Column:
        """Return a site's box key after ``depth`` subdivisions. At depth 0, this is its cell."""
        corner = (floor(col(axis) * 2**depth).alias(axis) for axis in _AXES)
        return struct(*self._lane, *corner)

    def with_cell(self, complaints: DataFrame) -> DataFrame:
        """Add a ``box`` column identifying each complaint's cell."""
        positioned = self._with_position(self._with_slot(complaints))
        return positioned.select(*complaints.columns, self.box().alias("box"))

    def sites(self, complaints: DataFrame) -> DataFrame:
        """Aggregate complaints into one row per point, ``same`` group and time slot, if any.

        ``weight`` is the complaint count and ``label`` is the minimum key.
        """
        aggs = [F.count("*").alias("weight"), F.min(KEY).alias("label")]
        if self.minutes:
            aggs += [
                F.min("created_date").alias("since"),
                F.max("created_date").alias("until"),
            ]
        aggregated = self._with_slot(complaints).groupBy(*self._lane, *POINT).agg(*aggs)
        return self._with_position(aggregated)

    def boxes(self, sites: DataFrame, depth: int = 0) -> DataFrame:
        """Return each box's tight bounds, site count, total ``weight`` and minimum ``label``."""
        aggs = ["count(*) AS sites", "sum(weight) AS weight", "min(label) AS label"]
        aggs += [
            f"{func}({axis}) AS {axis}_{func}"
            for axis in _AXES
            for func in ("min", "max")
        ]
        if self.minutes:
            aggs += ["min(since) AS since", "max(until) AS until"]
        return sites.groupBy(self.box(depth).alias("box")).agg(*map(expr, aggs))

    def close_in_time(self) -> Column:
        """Return whether any complaint in ``a`` is within ``minutes`` of one in ``b``.

        Each side spans less than ``minutes``, so comparing first and last timestamps is exact.
        """
        if not self.minutes:
            return lit(True)
        max_gap = minutes(self.minutes)
        return (col("a.since") <= col("b.until") + max_gap) & (
            col("b.since") <= col("a.until") + max_gap
        )

    def cell_pairs(self, left_cells: DataFrame, right_cells: DataFrame) -> DataFrame:
        """Return candidate cell pairs ``a`` and ``b``, where ``b`` is not in an earlier time slot.

        Cells are joined by spatial block. The number of cells per block is bounded by geometry,
        regardless of how many rows they contain.
        """
        block_exprs = [
            f"floor(box.{axis} / {_CELLS_PER_BLOCK}) AS {axis}" for axis in _AXES
        ]
        group_cols = [f"box.{name}" for name in self._lane]
        left = left_cells.selectExpr("struct(*) AS a", *group_cols, *block_exprs)
        right = right_cells.selectExpr("struct(*) AS b", *group_cols)
        for axis in _AXES:
            first = (
                f"floor((b.{axis}_min - {_RADIUS_UPPER_BOUND}) / {_CELLS_PER_BLOCK})"
            )
            last = f"floor((b.{axis}_max + {_RADIUS_UPPER_BOUND}) / {_CELLS_PER_BLOCK})"
            right = right.withColumn(axis, expr(f"explode(sequence({first}, {last}))"))
        if self.minutes:
            left = left.withColumn("slot", expr("explode(array(slot, slot + 1))"))
        # Spark's fast prefix sort uses only the first key, so lead with a high-cardinality hash.
        join_keys = ["hash", *self._lane, *_AXES]
        left, right = (
            df.withColumn("hash", xxhash64(*join_keys[1:])) for df in (left, right)
        )
        # The join is expensive for its input size, so stop AQE from coalescing its partitions.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            left.repartition(num_partitions, *join_keys)
            .join(right, join_keys)
            .select("a", "b")
        )


def _is_within_radius(offset_template: str) -> Column:
    """Return whether a vector's length is at most the search radius.

    ``offset_template`` is a SQL template for the vector's component along axis ``{0}``.
    """
    offsets = [offset_template.format(axis) for axis in _AXES]
    return (
        expr(" + ".join(f"({offset}) * ({offset})" for offset in offsets))
        <= _RADIUS_SQUARED
    )


def _filter_candidate_pairs(spec: Neighbourhood, pairs: DataFrame) -> DataFrame:
    """Return box pairs at least partly within range, with the columns needed to classify them."""
    partly_within = _is_within_radius(
        "greatest(a.{0}_min - b.{0}_max, b.{0}_min - a.{0}_max, 0)"
    )
    fully_within = _is_within_radius(
        "greatest(a.{0}_max - b.{0}_min, b.{0}_max - a.{0}_min)"
    )
    fields = ("a.box", "a.sites", "a.label", "b.box", "b.sites", "b.label", "b.weight")
    flattened_cols = {name.replace(".", "_"): col(name) for name in fields}
    candidates = pairs.filter(partly_within & spec.close_in_time())
    return candidates.withColumns({**flattened_cols, "whole": fully_within}).drop(
        "a", "b"
    )


@dataclass(frozen=True)
class _Level:
    """The box pairs resolved at one tree depth, and their row count."""

    depth: int
    settled: DataFrame
    rows: int


def _refine_box_pairs(
    spec: Neighbourhood,
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    together: WindowSpec | None = None,
) -> tuple[list[_Level], DataFrame]:
    """Subdivide unresolved box ``pairs`` until they are small enough to compare site by site.

    ``classify`` prunes the output of ``_filter_candidate_pairs`` and marks unresolved pairs as
    ``open``. Any columns it adds are inherited by child pairs. Returns the pairs resolved at each
    level, and the neighbouring sites (``a`` from ``left``, ``b`` from ``right``) in the pairs
    that remained unresolved.

    An unresolved pair is compared site by site once it is small and, if ``together`` is given,
    so are all unresolved pairs in its window. Each level reads only the sites left unresolved by
    the previous one.
    """
    limit = settings.COMPARISONS_PER_PAIR.get(left.sparkSession)
    comparisons = expr("double(a_sites) * b_sites")
    is_large = col("open") & (comparisons > limit)
    is_large = bool_or(is_large).over(together) if together else is_large
    levels, site_pairs, sides = [], [], {"a": left, "b": right}
    for depth in count():
        classified = materialize(
            classify(_filter_candidate_pairs(spec, pairs)).withColumn("large", is_large)
        )
        num_resolved, num_open, avg_comparisons, max_sites = classified.agg(
            count_if(~col("open")),
            count_if("open"),
            avg(when(col("open"), comparisons)),
            F.max(when(col("open"), greatest("a_sites", "b_sites"))),
        ).first()
        levels.append(_Level(depth, classified.filter("NOT open"), num_resolved))

        # A literal false lets Spark optimize away the joins below when all pairs are resolved.
        open_pairs = classified.filter("open" if num_open else "false")
        sides = _get_sites_by_side(spec, depth, sides, open_pairs, num_open)
        if (
            not num_open
            or max(avg_comparisons, max_sites) <= limit
            or depth == _MAX_DEPTH
        ):
            pairs = union_all([*site_pairs, _expand_box_pairs(open_pairs, sides)])
            return levels, pairs.filter(
                _is_within_radius("a.{0} - b.{0}") & spec.close_in_time()
            )

        sides = {side: materialize(sites) for side, sites in sides.items()}
        small_pairs = open_pairs.filter("NOT large")
        site_pairs.append(
            _expand_box_pairs(
                small_pairs,
                _get_sites_by_side(spec, depth, sides, small_pairs, num_open),
            )
        )
        child_boxes = {
            side: spec.boxes(sites, depth + 1).withColumn(f"{side}_box", _parent_box())
            for side, sites in sides.items()
        }
        pairs = _expand_box_pairs(open_pairs.filter("large"), child_boxes)


def _get_sites_by_side(
    spec: Neighbourhood,
    depth: int,
    sides: Mapping[str, DataFrame],
    pairs: DataFrame,
    max_pairs: int,
) -> dict[str, DataFrame]:
    """Filter each side to the sites in that side's boxes of ``pairs``, adding the box key."""

    def filter_sites(sites: DataFrame, box_col: str) -> DataFrame:
        return semi_join(
            sites.withColumn(box_col, spec.box(depth)), pairs.select(box_col), max_pairs
        )

    return {side: filter_sites(sites, f"{side}_box") for side, sites in sides.items()}


def _expand_box_pairs(
    pairs: DataFrame, members_by_side: Mapping[str, DataFrame]
) -> DataFrame:
    """Expand each box pair into the cross product of its members, as columns ``a`` and ``b``."""
    for side, members in members_by_side.items():
        box_col = f"{side}_box"
        # A box has at most eight children, or few sites at this stage, so they fit in one row.
        member = struct(*(name for name in members.columns if name != box_col))
        pairs = pairs.join(
            members.groupBy(box_col).agg(collect_list(member).alias(side)), box_col
        )
    return pairs.withColumn("a", explode("a")).withColumn("b", explode("b"))


def _parent_box() -> Column:
    parent = col("box")
    for axis in _AXES:
        parent = parent.withField(axis, shiftright(col("box")[axis], 1))
    return parent


def _get_resolved_sites(
    spec: Neighbourhood, sites: DataFrame, level: _Level, result_col: str
) -> DataFrame:
    """Return the points in ``a`` boxes resolved at ``level``, with their box's ``result_col``."""
    box_results = level.settled.select("a_box", result_col).distinct()
    points = sites.select(*POINT, spec.box(level.depth).alias("a_box"))
    return join_lookup(points, box_results, ["a_box"], max_rows=level.rows).drop(
        "a_box"
    )


def find_core_points(
    spec: Neighbourhood, sites: DataFrame, min_weight: float
) -> DataFrame:
    """Return the points with at least ``min_weight`` complaints within the search radius.

    ``spec`` must be purely spatial. A box is resolved once the weight fully within the radius
    reaches ``min_weight``, or the total weight of all its candidates falls short of it.
    """
    box_window = Window.partitionBy("a_label")
    counted = col("counted")

    def classify(pairs: DataFrame) -> DataFrame:
        lower_bound = F.sum(when(col("whole"), col("b_weight")).otherwise(0)).over(
            box_window
        )
        upper_bound = F.sum("b_weight").over(box_window)
        # Unresolved boxes keep their partial pairs for refinement. Resolved boxes keep the pairs
        # fully within the radius to record the result.
        return (
            pairs.withColumns(
                {"counted": counted + lower_bound, "at_most": counted + upper_bound}
            )
            .withColumn("open", counted < min_weight)
            .filter((col("at_most") >= min_weight) & (col("open") != col("whole")))
        )

    cells = spec.boxes(sites)
    pairs = spec.cell_pairs(cells, cells).withColumn("counted", lit(0))
    levels, neighbours = _refine_box_pairs(
        spec, pairs, sites, sites, classify, together=box_window
    )
    by_box = (
        _get_resolved_sites(spec, sites, level, "counted")
        for level in levels
        if level.rows
    )
    by_site = neighbours.groupBy(*(col("a")[name].alias(name) for name in POINT)).agg(
        (F.max("counted") + F.sum("b.weight")).alias("counted")
    )
    return (
        union_all([*by_box, by_site])
        .filter(col("counted") >= min_weight)
        .select(*POINT)
    )


def find_min_neighbour_label(
    spec: Neighbourhood, sites: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Return each point with the minimum label among ``labelled`` sites within the search radius.

    ``spec`` must be purely spatial. Points with no labelled neighbour are omitted. A partial pair
    is pruned unless its label is below the best label found fully within the radius.
    """

    def classify(pairs: DataFrame) -> DataFrame:
        fully_within = col("whole")
        label = col("b_label")
        best = col("best")
        min_confirmed_label = F.min(when(fully_within, label)).over(
            Window.partitionBy("a_label")
        )
        return (
            pairs.withColumn("best", least(best, min_confirmed_label))
            .withColumn("open", best.isNull() | (label < best))
            .filter(col("open") | (fully_within & (label == best)))
        )

    pairs = spec.cell_pairs(spec.boxes(sites), spec.boxes(labelled))
    pairs = pairs.withColumn("best", lit(None).cast("bigint"))
    levels, neighbours = _refine_box_pairs(spec, pairs, sites, labelled, classify)
    by_box = (
        _get_resolved_sites(spec, sites, level, "best")
        for level in levels
        if level.rows
    )
    by_site = neighbours.selectExpr("a.latitude", "a.longitude", "b.label AS best")
    return (
        union_all([*by_box, by_site]).groupBy(*POINT).agg(F.min("best").alias("label"))
    )


def build_cell_edges(
    spec: Neighbourhood, sites: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return edges (``src``, ``dst``) between the labels of ``cells`` with neighbouring sites.

    A single box pair fully within the radius confirms an edge and ends the search for that edge.
    """

    def classify(pairs: DataFrame) -> DataFrame:
        is_connected = bool_or("whole").over(Window.partitionBy("src", "dst"))
        return pairs.withColumn("open", ~is_connected).filter("open OR whole")

    pairs = spec.cell_pairs(cells, cells).filter("a.box < b.box")
    pairs = pairs.selectExpr("*", "a.label AS src", "b.label AS dst")
    levels, neighbours = _refine_box_pairs(spec, pairs, sites, sites, classify)
    edge_dfs = [*(level.settled for level in levels), neighbours]
    return union_all(edges.select("src", "dst") for edges in edge_dfs).distinct()
