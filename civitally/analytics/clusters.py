"""Exact distance-based clustering of complaints into dense hotspots and incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from civitally.functions.geo import has_valid_location
from civitally.models.staging import lowercase_complaint_type
from civitally.operators.components import connected_components
from civitally.operators.joins import join_lookup
from civitally.operators.proximity import (
    Neighbourhood,
    find_core_points,
    build_cell_edges,
    find_min_neighbour_label,
)
from civitally.schemas import KEY, POINT
from civitally.storage.scratch import materialize


def _connected_cells(neighbourhood: Neighbourhood, sites: DataFrame) -> DataFrame:
    """Return the cells of ``sites`` with their connected component's minimum key as ``chain``."""
    cells = materialize(neighbourhood.boxes(sites))
    components = connected_components(build_cell_edges(neighbourhood, sites, cells))
    joined = cells.join(components, col("label") == col("node"), "left")
    return joined.withColumn("chain", coalesce("component", "label"))


def find_density_clusters(
    complaints: DataFrame,
    radius_metres: float = 150.0,
    min_neighbours: int = 5,
    complaints_per_neighbour: int = 2000,
) -> DataFrame:
    """Run DBSCAN on geolocated complaints and return the ``role`` and ``cluster_id`` of each.

    A core point needs at least ``min_neighbours`` within ``radius_metres``, and at least one per
    ``complaints_per_neighbour`` geolocated rows, so the density threshold scales with the data.
    The cluster ID is its minimum core key. Border points take the lowest ID within the radius.
    """
    neighbourhood = Neighbourhood(radius_metres)
    geolocated = complaints.filter(has_valid_location()).select(KEY, *POINT)
    sites = materialize(neighbourhood.sites(geolocated))
    site_count, total = sites.agg(count("*"), F.sum("weight")).first()
    core_threshold = max(min_neighbours, (total or 0) / complaints_per_neighbour)

    core = materialize(
        sites.join(
            find_core_points(neighbourhood, sites, core_threshold),
            list(POINT),
            "left_semi",
        )
    )
    clusters = _connected_cells(neighbourhood, core).selectExpr("box", "chain AS label")
    core = join_lookup(
        core.withColumn("box", neighbourhood.box()).drop("label"), clusters, ["box"]
    )
    non_core = sites.join(core, list(POINT), "left_anti")
    border = find_min_neighbour_label(neighbourhood, non_core, core.drop("box"))

    roles = core.select(*POINT, "label", lit("core").alias("role")).unionByName(
        border.withColumn("role", lit("border"))
    )
    return join_lookup(geolocated, roles, POINT, "left", max_rows=site_count).select(
        KEY,
        coalesce("role", lit("noise")).alias("role"),
        col("label").alias("cluster_id"),
    )


def group_into_incidents(
    complaints: DataFrame, radius_metres: float = 100.0, max_gap_minutes: int = 60
) -> DataFrame:
    """Transitively group same-type complaints within ``radius_metres`` and ``max_gap_minutes``.

    Each row has its incident's ``incident_id`` (minimum key), ``reports`` count and ``started_at``.
    """
    neighbourhood = Neighbourhood(
        radius_metres, max_gap_minutes, same=("complaint_type",)
    )
    valid_complaints = lowercase_complaint_type(
        complaints.filter(has_valid_location())
    ).dropna(subset=["created_date", "complaint_type"])
    cells = _connected_cells(
        neighbourhood, materialize(neighbourhood.sites(valid_complaints))
    )
    # Most complaints are single-report incidents. Exclude them to keep the lookup table small.
    multi_report_cells = materialize(
        cells.filter(col("component").isNotNull() | (col("weight") > 1)).select(
            "box", "chain", "weight", "since"
        )
    )
    cell_count = multi_report_cells.count()
    incident_stats = multi_report_cells.groupBy("chain").agg(
        F.sum("weight").alias("reports"), F.min("since").alias("started_at")
    )
    lookup = join_lookup(
        multi_report_cells.select("box", "chain"),
        incident_stats,
        ["chain"],
        max_rows=cell_count,
    )
    return join_lookup(
        neighbourhood.with_cell(valid_complaints), lookup, ["box"], "left", cell_count
    ).select(
        KEY,
        coalesce("chain", KEY).alias("incident_id"),
        coalesce("reports", lit(1)).alias("reports"),
        coalesce("started_at", "created_date").alias("started_at"),
    )
