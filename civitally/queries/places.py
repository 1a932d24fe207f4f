"""Geospatial queries on complaint locations."""

from pyspark.sql import DataFrame, SparkSession

from civitally.analytics import clusters, districts, maps, patrols, sketches, zones
from civitally.functions.clock import Days
from civitally.functions.geo import BoundingBox
from civitally.models.staging import stage
from civitally.operators.polygons import assign_districts
from civitally.queries import defaults
from civitally.schemas import KEY
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE


def _read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, KEYED_TABLE)


def _read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "districts")


def heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap cells at four zoom levels, each with its count and most frequent type."""
    return maps.build_heat_map(_read_complaints(spark, data_dir))


def grid_hotspots(
    spark: SparkSession, data_dir: str, area: BoundingBox = defaults.STUDY_AREA
) -> DataFrame:
    """Find grid cells whose neighbourhood count is significantly above the area average."""
    return maps.find_hotspots(_read_complaints(spark, data_dir), area)


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 200 points per type, small enough for mapping tools."""
    return maps.sample_per_type(_read_complaints(spark, data_dir))


def district_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complaint to the district whose polygon contains it."""
    assigned_df = assign_districts(
        _read_complaints(spark, data_dir), _read_districts(spark, data_dir)
    )
    return assigned_df.select(KEY, "district_id", "district_name")


def district_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's location quotient and rate per 1,000 residents by district."""
    return districts.compute_type_concentration(
        _read_complaints(spark, data_dir), _read_districts(spark, data_dir)
    )


def district_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's five busiest hours of the week."""
    return districts.find_peak_hours(
        _read_complaints(spark, data_dir), _read_districts(spark, data_dir)
    )


def patrol_deployment_plan(
    spark: SparkSession, data_dir: str, history: Days = defaults.HISTORY
) -> DataFrame:
    """Plan patrol counts and locations per district for each shift of the week."""
    return patrols.plan_patrols(
        _read_complaints(spark, data_dir), _read_districts(spark, data_dir), history
    )


def location_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of any shape, labelling complaints as core, border or noise."""
    return clusters.find_density_clusters(_read_complaints(spark, data_dir))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complaint to an incident so that duplicate reports of an event count once."""
    return clusters.group_into_incidents(_read_complaints(spark, data_dir))


def location_zones(
    spark: SparkSession, data_dir: str, area: BoundingBox = defaults.STUDY_AREA
) -> DataFrame:
    """Cluster complaints into 20 compact service zones and return each complaint's zone."""
    return zones.build_service_zones(_read_complaints(spark, data_dir), area)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct location counts for each type, per month and overall."""
    return sketches.distinct_locations(stage(_read_complaints(spark, data_dir)))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that each account for at least 0.1% of geolocated complaints."""
    return sketches.find_frequent_locations(_read_complaints(spark, data_dir))
