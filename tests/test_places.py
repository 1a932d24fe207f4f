"""Tests for geospatial analytics: districts, service zones, patrols, sampling and sketches."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import floor, hour

from civitally import settings
from civitally.analytics import maps, sketches
from civitally.analytics.patrols import plan_patrols
from civitally.analytics.zones import build_service_zones
from civitally.functions.clock import Days, weekday
from civitally.models.staging import stage
from civitally.operators.polygons import assign_districts
from civitally.queries import places
from civitally.queries.defaults import STUDY_AREA
from civitally.sources.datasets import DATASETS, read_dataset
from tests.helpers import (
    NAN,
    NOON,
    complaint,
    complaints,
    get_physical_plan,
    collect_sorted_rows,
)

INVALID_LOCATION_ROWS = [
    complaint(-1, lat=None),
    complaint(-2, lon=NAN),
    complaint(-3, lat=90.5),
]


def ring_contains_point(ring, y, x):
    edges = zip(ring, ring[1:] + ring[:1])
    crossings = [
        x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (y1, x1), (y2, x2) in edges
        if (y1 > y) != (y2 > y)
    ]
    return sum(crossing < x for crossing in crossings) % 2 == 1


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_self_intersecting_and_overlapping_polygons_match_brute_force(
    spark, configure, broadcast_rows
):
    configure(settings.BROADCAST_ROWS.key, broadcast_rows)
    configure(settings.HOT_KEY_ROWS.key, 100)
    rng = random.Random(6)

    def jitter(y, x, max_offset):
        return y + rng.uniform(-max_offset, max_offset), x + rng.uniform(
            -max_offset, max_offset
        )

    centres = [jitter(0, 0, 10) for _ in range(25)]
    rings = [
        [jitter(*centre, 3) for _ in range(rng.randrange(3, 30))] for centre in centres
    ]
    rings.append([(-1e9, 5.0), (1e9, 5.0), (0.0, 1e9)])
    points = [jitter(0, 0, 16) for _ in range(1500)] + [centres[0]] * 700
    points += [(y, x - 0.1) for ring in rings[:5] for y, x in ring]
    rows = [complaint(key, lat=y, lon=x) for key, (y, x) in enumerate(points)]
    districts = [(district_id, "", 1, ring) for district_id, ring in enumerate(rings)]

    assigned_df = assign_districts(
        complaints(spark, rows), spark.createDataFrame(districts, DATASETS["districts"])
    )

    assert collect_sorted_rows(
        assigned_df.select("unique_key", "district_id")
    ) == collect_sorted_rows(
        (
            key,
            next(
                (
                    district_id
                    for district_id, ring in enumerate(rings)
                    if ring_contains_point(ring, *point)
                ),
                None,
            ),
        )
        for key, point in enumerate(points)
    )


@pytest.mark.parametrize("query", [places.district_assignment, places.location_zones])
def test_district_and_zone_assignment_avoid_shuffle(spark, data_root, query):
    assert "hashpartitioning" not in get_physical_plan(
        query(spark, str(data_root / "sf0.001"))
    )


def generate_zone_points(shape):
    rng = random.Random(7)
    if shape == "spread with a hot point":
        scattered_points = [
            (rng.uniform(41, 41.375), rng.triangular(-38.5, -38)) for _ in range(2000)
        ]
        return scattered_points + [(41.1, -38.1)] * 1000
    count = {"one tight cloud": 300, "twenty points": 20, "seven points": 7}[shape]
    return [(rng.gauss(41.2, 1e-4), rng.gauss(-38.25, 1e-4)) for _ in range(count)] * 3


@pytest.mark.parametrize(
    "shape",
    ["spread with a hot point", "one tight cloud", "twenty points", "seven points"],
)
def test_zones_are_non_empty_converged_and_no_worse_than_grid_baseline(spark, shape):
    points = generate_zone_points(shape)
    rows = [complaint(key, lat=y, lon=x) for key, (y, x) in enumerate(points)]

    zoned_df = build_service_zones(
        complaints(spark, rows + INVALID_LOCATION_ROWS), STUDY_AREA
    ).orderBy("unique_key")

    actual = np.array(zoned_df.collect())
    coords = np.array(points) * [1, 0.75]
    zone_ids = actual[:, 1]
    centroids = actual[:, 2:] * [1, 0.75]

    def compute_inertia(labels):
        clusters = (coords[labels == label] for label in set(labels))
        return sum(
            ((cluster - cluster[0]).var(axis=0) * len(cluster)).sum()
            for cluster in clusters
        )

    assigned_sq_dist = ((coords - centroids) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((coords[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    grid_cell_ids = np.floor(
        (np.array(points) - [41, -38.5]) / [0.375 / 4, 0.5 / 5]
    ) @ [5, 1]
    assert set(zone_ids) == set(range(min(20, len(set(points)))))
    assert np.allclose(assigned_sq_dist, nearest_sq_dist, rtol=1e-6, atol=0)
    assert 0.99 * assigned_sq_dist.sum() <= compute_inertia(zone_ids)
    assert assigned_sq_dist.sum() <= compute_inertia(grid_cell_ids)


def test_stratified_sample_is_uniform_weighted_and_independent_of_row_order(spark):
    type_counts = {"Noise": 6000, None: 201, "Rats": 3}
    complaint_types = [
        kind for kind, count in type_counts.items() for _ in range(count)
    ]
    rows = [
        complaint(key, kind=kind) for key, kind in enumerate(complaint_types)
    ] + INVALID_LOCATION_ROWS

    sample = collect_sorted_rows(maps.sample_per_type(complaints(spark, rows)))

    assert Counter((row[1], row[4]) for row in sample) == {
        ("noise", 30.0): 200,
        (None, 1.005): 200,
        ("rats", 1.0): 3,
    }
    assert len({row[0] for row in sample}) == len(sample)
    assert 75 <= sum(row[0] < 3000 for row in sample) <= 125
    assert (
        collect_sorted_rows(
            maps.sample_per_type(complaints(spark, rows[::-1]).repartition(3))
        )
        == sample
    )


def test_distinct_locations_are_within_tolerance_and_not_double_counted_across_months(
    spark,
):
    june = NOON + timedelta(days=30)
    rows = [complaint(n, NOON, lat=n / 1000) for n in range(20_000)]
    rows += [complaint(n, june, "NOISE", lat=n / 1000) for n in range(10_000, 25_000)]
    rows += [
        complaint(0, june, None, lat=zero) for zero in (0.0, -0.0)
    ] + INVALID_LOCATION_ROWS

    estimates = sketches.distinct_locations(stage(complaints(spark, rows))).collect()

    assert {row[:3]: row[3] for row in estimates} == {
        ("noise", date(2025, 5, 1), 20_000): pytest.approx(20_000, rel=0.03),
        ("noise", date(2025, 6, 1), 15_000): pytest.approx(15_000, rel=0.03),
        ("noise", None, 35_000): pytest.approx(25_000, rel=0.03),
        (None, date(2025, 6, 1), 2): 1,
        (None, None, 2): 1,
    }


def test_frequent_locations_are_exactly_those_meeting_min_support(spark):
    latitudes = [50.0] * 3000 + [0.0] * 5 + [-0.0] * 5 + [60.0] * 9
    latitudes += [n / 1000 for n in range(1, 10_001 - len(latitudes))]
    rows = [complaint(key, lat=latitude) for key, latitude in enumerate(latitudes)]

    frequent_df = sketches.find_frequent_locations(
        complaints(spark, rows + INVALID_LOCATION_ROWS)
    )

    assert sorted(frequent_df.collect()) == [
        (0.0, -38.2, 10, 10_000),
        (50.0, -38.2, 3000, 10_000),
    ]


def test_uniform_density_has_no_hotspots(spark):
    cells = [(41 + y / 16, -38.5 + x / 16) for y in range(6) for x in range(8)]
    df = complaints(spark, [complaint(1, lat=y, lon=x) for y, x in cells])

    assert maps.find_hotspots(df, STUDY_AREA, cells_per_degree=16).collect() == []


def test_patrols_are_allocated_by_deduplicated_calls(spark):
    def make_square(west):
        return [(0.0, west), (0.0, west + 1), (1.0, west + 1), (1.0, west)]

    districts = [(1, "West", 1, make_square(0.0)), (2, "East", 1, make_square(1.0))]
    monday = datetime(2025, 5, 5, 9)
    rows = [complaint(1, monday, lat=0.5, lon=0.5)] * 500 + [
        complaint(2, monday),
        *INVALID_LOCATION_ROWS,
    ]
    rows += [
        complaint(3, monday + timedelta(hours=n), lat=0.5, lon=1.5) for n in range(2)
    ]
    rows += [complaint(4, monday, lat=0.9, lon=1.9)]

    patrol_plan_df = plan_patrols(
        complaints(spark, rows),
        spark.createDataFrame(districts, DATASETS["districts"]),
        Days.ending(monday.date(), 7),
        patrols_per_shift=7,
    )

    assert collect_sorted_rows(patrol_plan_df) == [
        (1, 8, 16, 1, "West", 2, 1.0, 0.25, 0.5, 0.5),
        (1, 8, 16, 2, "East", 5, 3.0, 0.75, 0.5, 1.5),
    ]


def test_patrol_plan_coverage_beats_random_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    complaints_df, districts_df = (
        read_dataset(spark, data_dir, name) for name in ("complaints", "districts")
    )
    holdout_df = complaints_df.filter(
        Days(date(2025, 3, 1), date(2025, 5, 31)).has_time()
    )
    slot_columns = (
        weekday("created_date"),
        floor(hour("created_date") / 8) * 8,
        "district_id",
    )
    calls = (
        assign_districts(holdout_df, districts_df)
        .select(*slot_columns)
        .dropna()
        .collect()
    )

    patrol_plan = plan_patrols(
        complaints_df, districts_df, Days(date(2024, 1, 1), date(2025, 2, 28))
    ).collect()

    patrols_per_shift = defaultdict(int)
    for row in patrol_plan:
        patrols_per_shift[row.weekday, row.start_hour] += row.patrols
    assert list(patrols_per_shift.values()) == [40] * 21
    staffed_slots = {
        (row.weekday, row.start_hour, row.district_id) for row in patrol_plan
    }
    baseline_coverage = len(staffed_slots) / (21 * districts_df.count())
    assert (
        sum(tuple(call) in staffed_slots for call in calls) / len(calls)
        > 1.3 * baseline_coverage
    )
    assert all(math.isfinite(row.post_latitude) for row in patrol_plan)
