"""Tests for density clustering, incident grouping and connected components against brute force."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from civitally import settings
from civitally.analytics.clusters import find_density_clusters, group_into_incidents
from civitally.operators.components import connected_components
from civitally.queries import places
from civitally.sources.datasets import read_dataset
from tests.helpers import INF, NAN, NOON, complaint, complaints, collect_sorted_rows

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def filter_valid_coordinates(rows):
    return [
        row
        for row in rows
        if row[4] is not None
        and row[5] is not None
        and abs(row[4]) <= 90
        and abs(row[5]) <= 180
    ]


def build_adjacency_matrix(rows, radius_metres):
    """Return a boolean matrix marking row pairs within ``radius_metres`` by haversine distance."""
    lat, lon = (np.radians([row[index] for row in rows]) for index in (4, 5))
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= radius_metres


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def expected_clusters(rows, min_neighbours=5):
    rows = filter_valid_coordinates(rows)
    keys = np.array([row[0] for row in rows])
    adjacency = build_adjacency_matrix(rows, 150)
    is_core = adjacency.sum(axis=1) >= max(min_neighbours, len(rows) / 2000)
    edges = keys[np.argwhere(adjacency & is_core & is_core[:, None])].tolist()
    cluster_by_key = find_connected_components(keys[is_core].tolist(), edges)
    for index, key in enumerate(keys.tolist()):
        cluster_id = min(
            (cluster_by_key[k] for k in keys[adjacency[index] & is_core].tolist()),
            default=None,
        )
        yield key, (
            "core" if is_core[index] else "noise" if cluster_id is None else "border"
        ), cluster_id


def expected_incidents(rows):
    rows = [
        row
        for row in filter_valid_coordinates(rows)
        if row[1] is not None and row[2] is not None
    ]
    keys = np.array([row[0] for row in rows])
    times = np.array([row[1] for row in rows], dtype="datetime64[us]")
    complaint_types = np.array([row[2].lower() for row in rows])
    adjacency = build_adjacency_matrix(rows, 100) & (
        complaint_types[:, None] == complaint_types
    )
    adjacency &= abs(times[:, None] - times) <= np.timedelta64(60, "m")
    incident_by_key = find_connected_components(
        keys.tolist(), keys[np.argwhere(adjacency)].tolist()
    )
    incident_times = {}
    for row in rows:
        incident_times.setdefault(incident_by_key[row[0]], []).append(row[1])
    return [
        (
            key,
            incident_id,
            len(incident_times[incident_id]),
            min(incident_times[incident_id]),
        )
        for key, incident_id in incident_by_key.items()
    ]


def generate_point_clouds(seed, count, spread_metres, hours):
    """Generate point clouds in a city, at the North Pole, across the antimeridian and around (0, 0)."""
    rng = random.Random(seed)
    rows = []
    for key in rng.sample(range(-count, 10 * count), count):
        lat, lon = rng.choice(
            [(41.2, -38.2), (41.2, -38.19), (90, 0), (0, 180), (0, 0)]
        )
        if rng.random() > 1 / 3:
            lat += rng.gauss(0, spread_metres) * DEGREES_PER_METRE
            lon += (
                rng.uniform(-180, 180)
                if lat > 89
                else rng.gauss(0, spread_metres) * DEGREES_PER_METRE
            )
        point = min(lat, 180 - lat), (lon + 180) % 360 - 180
        created = datetime(2025, 3, 9) + timedelta(
            minutes=5 * rng.randrange(12 * hours)
        )
        rows.append(
            complaint(
                key, created, rng.choice(["Noise", "NOISE", "noise "]), "", *point
            )
        )
    edge_case_points = [
        (None, 1.0),
        (NAN, NAN),
        (91.0, 0.0),
        (0.0, INF),
        (-0.0, -0.0),
        (0.0, 180.0),
    ]
    rows += [
        complaint(-count - n, lat=y, lon=x)
        for n, (y, x) in enumerate(edge_case_points, 1)
    ]
    rows += [complaint(2**63 - 1, created=None), complaint(-(2**63), kind=None)]
    return [
        (*row[:4], *(x if x is None else float(x) for x in row[4:])) for row in rows
    ]


@pytest.fixture(params=["default limits", "tiny limits"])
def limits(request, configure):
    """Use default limits, or tiny ones that force splitting, salting and many tasks on small inputs."""
    if request.param == "tiny limits":
        configure(settings.COMPARISONS_PER_PAIR.key, 3)
        configure(settings.BROADCAST_ROWS.key, 0)
        configure(settings.HOT_KEY_ROWS.key, 60)
        configure(settings.EDGES_PER_TASK.key, 60)


def test_density_clusters_match_brute_force(spark, limits):
    rows = generate_point_clouds(seed=1, count=1800, spread_metres=330, hours=1)
    expected = collect_sorted_rows(expected_clusters(rows, min_neighbours=12))

    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        collect_sorted_rows(
            find_density_clusters(complaints(spark, rows), min_neighbours=12)
        )
        == expected
    )


def test_incidents_match_brute_force(spark, limits):
    rows = generate_point_clouds(seed=2, count=2400, spread_metres=130, hours=4)

    assert collect_sorted_rows(
        group_into_incidents(complaints(spark, rows))
    ) == collect_sorted_rows(expected_incidents(rows))


def test_clusters_and_incidents_match_brute_force_on_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_dataset(spark, data_dir, "complaints").collect()

    result_df = places.location_density_clusters(spark, data_dir)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_clusters(rows)
    )
    assert collect_sorted_rows(
        places.incident_groups(spark, data_dir)
    ) == collect_sorted_rows(expected_incidents(rows))


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    def make_row(key, offset_metres):
        return complaint(key, lat=41 + offset_metres * DEGREES_PER_METRE)

    rows = [make_row(1, 0), make_row(30, -140), make_row(20, 140), make_row(2, 900)]
    rows += [make_row(key, -280) for key in (31, 32, 33)] + [
        make_row(key, 280) for key in (10, 11, 12)
    ]

    # With 10 complaints and complaints_per_neighbour=2, a core point needs 5 neighbours.
    result_df = find_density_clusters(
        complaints(spark, rows), min_neighbours=1, complaints_per_neighbour=2
    )

    assignments = {
        key: (role, cluster_id) for key, role, cluster_id in result_df.collect()
    }
    assert assignments[1] == ("border", 20)
    assert (assignments[20], assignments[33], assignments[2]) == (
        ("core", 20),
        ("border", 30),
        ("noise", None),
    )


def test_incident_grouping_is_transitive_within_time_and_distance_thresholds(spark):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    chain = [
        complaint(500 - n, NOON + n * hour, lat=41 + 99.99 * n * DEGREES_PER_METRE)
        for n in range(300)
    ]
    too_early = complaint(1, NOON - hour - microsecond, lat=41.0)
    too_far = complaint(2, NOON + microsecond, lat=41 - 100.01 * DEGREES_PER_METRE)

    actual = group_into_incidents(
        complaints(spark, [*chain, too_early, too_far])
    ).collect()

    assert {(row.incident_id, row.reports) for row in actual} == {
        (201, 300),
        (1, 1),
        (2, 1),
    }


def test_connected_components_of_path_star_and_random_graphs_across_tasks(
    spark, configure
):
    configure(settings.EDGES_PER_TASK.key, 400)
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(10_000, 11_000), 1000)
    edges = [(n, n + 1) for n in range(1000)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(30_000, n) for n in range(20_000, 21_000)]
    edges += [(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(600)]
    edges += [(7, 7), (7, 8), (50_000, 50_000)]

    result_df = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )

    nodes = {node for edge in edges for node in edge}
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        find_connected_components(nodes, edges).items()
    )
