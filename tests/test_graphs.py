"""Check connected components, fuzzy matching and proximity search against brute force, using tiny chunks and tiles."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from starloom.operators.components import connected_components
from starloom.operators.proximity import with_nearby_component, with_nearby_totals
from starloom.operators.spelling import with_spelling_component
from starloom.operators.tiles import (
    TileSearch,
    chord_length,
    with_cartesian_coordinates,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    linked_groups,
    pairwise_haversine_metres,
    is_one_edit_apart,
)

PLACE_SCHEMA = "id int, latitude double, longitude double, kind string, price double"


def assert_components(components_df, expected):
    nodes_by_component = defaultdict(list)
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_connected_components_handles_long_chain_hub_and_random_edges(large_scale):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1500)] + [
        (2000, leaf) for leaf in range(2000, 2600)
    ]
    edges += [
        (rng.randrange(3000, 3900), rng.randrange(3000, 3900)) for _ in range(400)
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        make_df(large_scale, edges, "a int, b int"), chunk_edges=100
    )
    assert_components(
        components_df, linked_groups({node for edge in edges for node in edge}, edges)
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(make_df(spark, [], "a string, b string")).collect() == []
    )


def test_spelling_components_link_only_at_edit_distance_one(spark):
    rng = random.Random(4)
    rows = {
        (rng.choice("AB"), "".join(rng.choices('abc😀"', k=rng.randint(2, 6))))
        for _ in range(400)
    }
    edges = [
        (left, right)
        for left, right in combinations(rows, 2)
        if left[0] == right[0]
        and min(len(left[1]), len(right[1])) >= 4
        and is_one_edit_apart(left[1], right[1])
    ]
    components_df = with_spelling_component(
        make_df(spark, rows, "brand string, model string"), "model", ["brand"], 4
    )
    assert_components(
        components_df.selectExpr("struct(brand, model)", "component"),
        linked_groups(rows, edges),
    )


@pytest.fixture(scope="module")
def places():
    """Generate a dense cluster inside a sparser one, plus antimeridian, polar and duplicate coordinates."""
    rng = np.random.default_rng(5)
    clusters = [
        (48, 11, 0.0002, 200),
        (48, 11, 0.005, 300),
        (-17, 180, 0.004, 150),
        (0, 0, 0, 30),
    ]
    coordinates = [
        rng.normal((lat, lon), stddev, (count, 2))
        for lat, lon, stddev, count in clusters
    ]
    coordinates.append(
        np.column_stack([90 - rng.uniform(0, 0.008, 60), rng.uniform(-180, 180, 60)])
    )
    return [
        (
            key,
            lat,
            (lon + 180) % 360 - 180,
            "flat" if key % 4 else None,
            float(rng.integers(1, 500)),
        )
        for key, (lat, lon) in enumerate(np.concatenate(coordinates).tolist())
    ]


def test_nearby_totals_match_brute_force(spark, places):
    ids, latitudes, longitudes, kinds, prices = map(np.array, zip(*places, strict=True))
    is_neighbour = (
        (pairwise_haversine_metres(latitudes, longitudes) <= 500)
        & np.equal.outer(kinds, kinds)
        & np.not_equal.outer(ids, ids)
    )
    totals_df = with_nearby_totals(
        make_df(spark, places, PLACE_SCHEMA), 500, "price", ["kind"], tile_points=2
    )
    expected = zip(
        ids.tolist(),
        is_neighbour.sum(1).tolist(),
        (is_neighbour @ prices).tolist(),
        strict=True,
    )
    assert_rows_equal(totals_df.select("id", "nearby_rows", "nearby_total"), expected)


def test_nearby_totals_avoid_precision_loss_from_large_colocated_value(spark):
    df = make_df(
        spark, [(1, 5.0, 5.0, "flat", 1e18), (2, 5.0, 5.0, "flat", 50.0)], PLACE_SCHEMA
    )
    assert_rows_equal(
        with_nearby_totals(df, 500, "price").select("id", "nearby_total"),
        [(1, 50.0), (2, 1e18)],
    )


def test_spatial_clusters_match_brute_force(spark, places):
    ids, latitudes, longitudes, *_ = zip(*places, strict=True)
    edges = np.argwhere(
        pairwise_haversine_metres(latitudes, longitudes) <= 100
    ).tolist()
    components_df = with_nearby_component(
        make_df(spark, places, PLACE_SCHEMA), 100, tile_points=2
    )
    assert_components(
        components_df.select("id", "component"), linked_groups(ids, edges)
    )


def test_dense_cluster_uses_tile_aggregates_instead_of_pairwise_comparisons(
    spark, places
):
    dense_cluster_df = with_cartesian_coordinates(
        make_df(spark, places[:200], PLACE_SCHEMA)
    )
    search = TileSearch(
        dense_cluster_df, chord_length(500), {"price": "sum"}, (), tile_points=2
    )
    assert (
        search.open_pairs.selectExpr("sum(size(a) * size(b))").first()[0] < 200**2 / 10
    )
