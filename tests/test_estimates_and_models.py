"""Validate approximations against exact results and trained models against held-out data."""

import math
from statistics import mean

import numpy as np
import pytest
from starloom.plans.registry.model import STAR
from starloom.plans.rentals.learning import listing_price_model
from tests.odd_rows import LISTING
from tests.support import assert_rows_equal, jobs, stated, to_tuples, write_raw_tables


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def staged(data_dir):
    return stated(data_dir, "stage_registrations")


def test_held_out_prices_do_not_leak_into_predictions(spark, tmp_path):
    def predict_prices(held_out_price):
        rows = [
            LISTING
            | {
                "id": key,
                "accommodates": str(key % 7),
                "price": str(20 + key) if key % 5 else held_out_price,
            }
            for key in range(30)
        ]
        folder = write_raw_tables(
            tmp_path / held_out_price, rental_listings=[*rows, {"id": 99, "host_id": 1}]
        )
        return (
            listing_price_model(spark, folder).select("id", "predicted_price").collect()
        )

    assert_rows_equal(predict_prices("1"), predict_prices("90000"))


def _within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


@jobs("listing_segments")
def test_segment_inertia_is_close_to_best_kmeans_restart(result):
    points = np.array(
        [(math.log(price), *sizes) for _, price, *sizes, _ in to_tuples(result)]
    )
    points = (points - points.mean(0)) / points.std(0)
    rng, inertias = np.random.default_rng(0), []
    for _ in range(60):
        centroids = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        inertias.append(_within_cluster_sum_of_squares(points, labels))
    assert set(result["segment"].to_pylist()) == set(range(8))
    assert _within_cluster_sum_of_squares(
        points, result["segment"].to_numpy()
    ) <= 1.2 * min(inertias)


def test_price_model_extrapolates_beyond_training_range(spark, tmp_path):
    capacities = {key: 1 + key % 7 for key in range(1, 300)} | {500: 40}
    rows = [
        LISTING | {"id": key, "accommodates": str(n), "price": f"${30 * (n + 1)}"}
        for key, n in capacities.items()
    ]
    predictions_df = listing_price_model(
        spark, write_raw_tables(tmp_path, rental_listings=rows)
    )
    assert predictions_df.filter("id = 500").first().predicted_price == pytest.approx(
        1230, rel=0.2
    )
