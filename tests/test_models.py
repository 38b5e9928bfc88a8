"""Test forecast accuracy on held-out data and compare fitted models with reference solutions."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.models.durations import predict_durations, trip_duration_model
from rainfare.models.fares import fare_weather_regression
from rainfare.models.forecasts import (
    daily_revenue_forecast,
    forecast_revenue,
    forecast_zone_hours,
    zone_hour_demand_forecast,
)
from rainfare.models.zone_clusters import zone_demand_clusters
from rainfare.schemas import DROPOFF, PICKUP
from rainfare.sources.inputs import open_inputs
from rainfare.storage.reports import load_latest_report
from tests import brute_force, odd_tables
from tests.compare import assert_same_rows, select
from tests.rows import to_sorted_tuples

TRAIN_PERIOD_FILTER = "pickup_date BETWEEN '2023-01-01' AND '2023-05-31'"
TEST_PERIOD_FILTER = "pickup_date BETWEEN '2023-06-01' AND '2023-06-30'"
VALID_DURATION_FILTER = "seconds BETWEEN 60 AND 10800"


def test_revenue_forecast_beats_mean_baseline(spark, city_dir):
    inputs = open_inputs(spark, city_dir)
    result = forecast_revenue(inputs.clean_trips, inputs.weather_days)
    rows = result.predictions.collect()
    actual = select(
        city_dir,
        f"SELECT pickup_date, revenue FROM city_days WHERE {TEST_PERIOD_FILTER}",
    )
    ((train_mean,),) = select(
        city_dir, f"SELECT avg(revenue) FROM city_days WHERE {TRAIN_PERIOD_FILTER}"
    )

    assert_same_rows([row[:2] for row in rows], actual)
    assert result.model_error == pytest.approx(
        np.mean([abs(row[1] - row[2]) for row in rows])
    )
    assert result.baseline_error == pytest.approx(
        np.mean([abs(row[1] - train_mean) for row in rows])
    )
    assert result.model_error <= 0.5 * result.baseline_error


def test_zone_forecast_beats_per_zone_mean_baseline(spark, city_dir):
    inputs = open_inputs(spark, city_dir)
    result = forecast_zone_hours(inputs.clean_trips, inputs.zones, inputs.weather_days)
    sql = f"""SELECT pulocationid, pickup_date, pickup_hour, count(*)
              FROM facts SEMI JOIN zones ON locationid = pulocationid WHERE {TEST_PERIOD_FILTER} GROUP BY ALL"""
    observed_df = result.predictions.filter("actual_trips > 0").drop("predicted_trips")

    assert_same_rows(observed_df.collect(), select(city_dir, sql))
    assert result.predictions.count() == inputs.zones.count() * 30 * 24
    assert result.model_error <= 0.9 * result.baseline_error


def test_zone_forecast_beats_baseline_by_wider_margin_with_more_data(spark, tmp_path):
    zone_hour_demand_forecast(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", str(tmp_path)
    )
    metrics = load_latest_report(spark, str(tmp_path), "zone_hour_demand_forecast")
    assert metrics["model_error"] <= 0.7 * metrics["baseline_error"]


def test_duration_model_beats_mean_baseline(spark, city_dir):
    inputs = open_inputs(spark, city_dir)
    result = predict_durations(inputs.clean_trips, inputs.zones, inputs.weather_days)
    sql = f"""SELECT {PICKUP}, pulocationid, dolocationid, trip_distance, seconds / 60
              FROM facts WHERE {TEST_PERIOD_FILTER} AND {VALID_DURATION_FILTER}"""

    assert_same_rows(
        result.predictions.drop("predicted_minutes").collect(), select(city_dir, sql)
    )
    assert result.model_error <= 0.3 * result.baseline_error


def test_predictions_are_finite_and_non_negative_on_edge_case_data(spark, odd_dir):
    ((june_trip_count,),) = select(
        odd_dir,
        f"SELECT count(*) FROM facts WHERE {TEST_PERIOD_FILTER} AND {VALID_DURATION_FILTER}",
    )
    expected_counts = {
        daily_revenue_forecast: 30,
        zone_hour_demand_forecast: len(odd_tables.ZONES) * 30 * 24,
        trip_duration_model: june_trip_count,
    }
    for query, expected_count in expected_counts.items():
        predictions = [row[-1] for row in query(spark, odd_dir).collect()]
        assert len(predictions) == expected_count
        assert all(0 <= value < math.inf for value in predictions)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir):
    inputs = open_inputs(spark, odd_dir)
    clean_df = inputs.clean_trips
    lookups = (inputs.zones, inputs.weather_days)
    is_train = F.to_date(PICKUP).between("2023-01-01", "2023-05-31")

    def with_held_out_duration(minutes):
        new_dropoff = F.col(PICKUP) + F.lit(dt.timedelta(minutes=minutes))
        return clean_df.withColumn(
            DROPOFF, F.when(is_train, F.col(DROPOFF)).otherwise(new_dropoff)
        )

    def collect_predictions(result):
        return to_sorted_tuples(result.predictions.drop(result.predictions.columns[-2]))

    result_pairs = [
        [
            forecast_revenue(trips, lookups[1])
            for trips in (clean_df, clean_df.filter(is_train))
        ],
        [
            forecast_zone_hours(trips, *lookups)
            for trips in (clean_df, clean_df.filter(is_train))
        ],
        [
            predict_durations(trips, *lookups)
            for trips in (with_held_out_duration(5), with_held_out_duration(90))
        ],
    ]
    for left, right in result_pairs:
        assert collect_predictions(left) == collect_predictions(right)


def test_fare_regression_matches_numpy_least_squares(spark, data_dir):
    sql = f"""SELECT 1.0::DOUBLE, trip_distance, seconds / 60, precip, temp_max, fare_amount
              FROM facts WHERE ratecodeid = 1 AND trip_distance <= 100 AND {VALID_DURATION_FILTER}
              AND precip + temp_max IS NOT NULL"""
    data = np.array(select(data_dir, sql))
    coefficients, (rss,), *_ = np.linalg.lstsq(data[:, :-1], data[:, -1])
    mse = rss / len(data)
    expected = [len(data), *coefficients, 1 - mse / data[:, -1].var(), math.sqrt(mse)]
    assert list(fare_weather_regression(spark, data_dir).first()) == pytest.approx(
        expected
    )


def test_zone_clusters_converge_near_best_of_random_restarts(spark, data_dir):
    sql = """SELECT pulocationid, list(pickup_hour) FROM facts
             WHERE pulocationid + pickup_hour IS NOT NULL GROUP BY 1 HAVING count(*) >= 30"""
    hours_by_zone = dict(sorted(select(data_dir, sql)))
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_zone.values()
        ]
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    def compute_k_means_wcss(seed):
        initial_centroids = np.random.default_rng(seed).permutation(profiles)[:4]
        labels = (
            ((profiles[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return brute_force.within_cluster_sum_of_squares(profiles, labels)

    zones, counts, labels, squared_distances = zip(
        *to_sorted_tuples(zone_demand_clusters(spark, data_dir))
    )
    assert dict(zip(zones, counts)) == {
        zone: len(hours) for zone, hours in hours_by_zone.items()
    }
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    assert list(compute_squared_distances(np.array(labels)).argmin(axis=1) + 1) == list(
        labels
    )
    assert squared_distances == pytest.approx(
        compute_squared_distances(np.array(labels)).min(axis=1)
    )
    assert sum(squared_distances) <= 1.05 * min(map(compute_k_means_wcss, range(200)))
