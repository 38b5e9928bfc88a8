"""Test that quality checks catch bad data and sigma clipping matches a reference loop."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.quality import data_tests
from rainfare.quality.audits import quarantine_rejected_trips
from rainfare.quality.clipping import clip_measures, iterative_sigma_clipping
from rainfare.quality.outliers import count_flags, flag_outliers
from rainfare.quality.reconciliation import ReconciliationError, reconcile_stages
from rainfare.schemas import TRIPS, WEATHER_DAYS, ZONES
from tests.compare import assert_same_rows, select
from tests.rows import NAN, create_dataframe, trip, to_sorted_tuples


def clip_in_a_loop(name, values):
    inliers, iterations = np.array(values), 0
    while iterations < 20 and inliers.min() < inliers.max():
        in_bounds = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if in_bounds.all():
            break
        inliers = inliers[in_bounds]
        iterations = iterations + 1
    stddev = float(inliers.std(ddof=1)) if len(inliers) > 1 else None
    stats = float(inliers.mean()), stddev, float(inliers.min()), float(inliers.max())
    return name, iterations, len(inliers), len(values) - len(inliers), *stats


def test_sigma_clipping_matches_reference(spark, data_dir):
    sql = "SELECT trip_distance, fare_amount, fare_amount / trip_distance FROM clean"
    names = ("trip_distance", "fare_amount", "fare_per_mile")
    expected = map(clip_in_a_loop, names, zip(*select(data_dir, sql)))
    assert_same_rows(iterative_sigma_clipping(spark, data_dir).collect(), expected)


def test_sigma_clipping_matches_reference_on_edge_cases(spark):
    samples = {
        "single": [3.0],
        "constant": [0.1] * 30,
        "constant_after_a_cut": [0.1] * 30 + [1e15],
        "narrow_and_far_from_zero": [1e9 + n / 8 for n in range(40)] + [1e9 + 50],
        "signed": [n / 3 for n in range(-20, 20)] + [-500.0, 90.0],
        "never_settles": [1.0, 2.0] * 20 + [100.0**n for n in range(1, 26)],
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    measures = {name: F.when(F.col("name") == name, F.col("x")) for name in samples}
    clipped_df = clip_measures(
        create_dataframe(spark, "name string, x double", rows), measures
    )
    assert_same_rows(
        clipped_df.collect(), [clip_in_a_loop(*sample) for sample in samples.items()]
    )


def test_outliers_are_counted_per_measure_and_constants_are_not_flagged(spark):
    rows = [trip(trip_distance=0.1)] * 30 + [trip(trip_distance=0.1, fare_amount=500.0)]
    counts = count_flags(flag_outliers(create_dataframe(spark, TRIPS, rows)))
    assert {name: n for name, n in counts.items() if n} == {"fare_amount": 1}


def test_reconciliation_fails_on_join_fan_out(spark):
    zones = create_dataframe(spark, ZONES, [(1, "A"), (1, "B")])
    with pytest.raises(ReconciliationError, match=r"integrated .* \+1"):
        reconcile_stages(
            create_dataframe(spark, TRIPS, [trip()]),
            zones,
            create_dataframe(spark, WEATHER_DAYS, []),
        )


def test_valid_and_quarantined_counts_sum_to_raw_count(spark, tmp_path):
    rows = (
        [trip()] * 3
        + [trip(minutes=1)]
        + [trip(trip_distance=NAN, fare_amount=0.0)] * 2
    )
    valid_df, quarantine_df = quarantine_rejected_trips(
        create_dataframe(spark, TRIPS, rows), str(tmp_path)
    )
    assert valid_df.count() == 2
    assert to_sorted_tuples(quarantine_df, "reason", "removed_rows") == [
        ("bad_distance", 2),
        ("duplicate", 2),
    ]


def test_each_data_test_type_counts_failing_rows(spark):
    df = create_dataframe(
        spark,
        "key long, grade string",
        [(None, "LOW"), (None, "DAMP"), (7, None), (1,)],
    )
    tests = {
        "accepted": data_tests.accepted_values("grade", ["LOW"]),
        "filled": data_tests.not_null("key"),
        "known": data_tests.relationship(F.col("key"), spark.range(3), F.col("id")),
        "trivial": data_tests.expression_is_true(F.lit(True)),
        "unique": data_tests.unique("key"),
    }
    assert to_sorted_tuples(data_tests.run_tests(df, tests)) == [
        ("accepted", 4, 3, False),
        ("filled", 4, 2, False),
        ("known", 4, 1, False),
        ("trivial", 4, 0, True),
        ("unique", 4, 2, False),
    ]
