"""Test the generic operators against brute-force references on random inputs."""

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.operators.clustering import k_means
from rainfare.operators.graphs import page_rank, shortest_paths
from rainfare.operators.intervals import daily_peak_overlap
from rainfare.operators.ranks import (
    SORT_LIMIT,
    sample_bottom_k,
    compute_medians,
    materialize_value_counts,
)
from rainfare.operators.regression import fit_least_squares
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import parse_datetime, create_dataframe, to_sorted_tuples


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 20])
def test_medians_are_exact(spark, sort_limit):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 50) for _ in range(500)],
        "one": [4.0],
        "far apart": [-1e300, 1e300],
        "ties": [float(rng.randrange(3)) for _ in range(200)],
        "one bucket": [7 + rng.random() * 1e-9 for _ in range(101)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts = materialize_value_counts(
        create_dataframe(spark, "key string, x double", rows), ["key"], F.col("x")
    )
    assert {
        row[0]: row[1:]
        for row in compute_medians(counts, ["key"], sort_limit).collect()
    } == {
        key: (len(values), statistics.median_low(values), statistics.median(values))
        for key, values in groups.items()
    }


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 20])
def test_bottom_k_sampling_handles_ties(spark, sort_limit):
    rng = random.Random(2)
    sort_keys = [rng.getrandbits(64) - 2**63 for _ in range(40)] + list(range(60))
    rows = [(rng.choice(["a", None]), rng.choice(sort_keys), n) for n in range(400)]
    df = create_dataframe(spark, "key string, ticket long, n long", rows)
    sample_df = sample_bottom_k(df, ["key"], lambda n: F.floor(n / 2), sort_limit)
    groups = [sorted(row[1:] for row in rows if row[0] == key) for key in ("a", None)]
    expected = [row for group in groups for row in group[: len(group) // 2]]
    assert to_sorted_tuples(sample_df, "ticket", "n") == sorted(expected)


def test_peak_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    starts = [
        parse_datetime("2023-03-11 23:00") + dt.timedelta(seconds=20 * n)
        for n in range(9)
    ]
    starts += [
        start + dt.timedelta(hours=hours) for start in starts for hours in (3.5, 72)
    ]
    intervals = [
        (start, start + dt.timedelta(seconds=rng.choice([1e-6, 20, 40, 9000, 250_000])))
        for start in rng.choices(starts, k=150)
    ]
    expected = []
    for day in {start.date() for start, _ in intervals}:
        day_starts = sorted(start for start, _ in intervals if start.date() == day)
        overlaps = {ts: sum(a <= ts < b for a, b in intervals) for ts in day_starts}
        expected.append(
            (
                day,
                len(day_starts),
                max(overlaps.values()),
                max(day_starts, key=overlaps.get),
            )
        )
    peaks = daily_peak_overlap(
        create_dataframe(spark, "a timestamp_ntz, b timestamp_ntz", intervals), "a", "b"
    )
    assert to_sorted_tuples(peaks) == sorted(expected)


def test_page_rank_handles_cycles_dangling_nodes_and_disconnected_components(spark):
    edges = [(1, 2, 5), (2, 1, 1), (3, 1, 2), (3, 4, 6), (5, 5, 9), (-6, 7, 1)]
    graph = create_dataframe(spark, "origin long, target long, weight long", edges)
    ranks = page_rank(graph)
    assert dict(to_sorted_tuples(ranks, "node", "rank")) == pytest.approx(
        brute_force.exact_page_rank(edges), abs=1e-9
    )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [(n, n + 1, 10) for n in range(9)] + [
        (0, 2, 20),
        (3, 6, 31),
        (9, 4, 1),
        (20, 21, 5),
    ]
    paths = shortest_paths(
        create_dataframe(spark, "origin long, target long, cost long", edges)
    )
    assert to_sorted_tuples(paths) == brute_force.paths(edges)


def test_k_means_finds_optimal_clustering_on_small_input(spark):
    points = np.random.default_rng(4).random((9, 2))
    df = create_dataframe(
        spark, "id long, vector array<double>", enumerate(points.tolist())
    )
    min_wcss = min(
        brute_force.within_cluster_sum_of_squares(points, np.array((0, *labels)))
        for labels in itertools.product(range(3), repeat=8)
    )
    assignments = k_means(df, k=3, dimensions=2).collect()
    assert sum(row.squared_distance for row in assignments) == pytest.approx(min_wcss)


def test_k_means_handles_fewer_distinct_points_than_k(spark):
    vectors = [[0.1, 0.9]] * 7 + [[0.3, 0.7]] * 3
    df = create_dataframe(spark, "id long, vector array<double>", enumerate(vectors))
    sizes = k_means(df, k=4, dimensions=2).groupBy("cluster").count()
    assert to_sorted_tuples(sizes, "count") == [(3,), (7,)]


def test_least_squares_distinguishes_unique_and_degenerate_fits(spark):
    df = spark.range(50).selectExpr(
        "id * 0.1d AS x", "sqrt(id) AS z", "3 - id * 0.7d AS twin", "0.1d AS flat"
    )
    df = df.withColumn("y", 2 + 3 * F.col("x") - F.col("z"))
    exact_fit = fit_least_squares(df, "y", ["x", "z"])
    assert_same_rows(
        [(exact_fit.intercept, *exact_fit.slopes, exact_fit.r_squared)],
        [(2.0, 3.0, -1.0, 1.0)],
    )
    assert fit_least_squares(df, "y", ["x", "twin"]).intercept is None
    assert fit_least_squares(df, "y", ["x", "flat"]).intercept is None
    constant_fit = fit_least_squares(df, "flat", ["x"])
    assert (constant_fit.slopes, constant_fit.r_squared, constant_fit.rmse) == (
        (0.0,),
        None,
        0.0,
    )
