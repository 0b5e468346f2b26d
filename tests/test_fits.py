"""Tests for optimisers and sketches against brute force, since neither has a unique correct result."""

import math

import numpy as np
import pytest

from sunledger.functions import clustering, huber
from sunledger.functions.clustering import k_means
from sunledger.functions.huber import fit_huber
from sunledger.functions.numeric import NotConvergedError
from sunledger.operators import calibration, sketches
from sunledger.queries import audits, losses, models
from sunledger.queries.definitions import definition
from tests.comparison import run_sql
from tests.frames import MIDNIGHT, make_df, collect_sorted


def find_minimum(objective, low: float, high: float) -> float:
    """Return the minimum value of a unimodal function using golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    left = high - inv_phi * (high - low)
    right = low + inv_phi * (high - low)
    left_value = objective(left)
    right_value = objective(right)
    for _ in range(70):
        if left_value < right_value:
            high, right, right_value = right, left, left_value
            left = high - inv_phi * (high - low)
            left_value = objective(left)
        else:
            low, left, left_value = left, right, right_value
            right = low + inv_phi * (high - low)
            right_value = objective(right)
    return min(left_value, right_value)


def assert_minimizes_huber_loss(fit, x1, x2, y, delta):
    def loss(b1, b2):
        abs_residual = np.abs(y - b1 * x1 - b2 * x2)
        return np.where(
            abs_residual <= delta,
            abs_residual**2 / 2,
            delta * (abs_residual - delta / 2),
        ).mean()

    min_loss = find_minimum(
        lambda b2: find_minimum(lambda b1: loss(b1, b2), -1e6, 1e6), -1e4, 1e4
    )
    assert fit.n_rows == len(y)
    assert fit.mean_loss == pytest.approx(loss(fit.b1, fit.b2), rel=1e-9, abs=1e-12)
    assert fit.mean_loss <= min_loss * (1 + 1e-5) + 1e-10


def test_huber_fit_minimizes_loss_on_edge_cases(spark):
    rng = np.random.default_rng(0)
    cases = [
        # rows, temperature std, noise std, outlier fraction, delta
        (400, 12, 8, 0.3, 30),
        (400, 12, 8, 0.49, 0.03),
        (400, 12, 8, 0.3, 30_000),
        (50, 12, 0, 0, 30),
        (50, 0, 8, 0.3, 3),
        (50, 0.01, 8, 0.3, 3),
        (1, 12, 8, 0, 30),
        (2, 12, 8, 0.5, 30),
        *[(n_rows, 12, 200, 0.4, 0.5) for n_rows in range(3, 12)],
    ]
    groups = []
    for n_rows, temp_std, noise_std, outlier_fraction, delta in cases:
        x1 = rng.uniform(0.1, 1, n_rows)
        x2 = x1 * (10 + temp_std * rng.normal(size=n_rows))
        y = (1000 * x1 - 4 * x2) * np.where(
            rng.random(n_rows) < outlier_fraction, 0.5, 1
        )
        groups.append(
            (
                x1,
                x2,
                y + noise_std * rng.normal(size=n_rows),
                np.full(n_rows, float(delta)),
            )
        )
    rows = [(n, *point) for n, group in enumerate(groups) for point in zip(*group)]
    points = make_df(
        spark, "g bigint, x1 double, x2 double, y double, delta double", rows
    )
    for fit, group in zip(
        fit_huber(points, ["g"]).sort("g").collect(), groups, strict=True
    ):
        assert_minimizes_huber_loss(fit, *group)


def assert_optimal_calibration(result, samples):
    assert set(result.plant_id) == set(samples.plant_id)
    for plant, rows in samples.groupby("plant_id"):
        fitted = result[result.plant_id == plant].sort_values("source_key")
        _, inverter_idx, counts = np.unique(
            rows.source_key, return_inverse=True, return_counts=True
        )
        dc, irradiation, temperature = (
            rows[["dc_power", "irradiation", "module_temperature"]].to_numpy().T
        )

        def rmse(gamma, capacities=None):
            power_per_kwp = irradiation * (1 + gamma * (temperature - 25))
            if capacities is None:
                capacities = np.bincount(
                    inverter_idx, dc * power_per_kwp
                ) / np.bincount(inverter_idx, power_per_kwp**2)
            return math.sqrt(
                np.mean((dc - capacities[inverter_idx] * power_per_kwp) ** 2)
            )

        coarse_gamma = min(np.linspace(-0.01, 0, 501), key=rmse)
        min_rmse = find_minimum(
            rmse, max(coarse_gamma - 2e-5, -0.01), min(coarse_gamma + 2e-5, 0)
        )
        (gamma,), (reported_rmse,) = set(fitted.gamma), set(fitted.plant_rmse_kw)
        assert list(fitted.n_samples) == list(counts)
        assert -0.01 <= gamma <= 0
        assert reported_rmse == pytest.approx(
            rmse(gamma, fitted.capacity_kwp.to_numpy()), abs=1e-9
        )
        assert reported_rmse <= min_rmse * (1 + 1e-6) + 1e-7


def test_calibration_minimizes_rmse_on_edge_cases(any_spark):
    rng = np.random.default_rng(1)
    cases = [
        # samples per inverter, true gamma, temperature std, noise std
        (60, -0.00371, 12, 10),
        (60, -0.004531, 12, 0),
        (60, -0.009999, 30, 0),
        (60, 0.003, 12, 5),
        (60, -0.02, 8, 5),
        (60, -0.004, 0, 5),
        (60, -0.004, 70, 300),
        (1, -0.004, 12, 5),
        (2, -0.004, 12, 50),
    ]
    rows = []
    for plant, (n_samples, gamma, temp_std, noise_std) in enumerate(cases):
        for label, kwp in {"a": 1400, "b": 1000, "c": 30}.items():
            for irradiation, temperature in zip(
                rng.uniform(0.5, 1, n_samples), rng.normal(40, temp_std, n_samples)
            ):
                dc = abs(
                    kwp * irradiation * (1 + gamma * (temperature - 25))
                    + noise_std * rng.normal()
                )
                rows.append((plant, label, True, irradiation, temperature, dc))
    schema = (
        "plant_id bigint, source_key string, is_clean boolean, irradiation double, "
        "module_temperature double, dc_power double"
    )
    samples = make_df(any_spark, schema, rows)
    result = calibration.capacity_gamma_calibration(samples)
    assert_optimal_calibration(
        result.toArrow().to_pandas(), samples.toArrow().to_pandas()
    )


def test_calibration_uses_all_samples_with_non_null_temperature(spark, awkward_dir):
    clean_df = run_sql(definition("generation_clean"), awkward_dir).to_pandas()
    samples = clean_df.query("is_clean and irradiation >= 0.5 and dc_power > 0")
    result = models.capacity_gamma_calibration(spark, awkward_dir).toArrow().to_pandas()
    assert_optimal_calibration(result, samples.dropna(subset="module_temperature"))


def assert_k_means_converged(points, clusters, distances):
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert set(clusters) == {0, 1, 2}
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) != clusters) <= 0.01


def run_k_means(spark, points, n_partitions=1):
    points_df = make_df(spark, "n bigint, point array<double>", list(enumerate(points)))
    return collect_sorted(
        k_means(points_df.repartition(n_partitions), ["n"], 3),
        "n",
        "cluster_id",
        "distance",
    )


def test_k_means_recovers_true_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    true_labels = rng.choice(3, 600, p=[0.1, 0.8, 0.1])
    points = np.array([[0, 1], [1, 1], [2, 0]])[true_labels] + rng.normal(
        0, 0.1, (600, 2)
    )
    _, clusters, distances = map(np.array, zip(*run_k_means(spark, points.tolist())))
    assert_k_means_converged(points, clusters, distances)
    assert list(clusters) == list(true_labels)
    assert [
        cluster for _, cluster, _ in run_k_means(spark, points.tolist(), 7)
    ] == list(true_labels)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([], []),
        ([[1.0]] * 4, [0] * 4),
        ([[2.0], [1.0], [2.0]], [1, 0, 1]),
        ([[1.0]] * 50 + [[1.001], [9.0]], [0] * 50 + [1, 2]),
    ],
)
def test_k_means_with_few_distinct_points(spark, points, clusters):
    assert run_k_means(spark, points) == [
        (n, cluster, 0.0) for n, cluster in enumerate(clusters)
    ]


def test_k_means_reinitializes_empty_cluster(spark, monkeypatch):
    initial_clusterings = [clustering.Clustering(means=[[0.0], [5.0], [1000.0]])]
    monkeypatch.setattr(clustering, "_draw_starts", lambda *_: initial_clusterings)
    assert run_k_means(spark, [[0.0], [4.0], [9.0]]) == [
        (0, 0, 0.0),
        (1, 1, 0.0),
        (2, 2, 0.0),
    ]


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    n = 200_003
    generation = spark.range(0, n, numPartitions=9).selectExpr(
        "1L AS plant_id",
        "1d AS dc_power",
        f"CAST(id * 7919 % {n} AS double) AS ac_power",
    )
    ((_, n_ratios, *estimates),) = collect_sorted(
        sketches.approx_acdc_quantiles(generation)
    )
    assert n_ratios == n
    assert estimates == pytest.approx([0.05 * n, 0.5 * n, 0.95 * n], abs=0.0002 * n + 1)


def test_approximate_quantiles_ignore_null_ratios(spark, awkward_dir):
    ratios = (
        run_sql(definition("acdc_ratios"), awkward_dir)
        .to_pandas()
        .dropna(subset="ratio")
    )
    estimates = collect_sorted(audits.approx_acdc_quantiles(spark, awkward_dir))
    for (plant, n, *quantiles), (key, rows) in zip(
        estimates, ratios.groupby("plant_id"), strict=True
    ):
        assert (plant, n) == (key, len(rows))
        for estimate, p in zip(quantiles, [0.05, 0.5, 0.95]):
            assert (
                (rows.ratio < estimate).sum() - 2
                <= p * n
                <= (rows.ratio <= estimate).sum() + 2
            )


def test_approximate_counts_are_exact_for_small_fleet(spark, awkward_dir):
    exact_counts_sql = f"""
        SELECT
            date_time::DATE AS day,
            count(*) AS n_readings,
            count(DISTINCT (plant_id, source_key)) AS reporting,
            count(DISTINCT (plant_id, source_key)) FILTER (flag_zero_output_in_sun) AS standing
        FROM ({definition("generation_clean")})
        GROUP BY ALL
        ORDER BY day"""
    expected = [
        tuple(row.values())
        for row in run_sql(exact_counts_sql, awkward_dir).to_pylist()
    ]
    assert (
        collect_sorted(audits.approx_daily_inverter_counts(spark, awkward_dir))
        == expected
    )


def test_approximate_counts_are_within_tolerance_for_large_fleet(spark):
    generation = spark.range(300_000).selectExpr(
        f"TIMESTAMP_NTZ '{MIDNIGHT}' AS date_time",
        "id % 3 AS plant_id",
        "string(id div 3) AS source_key",
        "0d AS ac_power",
    )
    schema = (
        "date_time timestamp_ntz, plant_id bigint, ambient_temperature double, "
        "module_temperature double, irradiation double"
    )
    weather = make_df(
        spark, schema, [(MIDNIGHT, 0, None, None, 0.9), (MIDNIGHT, 1, None, None, 0.2)]
    )
    ((_, *counts),) = collect_sorted(
        sketches.approx_daily_inverter_counts(generation, weather)
    )
    assert counts == pytest.approx([300_000, 300_000, 100_000], rel=0.02)


@pytest.mark.parametrize(
    ("module", "limit", "query"),
    [
        (huber, "MAX_PASSES", models.robust_power_model),
        (clustering, "MAX_PASSES", losses.shortfall_shape_clusters),
        (calibration, "MAX_ZOOMS", models.capacity_gamma_calibration),
    ],
)
def test_fit_raises_not_converged_at_iteration_limit(
    spark, sample_dir, monkeypatch, module, limit, query
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(NotConvergedError):
        query(spark, sample_dir)
