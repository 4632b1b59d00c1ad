"""Tests comparing the models with dense linear algebra and checking accuracy on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from pricelake import schemas
from pricelake.models import (
    clusters,
    corrections,
    factors,
    moves,
    peers,
    products,
    twins,
)
from pricelake.queries import models
from pricelake.queries.sql import load_statement
from pricelake.sources.tables import Tables
from tests.builders import (
    TODAY,
    at,
    daily_series,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    tables,
    write,
)
from tests.comparison import assert_same_rows, data_folder, run_sql


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def returns(folder):
    return run_sql(folder, load_statement("plausible_returns")).to_pandas()


@pytest.fixture(scope="module")
def unit_vectors(returns):
    """Build the sample data's security-by-date return matrix with L2-normalized rows."""
    matrix = returns.pivot(
        index="security_id", columns="value_day", values="daily_return"
    )
    matrix = (
        matrix[(matrix.fillna(0) != 0).sum(axis=1) >= 20]
        .dropna(axis=1, how="all")
        .fillna(0)
    )
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def build_prices_from_returns(spark, returns):
    """Build a daily price DataFrame with one security per row of the ``returns`` matrix."""
    closes = np.cumprod(np.insert(1 + returns, 0, 100, axis=1), axis=1)
    return make_price_df(
        spark,
        [row for n, series in enumerate(closes) for row in daily_series(series, n)],
    )


def assert_similar_pairs_valid(pairs, unit_vectors):
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    assert (
        len({row[0] for row in pairs})
        == len(pairs)
        >= 0.9 * (cosines.max() >= 0.9).sum()
        > 0
    )
    for security_id, match_id, similarity in pairs:
        assert 0.9 <= similarity == pytest.approx(cosines.loc[security_id, match_id])


def test_similarity_search_on_sample_tables(spark, folder, unit_vectors):
    assert_similar_pairs_valid(
        collect_sorted_rows(models.approx_twin_series(spark, folder)), unit_vectors
    )


def test_similarity_search_handles_many_duplicate_series(spark):
    rng = np.random.default_rng(14)
    market_returns = rng.normal(0, 0.01, 120)
    correlated_returns = market_returns + rng.normal(0, 0.008, (100, 120))
    near_duplicates = correlated_returns + rng.normal(
        0, 0.005, correlated_returns.shape
    )
    matrix = np.vstack(
        [np.tile(market_returns, (100, 1)), correlated_returns, near_duplicates]
    )
    pairs = collect_sorted_rows(
        twins.find_similar_series(
            build_prices_from_returns(spark, matrix), block_size=32
        )
    )
    assert_similar_pairs_valid(
        pairs, pd.DataFrame(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )


def test_tiling_subgroups_preserves_peer_correlations(spark, folder):
    inputs = Tables(spark, folder)
    tiled_df = peers.peer_correlations(inputs.prices, inputs.log, TODAY, block_size=3)
    assert_same_rows(tiled_df, run_sql(folder, load_statement("peer_correlations")))


def test_peer_with_zero_variance_on_overlapping_dates_is_excluded(spark):
    periodic_prices = [100.0 + n % 3 for n in range(25)]
    inputs = tables(
        spark,
        security_prices=daily_series(periodic_prices, 1)
        + daily_series(periodic_prices, 2)
        + daily_series([7.0] * 25 + [7.1, 7.3], 3)
        + daily_series(periodic_prices[:20], 4),
        security_parameter_log=[(n, 61, "Banks") for n in (1, 2, 3, 4)],
    )
    actual = collect_sorted_rows(
        peers.peer_correlations(inputs.prices, inputs.log, TODAY)
    )
    assert actual == [(1, 2, "Banks", 24, pytest.approx(1))]


def test_factors_match_leading_singular_vectors(spark, folder, unit_vectors):
    _, singular_values, singular_vectors = np.linalg.svd(
        unit_vectors, full_matrices=False
    )
    factors_pdf = (
        models.return_factors(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("value_day")
    )
    assert set(factors_pdf.factor) == {1, 2, 3}
    for factor, group_pdf in factors_pdf.groupby("factor"):
        assert list(group_pdf.value_day) == list(unit_vectors.columns)
        assert abs(group_pdf.weight @ singular_vectors[factor - 1]) == pytest.approx(1)
        expected_share = singular_values[factor - 1] ** 2 / len(unit_vectors)
        assert list(group_pdf.explained_share.unique()) == [
            pytest.approx(expected_share)
        ]


def test_factors_beyond_matrix_rank_are_dropped(spark):
    base_returns = np.random.default_rng(15).normal(0, 0.01, (2, 30))
    factors_df = factors.compute_return_factors(
        build_prices_from_returns(spark, np.tile(base_returns, (4, 1)))
    )
    assert collect_sorted_rows(factors_df.groupBy("factor").count()) == [
        (1, 30),
        (2, 30),
    ]


def test_factors_match_svd_for_long_history(spark):
    rng = np.random.default_rng(19)
    systematic_returns = (
        rng.normal(size=(70, 3)) * [3, 2, 1] @ rng.normal(0, 0.001, (3, 8300))
    )
    matrix = systematic_returns + rng.normal(0, 0.002, systematic_returns.shape)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    factor_rows = collect_sorted_rows(
        factors.compute_return_factors(build_prices_from_returns(spark, matrix))
    )
    weights = np.array([row[2] for row in factor_rows]).reshape(3, -1)
    singular_vectors = np.linalg.svd(normalized, full_matrices=False)[2][:3]
    np.testing.assert_allclose(
        np.abs(weights @ singular_vectors.T), np.eye(3), atol=1e-4
    )


def test_clustering_converges_with_low_within_cluster_variance(spark, folder, returns):
    clusters_pdf = models.cluster_securities(spark, folder).toArrow().to_pandas()
    clusters_pdf = clusters_pdf.set_index("security_id").sort_index()
    expected_stats = returns.groupby("security_id").daily_return.agg(
        ["size", "mean", "std", lambda series: (series == 0).mean()]
    )
    features = clusters_pdf[clusters.FEATURES]
    np.testing.assert_allclose(
        features, expected_stats[expected_stats["size"] >= 20].iloc[:, 1:], atol=1e-12
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.6 * (scaled.to_numpy() ** 2).sum()


def test_product_classifier_beats_majority_class_baseline(spark, folder):
    predictions_df, accuracy = products.classify_products(Tables(spark, folder), TODAY)
    predictions_pdf = predictions_df.toArrow().to_pandas()
    labeled_pdf = predictions_pdf.dropna(subset="known_product")
    assert len(predictions_pdf) == Tables(spark, folder).master.count()
    assert set(predictions_pdf.predicted_product) <= set(labeled_pdf.known_product)
    assert predictions_pdf.confidence.between(0, 1).all()
    assert accuracy == pytest.approx(
        (labeled_pdf.known_product == labeled_pdf.predicted_product).mean()
    )
    assert (
        accuracy >= labeled_pdf.known_product.value_counts(normalize=True).max() + 0.2
    )


def test_product_classifier_has_no_label_leakage(spark):
    master = [
        (1, None, "Alpha Bond"),
        (2, None, "Beta Bond"),
        (3, None, "Gamma Fund"),
        (4,),
    ]

    def predict(log):
        inputs = tables(spark, security_master=master, security_parameter_log=log)
        return collect_sorted_rows(
            products.classify_products(inputs, TODAY)[0].drop("known_product")
        )

    other_labels = [(2, 60, "bond"), (3, 60, "fund")]
    unlabeled_prediction = predict(other_labels)[0]
    assert predict([(1, 60, "fund"), *other_labels])[0] == (
        1,
        "bond",
        pytest.approx(unlabeled_prediction[2]),
    )
    assert predict([(1, 60, "fund")]) == [
        (1, None, None),
        *((n, "fund", 1.0) for n in (2, 3, 4)),
    ]


def test_correction_model_meets_auc_threshold_without_lookahead_bias(spark, folder):
    observations_df = Tables(spark, folder).observations
    cutoff = date(2025, 3, 12)
    risks_df, auc = corrections.predict_corrections(observations_df, cutoff)
    labels_sql = """
        SELECT seq, security_id, abs(price_lc - final) > 0.01::DOUBLE * abs(final) AS was_corrected
        FROM (
            SELECT *, arg_max(price_lc, seq) OVER (PARTITION BY security_id, value_date) AS final
            FROM (SELECT DISTINCT * FROM observations WHERE isfinite(price_lc))
        )
        WHERE run_ts >= '2025-03-12'
    """
    assert_same_rows(risks_df.drop("risk"), run_sql(folder, labels_sql))
    risks_pdf = risks_df.toArrow().to_pandas().set_index("seq")
    num_positive = risks_pdf.was_corrected.sum()
    num_negative = (~risks_pdf.was_corrected).sum()
    exact_auc = (
        risks_pdf.risk.rank()[risks_pdf.was_corrected].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert risks_pdf.risk.between(0, 1).all()
    assert 0.75 <= exact_auc == pytest.approx(auc, abs=0.01)

    earlier_risks, _ = corrections.predict_corrections(
        observations_df.where("run_ts < '2025-03-13'"), cutoff
    )
    earlier_risks = earlier_risks.toArrow().to_pandas().set_index("seq")
    np.testing.assert_allclose(
        earlier_risks.risk, risks_pdf.risk[earlier_risks.index], atol=1e-6
    )


def test_risk_is_zero_without_past_corrections(spark):
    writes = [write(1, at(0, -1), 0.0), write(2, at(), 0.0), write(3, at(), 5.0)]
    risks_df, _ = corrections.predict_corrections(
        make_df(spark, schemas.OBSERVATIONS, writes), TODAY
    )
    assert collect_sorted_rows(risks_df) == [(2, 1, True, 0.0), (3, 1, False, 0.0)]


def test_move_forecasts_beat_both_baselines_without_lookahead_bias(
    spark, folder, returns
):
    prices_df = Tables(spark, folder).prices
    cutoff = date(2025, 2, 1)
    forecasts_df, mse = moves.forecast_price_moves(prices_df, cutoff)
    key_cols = ["security_id", "value_day"]
    forecasts_pdf = forecasts_df.toArrow().to_pandas().set_index(key_cols).sort_index()

    abs_returns = returns.set_index(key_cols).daily_return.abs().sort_index()
    is_train = abs_returns.index.get_level_values("value_day") < cutoff
    held_out = abs_returns[
        ~is_train & (abs_returns.groupby("security_id").cumcount() >= 20)
    ]
    assert forecasts_pdf.actual_move.equals(held_out)
    predictions_by_method = {
        "model": forecasts_pdf.predicted_move,
        "previous_move": abs_returns.groupby("security_id").shift(),
        "overall_mean": abs_returns[is_train].mean(),
    }
    assert mse == pytest.approx(
        {
            name: ((predicted - held_out) ** 2).mean()
            for name, predicted in predictions_by_method.items()
        }
    )
    assert mse["model"] < min(mse["previous_move"], mse["overall_mean"])

    perturbed_price = when(to_date("value_date") >= day(-10), 1.2).otherwise(1) * col(
        "price_lc"
    )
    perturbed_forecasts, _ = moves.forecast_price_moves(
        prices_df.withColumn("price_lc", perturbed_price), cutoff
    )
    perturbed_forecasts = (
        perturbed_forecasts.where(col("value_day") <= day(-10))
        .toArrow()
        .to_pandas()
        .set_index(key_cols)
    )
    np.testing.assert_allclose(
        perturbed_forecasts.predicted_move,
        forecasts_pdf.predicted_move[perturbed_forecasts.index],
        atol=1e-9,
    )


@pytest.mark.parametrize("training_rows", [40, 99, 100])
def test_move_model_fits_small_training_sets(spark, training_rows):
    alternating_returns = np.resize([0.02, -0.002], (1, 20 + training_rows + 10))
    cutoff = day(21 + training_rows)
    _, mse = moves.forecast_price_moves(
        build_prices_from_returns(spark, alternating_returns), cutoff
    )
    assert mse["model"] < mse["overall_mean"] / 4


def test_vectors_are_looked_up_per_tile_not_per_pair(spark, monkeypatch):
    matrix = np.random.default_rng(3).normal(size=(60, 5))
    vectors_df = make_df(
        spark,
        "security_id BIGINT, days ARRAY<INT>, returns ARRAY<DOUBLE>",
        [(n, list(range(5)), row.tolist()) for n, row in enumerate(matrix)],
    )
    pairs = [(a, b) for a in range(60) for b in range(60) if a != b]
    lookup_dfs, original_lookup = [], twins.lookup

    def spy_lookup(*args):
        lookup_dfs.append(original_lookup(*args))
        return lookup_dfs[-1]

    monkeypatch.setattr(twins, "lookup", spy_lookup)
    similarity_df = twins._compute_exact_similarity(
        make_df(spark, "security_id BIGINT, twin_id BIGINT", pairs), vectors_df
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert collect_sorted_rows(similarity_df) == [
        (a, b, pytest.approx(normalized[a] @ normalized[b])) for a, b in pairs
    ]
    assert sum(df.count() for df in lookup_dfs) < len(pairs) / 2
