"""Tests for the models and sketches: holdout accuracy, error bounds and brute-force comparisons."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, exp, expr, lit
from afterbell.market.sql import DAILY_RETURNS
from afterbell.models import sql
from afterbell.models.comovement import (
    find_correlated_groups,
    assign_tiles,
    build_return_vectors,
)
from afterbell.models.direction import (
    fit_up_probability,
    extract_mid_moves,
    next_mid_direction,
    score_holdout,
)
from afterbell.models.factors import return_risk_factors
from afterbell.models.forecast import forecast_holdout
from afterbell.models.garch import fit_garch, fit_garch_by_symbol
from afterbell.models.liquidity import FEATURES, assign_tiers, liquidity_tiers
from afterbell.sources.tables import read_quotes
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.ticks import THURSDAY, WEDNESDAY, at, quote, make_quotes_df, to_sorted_tuples


def time_after_open(minutes):
    """Return the formatted time of day `minutes` after the market open."""
    return f"{at('09:30') + timedelta(minutes=minutes):%H:%M:%S.%f}"


def simulate_garch(alpha, beta, size):
    returns, variance = [], 1e-6
    for shock in np.random.default_rng(1).standard_normal(size):
        returns.append(shock * math.sqrt(variance))
        variance = (
            1e-6 * (1 - alpha - beta) + alpha * returns[-1] ** 2 + beta * variance
        )
    return np.array(returns)


def test_garch_recovers_simulated_parameters():
    returns = simulate_garch(alpha=0.1, beta=0.85, size=10_000)
    fit = fit_garch(returns)
    assert (fit["alpha"], fit["beta"]) == pytest.approx((0.1, 0.85), abs=0.03)

    log_likelihood = 0
    variance = fit["long_run_volatility"] ** 2
    nu = fit["degrees_of_freedom"]
    for value in returns:
        scale = (
            math.gamma((nu + 1) / 2)
            / math.gamma(nu / 2)
            / math.sqrt(math.pi * (nu - 2) * variance)
        )
        log_likelihood += math.log(
            scale * (1 + value**2 / (variance * (nu - 2))) ** (-(nu + 1) / 2)
        )
        variance = fit["omega"] + fit["alpha"] * value**2 + fit["beta"] * variance
    assert (fit["log_likelihood"], fit["next_volatility"]) == pytest.approx(
        (log_likelihood, math.sqrt(variance))
    )


def test_garch_fit_is_robust_to_outliers():
    returns = simulate_garch(alpha=0.05, beta=0.5, size=2_000)
    returns[[500, 501]] = math.log(10), -math.log(10)
    assert fit_garch(returns)["next_volatility"] == pytest.approx(0.001, rel=0.4)


def test_garch_fits_five_minute_mids_and_returns_null_when_undefined(spark):
    mids = np.round(
        100 * np.exp(np.cumsum(simulate_garch(alpha=0.3, beta=0.6, size=70))), 4
    )
    quotes = [
        quote(time_after_open(5 * slot + 4), mid, mid) for slot, mid in enumerate(mids)
    ]
    quotes += [
        quote(time_after_open(5 * slot), 50, 51, symbol=symbol)
        for slot in range(70)
        for symbol in ("AAA", "FLAT")
    ]
    quotes += [
        quote(time_after_open(4.5), None, 1),
        quote(time_after_open(0), symbol="THIN"),
        quote(time_after_open(5), 9, symbol="THIN"),
    ]
    quotes += [
        quote(time_after_open(0), symbol="ONE"),
        quote(time_after_open(0), None, symbol="UNUSABLE"),
    ]
    quotes += [
        quote(
            time_after_open(5 * slot), *[100 if slot < 39 else 40] * 2, symbol="CRASH"
        )
        for slot in range(40)
    ]
    fits = {
        row.symbol: row.asDict()
        for row in fit_garch_by_symbol(make_quotes_df(spark, *quotes)).collect()
    }
    expected = fit_garch(np.diff(np.log(mids)))
    assert {field: fits["AAA"][field] for field in expected} == pytest.approx(expected)
    assert {
        symbol: (fit["return_count"], fit["fit_status"], fit["alpha"] is None)
        for symbol, fit in fits.items()
    } == {
        "AAA": (69, "fitted", False),
        "CRASH": (39, "fitted", False),
        "THIN": (1, "thin", False),
        "FLAT": (69, "no_movement", True),
        "ONE": (0, "no_returns", True),
        "UNUSABLE": (0, "no_returns", True),
    }


def roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_direction_model_beats_base_rate_on_holdout(spark, sample_dir):
    result = next_mid_direction(spark, sample_dir).toArrow()
    holdout = run_sql(
        f"FROM ({sql.MID_MOVES}) WHERE trade_dt >= '2020-08-03'", sample_dir
    )
    assert_same_rows(result.drop_columns("up_probability"), holdout)

    scored_pdf = result.to_pandas()
    train_pdf = run_sql(
        f"FROM ({sql.MID_MOVES}) WHERE trade_dt < '2020-08-03'", sample_dir
    ).to_pandas()
    assert scored_pdf.up_probability.between(0, 1).all()
    assert roc_auc(scored_pdf.up_probability, scored_pdf.went_up) >= roc_auc(
        scored_pdf.imbalance, scored_pdf.went_up
    )
    assert roc_auc(scored_pdf.up_probability, scored_pdf.went_up) > 0.55
    brier_scores = [
        ((prediction - scored_pdf.went_up) ** 2).mean()
        for prediction in (scored_pdf.up_probability, train_pdf.went_up.mean())
    ]
    assert brier_scores[0] < brier_scores[1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["awkward_dir", "crowded_dir"])
def test_mid_moves_match_sql_with_hot_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        extract_mid_moves(read_quotes(spark, data_dir)), sql.MID_MOVES, data_dir
    )


@pytest.mark.parametrize(("intercept", "slope"), [(-3, 5), (0.5, 1)])
def test_direction_model_recovers_true_probabilities(spark, intercept, slope):
    rng = np.random.default_rng(3)
    imbalance = rng.random(20_000)
    true_probability = 1 / (1 + np.exp(-(intercept + slope * imbalance)))
    went_up = rng.random(len(true_probability)) < true_probability
    train_df = spark.createDataFrame(
        pa.table(
            {"imbalance": imbalance, "went_up": went_up, "truth": true_probability}
        )
    )
    (max_error,) = train_df.select(
        F.max(F.abs(fit_up_probability(train_df) - col("truth")))
    ).first()
    assert max_error < 0.025


def test_holdout_labels_do_not_leak_into_direction_model(spark):
    def predict_up_probability(next_bid):
        ticks = [quote("10:00", 9), quote("10:01", 10), quote("10:00", 9, day=THURSDAY)]
        quotes_df = make_quotes_df(
            spark, *ticks, quote("10:01", next_bid, day=THURSDAY)
        )
        return score_holdout(quotes_df, THURSDAY).first().up_probability

    assert (
        predict_up_probability(8)
        == predict_up_probability(10)
        == pytest.approx(0.75, abs=0.01)
    )


def test_forecast_is_null_when_features_are_collinear(spark):
    dates_df = spark.range(20).select(
        date_add(lit(WEDNESDAY), expr("int(id) - 17")).alias("trade_dt")
    )
    exponential_growth = exp(datediff("trade_dt", lit(WEDNESDAY)) / 10)
    daily_df = dates_df.withColumns(
        {
            "symbol": lit("AAA"),
            "exchange": lit("NYSE"),
            "volatility": exponential_growth,
        }
    )
    assert (
        to_sorted_tuples(forecast_holdout(daily_df, WEDNESDAY), "forecast")
        == [(None,)] * 3
    )


def test_tiled_comovement_matches_all_pairs_correlation(spark):
    rng = np.random.default_rng(2)
    returns = rng.standard_normal((22, 4))[
        :, np.arange(40) % 4
    ] + 0.6 * rng.standard_normal((22, 40))
    returns[:, 0] = 0.01
    returns[rng.random(returns.shape) < 0.15] = np.nan
    wide_pdf = pd.DataFrame(returns, columns=[f"S{i:02}" for i in range(40)])
    long_pdf = wide_pdf.reset_index(names="day").melt("day", var_name="symbol").dropna()

    wide_pdf = wide_pdf.loc[:, wide_pdf.count() >= 15]
    adjacency = (wide_pdf.corr(min_periods=15).to_numpy() >= 0.8) | np.eye(
        wide_pdf.shape[1], dtype=bool
    )
    reachable = np.linalg.matrix_power(adjacency, len(adjacency))
    expected = list(
        zip(
            wide_pdf.columns,
            wide_pdf.columns[reachable.argmax(axis=1)],
            reachable.sum(axis=1),
            strict=True,
        )
    )
    assert (reachable & ~adjacency).any()

    groups_df = find_correlated_groups(
        spark.createDataFrame(pa.Table.from_pandas(long_pdf)), symbols_per_block=15
    )
    assert (
        to_sorted_tuples(groups_df, "symbol", "group_symbol", "group_size") == expected
    )


def test_tiles_of_uncorrelated_symbols_are_pruned(spark):
    rng = np.random.default_rng(3)
    returns = rng.standard_normal((22, 6))[
        :, np.arange(120) % 6
    ] + 0.1 * rng.standard_normal((22, 120))
    wide_pdf = pd.DataFrame(returns, columns=[f"S{i:03}" for i in range(120)])
    long_df = spark.createDataFrame(
        pa.Table.from_pandas(
            wide_pdf.reset_index(names="day").melt("day", var_name="symbol")
        )
    )
    tiled_df = assign_tiles(build_return_vectors(long_df), symbols_per_block=10)
    assert tiled_df.select("left_block", "right_block").distinct().count() == 6 * 3
    expected = wide_pdf.columns[(wide_pdf.corr().to_numpy() >= 0.8).argmax(axis=1)]
    assert to_sorted_tuples(
        find_correlated_groups(long_df, symbols_per_block=10), "symbol", "group_symbol"
    ) == list(zip(wide_pdf, expected))


def test_risk_factors_match_svd_of_returns(spark, sample_dir):
    wide_pdf = (
        run_sql(DAILY_RETURNS, sample_dir)
        .to_pandas()
        .pivot(index="symbol", columns="day_nb", values="log_return")
    )
    wide_pdf = wide_pdf[(wide_pdf.count(axis=1) >= 15) & (wide_pdf.nunique(axis=1) > 1)]
    centred = wide_pdf.sub(wide_pdf.mean(axis=1), axis=0).fillna(0).to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(
        centred / np.linalg.norm(centred, axis=1, keepdims=True)
    )
    loadings = (
        left_vectors[:, :3]
        * singular_values[:3]
        * np.sign(left_vectors[:, :3].sum(axis=0))
    )

    actual_pdf = (
        return_risk_factors(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .pivot(index="symbol", columns="factor_nb")
    )
    assert list(actual_pdf.index) == list(wide_pdf.index)
    np.testing.assert_allclose(actual_pdf["loading"], loadings, atol=1e-9)
    np.testing.assert_allclose(
        actual_pdf["explained_share"].iloc[0], (loadings**2).mean(axis=0)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_tiers_are_converged_clusters_ordered_by_activity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = liquidity_tiers(spark, data_dir)
    assert_matches_sql(result_df.drop("tier"), sql.LIQUIDITY_FEATURES, data_dir)

    tiers_pdf = (
        result_df.toArrow().to_pandas().sort_values("log_quotes", ignore_index=True)
    )
    points = (tiers_pdf[FEATURES] - tiers_pdf[FEATURES].mean()) / tiers_pdf[
        FEATURES
    ].std(ddof=0)
    centroids = points.groupby(tiers_pdf.tier).mean()
    nearest_tier = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.log_quotes.is_monotonic_decreasing
    assert (nearest_tier == tiers_pdf.tier).mean() >= 0.99
    assert compute_inertia(tiers_pdf.tier) <= compute_inertia(
        tiers_pdf.index * 4 // len(tiers_pdf)
    )


@pytest.mark.parametrize(
    "activity", [[1], [1] * 9, [1] * 7 + [2] * 2, [1] * 20 + [2, 3, 4]]
)
def test_low_cardinality_features_get_one_tier_per_distinct_point(spark, activity):
    rows = [
        (f"S{index}", "NYSE", float(level), 0.1, 0.1)
        for index, level in enumerate(activity)
    ]
    features = pa.Table.from_pandas(
        pd.DataFrame(rows, columns=["symbol", "exchange", *FEATURES])
    )
    tiers_df = (
        assign_tiers(spark.createDataFrame(features))
        .select("tier", "log_quotes")
        .distinct()
    )
    assert to_sorted_tuples(tiers_df, "tier", "log_quotes") == list(
        enumerate(sorted(set(activity), reverse=True), 1)
    )


@pytest.fixture(scope="module")
def many_quotes(spark, awkward_dir):
    """Return the edge-case quotes plus enough synthetic quotes to force the sketches to approximate."""
    synthetic_df = spark.range(120_000, numPartitions=4).selectExpr(
        "date_add(DATE '2020-08-04', int(id div 40000)) AS trade_dt",
        "IF(id % 2 = 0, 'AAA', string(id div 5)) AS symbol",
        "'NYSE' AS exchange",
        "TIMESTAMP_NTZ '2020-08-05 10:00:00' AS event_tm",
        "int(id div 4) AS event_seq_nb",
        "CAST(IF(id % 2 = 0, 1, NULL) AS DECIMAL(17,14)) AS bid_pr",
        "CAST(1 + id * id % 99991 * 0.00987654321987 AS DECIMAL(17,14)) AS ask_pr",
    )
    return read_quotes(spark, awkward_dir).unionByName(
        synthetic_df, allowMissingColumns=True
    )
