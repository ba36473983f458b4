"""Fit a GARCH(1,1) model with Student-t innovations to each symbol's five-minute returns (Bollerslev, 1987).

Outliers are not removed. The heavy-tailed distribution keeps a crash or an erroneous quote from dominating the fit.

Spark aggregates the quotes to one return per symbol and five-minute slot, so each fit receives at most 288
values per day regardless of the symbol's quote volume.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from afterbell.market.quoting import compute_mid_returns
from afterbell.operators.unions import union_all
from afterbell.shipping import pickled_by_value
from afterbell.sources.tables import read_quotes

FITTED = "fitted"
THIN = "thin"
NO_RETURNS = "no_returns"
NO_MOVEMENT = "no_movement"
# Symbols with fewer returns are still fitted, but get the status THIN.
MIN_RELIABLE_RETURNS = 30
MAX_PERSISTENCE = 0.999

_RESULT_COLUMNS = [
    "omega",
    "alpha",
    "beta",
    "degrees_of_freedom",
    "log_likelihood",
    "long_run_volatility",
    "next_volatility",
]
# Search space: persistence (alpha + beta), alpha's share of it, inverse degrees of freedom, and the log of the
# long-run variance in units of the median squared non-zero return.
_LOWEST = np.array([0, 0, 1 / 200, -6])
_HIGHEST = np.array([MAX_PERSISTENCE, 1, 1 / 2.5, 6])
_INITIAL_POINT = np.array([0.8, 0.2, 1 / 6, 1])
_NEIGHBOUR_OFFSETS = np.array(list(itertools.product([0, -1, 1], repeat=4))) * (
    _HIGHEST - _LOWEST
)
_FIRST_STEP = 0.15
_LAST_STEP = 0.002
_MAX_PASSES = 60
_RETURNS_BATCH_SIZE = 4096


def _decode_parameters(points: np.ndarray) -> tuple[np.ndarray, ...]:
    persistence, alpha_share, inv_dof, log_var = points.T
    return (
        np.exp(log_var) * (1 - persistence),
        persistence * alpha_share,
        persistence * (1 - alpha_share),
        1 / inv_dof,
        np.exp(log_var),
    )


def _run_garch_recursion(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's log-likelihood and next-period variance, batching the returns to bound memory use."""
    omega, alpha, beta, dof, variance = _decode_parameters(candidates)
    log_norms = [
        math.lgamma((nu + 1) / 2)
        - math.lgamma(nu / 2)
        - math.log(math.pi * (nu - 2)) / 2
        for nu in dof
    ]
    log_likelihood = len(squared_returns) * np.array(log_norms)
    for start in range(0, len(squared_returns), _RETURNS_BATCH_SIZE):
        batch = squared_returns[start : start + _RETURNS_BATCH_SIZE, None]
        variances = np.vstack([variance, omega + alpha * batch])
        for previous, current in itertools.pairwise(variances):
            current += beta * previous
        fitted, variance = variances[:-1], variances[-1]
        log_likelihood -= (
            np.log(fitted) + (dof + 1) * np.log1p(batch / fitted / (dof - 2))
        ).sum(axis=0) / 2
    return log_likelihood, variance


def fit_garch(returns: np.ndarray) -> dict[str, float | str]:
    """Return the maximum-likelihood estimates and `fit_status`, or only the status if there are no non-zero returns.

    Uses a pattern search: each iteration evaluates all neighbours of the current point at once and moves to the
    best one, or halves the step size if none improves the likelihood.
    """
    if not returns.any():
        return {"fit_status": NO_MOVEMENT if len(returns) else NO_RETURNS}
    scale = float(np.median(returns[returns != 0] ** 2))
    best_point, step = _INITIAL_POINT, _FIRST_STEP
    for _ in range(_MAX_PASSES):
        candidates = np.clip(best_point + step * _NEIGHBOUR_OFFSETS, _LOWEST, _HIGHEST)
        log_likelihood, next_variance = _run_garch_recursion(
            returns**2 / scale, candidates
        )
        best_index = log_likelihood.round(6).argmax()
        best_point = candidates[best_index]
        step = step if best_index else step / 2
        if step < _LAST_STEP:
            break
    omega, alpha, beta, dof, long_run_variance = _decode_parameters(best_point)
    volatilities = math.sqrt(scale * long_run_variance), math.sqrt(
        scale * next_variance[best_index]
    )
    values = (
        scale * omega,
        alpha,
        beta,
        dof,
        log_likelihood[best_index] - len(returns) * math.log(scale) / 2,
        *volatilities,
    )
    return {
        "fit_status": FITTED if len(returns) >= MIN_RELIABLE_RETURNS else THIN,
        **dict(zip(_RESULT_COLUMNS, values)),
    }


def _fit_symbol(returns: pd.DataFrame) -> pd.DataFrame:
    values = returns.sort_values(["slot", "value"])["value"].dropna().to_numpy()
    row = {"symbol": returns["symbol"].iloc[0], "return_count": len(values)}
    return pd.DataFrame(
        [row | dict.fromkeys(_RESULT_COLUMNS, math.nan) | fit_garch(values)]
    )


def fit_garch_by_symbol(quotes_df: DataFrame) -> DataFrame:
    """Return the fitted parameters and the five-minute-ahead volatility forecast for each quoted symbol.

    `fit_status` is "fitted", or "thin" with fewer than 30 returns. If no model can be fitted, it is "no_returns"
    or "no_movement" and the estimates are null.
    """
    returns_df = union_all(
        [
            compute_mid_returns(quotes_df, ["symbol"]).drop("trade_dt"),
            quotes_df.select("symbol").distinct(),
        ]
    )
    schema = "symbol string, return_count long, fit_status string" + "".join(
        f", {name} double" for name in _RESULT_COLUMNS
    )
    # The input is small but fitting is CPU-bound, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(
        quotes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        returns_df.repartition(num_partitions, "symbol")
        .groupBy("symbol")
        .applyInPandas(pickled_by_value(_fit_symbol), schema)
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GARCH(1,1) parameters and next-period volatility for each quoted symbol."""
    return fit_garch_by_symbol(read_quotes(spark, data_dir))
