"""Forecast daily realized volatility from the previous day and week (based on the HAR model of Corsi, 2009)."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    lag,
    lit,
    log,
    row_number,
)

from afterbell.market.quoting import compute_daily_volatility
from afterbell.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from afterbell.scratch import checkpoint
from afterbell.settings import DEFAULT_HOLDOUT_DATE
from afterbell.sources.tables import read_quotes

TRADING_DAYS_PER_WEEK = 5

_PREDICTORS = ["last_day", "last_week"]
# Log volatilities are of order 1, so a covariance eigenvalue below this is only rounding noise.
_VARIANCE_TOLERANCE = 1e-13


def build_volatility_examples(daily_df: DataFrame) -> DataFrame:
    """Add the log-volatility target and lag features, keeping positive-volatility days that follow five such days."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("trade_dt")
    target = log("volatility")
    columns = {
        "target": target,
        "last_day": lag(target).over(series_window),
        "last_week": avg(target).over(
            series_window.rowsBetween(-TRADING_DAYS_PER_WEEK, -1)
        ),
        "place": row_number().over(series_window),
    }
    return (
        daily_df.filter("volatility > 0")
        .withColumns(columns)
        .filter(f"place > {TRADING_DAYS_PER_WEEK}")
    )


def fit_least_squares(train_df: DataFrame) -> Column:
    """Fit OLS in one pass and return a column that predicts `target`, or null if there is no unique solution."""
    variables = [*_PREDICTORS, "target"]
    covariance_expr = array(
        *[array(*[covar_pop(x, y) for y in variables]) for x in _PREDICTORS]
    )
    moments = train_df.agg(covariance_expr, array(*map(avg, variables))).first()
    covariance, means = (np.array(values, dtype=float) for values in moments)
    if (
        np.isnan(means).any()
        or np.linalg.eigvalsh(covariance[:, :-1]).min() < _VARIANCE_TOLERANCE
    ):
        return lit(None).cast("double")
    slopes = np.linalg.solve(covariance[:, :-1], covariance[:, -1])
    terms = (
        col(name) * float(slope)
        for name, slope in zip(_PREDICTORS, slopes, strict=True)
    )
    return sum(terms, lit(float(means[-1] - slopes @ means[:-1])))


def forecast_holdout(daily_df: DataFrame, hold_out_date: date) -> DataFrame:
    """Train one model across all series on the days before `hold_out_date`, and forecast the remaining days."""
    examples_df = checkpoint(build_volatility_examples(daily_df))
    is_train = col("trade_dt") < hold_out_date
    forecast = exp(fit_least_squares(examples_df.filter(is_train)))
    return examples_df.filter(~is_train).select(
        *SERIES_DAY_KEYS, "volatility", forecast.alias("forecast")
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, hold_out_date: date = DEFAULT_HOLDOUT_DATE
) -> DataFrame:
    """Return the actual and forecast volatility of each series over the holdout period."""
    return forecast_holdout(
        compute_daily_volatility(read_quotes(spark, data_dir)), hold_out_date
    )
