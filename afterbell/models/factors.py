"""PCA factor model of daily returns, with each symbol's factor loadings.

Each task sums the outer products of its symbols' return vectors. The resulting matrix has one row per trading day,
regardless of the symbol count, so it can be decomposed on the driver. Loadings are then plain column expressions.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, inline, lit

from afterbell.market.daily import compute_daily_returns
from afterbell.scratch import checkpoint
from afterbell.shipping import pickled_by_value
from afterbell.sources.tables import read_trades

NUM_FACTORS = 3
MIN_RETURNS = 15
MIN_EXPLAINED_SHARE = 1e-9


def _build_unit_vectors(returns_df: DataFrame) -> DataFrame:
    """Build a sparse return vector per symbol: day indices in `days`, centred unit-norm returns in `values`."""
    return (
        returns_df.groupBy("symbol")
        .agg(
            expr("collect_list(struct(day, value)) AS returns"),
            expr("avg(value) AS mean"),
            expr(
                "IF(min(value) < max(value), sqrt(count(*) * var_pop(value)), NULL) AS length"
            ),
        )
        .where(f"size(returns) >= {MIN_RETURNS} AND length > 0")
        .selectExpr(
            "symbol",
            "returns.day AS days",
            "transform(returns.value, x -> (x - mean) / length) AS values",
        )
    )


def _sum_outer_products(
    days: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    gram = np.zeros((days, days))
    for batch in batches:
        vectors = np.zeros((len(batch), days))
        for vector, day_indices, values in zip(
            vectors, batch["days"], batch["values"], strict=True
        ):
            vector[day_indices] = values
        gram += vectors.T @ vectors
    yield pd.DataFrame({"cell": np.flatnonzero(gram), "product": gram[gram != 0]})


def compute_factor_loadings(
    returns_df: DataFrame, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Return the `loading` and the factor's `explained_share` for each symbol and factor.

    `returns_df` is the output of `compute_daily_returns`. Symbols with too few returns are excluded. Factors are
    numbered by descending explained variance, and signed so that their loadings have a non-negative sum.
    """
    vectors_df = checkpoint(_build_unit_vectors(returns_df))
    num_symbols, num_days = vectors_df.selectExpr(
        "count(*)", "coalesce(max(array_max(days)), 0) + 1"
    ).first()
    products_df = vectors_df.mapInPandas(
        partial(pickled_by_value(_sum_outer_products), num_days),
        "cell long, product double",
    )
    cells = products_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    gram = np.bincount(
        cells["cell"].to_numpy(), cells["product"].to_numpy(), num_days * num_days
    ).reshape(num_days, num_days)
    day_sums = dict(
        vectors_df.selectExpr("inline(arrays_zip(days, values))")
        .groupBy("days")
        .sum("values")
        .collect()
    )

    eigenvalues, eigenvectors = np.linalg.eigh(gram / max(num_symbols, 1))
    eigenvectors = eigenvectors * np.where(
        [day_sums.get(day, 0) for day in range(num_days)] @ eigenvectors < 0, -1, 1
    )
    top_factors = [
        {
            "factor_nb": rank,
            "explained_share": eigenvalues[-rank],
            "direction": eigenvectors[:, -rank].tolist(),
        }
        for rank in range(1, min(num_factors, num_days) + 1)
        if eigenvalues[-rank] >= MIN_EXPLAINED_SHARE
    ]
    schema = (
        "array<struct<factor_nb int, explained_share double, direction array<double>>>"
    )
    loading_sql = "aggregate(zip_with(days, values, (day, x) -> x * direction[day]), 0D, (a, b) -> a + b) AS loading"
    symbol_factors_df = vectors_df.select(
        "*", inline(from_json(lit(json.dumps(top_factors)), schema))
    )
    return symbol_factors_df.selectExpr(
        "symbol", "factor_nb", loading_sql, "explained_share"
    )


def return_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loadings on the top three principal components of daily returns."""
    return compute_factor_loadings(compute_daily_returns(read_trades(spark, data_dir)))
