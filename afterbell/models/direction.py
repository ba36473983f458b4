"""Predict from order book imbalance whether the next quote moves the mid price up."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lead, struct, when

from afterbell.functions.prices import depth, has_depth, is_usable_quote, twice_mid
from afterbell.operators.skew import HotKeySlicer
from afterbell.operators.slices import SlicedWindow, last_non_null
from afterbell.schemas import QUOTE_ORDER, SERIES_DAY_KEYS
from afterbell.scratch import checkpoint
from afterbell.settings import DEFAULT_HOLDOUT_DATE
from afterbell.sources.tables import read_quotes

# The model is fitted on example counts grouped by imbalance, rounded to this many decimal places.
_IMBALANCE_DECIMALS = 3
# Constrain the slope to be positive so that a larger bid size never lowers the up probability, even on noisy data.
_MIN_SLOPE = 1e-3


def extract_mid_moves(quotes: DataFrame) -> DataFrame:
    """Return the last valid quote per timestamp where the next one changes the mid, with `imbalance` and `went_up`."""
    valid_quotes = quotes.filter(is_usable_quote() & has_depth())
    slicer = HotKeySlicer.fit(SERIES_DAY_KEYS, "event_tm", quotes)
    if slicer.crowded:
        # A skewed timestamp would be split across slices, so deduplicate to the last quote per timestamp first.
        last_quote = F.max(struct(*QUOTE_ORDER)).alias("last")
        valid_quotes = (
            valid_quotes.groupBy("event_tm", *SERIES_DAY_KEYS)
            .agg(last_quote)
            .select("symbol", "exchange", "last.*")
        )
    window = SlicedWindow(valid_quotes, SERIES_DAY_KEYS, QUOTE_ORDER, slicer)
    book_state = struct(
        "event_tm",
        (col("bid_size") / depth()).alias("imbalance"),
        twice_mid().alias("twice_mid"),
    )
    is_last_at_timestamp = (
        ~lead("event_tm").over(window.spec).eqNullSafe(col("event_tm"))
    )
    previous_state = last_non_null(when(is_last_at_timestamp, book_state)).over(
        window.until_here
    )
    mid_change = twice_mid() - col("previous.twice_mid")
    return (
        window.evaluate(
            {"ends_instant": is_last_at_timestamp, "previous": previous_state},
            window.rows_before(),
        )
        .filter(col("ends_instant") & (mid_change != 0))
        .select(
            *SERIES_DAY_KEYS,
            "previous.event_tm",
            "previous.imbalance",
            (mid_change > 0).alias("went_up")
        )
    )


def fit_up_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression of `went_up` on `imbalance` and return the predicted probability as a column.

    The examples are scanned once; the optimizer then iterates over about two thousand weighted rows. Each
    class also gets a pseudocount of 0.5 at a balanced book, which keeps the fit defined on sparse or single-class data.
    """
    counts = examples.groupBy(
        F.round("imbalance", _IMBALANCE_DECIMALS).alias("imbalance"), "went_up"
    ).count()
    prior = examples.sparkSession.range(2).selectExpr(
        "0.5D AS imbalance", "id = 1 AS went_up", "0.5D AS count"
    )
    training = counts.unionByName(prior).select(
        array_to_vector(array("imbalance")).alias("features"),
        expr("double(went_up) AS label"),
        "count",
    )
    regression = LogisticRegression(
        weightCol="count", lowerBoundsOnCoefficients=Matrices.dense(1, 1, [_MIN_SLOPE])
    )
    model = regression.fit(checkpoint(training.repartition(1)))
    return 1 / (
        1 + exp(-(model.intercept + float(model.coefficients[0]) * col("imbalance")))
    )


def score_holdout(quotes: DataFrame, holdout_date: date) -> DataFrame:
    """Train on mid moves before `holdout_date` and add `up_probability` to those on or after it."""
    is_training = col("trade_dt") < holdout_date
    probability = fit_up_probability(extract_mid_moves(quotes.filter(is_training)))
    return extract_mid_moves(quotes.filter(~is_training)).withColumn(
        "up_probability", probability
    )


def next_mid_direction(
    spark: SparkSession, data_dir: str, holdout_date: date = DEFAULT_HOLDOUT_DATE
) -> DataFrame:
    """Score the held-out mid moves of the stored quotes with a model trained on the preceding days."""
    return score_holdout(read_quotes(spark, data_dir), holdout_date)
