"""Cluster series into liquidity tiers using k-means on quote count, spread and depth."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    stddev_pop,
    struct,
)

from afterbell.functions.prices import depth, has_depth, spread
from afterbell.operators.ranks import with_row_number
from afterbell.schemas import SERIES_KEYS
from afterbell.sources.tables import read_quotes

TIER_COUNT = 4
FEATURES = ["log_quotes", "log_spread", "log_depth"]

# K-means has converged once an iteration reassigns at most this fraction of the series.
_CONVERGENCE_FRACTION = 0.005
# Feature differences below this are treated as rounding error.
_NUMERIC_TOLERANCE = 1e-10


def compute_liquidity_features(quotes_df: DataFrame) -> DataFrame:
    """Compute each series' log quote count, log mean relative spread and log mean depth from two-sided quotes."""
    two_sided_df = quotes_df.filter(
        expr("bid_pr > 0 AND bid_pr < ask_pr") & has_depth()
    )
    return two_sided_df.groupBy(*SERIES_KEYS).agg(
        log(count("*")).alias("log_quotes"),
        log(avg(spread().cast("double") / col("ask_pr"))).alias("log_spread"),
        log(avg(depth())).alias("log_depth"),
    )


@dataclass(frozen=True)
class _Clustering:
    """A cluster assignment and the centroid of each non-empty cluster."""

    cluster: Column
    means: dict[int, list[float]]
    # Number of points that changed cluster since the previous assignment.
    moved: int

    @classmethod
    def measure(
        cls, points_df: DataFrame, cluster: Column, previous_cluster: Column
    ) -> Self:
        """Compute centroids and count reassigned points in a single aggregation, collecting one row per cluster."""
        centroid_expr = array(
            *[avg(col("point")[axis]) for axis in range(len(FEATURES))]
        )
        assigned_df = points_df.select(
            "point", cluster.alias("cluster"), previous_cluster.alias("previous")
        )
        rows = sorted(
            assigned_df.groupBy("cluster")
            .agg(centroid_expr, expr("count_if(cluster != previous)"))
            .collect()
        )
        return cls(
            cluster,
            {index: centroid for index, centroid, _ in rows},
            sum(moved for _, _, moved in rows),
        )


def _nearest_centroid(centroids: Sequence[list[float]]) -> Column:
    """Return a struct of the squared `distance` from `point` to its nearest centroid and that centroid's `cluster`."""

    def candidate_sql(index: int, centroid: list[float]) -> str:
        distance_sql = " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        return f"struct({distance_sql} AS distance, {index} AS cluster)"

    return expr(
        f"array_min(array({', '.join(candidate_sql(*item) for item in enumerate(centroids))}))"
    )


def _fill_empty_clusters(
    points_df: DataFrame, clustering: _Clustering, k: int
) -> _Clustering:
    """Seed clusters at the points farthest from any centroid, until there are `k` or every point is at a centroid."""
    while len(clustering.means) < k:
        centroids = list(clustering.means.values())
        distance, farthest = points_df.agg(
            F.max(struct(_nearest_centroid(centroids)["distance"], "point"))
        ).first()[0]
        if distance < _NUMERIC_TOLERANCE**2:
            break
        clustering = _Clustering.measure(
            points_df,
            _nearest_centroid([*centroids, farthest])["cluster"],
            clustering.cluster,
        )
    return clustering


def _k_means(
    points_df: DataFrame, initial_cluster: Column, k: int, tolerance: float
) -> _Clustering:
    """Run Lloyd's algorithm from `initial_cluster` until an iteration would reassign at most `tolerance` points."""
    current = _Clustering.measure(points_df, initial_cluster, initial_cluster)
    while True:
        updated = _Clustering.measure(
            points_df,
            _nearest_centroid(list(current.means.values()))["cluster"],
            current.cluster,
        )
        if updated.moved <= tolerance and len(updated.means) == len(current.means):
            return current
        current = _fill_empty_clusters(points_df, updated, k)


def assign_tiers(features_df: DataFrame, num_tiers: int = TIER_COUNT) -> DataFrame:
    """Add a `tier` column using k-means on the standardized features. Tier 1 is the most actively quoted.

    MLlib's k-means uses random initialization. This implementation starts from equal-sized buckets by quote
    count, so it is deterministic and never fits worse than that baseline.
    """
    ranked_df = with_row_number(
        features_df, [asc(name) for name in (FEATURES[0], *SERIES_KEYS)], "rank"
    )
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in FEATURES]
    num_series, *feature_stats = ranked_df.agg(count("*"), *stat_exprs).first()
    if not num_series:
        return features_df.withColumn("tier", lit(None).cast("int"))
    scaled_features = [
        (col(name) - mean) / stddev if stddev > _NUMERIC_TOLERANCE else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    points_df = ranked_df.withColumn("point", array(*scaled_features))
    initial_cluster = expr(
        f"CAST((rank - 1) * {min(num_tiers, num_series)} div {num_series} AS INT)"
    )
    clustering = _k_means(
        points_df,
        initial_cluster,
        num_tiers,
        tolerance=num_series * _CONVERGENCE_FRACTION,
    )
    clusters_by_activity = sorted(
        clustering.means, key=clustering.means.get, reverse=True
    )
    tier = array_position(lit(clusters_by_activity), clustering.cluster).cast("int")
    return points_df.select(*features_df.columns, tier.alias("tier"))


def liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each quoted series to one of four liquidity tiers."""
    return assign_tiers(compute_liquidity_features(read_quotes(spark, data_dir)))
