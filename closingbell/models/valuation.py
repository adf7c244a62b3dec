"""Valuation models of price-to-book against return on equity: per-sector regression and market-wide clustering."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    exp,
    inline,
    isnotnull,
    lit,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint, checkpoint_and_count, create_local_dataframe

log = logging.getLogger(__name__)

_MIN_PEERS = 3
_RESTARTS = 8
# K-means has converged once at most this fraction of stocks is closer to another cluster's centroid.
_CONVERGENCE_TOLERANCE = 0.002

Centroids = Sequence[Sequence[float]]


def estimate_fair_price_to_book(dimension: DataFrame) -> DataFrame:
    """Regress log price-to-book on return on equity per sector and return each stock's implied `fair_pbr`."""
    stocks = checkpoint(
        _filter_valid_valuations(dimension)
        .filter(isnotnull("sector"))
        .select("stock_code", "sector", "roe", "pbr")
    )
    roe = col("roe").cast("double")
    log_pbr = F.log("pbr")
    sector_fits = stocks.groupBy("sector").agg(
        F.count(lit(1)).alias("peers"),
        when(F.min(roe) < F.max(roe), regr_slope(log_pbr, roe)).alias("slope"),
        avg(roe).alias("mean_roe"),
        avg(log_pbr).alias("mean_log_pbr"),
    )
    valid_fits = sector_fits.filter((col("peers") >= _MIN_PEERS) & isnotnull("slope"))
    fair_pbr = exp(col("mean_log_pbr") + col("slope") * (roe - col("mean_roe")))
    valuation_cols = fair_pbr.alias("fair_pbr"), try_divide("pbr", fair_pbr).alias(
        "price_to_fair"
    )
    return lookup_join(stocks, valid_fits, ["sector"]).select(
        "stock_code", "sector", "peers", "slope", *valuation_cols
    )


def cluster_valuation_styles(
    stocks: DataFrame, num_clusters: int = 4, max_unexplained: float = 0.5
) -> DataFrame:
    """Cluster stocks by k-means on standardised return on equity and log price-to-book.

    The result has converged and has no empty clusters. For some data, no clustering keeps the unexplained
    fraction of variance within `max_unexplained`; if no restart does, the best is returned and a warning is logged.
    """
    stocks = checkpoint(
        _filter_valid_valuations(stocks).select("stock_code", "roe", "pbr")
    )
    features = [col("roe").cast("double"), F.log("pbr")]
    stddev_exprs = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in features
    ]
    stock_count, means, stddevs = stocks.agg(
        F.count(lit(1)), array(*map(avg, features)), array(*stddev_exprs)
    ).first()
    standardised = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    point = array(*standardised)

    points, distinct_count = checkpoint_and_count(
        stocks.groupBy("roe", "pbr").count().withColumn("point", point)
    )
    if distinct_count <= num_clusters:
        assignments = [
            (*point, cluster_id)
            for cluster_id, point in enumerate(
                sorted(points.select("roe", "pbr").collect())
            )
        ]
        assignments_df = create_local_dataframe(
            stocks.sparkSession,
            assignments,
            f"{stocks.select('roe', 'pbr').schema.toDDL()}, cluster int",
        )
        return stocks.join(broadcast(assignments_df), ["roe", "pbr"]).select(
            *stocks.columns, "cluster"
        )

    total_sum_squares = stock_count * sum(map(bool, stddevs))
    attempts = []
    for seed in range(_RESTARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            tol=2e-3,
            weightCol="count",
        )
        initial_centroids = kmeans.fit(
            points.withColumn("features", array_to_vector("point"))
        ).clusterCenters()
        attempts.append(
            _run_kmeans(
                points,
                [centroid.tolist() for centroid in initial_centroids],
                num_clusters,
            )
        )
        cost, centroids = min(attempts)
        if cost <= max_unexplained * total_sum_squares:
            break
    else:
        log.warning(
            "The best %d styles leave %.1f%% of the variance unexplained",
            num_clusters,
            100 * cost / total_sum_squares,
        )
    return stocks.withColumn("point", point).select(
        *stocks.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )


def _run_kmeans(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[float, Centroids]:
    """Run Lloyd's algorithm to convergence with no empty clusters; return the sum of squared errors and centroids."""
    count, point = col("count"), col("point")
    while True:
        assigned = points.select("*", inline(array(_nearest_centroid(centroids))))
        weighted_mean = array(
            *(F.sum(point[axis] * count) / F.sum(count) for axis in (0, 1))
        )
        means = [
            mean
            for _, mean in sorted(
                assigned.groupBy("cluster").agg(weighted_mean).collect()
            )
        ]
        if len(means) < num_clusters:
            # Reseed an empty cluster with the point farthest from its nearest centroid.
            centroids = [
                *means,
                points.agg(
                    F.max(struct(_nearest_centroid(means)["distance"], point))["point"]
                ).first()[0],
            ]
            continue
        squared_error = array(*map(_squared_distance, means))[col("cluster")]
        misassigned_expr = F.sum(
            when(squared_error > _nearest_centroid(means)["distance"], count).otherwise(
                0
            )
        ) / F.sum(count)
        cost, misassigned_fraction = assigned.agg(
            F.sum(squared_error * count), misassigned_expr
        ).first()
        if misassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return cost, centroids
        centroids = means


def _squared_distance(centre: Sequence[float]) -> Column:
    return sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centre))


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        struct(_squared_distance(c).alias("distance"), lit(i).alias("cluster"))
        for i, c in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _filter_valid_valuations(stocks: DataFrame) -> DataFrame:
    return stocks.filter(isnotnull("roe") & (col("pbr") > 0))
