"""Cluster shops into segments with a similar category mix.

K-means runs on long-format (shop, category, share) rows, so every category is its own dimension and
no feature vector is assembled. Centroids are stored in a table with one row per category. Several
attempts with different initializations share the same joins, and the lowest-cost one is selected.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    explode,
    expr,
    get,
    lit,
    log,
    min_by,
    posexplode,
    xxhash64,
)

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.storage.scratch import materialize

# Convergence threshold: the maximum fraction of shops not assigned to their nearest centroid.
_TOLERANCE = 0.005


def compute_category_shares(sales: DataFrame, min_sales: int) -> DataFrame:
    """Compute each category's `share` of `n_sales` for shops with at least `min_sales` sales."""
    category_counts = materialize(sales.groupBy("shop", "category").count())
    shop_counts = category_counts.groupBy("shop").agg(F.sum("count").alias("n_sales"))
    share = (col("count") / col("n_sales")).alias("share")
    eligible_counts = join_aggregate(
        category_counts, shop_counts.filter(col("n_sales") >= min_sales), ["shop"]
    )
    return eligible_counts.select("shop", "n_sales", "category", share)


def _compute_centroid_distances(
    shares: DataFrame, assignments: DataFrame, attempts: int, segments: int
) -> DataFrame:
    """Compute the squared `distances` to each centroid, per shop and attempt.

    Centroids are derived from the (shop, attempt, segment) rows in `assignments`. Each distance is
    expanded to |x|^2 - 2 x.m + |m|^2, so only the categories a shop sells need a row. It is null
    for an empty segment, and rounded so that floating-point summation order cannot break ties.
    """
    cluster_ids = range(attempts * segments)
    shop_clusters = assignments.select(
        "shop", (col("attempt") * segments + col("segment")).alias("cell")
    )
    cluster_sizes = dict(shop_clusters.groupBy("cell").count().collect())
    mean_exprs = (
        f"sum(if(cell = {cluster_id}, share, 0)) / {cluster_sizes.get(cluster_id, 1)}"
        for cluster_id in cluster_ids
    )
    by_category = shares.join(shop_clusters, "shop").groupBy("category")
    centroids = materialize(
        by_category.agg(expr(f"array({', '.join(mean_exprs)}) AS mean"))
    )
    squared_norms = centroids.selectExpr(
        *(f"sum(pow(mean[{cluster_id}], 2))" for cluster_id in cluster_ids)
    ).first()

    distance_exprs = [
        (
            f"round(abs(sum(share * (share - 2 * zeroifnull(mean[{cluster_id}]))) + {squared_norms[cluster_id]!r}D), 12)"
            if cluster_id in cluster_sizes
            else "double(NULL)"
        )
        for cluster_id in cluster_ids
    ]
    attempt_exprs = (
        f"array({', '.join(distance_exprs[start : start + segments])})"
        for start in cluster_ids[::segments]
    )
    return (
        shares.join(centroids, "category", "left")
        .groupBy("shop", "n_sales")
        .agg(expr(f"array({', '.join(attempt_exprs)}) AS all_distances"))
        .select(
            "shop", "n_sales", posexplode("all_distances").alias("attempt", "distances")
        )
    )


def _select_initial_centroids(
    shares: DataFrame, attempts: int, segments: int
) -> DataFrame:
    """Sample one seed shop per attempt and segment, weighted by distance (k-means++).

    No further seeds are selected once every shop coincides with an existing seed.
    """
    exponential_sample = -log(F.abs(xxhash64("shop", "attempt", "segment") / 2.0**63))
    attempt = explode(lit(list(range(attempts)))).alias("attempt")
    candidates = shares.select("shop", attempt, array(lit(1.0)).alias("distances"))
    seeds = None
    for segment in range(segments):
        # Square the squared distance to favour distant shops, so two seeds rarely share a cluster.
        weight = F.pow(array_min("distances"), 2)
        new_seeds = materialize(
            candidates.filter(weight > 0)
            .withColumn("segment", lit(segment))
            .groupBy("attempt", "segment")
            .agg(min_by("shop", exponential_sample / weight).alias("shop"))
        )
        seeds = new_seeds if seeds is None else seeds.unionByName(new_seeds)
        if segment + 1 < segments:
            candidates = _compute_centroid_distances(
                shares, seeds, attempts, segment + 1
            )
    return seeds


def segment_shops(
    sales: DataFrame, segments: int = 5, min_sales: int = 50, attempts: int = 8
) -> DataFrame:
    """Assign each shop with at least `min_sales` sales to a zero-based `segment`.

    `distance` is the squared Euclidean distance from the shop's category shares to its centroid.
    Fewer than `segments` segments are returned if there are not enough distinct category mixes.
    """
    shares = materialize(compute_category_shares(sales, min_sales))
    assignments = _select_initial_centroids(shares, attempts, segments)
    min_distance = array_min("distances")
    assigned_distance = get("distances", "segment")
    for iteration in itertools.count():
        shop_distances = _compute_centroid_distances(
            shares, assignments, attempts, segments
        )
        shop_distances = materialize(
            shop_distances.join(assignments, ["shop", "attempt"], "left")
        )
        attempt_metrics = shop_distances.groupBy("attempt").agg(
            F.round(F.sum(min_distance), 9).alias("cost"),
            avg((assigned_distance > min_distance).cast("int")).alias("misplaced"),
        )
        best = attempt_metrics.orderBy("cost", "attempt").first()
        if best is None or (iteration > 0 and best.misplaced <= _TOLERANCE):
            best_assignments = shop_distances.filter(
                col("attempt") == (best.attempt if best else 0)
            )
            return best_assignments.select(
                "shop", "n_sales", "segment", assigned_distance.alias("distance")
            )
        nearest_segment = (array_position("distances", min_distance) - 1).cast("int")
        assignments = shop_distances.select(
            "shop", "attempt", nearest_segment.alias("segment")
        )
