"""Cluster buyers into peer groups, with k-means on the share of their lines in each category.

Profiles and centroids are both stored with a row per category, so they scale to any number of
categories and buyers. Buyers with identical profiles are deduplicated into one weighted point, and
so share a group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, broadcast, col, expr, lit, when

from spendlens.operators.reports import fill_missing_category
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, materialize_for_join, scratch_scope

GROUP_COUNT = 6
MIN_LINES = 50

# K-means has converged once at most this fraction of buyers is nearer to another group's centroid.
MAX_MISPLACED = 0.02

# Tolerance for comparing distances, so rounding error cannot make a point oscillate between clusters.
_EPSILON = 1e-13


def assign_peer_groups(
    ledger: DataFrame, group_count: int = GROUP_COUNT, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return each buyer's ``group_no`` and squared ``distance`` from the group's centroid.

    Buyers with fewer than ``min_lines`` lines are excluded. There are ``group_count`` groups, or
    one per distinct profile if those are fewer, numbered in the order of their first buyer's name.
    """
    with scratch_scope(ledger.sparkSession) as keep:
        shares = _category_shares(ledger, min_lines)
        hash_exprs = (f"bit_xor(xxhash64({seed}, category, share))" for seed in (1, 2))
        buyers = materialize(
            shares.groupBy("buyer", "line_count").agg(
                expr(f"format_string('%016x%016x', {', '.join(hash_exprs)}) AS profile")
            )
        )
        points = materialize(
            buyers.groupBy("profile").agg(
                expr("count(*) AS weight"), expr("min(buyer) AS buyer")
            )
        )
        features = join_lookup(shares, points, ["buyer"]).select(
            "profile", "category", "share"
        )
        assignments = _cluster_points(points, materialize(features), group_count)

        # There is one row per group, so this window and broadcast are bounded by group_count.
        group_numbers = (
            assignments.groupBy("cluster")
            .agg(F.min("buyer").alias("first_buyer"))
            .selectExpr(
                "cluster", "row_number() OVER (ORDER BY first_buyer) AS group_no"
            )
        )
        return keep(
            join_lookup(buyers, assignments.drop("buyer"), ["profile"])
            .join(broadcast(group_numbers), "cluster")
            .select("buyer", "line_count", "group_no", "distance")
        )


def _category_shares(ledger: DataFrame, min_lines: int) -> DataFrame:
    lines = fill_missing_category(ledger.filter("buyer IS NOT NULL"))
    counts = materialize(
        lines.groupBy("buyer", "category").agg(expr("count(*) AS lines"))
    )
    totals = counts.groupBy("buyer").agg(expr("sum(lines) AS line_count"))
    eligible = join_lookup(
        counts,
        materialize_for_join(totals.filter(f"line_count >= {min_lines}")),
        ["buyer"],
    )
    return materialize(
        eligible.selectExpr(
            "buyer", "line_count", "category", "lines / line_count AS share"
        )
    )


def _starting_profiles(points: DataFrame, group_count: int) -> list[str]:
    """Pick the initial centroids. Profile IDs are hashes, so sorting gives a deterministic sample."""
    return [row.profile for row in points.orderBy("profile").take(group_count)]


def _cluster_points(
    points: DataFrame, features: DataFrame, group_count: int
) -> DataFrame:
    """Run k-means and return each point's ``cluster`` and ``distance``.

    Every iteration lowers the total distance, so the loop terminates.
    """
    seed_profiles = _starting_profiles(points, group_count)
    clusters = range(max(len(seed_profiles), 1))
    seed_position = array_position(
        lit(seed_profiles).cast("array<string>"), col("profile")
    )
    assignments = points.withColumn("cluster", seed_position.cast("int") - 1)
    while True:
        scored = materialize(_with_centroid_distances(assignments, features, clusters))
        transitions = (
            scored.groupBy("cluster", "nearest")
            .agg(F.sum("weight").alias("weight"))
            .collect()
        )
        misplaced_weight = sum(
            row.weight for row in transitions if row.cluster != row.nearest
        )
        all_assigned = all(row.cluster >= 0 for row in transitions)
        if all_assigned and misplaced_weight <= MAX_MISPLACED * sum(
            row.weight for row in transitions
        ):
            return scored
        assignments = scored.withColumn("cluster", col("nearest"))
        for empty_cluster in sorted(
            set(clusters) - {row.nearest for row in transitions}
        ):
            assignments = _reseed_empty_cluster(assignments, empty_cluster)


def _with_centroid_distances(
    assignments: DataFrame, features: DataFrame, clusters: range
) -> DataFrame:
    """Add each point's squared ``distance`` from its centroid, and the ``nearest`` cluster."""
    cluster_weights = dict(
        assignments.groupBy("cluster").agg(F.sum("weight")).collect()
    )
    point_cols = ["profile", "weight", "buyer", "cluster"]
    assigned_features = join_lookup(
        features, assignments.select(*point_cols), ["profile"]
    )
    mean_template = "sum(if(cluster = {}, share * weight, 0)) / {}"
    mean_exprs = (
        mean_template.format(cluster, cluster_weights.get(cluster, "NULL"))
        for cluster in clusters
    )
    centroids = materialize(
        assigned_features.groupBy("category").agg(
            expr(f"array({', '.join(mean_exprs)}) AS means"),
            expr("count(*) AS line_count"),
        )
    )
    squared_norms = centroids.agg(
        array(*(expr(f"sum(pow(means[{n}], 2))") for n in clusters))
    ).scalar()

    # A category missing from a profile adds only the centroid's squared value, already in the norm.
    partial_distances = array(
        *(expr(f"sum(share * (share - 2 * means[{n}]))") for n in clusters)
    )
    is_nearest_sql = f"d -> d <= array_min(distances) + {_EPSILON}"
    return (
        join_lookup(assigned_features, centroids, ["category"], centroids)
        .groupBy(*point_cols)
        .agg(partial_distances.alias("parts"))
        .withColumn("lengths", squared_norms)
        .withColumn(
            "distances", expr("zip_with(parts, lengths, (own, rest) -> own + rest)")
        )
        .withColumn("is_least", expr(f"transform(distances, {is_nearest_sql})"))
        .withColumn("first_least", array_position("is_least", True))
        .selectExpr(
            *point_cols,
            "greatest(get(distances, cluster), 0) AS distance",
            "if(get(is_least, cluster), cluster, int(first_least) - 1) AS nearest",
            "array_min(distances) AS least_distance",
        )
    )


def _reseed_empty_cluster(assignments: DataFrame, empty_cluster: int) -> DataFrame:
    """Reseed an empty cluster with the point farthest from any centroid, skipping singleton clusters."""
    farthest_profile = (
        assignments.groupBy("cluster")
        .agg(
            expr("count(*) AS points"),
            expr("max(struct(least_distance, profile)) AS far"),
        )
        .filter("points > 1")
        .selectExpr("max(far).profile")
        .first()[0]
    )
    new_cluster = when(col("profile") == farthest_profile, empty_cluster).otherwise(
        col("cluster")
    )
    return assignments.withColumn("cluster", new_cluster)
