"""k-means clustering of profiles within each semantic type."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rulewright.functions.sql import array_expr, finite_or_null
from rulewright.operators.labelling.votes import MEMBER_SCHEMA
from rulewright.operators.profiling.metrics import METRIC_NAMES, get_metrics_for_type
from rulewright.session import map_concurrently
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import COLUMN_KEY, SEED

CLUSTERS = 8

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
_POINTS_PER_TASK = 100_000


def kmeans_profiles(
    corpus: DataFrame, k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Group each semantic type's profiles into `k` clusters, or fewer if it has fewer distinct points.

    Metrics span many orders of magnitude, so each gets a signed log transform and is then standardised
    within the type. Clusters are numbered by descending size. The confidence is 1 - d1/d2, where d1 and
    d2 are the distances to the two nearest centroids. Returns assignments in `MEMBER_SCHEMA`.
    """
    spark = corpus.sparkSession
    log_metrics = array_expr(
        finite_or_null(f"sign({name}) * log1p(abs({name}))") for name in METRIC_NAMES
    )
    scaled = materialize(
        corpus.selectExpr(*COLUMN_KEY, "semantic_dtype", f"{log_metrics} AS logs")
    )
    # Safe to collect: one row per semantic type and metric.
    stats = (
        scaled.selectExpr("semantic_dtype", "posexplode(logs) AS (position, x)")
        .groupBy("semantic_dtype", "position")
        .agg(
            F.count("*").alias("profiles"),
            F.avg("x").alias("mean"),
            F.expr("IF(min(x) < max(x), stddev_pop(x), NULL)").alias("deviation"),
        )
        .collect()
    )

    def cluster_profiles(semantic_type: str) -> DataFrame:
        stats_by_metric = {
            METRIC_NAMES[row.position]: row
            for row in stats
            if row.semantic_dtype == semantic_type
        }
        point_expr = array_expr(
            _standardised(stats_by_metric[metric.name])
            for metric in get_metrics_for_type(semantic_type)
        )
        points = scaled.filter(F.col("semantic_dtype") == semantic_type).selectExpr(
            "*", f"{point_expr} AS point"
        )
        num_partitions = stats_by_metric["row_count"].profiles // _POINTS_PER_TASK + 1
        return _assign_clusters(points, _find_centres(points, k, seed, num_partitions))

    assignments = map_concurrently(
        spark, cluster_profiles, sorted({row.semantic_dtype for row in stats})
    )
    return reduce(
        DataFrame.unionByName, assignments, create_local_df(spark, [], MEMBER_SCHEMA)
    )


def _standardised(stats: Row) -> str:
    if not stats.deviation:
        return "0D"
    return f"coalesce((logs[{stats.position}] - {stats.mean!r}D) / {stats.deviation!r}D, 0D)"


def _find_centres(
    points: DataFrame, k: int, seed: int, num_partitions: int
) -> list[list[float]]:
    """Return the centroids, largest cluster first. Duplicate points are clustered as one weighted point."""
    point_counts = materialize(
        points.groupBy("point")
        .count()
        .repartition(num_partitions, "point")
        .sortWithinPartitions("point")
    )
    if len(first_rows := point_counts.take(k + 1)) <= k:
        return [row.point for row in sorted(first_rows, key=lambda row: -row["count"])]
    training_df = point_counts.select(
        array_to_vector("point").alias("features"), "count"
    )
    model = KMeans(
        k=k, weightCol="count", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, seed=seed
    ).fit(training_df)
    return fill_empty_clusters(
        point_counts, [centroid.tolist() for centroid in model.clusterCenters()], k
    )


def fill_empty_clusters(
    point_counts: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Return the centroids of exactly `k` non-empty clusters, largest first. Requires at least `k` distinct points.

    An empty cluster is reseeded at the point farthest from its nearest centroid, so it cannot become empty again.
    """
    while True:
        sizes = dict(
            _with_nearest_centres(point_counts, centroids)
            .groupBy(F.expr("nearest[0].number"))
            .sum("count")
            .collect()
        )
        centroids = [
            centroids[index]
            for index in sorted(sizes, key=lambda index: (-sizes[index], index))
        ]
        if len(centroids) == k:
            return centroids
        farthest = _with_nearest_centres(point_counts, centroids).selectExpr(
            "max(struct(nearest[0].distance, point)).point"
        )
        centroids.append(farthest.first()[0])


def _with_nearest_centres(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add `nearest`, an array of each centroid's `distance` and index (`number`), sorted by distance."""
    centroids_expr = array_expr(
        array_expr(f"{x!r}D" for x in centroid) for centroid in centroids
    )
    distance = "sqrt(aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
    nearest = f"sort_array(transform({centroids_expr}, (centre, number) -> struct({distance} AS distance, number AS number)))"
    return points.selectExpr("*", f"{nearest} AS nearest")


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    return _with_nearest_centres(points, centroids).selectExpr(
        *COLUMN_KEY,
        "'kmeans' AS clusterer",
        "concat(semantic_dtype, '_', nearest[0].number) AS cluster_name",
        "coalesce(1 - try_divide(nearest[0].distance, get(nearest, 1).distance), 1D) AS confidence",
    )
