"""Unsupervised models of host activity: peer group clustering and daily anomaly scoring.

Each row's feature vector is the ``log1p`` of its four activity counts.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log1p,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from tripline.functions.times import utc_day
from tripline.operators.joins import union_all
from tripline.plans.archive import DETECTION_TABLES
from tripline.sources.folders import (
    materialize,
    materialize_measured,
    save_snapshot,
    work_folder,
)
from tripline.sources.tables import (
    filter_not_null,
    literal_table,
    on_hosts,
    read_table,
    read_tables,
)

_LOG = logging.getLogger(__name__)

ACTIVITIES = ("successes", "failures", "process_starts", "privilege_count")
CENTRE_SCHEMA = "cluster_no int, hosts bigint, centre array<double>"

# Retry clustering with another seed if the unexplained variance ratio exceeds this threshold.
_MAX_UNEXPLAINED_VARIANCE = 0.25
_SEEDS = 10
# Principal components with variance below this fraction of the largest are treated as constant.
_VARIANCE_TOLERANCE = 1e-10


def count_activities(
    logins: DataFrame, processes: DataFrame, privileges: DataFrame, *keys: Column | str
) -> DataFrame:
    """Count distinct events for each of the four activity types, grouped by ``keys``."""
    login_activity = when(col("success"), 0).when(~col("success"), 1)
    logs = ((logins, login_activity), (processes, lit(2)), (privileges, lit(3)))
    events = union_all(
        log.select(*keys, "event_id", activity.alias("activity"))
        for log, activity in logs
    )
    counts = (
        count_if(col("activity") == i).alias(name) for i, name in enumerate(ACTIVITIES)
    )
    return events.distinct().groupBy(*events.columns[: len(keys)]).agg(*counts)


def _log_features() -> list[Column]:
    return [log1p(name) for name in ACTIVITIES]


def _fit_kmeans(
    hosts: DataFrame, clusters: int, seed: int
) -> tuple[DataFrame, list[Row]]:
    """Return the hosts with their ``cluster_no``, and each cluster's size, centroid and sum of squares."""
    features = hosts.withColumn("features", array_to_vector(array(*_log_features())))
    # The default block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=clusters,
        seed=seed,
        tol=0.01,
        maxIter=30,
        solver="row",
        predictionCol="cluster_no",
    )
    assignments = estimator.fit(features).transform(features).drop("features")
    summary = assignments.groupBy("cluster_no").agg(
        count("*").alias("hosts"),
        array(*map(avg, _log_features())).alias("centre"),
        (sum(map(var_pop, _log_features())) * count("*")).alias("squares"),
    )
    return assignments, summary.collect()


def _unexplained_variance_ratio(clusters: list[Row]) -> float:
    sizes = np.array([c.hosts for c in clusters])
    centroids = np.array([c.centre for c in clusters])
    within_ss = sum(cluster.squares for cluster in clusters)
    between_ss = sizes @ np.square(
        centroids - np.average(centroids, axis=0, weights=sizes)
    ).sum(axis=1)
    return within_ss / (within_ss + between_ss) if within_ss else 0.0


def cluster_hosts(hosts: DataFrame, clusters: int = 8) -> tuple[DataFrame, DataFrame]:
    """Cluster hosts by activity counts using k-means.

    Returns the hosts with their ``cluster_no`` and ``distance`` to the centroid, and the centroids.
    If no seed meets the variance threshold, uses the best result and logs a warning.
    """
    hosts, n_hosts = materialize_measured(hosts)
    assignments, summary, best_ratio = (
        hosts.withColumn("cluster_no", lit(0)),
        [],
        np.inf,
    )
    for seed in range(_SEEDS if n_hosts else 0):
        result = _fit_kmeans(hosts, clusters, seed)
        if (ratio := _unexplained_variance_ratio(result[1])) < best_ratio:
            (assignments, summary), best_ratio = result, ratio
        if best_ratio <= _MAX_UNEXPLAINED_VARIANCE:
            break
    if n_hosts and best_ratio > _MAX_UNEXPLAINED_VARIANCE:
        _LOG.warning(
            "the best of %d clusterings leaves %.0f percent of the variance",
            _SEEDS,
            100 * best_ratio,
        )
    centroids = literal_table(
        hosts.sparkSession, [row[:3] for row in summary], CENTRE_SCHEMA
    )
    squared_distance = sum(
        (value - col("centre")[i]) ** 2 for i, value in enumerate(_log_features())
    )
    joined = assignments.join(broadcast(centroids), "cluster_no")
    return (
        joined.select(*assignments.columns, sqrt(squared_distance).alias("distance")),
        centroids,
    )


def host_behaviour_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster the inventoried hosts by activity so that each can be compared with its peers."""
    logs = (
        filter_not_null(log, "computer_name")
        for log in read_tables(spark, data_dir, *DETECTION_TABLES)
    )
    inventory = read_table(spark, data_dir, "host_inventory").select("computer_name")
    counts = count_activities(*logs, "computer_name")
    hosts, centroids = cluster_hosts(
        inventory.join(counts, "computer_name", "left").fillna(0)
    )
    save_snapshot(work_folder(spark, work_dir) / "cluster_centres", centroids)
    return hosts


def with_anomaly_score(counts: DataFrame) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance of each feature vector from the global mean.

    Only the mean and the 4x4 covariance matrix are collected to the driver. Principal components with
    near-zero variance are excluded.
    """
    counts = materialize(counts)
    features = _log_features()
    means, covariance = counts.agg(
        array(*(zeroifnull(avg(x)) for x in features)),
        array(*(zeroifnull(covar_pop(x, y)) for x in features for y in features)),
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(covariance, (len(features), len(features)))
    )
    centred = [value - mean for value, mean in zip(features, means)]
    has_variance = eigenvalues > _VARIANCE_TOLERANCE * max(
        eigenvalues.max(), _VARIANCE_TOLERANCE
    )
    whitening_matrix = (
        eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    ).T.tolist()
    squared_components = (
        sum(x * weight for x, weight in zip(centred, row)) ** 2
        for row in whitening_matrix
    )
    return counts.withColumn("score", sum(squared_components, lit(0.0)))


def host_day_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each host and day from daily activity counts."""
    logs = map(on_hosts, read_tables(spark, data_dir, *DETECTION_TABLES))
    day = utc_day("event_time").alias("event_day")
    return with_anomaly_score(count_activities(*logs, "computer_name", day))
