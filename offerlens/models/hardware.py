"""Compare machines by hardware: nearest neighbours, clustering and price regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    get,
    inline,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    unix_micros,
)

from offerlens.operators.cleaning import (
    filter_known_machines,
    filter_by_side,
    filter_by_gpu_count,
)
from offerlens.primitives.neighbours import nearest_neighbours
from offerlens.schema import ASK
from offerlens.session import checkpoint

# Compared on a log scale, so that doubling any feature contributes the same distance.
PROFILE_COLUMNS = ("cpu_cores", "cpu_ram", "disk_bw", "inet_down", "pcie_bw")

LOG_FEATURES = ("cpu_cores", "cpu_ram", "inet_down")
LINEAR_FEATURES = ("pci_gen", "reliability2")

MAX_CLUSTERING_ATTEMPTS = 20
# Rounding when merging partitions can give a constant column a slightly nonzero variance.
VARIANCE_EPSILON = 1e-24


def get_latest_offers(
    offers: DataFrame, positive_cols: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Return each machine's latest 1-GPU ask in which all ``positive_cols`` are greater than zero."""
    valid_offers = filter_by_gpu_count(
        filter_by_side(filter_known_machines(offers), ASK)
    ).filter(" AND ".join(f"{name} > 0" for name in positive_cols))
    latest_offer = min_by(
        struct(*positive_cols, *also), struct(-unix_micros("timestamp"), "seq")
    )
    return (
        valid_offers.groupBy("machine_id")
        .agg(latest_offer.alias("offer"))
        .select("machine_id", "offer.*")
    )


def _hardware_feature_vector() -> Column:
    return array(*[log(name) for name in PROFILE_COLUMNS])


def comparable_machines(offers: DataFrame, k: int = 5) -> DataFrame:
    """Return each machine's ``k`` nearest neighbours by hardware, with both machines' prices."""
    machines = checkpoint(
        get_latest_offers(offers, ("dph_total", *PROFILE_COLUMNS)).select(
            col("machine_id").alias("id"),
            "dph_total",
            _hardware_feature_vector().alias("point"),
        )
    )
    return (
        nearest_neighbours(machines, k)
        .join(machines.select("id", "dph_total"), "id")
        .join(
            machines.selectExpr("id AS peer_id", "dph_total AS peer_price"), "peer_id"
        )
        .selectExpr(
            "id AS machine_id", "rank", "dph_total", "peer_id", "peer_price", "distance"
        )
    )


def hardware_clusters(offers: DataFrame, k: int = 6) -> DataFrame:
    """Assign machines to ``k`` clusters by k-means and return each one's distance to its centroid."""
    machines = checkpoint(
        get_latest_offers(offers, PROFILE_COLUMNS).select(
            "machine_id", _hardware_feature_vector().alias("point")
        )
    )
    # Deduplicate machines with identical hardware into one point weighted by their count.
    points = checkpoint(machines.groupBy("point").count())
    clustered_df = _assign_clusters(machines, points, min(k, points.count()))

    point = col("point")
    means = array(*[avg(point[axis]) for axis in range(len(PROFILE_COLUMNS))])
    centroids = [
        centroid
        for _, centroid in sorted(clustered_df.groupBy("cluster").agg(means).collect())
    ]
    centroid = get(lit(centroids).cast("array<array<double>>"), col("cluster"))
    distance = sqrt(
        sum((point[axis] - centroid[axis]) ** 2 for axis in range(len(PROFILE_COLUMNS)))
    )
    return clustered_df.select("machine_id", "cluster", distance.alias("distance"))


def _assign_clusters(machines: DataFrame, points: DataFrame, k: int) -> DataFrame:
    if k < 2:
        return machines.withColumn("cluster", lit(0))
    machines, points = (
        df.withColumn("features", array_to_vector(col("point")))
        for df in (machines, points)
    )
    kmeans = KMeans(predictionCol="cluster", weightCol="count", k=k, maxIter=100)
    # A poor initialisation can leave a cluster empty, so retry with a different seed.
    for attempt in range(MAX_CLUSTERING_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(machines)
    raise RuntimeError(
        f"k-means did not find {k} classes in {MAX_CLUSTERING_ATTEMPTS} attempts."
    )


def hardware_price_regression(offers: DataFrame) -> DataFrame:
    """Regress the log 1-GPU on-demand price on hardware features and return the OLS coefficients.

    The fit uses means and covariances computed in a single pass. Unlike MLlib's solver, it stays
    exact when features are constant or collinear, as they are in a fleet of similar machines.
    """
    terms = {f"ln_{name}": log(name) for name in LOG_FEATURES}
    terms |= {name: col(name) for name in LINEAR_FEATURES}
    variables = [*terms.values(), log("dph_total")]
    n_machines, means, covariances = (
        get_latest_offers(offers, ("dph_total", *LOG_FEATURES, *LINEAR_FEATURES))
        .agg(
            count("*"),
            array(*map(avg, variables)),
            array(*[covar_pop(a, b) for a in terms.values() for b in variables]),
        )
        .first()
    )
    coefficients = np.zeros(len(terms) + 1)
    if n_machines:
        cov_matrix = np.reshape(covariances, (len(terms), len(variables)))
        cov_matrix[np.abs(cov_matrix) < VARIANCE_EPSILON] = 0
        coefficients[1:] = np.linalg.lstsq(
            cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12
        )[0]
        coefficients[0] = means[-1] - coefficients[1:] @ means[:-1]
    coefficient_rows = arrays_zip(
        lit(["intercept", *terms]).alias("term"),
        lit(coefficients.tolist()).alias("coefficient"),
    )
    base_df = offers.sparkSession.range(min(n_machines, 1), numPartitions=1)
    return base_df.select(
        inline(coefficient_rows), lit(n_machines).cast("bigint").alias("n_machines")
    )
