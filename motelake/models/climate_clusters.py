"""K-means clustering of places by their average daily temperature curve.

Clusters are initialised by sorting the places by mean temperature and splitting them into equal-sized bands. No
k-means iteration increases the within-cluster variance, so the result is deterministic and at least as compact as
that initial assignment. Only the centroids are collected to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import hour_of_day, has_event_time
from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import is_finite
from motelake.operators.ranking import with_global_rank

_HOURS_PER_DAY = 24
# K-means has converged once an iteration reassigns at most this fraction of the places.
_CONVERGED_FRACTION = 0.001
# At the iteration limit, at most this fraction of the places may be closer to another cluster's centroid.
_MAX_REASSIGNED_FRACTION = 0.05

Centroids = list[list[float]]


class ClusterConvergenceError(RuntimeError):
    """K-means reached the iteration limit without a usable clustering. Increase ``max_passes``."""


@dataclass(frozen=True)
class ClimateClusters:
    """K-means result: ``places`` with ``cluster_id`` and ``centre_distance``, and the centroids by cluster id."""

    places: DataFrame
    centres: Centroids

    def mean_curves(self) -> DataFrame:
        """Return the centroids as one row per cluster and ``hour`` of the day, with the mean ``temperature``."""
        curves = self.places.sparkSession.range(1).select(
            F.posexplode(F.expr(_centroids_to_sql(self.centres)))
        )
        return curves.selectExpr(
            "pos AS cluster_id", "posexplode(col) AS (hour, temperature)"
        )


def compute_daily_curves(readings: DataFrame) -> DataFrame:
    """Compute ``curve``, the mean temperature per hour of the day, for each place with data for all 24 hours."""
    return (
        readings.filter(
            all_not_null("dev_place") & is_finite("temperature") & has_event_time()
        )
        .groupBy("dev_place", hour_of_day().alias("hour"))
        .agg(F.avg("temperature").alias("mean"))
        .groupBy("dev_place")
        .agg(
            F.avg("mean").alias("mean_temp"),
            F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias(
                "curve"
            ),
        )
        .filter(F.size("curve") == _HOURS_PER_DAY)
    )


def cluster_places(
    readings: DataFrame, num_clusters: int = 4, max_passes: int = 100
) -> ClimateClusters:
    """Group places into ``num_clusters`` non-empty clusters, or one per distinct curve if there are fewer.

    Raises :class:`ClusterConvergenceError` if, after ``max_passes`` iterations, a cluster is empty or more than 5%
    of the places would still be reassigned.
    """
    curves = with_global_rank(
        compute_daily_curves(readings),
        [F.col("mean_temp"), F.col("dev_place")],
        "position",
    )
    num_places, num_distinct_curves = curves.agg(
        F.count("*"), F.count_distinct("curve")
    ).first()
    num_clusters = min(num_clusters, num_distinct_curves)

    assignment = _assign_equal_bands(num_places, max(num_clusters, 1))
    prev_assignment = F.lit(-1)
    for iteration in range(max_passes + 1):
        centroids, num_reassigned = _compute_centroids(
            curves, assignment, prev_assignment
        )
        if (
            len(centroids) == num_clusters
            and num_reassigned <= _CONVERGED_FRACTION * num_places
        ):
            break
        if iteration == max_passes:
            _, num_unstable = _compute_centroids(
                curves, _nearest_centroid(centroids), assignment
            )
            if (
                len(centroids) < num_clusters
                or num_unstable > _MAX_REASSIGNED_FRACTION * num_places
            ):
                raise ClusterConvergenceError(
                    f"{len(centroids)} clusters, and {num_unstable} of {num_places} places would still move."
                )
            break
        # Reseed each empty cluster with the curve farthest from its nearest centroid.
        while len(centroids) < num_clusters:
            centroids.append(
                curves.agg(
                    F.max_by("curve", F.array_min(_squared_distances(centroids)))
                ).first()[0]
            )
        assignment, prev_assignment = _nearest_centroid(centroids), assignment

    assigned = curves.withColumn("cluster_id", assignment).withColumn(
        "centre_distance", F.sqrt(F.get(_squared_distances(centroids), "cluster_id"))
    )
    return ClimateClusters(
        assigned.select("dev_place", "mean_temp", "cluster_id", "centre_distance"),
        centroids,
    )


def _assign_equal_bands(num_places: int, num_bands: int) -> Column:
    """Map each place's ``position`` to an equal-sized band. Any remainder goes to the first bands."""
    band_size, remainder = divmod(num_places, num_bands)
    upper_bounds = [
        band * band_size + min(band, remainder) for band in range(1, num_bands)
    ]
    return sum(
        ((F.col("position") > bound).cast("int") for bound in upper_bounds), F.lit(0)
    )


def _compute_centroids(
    curves: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centroids, int]:
    """Return the centroids of the non-empty clusters and the number of reassigned places."""
    mean_curve = F.expr(
        f"array({', '.join(f'avg(curve[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    cluster_stats = (
        curves.select(
            "curve", assignment.alias("cluster_id"), prev_assignment.alias("previous")
        )
        .groupBy("cluster_id")
        .agg(mean_curve, F.count_if(F.col("cluster_id") != F.col("previous")))
        .collect()
    )
    return [centroid for _, centroid, _ in sorted(cluster_stats)], sum(
        count for _, _, count in cluster_stats
    )


def _centroids_to_sql(centroids: Centroids) -> str:
    return f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"


def _squared_distances(centroids: Centroids) -> Column:
    return F.expr(f"""transform(
            {_centroids_to_sql(centroids)},
            centre -> aggregate(zip_with(curve, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, d) -> sum + d)
        )""")


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = F.arrays_zip(
        _squared_distances(centroids).alias("distance"),
        F.lit(list(range(len(centroids)))).alias("id"),
    )
    return F.array_min(candidates)["id"]
