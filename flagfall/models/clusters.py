"""Cluster pickup zones by hourly demand profile, such as office, nightlife and airport zones."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns, literal
from flagfall.operators.aggregates import filter_min_support
from flagfall.operators.columns import add_calendar_columns
from flagfall.operators.sizing import create_snapshot

Centres = Sequence[Sequence[float]]

HOURS = range(24)
MAX_STEPS = 500

# Tolerance for floating-point differences caused by summation order.
_TOLERANCE = 1e-13


def cluster_zone_profiles(
    fact: DataFrame, k: int = 4, min_trips: int = 30, seed: int = 1
) -> DataFrame:
    """Group zones into ``k`` clusters by their share of trips in each hour of the day.

    Each zone is assigned to the nearest centre and no cluster is empty. There are fewer than ``k``
    clusters only if there are fewer distinct profiles. Clusters are numbered in order of their
    smallest location id.
    """
    profiles = create_snapshot(zone_profiles(fact, min_trips), zones="count(*)")
    centres = [[0.0 for _ in HOURS]]
    if profiles.figures["zones"]:
        if k > 1:
            # The block solver fails when there are fewer distinct profiles than clusters.
            kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, solver="row")
            vectors = profiles.rows.select(array_to_vector("profile").alias("features"))
            centres = kmeans.fit(vectors).clusterCenters()
        centres = _refine_centres(profiles.rows, centres, k)
    return _assign_clusters(profiles.rows, centres).drop("profile")


def zone_profiles(fact: DataFrame, min_trips: int) -> DataFrame:
    """Compute ``trips_count`` and a ``profile`` of 24 hourly shares for each pickup location.

    Locations with fewer than ``min_trips`` trips are excluded.
    """
    hourly_counts = aggregate(
        add_calendar_columns(fact.filter("pickup_location_id != 0")),
        ["pickup_location_id AS location_id", "pickup_hour"],
        trips="count(*)",
    )
    shares = ", ".join(
        f"sum(if(pickup_hour = {hour}, trips, 0)) / sum(trips)" for hour in HOURS
    )
    zones = aggregate(
        hourly_counts,
        ["location_id"],
        trips_count="sum(trips)",
        profile=f"array({shares})",
    )
    return filter_min_support(zones, above=min_trips - 1)


def _refine_centres(profiles: DataFrame, centres: Centres, k: int) -> Centres:
    """Run exact Lloyd iterations until all clusters are populated, ordered and converged.

    Spark's k-means approximates distances and can leave a cluster empty, so its result is used only
    for initialization. Refinement almost always converges in two iterations.
    """
    mean_profile = f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})"
    for _ in range(MAX_STEPS):
        clusters = aggregate(
            _assign_clusters(profiles, centres),
            ["cluster_id"],
            centre=mean_profile,
            first_zone="min(location_id)",
            outlier="max(struct(centre_distance, profile))",
        ).collect()
        clusters.sort(key=lambda cluster: cluster.first_zone)
        new_centres = [cluster.centre for cluster in clusters]
        if len(new_centres) == len(centres) and np.allclose(
            new_centres, centres, rtol=0, atol=_TOLERANCE
        ):
            farthest = max(cluster.outlier for cluster in clusters)
            if len(centres) == k or farthest.centre_distance <= _TOLERANCE:
                return centres
            new_centres.append(farthest.profile)
        centres = new_centres
    raise ArithmeticError(f"The clusters still changed after {MAX_STEPS} steps")


def _assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    centre_literals = ", ".join(
        f"array({', '.join(map(literal, centre))})" for centre in centres
    )
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return with_columns(
        with_columns(
            profiles,
            distances=f"transform(array({centre_literals}), centre -> {distance})",
        ),
        cluster_id="int(array_position(distances, array_min(distances)) - 1)",
        centre_distance="array_min(distances)",
    ).drop("distances")
