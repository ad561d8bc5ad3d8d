"""Cluster callers into peer groups with k-means on their verb distributions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    get,
)

from auditweir.functions.ecs import is_complete
from auditweir.plans.scratch import materialize

# Verbs with their own dimension in the profile vector. All other verbs share one extra dimension.
VERBS = ("get", "list", "watch", "create", "update", "patch", "delete")


def peer_groups(events: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each caller's `peer_group` and the `distance` from their profile to that group's centroid.

    Groups are initialised by most frequent verb, which MLlib's k-means does not support. This makes the result
    deterministic and never worse than that baseline. Iteration stops when the fraction of callers closer to
    another group's centroid is at most `tolerance`.
    """
    counts = [count_if(col("verb") == verb) for verb in VERBS]
    counts.append(count_if(~col("verb").isin(*VERBS).eqNullSafe(True)))
    by_caller = events.filter(is_complete() & col("user_name").isNotNull()).groupBy(
        "user_name"
    )
    verb_shares = array(*[count / F.count("*") for count in counts])
    profiles = materialize(
        by_caller.agg(F.count("*").alias("requests"), verb_shares.alias("profile"))
    )

    top_verb_index = _index_of(col("profile"), array_max("profile"))
    assignments = profiles.withColumn("peer_group", top_verb_index)
    centroid = array(
        *[avg(col("profile")[index]) for index in range(len(counts))]
    ).alias("mean")
    centroids = dict(assignments.groupBy("peer_group").agg(centroid).collect())
    while True:
        # A single pass checks convergence and computes the next iteration's centroids.
        with_distances = assignments.withColumn(
            "distances", _centroid_distances(centroids)
        )
        distance = get("distances", "peer_group")
        min_distance = array_min("distances")
        nearest = _index_of(col("distances"), min_distance).alias("peer_group")
        reassigned_count = count_if(distance - min_distance > 1e-12).alias("misplaced")
        groups = (
            with_distances.groupBy(nearest)
            .agg(centroid, reassigned_count, F.count("*").alias("size"))
            .collect()
        )
        if sum(group["misplaced"] for group in groups) <= tolerance * sum(
            group["size"] for group in groups
        ):
            return with_distances.select(
                "user_name", "requests", "peer_group", distance.alias("distance")
            )
        assignments = profiles.withColumn(
            "distances", _centroid_distances(centroids)
        ).select(*profiles.columns, nearest)
        centroids = {group["peer_group"]: group["mean"] for group in groups}


def _centroid_distances(centroids: dict[int, list[float]]) -> Column:
    """Return the Euclidean distance from a profile to each group's centroid, or null for an empty group."""
    centroids_json = json.dumps(
        [centroids.get(group) for group in range(len(VERBS) + 1)]
    )
    sum_of_squares = " + ".join(
        f"pow(profile[{index}] - centre[{index}], 2)" for index in range(len(VERBS) + 1)
    )
    return expr(
        f"transform(from_json('{centroids_json}', 'array<array<double>>'), centre -> sqrt({sum_of_squares}))"
    )


def _index_of(values: Column, value: Column) -> Column:
    return (array_position(values, value) - 1).cast("int")
