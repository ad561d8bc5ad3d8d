"""Access anomaly scoring by collaborative filtering, based on what similar callers access.

A first-time access is often harmless, such as an engineer opening another of their team's namespaces. Factorising
the history of all callers (implicit-feedback ALS: Hu, Koren and Volinsky, 2008) distinguishes this from a
first-time access that none of the caller's peers would make.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    log2,
    when,
)

from auditweir.functions.ecs import succeeded
from auditweir.functions.times import timestamp_literal
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import number_rows
from auditweir.plans.scratch import materialize

INTERACTIONS_PER_BLOCK = 200_000

# ALS `alpha` (the extra weight of an observed item per unit of log count) and `regParam` (the penalty on factors).
CONFIDENCE, REGULARISATION = 5.0, 0.5

# Lower bound on affinity. Caps the namespace and resource contributions to the score at about 10 bits each.
MIN_AFFINITY = 0.001

_ITEM_COLUMNS = {"namespace": "namespace_name", "resource": "resource_type"}
_ACCESS_KEY = ["user_name", *_ITEM_COLUMNS.values()]


def unusual_accesses(
    events: DataFrame, recent_from: datetime, rank: int = 16, iterations: int = 6
) -> DataFrame:
    """Return an anomaly `score` in bits per caller, namespace and resource type accessed since `recent_from`.

    `namespace_affinity` and `resource_affinity` measure how plausible each is for the caller: 1 if they accessed
    it successfully before, otherwise the model's estimate. Callers without history fall back to item popularity.
    The score is the negative base-2 logarithm of the product of the affinities, so 0 means a routine access.
    """
    accesses = events.dropna(subset=["user_name", "resource_type"])
    is_recent = col("event_time") >= timestamp_literal(recent_from)
    history = (
        accesses.filter(~is_recent & succeeded())
        .groupBy(*_ACCESS_KEY)
        .count()
        .select("*", _access_items())
    )
    ratings = materialize(
        history.groupBy("user_name", "item").agg(
            log1p(F.sum("count")).alias("strength")
        )
    )

    recent = accesses.filter(is_recent).groupBy(*_ACCESS_KEY)
    recent = recent.agg(
        count_distinct("event_id").alias("requests"),
        F.min("event_time").alias("first_seen"),
    )
    recent_pairs = materialize(
        recent.select("*", _access_items()).join(ratings, ["user_name", "item"], "left")
    )

    affinity = when(col("strength").isNotNull(), 1.0).otherwise(col("estimate"))
    affinity = F.round(least(greatest(affinity, lit(MIN_AFFINITY)), lit(1.0)), 4)
    affinity_aggs = [
        F.max(when(col("item").startswith(name), affinity)).alias(f"{name}_affinity")
        for name in _ITEM_COLUMNS
    ]
    affinities = (
        _with_estimates(recent_pairs, ratings, rank, iterations)
        .groupBy(*recent.columns)
        .agg(*affinity_aggs)
    )
    return affinities.withColumn(
        "score", log2(1 / (col("namespace_affinity") * col("resource_affinity")))
    )


def _with_estimates(
    pairs: DataFrame, ratings: DataFrame, rank: int, iterations: int
) -> DataFrame:
    """Fit ALS on the implicit `ratings` and add an `estimate` to each caller-item pair, null for unseen items."""
    users = Lookup.of(
        number_rows(ratings.select("user_name").distinct(), [], "user_no")
    )
    item_counts = ratings.groupBy("item").agg(count("*").alias("callers"))
    items = Lookup.of(number_rows(item_counts, [], "item_no"), habits=F.sum("callers"))
    if not items.stats["habits"]:
        return pairs.withColumn("estimate", lit(None).cast("double"))

    def with_indices(df: DataFrame) -> DataFrame:
        return items.join(users.join(df, ["user_name"]), ["item"])

    als = ALS(
        userCol="user_no",
        itemCol="item_no",
        ratingCol="strength",
        implicitPrefs=True,
        seed=0,
    )
    als.setParams(
        rank=rank, maxIter=iterations, alpha=CONFIDENCE, regParam=REGULARISATION
    )
    model = als.setNumBlocks(
        math.ceil(items.stats["habits"] / INTERACTIONS_PER_BLOCK)
    ).fit(with_indices(ratings))

    user_factors = Lookup.of(model.userFactors.toDF("user_no", "taste"))
    item_factors = Lookup.of(model.itemFactors.toDF("item_no", "appeal"))
    dot_product = expr(
        "aggregate(zip_with(taste, appeal, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
    popularity = col("callers") / users.stats["rows"]
    pairs_with_factors = item_factors.join(
        user_factors.join(with_indices(pairs), ["user_no"]), ["item_no"]
    )
    return pairs_with_factors.withColumn("estimate", coalesce(dot_product, popularity))


def _access_items() -> Column:
    """Explode an access into a namespace `item` and a resource `item`. Cluster scope counts as its own namespace."""
    items = [
        concat_ws(":", lit(item_type), column)
        for item_type, column in _ITEM_COLUMNS.items()
    ]
    return explode(array(*items)).alias("item")
