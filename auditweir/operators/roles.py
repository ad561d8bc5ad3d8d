"""Role mining: frequent permission sets and users with similar access patterns."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    bit_xor,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from auditweir.functions.ecs import succeeded
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import Timeline, aggregate_preceding
from auditweir.plans.scratch import materialize
from auditweir.plans.spread import ensure_parallelism

# Footprints with more elements than this are hashed into buckets of about this size for comparison.
FOOTPRINT_PART = 20_000


def role_candidates(
    store: DataFrame, min_support: Fraction = Fraction(1, 10), max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` permissions, used by at least `min_support` of users (minimum two).

    Uses Apriori: only frequent itemsets are extended, one permission at a time. MLlib's FP-growth is unsuitable
    because it has no itemset size limit, and a role with 30 permissions has a billion frequent subsets.
    """
    if max_size < 2:
        raise ValueError("a role candidate has at least two permissions")
    allowed = store.filter("authz_decision = 'allow'")
    usage = allowed.selectExpr(
        "user_name", "resource_type || ':' || event_action AS permission"
    )
    user_permissions = materialize(usage.dropna().distinct())
    user_count = user_permissions.select("user_name").distinct().count()
    is_frequent = col("users") >= max(2, math.ceil(user_count * min_support))

    frequent_items = Lookup.of(
        user_permissions.groupBy("permission")
        .agg(count("*").alias("users"))
        .filter(is_frequent)
    )
    # Baskets hold only frequent permissions, so their size is at most the mean count per user divided by `min_support`.
    baskets = frequent_items.join(
        user_permissions, ["permission"], "left_semi"
    ).groupBy("user_name")
    baskets = baskets.agg(sort_array(collect_list("permission")).alias("rest"))
    # Deduplicate baskets so each is expanded once. `members` is an itemset and `rest` is the basket's remaining suffix.
    distinct_baskets = ensure_parallelism(
        materialize(baskets.groupBy("rest").count()), ["rest"]
    )
    itemsets = distinct_baskets.withColumn("members", F.slice("rest", 1, 0))

    frequent_itemsets = []
    for size in range(1, max_size + 1):
        itemsets = itemsets.select("*", posexplode("rest")).selectExpr(
            "array_append(members, col) AS members",
            "slice(rest, pos + 2, size(rest)) AS rest",
            "count",
        )
        if size > 1:
            frequent = Lookup.of(
                itemsets.groupBy("members")
                .agg(F.sum("count").alias("users"))
                .filter(is_frequent)
            )
            itemsets = (
                frequent.join(itemsets, ["members"], "left_semi")
                if size < max_size
                else itemsets
            )
            frequent_itemsets.append(frequent.rows)
    return reduce(DataFrame.unionByName, frequent_itemsets).select(
        array_join("members", ",").alias("permissions"),
        F.size("members").alias("set_size"),
        "users",
        (col("users") / max(user_count, 1)).alias("user_share"),
    )


def similar_users(
    store: DataFrame, threshold: Fraction = Fraction(3, 5), min_size: int = 3
) -> DataFrame:
    """Find all user pairs whose footprints have a Jaccard similarity of at least `threshold` (no false negatives).

    A footprint is the set of (cluster, namespace, resource type) tuples that a user accessed successfully.
    Footprints are deduplicated before comparison and expanded back into user pairs only in the final step.
    """
    scope_keys = ["cluster_name", "namespace_name", "resource_type"]
    accesses = (
        store.filter(succeeded())
        .dropna(subset=["user_name", *scope_keys])
        .select("user_name", *scope_keys)
        .distinct()
    )
    user_elements = materialize(
        accesses.select("user_name", struct(*scope_keys).alias("element"))
    )

    # Identify each footprint by its size and two independent 64-bit digests, to avoid collecting its elements.
    digests = [
        bit_xor(xxhash64(lit(seed), "element")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    users = user_elements.groupBy("user_name").agg(
        struct(count("*").alias("size"), *digests).alias("footprint")
    )
    users = Lookup.of(
        users.filter(col("footprint.size") >= min_size), largest=F.max("footprint.size")
    )
    footprint_aggs = F.min("user_name").alias("user_name"), count("*").alias("holders")
    footprints = Lookup.of(users.rows.groupBy("footprint").agg(*footprint_aggs))
    elements = materialize(
        footprints.join(user_elements, ["user_name"], "inner").select(
            "footprint", "element"
        )
    )

    parts = math.ceil((users.stats["largest"] or 1) / FOOTPRINT_PART)
    overlaps = _count_overlaps(
        _generate_candidate_pairs(elements, threshold), elements, parts
    )
    exact_matches = footprints.rows.filter("holders > 1").selectExpr(
        "footprint AS small", "footprint AS large", "footprint.size AS shared"
    )
    union_size = col("small.size") + col("large.size") - col("shared")
    matches = overlaps.unionByName(exact_matches).filter(
        col("shared") * threshold.denominator >= union_size * threshold.numerator
    )

    # Join from the user side so the pairs for a widely shared footprint are distributed across all tasks.
    user_matches = Lookup.of(matches).join(
        ensure_parallelism(users.rows.toDF("one", "small"), ["one"]), ["small"], "inner"
    )
    pairs = users.narrowed(lambda df: df.toDF("other", "large")).join(
        user_matches, ["large"], "inner"
    )
    return pairs.filter("small != large OR one < other").select(
        least("one", "other").alias("user_a"),
        greatest("one", "other").alias("user_b"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _generate_candidate_pairs(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate footprint pairs using prefix filtering (Xiao et al., 2008).

    Similar sets must share one of their rarest elements. Very common elements sort last in each footprint, so they
    generate no candidates.
    """
    frequencies = Lookup.of(
        elements.groupBy("element").agg(count("*").alias("popularity"))
    )
    with_frequency = frequencies.join(elements, ["element"], "inner")
    ranked = aggregate_preceding(
        with_frequency,
        Timeline(["footprint"], ["popularity", "element"]),
        rarer=(F.sum, lit(1)),
    )
    size = col("footprint.size")

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            col("remaining") * min_overlap.denominator >= size * min_overlap.numerator
        )

    ranked = ranked.select(
        "footprint", "element", (size - zeroifnull("rarer")).alias("remaining")
    )
    prefixes = Lookup.of(ranked.filter(is_in_prefix(threshold)))
    # The smaller set in a pair must share a larger fraction of its elements, so a shorter prefix is sufficient.
    small_prefixes = prefixes.narrowed(
        lambda df: df.filter(is_in_prefix(2 * threshold / (1 + threshold))).toDF(
            "small", "element", "small_rest"
        )
    )
    large_prefixes = ensure_parallelism(
        prefixes.rows.toDF("large", "element", "large_rest"), ["large"]
    )
    pairs = small_prefixes.join(large_prefixes, ["element"], "inner")
    overlap_ratio = threshold / (1 + threshold)
    can_qualify = (
        least("small_rest", "large_rest") * overlap_ratio.denominator
        >= (col("small.size") + col("large.size")) * overlap_ratio.numerator
    )
    return (
        pairs.filter((col("small") < col("large")) & can_qualify)
        .select("small", "large")
        .distinct()
    )


def _count_overlaps(
    candidates: DataFrame, elements: DataFrame, parts: int
) -> DataFrame:
    """Compute each pair's exact intersection size as `shared`, using `parts` hash buckets to bound array sizes."""
    bucket = pmod(xxhash64("element"), lit(parts)).alias("part")
    arrays = Lookup.of(
        elements.groupBy("footprint", bucket).agg(
            collect_list(to_json("element")).alias("elements")
        )
    )
    pairs = arrays.narrowed(lambda df: df.toDF("small", "part", "of_small")).join(
        candidates, ["small"], "inner"
    )
    pairs = arrays.narrowed(lambda df: df.toDF("large", "part", "of_large")).join(
        pairs, ["large", "part"], "inner"
    )
    return pairs.groupBy("small", "large").agg(
        F.sum(F.size(array_intersect("of_small", "of_large"))).alias("shared")
    )
