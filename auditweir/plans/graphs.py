"""Graph algorithms implemented as iterative joins. Edges have the columns `source` and `target`.

Every iteration is materialized, so plans stay short and a lost executor costs at most one iteration.
High-degree nodes are handled by map-side aggregation and by `Lookup`, which salts them when it cannot broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import number_rows
from auditweir.plans.scratch import materialize, materialize_with_stats

NEIGHBOURS_PER_ROW = 4096
PAGE_RANK_CHECKPOINT_INTERVAL = 5


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `label` that identifies its connected component.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node takes the ID with the lowest hash among
    itself and its neighbours, which shrinks the graph by a constant factor per iteration, regardless of diameter.
    """
    labels = nodes.select("node", col("node").alias("label"))
    for seed in count():
        symmetric_edges = edges.filter("source != target").select(
            inline(_bidirectional_edges())
        )
        priorities = [
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
            for endpoint in ("source", "target")
        ]
        label_mapping = Lookup.of(
            symmetric_edges.groupBy("source").agg(
                F.min(least(*priorities))["name"].alias("name")
            )
        )
        if not label_mapping.stats["rows"]:
            return labels
        labels = _relabel_nodes(labels, "label", label_mapping)
        labels = labels if label_mapping.small else materialize(labels)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "source", label_mapping), "target", label_mapping
        ).filter("source != target")
        edges, edge_stats = materialize_with_stats(contracted_edges.distinct())
        if not edge_stats["rows"]:
            return labels


def reach(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Compute, per `source`, the number of other `reachable` nodes, the number of `direct_targets`, and `max_hops`.

    Paths stay within one `partition_cols` group. A multi-source BFS packs 64 sources per row into a
    bitmask (Then et al., 2014), so the pairs of the transitive closure are never stored.
    """
    edges = materialize(edges.select(*partition_cols, "source", "target").distinct())
    origins = materialize(
        number_rows(
            edges.select(*partition_cols, "source").distinct(),
            partition_cols,
            "origin_no",
        )
    )
    visits = origins.selectExpr(
        *partition_cols,
        "source",
        "origin_no div 64 AS word",
        "0L AS seen",
        "1L << origin_no % 64 AS fresh",
    )
    # Per node, `seen` is the bitmask of origins that have reached it and `fresh` of those added in the last hop.
    levels = []
    for hops in count():
        merged = visits.groupBy(*partition_cols, "source", "word").agg(
            expr("bit_or(seen | fresh) AS seen"),
            expr("bit_or(fresh) & ~bit_or(seen) AS fresh"),
        )
        state = Lookup.of(merged, advancing=count_if(col("fresh") != 0))
        frontier = state.narrowed(lambda rows: rows.filter("fresh != 0").drop("seen"))
        levels.append(frontier.rows.withColumn("hops", lit(hops)))
        if not state.stats["advancing"]:
            break
        arrivals = frontier.join(edges, [*partition_cols, "source"], "inner")
        visits = state.rows.withColumn("fresh", lit(0)).unionByName(
            arrivals.selectExpr(
                *partition_cols, "target AS source", "word", "0L AS seen", "fresh"
            )
        )
    origin_no_expr = "explode(transform(filter(sequence(0, 63), bit -> getbit(fresh, bit) = 1), bit -> word * 64 + bit))"
    totals = (
        reduce(DataFrame.unionByName, levels)
        .selectExpr(*partition_cols, "hops", f"{origin_no_expr} AS origin_no")
        .groupBy(*partition_cols, "origin_no")
        .agg(
            count_if(col("hops") > 0).alias("reachable"),
            count_if(col("hops") == 1).alias("direct_targets"),
            F.max("hops").alias("max_hops"),
        )
    )
    return origins.join(totals, [*partition_cols, "origin_no"]).drop("origin_no")


def compute_earliest_arrivals(
    entries: DataFrame, edges: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Compute the earliest `reached_at` for each `node` over time-respecting paths.

    Entries reach their `target` at `time` unconditionally. An edge does so only if its `source` was reached
    strictly earlier. `by_entry` indicates whether an entry reaches the node at its earliest time.
    """
    edges = materialize(
        edges.select(*partition_cols, col("source").alias("node"), "target", "time")
    )

    def build_candidates(df: DataFrame, by_entry: bool) -> DataFrame:
        arrivals = df.selectExpr(
            *partition_cols, "target AS node", "time AS reached_at"
        )
        return arrivals.withColumns({"improved": lit(True), "by_entry": lit(by_entry)})

    candidates = build_candidates(entries, by_entry=True)
    while True:
        # On ties the existing arrival sorts first, so only a strictly earlier one counts as improved.
        earliest = F.min(struct("reached_at", "improved", "by_entry"))
        best_arrivals = candidates.groupBy(*partition_cols, "node").agg(
            earliest.alias("best")
        )
        state = Lookup.of(
            best_arrivals.select(*partition_cols, "node", "best.*"),
            improving=count_if("improved"),
        )
        if not state.stats["improving"]:
            return state.rows.drop("improved")
        frontier = state.narrowed(lambda rows: rows.filter("improved"))
        outgoing_edges = frontier.join(
            edges, [*partition_cols, "node"], "inner"
        ).filter("time > reached_at")
        candidates = state.rows.withColumn("improved", lit(False)).unionByName(
            build_candidates(outgoing_edges, by_entry=False)
        )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `node`, `degree` and PageRank `score` for an undirected graph. Each edge must be listed once."""
    symmetric_edges = materialize(edges).select(inline(_bidirectional_edges()))
    degrees = Lookup.of(
        symmetric_edges.groupBy("source").agg(F.count("*").alias("degree"))
    )
    num_nodes = max(degrees.stats["rows"], 1)
    # Split large adjacency lists into rows of bounded length so that separate tasks can explode them.
    num_parts = ceil(col("degree") / NEIGHBOURS_PER_ROW)
    neighbours = materialize(
        degrees.join(symmetric_edges, ["source"], "inner")
        .groupBy("source", pmod(xxhash64("target"), num_parts).alias("part"))
        .agg(collect_list("target").alias("targets"))
    )
    scores = degrees.rows.withColumn("score", lit(1 / num_nodes))
    for iteration in range(iterations):
        if iteration and iteration % PAGE_RANK_CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        shares = scores.select(
            "source",
            explode(sequence(lit(0), num_parts - 1)).alias("part"),
            expr("score / degree AS share"),
        )
        contributions = shares.join(neighbours, ["source", "part"]).select(
            explode("targets").alias("source"), "share"
        )
        scores = contributions.groupBy("source").agg(
            F.count("*").alias("degree"),
            ((1 - damping) / num_nodes + damping * F.sum("share")).alias("score"),
        )
    return scores.withColumnRenamed("source", "node")


def _bidirectional_edges() -> Column:
    return expr(
        "array(struct(source, target), struct(target AS source, source AS target))"
    )


def _relabel_nodes(rows: DataFrame, column: str, label_mapping: Lookup) -> DataFrame:
    joined = label_mapping.narrowed(lambda df: df.toDF(column, "_name")).join(
        rows, [column]
    )
    return joined.withColumn(column, coalesce("_name", column)).drop("_name")
