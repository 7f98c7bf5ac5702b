"""Iterative graph algorithms on edge tables.

Every iteration is a join and an aggregation, so adjacency lists are never collected, and adaptive
query execution splits the skewed joins of high-degree nodes. Intermediate results are materialized,
which truncates lineage and lets a job survive executor loss without starting over.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import previous_non_null, with_window_measures
from tallyhouse.storage.scratch import materialize

_RANK_CHECKPOINT_INTERVAL = 5
_EDGES_PER_PART = 1024


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each (source, target) edge in both directions, preserving other columns."""
    other_columns = [
        name for name in edges_df.columns if name not in ("source", "target")
    ]
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges_df.select(
        inline(array(struct("source", "target"), reversed_edge)), *other_columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of undirected (source, target) edges, its `component` and size `n_nodes`.

    The component id is its minimum node. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges into the member of its neighbourhood with the lowest hash. The
    graph shrinks by a constant fraction per step, so even a long path takes O(log n) steps. On
    alternate steps a node may not choose itself, which merges all leaves of a hub at once.
    """
    remaining_df = materialize(edges_df.select("source", "target").distinct())
    label_mappings = []
    for step in itertools.count():
        source, target = (
            struct(
                xxhash64(lit(step), endpoint).alias("lot"), col(endpoint).alias("node")
            )
            for endpoint in ("source", "target")
        )
        candidate = least(source, target) if step % 2 else target
        mapping_df = materialize(
            symmetrize_edges(remaining_df)
            .groupBy(col("source").alias("node"))
            .agg(F.min(candidate).getField("node").alias("label"))
        )
        label_mappings.append(mapping_df)
        for endpoint in ("source", "target"):
            remaining_df = _relabel(remaining_df, endpoint, mapping_df)
        remaining_df = materialize(
            remaining_df.filter(col("source") != col("target")).distinct()
        )
        if remaining_df.isEmpty():
            break

    labels_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        labels_df = _relabel(mapping_df, "label", labels_df)
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("n_nodes")
    )
    return join_aggregate(labels_df, components_df, ["label"]).drop("label")


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Map the nodes in `column` through a (node, label) lookup, keeping unmatched nodes as is."""
    lookup_df = labels_df.select(col("node").alias(column), col("label").alias("_new"))
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_new")


def page_rank(links_df: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over undirected (source, target, weight) links, each listed once.

    Returns each `node` with its degree `neighbours` and its `score`; the scores sum to 1.

    Each node's edges are salted into buckets of bounded size, then partitioned and sorted once.
    Each iteration shuffles only the scores, replicated once per bucket. Lost cached partitions are
    recomputed from a materialized table.
    """
    edges_df = symmetrize_edges(materialize(links_df))
    degrees_df = edges_df.groupBy(col("source").alias("node")).agg(
        count("*").alias("neighbours"), F.sum("weight").alias("total")
    )
    # The iterations join and group on numeric surrogate keys, which is much faster than on strings.
    n_buckets = ceil(col("neighbours") / _EDGES_PER_PART)
    nodes_df = materialize(
        degrees_df.withColumns(
            {"id": monotonically_increasing_id(), "parts": n_buckets}
        )
    )
    targets_df = nodes_df.select("node", "id", "parts").toDF(
        "target", "target_id", "target_parts"
    )
    transitions_df = materialize(
        edges_df.join(nodes_df.withColumnRenamed("node", "source"), "source")
        .join(targets_df, "target")
        .select(
            "id",
            pmod(xxhash64("target_id"), "parts").alias("part"),
            "target_id",
            "target_parts",
            (col("weight") / col("total")).alias("share"),
        )
    )
    n_partitions = int(links_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transitions_df = (
        transitions_df.repartition(n_partitions, "id", "part")
        .sortWithinPartitions("id", "part")
        .persist()
    )

    uniform_score = 1 / max(nodes_df.count(), 1)
    scores_df = nodes_df.select("id", "parts", lit(uniform_score).alias("score"))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    try:
        for step in range(1, iterations + 1):
            replicated_df = scores_df.withColumn(
                "part", explode(sequence(lit(0), col("parts") - 1))
            )
            scores_df = (
                transitions_df.join(replicated_df.hint("merge"), ["id", "part"])
                .groupBy(
                    col("target_id").alias("id"), col("target_parts").alias("parts")
                )
                .agg(updated_score.alias("score"))
            )
            if step % _RANK_CHECKPOINT_INTERVAL == 0 or step == iterations:
                scores_df = materialize(scores_df)
    finally:
        transitions_df.unpersist()
    return nodes_df.join(scores_df, "id").select("node", "neighbours", "score")


def find_forest_roots(nodes_df: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`, given acyclic (node, parent) rows.

    A root has a null parent. Uses pointer jumping, which doubles the distance covered on each
    iteration. Nodes whose root is resolved are not rewritten.
    """
    is_root = col("parent").isNull()
    current_df = materialize(
        nodes_df.select(
            "node",
            coalesce("parent", "node").alias("root"),
            (~is_root).cast("int").alias("depth"),
            is_root.alias("found"),
        )
    )
    resolved_df = current_df.limit(0)
    while not (unresolved_df := current_df.filter(~col("found"))).isEmpty():
        all_nodes_df = resolved_df.unionByName(current_df)
        ancestors_df = all_nodes_df.select(
            col("node").alias("root"), struct("*").alias("ancestor")
        )
        resolved_df = resolved_df.unionByName(current_df.filter("found"))
        current_df = materialize(
            unresolved_df.join(ancestors_df, "root").select(
                "node",
                "ancestor.root",
                (col("depth") + col("ancestor.depth")).alias("depth"),
                "ancestor.found",
            )
        )
    return resolved_df.unionByName(current_df).drop("found")


def compute_earliest_arrivals(
    seeds_df: DataFrame, edges_df: DataFrame, single_hop_steps: int = 16
) -> DataFrame:
    """Return the earliest arrival time `reached_at` of each reachable `node` in a temporal graph.

    `seeds_df` has (node, reached_at) rows. An edge (source, target, time) can be traversed if its
    source was reached at or before its time. Each step expands the frontier of just-improved nodes.
    After `single_hop_steps` steps, it also follows shortcuts, which double in length each step.
    """
    time_columns = (col("time").alias("leaves"), col("time").alias("arrives"))
    hops_df = edges_df.filter(col("source") != col("target")).select(
        "source", "target", *time_columns
    )
    routes_df = shortcuts_df = materialize(hops_df.distinct())
    initial_df = seeds_df.groupBy("node").agg(F.min("reached_at").alias("reached_at"))
    reached_df = materialize(initial_df.withColumn("improved", lit(True)))
    for step in itertools.count():
        frontier_df = reached_df.filter("improved")
        if frontier_df.isEmpty():
            return reached_df.drop("improved")
        candidates_df = reached_df.withColumn("improved", lit(False)).union(
            _propagate_arrivals(frontier_df, routes_df)
        )
        if step >= single_hop_steps:
            shortcuts_df = materialize(_extend_routes_backward(shortcuts_df))
            candidates_df = candidates_df.union(
                _propagate_arrivals(reached_df, shortcuts_df)
            )
        # Ties keep the existing arrival, since false sorts before true.
        earliest = F.min(struct("reached_at", "improved")).alias("earliest")
        reached_df = materialize(
            candidates_df.groupBy("node").agg(earliest).select("node", "earliest.*")
        )


def _propagate_arrivals(reached_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return the arrivals via routes that depart at or after the time their source was reached."""
    join_condition = (col("source") == col("node")) & (
        col("leaves") >= col("reached_at")
    )
    return routes_df.join(reached_df, join_condition).select(
        "target", "arrives", lit(True)
    )


def _extend_routes_backward(routes_df: DataFrame) -> DataFrame:
    """As-of join each route to the latest route arriving at its source by its departure time.

    Each route has at most one match, so the row count never grows.
    """
    endpoints = stack(
        lit(2), "target", "arrives", lit(False), "source", "leaves", lit(True)
    )
    events_df = with_window_measures(
        routes_df.select("*", endpoints.alias("node", "time", "departs")),
        keys=["node"],
        order=["time", "departs"],
        feeder=previous_non_null(when(~col("departs"), struct("source", "leaves"))),
    )
    extended_df = events_df.filter(col("departs") & col("feeder").isNotNull())
    return extended_df.select("feeder.source", "target", "feeder.leaves", "arrives")
