"""Graph algorithms as joins and aggregations over an edge table with columns ``source`` and ``target``.

Each iteration is checkpointed to the shared workspace, which truncates lineage and limits recomputation after
an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.operators.joins import lookup


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.select(F.inline(F.array(forward, backward)), *attribute_cols)


def with_endpoint_attribute(
    edges: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a column of ``nodes`` onto both endpoints of each edge, as ``source_<column>`` and ``target_<column>``."""
    for endpoint in ("source", "target"):
        edges = lookup(
            edges,
            nodes.select(
                F.col("node").alias(endpoint),
                F.col(column).alias(f"{endpoint}_{column}"),
            ),
            [endpoint],
        )
    return edges


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``group``, using the smaller as ``source``, and drop intra-group edges."""
    group_cols = ("source_group", "target_group")
    return (
        with_endpoint_attribute(edges, groups, "group")
        .where(F.col(group_cols[0]) != F.col(group_cols[1]))
        .withColumns(
            {"source": F.least(*group_cols), "target": F.greatest(*group_cols)}
        )
        .drop(*group_cols)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component`` (the smallest node id in it) and component ``size``.

    Uses randomised contraction: every node is assigned to the node with the lowest hash among itself and its
    neighbours, and these groups become the nodes of the next iteration. Each iteration shrinks the graph by a
    constant fraction of its nodes, so the number of iterations is logarithmic even for one long chain.
    """
    spark = edges.sparkSession
    group_workspace = Workspace.fresh(spark, "component-groups")
    edge_workspace = Workspace.fresh(spark, "component-edges")
    edges = edge_workspace.save(edges.select("source", "target"))
    group_mappings: list[DataFrame] = []
    while not group_mappings or not edges.isEmpty():
        min_rank = F.least(
            _hash_rank("source", len(group_mappings)),
            _hash_rank("target", len(group_mappings)),
        )
        groups = (
            symmetrize_edges(edges)
            .groupBy(F.col("source").alias("node"))
            .agg(F.min(min_rank)["node"].alias("group"))
        )
        group_mappings.append(group_workspace.save(groups))
        edges = edge_workspace.save(
            contract_edges(edges, group_mappings[-1]).distinct()
        )
        edge_workspace.discard_all_but(1)

    labels = group_mappings.pop()
    for groups in reversed(group_mappings):
        parent_labels = labels.select(
            F.col("node").alias("group"), F.col("group").alias("final")
        )
        labels = lookup(groups, parent_labels, ["group"], "left").select(
            "node", F.coalesce("final", "group").alias("group")
        )
    labels = group_workspace.save(labels) if group_mappings else labels
    components = labels.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, ["group"]).drop("group")


def _hash_rank(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node_col).alias("rank"),
        F.col(node_col).alias("node"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node``, running a fixed number of iterations from uniform scores.

    The nodes are the endpoints of ``edges``; an edge with ``weight`` 0 adds its endpoints but propagates no score.
    Dangling nodes (those with no outgoing weight) distribute their score uniformly across all nodes.

    Scores sum to 1, so any score not propagated along an edge is redistributed uniformly.
    """
    spark = edges.sparkSession
    graph_workspace = Workspace.fresh(spark, "rank-graph")
    score_workspace = Workspace.fresh(spark, "rank-scores")
    edges = graph_workspace.save(edges)
    contributions = graph_workspace.save(
        symmetrize_edges(edges)
        .select("source", F.lit(0.0).alias("received"))
        .distinct()
    )
    num_nodes = contributions.count()

    weighted_edges = edges.where(F.col("weight") > 0)
    out_weights = weighted_edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing")
    )
    transitions = lookup(weighted_edges, out_weights, ["source"]).withColumn(
        "share", damping * F.col("weight") / F.col("outgoing")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = contributions.select(
        "source", F.col("source").alias("target"), F.lit(0.0).alias("share")
    )
    links = graph_workspace.save(
        transitions.select(*self_loops.columns).union(self_loops)
    )

    def compute_scores(contributions: DataFrame) -> DataFrame:
        base_score = (1 - contributions.agg(F.sum("received")).scalar()) / num_nodes
        return contributions.select(
            "source", (F.col("received") + base_score).alias("score")
        )

    for _ in range(iterations if num_nodes else 0):
        contributions = score_workspace.save(
            lookup(links, compute_scores(contributions), ["source"])
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        )
        score_workspace.discard_all_but(1)
    return compute_scores(contributions).withColumnRenamed("source", "node")
