"""Partition antennas into load-balanced tracking areas with few handovers between them.

This is balanced graph partitioning by linear embedding (Aydin, Bateni and Mirrokni, WSDM 2016):

1. cluster the antennas hierarchically by merging along the heaviest edges;
2. sort by the cluster hierarchy to get a linear ordering that keeps neighbours together;
3. split the ordering into ranges of equal load;
4. reassign border antennas where that reduces cross-area handovers and keeps the loads within a tolerance.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.sums import sum_if, sum_or_zero
from cellmeter.operators.graph import (
    symmetrize_edges,
    contract_edges,
    with_endpoint_attribute,
)
from cellmeter.operators.joins import lookup
from cellmeter.operators.ranking import with_running_total
from cellmeter.reports.mobility import neighbour_edges

MIN_AREAS = 3


def plan_areas(
    usage: DataFrame,
    antennas_per_area: int = 75,
    tolerance: float = 0.1,
    refinements: int = 2,
) -> DataFrame:
    """Return each antenna's ``area``, its load in ``messages``, and its intra-area and cross-area handover counts.

    For balancing, each antenna's load is capped at the average number of messages per area.
    """
    workspace = Workspace.fresh(usage.sparkSession, "tracking-areas")
    edges = workspace.save(neighbour_edges(usage))
    antennas = workspace.save(
        usage.dropna(subset="antenna_id")
        .groupBy(F.col("antenna_id").alias("node"))
        .agg(F.count("*").alias("messages"))
    )
    num_antennas, total_messages = antennas.agg(
        F.count("*"), sum_or_zero("messages")
    ).first()
    num_areas = max(math.ceil(num_antennas / antennas_per_area), MIN_AREAS)
    antennas = antennas.withColumn(
        "load", F.least("messages", F.lit(math.ceil(total_messages / num_areas)))
    )
    target_load = max(antennas.agg(sum_or_zero("load")).first()[0], 1) / num_areas

    num_levels = math.ceil(math.log(max(num_antennas / num_areas, 1), 3)) + 1
    embedding = _with_hierarchy_sort_key(
        workspace.save(_with_ancestry(antennas, edges, num_levels, workspace))
    )
    cumulative_loads = with_running_total(embedding, "place", "load", workspace)
    midpoint = F.col("running_total") - F.col("load") / 2
    assignments = workspace.save(
        cumulative_loads.select(
            "node", "messages", "load", F.floor(midpoint / target_load).alias("area")
        )
    )
    for step in range(refinements):
        load_bounds = (target_load * (1 - tolerance), target_load * (1 + tolerance))
        assignments = workspace.save(
            _reassign_border_antennas(
                assignments, edges, *load_bounds, upwards=step % 2 == 0
            )
        )
    return _summarize_assignments(assignments, edges)


def _with_ancestry(
    antennas: DataFrame, edges: DataFrame, num_levels: int, workspace: Workspace
) -> DataFrame:
    """Add ``ancestry``: the antenna's path in the cluster hierarchy, from its top-level group down to itself."""
    antennas = antennas.withColumn("ancestry", F.array("node"))
    for level in range(num_levels):
        groups = workspace.save(_group_by_heaviest_edge(edges))
        parents = groups.withColumnRenamed("node", "top")
        antennas = (
            lookup(
                antennas.withColumn("top", F.col("ancestry")[0]),
                parents,
                ["top"],
                "left",
            )
            .withColumn(
                "ancestry", F.array_prepend("ancestry", F.coalesce("group", "top"))
            )
            .drop("top", "group")
        )
        if level < num_levels - 1:
            cross_group_edges = contract_edges(edges, groups).groupBy(
                "source", "target"
            )
            edges = workspace.save(
                cross_group_edges.agg(F.sum("weight").alias("weight"))
            )
    return antennas


def _with_hierarchy_sort_key(antennas: DataFrame) -> DataFrame:
    """Convert ``ancestry`` to ``place``, a sort key with one entry per level that keeps every group contiguous.

    At each level, the group with the highest-load antenna sorts first. It is the most expensive group to split,
    and the start of the ordering is farthest from an area boundary.
    """
    antenna_cols = ["node", "messages", "load"]
    members = antennas.select(
        *antenna_cols, F.posexplode("ancestry").alias("depth", "group")
    )
    group_priorities = members.groupBy("depth", "group").agg(
        (-F.max("load")).alias("lightness")
    )
    sort_key = F.sort_array(F.collect_list(F.struct("depth", "lightness", "group")))
    return (
        lookup(members, group_priorities, ["depth", "group"])
        .groupBy(*antenna_cols)
        .agg(sort_key.alias("place"))
    )


def _group_by_heaviest_edge(edges: DataFrame) -> DataFrame:
    """Group each node by the heaviest edge of the node it reaches after two hops along heaviest edges.

    Two nodes that are each other's heaviest neighbour form a group labelled with the smaller node id. Nodes
    whose paths reach that pair join the same group.
    """
    heaviest_edges = (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(F.max(F.struct("weight", "target"))["target"].alias("target"))
    )
    paths = heaviest_edges.select(F.col("source").alias("node"), "target")
    for _ in range(2):
        paths = lookup(
            paths.select("node", F.col("target").alias("source")),
            heaviest_edges,
            ["source"],
        )
    return paths.select("node", F.least("source", "target").alias("group"))


def _handovers_per_area(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each antenna's handovers by target area."""
    return (
        with_endpoint_attribute(symmetrize_edges(edges), assignments, "area")
        .groupBy(F.col("source").alias("node"), "source_area", "target_area")
        .agg(F.sum("weight").alias("weight"))
    )


def _reassign_border_antennas(
    assignments: DataFrame,
    edges: DataFrame,
    min_load: float,
    max_load: float,
    upwards: bool,
) -> DataFrame:
    """Move antennas to the area they have most handovers with, highest gain first, within the load bounds.

    Each pass moves only towards higher or only towards lower area numbers, so that two neighbours never swap areas.
    """
    source_area = F.col("source_area")
    target_area = F.col("target_area")
    best_move = F.max(
        F.when(
            target_area > source_area if upwards else target_area < source_area,
            F.struct("weight", "target_area"),
        )
    )
    candidate_moves = (
        _handovers_per_area(assignments, edges)
        .groupBy("node", "source_area")
        .agg(
            best_move["target_area"].alias("target_area"),
            (best_move["weight"] - sum_if(source_area == target_area, "weight")).alias(
                "gain"
            ),
        )
        .where(F.col("gain") > 0)
        .join(assignments.select("node", "load"), "node")
    )
    for area_col, slack in (
        ("target_area", max_load - F.sum("load")),
        ("source_area", F.sum("load") - min_load),
    ):
        slack_by_area = assignments.groupBy(F.col("area").alias(area_col)).agg(
            slack.alias("room")
        )
        gain_window = Window.partitionBy(area_col).orderBy(F.desc("gain"), "node")
        candidate_moves = (
            candidate_moves.join(slack_by_area, area_col)
            .where(F.col("load") <= F.col("room"))
            .withColumn("moved", F.sum("load").over(gain_window))
            .where(F.col("moved") <= F.col("room"))
            .drop("room", "moved")
        )
    with_moves = assignments.join(
        candidate_moves.select("node", "target_area"), "node", "left"
    )
    return with_moves.withColumn("area", F.coalesce("target_area", "area")).drop(
        "target_area"
    )


def _summarize_assignments(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    is_same_area = F.col("source_area") == F.col("target_area")
    handovers = (
        _handovers_per_area(assignments, edges)
        .groupBy("node")
        .agg(
            sum_if(is_same_area, "weight").alias("inner"),
            sum_if(~is_same_area, "weight").alias("border"),
        )
    )
    return assignments.join(handovers, "node", "left").select(
        F.col("node").alias("antenna_id"),
        F.col("area").cast("int"),
        "messages",
        F.zeroifnull("inner").alias("inner_handovers"),
        F.zeroifnull("border").alias("border_handovers"),
    )
