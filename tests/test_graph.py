"""Tests comparing the graph algorithms with reference implementations."""

import itertools
import random

import numpy as np
import pytest

from cellmeter.operators.graph import connected_components
from cellmeter.queries import load_sql, reports, with_input_definitions
from cellmeter.schemas import BIGINT, columns
from tests.support import assert_rows, create_df, run_sql

_RNG = random.Random(0)
GRAPHS = {
    "no edges": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "long chain": list(itertools.pairwise(range(500))),
    "star": [(leaf, 999) for leaf in range(300)],
    "sparse": [(_RNG.randrange(400), _RNG.randrange(400)) for _ in range(230)],
}


@pytest.mark.parametrize("shape", GRAPHS)
@pytest.mark.side_by_side
def test_connected_components_are_labeled_by_min_node_id(spark, shape):
    component_by_node = {}
    for edge in GRAPHS[shape]:
        merged = set().union(
            *(component_by_node.get(endpoint, {endpoint}) for endpoint in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_df(spark, columns(source=BIGINT, target=BIGINT), GRAPHS[shape])
    )
    assert_rows(
        result_df,
        *(
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        )
    )


@pytest.mark.side_by_side
def test_antenna_pagerank_matches_twenty_power_iterations(spark, data_dir):
    antennas_sql = "SELECT DISTINCT antenna_id FROM timed_usage WHERE id IS NOT NULL AND antenna_id IS NOT NULL"
    antennas = run_sql(data_dir, with_input_definitions(antennas_sql))[
        "antenna_id"
    ].to_pylist()
    weights = np.zeros((len(antennas), len(antennas)))
    for edge in run_sql(data_dir, load_sql("antenna_handovers")).to_pylist():
        weights[
            antennas.index(edge["from_antenna"]), antennas.index(edge["to_antenna"])
        ] = edge["handovers"]
    weights[weights.sum(axis=1) == 0] = 1
    scores = uniform = np.ones(len(antennas)) / len(antennas)
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    actual = dict(reports.antenna_handover_rank(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(antennas, scores, strict=True)), rel=1e-9)
