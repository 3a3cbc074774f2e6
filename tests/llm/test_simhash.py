"""Tests that SimHash near-duplicate groups match a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cellmeter.folders import Workspace
from cellmeter.llm import simhash
from cellmeter.llm.components import connected_components
from cellmeter.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    lower_ascii,
    prose,
    collect_tuples,
    split_words,
)


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if groups[source] is not groups[target]:
            groups |= dict.fromkeys(merged := groups[source] | groups[target], merged)
    return groups


def all_pairs_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def test_fingerprints_and_groups_match_reference_for_near_duplicates_and_edge_cases(
    spark,
):
    base_words = prose("base", 700).split()
    overlapping_rows = [
        (doc_id, " ".join(base_words[4 * doc_id : 4 * doc_id + 500]))
        for doc_id in range(30)
    ]
    rows = [
        *overlapping_rows,
        (40, "two Words"),
        (41, "TWO\nwords"),
        (42, "a tie of five words"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = all_pairs_components([value for _, value in fingerprints], 4)
    assert max(map(len, groups.values())) > 3

    def get_group_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    actual = collect_tuples(simhash.near_duplicate_groups(make_corpus(spark, rows)))
    assert Counter(actual) == Counter(
        (doc_id, value, get_group_min_doc_id(value)) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "positions"), [(4, 1), (4, 2), (4, 3), (4, 4), (7, 1), (1, 7)]
)
def test_index_preserves_connectivity_at_any_depth_and_with_long_posting_lists(
    spark, distance, positions
):
    rng, fingerprints = random.Random(1), set()
    for flipped_bytes in [
        *combinations(range(8), distance),
        *combinations(range(8), distance + 1),
    ]:
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            value ^ sum(1 << 8 * byte + rng.randrange(8) for byte in flipped_bytes),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(80)
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    ).coalesce(1)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        edges = collect_tuples(
            simhash.near_duplicate_edges(
                fingerprints_df, distance, positions, block_length=8
            )
        )
    nodes = list(map(signed, fingerprints))
    assert components(nodes, edges) == all_pairs_components(nodes, distance)


def test_positions_per_list_grows_with_corpus_size():
    assert [simhash.positions_per_list(10**power, 4) for power in (3, 6, 9, 12)] == [
        1,
        2,
        3,
        4,
    ]


def test_finds_connected_components_spanning_multiple_tasks(spark):
    edges = [
        *((node, node + 1) for node in range(150)),
        *((-1, -leaf) for leaf in range(2, 60)),
        (500, 501),
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    group_by_node = dict(
        collect_tuples(
            connected_components(
                edges_df, Workspace.fresh(spark, "test"), edges_per_task=50
            ),
            "node",
            "group",
        )
    )
    assert components(group_by_node, group_by_node.items()) == components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(set(group_by_node.values())) == 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = map(prose, range(3))
    docs = make_corpus(
        spark,
        [
            (3, a),
            (2, a),
            (2, a),
            (None, a),
            (2, b),
            (None, c),
            (None, c),
            (7, None),
            (8, " "),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        [(2, a), (2, b), (None, c), (7, None)]
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_corpus_and_rejects_unsupported_max_distance(spark):
    assert simhash.near_duplicate_groups(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="guarantee"):
        simhash.near_duplicate_groups(make_corpus(spark, []), max_distance=8)
