"""Tests that sums of quantized vectors match multiplication by the dense count matrix."""

import numpy as np
import pytest

from cellmeter.llm.vector_sums import (
    CHUNK_SIZE,
    Holders,
    split_into_blocks,
    quantize,
    sum_vectors,
)


@pytest.mark.parametrize("rows", [1, 2000])
def test_forward_and_transposed_sums_match_dense_products(rows):
    rng = np.random.default_rng(0)
    indices = (300 ** rng.random((rows, 16))).astype(np.uint16)
    counts = np.array([np.bincount(row, minlength=400) for row in indices])
    vectors_by_index, vectors_by_row = (
        quantize(rng.random((size, 5), np.float32), CHUNK_SIZE)[0]
        for size in (400, rows)
    )
    assert (
        sum_vectors(vectors_by_index, split_into_blocks(indices))
        == counts @ vectors_by_index
    ).all()
    total = np.ones((400, 5), np.float32)
    Holders.of(indices, 400).add(vectors_by_row, np.float32(2), total)
    assert (total == 1 + 2 * counts.T @ vectors_by_row).all()


def test_sums_max_values_without_overflow_and_preserves_zeros():
    vectors, scales = quantize(
        np.array([[3e9, -1e-9, 0], [1, 0, 0]], np.float32), CHUNK_SIZE, axis=0
    )
    [sums] = (
        sum_vectors(vectors, split_into_blocks(np.zeros((1, CHUNK_SIZE), int))) * scales
    )
    assert sums == pytest.approx(
        [3e9 * CHUNK_SIZE, -1e-9 * CHUNK_SIZE, 0], rel=1e-5, abs=0
    )
