"""Randomised singular value decomposition (SVD) of a tall sparse matrix stored as DataFrame rows.

Each row holds the distinct indices of its non-zero ``columns`` and their ``values``. Rows stay on the executors. Only
a thin basis with ``width`` rows is exchanged with the driver, regardless of the matrix's row count. It is transferred
through shared files because Spark would hold several copies of it for each broadcast and each result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellmeter.llm.arrays import from_lists, parent_indices
from cellmeter.llm.shared_files import load_mapped_array, save_array, scratch_folder
from cellmeter.llm.tasks import map_partitions

_NUM_BLOCKS = 16
# A batch this small has few non-zero columns, so it can be multiplied as a small dense matrix.
_ROW_BATCH_SIZE = 64

# Takes batches of rows of ``A`` and a basis, and returns ``A.T @ A @ basis``.
type Product = Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray]
# Takes the same arguments and yields ``A @ basis`` in row blocks.
type Projection = Callable[[Iterator[pa.RecordBatch], np.ndarray], Iterator[np.ndarray]]


def right_singular_vectors(
    rows: DataFrame,
    width: int,
    rank: int,
    oversampling: int = 16,
    iterations: int = 2,
    seed: int = 0,
    multiply: Product | None = None,
    project: Projection | None = None,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as columns, using randomised subspace iteration.

    Makes ``iterations + 1`` passes over the rows. Vectors beyond the rank of the matrix are zero.
    Pass a custom ``multiply`` for matrices that are not stored as ``columns`` and ``values``. If ``project`` is also
    provided, the final pass skips the multiplication by the transposed matrix.
    """
    if multiply is None:
        rows = rows.select("columns", "values")
        multiply = _sparse_product
    basis = np.random.default_rng(seed).standard_normal(
        (width, rank + oversampling), np.float32
    )
    for _ in range(iterations):
        basis = _gram_product(rows, basis, multiply, width)
        _orthonormalise(basis)
    if project is None:
        projected_gram = basis.T @ _gram_product(rows, basis, multiply, width)
    else:
        projected_gram = _gram_product(
            rows, basis, partial(_projected_product, project), basis.shape[1]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(projected_gram)
    return basis @ eigenvectors[:, np.argsort(-eigenvalues)[:rank]]


def _orthonormalise(vectors: np.ndarray) -> None:
    """Orthonormalise the columns in place, preserving their span. Rank-deficient dimensions become zero columns."""
    blocks = np.array_split(vectors, _NUM_BLOCKS)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block_f64.T @ block_f64 for block_f64 in map(np.float64, blocks))
    )
    is_nonzero = eigenvalues > 1e-11 * eigenvalues.max()
    for block in blocks:
        block[:] = block @ (
            eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
        )


def _gram_product(
    rows: DataFrame, basis: np.ndarray, multiply: Product, num_output_rows: int
) -> np.ndarray:
    """Apply ``multiply`` to each partition, then shuffle and sum the partial products by block."""
    with scratch_folder(rows.sparkSession, "svd") as folder:
        save_array(f"{folder}/basis", basis)
        partials_df = map_partitions(
            rows,
            partial(_partial_product, folder, multiply),
            "block long, total binary",
        )
        reduced_blocks = (
            partials_df.groupBy("block")
            .applyInArrow(_make_block_reducer(folder), "block long")
            .collect()
        )
        product = np.zeros((num_output_rows, basis.shape[1]), np.float32)
        for (block_id,) in reduced_blocks:
            np.array_split(product, _NUM_BLOCKS)[block_id].ravel()[:] = (
                load_mapped_array(f"{folder}/{block_id}")
            )
    return product


def _partial_product(
    folder: str, multiply: Product, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is not None:
        total = multiply(
            chain([first_batch], batches), load_mapped_array(f"{folder}/basis")
        )
        blocks = [block.tobytes() for block in np.array_split(total, _NUM_BLOCKS)]
        yield pa.record_batch({"block": range(_NUM_BLOCKS), "total": blocks})


def _projected_product(
    project: Projection, batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> np.ndarray:
    """Compute ``basis.T @ A.T @ A @ basis``."""
    total = np.zeros((basis.shape[1], basis.shape[1]))
    for block in project(batches, basis):
        total += block.T @ block
    return total.astype(np.float32)


def _sparse_product(batches: Iterator[pa.RecordBatch], basis: np.ndarray) -> np.ndarray:
    total = np.zeros_like(basis)
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            nonzero_cols, dense = _used_columns(batch.slice(start, _ROW_BATCH_SIZE))
            total[nonzero_cols] += dense.T @ (dense @ basis[nonzero_cols])
    return total


def _used_columns(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the non-zero columns and a dense matrix of the rows restricted to those columns."""
    columns, offsets = from_lists(rows["columns"])
    nonzero_cols, dense_col_indices = np.unique(columns, return_inverse=True)
    dense = np.zeros((len(rows), len(nonzero_cols)), np.float32)
    dense[parent_indices(np.diff(offsets)), dense_col_indices] = from_lists(
        rows["values"]
    )[0]
    return nonzero_cols, dense


def _make_block_reducer(
    folder: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def reduce_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            for partial_sum in batch["total"]:
                total = total + np.frombuffer(partial_sum.as_buffer(), np.float32)
        save_array(f"{folder}/{batch['block'][0]}", total.astype(np.float32))
        yield batch.select(["block"]).slice(0, 1)

    return reduce_block
