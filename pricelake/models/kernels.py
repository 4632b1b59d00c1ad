"""Executor-side matrix kernels, each operating on a bounded block of return vectors.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNATURE_BITS = 512

_DENSE_ROWS = 1024


def correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    """Compute Pearson correlations over common dates between the two blocks of a tile."""
    matrix, _ = _to_dense_matrix(tile, missing=np.nan)
    present = (~np.isnan(matrix)).astype(float)
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    # Use dense ranks instead of returns so the zero-variance check has no rounding error.
    ranks = present * [np.unique(row, return_inverse=True)[1] for row in matrix]
    block = tile["block"].to_numpy()
    ids = tile["security_id"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left, right = block == low, block == high
    common_days = present[left] @ present[right].T

    def compute_pearson_terms(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left_sum = values[left] @ present[right].T
        right_sum = present[left] @ values[right].T
        left_scaled_var = (
            common_days * (values[left] ** 2 @ present[right].T) - left_sum**2
        )
        right_scaled_var = (
            common_days * (present[left] @ (values[right] ** 2).T) - right_sum**2
        )
        return left_sum * right_sum, left_scaled_var * right_scaled_var

    sum_products, var_products = compute_pearson_terms(centred)
    scaled_cov = common_days * (centred[left] @ centred[right].T) - sum_products
    is_valid = (common_days >= min_days) & (compute_pearson_terms(ranks)[1] > 0)
    rows, columns = np.nonzero(np.triu(is_valid, 1) if low == high else is_valid)
    left_ids = ids[left][rows]
    right_ids = ids[right][columns]
    return pa.table(
        {
            "security_id": np.minimum(left_ids, right_ids),
            "peer_id": np.maximum(left_ids, right_ids),
            "subgroup": pa.repeat(tile["subgroup"][0], len(rows)),
            "common_days": common_days[rows, columns].astype(np.int64),
            "correlation": np.clip(
                scaled_cov[rows, columns] / np.sqrt(var_products[rows, columns]), -1, 1
            ),
        }
    )


def compute_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each vector's SimHash ``signature`` from ``SIGNATURE_BITS`` random hyperplanes."""
    planes: dict[int, np.ndarray] = {}
    for block in _blocks(batches):
        matrix, days = _to_dense_matrix(block)
        # Seed each coordinate by date so all tasks get the same hyperplanes without a broadcast.
        for day in set(days.tolist()) - planes.keys():
            planes[day] = np.random.default_rng(day + 2**31).normal(size=SIGNATURE_BITS)
        sign_bits = np.packbits(
            matrix @ np.array([planes[day] for day in days]) > 0, axis=1
        )
        signatures = [row.tobytes() for row in sign_bits]
        yield pa.record_batch(
            {"security_id": block["security_id"], "signature": signatures}
        )


def add_buckets(
    batches: Iterable[pa.RecordBatch], bit_indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each signature once per hash table, with its ``bucket`` in that table.

    Each row of ``bit_indices`` selects the signature bits that form one table's bucket key.
    """
    num_tables, num_bits = bit_indices.shape
    for block in _blocks(batches):
        sign_bits = np.unpackbits(_to_signature_matrix(block), axis=1)
        buckets = sign_bits[:, bit_indices] @ (1 << np.arange(num_bits)) + (
            np.arange(num_tables) << num_bits
        )
        repeated = block.take(np.repeat(np.arange(len(block)), num_tables))
        yield repeated.append_column("bucket", pa.array(buckets.ravel()))


def match_signatures(
    block: pa.Table, min_agreement: float, nearest_only: bool
) -> pa.Table:
    """Pair queries (``seeks``) with targets (``hosts``) sharing at least ``min_agreement`` bits."""
    ids, is_query, is_target = (
        block[name].to_numpy() for name in ("security_id", "seeks", "hosts")
    )
    agreement = np.full((is_query.sum(), is_target.sum()), SIGNATURE_BITS, np.int16)
    for words in _to_signature_matrix(block).view(np.uint64).T:
        agreement -= np.bitwise_count(words[is_query, None] ^ words[is_target])
    agreement[ids[is_query, None] == ids[is_target]] = -1
    is_match = agreement >= min_agreement
    if nearest_only:
        is_match &= np.arange(is_target.sum()) == agreement.argmax(axis=1)[:, None]
    rows, columns = np.nonzero(is_match)
    pairs = {"security_id": ids[is_query][rows], "twin_id": ids[is_target][columns]}
    return pa.table({**pairs, "agreement": agreement[is_match]})


def cosines(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compute the cosine ``similarity`` of each pair in a tile, given all of the tile's vectors."""
    vectors = vectors.sort_by("security_id")
    ids = vectors["security_id"].to_numpy()
    unit_vectors = _normalise_rows(_to_dense_matrix(vectors)[0])
    left, right = (
        np.searchsorted(ids, pairs[name].to_numpy())
        for name in ("security_id", "twin_id")
    )
    similarity = np.empty(len(pairs))
    for start in range(0, len(pairs), _DENSE_ROWS):
        chunk = slice(start, start + _DENSE_ROWS)
        similarity[chunk] = (
            unit_vectors[left[chunk]] * unit_vectors[right[chunk]]
        ).sum(axis=1)
    clipped = pa.array(np.minimum(similarity, 1.0))
    return pairs.select(["security_id", "twin_id"]).append_column("similarity", clipped)


def partial_gram_products(
    batches: Iterable[pa.RecordBatch], days: np.ndarray, directions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Multiply the Gram matrix of one partition's unit vectors by each column of ``directions``."""
    total = np.zeros(directions.shape[::-1])
    for block in _blocks(batches):
        unit_vectors = _normalise_rows(_to_dense_matrix(block, days=days)[0])
        total += (unit_vectors @ directions).T @ unit_vectors
    rows = pa.FixedSizeListArray.from_arrays(total.ravel(), len(days)).cast(
        pa.list_(pa.float64())
    )
    yield pa.record_batch({"place": np.arange(len(total)), "products": rows})


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _DENSE_ROWS)
            for start in range(0, len(batch), _DENSE_ROWS)
        )


def _to_signature_matrix(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    packed = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8)
    return packed.reshape(-1, SIGNATURE_BITS // 8)


def _to_dense_matrix(
    vectors: pa.Table | pa.RecordBatch,
    missing: float = 0.0,
    days: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense securities-by-dates matrix and the dates of its columns."""
    flat_days = pc.list_flatten(vectors["days"]).to_numpy()
    days = np.unique(flat_days) if days is None else days
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["days"]).to_numpy()
    )
    matrix = np.full((vectors.num_rows, len(days)), missing)
    matrix[rows, np.searchsorted(days, flat_days)] = pc.list_flatten(
        vectors["returns"]
    ).to_numpy()
    return matrix, days


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
