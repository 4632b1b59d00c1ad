"""Helpers for running NumPy and Arrow code over texts in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 2**20


class WorkerSingleton:
    """An expensive object that each Python worker lazily builds from broadcast data and caches."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *factory_args: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": factory_args})

    def get(self) -> Any:
        """Return this worker's instance, cached for the lifetime of its copy of the broadcast."""
        cache = self._shared.value
        if "instance" not in cache:
            cache["instance"] = self._build(*cache["arguments"])
        return cache["instance"]

    def release(self) -> None:
        """Drop this worker's cached instance to free memory while the worker is idle."""
        self._shared.value.pop("instance", None)
        release_memory()


def release_memory() -> None:
    """Release unused memory from Arrow and from NumPy's C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to non-null texts, in batches of about ``batch_bytes``."""

    def apply_in_batches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(column[batch]) for batch in slice_by_bytes(column, batch_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)(texts)


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices that split ``texts`` into batches of roughly equal byte size."""
    yield from slice_by_weight(pc.binary_length(texts).to_numpy() + 1, batch_bytes)
    # Arrow's allocator would otherwise retain the caller's freed buffers for the worker's lifetime.
    pa.default_memory_pool().release_unused()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of similar weight. Each may exceed ``limit`` by less than its last item."""
    offsets = lengths_to_offsets(weights)
    num_slices = -(-offsets[-1] // limit)
    starts = np.searchsorted(offsets, np.linspace(0, offsets[-1], num_slices + 1)[:-1])
    return (
        slice(*bounds)
        for bounds in pairwise(sorted({0, *starts.tolist(), len(weights)}))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning ASCII-lowercased words as bytes and counts per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(non_empty).cast(pa.large_binary())
    return words, segment_sums(non_empty, tokens.offsets.to_numpy())


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hashes of the distinct words, and each input word's index into them."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes, encoded.indices.to_numpy()
