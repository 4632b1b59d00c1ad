"""Pack documents into fixed-length training sequences with hierarchical best-fit bin packing.

Each partition packs its own items using best-fit decreasing. Bins that reach the fill threshold are
final. Underfilled bins become the items of the next level, where they are shuffled into fewer
groups and packed the same way, until one group remains or the group count stops decreasing. Only
bin ids and loads are passed between levels, and no task holds more than one window of items.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricelake.llm.batches import (
    BATCH_BYTES,
    WorkerSingleton,
    to_binary_array,
    slice_by_bytes,
    enumerate_segments,
    lengths_to_offsets,
    release_memory,
)
from pricelake.llm.corpus import document_id, text_or_empty
from pricelake.llm.tokenization import ENCODING_BATCH_BYTES, broadcast_encoder
from pricelake.session import session_settings
from pricelake.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
FILL_THRESHOLD = 0.995
WINDOW_ITEMS = 200_000

_WINDOW_BYTES = 32 * 2**20
_PLACEMENT_SCHEMA = "sequence_id long, offset long, load long"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_Batches = Iterator[pa.RecordBatch]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Every
    piece of a document except the first is full. Null or empty text yields one piece containing
    only the EOS id. Duplicate rows yield duplicate pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    return _select_texts(docs).mapInArrow(
        lambda batches: _tokenize_batches(
            batches, encoder, capacity, eos_id, ENCODING_BATCH_BYTES
        ),
        _PIECE_SCHEMA,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Run a fused ``pack(tokenize_and_split(docs))`` on documents already in random order.

    One Python worker per task both tokenizes and packs, so token ids are never shuffled. Since the
    worker also buffers a window, it tokenizes in small batches and frees its state after the task.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_pack(batches: _Batches) -> _Batches:
        release_memory()
        pieces = _tokenize_batches(batches, encoder, capacity, eos_id, BATCH_BYTES)
        items = (
            {"item": batch.to_struct_array(), "length": batch["length"]}
            for batch in pieces
        )
        yield from _pack_partition(map(pa.record_batch, items), capacity, WINDOW_ITEMS)
        encoder.release()

    packed = _select_texts(docs).mapInArrow(
        tokenize_and_pack,
        f"item struct<{_PIECE_SCHEMA}>, length long, {_PLACEMENT_SCHEMA}",
    )
    return _consolidate_bins(packed, capacity, FILL_THRESHOLD, WINDOW_ITEMS)


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = FILL_THRESHOLD,
    window_items: int = WINDOW_ITEMS,
    shuffle: bool = True,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced; all others are preserved. A null length
    counts as zero, and a length above ``capacity`` is an error. Items are shuffled first so that
    every window gets a mix of lengths; pass ``shuffle=False`` if they are already in random order.
    """
    df = items.drop("sequence_id", "offset").select(
        struct("*").alias("item"),
        coalesce("length", lit(0)).cast("long").alias("length"),
    )
    if shuffle:
        df = df.repartition(xxhash64("item")).sortWithinPartitions(xxhash64("item"))
    pack_partition = partial(
        _pack_partition, capacity=capacity, window_items=window_items
    )
    packed = df.mapInArrow(
        pack_partition, StructType([*df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    )
    return _consolidate_bins(packed, capacity, fill_threshold, window_items)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must lie between 0 and {capacity}")
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    sort_order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(sort_order.tolist(), lengths[sort_order].tolist()):
        bin_id, free_space = item_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), text_or_empty().alias("text"))


def _tokenize_batches(
    batches: _Batches,
    encoder: WorkerSingleton,
    capacity: int,
    eos_id: int,
    batch_bytes: int,
) -> _Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], batch_bytes):
            ids, lengths = encoder.get().encode(batch["text"][row_slice])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id).astype(
                "<u4", copy=False
            )
            yield _split_into_pieces(
                batch["doc_id"][row_slice], ids_with_eos, lengths + 1, capacity
            )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx, piece_idx = enumerate_segments(piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                ids, ids.itemsize * lengths_to_offsets(end - start)
            ).cast(pa.binary()),
        }
    )


def _pack_partition(batches: _Batches, capacity: int, window_items: int) -> _Batches:
    first_id = TaskContext.get().partitionId() << 33
    for window in _iter_windows(batches, window_items):
        yield from _pack_window(
            window, first_id + np.arange(len(window)), capacity
        ).to_batches()
        first_id += len(window)
        del window


def _iter_windows(batches: _Batches, window_items: int) -> Iterator[pa.Table]:
    buffer, n_items, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_items = n_items + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_items >= window_items or n_bytes >= _WINDOW_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_items, n_bytes = [], 0, 0
    if n_items:
        yield pa.Table.from_batches(buffer)


def _pack_window(items: pa.Table, item_ids: np.ndarray, capacity: int) -> pa.Table:
    """Pack one window, using the id of each bin's first item as its ``sequence_id``."""
    lengths = items["length"].to_numpy()
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    loads = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
    columns = [*items.columns, item_ids[bin_ids], offsets, loads]
    return pa.table(columns, [*items.column_names, "sequence_id", "offset", "load"])


def _consolidate_bins(
    packed: DataFrame, capacity: int, fill_threshold: float, window_items: int
) -> DataFrame:
    """Materialize first-level bins so retries cannot change their ids, then merge underfilled ones."""
    # Default Arrow batches are much larger than a window, and the JVM and Python each hold two.
    small_batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODING_BATCH_BYTES)
    }
    with session_settings(packed.sparkSession, small_batch_conf):
        packed = materialize(packed)
    moves = _merge_residuals(packed, capacity, fill_threshold, window_items)
    if moves is not None:
        # Packing is longest first, so a bin is only merged into one that is at least as full.
        is_movable = 2 * col("load") <= capacity
        packed = packed.filter(~is_movable).unionByName(
            _apply_bin_moves(packed.filter(is_movable), moves)
        )
    return packed.select("item.*", "sequence_id", "offset")


def _merge_residuals(
    packed: DataFrame, capacity: int, fill_threshold: float, window_items: int
) -> DataFrame | None:
    """Merge underfilled bins, mapping each moved bin (``item``) to ``sequence_id`` and ``offset``."""

    def pack_group(group: pa.Table) -> pa.Table:
        bins = group.drop_columns("group").sort_by("item")
        return _pack_window(bins, bins["item"].to_numpy(), capacity)

    is_first_in_bin = (col("offset") == 0) & (col("length") > 0)
    is_underfilled = is_first_in_bin & (col("load") < fill_threshold * capacity)
    moves, n_groups = None, math.inf
    while n_groups > 1:
        bins = packed.filter(is_underfilled).selectExpr(
            "sequence_id AS item", "load AS length"
        )
        n_bins, min_load = bins.agg(count("*"), F.min("length")).first()
        prev_n_groups = n_groups
        n_groups = math.ceil(n_bins / window_items)
        if n_bins < 2 or 2 * min_load > capacity or n_groups >= prev_n_groups:
            break
        grouped = bins.withColumn(
            "group", pmod(xxhash64("item"), lit(n_groups))
        ).groupBy("group")
        packed = materialize(
            grouped.applyInArrow(
                pack_group, f"item long, length long, {_PLACEMENT_SCHEMA}"
            )
        )
        new_moves = packed.filter(col("offset") > 0).select(
            "item", "sequence_id", "offset"
        )
        moves = (
            new_moves
            if moves is None
            else _apply_bin_moves(moves, new_moves).unionByName(new_moves)
        )
    return moves


def _apply_bin_moves(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``sequence_id`` and ``offset`` for rows whose bin was merged into another."""
    targets = moves.select("item", "sequence_id", "offset").toDF(
        "moved", "target", "shift"
    )
    return (
        df.join(targets, col("sequence_id") == col("moved"), "left")
        .withColumn("sequence_id", coalesce("target", "sequence_id"))
        .withColumn("offset", col("offset") + coalesce("shift", lit(0)))
        .select(*df.columns)
    )
