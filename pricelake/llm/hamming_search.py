"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m 16-bit segments, with one hash table per segment. Step s probes table
s mod m at radius s div m, after which, by the pigeonhole principle, every code within Hamming
distance s has been seen. A query terminates once s reaches its kth best verified distance. See
Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).

Rows are hash-partitioned into shards by id, so duplicate codes do not cause skew. Each tile (one
query block and one shard) is searched in one task. Shards are searched in rounds of increasing
size, and each query uses its kth best neighbour from earlier rounds as an upper bound. A shard is
probed only up to that distance and returns only better candidates, which reduces the output from k
rows per shard to a small multiple of k rows per round.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    count,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    rpad,
    sequence,
    shiftright,
    size,
    transform,
    unhex,
    when,
)

from pricelake.functions.control import let
from pricelake.llm.batches import (
    slice_by_weight,
    enumerate_segments,
    to_byte_buffer,
    lengths_to_offsets,
)
from pricelake.session import task_slots
from pricelake.sources.scratch import materialize
from pricelake.sources.tables import empty_table

SHARD_ROWS = 2**20
BLOCK_QUERIES = 2**16

_SEGMENT_BITS = 16
_PROBES_PER_BATCH = 2**18
_ROW_BITS = 32
_UNBOUNDED_DISTANCE = 2**30
_ROUND_GROWTH_FACTOR = 8
_CANDIDATE_SCHEMA = "id long, code binary, neighbor_id long, distance int"


def binary_quantise(vector: Column) -> Column:
    """Quantise each component to one bit, set if positive. Null and empty vectors return null."""

    def byte_to_hex(values: Column, byte_index: Column) -> Column:
        def append_bit(acc: Column, bit: Column) -> Column:
            is_positive = nanvl(get(values, byte_index * 8 + bit), lit(0.0)) > 0
            return acc * 2 + when(is_positive, 1).otherwise(0)

        return lpad(F.hex(aggregate(lit(list(range(8))), lit(0), append_bit)), 2, "0")

    def pack_bits(values: Column) -> Column:
        byte_indices = sequence(lit(0), shiftright(size(values) - 1, 3))
        return unhex(
            array_join(transform(byte_indices, lambda i: byte_to_hex(values, i)), "")
        )

    return when(size(vector) > 0, let(vector, pack_bits))


def find_nearest_codes(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query by Hamming distance.

    Both inputs need an integer ``id`` and a binary ``code``. The output columns are ``query_id``,
    ``rank``, ``neighbor_id`` and ``distance``. Ties are broken by the smaller id, and self-matches
    are included. Rows with a null id or code are dropped, both inputs are deduplicated, and shorter
    codes are zero-padded. If the corpus has fewer than ``k`` rows, all are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, query_count, max_query_bytes = _prepare_codes(queries_df)
    corpus_df, corpus_count, max_corpus_bytes = _prepare_codes(corpus_df)
    segments = math.ceil(8 * max(max_query_bytes, max_corpus_bytes, 1) / _SEGMENT_BITS)
    min_partitions = math.ceil(math.sqrt(task_slots(corpus_df.sparkSession)))
    num_shards = max(math.ceil(corpus_count / shard_rows), min_partitions)
    num_blocks = max(math.ceil(query_count / block_queries), min_partitions)
    queries_df = _dealt(queries_df, segments, "block", num_blocks)
    corpus_df = _dealt(corpus_df, segments, "shard", num_shards)

    rank_window = Window.partitionBy("id", "code").orderBy("distance", "neighbor_id")
    top_k_df = empty_table(corpus_df.sparkSession, f"{_CANDIDATE_SCHEMA}, rank int")
    for shard_ids in _iter_shard_rounds(num_shards):
        bounded_queries_df = queries_df.join(
            top_k_df.filter(col("rank") == k).drop("rank"), ["id", "code"], "left"
        )
        shards_df = corpus_df.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        num_tiles = len(shard_ids) * num_blocks
        ranked_df = (
            _replicate_to_tiles(bounded_queries_df, "shard", shard_ids, num_tiles)
            .cogroup(
                _replicate_to_tiles(shards_df, "block", range(num_blocks), num_tiles)
            )
            .applyInArrow(_make_tile_search(segments, k), _CANDIDATE_SCHEMA)
            .unionByName(top_k_df.drop("rank"))
            .withColumn("rank", row_number().over(rank_window))
        )
        top_k_df = materialize(ranked_df.filter(col("rank") <= k))
    return top_k_df.select(
        col("id").alias("query_id"), "rank", "neighbor_id", "distance"
    )


class MultiIndex:
    """Hash tables for one shard. Codes are rows of 64-bit words; ties go to the lower row index."""

    def __init__(self, codes: np.ndarray, segments: int, k: int):
        self._codes = codes
        self._segments = segments
        self._k = k
        row_idx = _limit_duplicate_codes(codes, k)
        segment_keys = codes.view(np.uint16)[row_idx, :segments].T
        self._rows = [row_idx[np.argsort(keys, kind="stable")] for keys in segment_keys]
        self._sizes = [
            np.bincount(keys, minlength=2**_SEGMENT_BITS).astype(np.int32)
            for keys in segment_keys
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def search(
        self,
        queries: np.ndarray,
        reach: np.ndarray | int = _UNBOUNDED_DISTANCE,
        winning_rows: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and distance of each query's ``k`` nearest rows.

        ``reach`` is the maximum distance. At exactly that distance, only rows with an index below
        ``winning_rows`` qualify.
        """
        upper_bound = (
            np.full(len(queries), reach, np.int64) << _ROW_BITS | winning_rows
        )[:, None]
        top_k = np.repeat(upper_bound, self._k, axis=1)
        popcounts = np.bitwise_count(np.arange(2**_SEGMENT_BITS))
        effective_k = min(self._k, len(self._rows[0]))
        active_idx = np.arange(len(queries) if effective_k else 0)
        step = 0
        while len(active_idx):
            masks = np.flatnonzero(popcounts == step // self._segments)
            for chunk in slice_by_weight(
                np.full(len(active_idx), len(masks)), _PROBES_PER_BATCH
            ):
                chunk_query_idx = active_idx[chunk]
                for query_idx, row_idx in self._probe(
                    queries[chunk_query_idx], step % self._segments, masks
                ):
                    self._verify(
                        queries, chunk_query_idx[query_idx], row_idx, step, top_k
                    )
            active_idx = active_idx[
                top_k[active_idx, effective_k - 1] >> _ROW_BITS > step
            ]
            step += 1
        matches = top_k[top_k < upper_bound]
        distances = (matches >> _ROW_BITS).astype(np.int32)
        return (
            np.nonzero(top_k < upper_bound)[0],
            matches & (2**_ROW_BITS - 1),
            distances,
        )

    def _probe(
        self, queries: np.ndarray, segment: int, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = (queries.view(np.uint16)[:, segment, None] ^ masks).ravel()
        hits = np.flatnonzero(self._sizes[segment][buckets])
        sizes = self._sizes[segment][buckets[hits]]
        starts = self._starts[segment][buckets[hits]]
        query_idx = hits // len(masks)
        for chunk in slice_by_weight(sizes, _PROBES_PER_BATCH):
            hit_idx, offsets = enumerate_segments(sizes[chunk])
            yield query_idx[chunk][hit_idx], self._rows[segment][
                starts[chunk][hit_idx] + offsets
            ]

    def _verify(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        step: int,
        top_k: np.ndarray,
    ) -> None:
        """Merge better candidates into ``top_k`` in place, skipping any seen in an earlier step."""
        diff_bits = queries.take(query_idx, axis=0) ^ self._codes.take(row_idx, axis=0)
        scores = (
            np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64) << _ROW_BITS
            | row_idx
        )
        better_idx = np.flatnonzero(scores < top_k[:, -1][query_idx])
        radii = np.bitwise_count(
            diff_bits[better_idx].view(np.uint16)[:, : self._segments]
        )
        first_seen_steps = (
            radii.astype(int) * self._segments + np.arange(self._segments)
        ).min(axis=1)
        new_idx = better_idx[first_seen_steps == step]
        updated_queries = np.unique(query_idx[new_idx])
        merged_queries = np.concatenate(
            [np.repeat(updated_queries, self._k), query_idx[new_idx]]
        )
        merged_scores = np.concatenate(
            [top_k[updated_queries].ravel(), scores[new_idx]]
        )
        order = np.lexsort((merged_scores, merged_queries))
        group_starts = np.searchsorted(merged_queries[order], updated_queries)
        top_k[updated_queries] = merged_scores[order][
            group_starts[:, None] + np.arange(self._k)
        ]


def _limit_duplicate_codes(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` row indices per code. Later duplicates can never rank in the top k."""
    order = np.lexsort(codes.T)
    is_within_limit = (codes[order[k:]] != codes[order[:-k]]).any(axis=1)
    return np.concatenate([order[:k], order[k:][is_within_limit]])


def _prepare_codes(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop nulls and duplicates; return the rows, their count and the max code length in bytes."""
    codes_df = materialize(
        df.select(col("id").cast("long"), "code").dropna().distinct()
    )
    row_count, max_bytes = codes_df.agg(count("*"), F.max(length("code"))).first()
    return codes_df, row_count, max_bytes or 0


def _iter_shard_rounds(num_shards: int) -> Iterator[range]:
    shard_ids = range(1)
    while shard_ids:
        yield shard_ids
        shard_ids = range(
            shard_ids.stop, min(shard_ids.stop * _ROUND_GROWTH_FACTOR, num_shards)
        )


def _dealt(
    df: DataFrame, segments: int, partition_col: str, num_partitions: int
) -> DataFrame:
    """Pad codes to whole 64-bit words and assign ``partition_col`` by hashing the id."""
    padded_code = rpad("code", 8 * math.ceil(segments / 4), lit(b"\0"))
    return df.withColumns(
        {"code": padded_code, partition_col: pmod(F.hash("id"), lit(num_partitions))}
    )


def _replicate_to_tiles(
    df: DataFrame, partition_col: str, partition_ids: range, num_tiles: int
) -> GroupedData:
    """Replicate each row across the other cogroup side's ``partition_ids`` and group by tile."""
    replicated_df = df.withColumn(
        partition_col, explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))
    )
    return replicated_df.repartition(num_tiles, "shard", "block").groupBy(
        "shard", "block"
    )


def _make_tile_search(
    segments: int, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        query_idx, row_idx, distances = MultiIndex(
            _words(shard, segments), segments, k
        ).search(
            _words(queries, segments),
            queries["distance"].fill_null(_UNBOUNDED_DISTANCE).to_numpy(),
            shard["id"]
            .to_numpy()
            .searchsorted(queries["neighbor_id"].fill_null(0).to_numpy()),
        )
        match_columns = [
            *queries.select(["id", "code"]).take(query_idx).columns,
            shard["id"].take(row_idx),
        ]
        return pa.table(
            [*match_columns, distances], ["id", "code", "neighbor_id", "distance"]
        )

    return search_tile


def _words(table: pa.Table, segments: int) -> np.ndarray:
    data, _ = to_byte_buffer(table["code"].combine_chunks())
    return data.view(np.uint64).reshape(len(table), math.ceil(segments / 4))
