"""Near-duplicate detection using 64-bit SimHash fingerprints joined on Golay-code keys.

Each distinct fingerprint is one node, however many documents share it. Nodes that share a fuzzy key
are verified by Hamming distance, and each task emits only a spanning forest of the verified edges.
Members of oversized buckets, caused by large clusters of near duplicates, are deferred to a second
join on their one-bit neighbours, where no bucket can exceed 65 members. This preserves connectivity
and bounds the work per node.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    min_by,
    struct,
    xxhash64,
)

from pricelake.llm.batches import (
    enumerate_segments,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from pricelake.llm.corpus import text_or_empty, nest_document
from pricelake.llm.golay import fuzzy_keys
from pricelake.llm.groups import materialize_with_row_ids, add_salt, with_group_totals
from pricelake.llm.sieve import BitmapFilter, origin
from pricelake.operators.components import connected_components
from pricelake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = 2**14
# A fingerprint and its 64 one-bit neighbours.
_MAX_PAIRWISE_BUCKET_SIZE = 65

_KeyFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a non-null text as a signed long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles, with A-Z
    lowercased and repeats included. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    A component contains all rows connected by edges of Hamming distance at most ``max_distance``,
    and is identified by its smallest non-null id. Texts without words have fingerprint zero and are
    matched like any other.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all its columns.

    Rows that share an id are distinguished by their text. Documents without a near duplicate are
    not shuffled, except for the bitmap filter's few false positives.
    """
    identity = struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty())).alias(
        "identity"
    )
    locator = struct(identity, origin(docs)).alias("located")
    fingerprints = docs.select(
        locator, fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    duplicates = materialize(
        group_fingerprints(fingerprints, max_distance, "located")
        .filter(col("component_size") > 1)
        .select("located.*", col("component_id.identity").alias("keeper"))
    )
    unique_docs, candidates = BitmapFilter(
        duplicates.select("identity.doc_id", "origin")
    ).split(docs)
    keys_to_drop = (
        duplicates.filter(col("identity") != col("keeper"))
        .select("identity")
        .distinct()
    )
    deduplicated = (
        nest_document(candidates, identity)
        .groupBy("identity")
        .agg(min_by("doc", xxhash64(col("doc").cast("string"))).alias("doc"))
        .join(keys_to_drop, "identity", "anti")
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, id_column: str = "doc_id"
) -> DataFrame:
    """Group ids by precomputed non-null fingerprints, as in ``find_near_duplicates``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_DISTANCE}")
    rows = add_salt(
        materialize_with_row_ids(
            fingerprints.select(col(id_column).alias("id"), "fingerprint")
        )
    )
    nodes = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("id").alias("least_id"),
            count("*").alias("copies"),
            collect_set("salt").alias("salts"),
        )
    )
    roots = connected_components(_build_edges(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    nodes_with_roots = nodes.join(roots, "fingerprint", "left")
    labelled = with_group_totals(
        nodes_with_roots.withColumn("root", coalesce("root", "fingerprint")),
        ["root"],
        F.min("least_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        salt_by="fingerprint",
    )
    joined = rows.join(
        labelled.withColumn("salt", explode("salts")), ["fingerprint", "salt"]
    )
    return joined.select(
        col("id").alias(id_column), "fingerprint", "component_id", "component_size"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(texts)
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
    joined = pc.binary_join(word_list, pa.scalar(b" ", words.type))[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    doc_indices, positions = enumerate_segments(shingle_counts)
    doc_offsets = lengths_to_offsets(word_counts)
    bit_counts = np.zeros((len(texts), 64), np.int32)
    for i in range(0, len(doc_indices), _SHINGLES_PER_BATCH):
        batch_docs = doc_indices[i : i + _SHINGLES_PER_BATCH]
        first_words = doc_offsets[batch_docs] + positions[i : i + _SHINGLES_PER_BATCH]
        starts = word_starts[first_words]
        ends = word_starts[first_words + widths[batch_docs]] - 1
        shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts = np.flatnonzero(np.diff(batch_docs, prepend=-1))
        # Packing four 16-bit counters per uint64 sums four times as fast, and cannot overflow here.
        lanes = bits.astype(np.uint16).view(np.uint64)
        bit_counts[batch_docs[run_starts]] += np.add.reduceat(lanes, run_starts).view(
            np.uint16
        )
    majority = np.packbits(
        bit_counts > shingle_counts[:, None] // 2, axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _build_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``max_distance``."""
    edges = materialize(_self_join_on_keys(nodes, fuzzy_keys, max_distance))
    deferred = edges.filter(isnull("partner")).distinct()
    return edges.dropna().union(
        _self_join_on_keys(deferred, _neighbour_keys, max_distance)
    )


def _neighbour_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    masks = np.append(1 << np.arange(64), 0)
    return (fingerprints[:, None] ^ masks).ravel(), np.repeat(fingerprints, len(masks))


def _self_join_on_keys(
    nodes: DataFrame, key_fn: _KeyFunction, max_distance: int
) -> DataFrame:
    """Run a sort-merge self-join on keys. Members of oversized buckets get a null ``partner``."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*key_fn(batch[0].to_numpy())], ["key", "fingerprint"]
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, fingerprints in _iter_overlapping_batches(batches):
            sizes = np.unique(keys, return_counts=True)[1]
            is_oversized = np.repeat(sizes > _MAX_PAIRWISE_BUCKET_SIZE, sizes)
            pairs = _find_close_pairs(
                keys[~is_oversized], fingerprints[~is_oversized], max_distance
            )
            deferred = [
                fingerprints[is_oversized],
                pa.nulls(is_oversized.sum(), pa.int64()),
            ]
            yield pa.record_batch(
                [*_spanning_forest(pairs)], ["fingerprint", "partner"]
            )
            yield pa.record_batch(deferred, ["fingerprint", "partner"])

    keyed = nodes.select("fingerprint").mapInArrow(
        add_keys, "key long, fingerprint long"
    )
    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(verify_candidates, "fingerprint long, partner long")


def _iter_overlapping_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield sorted batches with enough overlap to evaluate buckets that span a batch boundary."""
    overlap = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([overlap, [column.to_numpy() for column in batch.columns]])
        yield rows
        tail = rows[:, -_MAX_PAIRWISE_BUCKET_SIZE:]
        overlap = tail[:, tail[0] == tail[0, -1:]]


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    close_pairs = [np.empty((2, 0), np.int64)]
    active = np.arange(len(keys))
    for offset in range(1, _MAX_PAIRWISE_BUCKET_SIZE):
        active = active[active >= offset]
        active = active[keys[active] == keys[active - offset]]
        if not len(active):
            break
        pairs = fingerprints[np.stack([active, active - offset])]
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        close_pairs.append(pairs[:, distances <= max_distance])
    return np.hstack(close_pairs)


def _spanning_forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]
