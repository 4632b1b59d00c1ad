"""Executor-side tasks for n-gram training and scoring, and serialisation of their messages."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from pricelake.llm.array_files import pack_messages, unpack_messages
from pricelake.llm.batches import (
    slice_by_bytes,
    enumerate_segments,
    lengths_to_offsets,
    segment_sums,
)
from pricelake.llm.ngram_layout import EOS_ID, Layout, Ngrams
from pricelake.llm.ngram_trie import CODEBOOK, Smoothing, Trie, prefix_starts

_RESPONSE_BATCH_BYTES = 2**16


class ModelMetadata(NamedTuple):
    """Settings and statistics of a trained model. ``tokens`` and ``words`` both include EOS."""

    order: int
    shards: int
    smoothing: Smoothing
    tokens: int
    words: int


def encode_block(docs: pa.RecordBatch, layout: Layout) -> pa.RecordBatch:
    """Encode a batch of documents as a single row of document ids and packed tokens."""
    tokens, _ = layout.tokens(docs["text"])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "learn": docs["learn"][:1],
            "size": [len(tokens)],
            "tokens": pack_messages([tokens], np.array([0, len(tokens)])),
        }
    )


def unpack_block_tokens(packed: pa.BinaryScalar) -> np.ndarray:
    """Unpack an encoded block's token ids, which are treated as a circular array."""
    (tokens,), _ = unpack_messages([packed.as_py()], 1)
    return tokens


class ExecutorTasks(NamedTuple):
    """Executor-side steps, each processing one block or one shard at a time."""

    settings: ModelMetadata
    shared_layout: Broadcast

    @property
    def layout(self) -> Layout:
        """The broadcast layout."""
        return Layout(*self.shared_layout.value)

    def send_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit per-shard messages with each block's distinct n-grams and their counts."""
        for block in (packed for batch in batches for packed in batch["tokens"]):
            ngrams, shards, inverse = self._route(unpack_block_tokens(block))
            yield _build_shard_messages(ngrams, shards, np.bincount(inverse))

    def build_shard(self, messages: pa.Table, folder: str) -> pa.Table:
        """Write one shard's trie and return its file name and child counts for each hot context."""
        decoded, _ = _decode_messages(messages, self.settings.order + 1)
        ngrams, inverse = Ngrams.of(decoded[:-1]).distinct()
        occurrences = np.zeros(ngrams.ranks.shape[1], np.int64)
        np.add.at(occurrences, inverse, decoded[-1])
        del decoded, inverse

        node_starts = prefix_starts(ngrams.ranks)
        hot_ids_by_depth = self.layout.climb(ngrams)[0]
        counts, edges = [], []
        for depth, starts in enumerate(node_starts):
            hot_ids = hot_ids_by_depth[depth][starts]
            level_counts = np.add.reduceat(occurrences, starts)
            level_counts[hot_ids >= 0] = self.layout.hot_counts[hot_ids[hot_ids >= 0]]
            counts.append(level_counts)
            if depth:
                parents = hot_ids_by_depth[depth - 1][starts].astype(np.int64)
                edges.append((parents << 32 | hot_ids + 1)[parents >= 0])
        unique_edges, edge_counts = np.unique(np.concatenate(edges), return_counts=True)
        columns = [unique_edges >> 32, (unique_edges & 2**32 - 1) - 1, edge_counts]
        entries = pa.StructArray.from_arrays(columns, ["parent", "child", "n"])

        shard = messages["shard"][0].as_py()
        file_name = f"{shard}-{uuid.uuid4().hex}.trie"
        Trie.build(ngrams, node_starts, counts, self.settings.smoothing).write(
            f"{folder}/{file_name}"
        )
        hot_entries = pa.ListArray.from_arrays([0, len(entries)], entries)
        return pa.table({"shard": [shard], "name": [file_name], "hot": hot_entries})

    def send_questions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit per-shard lookup requests for each block's distinct n-grams."""
        for batch in batches:
            for block_id, packed in zip(batch["block"], batch["tokens"]):
                ngrams, shards, _ = self._route(unpack_block_tokens(packed))
                messages = _build_shard_messages(ngrams, shards)
                yield messages.append_column(
                    "block", pa.repeat(block_id, len(messages))
                )

    def answer(self, requests: pa.Table, files: pa.Table) -> pa.Table:
        """Return each requested n-gram's first-word count, then its backoff and direct codes."""
        if not len(requests):
            return requests.select(["block", "shard", "message"])
        decoded, offsets = _decode_messages(requests, self.settings.order)
        ngrams, inverse = Ngrams.of(decoded).distinct()
        del decoded
        trie = (
            Trie.open(files["file"][0].as_py())
            if len(files)
            else Trie.empty(len(ngrams.ranks))
        )
        counts, backoff_codes, direct_codes = trie.look_up(ngrams)

        # A shard holds only part of a hot context, so use the layout's global statistics instead.
        layout = self.layout
        smoothing = self.settings.smoothing
        hot_ids_by_depth = layout.climb(ngrams)[0]
        for depth, codes in enumerate(backoff_codes):
            hot_idx = np.flatnonzero(hot_ids_by_depth[depth] >= 0)
            totals = layout.hot_counts[hot_ids_by_depth[depth][hot_idx]]
            codes[hot_idx] = smoothing.backoff(
                totals, layout.hot_successors[hot_ids_by_depth[depth][hot_idx]]
            )
            if depth:
                parent_totals = layout.hot_counts[hot_ids_by_depth[depth - 1][hot_idx]]
                direct_codes[depth - 1][hot_idx] = smoothing.direct(
                    totals, parent_totals
                )
            else:
                counts[hot_idx] = totals
        packed = pack_messages(
            [row[inverse] for row in (counts, *backoff_codes, *direct_codes)], offsets
        )
        return requests.select(["block", "shard"]).append_column("message", [packed])

    def add_up(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Interpolate token probabilities from lookup responses and sum their logs per document."""
        order = self.settings.order
        tokens = unpack_block_tokens(block["tokens"][0])
        inverse = self._route(tokens)[2]
        word_counts, codes = _decode_responses(responses, order)
        offsets = np.append(np.flatnonzero(tokens == EOS_ID), len(tokens))
        _, positions = enumerate_segments(np.diff(offsets))

        # Entry i scores token i + 1, whose k-word context starts at index i - k + 1.
        counts = word_counts[np.roll(inverse, -1)]
        unigram_probs = probs = (counts + 1) / (
            self.settings.tokens + self.settings.words + 1
        )
        for lag, (backoff_codes, direct_codes) in enumerate(zip(*np.split(codes, 2))):
            ngram_idx = np.roll(inverse, lag)
            interpolated = (
                CODEBOOK[direct_codes[ngram_idx]]
                + CODEBOOK[backoff_codes[ngram_idx]] * probs
            )
            probs = np.where(positions >= lag, interpolated, probs)
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets),
                "base_score": segment_sums(
                    np.log10(unigram_probs), offsets, np.float64
                ),
                "score": segment_sums(np.log10(probs), offsets, np.float64),
            }
        )

    def _route(self, tokens: np.ndarray) -> tuple[Ngrams, np.ndarray, np.ndarray]:
        """Return distinct n-grams sorted by shard, their shards, and each token's n-gram index."""
        ngrams, inverse = Ngrams.windows(tokens, self.settings.order).distinct()
        n_shards = self.settings.shards
        # Downcast because NumPy uses radix sort for narrow integer types.
        shards = (self.layout.climb(ngrams)[1] % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        sort_order = np.argsort(shards, kind="stable")
        sorted_positions = np.empty(len(sort_order), np.int32)
        sorted_positions[sort_order] = np.arange(len(sort_order), dtype=np.int32)
        return ngrams.take(sort_order), shards[sort_order], sorted_positions[inverse]


def _build_shard_messages(
    ngrams: Ngrams, shards: np.ndarray, *extra_fields: np.ndarray
) -> pa.RecordBatch:
    """Build one message per shard. Its n-grams are sorted, so first words are delta-encoded."""
    (starts,) = prefix_starts(shards[None])
    first_words, *other_words = (ngrams.vocabulary[ranks] for ranks in ngrams.ranks)
    deltas = np.diff(first_words, prepend=0)
    deltas[starts] = first_words[starts]
    packed = pack_messages(
        [deltas, *other_words, *extra_fields], np.append(starts, len(shards))
    )
    return pa.record_batch(
        {"shard": shards[starts].astype(np.int64), "message": packed}
    )


def _decode_responses(responses: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode counts and rows of codes in request order, downcasting the codes batch by batch."""
    messages = responses.sort_by("shard")["message"]
    counts = []
    codes = []
    for row_slice in slice_by_bytes(messages, _RESPONSE_BATCH_BYTES):
        decoded, _ = unpack_messages(messages[row_slice].to_pylist(), 2 * order - 1)
        counts.append(decoded[0].copy())
        codes.append(decoded[1:].astype(np.uint8))
    return np.concatenate(counts), np.hstack(codes)


def _decode_messages(
    messages: pa.Table, n_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    decoded, offsets = unpack_messages(messages["message"].to_pylist(), n_fields)
    # The prefix sums may overflow, but their differences are still correct.
    prefix_sums = lengths_to_offsets(decoded[0])
    decoded[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return decoded, offsets
