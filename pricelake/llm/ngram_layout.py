"""Word id encoding and n-gram partitioning across shards. Neither affects model scores.

The most frequent words get short ids to keep messages small; all other words use 62 bits of their
hash. An n-gram is partitioned by its shortest prefix that is not hot. A regular context therefore
has all its successors in one shard, where its probabilities are estimated, while a hot context is
spread across all shards. Hot contexts are stored in a bounded table broadcast to every task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricelake.llm.batches import hash_words, lengths_to_offsets, split_words

# End-of-sequence token: terminates every text and is also the context of the first word.
EOS_ID = 0
MAX_SHORT_ID = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams. Each column of ``ranks`` indexes the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Ngrams":
        """Encode columns of word ids. Short ids use a lookup table; only hashed ids are sorted."""
        clipped_ids = np.minimum(
            ids, MAX_SHORT_ID + 1, out=np.empty(ids.shape, np.int32)
        )
        seen = np.zeros(MAX_SHORT_ID + 2, bool)
        seen[clipped_ids] = True
        short_ids = np.flatnonzero(seen[:-1])
        is_hashed = clipped_ids > MAX_SHORT_ID
        rank_lookup = np.zeros(len(seen), np.int32)
        rank_lookup[short_ids] = np.arange(len(short_ids))
        ranks = rank_lookup[clipped_ids]
        hashed_ids, hashed_ranks = np.unique(ids[is_hashed], return_inverse=True)
        ranks[is_hashed] = len(short_ids) + hashed_ranks
        return cls(np.append(short_ids, hashed_ids), ranks)

    @classmethod
    def windows(cls, tokens: np.ndarray, length: int) -> "Ngrams":
        """Return the n-gram starting at each position of a circular token array.

        N-grams that extend past the end of their text are padded with ``EOS_ID``.
        """
        vocabulary, (token_ranks,) = cls.of(tokens[None])
        ranks = np.array([np.roll(token_ranks, -offset) for offset in range(length)])
        for offset in range(2, length):
            ranks[offset][ranks[offset - 1] == token_ranks[0]] = token_ranks[0]
        return cls(vocabulary, ranks)

    def take(self, indices: np.ndarray) -> "Ngrams":
        """Return the n-grams at the given indices."""
        return self._replace(ranks=self.ranks.take(indices, axis=1))

    def distinct(self) -> tuple["Ngrams", np.ndarray]:
        """Return the distinct n-grams in lexicographic order, and the inverse indices."""
        keys = self.ranks[0].astype(np.int64)
        for ranks in self.ranks[1:]:
            if (int(keys.max()) + 1) * len(self.vocabulary) >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys *= len(self.vocabulary)
            keys += ranks
        order = np.argsort(keys)
        keys = keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = is_group_start.astype(np.int32).cumsum(dtype=np.int32) - 1
        return self.take(order[is_group_start]), inverse


class Layout(NamedTuple):
    """Sorted word hashes with their short ids, and the sorted keys and counts of hot contexts."""

    frequent_words: np.ndarray = np.zeros(0, np.int64)
    short_ids: np.ndarray = np.zeros(0, np.int64)
    hot_contexts: np.ndarray = np.zeros(0, np.int64)
    hot_counts: np.ndarray = np.zeros(0, np.int64)
    hot_successors: np.ndarray = np.zeros(0, np.int64)

    def word_ids(self, hashed_ids: np.ndarray) -> np.ndarray:
        """Replace the hashed ids of frequent words with their short ids."""
        indices = _lookup_sorted(self.frequent_words, hashed_ids)
        ids = hashed_ids.copy()
        ids[indices >= 0] = self.short_ids[indices[indices >= 0]]
        return ids

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a circular id array with ``EOS_ID`` before each text, and the tokens per text."""
        words, word_counts = split_words(texts)
        hashes, inverse = hash_words(words)
        ids = self.word_ids((hashes >> 2 | 2**62).view(np.int64))[inverse]
        return (
            np.insert(ids, lengths_to_offsets(word_counts)[:-1], EOS_ID),
            word_counts + 1,
        )

    def with_hot(self, keys: np.ndarray, counts: np.ndarray) -> "Layout":
        """Return a copy with the given contexts added to the hot-context table."""
        keys = np.append(self.hot_contexts, keys)
        counts = np.append(self.hot_counts, counts)
        return self._replace(
            hot_contexts=np.sort(keys), hot_counts=counts[np.argsort(keys)]
        )

    def climb(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Look up n-gram prefixes in the hot-context table.

        Returns each prefix's index (-1 if not hot) and the key of the shortest non-hot prefix.
        """
        hot_idx = np.full(ngrams.ranks.shape, -1, np.int32)
        word_keys = extend_keys(0, ngrams.vocabulary)
        hot_idx[0] = _lookup_sorted(self.hot_contexts, word_keys).astype(np.int32)[
            ngrams.ranks[0]
        ]
        keys = word_keys[ngrams.ranks[0]]
        active_idx = np.flatnonzero(hot_idx[0] >= 0)
        for ranks, level_hot_idx in zip(ngrams.ranks[1:], hot_idx[1:]):
            keys[active_idx] = extended_keys = extend_keys(
                keys[active_idx], ngrams.vocabulary[ranks[active_idx]]
            )
            level_hot_idx[active_idx] = match_idx = _lookup_sorted(
                self.hot_contexts, extended_keys
            )
            active_idx = active_idx[match_idx >= 0]
        return hot_idx, keys


def extend_keys(keys: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return the hash keys of contexts extended by one word. The empty context has key zero."""
    hashes = (keys + word_ids + 1).view(np.uint64) * _HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return (hashes ^ hashes >> 29).view(np.int64)


def _lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)
