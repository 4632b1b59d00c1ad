"""One shard of an n-gram model, stored as a trie of Elias-Fano sequences.

Each level orders its nodes by parent, with monotone pointers marking each parent's child range. A
node's word id is offset by the last value of the preceding parent's children, which makes the whole
level monotone too. Looking up a word in a context then takes one successor search. See Pibiri and
Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

from typing import NamedTuple

import numpy as np

from pricelake.llm.array_files import map_arrays, write_arrays
from pricelake.llm.batches import lengths_to_offsets
from pricelake.llm.elias_fano import EliasFano
from pricelake.llm.ngram_layout import MAX_SHORT_ID, Ngrams

# Maps each 8-bit code to a probability. Resolution is finest near 1, where most of the mass lies.
CODEBOOK = np.append(2 ** (-48 * np.linspace(0, 1, 255) ** 2), 0.0)
CERTAIN, IMPOSSIBLE = 0, 255

_NGRAMS_PER_BATCH = 2**17


class Smoothing(NamedTuple):
    """Interpolated absolute discounting, with a prior ``strength`` in favour of shorter contexts.

    P(w | context) = direct(count, total) + backoff(total, n_successors) * P(w | shorter context)
    """

    discount: float = 0.9
    strength: float = 10.0

    def direct(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return quantised discounted probabilities of words in contexts seen ``totals`` times."""
        return _quantise((counts - self.discount) / (totals + self.strength))

    def backoff(self, totals: np.ndarray, n_successors: np.ndarray) -> np.ndarray:
        """Return quantised backoff weights: the probability mass reserved for shorter contexts."""
        return _quantise(
            (self.strength + self.discount * n_successors) / (totals + self.strength)
        )


class TrieLevel(NamedTuple):
    """The child nodes of one trie level. ``backoffs`` is indexed by parent node."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray


class Trie(NamedTuple):
    """An n-gram trie: the vocabulary, first words with cumulative counts, and the deeper levels."""

    short_ids: EliasFano
    hashed_ids: EliasFano
    first_words: EliasFano
    count_sums: EliasFano
    levels: list[TrieLevel]

    @classmethod
    def build(
        cls,
        ngrams: Ngrams,
        node_starts: list[np.ndarray],
        counts: list[np.ndarray],
        smoothing: Smoothing,
    ) -> "Trie":
        """Build a trie from sorted distinct n-grams, their ``prefix_starts`` and node counts."""
        vocabulary, ranks = ngrams
        levels = []
        for depth in range(1, len(ranks)):
            pointers = np.append(
                np.searchsorted(node_starts[depth], node_starts[depth - 1]),
                len(node_starts[depth]),
            )
            n_successors = np.diff(pointers)
            totals = counts[depth - 1]
            child_words = ranks[depth][node_starts[depth]] + 1
            base_offsets = np.repeat(
                lengths_to_offsets(child_words[pointers[1:] - 1])[:-1], n_successors
            )
            levels.append(
                TrieLevel(
                    EliasFano.encode(pointers),
                    EliasFano.encode(np.append(0, base_offsets + child_words)),
                    smoothing.direct(counts[depth], np.repeat(totals, n_successors)),
                    smoothing.backoff(totals, n_successors),
                )
            )
        is_short = vocabulary <= MAX_SHORT_ID
        root_arrays = (
            vocabulary[is_short],
            vocabulary[~is_short],
            ranks[0][node_starts[0]],
            lengths_to_offsets(counts[0]),
        )
        return cls(*map(EliasFano.encode, root_arrays), levels)

    @classmethod
    def empty(cls, order: int) -> "Trie":
        """Return a trie where every lookup misses, as its only n-gram uses a sentinel word id."""
        node_starts = [np.zeros(1, np.int64)] * order
        counts = [np.ones(1, np.int64)] * order
        return cls.build(
            Ngrams.of(np.full((order, 1), 2**61)), node_starts, counts, Smoothing()
        )

    def write(self, uri: str) -> None:
        """Write the trie to a single file."""
        arrays = [
            *self.short_ids,
            *self.hashed_ids,
            *self.first_words,
            *self.count_sums,
        ]
        for level in self.levels:
            arrays += [
                *level.pointers,
                *level.words,
                level.probabilities,
                level.backoffs,
            ]
        write_arrays(uri, arrays)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a stored trie without decoding it."""
        arrays = map_arrays(uri)

        def pop_sequence() -> EliasFano:
            return EliasFano(*(arrays.pop(0) for _ in EliasFano._fields))

        trie = cls(pop_sequence(), pop_sequence(), pop_sequence(), pop_sequence(), [])
        while arrays:
            trie.levels.append(
                TrieLevel(pop_sequence(), pop_sequence(), arrays.pop(0), arrays.pop(0))
            )
        return trie

    def look_up(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up n-grams in the trie. Sorted n-grams share the traversal of common prefixes.

        Returns the count of each first word and, in one row per context length, the codes of that
        context's backoff weight and of the next word's direct probability.
        """
        vocabulary, ranks = ngrams
        short_idx = _find_indices(
            self.short_ids, vocabulary[vocabulary <= MAX_SHORT_ID]
        )
        hashed_idx = _find_indices(
            self.hashed_ids, vocabulary[vocabulary > MAX_SHORT_ID]
        )
        hashed_idx[hashed_idx >= 0] += self.short_ids.shape[0]
        local_ids = np.append(short_idx, hashed_idx)
        batches = np.array_split(ranks, ranks.shape[1] // _NGRAMS_PER_BATCH + 1, axis=1)
        return tuple(
            map(np.hstack, zip(*(self._walk(local_ids[batch]) for batch in batches)))
        )

    def _walk(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        run_starts = prefix_starts(words)
        run_lengths = [np.diff(starts, append=words.shape[1]) for starts in run_starts]
        nodes = _find_indices(self.first_words, words[0][run_starts[0]])
        safe_nodes = np.maximum(nodes, 0)
        counts = (
            self.count_sums.at(safe_nodes + 1) - self.count_sums.at(safe_nodes)
        ) * (nodes >= 0)
        backoff_codes, direct_codes = [], []
        for depth, level in enumerate(self.levels, 1):
            codes = np.where(nodes >= 0, level.backoffs[nodes], CERTAIN)
            backoff_codes.append(np.repeat(codes, run_lengths[depth - 1]))
            parents = np.repeat(np.arange(len(nodes)), run_lengths[depth - 1])[
                run_starts[depth]
            ]
            nodes = _find_children(
                level, nodes, parents, words[depth][run_starts[depth]]
            )
            codes = np.where(nodes >= 0, level.probabilities[nodes], IMPOSSIBLE)
            direct_codes.append(np.repeat(codes, run_lengths[depth]))
        return (
            np.repeat(counts, run_lengths[0]),
            np.array(backoff_codes),
            np.array(direct_codes),
        )


def prefix_starts(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return, for each prefix length, the column indices where a new prefix starts."""
    is_new_prefix = np.arange(ngrams.shape[1]) == 0
    starts = []
    for words in ngrams:
        is_new_prefix[1:] |= words[1:] != words[:-1]
        starts.append(np.flatnonzero(is_new_prefix))
    return starts


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled_log_probs = np.clip(
        np.log2(probabilities) / np.log2(CODEBOOK[IMPOSSIBLE - 1]), 0, 1
    )
    return np.rint((IMPOSSIBLE - 1) * np.sqrt(scaled_log_probs)).astype(np.uint8)


def _find_indices(sequence: EliasFano, values: np.ndarray) -> np.ndarray:
    """Return the index of each value, or -1 if it is missing. A value of -1 never matches."""
    indices, found = sequence.successor(np.maximum(values, 0))
    return np.where(found & (values >= 0), indices, -1)


def _find_children(
    level: TrieLevel, nodes: np.ndarray, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child of ``nodes[parents]`` for each word, or -1 if it is missing."""
    base_offsets, ends = np.zeros((2, len(nodes)), np.int64)
    valid_idx = np.flatnonzero(nodes >= 0)
    base_offsets[valid_idx] = level.words.at(level.pointers.at(nodes[valid_idx]))
    ends[valid_idx] = level.pointers.at(nodes[valid_idx] + 1)
    query_idx = np.flatnonzero((nodes[parents] >= 0) & (words >= 0))
    indices, found = level.words.successor(
        base_offsets[parents[query_idx]] + words[query_idx] + 1
    )
    children = np.full(len(words), -1)
    children[query_idx] = np.where(
        found & (indices <= ends[parents[query_idx]]), indices - 1, -1
    )
    return children
