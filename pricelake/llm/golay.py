"""Fuzzy hash keys for 64-bit fingerprints within Hamming distance 2, using the binary Golay code.

The code is perfect: every 23-bit word is within 3 bits of exactly one of 4,096 codewords. Decoding
a word and its 23 one-bit neighbours gives either just that nearest codeword or six codewords. Two
words at distance 2 both probe the nearest codeword of a word between them, and two at distance 1
probe each other's nearest codeword. See Berkovich and El-Qawasmeh, "Reversing the Error-Correction
Scheme for a Fault-Tolerant Indexing" (2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23

_CHECK_BITS = 11
_INDEX_BITS = WORD_BITS - _CHECK_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first. If there is only one, it is repeated."""
    return (
        words[:, None] ^ _CORRECTION_MASKS[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel key and fingerprint arrays. Fingerprints at most 2 bits apart share a key.

    Each fingerprint is split into two 23-bit segments and a tail. By the pigeonhole principle,
    either one segment has no errors and the other at most two, or each has one and the tail none.
    The keys for each case have at least 35 bits, and a fingerprint has about 21 keys in total.
    """
    mask = 2**WORD_BITS - 1
    low = fingerprints & mask
    high = fingerprints >> WORD_BITS & mask
    tail = fingerprints >> 2 * WORD_BITS & 2 ** (64 - 2 * WORD_BITS) - 1
    low_codewords = nearby_codewords(low)
    high_codewords = nearby_codewords(high)
    codeword_pairs = (
        low_codewords[:, :, None] << _INDEX_BITS | high_codewords[:, None, :]
    )
    cases = [
        (
            high[:, None] << _INDEX_BITS | low_codewords,
            _two_error_probe_mask(low_codewords),
        ),
        (
            low[:, None] << _INDEX_BITS | high_codewords,
            _two_error_probe_mask(high_codewords),
        ),
        (
            tail[:, None, None] << 2 * _INDEX_BITS | codeword_pairs,
            _one_error_probe_mask(low_codewords)[:, :, None]
            & _one_error_probe_mask(high_codewords)[:, None, :],
        ),
    ]
    keys = [
        table[probe_mask] * len(cases) + case
        for case, (table, probe_mask) in enumerate(cases)
    ]
    fingerprint_indices = [np.nonzero(probe_mask)[0] for _, probe_mask in cases]
    return np.concatenate(keys), fingerprints[np.concatenate(fingerprint_indices)]


def _two_error_probe_mask(codewords: np.ndarray) -> np.ndarray:
    return (codewords != codewords[:, :1]) | (np.arange(6) == 0)


def _one_error_probe_mask(codewords: np.ndarray) -> np.ndarray:
    """Skip larger codewords: words 1 bit apart match on the smaller of their nearest codewords."""
    return (codewords < codewords[:, :1]) | (np.arange(6) == 0)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_masks() -> np.ndarray:
    """Build the six XOR masks per syndrome that map a word to its nearby codewords."""
    bits = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [sum(flips) for n in range(4) for flips in combinations(bits.tolist(), n)]
    )
    coset_leaders = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_masks = (
        coset_leaders[_compute_syndromes(coset_leaders[:, None] ^ bits)] ^ bits
    )
    masks = [sorted(set(row), key=int.bit_count) for row in neighbour_masks.tolist()]
    return np.array([np.resize(row, 6) for row in masks])


_CORRECTION_MASKS = _build_correction_masks()
