"""Elias-Fano encoding of monotone integer sequences: about 2 + log2(range / length) bits per value.

The low bits of the values are bit-packed. Their high parts are unary-coded in a bit vector, where
value i sets bit (high part + i). A small rank index of cumulative popcounts supports select on ones
and zeros, so random access and successor queries do not need to decode the whole sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Chunks of this length stay in the CPU cache between operations.
_CHUNK_SIZE = 2**14
_ONE = np.uint64(1)
_LOW_BYTES = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)
# Lookup table of the set-bit positions of each byte value, in ascending order.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()


class EliasFano(NamedTuple):
    """A sequence encoded as four flat arrays, possibly memory-mapped. Queries are int64 arrays."""

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = np.zeros(count * width // 64 + 2, np.uint64)
        bits = np.zeros((((max_value >> width) + count) // 64 + 1) * 64, bool)
        for chunk, indices in zip(_iter_chunks(values), _iter_chunks(np.arange(count))):
            low_parts = (chunk & (2**width - 1)).view(np.uint64)
            word = indices * width >> 6
            shift = (indices * width & 63).view(np.uint64)
            np.add.at(lows, word, low_parts << shift)
            np.add.at(lows, word + 1, low_parts >> _ONE >> (np.uint64(63) - shift))
            bits[(chunk >> width) + indices] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)
        popcounts = np.bitwise_count(highs)
        return cls(
            np.array([count, width, max_value]),
            lows,
            highs,
            popcounts.cumsum(dtype=np.int32) - popcounts,
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""

        def decode_chunk(chunk: np.ndarray) -> np.ndarray:
            high_parts = _select_set_bits(self.highs, self.ones_before, chunk) - chunk
            return high_parts << self.shape[1] | self._low_parts(chunk)

        return np.concatenate([decode_chunk(chunk) for chunk in _iter_chunks(indices)])

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        zero_index = ~self.highs, 64 * np.arange(len(self.highs)) - self.ones_before
        indices, found = zip(
            *(self._search(chunk, zero_index) for chunk in _iter_chunks(targets))
        )
        return np.concatenate(indices), np.concatenate(found)

    def _search(
        self, targets: np.ndarray, zero_index: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        count, width, max_value = self.shape.tolist()
        high_parts = np.minimum(targets, max_value) >> width
        low_parts = targets & (2**width - 1)
        # Values with high part h lie between the zero bits of rank h - 1 and h.
        ends = _select_set_bits(*zero_index, high_parts) - high_parts
        starts = (
            _select_set_bits(*zero_index, np.maximum(high_parts - 1, 0))
            - high_parts
            + 1
        )
        starts[high_parts == 0] = 0

        active = np.flatnonzero(starts < ends)
        left, right, target_lows = starts[active], ends[active], low_parts[active]
        while len(active):
            middle = (left + right) >> 1
            is_below = self._low_parts(middle) < target_lows
            left, right = np.where(is_below, middle + 1, left), np.where(
                is_below, right, middle
            )
            starts[active] = left
            pending = np.flatnonzero(left < right)
            active, left, right, target_lows = (
                a[pending] for a in (active, left, right, target_lows)
            )
        found = (
            (targets <= max_value)
            & (starts < ends)
            & (self._low_parts(starts) == low_parts)
        )
        return np.where(targets <= max_value, starts, count), found

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        bit_offsets = indices * width
        word = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        aligned = self.lows[word] >> shift | self.lows[word + 1] << _ONE << (
            np.uint64(63) - shift
        )
        return aligned.view(np.int64) & (2**width - 1)


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, max(len(values), 1), _CHUNK_SIZE)
    return (
        values[start : start + _CHUNK_SIZE].astype(np.int64, copy=False)
        for start in starts
    )


def _select_set_bits(
    words: np.ndarray, rank_index: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given ranks, searching by word, byte and bit."""
    word = np.searchsorted(rank_index, ranks.astype(rank_index.dtype), side="right") - 1
    bits = words[word]
    rank_in_word = (ranks - rank_index[word]).view(np.uint64)
    # Byte j of this product is the cumulative popcount of bytes 0 to j.
    prefix_sums = np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _LOW_BYTES
    # A byte's top bit stays set after this subtraction if the target bit is in a later byte.
    earlier_bytes = (
        (rank_in_word * _LOW_BYTES | _HIGH_BITS) - prefix_sums
    ) & _HIGH_BITS
    shift = np.bitwise_count(earlier_bytes) * np.uint64(8)
    table_index = (
        (bits >> shift & 255) * 8 + rank_in_word - (prefix_sums << 8 >> shift & 255)
    )
    return (
        64 * word
        + shift.view(np.int64)
        + _SELECT_IN_BYTE_TABLE[table_index.view(np.int64)]
    )
