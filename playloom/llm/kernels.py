"""NumPy helpers for work on raw bytes inside tasks."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

# Odd 64-bit multipliers: the golden ratio, and the first of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sliding_uint64(data: bytes) -> np.ndarray:
    """The eight bytes from every position on as one little-endian number, with zeros past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some unsigned columns."""
    state = np.full(len(columns[0]), _GOLDEN_GAMMA)
    for column in columns:
        state ^= column
        state *= _MIX_MULTIPLIER
        state ^= state >> 32
        state *= _GOLDEN_GAMMA
    return state


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = reduce(
        np.logical_or, [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive bytes, built by doubling."""
    covered = min(width, 8)
    hashes = hash_rows(sliding_uint64(data) << (64 - 8 * covered))
    while covered < width:
        step = min(covered, width - covered)
        earlier = hashes[:-step] ^ (hashes[:-step] >> 29)
        earlier *= _MIX_MULTIPLIER + np.uint64(2 * covered)
        hashes = np.add(earlier, hashes[step:], out=earlier)
        covered += step
    return hashes[: max(len(data) - width + 1, 0)]


def lexicographic_argsort(*keys: np.ndarray) -> np.ndarray:
    """The stable order by several unsigned keys.

    It is a radix sort whose digits fill all of a word that the positions leave; sorting those beats an argsort.
    """
    count = len(keys[0])
    position_bits = count.bit_length()
    positions = np.arange(count, dtype=np.uint64)
    order = np.arange(count)
    for digit in _iter_radix_digits(keys, position_bits):
        packed = digit.take(order)
        packed |= positions
        packed.sort()
        packed &= (1 << position_bits) - 1
        order = order.take(packed.view(np.int64))
    return order


def _iter_radix_digits(
    keys: Sequence[np.ndarray], free_bits: int
) -> Iterator[np.ndarray]:
    """The keys' bits, least significant first, in words whose lowest bits are left free."""
    digit = np.zeros(len(keys[0]), np.uint64)
    filled = free_bits
    for key in reversed(keys):
        key = key.astype(np.uint64)
        bits = int(key.max(initial=0)).bit_length()
        while filled + bits > 64:
            yield digit | key << filled
            key >>= 64 - filled
            digit[:], bits, filled = 0, bits - (64 - filled), free_bits
        key <<= filled
        digit |= key
        filled += bits
    yield digit
