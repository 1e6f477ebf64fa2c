"""Fuzzy hash keys from the perfect (23, 12) Golay code. Fingerprints within Hamming distance 3 always share a key.

Every 23-bit word decodes to one codeword, and a word and its 23 neighbours decode to at most six. Of two
words at distance 1, one has odd Hamming weight. Odd-weight words emit all nearby codewords and even-weight
words emit only their own, so the two sets always intersect.

A fingerprint is split into three segments. By the pigeonhole principle, three differing bits either leave
at most one in each segment, or leave one segment equal and another with at most one. There is one key family
for the first case and one for each ordered pair of segments; every key retains at least 33 bits.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa

from guildmart.llm.batches import list_array, lengths_to_offsets

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_CHECK_BITS, _INDEX_BITS, _NEARBY = 11, 12, 6
# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (bit + _CHECK_BITS) & 1) * (_GENERATOR << bit)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4: the correctable one, then five more or -1 padding."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(23), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns, compute_syndromes(np.array(patterns)), strict=True
    ):
        table[syndrome].append(pattern)
    return np.array([errors + [-1] * (_NEARBY - len(errors)) for errors in table])


_ERROR_TABLE = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word, nearest first, padded with -1. Even-weight words get only one."""
    errors = _ERROR_TABLE[compute_syndromes(words)]
    errors[np.bitwise_count(words) % 2 == 0, 1:] = -1
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: pa.Array) -> pa.Array:
    """Return the list of fuzzy hash keys for each 64-bit fingerprint, about 50 on average."""
    segments = [
        fingerprints.to_numpy() >> offset & (1 << width) - 1
        for offset, width in _SEGMENTS
    ]
    first, second, third = nearby = [
        find_nearby_codewords(segment) for segment in segments
    ]
    # A missing index (-1) has all bits set, so any key built from it is negative.
    all_near = (
        first[:, :, None, None] << _INDEX_BITS | second[:, None, :, None]
    ) << _INDEX_BITS | third[:, None, None]
    families = [all_near.reshape(len(fingerprints), _NEARBY**3)]
    for family, (exact_idx, fuzzy_idx) in enumerate(
        permutations(range(len(segments)), 2), 1
    ):
        families.append(
            family << 3 * _INDEX_BITS
            | segments[exact_idx][:, None] << _INDEX_BITS
            | nearby[fuzzy_idx]
        )
    keys = np.hstack(families)
    return list_array(keys[keys >= 0], lengths_to_offsets((keys >= 0).sum(axis=1)))
