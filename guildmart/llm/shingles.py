"""Word shingling for batches of texts, with MinHash LSH banding and Jaccard similarity over shingle ranges."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from guildmart.llm.batches import (
    RangeHashes,
    changes,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    find_true_runs,
)

SHINGLE_WORDS = 5

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_COLUMN_BATCH_SIZE = 2048


class Shingles:
    """Word shingles for a batch of texts, with words indexed across the batch. Ignores whitespace and ASCII case.

    ``hashes[i]`` is the hash of the shingle starting at word i. It is invalid if the shingle crosses a text boundary.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_to_bytes(texts)
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        self.starts, self.ends = find_true_runs(~is_space, self.offsets)
        self.first_words = self.starts.searchsorted(self.offsets)
        self.phrases = RangeHashes(
            RangeHashes(_LOWER_CASE.take(self.data)).of(self.starts, self.ends)
        )
        self.hashes = self.phrases.windows(SHINGLE_WORDS)

    def line_breaks(self) -> np.ndarray:
        """Return the index of the word after each line break. Blank lines produce duplicate indices."""
        return self.starts.searchsorted(np.flatnonzero(self.data == 0x0A))


class Banding(NamedTuple):
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves ``recall`` for sets with similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at similarity {threshold}"
        )

    def keys(
        self, hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return one row of band keys for each non-empty range of shingle ``hashes``."""
        values = (hashes[concat_ranges(starts, counts)] >> 32).astype(np.uint32)
        offsets = lengths_to_offsets(counts)[:-1]
        permutations = np.random.default_rng(0).integers(
            1 << 32, size=(self.bands, self.rows, 2), dtype=np.uint32
        )
        keys = np.repeat(
            np.arange(self.bands, dtype=np.uint64)[:, None] << 32, len(starts), axis=1
        )
        for band, band_permutations in enumerate(permutations):
            for mask, multiplier in band_permutations:
                keys[band] = mix64(
                    keys[band]
                    + np.minimum.reduceat((values ^ mask) * (multiplier | 1), offsets)
                )
        return keys.T.view(np.int64)


def jaccard_matrix(sets: pa.Array) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities. The values within each list must be distinct."""
    values = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy()
    order = np.argsort(values)
    is_new = changes(values[order])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = is_new[is_shared].cumsum() - 1

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        chunk = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        membership = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        membership[set_ids[chunk], columns[chunk] - start] = 1
        intersections += membership @ membership.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (np.add.outer(sizes, sizes) - intersections)
