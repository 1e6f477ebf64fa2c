"""BPE tokenization over a lattice of all vocabulary pieces in a text, built with a suffix array.

BPE scores are merge priorities, so the highest-scoring path is not the BPE encoding. Instead, the encoding
is the unique path on which every adjacent pair is compatible: encoding the pair alone yields the same two
pieces (Berglund and van der Merwe, 2023). Edge relaxation under this rule reproduces the model's ids exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from math import inf

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from guildmart.llm.batches import changes, concat_ranges

# Offsets this far into a segment of overlapping edges are rare, so their edges are relaxed one at a time.
_BATCHED_STEPS = 48


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of zero-padded 16-bit ``symbols``, sorted by at least the first ``depth`` symbols."""
    padded = np.append(symbols, [0] * 3).astype(">u2")
    keys = np.ndarray(len(symbols), ">u8", padded, strides=2).astype(np.uint64)
    prefix_len = 4
    order = np.argsort(keys)
    while prefix_len < depth:
        ranks = np.zeros(len(symbols) + prefix_len, np.uint64)
        ranks[order] = changes(np.append(np.uint64(0), keys[order]))[1:].cumsum()
        keys = ranks[:-prefix_len] << 32 | ranks[prefix_len:]
        prefix_len = 2 * prefix_len
        order = np.argsort(keys)
    return order


class PieceLattice:
    """BPE word tokenizer defined by ``pieces`` (text to id) and their merge ``scores`` (indexed by id)."""

    def __init__(self, pieces: Mapping[str, int], scores: list[float]):
        self._size = len(scores)
        self._longest = max(map(len, pieces))
        alphabet = sorted(ord(piece) for piece in pieces if len(piece) == 1)
        self._symbols = np.zeros(alphabet[-1] + 2, np.uint16)
        self._symbols[alphabet] = 1 + np.arange(len(alphabet))

        # Merge history per piece: its leftmost and rightmost parts before each merge, and that merge's score.
        self._left, self._right = np.zeros((2, self._size * self._longest), np.int32)
        self._merge_score = np.full(self._size * self._longest, -inf, np.float32)
        self._lengths = np.zeros(self._size, np.int64)
        pair_scores = {self._size**2: -inf}
        piece_bytes = {}
        for piece, piece_id in pieces.items():
            for i in range(1, len(piece)):
                if piece[:i] in pieces and piece[i:] in pieces:
                    pair_scores[pieces[piece[:i]] * self._size + pieces[piece[i:]]] = (
                        scores[piece_id]
                    )
            if self._record_merges(piece, pieces, scores):
                self._lengths[piece_id] = len(piece)
                piece_bytes[piece_id] = (
                    self._symbols[list(map(ord, piece))].astype(">u2").tobytes()
                )
        self._joins = np.array(sorted(pair_scores))
        self._join_scores = np.array(
            [pair_scores[pair] for pair in self._joins.tolist()], np.float32
        )

        self._ids = np.array(sorted(piece_bytes, key=piece_bytes.get))
        self._lowest, self._highest = (
            np.array(
                [
                    piece_bytes[piece_id].ljust(2 * self._longest, pad_byte)
                    for piece_id in self._ids.tolist()
                ]
            )
            for pad_byte in (b"\x00", b"\xff")
        )

    def split(
        self, code_points: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated words.

        Return, per code point, the id of the piece starting there (or -1) and an out-of-vocabulary flag.
        """
        symbols = self._symbols.take(code_points, mode="clip")
        starts, pieces = self._occurrences(symbols)
        within_word = (
            starts + self._lengths[pieces]
            <= word_lengths.cumsum().repeat(word_lengths)[starts]
        )
        return (
            self._relax(starts[within_word], pieces[within_word], len(code_points)),
            symbols == 0,
        )

    def _record_merges(
        self, piece: str, pieces: Mapping[str, int], scores: list[float]
    ) -> bool:
        """Record the merge history of a piece's text and return whether it encodes to that piece."""
        parts = list(piece)
        state = pieces[piece] * self._longest
        while all(part in pieces for part in parts):
            self._left[state], self._right[state] = pieces[parts[0]], pieces[parts[-1]]
            merge_scores = [
                scores[pieces[a + b]] if a + b in pieces else -inf
                for a, b in pairwise(parts)
            ]
            if (best_score := max(merge_scores, default=-inf)) == -inf:
                break
            i = merge_scores.index(best_score)
            parts[i : i + 2], self._merge_score[state] = [
                parts[i] + parts[i + 1]
            ], best_score
            state += 1
        return parts == [piece]

    def _occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece occurrence, using two suffix array binary searches per piece."""
        order = suffix_array(symbols, self._longest)
        padded = np.append(symbols, [0] * self._longest).astype(">u2")
        suffixes = (
            sliding_window_view(padded, self._longest)[order]
            .view(self._lowest.dtype)
            .ravel()
        )
        range_starts = suffixes.searchsorted(self._lowest)
        counts = suffixes.searchsorted(self._highest, "right") - range_starts
        return order[concat_ranges(range_starts, counts)], self._ids.repeat(counts)

    def _relax(self, starts: np.ndarray, pieces: np.ndarray, length: int) -> np.ndarray:
        """Relax edges to find the last piece of every prefix, then backtrack to recover the BPE path.

        Positions that no edge spans divide the lattice into independent segments, which are processed together.
        """
        positions = np.arange(length + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, starts + self._lengths[pieces])
        is_boundary = np.maximum.accumulate(max_ends) == positions
        offsets = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
        order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
        )
        starts, pieces = starts[order], pieces[order]
        ends = starts + self._lengths[pieces]
        bounds = offsets[order].searchsorted(np.arange(1, _BATCHED_STEPS))

        last_piece = np.full(length + 1, -1)
        last_piece[ends[: bounds[0]]] = pieces[: bounds[0]]
        for lo, end in pairwise(np.unique(bounds)):
            pairs, inverse = np.unique(
                last_piece[starts[lo:end]] * self._size + pieces[lo:end],
                return_inverse=True,
            )
            valid_edges = lo + np.flatnonzero(self._stay_apart(pairs)[inverse])
            last_piece[ends[valid_edges]] = pieces[valid_edges]
        is_compatible = cache(lambda pair: self._stay_apart(np.array([pair]))[0])
        for start, end, piece in zip(
            *(column[bounds[-1] :].data for column in (starts, ends, pieces)),
            strict=True,
        ):
            if is_compatible(last_piece.item(start) * self._size + piece):
                last_piece[end] = piece

        path = np.full(length, -1)
        cursors = np.flatnonzero(is_boundary & (last_piece >= 0))
        while len(cursors):
            piece = last_piece[cursors]
            cursors = cursors - self._lengths[piece]
            path[cursors] = piece
            cursors = cursors[~is_boundary[cursors]]
        return path

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of compatible pairs: replayed in priority order, no merge crosses the piece boundary."""
        left, right = (self._longest * piece for piece in np.divmod(pairs, self._size))
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_pairs = (
                self._right[left].astype(np.int64) * self._size + self._left[right]
            )
            indices = self._joins.searchsorted(boundary_pairs)
            cross_score = np.where(
                self._joins[indices] == boundary_pairs, self._join_scores[indices], -inf
            )
            left_score = self._merge_score[left]
            right_score = self._merge_score[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[pending[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return is_compatible
