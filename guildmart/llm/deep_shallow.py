"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all groups in a batch."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from guildmart.llm.batches import changes

# Quicksort compares eight-byte keys. Groups still tied after this many keys fall back to a blind trie.
SHALLOW_KEYS = 2

_COMPARISON_BATCH_SIZE = 4096


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket number, then by their first ``depth`` bytes (``depth`` >= 2).

    Returns the sort order as indices into ``starts``, and a mask marking suffixes that differ from the previous one.
    Every suffix must be at least ``depth`` bytes long.
    """
    radix = buckets << 16 | text[starts].astype(np.int64) << 8 | text[starts + 1]
    order = np.argsort(radix)
    is_group_start = changes(radix[order])
    _multikey_quicksort(
        text, starts, order, is_group_start, 2, min(depth, 2 + 8 * SHALLOW_KEYS)
    )

    tied = np.flatnonzero(is_tied(is_group_start))
    ranks = BlindTries(text, starts[order[tied]], is_group_start[tied], depth).places()
    permutation = np.argsort(ranks, kind="stable")
    order[tied], is_group_start[tied] = order[tied[permutation]], changes(
        ranks[permutation]
    )
    return order, is_group_start


def is_tied(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask marking sorted entries that equal the previous or next entry."""
    tied = ~is_group_start
    tied[:-1] |= ~is_group_start[1:]
    return tied


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
    max_depth: int,
) -> None:
    """Sort tied groups in place by three-way partitioning; only the equal partition advances to the next key."""
    if depth + 8 > max_depth:
        return
    key_view = np.ndarray(len(text) - 7, ">u8", text, strides=1)
    rng = np.random.default_rng(0)
    active = np.flatnonzero(is_tied(is_group_start))
    prefix_lengths = np.full(len(active), depth)
    while len(active):
        group_starts = np.flatnonzero(is_group_start[active])
        sizes = np.diff(group_starts, append=len(active))
        suffixes = order[active]
        keys = key_view[starts[suffixes] + prefix_lengths].astype(np.uint64)
        pivots = np.repeat(
            keys[group_starts + (sizes * rng.random()).astype(np.int64)], sizes
        )
        partition_ids = (
            np.repeat(3 * group_starts, sizes) + (keys >= pivots) + (keys > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[active] = suffixes[permutation]
        is_group_start[active] = is_partition_start = changes(
            partition_ids[permutation]
        )
        prefix_lengths = (prefix_lengths + 8 * (keys == pivots))[permutation]
        unresolved = np.flatnonzero(
            is_tied(is_partition_start) & (prefix_lengths + 8 <= max_depth)
        )
        active = active[unresolved]
        prefix_lengths = prefix_lengths[unresolved]


class BlindTries:
    """One binary blind trie per suffix group. Each node stores only the bit position at which its subtrees differ.

    A lookup tests only those bits to reach a leaf, then compares the suffix with that leaf once to find the
    insertion point. This avoids rescanning a long common prefix at every branch.

    Inserting suffix ``i`` creates node ``i``, with child links ``2i`` and ``2i + 1``. The first suffix of a group
    creates no node, and its link ``2i`` is the root. A link stores a node index, or ``~i`` for a leaf.
    """

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        is_group_start: np.ndarray,
        depth: int,
    ):
        self._text = text
        self._starts = starts
        self._depth = depth
        self._firsts = np.flatnonzero(is_group_start)
        self._root = np.repeat(
            2 * self._firsts, np.diff(self._firsts, append=len(starts))
        )
        self._bit = np.zeros(len(starts), np.int64)
        self._links = np.zeros(2 * len(starts), np.int64)
        self._links[2 * self._firsts] = ~self._firsts

        rng = np.random.default_rng(0)
        pending = np.flatnonzero(~is_group_start)
        while len(pending):
            pending = rng.permutation(self._insert(pending))

    def places(self) -> np.ndarray:
        """Return each suffix's rank: the number of suffixes before its leaf in an in-order traversal of the tries."""
        levels, links = [], 2 * self._firsts
        while len(links := links[self._links[links] >= 0]):
            left = 2 * self._links[links]
            levels.append((links, left))
            links = np.concatenate([left, left + 1])

        leaf_links = (
            self._descend(np.arange(len(self._starts))) if levels else self._root
        )
        sizes = np.bincount(leaf_links, minlength=len(self._links))
        for links, left in reversed(levels):
            sizes[links] = sizes[left] + sizes[left + 1]
        ranks = np.zeros(len(self._links), np.int64)
        ranks[2 * self._firsts] = self._firsts
        for links, left in levels:
            ranks[left], ranks[left + 1] = ranks[links], ranks[links] + sizes[left]
        return ranks[leaf_links]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per link, skipping duplicates of existing leaves. Return those still pending."""
        bits = self._first_difference(suffixes, ~self._links[self._descend(suffixes)])
        suffixes = suffixes[bits >= 0]
        bits = bits[bits >= 0]
        links, selected = np.unique(self._descend(suffixes, bits), return_index=True)
        nodes = suffixes[selected]
        branches = self._bit_of(suffixes[selected], bits[selected])
        self._bit[nodes] = bits[selected]
        self._links[2 * nodes + branches] = ~nodes
        self._links[2 * nodes + 1 - branches] = self._links[links]
        self._links[links] = nodes
        return np.delete(suffixes, selected)

    def _descend(
        self, suffixes: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the link where each suffix reaches a leaf, or a node branching at or after its ``stop_bits``."""
        links = self._root[suffixes]
        active = np.arange(len(suffixes))
        while len(active := active[self._links[links[active]] >= 0]):
            if stop_bits is not None:
                active = active[
                    self._bit[self._links[links[active]]] < stop_bits[active]
                ]
            nodes = self._links[links[active]]
            links[active] = 2 * nodes + self._bit_of(suffixes[active], self._bit[nodes])
        return links

    def _bit_of(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._text[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _first_difference(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit position of each pair, or -1 if they are equal up to the sort depth."""
        windows = sliding_window_view(self._text, self._depth)
        starts = self._starts[suffixes]
        other_starts = self._starts[other_suffixes]
        mismatch_offsets = np.zeros(len(suffixes), np.int64)
        for batch_start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _COMPARISON_BATCH_SIZE)
            mismatch_offsets[batch] = (
                windows[starts[batch]] != windows[other_starts[batch]]
            ).argmax(axis=1)
        diff_bits = (
            self._text[starts + mismatch_offsets]
            ^ self._text[other_starts + mismatch_offsets]
        )
        return np.where(
            diff_bits,
            8 * mismatch_offsets + 8 - np.frexp(diff_bits.astype(np.float32))[1],
            -1,
        )
