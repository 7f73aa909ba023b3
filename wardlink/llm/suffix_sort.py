"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets assigned to one task.

Multikey quicksort orders suffixes by their first bytes. Groups that remain tied have long common
prefixes, which quicksort would rescan at every level; a blind trie orders them with one full
comparison per suffix. Both phases are vectorized across all groups, so each step is one array operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlink.llm.arrays import (
    counts_to_offsets,
    uint64_windows,
    find_equal_runs,
    counts_to_group_ids,
    concat_ranges,
)

SHALLOW_BYTES = 32

_COMPARED_BYTES_PER_BATCH = 1 << 20


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by bucket, then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the sort order as indices into `starts`,
    and a boolean mask of the sorted positions that tie with their predecessor.
    """
    shallow_depth = min(shallow_depth, depth - 1) // 8 * 8
    rng = np.random.default_rng(0)
    order = np.argsort(buckets)
    range_starts, sizes = _multikey_quicksort(
        data, starts, order, *find_equal_runs(buckets[order]), shallow_depth, rng
    )

    positions = concat_ranges(range_starts, sizes)
    tries = _BlindTries(
        np.frombuffer(data, np.uint8),
        starts[order[positions]] + shallow_depth,
        depth - shallow_depth,
        sizes,
    )
    tries.insert_all(rng)
    ranks = tries.ranks()
    rank_order = np.argsort(ranks)
    order[positions] = order[positions][rank_order]
    ties = np.zeros(len(order), bool)
    ties[positions[1:]] = np.diff(ranks[rank_order]) == 0
    return order, ties


def _multikey_quicksort(
    data: bytes,
    starts: np.ndarray,
    order: np.ndarray,
    range_starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of `order` in place by the first `max_depth` bytes, eight at a time, and return the tied ranges."""
    key_windows = uint64_windows(data, ">")
    depths = np.zeros(len(range_starts), np.int64)
    tied_starts, tied_sizes = [], []
    while True:
        is_tied = (sizes > 1) & (depths >= max_depth)
        tied_starts.append(range_starts[is_tied])
        tied_sizes.append(sizes[is_tied])
        is_active = (sizes > 1) & ~is_tied
        range_starts = range_starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(range_starts):
            return np.concatenate(tied_starts), np.concatenate(tied_sizes)

        suffixes = order[concat_ranges(range_starts, sizes)]
        keys = key_windows[starts[suffixes] + np.repeat(depths, sizes)].astype(
            np.uint64
        )
        offsets = counts_to_offsets(sizes)[:-1]
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for in_partition, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(in_partition, offsets, dtype=np.int64)
            order[concat_ranges(range_starts, counts)] = suffixes[in_partition]
            partitions.append((range_starts, counts, depths + depth_step))
            range_starts = range_starts + counts
        range_starts, sizes, depths = map(np.concatenate, zip(*partitions))


class _BlindTries:
    """One binary blind trie per group of strings. An internal node stores only the bit position it branches on.

    `links` holds the root of each group, followed by both children of each node. A link value of `i` points to
    the node created by inserting string `i`, and `~i` points to that string's leaf.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, length: int, sizes: np.ndarray
    ):
        self.data = data
        self.starts = starts
        self.length = length
        self.groups = len(sizes)
        self.group = counts_to_group_ids(sizes)
        self.place = concat_ranges(0, sizes)
        self.links = np.concatenate(
            [~counts_to_offsets(sizes)[:-1], np.zeros(2 * len(starts), np.int64)]
        )
        self.bits = np.zeros(len(starts), np.int64)
        self.leaf = np.arange(len(starts))

    def insert_all(self, rng: np.random.Generator) -> None:
        """Insert all strings in batches that double each trie's size, to limit conflicts on the same link."""
        link_owners = np.empty(len(self.links), np.int64)
        pending = np.empty(0, np.int64)
        batch_start = 1
        max_position = self.place.max(initial=0)
        while batch_start <= max_position or len(pending):
            if batch_start <= max_position:
                batch = np.flatnonzero(
                    (self.place >= batch_start) & (self.place < 2 * batch_start)
                )
                pending = np.concatenate([batch, pending])
                batch_start = 2 * batch_start
            pending = rng.permutation(self._insert(pending, link_owners))

    def ranks(self) -> np.ndarray:
        """Return the rank of each string's leaf, numbered left to right across all tries."""
        levels = [np.arange(self.groups)]
        while len(levels[-1]):
            nodes = self.links[levels[-1]]
            left = self._left(nodes[nodes >= 0])
            levels.append(np.concatenate([left, left + 1]))
        internal_levels = [links[self.links[links] >= 0] for links in levels]

        leaf_counts = np.ones(len(self.links), np.int64)
        for links in reversed(internal_levels):
            left = self._left(self.links[links])
            leaf_counts[links] = leaf_counts[left] + leaf_counts[left + 1]
        leaf_offsets = np.zeros(len(self.links), np.int64)
        leaf_offsets[: self.groups] = counts_to_offsets(leaf_counts[: self.groups])[:-1]
        for links in internal_levels:
            left = self._left(self.links[links])
            leaf_offsets[left], leaf_offsets[left + 1] = (
                leaf_offsets[links],
                leaf_offsets[links] + leaf_counts[left],
            )

        ranks = np.empty(len(self.leaf), np.int64)
        is_leaf = self.links < 0
        ranks[~self.links[is_leaf]] = leaf_offsets[is_leaf]
        return ranks[self.leaf]

    def _insert(self, string_ids: np.ndarray, link_owners: np.ndarray) -> np.ndarray:
        """Insert at most one string per link and return the ids of the conflicting strings to retry."""
        bit_length = 8 * self.length
        nearest = ~self.links[
            self._descend(string_ids, np.full(len(string_ids), bit_length))
        ]
        bits = self._first_difference(string_ids, nearest)
        is_new = bits < bit_length
        self.leaf[string_ids[~is_new]] = nearest[~is_new]

        string_ids = string_ids[is_new]
        bits = bits[is_new]
        links = self._descend(string_ids, bits)
        link_owners[links] = string_ids
        owns_link = link_owners[links] == string_ids
        new_ids = string_ids[owns_link]
        links = links[owns_link]
        bits = bits[owns_link]
        side = self._bit(new_ids, bits)
        self.bits[new_ids] = bits
        self.links[self._left(new_ids) + side] = ~new_ids
        self.links[self._left(new_ids) + 1 - side] = self.links[links]
        self.links[links] = new_ids
        return string_ids[~owns_link]

    def _descend(self, string_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the link where each string reaches a leaf or a node that branches at or after its stop bit."""
        links = self.group[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[links[active]]
            should_descend = (nodes >= 0) & (self.bits[nodes] < stop_bits[active])
            active = active[should_descend]
            nodes = nodes[should_descend]
            links[active] = self._left(nodes) + self._bit(
                string_ids[active], self.bits[nodes]
            )
        return links

    def _first_difference(
        self, string_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit position of each pair, or the length in bits if the strings are equal."""
        windows = sliding_window_view(self.data, self.length)
        bits = np.empty(len(string_ids), np.int64)
        batch_size = _COMPARED_BYTES_PER_BATCH // self.length + 1
        for batch_start in range(0, len(string_ids), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            differences = (
                windows[self.starts[string_ids[batch]]]
                ^ windows[self.starts[other_ids[batch]]]
            )
            byte_index = (differences != 0).argmax(axis=1)
            xor_byte = differences[np.arange(len(byte_index)), byte_index]
            bits[batch] = np.where(
                xor_byte,
                8 * byte_index + 8 - np.frexp(xor_byte.astype(np.float32))[1],
                8 * self.length,
            )
        return bits

    def _left(self, nodes: np.ndarray) -> np.ndarray:
        return self.groups + 2 * nodes

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[string_ids] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1
