"""Align two tokenizations of the same bytes by galloping intersection of their token end offsets."""

from typing import NamedTuple

import numpy as np

from wardlink.llm.arrays import counts_to_offsets, concat_ranges

# Each search resumes where the previous one stopped. Blocks of this many searches advance in lockstep, so the
# number of array operations is independent of text length.
_SEARCH_BLOCK_SIZE = 64


class TokenOverlaps(NamedTuple):
    """Ordered token indices for each side: the last token of each group, and the tokens of each overlapping pair."""

    a_group_lasts: np.ndarray
    b_group_lasts: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray


def galloping_search(
    values: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    last_indices: np.ndarray,
) -> np.ndarray:
    """For each query, return the first index at or after its start whose value is at least the query.

    The value at each query's last index must be at least the query. The stride doubles until it overshoots, and
    the final interval is then binary searched.
    """
    indices = starts.copy()
    active = np.flatnonzero(values[starts] < queries)
    queries = queries[active]
    last_indices = last_indices[active]
    low = starts[active] + 1
    high, stride = low.copy(), 2
    expanding = np.flatnonzero(values[high] < queries)
    while len(expanding):
        low[expanding] = high[expanding] + 1
        high[expanding] = np.minimum(high[expanding] + stride, last_indices[expanding])
        expanding = expanding[values[high[expanding]] < queries[expanding]]
        stride = 2 * stride
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) >> 1
        is_below = values[middle] < queries[unresolved]
        low[unresolved[is_below]], high[unresolved[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    indices[active] = low
    return indices


def intersect_token_offsets(
    a_ends: np.ndarray, a_counts: np.ndarray, b_ends: np.ndarray, b_counts: np.ndarray
) -> TokenOverlaps:
    """Align two tokenizations of a batch of texts, given their ascending end offsets and per-text token counts.

    For each text, the end offsets of the side with fewer tokens are searched for in the other side's. An exact match
    ends a group, and each token overlaps the other side's tokens from the previous token's rank up to its own.
    """
    ends = np.concatenate([a_ends, b_ends])
    a_total = len(a_ends)
    a_starts = counts_to_offsets(a_counts)[:-1]
    b_starts = a_total + counts_to_offsets(b_counts)[:-1]
    a_is_query = a_counts <= b_counts
    query_counts = np.minimum(a_counts, b_counts)
    query_indices = concat_ranges(
        np.where(a_is_query, a_starts, b_starts), query_counts
    )
    target_starts = np.where(a_is_query, b_starts, a_starts)
    ranks = _search_sorted_groups(
        ends,
        ends[query_indices],
        query_counts,
        target_starts,
        target_starts + np.maximum(a_counts, b_counts) - 1,
    )

    is_common = ends[ranks] == ends[query_indices]
    overlap_starts = np.roll(ranks + is_common, 1)
    overlap_starts[counts_to_offsets(query_counts)[:-1][query_counts > 0]] = (
        target_starts[query_counts > 0]
    )
    overlap_counts = ranks - overlap_starts + 1

    def split_by_side(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(left, right), np.maximum(left, right) - a_total

    common = np.flatnonzero(is_common)
    links = split_by_side(
        np.repeat(query_indices, overlap_counts),
        concat_ranges(overlap_starts, overlap_counts),
    )
    return TokenOverlaps(*split_by_side(query_indices[common], ranks[common]), *links)


def _search_sorted_groups(
    values: np.ndarray,
    queries: np.ndarray,
    query_counts: np.ndarray,
    starts: np.ndarray,
    last_indices: np.ndarray,
):
    """Run `galloping_search` for consecutive groups of ascending queries, each within its own range of `values`."""
    block_counts = -(-query_counts // _SEARCH_BLOCK_SIZE)
    block_offsets = concat_ranges(0, block_counts) * _SEARCH_BLOCK_SIZE
    lengths = np.minimum(
        np.repeat(query_counts, block_counts) - block_offsets, _SEARCH_BLOCK_SIZE
    )
    longest_first = np.argsort(-lengths, kind="stable")
    block_starts = (
        np.repeat(counts_to_offsets(query_counts)[:-1], block_counts) + block_offsets
    )[longest_first]
    cursors = np.repeat(starts, block_counts)[longest_first]
    last_indices = np.repeat(last_indices, block_counts)[longest_first]
    ranks = np.empty(len(queries), np.int64)
    for step in range(lengths.max(initial=0)):
        num_active = np.count_nonzero(lengths > step)
        query_indices = block_starts[:num_active] + step
        ranks[query_indices] = cursors = galloping_search(
            values,
            queries[query_indices],
            cursors[:num_active],
            last_indices[:num_active],
        )
    return ranks
