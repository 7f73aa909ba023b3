"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_MAX_CELLS_PER_BATCH = 1 << 16
# Each cell packs the alignment's start index in the passage into this many low bits, and its score into the high bits.
_START_BITS = 32


def compute_local_alignments(
    queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per pair: the best local score and its start and exclusive end word indices in the passage.

    Pairs are batched by passage length and aligned one query word at a time, using memory linear in sequence length.
    """
    results = np.zeros((len(queries), 3), np.int64)
    order = sorted(range(len(queries)), key=lambda i: -len(passages[i]))
    offset = 0
    while offset < len(order):
        batch = order[
            offset : offset
            + _MAX_CELLS_PER_BATCH // (len(passages[order[offset]]) + 1)
            + 1
        ]
        results[batch] = _align_batch(
            [queries[i] for i in batch], [passages[i] for i in batch]
        )
        offset += len(batch)
    return results


def _align_batch(
    queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    (query_words, query_mask), (passage_words, passage_mask) = _pad_sequences(
        queries
    ), _pad_sequences(passages)
    rows = np.arange(len(queries))
    columns = np.arange(passage_words.shape[1] + 1)
    gap_penalties = columns * (GAP << _START_BITS)
    cells = np.tile(columns, (len(queries), 1))
    best, best_end = np.zeros((2, len(queries)), np.int64)
    for word, is_word in zip(query_words.T, query_mask.T):
        is_match = (passage_words == word[:, None]) & passage_mask & is_word[:, None]
        diagonal = cells[:, :-1] + np.where(
            is_match, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        cells = np.maximum(cells + (GAP << _START_BITS), columns)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        # With a linear gap penalty, the horizontal recurrence reduces to a cumulative maximum.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        end = cells.argmax(axis=1)
        is_better = cells[rows, end] >> _START_BITS > best >> _START_BITS
        best[is_better], best_end[is_better] = (
            cells[rows, end][is_better],
            end[is_better],
        )
    return np.column_stack(
        [best >> _START_BITS, best & ((1 << _START_BITS) - 1), best_end]
    )


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per sequence, and a mask of its non-padding cells."""
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = np.concatenate(sequences)
    return matrix, mask
