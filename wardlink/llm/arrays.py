"""Arrow batches of text as NumPy arrays: the bytes, words and hashes that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this size, which keeps the working arrays in the CPU's cache.
BLOCK_BYTES = 1 << 18

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_lookup(members: Iterable[int]) -> bytes:
    """A table for `TextBlock.marks` that is true for the given byte values."""
    members = set(members)
    return bytes(value in members for value in range(256))


WORD_BYTES = build_byte_lookup(set(range(256)) - set(b" \t\n\v\f\r"))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (the finaliser of SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where both the hash and its salt are."""
    return mix(hashes + salts.astype(np.uint64) * _HASH_MULTIPLIER)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each stretch of `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * _HASH_MULTIPLIER + hashes[shift : shift + count]
    return mix(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges from each start over its count, joined."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The group of each member of consecutive groups of these sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal neighbours."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def iter_group_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive groups into stretches of at most `limit` members; a larger group stands alone."""
    first = 0
    while first < len(bounds) - 1:
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def uint64_windows(data: bytes, byte_order: str) -> np.ndarray:
    """The eight bytes from each position on as one number, '>' for one that compares like them."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


class Spans(NamedTuple):
    """Ranges in order, with the number of them in each text or group."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def find_true_runs(marks: np.ndarray, bounds: np.ndarray) -> Spans:
    """The longest runs of true marks that cross no bound."""
    is_edge = np.ones(len(marks) + 1, bool)
    is_edge[1:-1] = marks[1:] != marks[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    is_true = marks[edges[:-1]]
    starts = edges[:-1][is_true]
    return Spans(
        starts, np.diff(edges)[is_true], np.diff(np.searchsorted(starts, bounds))
    )


class TextBlock(NamedTuple):
    """Consecutive texts: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.bounds) - 1

    def marks(self, members: bytes) -> np.ndarray:
        """Which bytes are in a `byte_set`."""
        return np.frombuffer(self.data.translate(members), bool)

    def tally(self, members: bytes) -> np.ndarray:
        """How many bytes of each text are in a `byte_set`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(members)), self.bounds)
        )

    def words(self, members: bytes = WORD_BYTES) -> Spans:
        """The longest runs of bytes in a `byte_set`; by default, of all but ASCII white space."""
        return find_true_runs(self.marks(members), self.bounds)

    def hashes(self, spans: Spans) -> np.ndarray:
        """The `span_hashes` of words or lines of the block."""
        return hash_spans(self.data, spans.starts, spans.lengths)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes: the sum of its eight-byte chunks, each scrambled with its place."""
    chunks = (lengths + 7) >> 3
    passed = concat_ranges(0, chunks) << 3
    left = np.repeat(lengths, chunks) - passed
    values = uint64_windows(data, "<")[np.repeat(starts, chunks) + passed]
    return sum_by_group(
        salt_hashes(values & _BYTE_PREFIX_MASKS[np.minimum(left, 8)], left), chunks
    )


def sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of consecutive groups of 64-bit integers, wrapping around."""
    totals = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=totals[1:])
    return np.diff(totals[counts_to_offsets(counts)])


def iter_text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """The rows of a string or binary array in blocks of whole texts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    for rows in iter_group_slices(bounds, limit):
        own = bounds[rows.start : rows.stop + 1]
        yield rows, TextBlock(
            bytes(memoryview(data or b"")[own[0] : own[-1]]), own - own[0]
        )


def iter_label_groups(labels: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Each distinct label, null included, with the numbers of its rows."""
    coded = pc.dictionary_encode(labels, null_encoding="encode")
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    for label, start, count in zip(
        coded.dictionary.to_pylist(), *find_equal_runs(codes[order])
    ):
        yield label, order[start : start + count]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of values as an Arrow list array."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list array and the number in each list; null counts as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)
