"""Span tagging with a sequence model trained on a small labelled dataset."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    to_list_array,
    flatten_list_array,
    concat_ranges,
    iter_text_blocks,
)
from wardlink.llm.crf import Crf
from wardlink.llm.frames import map_partitions
from wardlink.llm.word_shapes import WordTokenizer, WordTokens, shape_features

# Maximum tokens per training sequence. Longer lines are split.
SEQUENCE_TOKENS = 200
MAX_KINDS = 32
MAX_CUES = 1_000

# A word form is a cue if it occurs inside a span, or up to _CUE_REACH tokens before one, at least _CUE_COUNT times
# and in at least _CUE_SHARE of its occurrences.
_CUE_COUNT, _CUE_SHARE, _CUE_REACH = 8, 0.3, 3
_SEQUENCE_COLUMNS = ("shapes", "lengths", "spellings", "labels")


class Span(NamedTuple):
    """A labelled text span covering the code points in `[start, end)`."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanTagger:
    """A conditional random field (CRF) tagger over word shape features.

    Labels use BIO encoding: 0 is outside, 2k + 1 begins a span of kind k, and 2k + 2 continues it.
    `rows` maps each feature to its row in the weight matrix. Features unseen in training share a row of zeros.
    """

    kinds: Sequence[str]
    cues: np.ndarray
    rows: np.ndarray
    crf: Crf

    @classmethod
    def fit(cls, examples: DataFrame, max_sequences: int = 10_000) -> SpanTagger:
        """Train on rows of `text` and `spans` (`kind`, `start`, `end`), labelling unannotated tokens as outside.

        Executors split the rows into labelled sequences. The `max_sequences` with the lowest hashes are collected
        and fitted on the driver, and each has at most `SEQUENCE_TOKENS` tokens, which bounds that step. Null texts,
        null spans and spans with a null field are skipped. A span covers every token it overlaps. A tagger trained
        without examples predicts no spans.
        """
        is_valid_span = "span -> isnotnull(span.kind) AND span.start < span.end"
        examples = examples.selectExpr(
            "make_valid_utf8(text) AS text", f"filter(spans, {is_valid_span}) AS spans"
        )
        kinds = sorted(
            kind
            for (kind,) in examples.select(F.explode("spans.kind"))
            .distinct()
            .take(MAX_KINDS + 1)
        )
        if len(kinds) > MAX_KINDS:
            raise ValueError(f"The examples mark more than {MAX_KINDS} kinds.")
        schema = ", ".join(f"{name} array<long>" for name in _SEQUENCE_COLUMNS)
        sequences = map_partitions(
            examples, partial(_build_labelled_sequences, kinds=kinds), schema
        )
        sample = (
            sequences.orderBy(F.xxhash64(*_SEQUENCE_COLUMNS))
            .limit(max_sequences)
            .toArrow()
        )
        columns = [
            flatten_list_array(sample[name].combine_chunks())
            for name in _SEQUENCE_COLUMNS
        ]
        (shapes, sequence_lengths), (token_lengths, _), (spellings, _), (labels, _) = (
            columns
        )

        cues = _select_cues(spellings.view(np.uint64), labels)
        features = shape_features(
            shapes, token_lengths, spellings.view(np.uint64), sequence_lengths, cues
        )
        seen_features = np.unique(features)
        feature_rows = np.zeros(features.max(initial=0) + 2, np.int32)
        feature_rows[seen_features] = np.arange(1, len(seen_features) + 1)
        return cls(
            kinds,
            cues,
            feature_rows,
            Crf.fit(
                feature_rows[features],
                labels,
                sequence_lengths,
                _build_transition_mask(len(kinds)),
            ),
        )

    def tag(self, tokens: WordTokens) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) pairs for a block of texts, in order. Spans never cross a line break."""
        features = shape_features(
            tokens.shapes,
            tokens.ends - tokens.starts,
            tokens.spellings,
            tokens.per_line,
            self.cues,
        )
        labels = self.crf.decode(self.rows.take(features, mode="clip"), tokens.per_line)
        span_tokens = np.flatnonzero(labels)
        is_begin = labels[span_tokens] % 2 == 1
        first_tokens = span_tokens[is_begin]
        last_tokens = span_tokens[np.roll(is_begin, -1)]
        text_ids = (
            np.searchsorted(tokens.text_bounds, tokens.starts[first_tokens], "right")
            - 1
        )
        starts = tokens.starts[first_tokens] - tokens.text_bounds[text_ids]
        ends = tokens.ends[last_tokens] - tokens.text_bounds[text_ids]
        for text_id, label, start, end in np.column_stack(
            [text_ids, labels[first_tokens], starts, ends]
        ).tolist():
            yield text_id, Span(self.kinds[label // 2], start, end)


def _build_labelled_sequences(
    batches: Iterator[pa.RecordBatch], kinds: list[str]
) -> Iterator[list]:
    tokenizer = WordTokenizer()
    for batch in batches:
        for row_slice, block in iter_text_blocks(batch["text"]):
            tokens = tokenizer.cut(block)
            labels = np.zeros(len(tokens.starts), np.int64)
            for text_start, text_end, spans in zip(
                tokens.text_bounds,
                tokens.text_bounds[1:],
                batch["spans"][row_slice].to_pylist(),
            ):
                for span in spans or ():
                    start, end = np.clip(
                        [text_start + span["start"], text_start + span["end"]],
                        text_start,
                        text_end,
                    )
                    span_labels = labels[
                        np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                            tokens.starts, end
                        )
                    ]
                    span_labels[:] = 2 * kinds.index(span["kind"]) + 2
                    span_labels[:1] -= 1
            sequence_counts = -(-tokens.per_line // SEQUENCE_TOKENS)
            sizes = np.minimum(
                np.repeat(tokens.per_line, sequence_counts)
                - concat_ranges(0, sequence_counts) * SEQUENCE_TOKENS,
                SEQUENCE_TOKENS,
            )
            # Convert I labels to B where a line break, sequence split or overlapping span separates them from their B.
            previous_labels = np.roll(labels, 1)
            previous_labels[np.cumsum(sizes) - sizes] = 0
            labels -= ~_build_transition_mask(len(kinds))[previous_labels, labels]
            columns = (
                tokens.shapes.astype(np.int64),
                tokens.ends - tokens.starts,
                tokens.spellings.view(np.int64),
                labels,
            )
            yield [to_list_array(column, sizes) for column in columns]


def _build_transition_mask(kinds: int) -> np.ndarray:
    """Return a mask of valid BIO transitions: an I label may only follow a B or I label of the same kind."""
    from_label, to_label = np.ogrid[: 2 * kinds + 1, : 2 * kinds + 1]
    return (
        (to_label == 0)
        | (to_label % 2 == 1)
        | (to_label == from_label)
        | (to_label == from_label + 1)
    )


def _select_cues(spellings: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the word forms that frequently occur inside or just before a span, sorted."""
    is_near_span = np.any(
        [np.roll(labels, -offset) for offset in range(_CUE_REACH + 1)], axis=0
    )
    vocabulary, word_ids, total_counts = np.unique(
        spellings, return_inverse=True, return_counts=True
    )
    near_counts = np.bincount(word_ids[is_near_span], minlength=len(vocabulary))
    candidates = np.flatnonzero(
        (near_counts >= _CUE_COUNT) & (near_counts >= _CUE_SHARE * total_counts)
    )
    return np.sort(
        vocabulary[
            candidates[np.argsort(-near_counts[candidates], kind="stable")[:MAX_CUES]]
        ]
    )
