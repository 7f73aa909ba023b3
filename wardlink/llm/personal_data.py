"""Detect and mask personal data (PII), using regexes for unambiguous formats and a trained tagger for the rest."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import TextBlock, build_byte_lookup, iter_text_blocks
from wardlink.llm.personal_patterns import (
    PATTERN_KINDS,
    TRIGGER_BYTES,
    find_pattern_spans,
)
from wardlink.llm.span_tagger import Span, SpanTagger
from wardlink.llm.word_shapes import WordTokenizer

# Use larger blocks than usual because each Viterbi step is vectorised across all lines in a block.
_BLOCK_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add or replace `spans`, an array of (`kind`, `start`, `end`, `by_pattern`) with half-open code point offsets.

    Includes every regex match and every tagger span not contained in a regex match. Spans are sorted by start, then
    kind (`PATTERN_KINDS` first), then end. No shuffle is required.

    Null and empty texts have no spans, and invalid UTF-8 bytes count as replacement characters. A very long text is
    decoded in a single task and needs about 100 times its size in memory. Rows are processed independently, so
    duplicates get identical spans. Other columns pass through, and empty input gives empty output.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer()
        for texts in batches:
            blocks = (block for _, block in iter_text_blocks(texts, _BLOCK_BYTES))
            yield pa.array(
                [
                    spans
                    for block in blocks
                    for spans in _detect_spans(block, tokenizer, tagger)
                ],
                _SPANS_TYPE,
            )

    return docs.withColumn("spans", find_spans(_valid_text()))


def mask_personal_data(tagged_docs: DataFrame) -> DataFrame:
    """Replace the `spans` in `text` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's kind. Null text stays null. Other columns, including `spans`,
    are unchanged.
    """

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(_valid_text(), acc.end + 1, span.start - acc.end)
        masked = F.concat(
            acc.text, gap_text, F.lit("<"), F.upper(span.kind), F.lit(">")
        )
        text = F.when(span.start < acc.end, acc.text).otherwise(masked)
        return F.struct(text.alias("text"), F.greatest(acc.end, span.end).alias("end"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.text, F.substr(_valid_text(), acc.end + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return tagged_docs.withColumn(
        "text", F.aggregate("spans", initial, mask_span, append_remainder)
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _detect_spans(
    block: TextBlock, tokenizer: WordTokenizer, tagger: SpanTagger
) -> list[list[tuple]]:
    tagger_spans: list[list] = [[] for _ in range(block.size)]
    for text_id, span in tagger.tag(tokenizer.cut(block)):
        tagger_spans[text_id].append(span)
    pattern_spans = {
        text_id: find_pattern_spans(
            block.data[block.bounds[text_id] : block.bounds[text_id + 1]].decode()
        )
        for text_id in np.flatnonzero(
            block.tally(build_byte_lookup(TRIGGER_BYTES))
        ).tolist()
    }
    return [
        _merge_spans(pattern_spans.get(text_id, ()), spans)
        for text_id, spans in enumerate(tagger_spans)
    ]


def _merge_spans(
    pattern_spans: Sequence[Span], tagger_spans: Sequence[Span]
) -> list[tuple]:
    def sort_key(span: tuple) -> tuple:
        kind, start, end, _ = span
        return start, (*PATTERN_KINDS, kind).index(kind), kind, end

    starts = [match.start for match in pattern_spans]
    max_ends = list(accumulate((match.end for match in pattern_spans), max, initial=0))
    uncovered = (
        span
        for span in tagger_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    )
    return sorted(
        [
            *((*span, True) for span in pattern_spans),
            *((*span, False) for span in uncovered),
        ],
        key=sort_key,
    )
