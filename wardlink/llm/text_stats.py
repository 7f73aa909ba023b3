"""Per-text word, symbol and repetition counts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    WORD_BYTES,
    TextBlock,
    counts_to_offsets,
    build_byte_lookup,
    sum_by_group,
    counts_to_group_ids,
    concat_ranges,
    salt_hashes,
    iter_text_blocks,
    hash_windows,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COUNT_COLUMNS = (*BASE_COUNT_COLUMNS, "n_spelled_words")

_REPEAT_WORDS = 3
_SYMBOLS = build_byte_lookup(b"#*$%&|<>")
_PUNCTUATION = build_byte_lookup(string.punctuation.encode())
_CONTINUATION_BYTES = build_byte_lookup(range(0x80, 0xC0))
_LINE_BYTES = build_byte_lookup(set(range(256)) - set(b"\n"))


def text_counts(text: Column) -> Column:
    """Return a struct column with the `block_counts` metrics of each text. Null is treated as empty text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        counts_by_block = [block_counts(block) for _, block in iter_text_blocks(texts)]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([counts[name] for counts in counts_by_block])
                for name in COUNT_COLUMNS
            ],
            COUNT_COLUMNS,
        )

    return compute_counts(text)


def block_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the following counts per text, splitting words on ASCII whitespace and comparing them by 64-bit hash:

    - `n_words` and `word_chars`: words and the code points they contain;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once in the text;
    - `n_spelled_words`: words that do not consist solely of ASCII punctuation and symbols.
    """
    words = block.words(WORD_BYTES)

    punctuation_runs = block.words(_PUNCTUATION)
    word_indices = np.searchsorted(words.starts, punctuation_runs.starts, "right") - 1
    is_whole_word = (punctuation_runs.lengths == words.lengths[word_indices]).astype(
        np.int64
    )

    lines = block.words(_LINE_BYTES)
    has_word = np.searchsorted(
        words.starts, lines.starts + lines.lengths
    ) > np.searchsorted(words.starts, lines.starts)
    line_text_ids = counts_to_group_ids(lines.counts)[has_word]
    _, duplicate_lines = _find_adjacent_duplicates(
        salt_hashes(block.hashes(lines)[has_word], line_text_ids)
    )

    ngram_counts = np.maximum(words.counts - _REPEAT_WORDS + 1, 0)
    ngram_starts = concat_ranges(counts_to_offsets(words.counts)[:-1], ngram_counts)
    hashes = salt_hashes(
        hash_windows(block.hashes(words), _REPEAT_WORDS)[ngram_starts],
        counts_to_group_ids(ngram_counts),
    )
    is_repeated = np.zeros(len(words.starts), np.int64)
    is_repeated[
        ngram_starts[np.concatenate(_find_adjacent_duplicates(hashes)), None]
        + np.arange(_REPEAT_WORDS)
    ] = 1

    return {
        "n_words": words.counts,
        "word_chars": sum_by_group(words.lengths, words.counts)
        - block.tally(_CONTINUATION_BYTES),
        "n_symbols": block.tally(_SYMBOLS),
        "n_dup_lines": np.bincount(
            line_text_ids[duplicate_lines], minlength=block.size
        ),
        "n_repeat_words": sum_by_group(is_repeated, words.counts),
        "n_spelled_words": words.counts
        - sum_by_group(is_whole_word, punctuation_runs.counts),
    }


def _find_adjacent_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices (left, right) of each pair of equal values that are adjacent after sorting."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    return order[ties], order[ties + 1]
