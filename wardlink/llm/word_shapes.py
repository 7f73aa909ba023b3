"""Tokenize text into words and symbols, and extract word-shape features for each token and its neighbours."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from wardlink.llm.arrays import (
    TextBlock,
    counts_to_offsets,
    build_byte_lookup,
    uint64_windows,
)

_UPPER = 1
_LOWER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_SIGN = 16
# Each of these symbols has its own shape; all other symbols share one.
_NAMED_SYMBOLS = ".,:-_/@+=()[]\"'"
_WORD_SHAPES = (
    "lower",
    "title",
    "upper",
    "mixed",
    "digits",
    "hex",
    "letters and digits",
)
_OTHER_SYMBOL = len(_WORD_SHAPES) + len(_NAMED_SYMBOLS)

# Shape ids are 2 * shape, plus 1 if no whitespace precedes the token. One extra id pads beyond line boundaries.
_NUM_SHAPES = 2 * (_OTHER_SYMBOL + 1) + 1
# One bucket per length up to 20, then buckets of width 8.
_LENGTH_BUCKETS = np.r_[np.arange(20), 20 + np.arange(25) // 8]
_NUM_SIZED_SHAPES = _NUM_SHAPES * (int(_LENGTH_BUCKETS[-1]) + 1)
_CONTEXT_RADIUS = 3

_LEADING_BYTES = build_byte_lookup(value for value in range(256) if value >> 6 != 2)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordTokens(NamedTuple):
    """The tokens of a block, with code point offsets. `spellings` packs each token's lowercased 8-character prefix."""

    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    spellings: np.ndarray
    per_line: np.ndarray


class WordTokenizer:
    """Splits text into tokens: runs of letters and digits, or any other single non-whitespace character."""

    def __init__(self):
        # Characters outside the Basic Multilingual Plane (mostly emoji) clip to the last entry and count as symbols.
        bmp_chars = [chr(code_point) for code_point in range(0x10000)]
        self._kinds = np.array(
            [_classify_character(character) for character in bmp_chars], np.uint8
        )
        self._folded = np.array(
            [ord(character.lower()[0]) % 255 for character in bmp_chars], np.uint8
        )
        self._sign_shapes = np.full(len(bmp_chars), _OTHER_SYMBOL, np.int32)
        self._sign_shapes[list(map(ord, _NAMED_SYMBOLS))] = range(
            len(_WORD_SHAPES), _OTHER_SYMBOL
        )
        flag_values = range(2 * _SIGN)
        self._word_shapes = np.array(
            [
                [_word_shape(first, rest) for rest in flag_values]
                for first in flag_values
            ],
            np.int32,
        )

    def cut(self, block: TextBlock) -> WordTokens:
        """Tokenize a block of texts, which must be valid UTF-8. Tokens and lines never cross text boundaries."""
        code_points = np.frombuffer(block.data.decode().encode("utf-32-le"), "<u4")
        text_bounds = (
            block.bounds
            if len(code_points) == len(block.data)
            else counts_to_offsets(block.tally(_LEADING_BYTES))
        )
        flags = self._kinds.take(code_points, mode="clip")
        in_word = flags & (_SIGN - 1) > 0
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & (flags > 0))
        ends = np.flatnonzero(is_boundary[1:] & (flags > 0)) + 1

        first_flags = flags[starts]
        flags[starts] = 0
        word_shapes = self._word_shapes[
            first_flags, np.bitwise_or.reduceat(flags, starts)
        ]
        shapes = 2 * np.where(
            first_flags == _SIGN,
            self._sign_shapes.take(code_points[starts], mode="clip"),
            word_shapes,
        )
        shapes[1:] += starts[1:] == ends[:-1]
        line_breaks = np.sort(
            np.concatenate([text_bounds, np.flatnonzero(code_points == ord("\n"))])
        )
        line_bounds = np.unique(np.searchsorted(starts, line_breaks))
        shapes[line_bounds[:-1]] &= ~1
        prefixes = uint64_windows(
            self._folded.take(code_points, mode="clip").tobytes(), "<"
        )[starts]
        spellings = prefixes & _PREFIX_MASKS[np.minimum(ends - starts, 8)]
        return WordTokens(
            text_bounds, starts, ends, shapes, spellings, np.diff(line_bounds)
        )


def shape_features(
    shapes: np.ndarray,
    lengths: np.ndarray,
    spellings: np.ndarray,
    tokens_per_line: np.ndarray,
    cue_words: np.ndarray,
) -> np.ndarray:
    """Return zero-based feature ids with one row per template and one column per token.

    Templates have disjoint id ranges. They cover shapes with lengths, shape n-grams, and matches against the sorted
    `cue_words`, for the token and its neighbours. Context windows never cross line boundaries.
    """
    positions = np.arange(len(shapes)) + _CONTEXT_RADIUS * np.repeat(
        np.arange(1, len(tokens_per_line) + 1), tokens_per_line
    )

    def gather_context(
        values: np.ndarray, pad_value: int, offsets: range
    ) -> dict[int, np.ndarray]:
        padded = np.full(
            len(shapes) + _CONTEXT_RADIUS * (len(tokens_per_line) + 1),
            pad_value,
            np.int32,
        )
        padded[positions] = values
        return {offset: padded.take(positions + offset) for offset in offsets}

    cue_indices = np.searchsorted(cue_words, spellings)
    cue_context = gather_context(
        np.where(
            np.append(cue_words, np.uint64(0))[cue_indices] == spellings,
            cue_indices + 1,
            0,
        ),
        0,
        range(-_CONTEXT_RADIUS, 3),
    )
    sized_shape_context = gather_context(
        shapes + _NUM_SHAPES * _LENGTH_BUCKETS.take(lengths, mode="clip"),
        _NUM_SHAPES - 1,
        range(-2, 3),
    )
    shape_context = gather_context(shapes, _NUM_SHAPES - 1, range(-2, 3))
    templates = [
        *((values, _NUM_SIZED_SHAPES) for values in sized_shape_context.values()),
        *(
            (
                values * _NUM_SHAPES + shape_context[0],
                (len(cue_words) + 2) * _NUM_SHAPES,
            )
            for values in cue_context.values()
        ),
        (shape_context[0], _NUM_SHAPES),
        *(
            (
                (shape_context[left] * _NUM_SHAPES + shape_context[left + 1])
                * _NUM_SHAPES
                + shape_context[left + 2],
                _NUM_SHAPES**3,
            )
            for left in (-2, -1, 0)
        ),
    ]
    offsets = counts_to_offsets([size for _, size in templates]).tolist()
    return np.stack(
        [values + offset for (values, _), offset in zip(templates, offsets)]
    )


def _classify_character(character: str) -> int:
    if character.isdecimal():
        return _DIGIT
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return (_UPPER if character.isupper() else _LOWER) | (
            0 if character in "abcdefABCDEF" else _BEYOND_HEX
        )
    return 0 if character.isspace() else _SIGN


def _word_shape(first_flags: int, rest_flags: int) -> int:
    """Return a word's shape index from the class flags of its first character and the combined flags of the rest."""
    flags = first_flags | rest_flags
    if flags & _DIGIT:
        name = (
            "digits"
            if flags == _DIGIT
            else "letters and digits" if flags & _BEYOND_HEX else "hex"
        )
    elif rest_flags & _UPPER:
        name = "mixed" if flags & _LOWER else "upper"
    else:
        name = "title" if first_flags & _UPPER else "lower"
    return _WORD_SHAPES.index(name)
