"""Published tokenizers as a task uses them: token ids, and the bytes that each id stands for."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from wardlink.llm.arrays import (
    TextBlock,
    counts_to_offsets,
    build_byte_lookup,
    sum_by_group,
    concat_ranges,
)

# A task remembers the tokens of about this many words, or this many tokens, before it starts afresh.
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_TOKENS = 1 << 24
_WORDS_PER_CALL = 4096

# The bytes that a byte-level vocabulary writes as themselves; the others take the code points from 256 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    256 + place: value
    for place, value in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# A visible ASCII character, and the first of two bytes of a letter: neither is white space to any tokenizer.
_ASCII_MARKS = build_byte_lookup(range(0x21, 0x7F))
_LETTER_LEADS = build_byte_lookup(range(0xC3, 0xE0))
# A token that could hold the end of such a character and the space after it.
_CROSS_WORD_PATTERN = re.compile(rb"(?:[\x21-\x7e]|(?:\A|[\xc3-\xdf])[\x80-\xbf]) ")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's file and each id's bytes. It `splits_at_spaces` if no token depends on the word before it."""

    model: bytes
    token_bytes: Sequence[bytes]
    is_byte_level: bool
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """A byte-level BPE from a `.json` file, or else a SentencePiece model. Executors need not have the file."""
        model = Path(path).read_bytes()
        is_byte_level = Path(path).suffix == ".json"
        spelled, is_plain = (
            _parse_byte_level_vocab(model)
            if is_byte_level
            else (_parse_sentencepiece_vocab(model), True)
        )
        return cls(
            model,
            spelled,
            is_byte_level,
            is_plain and not any(map(_CROSS_WORD_PATTERN.search, spelled)),
        )

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """A function to the ids of texts that start with a space. Special tokens are neither added nor recognized."""
        if not self.is_byte_level:
            pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            # The model puts the space in front by itself.
            return lambda texts: pieces.encode(
                [text[1:] for text in texts], num_threads=1
            )
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            found.ids
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _parse_byte_level_vocab(model: bytes) -> tuple[list[bytes], bool]:
    """The entries' bytes, and whether text reaches the merges only through the usual byte-level split."""
    ids = tokenizers.Tokenizer.from_buffer(model).get_vocab()
    settings = json.loads(model)
    entries = [b""] * (max(ids.values()) + 1)
    for entry, number in ids.items():
        entries[number] = entry.translate(_CODEPOINT_TO_BYTE).encode(
            "latin-1", "ignore"
        )
    split = settings["pre_tokenizer"] or {}
    return entries, not settings["normalizer"] and split.get(
        "type"
    ) == "ByteLevel" and split.get("use_regex", True)


def _parse_sentencepiece_vocab(model: bytes) -> list[bytes]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = map(pieces.id_to_piece, range(len(pieces)))
    return [
        (
            bytes.fromhex(name[3:5])
            if re.fullmatch("<0x[0-9A-F]{2}>", name)
            else name.replace("▁", " ").encode()
        )
        for name in names
    ]


class TokenBatch(NamedTuple):
    """The tokens of consecutive texts: their ids, the byte offsets at which they end, and how many each text has."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class JointEncoder:
    """Encodes a space and a text by several tokenizers, asking them about each distinct word only once.

    A text has tokens only if every tokenizer's tokens spell it exactly, so all of them count the same offsets.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._lexicons = [_WordTokenCache(vocabulary) for vocabulary in vocabularies]
        self._by_word = all(vocabulary.splits_at_spaces for vocabulary in vocabularies)
        self._numbers: dict[bytes, int] = {}

    def encode(self, block: TextBlock) -> list[TokenBatch]:
        """Each tokenizer's tokens of the block's texts."""
        words, per_text = _pretokenize(block, self._by_word)
        coded = words.dictionary_encode()
        numbers = self._look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        is_lost = np.any(
            [lexicon.sizes[numbers] == 0 for lexicon in self._lexicons], axis=0
        )
        is_spelled = sum_by_group(is_lost.astype(np.int64), per_text) == 0
        numbers = numbers[np.repeat(is_spelled, per_text)]
        return [
            lexicon.tokens(numbers, per_text * is_spelled) for lexicon in self._lexicons
        ]

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        if (
            len(self._numbers) > MAX_CACHED_WORDS
            or sum(len(own.ids) for own in self._lexicons) > MAX_CACHED_TOKENS
        ):
            for cache in (self._numbers, *self._lexicons):
                cache.clear()
        known, before = self._numbers, len(self._numbers)
        numbers = np.array(
            [known.setdefault(word, len(known)) for word in words], np.int64
        )
        fresh = [words[place] for place in np.flatnonzero(numbers >= before).tolist()]
        for lexicon in self._lexicons:
            lexicon.add(fresh)
        return numbers


class _WordTokenCache:
    """One tokenizer's ids for numbered words; none for a word that its tokens do not spell."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode = vocabulary.encoder()
        self._bytes_of = vocabulary.token_bytes.__getitem__
        self._lengths = np.array(
            [len(token) for token in vocabulary.token_bytes], np.int32
        )
        self.clear()

    def clear(self) -> None:
        self.ids, self.sizes = np.zeros((2, 0), np.int32)

    def add(self, words: list[bytes]) -> None:
        calls = (
            words[first : first + _WORDS_PER_CALL]
            for first in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = chain.from_iterable(
            self._encode([word.decode(errors="replace") for word in call])
            for call in calls
        )
        exact = [
            ids if b"".join(map(self._bytes_of, ids)) == word else ()
            for word, ids in zip(words, encoded)
        ]
        self.ids = np.concatenate(
            [self.ids, np.fromiter(chain.from_iterable(exact), np.int32)]
        )
        self.sizes = np.concatenate(
            [self.sizes, np.fromiter(map(len, exact), np.int32)]
        )

    def tokens(self, numbers: np.ndarray, words_per_text: np.ndarray) -> TokenBatch:
        sizes = self.sizes[numbers].astype(np.int64)
        ids = self.ids[concat_ranges(counts_to_offsets(self.sizes)[numbers], sizes)]
        return TokenBatch(
            ids,
            np.cumsum(self._lengths[ids], dtype=np.int64),
            sum_by_group(sizes, words_per_text),
        )


def _pretokenize(block: TextBlock, at_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """The texts that are not empty, each after a space and cut before every space that surely ends a word."""
    is_filled = np.diff(block.bounds) > 0
    data = np.insert(
        np.frombuffer(block.data, np.uint8), block.bounds[:-1][is_filled], ord(" ")
    )
    spaced = TextBlock(data.tobytes(), block.bounds + counts_to_offsets(is_filled))
    is_cut = np.zeros(len(data) + 1, bool)
    if at_spaces:
        is_cut[2:-1] = (data[2:] == ord(" ")) & (
            spaced.marks(_ASCII_MARKS)[1:-1] | spaced.marks(_LETTER_LEADS)[:-2]
        )
        # A last space by itself would be an empty text to a model that adds the space.
        is_cut[spaced.bounds[1:][is_filled] - 1] = False
    is_cut[spaced.bounds] = True
    cuts = np.flatnonzero(is_cut)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(cuts) - 1,
        [None, *map(pa.py_buffer, (cuts, spaced.data))],
    )
    return words, np.diff(np.searchsorted(cuts, spaced.bounds))
