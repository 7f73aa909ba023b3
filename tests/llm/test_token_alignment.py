"""Test galloping search against binary search, and alignments against a byte-level reference using whole-text tokenization."""

import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    query,
    table,
    add_conflicting_columns,
)
from wardlink.llm import encoders, jobs
from wardlink.llm.arrays import iter_text_blocks
from wardlink.llm.encoders import JointEncoder, Vocabulary
from wardlink.llm.galloping import galloping_search, intersect_token_offsets
from wardlink.llm.token_alignment import align_tokens, count_pairs, score_links

# Synthetic tokenizer edge cases: unusual whitespace, special token literals, and characters that trigger byte fallback.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a ",
        "a  ",
        " a",
        "\n",
        "a \n",
        "a\n b",
        "a  b",
        "a  b",
        "a\x1f b",
        "à b",
        "\0",
    ),
    *(
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "it 's they'll",
        "疲れ 🙂 𝔘 ﬁ",
        "lost ▁ space",
        "1234 5.6",
    ),
]


def tokenizer_file(side: int) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILES[side]))


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(tokenizer_file(side)) for side in (0, 1)]


@cache
def plain_tokenizers():
    a_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(0))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(1)
    )


def compute_reference_overlaps(
    a_sizes: list[int], b_sizes: list[int]
) -> tuple[list, list]:
    """Return the cumulative token counts at each shared boundary and the index pairs of tokens with overlapping bytes."""
    a_ends, b_ends = (
        {end: count for count, end in enumerate(accumulate(sizes), 1)}
        for sizes in (a_sizes, b_sizes)
    )
    tokens_by_byte = (
        [token for token, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    return [
        (count, b_ends[end]) for end, count in a_ends.items() if end in b_ends
    ], sorted(set(zip(*tokens_by_byte)))


def align_brute_force(texts: list[str | None]) -> list[dict]:
    a_tokenizer, b_tokenizer = plain_tokenizers()
    rows = []
    for text in texts:
        has_tokens = text and "▁" not in text
        a_ids = (
            a_tokenizer.encode(" " + text, add_special_tokens=False).ids
            if has_tokens
            else []
        )
        b_ids = b_tokenizer.encode(text) if has_tokens else []
        b_sizes = [
            (
                1
                if b_tokenizer.is_byte(token_id)
                else len(b_tokenizer.id_to_piece(token_id).replace("▁", " ").encode())
            )
            for token_id in b_ids
        ]
        boundaries, links = compute_reference_overlaps(
            [len(a_tokenizer.id_to_token(token_id)) for token_id in a_ids], b_sizes
        )
        groups = (
            f"{a_ids[a0:a1]}|{b_ids[b0:b1]}"
            for (a0, b0), (a1, b1) in pairwise([(0, 0), *boundaries])
        )
        rows.append(
            {
                "a_ids": a_ids,
                "b_ids": b_ids,
                "groups": ";".join(groups).translate(dict.fromkeys(b"[] ")),
            }
            | {
                "n_a": len(a_ids),
                "n_b": len(b_ids),
                "n_groups": len(boundaries),
                "n_links": len(links),
            }
            | {
                f"{name}_cuts": [boundary[side] for boundary in boundaries]
                for side, name in enumerate("ab")
            }
            | {
                f"{name}_links": [link[side] for link in links]
                for side, name in enumerate("ab")
            }
        )
    pairs_by_row = [
        [
            (row["a_ids"][i], row["b_ids"][j])
            for i, j in zip(row["a_links"], row["b_links"])
        ]
        for row in rows
    ]
    pair_counts = Counter(pair for pairs in pairs_by_row for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for row, pairs in zip(rows, pairs_by_row):
        row["n_best"] = sum(pair_counts[pair] == max_counts[pair[0]] for pair in pairs)
        row["count_sum"] = sum(pair_counts[pair] for pair in pairs)
    return rows


@settings(max_examples=100, deadline=None, database=None)
@given(st.sets(st.integers(0, 2_000), min_size=1), st.lists(st.integers(0, 2_000)))
def test_galloping_search_matches_binary_search(values, targets):
    values = np.array([*sorted(values), 2_001])
    targets = np.array(targets, np.int64)
    starts = np.zeros(len(targets), np.int64)
    assert list(
        galloping_search(values, targets, starts, starts + len(values) - 1)
    ) == list(np.searchsorted(values, targets))


@pytest.mark.parametrize("seed", range(10))
def test_offset_intersection_handles_unbalanced_token_counts(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([0, 1, 5, 3_000]) for _ in range(12)]

    def generate_token_sizes(length: int) -> list[int]:
        rate = rng.choice([0.002, 0.1, 0.5, 1])
        return np.diff(
            [
                0,
                *(
                    end
                    for end in range(1, length + 1)
                    if end == length or rng.random() < rate
                ),
            ]
        ).tolist()

    sides = [list(map(generate_token_sizes, lengths)) for _ in "ab"]
    actual = intersect_token_offsets(
        *(
            arg
            for side in sides
            for arg in (np.cumsum(sum(side, [])), np.array(list(map(len, side))))
        )
    )
    boundaries, links = compute_reference_overlaps(*(sum(side, []) for side in sides))
    assert list(zip(actual.a_group_lasts + 1, actual.b_group_lasts + 1)) == boundaries
    assert list(zip(actual.a_links, actual.b_links)) == links


@pytest.mark.parametrize("by_word", [True, False])
def test_per_word_encoding_matches_whole_text_encoding(
    vocabularies, monkeypatch, by_word
):
    assert all(vocabulary.splits_at_spaces for vocabulary in vocabularies)
    monkeypatch.setattr(encoders, "MAX_CACHED_WORDS", 500)
    vocabularies = [
        replace(vocabulary, splits_at_spaces=by_word) for vocabulary in vocabularies
    ]
    rng = random.Random(1)
    encoder = JointEncoder(vocabularies)
    fragments = [*"    \n\n\t\r \u0085 　\x1c.'1aéà中", "'s", "the", "<s>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4_000)
    ]
    actual = [
        encoder.encode(block) for _, block in iter_text_blocks(pa.array(texts), 2_000)
    ]
    expected = align_brute_force(texts)
    for side, name in enumerate("ab"):
        assert [count for block in actual for count in block[side].counts] == [
            row[f"n_{name}"] for row in expected
        ]
        assert [n for block in actual for n in block[side].ids] == [
            n for row in expected for n in row[f"{name}_ids"]
        ]


@pytest.mark.parametrize("max_broadcast", [0, 300, 1_000_000])
def test_alignments_and_scores_match_reference_at_any_broadcast_limit(
    spark, vocabularies, no_broadcast, max_broadcast
):
    texts = EDGE_CASE_TEXTS + [
        TextGenerator(seed, language).text(60)
        for seed in range(8)
        for language in ("en", "de", "fr")
    ]
    aligned_df = align_tokens(create_documents_df(spark, texts), *vocabularies).cache()
    actual = collect_sorted_by_id(
        score_links(aligned_df, count_pairs(aligned_df), max_broadcast)
    )
    expected = align_brute_force(texts)
    aligned_df.unpersist()
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabularies):
    rows = [
        (None, "twice told"),
        (1, "twice told"),
        (1, "twice told"),
        (2, None),
        (3, TextGenerator(1).text(150_000)),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "_aligned",
        "n_links",
        "n_best",
        "pair",
        "tally",
    )
    aligned_df = align_tokens(docs_df, *vocabularies, ["n_links", "link_tally"])
    actual = collect_sorted_by_id(score_links(aligned_df, count_pairs(aligned_df)))
    columns = ("n_links", "n_best", "count_sum")
    expected = align_brute_force([text for _, text in rows])
    assert [[row[name] for name in columns] for row in actual] == [
        [row[name] for name in columns] for row in expected
    ]
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_texts_without_tokens(spark, vocabularies, texts):
    aligned_df = align_tokens(create_documents_df(spark, texts), *vocabularies)
    scored_df = score_links(aligned_df, count_pairs(aligned_df))
    assert scored_df.select("n_a", "groups", "n_best", "count_sum").collect() == [
        (0, "", 0, 0)
    ] * len(texts)


def test_tokenizer_alignment_job_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = align_brute_force(
        query("SELECT text FROM documents ORDER BY doc_id", data_dir)[
            "text"
        ].to_pylist()
    )
    for row in expected:
        row["groups_sha256"] = (
            row["groups"] and sha256(row["groups"].encode()).hexdigest()
        )
    result_df = jobs.tokenizer_alignment(spark, str(data_dir))
    assert [row[1:] for row in collect_sorted_by_id(result_df)] == [
        tuple(row[name] for name in result_df.columns[1:]) for row in expected
    ]
