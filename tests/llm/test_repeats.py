"""Tests for deep-shallow suffix sorting and substring deduplication against brute-force references."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    table,
    add_conflicting_columns,
)
from wardlink.llm.repeats import remove_duplicate_substrings
from wardlink.llm.suffix_sort import sort_suffixes


def remove_repeats_brute_force(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        is_removed = [False] * len(text)
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                is_removed[start : start + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), is_removed.__getitem__)
            if removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, removed in zip(text, is_removed) if not removed
        )


def assert_matches_brute_force(rows, length):
    actual = [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == list(
        remove_repeats_brute_force([row.text for row in rows], length)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 20, b"ab" * 15]),
        max_size=40,
    ),
    depth=st.integers(1, 70),
    shallow=st.sampled_from([0, 8, 32, 100]),
    buckets=st.integers(1, 3),
)
def test_suffix_sort_matches_lexicographic_byte_order(parts, depth, shallow, buckets):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, ties = sort_suffixes(data, starts, starts % buckets, depth, shallow)
    keys = [(start % buckets, data[start : start + depth]) for start in order]
    assert sorted(order) == list(starts)
    assert keys == sorted(keys)
    assert list(ties) == [i > 0 and keys[i] == keys[i - 1] for i in range(len(keys))]


def test_removes_duplicate_substrings_of_at_least_200_bytes(spark):
    generator = TextGenerator(1)
    passage = generator.text(400)
    original = generator.text(600)
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[300:500]}{delimiter}" for delimiter in "34"),
        f"{passage[600:900]}|{passage[600:900]}",
        # Matches must not cross document boundaries: these adjacent halves must not match the full passage.
        passage[1000:1150],
        passage[1150:1300],
        passage[1000:1300],
        "x" * 200,
        "y" * 201,
        "é" * 150 + "è",
        original,
        *(generator.edited(original, 6) for _ in range(12)),
        generator.text(30_000) + original,
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(
            create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert [len(row.kept_bytes) for row in rows[:10]] == [
        201,
        201,
        2,
        2,
        1,
        150,
        150,
        300,
        200,
        0,
    ]
    assert_matches_brute_force(rows, 200)


@pytest.mark.parametrize("length", [1, 24])
def test_splitting_skewed_buckets_preserves_all_matches(spark, no_broadcast, length):
    generator = TextGenerator(2)
    shared_phrase = generator.text(3)
    texts = [
        f"{generator.text(4)} {shared_phrase} {generator.text(4)}" for _ in range(150)
    ] + ["ab" * 300, "Z"]
    assert_matches_brute_force(
        collect_sorted_by_id(
            remove_duplicate_substrings(
                create_documents_df(spark, texts), length, bucket_pieces=3
            )
        ),
        length,
    )


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(3)
    duplicate_text = generator.text(60)
    unique_text = generator.text(60)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, generator.text(60)),
        (None, None),
        (2, ""),
        (3, "\0" * 20),
    ]
    result = remove_duplicate_substrings(
        add_conflicting_columns(
            table(spark, rows, DOCUMENTS_SCHEMA), "removed", "edges"
        )
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert_matches_brute_force(result, 200)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
