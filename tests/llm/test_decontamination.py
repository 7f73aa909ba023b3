"""Test local alignment against a reference Smith-Waterman, and detection of leaks injected into clean text."""

import logging

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ITEMS_SCHEMA,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    table,
    add_conflicting_columns,
)
from wardlink.llm import decontamination, jobs
from wardlink.llm.alignment import GAP, MATCH, MISMATCH, compute_local_alignments
from wardlink.llm.decontamination import drop_leaks, mark_leaks
from wardlink.llm.frames import map_partitions, store


def smith_waterman(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for pos, passage_word in enumerate(passage):
            diagonal = prev_row[pos] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[pos + 1] + GAP, row[-1] + GAP))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 3), max_size=25)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_alignment_returns_optimal_score_and_span(pairs):
    results = compute_local_alignments(
        *([np.array(pair[side], np.int64) for pair in pairs] for side in (0, 1))
    )
    for (item, passage), (score, start, end) in zip(pairs, results):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_detects_exact_and_edited_items_without_false_positives(spark, no_broadcast):
    text_gen = TextGenerator(1)
    items = [text_gen.text(40) for _ in range(8)]
    words = [item.split() for item in items]
    injected_leaks = [
        items[0],
        "“" + ", ".join(words[1]).upper() + "”",
        " ".join(
            "changed" if pos % 5 == 4 else word for pos, word in enumerate(words[2])
        ),
        text_gen.edited(items[3], 7),
        " ".join(words[4][20:] + words[4][:20]),
        " ".join(words[5][10:25]),
    ]
    texts = [
        f"{text_gen.text(240)} {leak} {text_gen.text(100)}" for leak in injected_leaks
    ]
    texts += [f"{text_gen.text(80_000)} {items[6]} {text_gen.edited(items[0], 3)}"] + [
        items[7]
    ] * 200
    clean_texts = [text_gen.text(300) for _ in range(100)] + [
        " ".join(words[0][:6]),
        " ".join(sorted(words[0])),
    ]
    rows = collect_sorted_by_id(
        mark_leaks(
            create_documents_df(spark, texts + clean_texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )

    assert [row.item_id for row in rows] == [*range(7)] + [7] * 200 + [None] * len(
        clean_texts
    )
    assert [row.contaminated for row in rows] == [True] * len(texts) + [False] * len(
        clean_texts
    )
    assert [(row.similarity, row.leak_start, row.leak_end) for row in rows[:2]] == [
        (1.0, 240, 280)
    ] * 2
    assert rows[2].similarity == smith_waterman(words[2], texts[2].split()) / (
        MATCH * 40
    )
    assert (rows[6].n_items, rows[6].leak_start) == (2, 80_000)


def test_detects_shared_templates_and_duplicate_items(spark):
    text_gen = TextGenerator(4)
    template = text_gen.text(15)
    duplicate_item = text_gen.text(15)
    items = [f"{template} q{i} {text_gen.text(15)}" for i in range(10)] + [
        duplicate_item
    ] * 10
    docs = create_documents_df(
        spark, [template, items[3], duplicate_item, text_gen.text(5_000)]
    )
    rows = collect_sorted_by_id(
        mark_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
    )
    assert [(row.item_id, row.n_items) for row in rows] == [
        (0, 10),
        (3, 10),
        (10, 10),
        (None, 0),
    ]
    assert [row.similarity for row in rows] == [15 / 31, 1.0, 1.0, None]


@pytest.mark.parametrize("sharers", [2, 100, 101, 1_000])
def test_flags_twenty_word_template_as_shared_leak_regardless_of_item_count(
    spark, sharers
):
    text_gen = TextGenerator(5)
    template = text_gen.text(20)
    questions = [f"q{i} {text_gen.text(39)}" for i in range(sharers)]
    items = [f"{template} {question}" for question in questions]
    docs = create_documents_df(
        spark,
        [
            template,
            items[-1],
            " ".join(questions[-1].split()[:15]),
            text_gen.text(5_000),
        ],
    )
    rows = collect_sorted_by_id(
        mark_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
    )
    expected = [
        (0, sharers, True),
        (sharers - 1, sharers, False),
        (sharers - 1, 1, False),
        (None, 0, None),
    ]
    assert [(row.item_id, row.n_items, row.is_shared) for row in rows] == expected


@pytest.mark.parametrize("sharers", [10, 500])
def test_alignment_count_does_not_grow_with_items_sharing_a_short_phrase(
    spark, monkeypatch, sharers
):
    def store_and_count_alignments(df):
        stored_df = store(df)
        counts.append(stored_df.count() if df.columns[-1] == "is_leak" else 0)
        return stored_df

    phrase = "k1 k2 k3 k4 k5 k6"
    text_gen = TextGenerator(8)
    counts = []
    docs = create_documents_df(
        spark, [f"{text_gen.text(30)} {phrase} {text_gen.text(30)}" for _ in range(300)]
    )
    german_gen = TextGenerator(8, "de")
    items = [
        f"{german_gen.text(7 + i % 20)} {phrase} {german_gen.text(7)}"
        for i in range(sharers)
    ]
    monkeypatch.setattr(decontamination, "store", store_and_count_alignments)
    assert (
        mark_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
        .filter("contaminated")
        .isEmpty()
    )
    assert sum(counts) == 300


def test_combines_short_matches_shared_with_different_item_groups(spark):
    text_gen = TextGenerator(9)
    phrase_a = "a1 a2 a3 a4 a5 a6 a7"
    phrase_b = "b1 b2 b3 b4 b5 b6 b7"
    items = [
        f"{phrase_a} {text_gen.text(40)}",
        f"{phrase_b} {text_gen.text(40)}",
        f"{phrase_a} own {phrase_b} {text_gen.text(40)}",
    ]
    docs = create_documents_df(spark, [f"{phrase_a} other {phrase_b}", phrase_a])
    rows = collect_sorted_by_id(
        mark_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
    )
    assert [(row.item_id, row.n_items, row.is_shared) for row in rows] == [
        (2, 1, True),
        (None, 0, None),
    ]


def test_job_precision_and_recall_against_brute_force_alignment(spark, tmp_path):
    text_gen = TextGenerator(10)
    prefixes = ["", "", text_gen.text(6), text_gen.text(16)]
    items = [
        f"{prefixes[i % 4]} {text_gen.text(text_gen.random.randint(15, 45))}"
        for i in range(40)
    ]
    edited_items = (
        text_gen.edited(item, round(edit_rate * len(item.split())))
        for item in items
        for edit_rate in (0.1, 0.2, 0.3, 0.4)
    )
    texts = [
        f"{text_gen.text(60)} {item} {text_gen.text(20)}" for item in edited_items
    ] + [text_gen.text(120) for _ in range(200)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, enumerate(items), ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    word_to_id = {word: word_id for word_id, word in enumerate(text_gen.vocabulary)}
    item_tokens, doc_tokens = (
        [np.array([word_to_id[word] for word in text.split()]) for text in corpus]
        for corpus in (items, texts)
    )
    scores = np.array(
        [
            compute_local_alignments(item_tokens, [tokens] * len(items))[:, 0] / MATCH
            for tokens in doc_tokens
        ]
    )
    expected_counts = (
        scores >= [max(8, min(13, 0.4 * len(tokens))) for tokens in item_tokens]
    ).sum(axis=1)
    rows = collect_sorted_by_id(jobs.benchmark_leaks(spark, str(tmp_path)))
    actual_counts = np.array([row.n_items for row in rows])
    assert (actual_counts <= expected_counts).all() and np.count_nonzero(
        expected_counts
    ) > 150
    assert (
        np.count_nonzero(actual_counts) >= 0.98 * np.count_nonzero(expected_counts)
        and actual_counts.sum() >= 0.95 * expected_counts.sum()
    )
    for row in rows:
        assert not row.contaminated or row.similarity == scores[
            row.doc_id, row.item_id
        ] / len(item_tokens[row.item_id])


@pytest.mark.parametrize("sharers", [100, 101])
def test_detects_shared_passage_regardless_of_item_count(
    spark, no_broadcast, small_slices, sharers
):
    text_gen = TextGenerator(6)
    passage = text_gen.text(59)
    items = [
        f"a{n} b{n} c{n} {passage}" if n % 2 else f"{passage} a{n} b{n} c{n}"
        for n in range(sharers)
    ]
    texts = [
        f"{text_gen.text(240)} {passage} {text_gen.text(50)}",
        text_gen.edited(passage, 3),
        text_gen.text(500),
    ]
    rows = collect_sorted_by_id(
        mark_leaks(
            create_documents_df(spark, texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    assert [row.n_items for row in rows] == [sharers, sharers, 0]
    assert (
        rows[0].item_id,
        rows[0].similarity,
        rows[0].leak_start,
        rows[0].leak_end,
    ) == (0, 59 / 62, 240, 299)


def test_flags_short_items_only_when_complete_and_unlikely_by_chance(spark):
    text_gen = TextGenerator(7)
    seven_words = "k1 k2 k3 k4 k5 k6 k7"
    four_words = "m1 m2 m3 m4"
    two_words = "p1 p2"
    common_words = " ".join(text_gen.vocabulary[:4])
    texts = [
        f"{text_gen.text(253)} {seven_words.upper()}, {text_gen.text(20)}",
        four_words,
        f"{seven_words} {text_gen.text(30)} {two_words}",
    ]
    clean_texts = [
        "k1 k2 k3 k4 k5 k6",
        "k1 k2 k3 and k4 k5 k6 k7",
        "p1",
        "p2 p1",
        common_words,
        text_gen.text(100_000),
    ]
    items_df = table(
        spark,
        enumerate(
            [
                two_words,
                four_words,
                seven_words,
                common_words,
                text_gen.vocabulary[0],
                "",
            ]
        ),
        ITEMS_SCHEMA,
    )
    rows = collect_sorted_by_id(
        mark_leaks(create_documents_df(spark, texts + clean_texts), items_df)
    )
    assert [row.n_items for row in rows] == [1, 1, 2] + [0] * len(clean_texts)
    spans = [
        (row.item_id, row.similarity, row.leak_start, row.leak_end) for row in rows[:3]
    ]
    assert spans == [(2, 1.0, 253, 260), (1, 1.0, 0, 4), (0, 1.0, 37, 39)]


def test_detects_items_in_unsegmented_scripts_and_logs_skipped_item_count(
    spark, caplog
):
    chinese = "一列火车从甲地开往乙地每小时行驶八十千米，三小时后距离终点还有多少千米？请写出计算过程"
    thai = "รถไฟวิ่งด้วยความเร็วแปดสิบกิโลเมตรต่อชั่วโมง"
    texts = [
        chinese,
        f"今天的作业是{chinese.replace('八十', '九十五')}谢谢",
        f"โจทย์{thai}ครับ",
        "火车站就在前面请往左走",
    ]
    with caplog.at_level(logging.WARNING):
        rows = collect_sorted_by_id(
            mark_leaks(
                create_documents_df(spark, texts),
                table(spark, enumerate([chinese, thai, "请", None]), ITEMS_SCHEMA),
            )
        )
    assert [row.item_id for row in rows] == [
        0,
        0,
        1,
        None,
    ] and "2 item(s)" in caplog.text


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    item = TextGenerator(2).text(20)
    items_df = add_conflicting_columns(
        table(
            spark,
            [(None, item), (9, item), (4, item), (4, item), (5, None), (6, "a b c")],
            ITEMS_SCHEMA,
        )
    )
    rows = [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "a b c")]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "item_id", "similarity"
    )
    actual = collect_sorted_by_id(mark_leaks(docs, items_df))
    assert [(row.item_id, row.n_items) for row in actual] == [(4, 4)] * 3 + [
        (None, 0)
    ] * 3
    assert preserves_conflicting_columns(actual)
    assert collect_sorted_by_id(drop_leaks(docs, items_df)) == collect_sorted_by_id(
        docs.filter("doc_id > 1")
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    text = TextGenerator(3).text(20)
    assert (
        mark_leaks(create_documents_df(spark, [text]), table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
        is False
    )
    assert (
        mark_leaks(
            create_documents_df(spark, []), table(spark, [(1, text)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_word_count_limits_batch_size_regardless_of_session_config(spark, monkeypatch):
    def map_partitions_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch has {batch.nbytes} bytes.")
            return batch

        return map_partitions(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(
        decontamination, "map_partitions", map_partitions_with_size_check
    )
    texts_df = spark.range(1_000, numPartitions=1).selectExpr(
        "repeat('some words ', 1000) || id AS text"
    )
    assert decontamination._count_hashed_words(texts_df).sum() == 1_000 * 2_001
