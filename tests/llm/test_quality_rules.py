"""Tests for the Kneser-Ney model against a recursive reference, base text statistics, and quality filtering."""

import math
import string
from collections import Counter, defaultdict

import pyarrow as pa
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
from wardlink.llm import kneser_ney
from wardlink.llm.arrays import iter_text_blocks
from wardlink.llm.kneser_ney import KneserNeyModel
from wardlink.llm.quality_rules import QualityRules, evaluate_quality
from wardlink.llm.text_stats import block_counts


class ReferenceKneserNeyModel:
    def __init__(self, texts, order, min_count):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        raw_counts = Counter(
            ngram[start:] for ngram in counts.elements() for start in range(order)
        )
        self.too_rare = {
            ngram for ngram, count in raw_counts.items() if count < min_count
        }
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] and n[k]
            ]
            self.discounts[size] = [
                0,
                *(
                    estimates
                    if len(estimates) == 3 and min(estimates) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = ("start",) * (self.order - 1) + tuple((text or "").encode()) + ("end",)
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (token_counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        total = sum(token_counts.values())
        discounted = {
            token: n - discount[min(n, 3)]
            for token, n in token_counts.items()
            if (*ngram[:-1], token) not in self.too_rare
        }
        return (
            discounted.get(ngram[-1], 0)
            + (total - sum(discounted.values())) * lower_order_prob
        ) / total

    def log_probability(self, text):
        return sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    ("order", "min_count", "common_grams"), [(1, 1, 0), (3, 2, 100_000), (5, 1, 300)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, monkeypatch, order, min_count, common_grams
):
    monkeypatch.setattr(kneser_ney, "_SHARD_ENTRIES", 1_000)
    english = TextGenerator(1)
    german = TextGenerator(2, "de")
    train_texts = [("en", english.text(80)) for _ in range(20)] + [
        (None, german.text(200)),
        (None, None),
        ("xx", "a"),
    ]
    texts = [
        *train_texts,
        ("en", german.text(50)),
        ("en", "\0 unseen €"),
        ("unknown", "abc"),
    ]
    docs = table(
        spark,
        [(i, *text) for i, text in enumerate(texts)],
        "row long, lang string, text string",
    )
    model = KneserNeyModel.fit(
        docs.filter(f"row < {len(train_texts)}"), order, min_count, common_grams
    )
    assert sum(shard.entries for shard in model.common.collect()) <= common_grams

    corpora = {
        lang: [text for text_lang, text in train_texts if text_lang == lang]
        for lang, _ in texts
    }
    reference_models = {
        lang: ReferenceKneserNeyModel(corpus, order, min_count)
        for lang, corpus in corpora.items()
    }
    expected = {
        i: reference_models[lang].log_probability(text)
        for i, (lang, text) in enumerate(texts)
    }
    assert dict(model.log_probabilities(docs).collect()) == pytest.approx(
        expected, rel=1e-5
    )


def counts_by_hand(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    non_punct_word_count = sum(bool(word.strip(string.punctuation)) for word in words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        non_punct_word_count,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a#é\0\xa0 \r\n\n", "a b ", "longer-than-eight"])
        ).map("".join)
    )
)
def test_base_counts_match_reference(texts):
    blocks = iter_text_blocks(pa.array(texts, pa.string()), 60)
    actual = [row for _, block in blocks for row in zip(*block_counts(block).values())]
    assert actual == list(map(counts_by_hand, texts))


def test_computes_lower_and_upper_perplexity_bounds_per_language(spark):
    english = TextGenerator(3)
    german = TextGenerator(4, "de")
    # Synthetic, deliberately corrupted text.
    gibberish = " ".join(
        "".join(english.random.choices("qwxzjkv0123", k=7)) for _ in range(100)
    )
    formulaic = " ".join(english.random.choices(english.vocabulary[:12], k=60))
    rejected = [
        gibberish,
        formulaic,
        english.text(49),
        english.text(30) + " again" * 31,
    ]
    clean = [
        (generator.text(150), lang)
        for generator, lang in ((english, "en"), (german, "de"))
        for _ in range(150)
    ]
    texts = [(text, "en") for text in rejected] + clean + [(english.text(50), "en")]
    rows = collect_sorted_by_id(
        evaluate_quality(
            table(spark, [(i, *text) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA)
        )
    )

    assert [row.kept for row in rows] == [False] * 4 + [True] * 301
    assert [row.base_failed for row in rows[:4]] == [False, False, True, True]
    assert (
        rows[0].log_perplexity
        > rows[0].band_high
        > rows[1].band_low
        > rows[1].log_perplexity
    )
    assert len({(row.band_low, row.band_high) for row in rows}) == 2
    for lang_rows in (
        [row for row in rows if row.lang == lang and not row.base_failed]
        for lang in ("en", "de")
    ):
        sorted_scores = sorted(row.log_perplexity for row in lang_rows)
        q1, median, q3 = (
            sorted_scores[math.ceil(len(sorted_scores) * quartile / 4) - 1]
            for quartile in (1, 2, 3)
        )
        robust_std = max((q3 - q1) / 1.349, 0.02 * median)
        expected_bounds = median - 6 * robust_std, median + 5 * robust_std
        assert (lang_rows[0].band_low, lang_rows[0].band_high) == pytest.approx(
            expected_bounds, rel=0.01
        )


@pytest.mark.parametrize("edits", [0, 4])
def test_heavy_duplication_does_not_affect_filtering_in_majority_or_minority_language(
    spark, edits
):
    english = TextGenerator(9)
    german = TextGenerator(10, "de")
    texts = []
    for generator, lang, size in ((english, "en", 240), (german, "de", 60)):
        # Synthetic, deliberately corrupted text.
        corrupted = " ".join(
            word + "".join(generator.random.choices("#*$%&", k=2))
            for word in generator.words(150)
        )
        texts += [
            (corrupted, lang),
            *((generator.text(150), lang) for _ in range(size - 1)),
        ]
    for generator, (text, lang) in ((english, texts[1]), (german, texts[-1])):
        texts += [(generator.edited(text, edits), lang) for _ in range(300)]
    rows = collect_sorted_by_id(
        evaluate_quality(
            table(spark, [(i, *text) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA)
        )
    )
    assert [row.doc_id for row in rows if not row.kept] == [0, 240]
    assert not any(row.base_failed for row in rows)


def test_shared_boilerplate_does_not_affect_filtering(spark, no_broadcast):
    generator = TextGenerator(12)
    # Synthetic, deliberately corrupted text.
    corrupted = [
        " ".join(
            word + generator.random.choice("#*$%&") for word in generator.words(100)
        )
        for _ in range(6)
    ]
    texts = corrupted + [generator.text(100) for _ in range(240)]
    boilerplate = generator.text(70)
    with_boilerplate = [
        (f"{boilerplate}\n{text}", f"{text} {boilerplate}", *[text] * 4)[n % 6]
        for n, text in enumerate(texts)
    ]
    before, after = (
        collect_sorted_by_id(
            evaluate_quality(create_documents_df(spark, corpus), QualityRules(order=3))
        )
        for corpus in (texts, with_boilerplate)
    )
    assert (
        [row.kept for row in after]
        == [row.kept for row in before]
        == [False] * 6 + [True] * 240
    )
    assert [row[-3:] for row in after] == [pytest.approx(row[-3:]) for row in before]


def test_rare_ngram_lookups_are_batched(spark, written):
    docs = create_documents_df(
        spark, [TextGenerator(seed).text(200) for seed in range(30)]
    ).withColumnRenamed("doc_id", "row")
    model = KneserNeyModel.fit(docs, order=3, common_grams=0)
    written.clear()
    assert model.log_probabilities(docs).count() == 30
    assert [df.count() for df in written] == [30 + docs.rdd.getNumPartitions()]


def test_texts_failing_base_rules_do_not_affect_perplexity_bounds(spark):
    generator = TextGenerator(11)
    model = KneserNeyModel.fit(
        create_documents_df(spark, [generator.text(10_000)]).select("lang", "text"),
        order=2,
    )
    clean = [generator.text(100) for _ in range(30)]
    short_texts = [f"page {i}" for i in range(60)]
    baseline, mixed = (
        collect_sorted_by_id(
            evaluate_quality(create_documents_df(spark, texts), model=model)
        )[0]
        for texts in (clean, clean + short_texts)
    )
    assert (mixed.band_low, mixed.band_high) == (baseline.band_low, baseline.band_high)


def test_rejects_delimited_list_of_rare_keywords(spark):
    generator = TextGenerator(8)
    # Synthetic keyword list.
    keywords = " | ".join("".join(generator.words(2)) for _ in range(100))
    texts = [
        keywords,
        f"{generator.text(70)} - {generator.text(70)}",
        *(generator.text(150) for _ in range(150)),
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(create_documents_df(spark, texts), QualityRules(order=2))
    )
    assert [row.kept for row in rows] == [False] + [True] * 151
    assert (rows[0].n_words, rows[0].n_spelled_words, rows[0].base_failed) == (
        199,
        100,
        False,
    )


def test_model_trained_on_trusted_corpus_rejects_mislabelled_language(spark):
    english = TextGenerator(6)
    model = KneserNeyModel.fit(
        create_documents_df(spark, [english.text(10_000)]).select("lang", "text"),
        order=3,
    )
    docs = create_documents_df(
        spark,
        [TextGenerator(7, "de").text(100), *(english.text(100) for _ in range(30))],
    )
    rows = collect_sorted_by_id(
        evaluate_quality(docs, QualityRules(per_word=False), model)
    )
    assert [row.kept for row in rows] == [False] + [True] * 30


def test_handles_edge_case_rows(spark):
    text = TextGenerator(5).text(80)
    long_text = " ".join(map(str, range(700_000)))
    rows = [
        (None, text, None),
        (1, text, None),
        (1, text, None),
        (2, None, "en"),
        (3, "", "en"),
        (4, long_text, "de"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "kept", "n_words", "language"
    )
    result = collect_sorted_by_id(evaluate_quality(docs, QualityRules(order=2)))
    assert [(row.n_words, row.kept) for row in result] == [(80, True)] * 3 + [
        (0, False)
    ] * 2 + [(700_000, True)]
    assert preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(
            create_documents_df(spark, []), QualityRules(order=2)
        ).collect()
        == []
    )
